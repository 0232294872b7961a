"""Conforming operators and sinks on small hand-made tables, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlake.functions import calendar as cal
from castlake.functions import conform
from castlake.sources import lake
from castlake.sources.versions import Store, bucket, merge_buckets, update_columns


def test_enforce_schema_adds_coerces_and_keeps_extras(spark):
    df = spark.createDataFrame([(" a\t", "7", "x"), (None, "bad", "y")], "s string, n string, extra string")
    out = conform.enforce_schema(df, [("s", T.StringType()), ("n", T.LongType()), ("missing", T.BooleanType())])
    assert out.columns == ["s", "n", "extra", "missing"]
    assert [tuple(r) for r in out.collect()] == [(" a\t", 7, "x", False), ("", -1, "y", False)]


def test_preprocess_by_role(spark):
    df = spark.createDataFrame([("2024-05-01 10:00:00.7", " Yes ", "1", "None", "3.5")],
                               "seen_date string, label string, flag string, name string, score string")
    out = conform.preprocess_by_role(df, {"date": ["seen_date"], "lower": ["label"], "bool": ["flag"],
                                          "string": ["name"], "float": ["score"]}).collect()[0]
    assert out["seen_date"] == dt.datetime(2024, 5, 1, 10, 0, 0) and out["seen_date_epoch"] == 1714557600
    assert (out["label"], out["flag"], out["name"], out["score"]) == ("yes", True, None, 3.5)


def test_parse_attribute_text_python_literal(spark):
    # Attribute text made up for the test, in the Python-literal form.
    df = spark.createDataFrame([("{'isci': 'AB12', 'length': None, 'live': True}",)], "t string")
    schema = T.StructType([T.StructField("isci", T.StringType()), T.StructField("length", T.StringType()),
                           T.StructField("live", T.BooleanType())])
    got = df.select(conform.parse_attribute_text(F.col("t"), schema).alias("a")).collect()[0]["a"]
    assert (got["isci"], got["length"], got["live"]) == ("AB12", None, True)


def test_stringify_and_clean_values(spark):
    nested = spark.createDataFrame([(1, [1, None], {"k": None}, 2.5)],
                                   "keep int, arr array<int>, m map<string,int>, x double")
    row = conform.stringify_except(nested, ["keep"]).collect()[0]
    assert (row["keep"], row["arr"], row["m"], row["x"]) == (1, ["1", ""], {"k": ""}, "2.5")
    vals = spark.createDataFrame([(float("nan"), "2024"), (1.0, "24"), (2.0, "FY24"), (3.0, "")], "v double, y string")
    assert [tuple(r) for r in conform.clean_values(vals, ["y"]).collect()] == [
        (None, "2024"), (1.0, "24"), (2.0, None), (3.0, None)]


def test_month_windows_and_billing_period(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15), 2024.1), (dt.date(2024, 1, 15), 2024.02),
                                (dt.date(2024, 1, 15), 2024.13)], "d date, idx double")
    rows = df.select(cal.month_windows(F.col("d"), 2).alias("w"),
                     *[v.alias(k) for k, v in cal.billing_period(F.col("idx")).items()]).collect()
    assert [(w["first_day"], w["last_day"]) for w in rows[0]["w"]] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29))]
    assert (rows[0]["period"], rows[0]["last_day"], rows[0]["month_name"]) == ("2024-10", dt.date(2024, 10, 31),
                                                                               "October-2024")
    assert rows[1]["last_day"] == dt.date(2024, 2, 29) and rows[2]["period"] is None


def test_replace_partition_is_idempotent(spark, tmp_path):
    base = str(tmp_path / "t")
    df = spark.createDataFrame([(1, 2024, 9), (2, 2024, 10)], "id long, year int, month int")
    lake.write_partitioned(df, base, ["year", "month"])
    lake.replace_partition(spark.createDataFrame([], "id long"), base, {"year": 2024, "month": 9})
    lake.replace_partition(spark.createDataFrame([], "id long"), base, {"year": 2024, "month": 9})
    assert [tuple(r) for r in lake.read_partitioned(spark, base).collect()] == [(2, 2024, 10)]


def test_upsert_keeps_unlisted_columns(spark, tmp_path):
    store = Store(spark, str(tmp_path / "u"))
    store.commit(store.put("t", spark.createDataFrame([(1, "x", 10), (2, "y", 20)], "id long, keep string, upd long"), bucket("id")))
    incoming = spark.createDataFrame([(2, "new", 99), (3, "z", 30)], "id long, keep string, upd long")
    for _ in range(2):
        store.commit(merge_buckets(store, "t", incoming, "id", update_columns(["id"], ["upd"])))
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "x", 10), (2, "y", 99), (3, "z", 30)]


def test_replace_table_swaps_rows_and_columns(spark, monkeypatch):
    name = "replaced_table"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    lake.replace_table(spark, spark.range(3), name)
    lake.replace_table(spark, spark.table(name).selectExpr("id + 1 AS next"), name)
    assert spark.table(name).columns == ["next"] and sorted(r[0] for r in spark.table(name).collect()) == [1, 2, 3]
    # A run that fails while its rows are computed leaves the table as it was.
    with pytest.raises(Exception):
        lake.replace_table(spark, spark.range(1).selectExpr("raise_error('made up for the test') AS next"), name)
    assert spark.table(name).count() == 3
    # With the same columns the name is never missing: it moves in one step.
    with monkeypatch.context() as patch:
        patch.setattr(spark.catalog, "createTable", None)
        lake.replace_table(spark, spark.table(name).where("next > 1"), name)
    assert sorted(r[0] for r in spark.table(name).collect()) == [2, 3]
    lake.replace_table(spark, spark.table(name).where("false"), name)
    assert spark.table(name).columns == ["next"] and spark.table(name).count() == 0
    spark.sql(f"DROP TABLE {name}")
