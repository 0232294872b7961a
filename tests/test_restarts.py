"""Loads that stop midway, and inputs that broke parsing."""

from __future__ import annotations

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlake.functions import conform
from castlake.functions.creative import duration_seconds
from castlake.operators.chains import chain_roots
from castlake.plans import billing
from castlake.plans.invoicing import rates_asof
from castlake.sources import lake, versions
from castlake.sources.versions import Store, merge_buckets, replace_keys


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, month int")


def stored(spark, path):
    return sorted((r["id"], r["month"]) for r in spark.read.parquet(path).select("id", "month").collect())


def test_interrupted_period_load_continues(spark, tmp_path, monkeypatch):
    path, rows = str(tmp_path / "fact"), [(n, n % 6) for n in range(30)]
    dests = [{"name": "a", "path": path}]
    real, moves = lake._move, []

    def stops(*args):
        if len(moves) == 3:
            raise RuntimeError("stopped")
        moves.append(args)
        real(*args)

    monkeypatch.setattr(lake, "_move", stops)
    with pytest.raises(RuntimeError):
        lake.write_by_period(spark, table(spark, rows), dests, ["month"], "stopped-load")
    assert len(glob.glob(f"{path}/month=*")) == 3
    monkeypatch.setattr(lake, "_move", real)
    done = lake.write_by_period(spark, table(spark, rows), dests, ["month"], "stopped-load")
    assert (done["units"], done["skipped"]) == (3, 3) and stored(spark, path) == sorted(rows)


def test_period_that_empties_is_cleared(spark, tmp_path):
    path = str(tmp_path / "fact")
    for run, rows in (("one", [(1, 9), (2, 8)]), ("two", [(1, 10), (2, 8)])):
        lake.write_by_period(spark, table(spark, rows), [{"name": "a", "path": path}], ["month"], f"{run}-{tmp_path.name}")
    assert stored(spark, path) == [(1, 10), (2, 8)]


def test_failed_optional_destination_is_tried_again(spark, tmp_path):
    first, second, rows, run = str(tmp_path / "a"), str(tmp_path / "b"), [(1, 1), (2, 2)], f"optional-{tmp_path.name}"
    (tmp_path / "b").write_text("a file where the table should go")
    write = lambda path: lake.write_by_period(spark, table(spark, rows), [
        {"name": "a", "path": first}, {"name": "b", "path": path, "optional": True}], ["month"], run)
    assert "b" in write("no-such-store://b")["failed"]
    assert write(str(tmp_path / "c"))["failed"] == {} and stored(spark, str(tmp_path / "c")) == rows == stored(spark, first)


def test_stop_before_commit_leaves_the_table(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path / "store"))
    replace = lambda rows: store.commit(merge_buckets(store, "keyed", table(spark, rows), "id", replace_keys("id")))
    rows = lambda: sorted(map(tuple, store.read("keyed").collect()))
    replace([(1, 1), (2, 1)])

    def stops(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(versions, "write_text", stops)
        replace([(2, 5)])
    assert rows() == [(1, 1), (2, 1)]
    replace([(2, 5)])
    assert rows() == [(1, 1), (2, 5)]


def test_one_partition_value_is_written_by_several_tasks(spark, tmp_path):
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000, numPartitions=8).select("id", F.lit(1).alias("month"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        lake.write_partitioned(rows, str(tmp_path / "one"), ["month"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len(glob.glob(str(tmp_path / "one/month=1/*.parquet"))) > 1


def test_length_text(spark):
    texts = ["9999999999999999:00:00", "45\n", "1:00", "00:00:30", "30", "99999999999999999999", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select(duration_seconds(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, None, 60, 30, 30, None, None, None]


def test_attribute_text_keeps_quoted_words(spark):
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("a", "b")])
    texts = ["""{"a": "Bob's", "b": None}""", """{'a': 'None Better', 'b': 'True'}"""]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select(
        conform.parse_attribute_text(F.col("t"), schema).alias("s")).select("s.*").collect()
    assert [tuple(r) for r in rows] == [("Bob's", None), ("None Better", "True")]


def test_two_quotes_on_one_date(spark):
    day = lambda n: dt.date(2024, 1, n)
    quotes = spark.createDataFrame([("EUR", day(2), 2.0), ("EUR", day(2), 4.0), ("EUR", day(5), 5.0)], "currency string, quote_date date, quote double")
    dates = spark.createDataFrame([("EUR", day(n)) for n in range(1, 7)], "currency string, date date")
    rows = rates_asof(quotes, dates).orderBy("date").collect()
    assert [r["rate"] for r in rows] == [None, 0.25, 0.25, 0.25, 0.2, 0.2]


def test_long_chains_and_cycles(spark):
    rng = random.Random(4)
    parent = {n: n - 1 for n in range(1, 5002)} | {n: rng.randrange(6001, 6301) for n in range(6001, 6301)}
    parent |= {7000: 7000, 7001: 7000, 7002: None, 7003: 0, 7004: 9999} | {n: 8001 + (n - 8000) % 70 for n in range(8001, 8071)}
    expected = {}
    for node in parent:
        path, at = {}, node
        while at in parent and at not in path:
            path[at] = len(path)
            last, at = at, parent[at]
        cycle = [seen for seen in path if at in path and path[seen] >= path[at]]
        expected[node] = (min(cycle), len(path)) if cycle else (last, len(path) - 1)
    nodes = spark.createDataFrame(list(parent.items()), "id long, parent long")
    assert {row["id"]: (row["root_id"], row["depth"]) for row in chain_roots(nodes, "id", "parent").collect()} == expected


def test_billing_rerun_leaves_no_stale_rows(spark, sf001, tmp_path):
    limit = billing.Tables(spark, sf001).advertiser_rules.where("min_applied_at = 'account' and min_value > 100").select("crm_advertiser_id", "min_value").first()
    store = Store(spark, str(tmp_path / "billing"))
    kind = "invoice_id string, crm_account_id string, crm_advertiser_id string, isci string, li_quantity long, li_price decimal(18,4), li_total decimal(18,4)"

    def run(*items):
        from decimal import Decimal
        rows = [(invoice, "acct", limit[0], "ISCI", 1, Decimal(total), Decimal(total)) for invoice, total in items]
        return {r["invoice_id"]: r["adjustment"] for r in billing.run_monthly_billing(
            store, sf001, spark.createDataFrame(rows, kind), 2024, 6).collect()}

    assert run(("a", 1), ("b", 1))["a"] is not None
    assert run(("a", int(limit[1]) + 1)) == {"a": None}
    assert {r[0] for r in store.read("invoice_totals").select("invoice_id").collect()} == {"a"}
