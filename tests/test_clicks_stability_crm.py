"""Click, IP stability and CRM jobs against their reference SQL, plus laws."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from castlake.operators.sequence import with_previous
from castlake.plans import crm, crm_sql, stability
from castlake.sources.tables import Tables
from castlake.sources.versions import Store
from castlake.streaming import ingest
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def test_backfill_always_mode(spark, sf001, duck001):
    got = crm.crm_column_backfill(spark, sf001, mode="always")
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck001.sql(crm_sql.crm_column_backfill_sql("always"))))


def test_applied_change_set_leaves_nothing(spark, sf001):
    t = Tables(spark, sf001)
    changes = crm.customer_change_set(t)
    target, rejects = crm.apply_change_set(t.crm_customers, changes, "customer_id", "crm_id",
                                           ["customer_name"], "last_updated")
    again = crm.change_set(t.customers, target, "customer_id", "crm_id", crm.CUSTOMER_FIELDS,
                           "last_updated", "last_updated", mode="newer")
    assert again.where(F.col("action").isin("insert", "update")).count() == 0
    assert rejects.count() == 0


def test_previous_row_matches_plain_window(spark):
    from pyspark.sql import Window
    # One hot key holding most rows, spread over several chunks.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(
        (F.col("id") % 7).cast("string")).alias("k"), (F.col("id") * 37 % 5000).alias("t"), F.col("id").alias("v"))
    fast = with_previous(df, "k", ["t", "v"], F.floor(F.col("t") / 250), ["v"]).select("k", "t", "v", "prev_v")
    w = Window.partitionBy("k").orderBy("t", "v")
    naive = df.select("k", "t", "v", F.lag("v").over(w).alias("prev_v"))
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, naive.collect()))


def test_postal_change_day_boundary(spark):
    rows = [("1.1.1.1", "2024-05-01 23:00:00", "10001", "us"), ("1.1.1.1", "2024-05-02 01:00:00", "10002", "us"),
            ("1.1.1.1", "2024-05-03 02:00:00", None, "US"), ("1.1.1.1", "2024-05-04 02:00:00", None, "us")]
    pv = spark.createDataFrame(rows, "ip_address string, t string, zip_code string, country string").select(
        "ip_address", F.to_timestamp("t").alias("view_time"), "zip_code", "country",
        F.lit(None).cast("string").alias("activity_session_id"), F.lit("/").alias("page_path"),
        F.lit(None).cast("string").alias("referrer"))
    got = [(r["zip_code"], r["days"]) for r in stability.postal_changes(pv).orderBy("view_time").collect()]
    assert got == [("10002", 0), (None, 1)]


def _views(spark, rows):
    """Made-up pageviews (ip, time, code); each has a session, page and referrer of its own."""
    return spark.createDataFrame(
        [(f"s{n}", when, f"/{n}", f"r{n}", ip, code, "us") for n, (ip, when, code) in enumerate(rows)],
        "activity_session_id string, view_time timestamp, page_path string, referrer string, ip_address string, zip_code string, country string")


def test_postal_changes_shuffle_only_what_they_compare(spark):
    at = lambda day, hour, minute=0: datetime(2024, 1, day, hour, minute)
    views = _views(spark, [("a", at(1, 5), "1"), ("a", at(1, 5), "1"), ("a", at(1, 5, 9), "2"), ("a", at(1, 5, 9), "2"), ("a", at(3, 6), "3"),
                           ("a", at(3, 6), "3"), ("a", at(3, 6), None), ("b", at(1, 5), "1"), ("b", at(9, 5), "1"), ("b", at(9, 6), "4")])
    changes = stability.postal_changes(views)
    assert sorted((r["ip_address"], r["prev_zip_code"] or "", r["zip_code"] or "", r["days"]) for r in changes.collect()) == [
        ("a", "", "3", 0), ("a", "1", "2", 0), ("a", "2", "", 2), ("b", "1", "4", 0)]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert not any(name in line for line in plan.splitlines() if "LogicalRDD" not in line for name in ("page_path", "referrer", "activity_session_id"))


def test_ip_stream_takes_all_arrived_files_in_one_batch(spark, tmp_path):
    """Each batch rewrites the stored views, so their number must not grow with the files."""
    views = _views(spark, [(f"ip{n % 3}", datetime(2024, 1, 1 + n), str(n % 5)) for n in range(20)])
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for wave in (0, 1):
        views.where(F.pmod(F.dayofmonth("view_time"), F.lit(2)) == wave).repartition(10).write.option("maxRecordsPerFile", 1).mode("append").parquet(source)
        found = ingest.track_ip_changes(spark, source, out, str(tmp_path / "checkpoint"))
        assert Store(spark, out).version() == wave + 1
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, stability.ip_metrics(stability.postal_changes(views)).collect()))
