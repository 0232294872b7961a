"""Jobs that change several tables at once: stopped, restarted and run again."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from castlake.plans import airings, crm, erasure, invoicing
from castlake.sources.tables import Tables
from castlake.sources.versions import Store, bucket
from tests.compare import assert_same_rows, rows_of_spark
from tests.test_versions import Stop, stop_at

UTC = dt.timezone.utc


def test_incremental_fact_equals_a_full_load(spark, sf001, tmp_path, monkeypatch):
    t, store = Tables(spark, sf001), Store(spark, str(tmp_path))
    early = F.col("last_updated").isNull() | (F.col("last_updated") < F.lit(dt.datetime(2025, 1, 25, tzinfo=UTC)))
    airings.store_fact(store, SimpleNamespace(detections=t.detections.where(early), encodings=t.encodings.where(early), channels=t.channels, geos=t.geos))
    computed, real = [], airings.month_fact

    def counted(tables, month):
        computed.append(month)
        return real(tables, month)

    monkeypatch.setattr(airings, "month_fact", counted)
    months = airings.outdated_months(store, t)
    assert 2 < len(months) < len(store.parts(airings.FACT))
    with monkeypatch.context() as patched:
        stop_at(patched, 4)  # two months lie there whole
        with pytest.raises(Stop):
            airings.update_fact(store, t)
    assert store.version() == 1
    files = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    changed = airings.update_fact(store, t).collect()
    assert changed and {f"{row['year']}-{row['month']:02d}" for row in changed} <= set(months)
    assert all(row["rows_after"] == row["rows_before"] + row["added"] - row["removed"] for row in changed)
    assert all(path.stat().st_mtime_ns == time for path, time in files.items() if path.exists())
    assert_same_rows(rows_of_spark(store.read(airings.FACT)), rows_of_spark(airings.airing_fact(t)), "fact")
    assert airings.update_fact(store, t).count() == 0


def test_one_changed_airing_reloads_one_month(spark, sf001, tmp_path):
    t, store = Tables(spark, sf001), Store(spark, str(tmp_path))
    airings.store_fact(store, t)
    last = t.detections.agg(F.max("last_updated")).first()[0]
    one = t.detections.where("month(date_time) = 5").limit(1).withColumn("last_updated", F.lit(last) + F.expr("INTERVAL 1 DAY")).withColumn("tv_show_id", F.lit(-1).cast("long"))
    newer = SimpleNamespace(detections=t.detections.where(F.col("last_updated") < F.lit(last)).unionByName(one), encodings=t.encodings.limit(0), channels=t.channels, geos=t.geos)
    assert airings.outdated_months(store, newer) == ["2024-05"]


def test_approved_invoices_become_one_opportunity_each(spark, tmp_path, monkeypatch):
    kind = ("item_id long, invoice_id long, crm_account_id string, li_label string, li_quantity long, li_total decimal(18,4), excluded boolean, "
            "exclusion_details struct<exclusion_type: string, exclusion_task_id: string>")
    from decimal import Decimal
    item = lambda id, invoice, label, quantity, total, excluded=None: (id, invoice, "acct", label, quantity, total and Decimal(total), excluded, None)
    rows = [item(1, 7, "a", 2, 5), item(1, 7, "a", 2, 5), item(2, 7, None, 1, None), item(3, 7, "x", 4, 9, True), item(4, 8, "a", 1, 1), item(5, 9, "a", None, 1)]
    items = spark.createDataFrame(rows, kind)
    accounts = spark.createDataFrame([("c2", "acct", "Second"), ("c1", "acct", "First")], "crm_id string, crm_account_id string, crm_account_name string")
    for step in (0, 1, 4, 8, 9):
        store = Store(spark, str(tmp_path / str(step)))
        store.commit(
            store.put("tasks", spark.createDataFrame([("t1", 7, "Approve to Bill"), ("t2", 7, "Review"), ("t3", 8, "Review"), ("t4", 9, "approve to bill")],
                                                     "task_id string, invoice_id long, status string"), bucket("invoice_id")),
            store.put("invoices", spark.createDataFrame([(7, None), (8, None), (9, None)], "invoice_id long, opportunity_id string"), bucket("invoice_id")))
        bill = lambda: invoicing.bill_approved_invoices(store, items, accounts, "2024-06-01", "2024-06-30").collect()
        if step:
            with monkeypatch.context() as patched:
                stop_at(patched, step)
                with pytest.raises(Stop):
                    bill()
            assert not store.holds("opportunities")
        assert [tuple(row) for row in bill()] == [("OPP-7", 7, "First - Monthly (2024-06-01 - 2024-06-30)", 2, 3, Decimal(5))]
        assert bill() == [] and store.read("opportunities").count() == 1 and store.read("opportunity_lines").count() == 2
        assert {row["task_id"]: row["status"] for row in store.read("tasks").collect()} == {
            "t1": "Opportunity Created", "t2": "Review", "t3": "Review", "t4": "approve to bill"}
        assert {tuple(row) for row in store.read("invoices").collect()} == {(7, "OPP-7"), (8, None), (9, None)}


def test_format_sync_converges_and_keeps_rejects(spark, tmp_path):
    old, new = dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2024, 5, 1, tzinfo=UTC)
    formats = spark.createDataFrame([(1, "one", 10, new), (2, "two", 20, new), (3, "three", 10, old), (4, "four", None, old), (5, "five", 30, new)],
                                    "format_id long, format_name string, customer_id long, last_updated timestamp")
    customers = spark.createDataFrame([("A", 10), ("B", 20), ("C", 20), ("D", None)], "crm_id string, customer_id long")
    copy = spark.createDataFrame([("F1", 1, "was", 10, None, old), ("F3", 3, "three", 10, None, old), ("F4", 4, "four", None, None, old)],
                                 "crm_id string, format_id long, format_name string, customer_id long, crm_customer_id string, last_updated timestamp")
    listed = spark.createDataFrame([(1,), (2,), (2,), (4,), (99,)], "format_id long")
    store = Store(spark, str(tmp_path))
    store.commit(store.put("crm_formats", copy))
    sync = lambda: sorted((row["action"], row["crm_id"], row["format_id"], row["crm_customer_id"]) for row in crm.sync_formats(store, formats, listed, customers).collect())
    assert sync() == [("insert", None, 2, None), ("link", "F3", 3, "A"), ("update", "F1", 1, "A")]
    assert sync() == []
    late = spark.createDataFrame([("insert", None, 1), ("update", "gone", 3), ("update", "F3", 3)], "action string, crm_id string, format_id long").select(
        "*", F.lit("x").alias("format_name"), F.lit(1).cast("long").alias("customer_id"), F.lit("L").alias("crm_customer_id"), F.lit(new).alias("last_updated"))
    applied, rejects = crm.apply_format_changes(store.read("crm_formats"), late)
    assert sorted((row["action"], row["format_id"]) for row in rejects.collect()) == [("insert", 1), ("update", 3)] and applied.count() == 4


def test_erasure_follows_sessions_and_clicks(spark, tmp_path):
    day = dt.datetime(2024, 3, 5, tzinfo=UTC)
    visits = "activity_session_id string, ip_address string, gclid string, created_time timestamp"
    tables = {
        "web_sessions": spark.createDataFrame([("s1", "ip1", "g1", day), ("s2", "ip2", "g2", day), (None, "ip1", None, day), ("s1", "ip3", "g3", day + dt.timedelta(40))], visits),
        "response_sessions": spark.createDataFrame([("s9", "ip9", "g9", day)], visits),
        "pageviews": spark.createDataFrame([("s1", "ip5", day), ("s2", "ip2", day), (None, "ip2", day)], "activity_session_id string, ip_address string, view_time timestamp"),
        "ad_clicks": spark.createDataFrame([("g1", day.date()), ("g2", day.date()), (None, day.date()), ("g3", day.date())], "click_view_gclid string, segments_date date"),
        "calls": spark.createDataFrame([("g3", day), ("G1", day), (None, day)], "gclid string, start_time_utc timestamp")}
    store = Store(spark, str(tmp_path))
    store.commit(*(store.put(name, table, erasure.month_of(name)) for name, table in tables.items()))
    asked = spark.createDataFrame([("ip1",), ("ip1",), (None,)], "ip_address string")
    assert sorted(map(tuple, erasure.erase_visitors(store, asked).collect())) == [
        ("ad_clicks", 2024, 3, 2, 2), ("calls", 2024, 3, 1, 2), ("pageviews", 2024, 3, 1, 2), ("web_sessions", 2024, 3, 2, 1), ("web_sessions", 2024, 4, 1, 0)]
    assert [row["activity_session_id"] for row in store.read("web_sessions").collect()] == ["s2"] and store.read("response_sessions").count() == 1
    assert erasure.erase_visitors(store, asked).count() == 0
