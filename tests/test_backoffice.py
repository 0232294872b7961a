"""Back-office operators on small hand-made tables, odd rows included."""

from __future__ import annotations

import datetime as dt

from castlake.plans import crm, invoicing
from castlake.sources import site


def test_approved_invoices_compare_ids_as_numbers(spark):
    headers = spark.createDataFrame([("007", None), ("8", None), ("9", "OPP9"), ("x", None)],
                                    "invoice_id string, opportunity_id string")
    tasks = spark.createDataFrame([("7", "Approve To Bill"), ("8", "review"), ("9", "approve to bill"),
                                   (None, "approve to bill")], "invoice_id string, status string")
    lines = spark.createDataFrame([("007", 1), ("8", 1)], "invoice_id string, line_no int")
    picked, picked_lines = invoicing.approved_invoices(headers, lines, tasks)
    assert [r[0] for r in picked.collect()] == ["007"]
    assert [tuple(r) for r in picked_lines.collect()] == [("007", 1)]


def test_task_feed_inserts_and_status_changes(spark):
    invoices = spark.createDataFrame([("A", False, False), ("B", True, False), ("C", False, True), ("D", False, True)],
                                     "invoice_id string, adjusted boolean, billed boolean")
    tasks = spark.createDataFrame([("t1", "B", "Review", "s"), ("t2", "C", "Billed", "s"), ("t3", "D", "Review", "s")],
                                  "task_id string, invoice_id string, status string, subject string")
    got = sorted((r["action"], r["invoice_id"], r["status"]) for r in invoicing.task_feed(invoices, tasks).collect())
    assert got == [("insert", "A", "Review"), ("update", "B", "Adjusted"), ("update", "D", "Billed")]


def test_rates_asof_fresh_and_stale(spark):
    quotes = spark.createDataFrame([("EUR", dt.date(2024, 1, 1), 0.5)], "currency string, quote_date date, quote double")
    dates = spark.createDataFrame([("EUR", dt.date(2024, 1, 31)), ("EUR", dt.date(2024, 2, 1)),
                                   ("EUR", dt.date(2023, 12, 31))], "currency string, date date")
    got = {r["date"]: (r["rate"], r["stale"]) for r in invoicing.rates_asof(quotes, dates).collect()}
    assert got[dt.date(2024, 1, 31)] == (2.0, False) and got[dt.date(2024, 2, 1)] == (2.0, True)
    assert got[dt.date(2023, 12, 31)] == (None, None)


def test_robots_and_sitemap_parsing(spark):
    # Site files made up for the test.
    robots = spark.createDataFrame([("https://a.example/robots.txt",
                                     "# note\nUser-agent: *\r\nDisallow: /cart # no\n\nSitemap: https://a.example/s.xml")],
                                   "url string, body string")
    got = [tuple(r) for r in site.robots_directives(robots).collect()]
    assert got == [("https://a.example/robots.txt", 2, "user-agent", "*"),
                   ("https://a.example/robots.txt", 3, "disallow", "/cart"),
                   ("https://a.example/robots.txt", 5, "sitemap", "https://a.example/s.xml")]
    sitemap = spark.createDataFrame([("https://a.example/s.xml",
                                      "<urlset><url><loc> https://a.example/p </loc><lastmod>2024-05-01T10:00:00Z</lastmod>"
                                      "</url><url><loc>https://a.example/q</loc></url></urlset>")], "url string, body string")
    got = sorted((r["loc"], r["lastmod"]) for r in site.sitemap_urls(sitemap).collect())
    assert got == [("https://a.example/p", dt.date(2024, 5, 1)), ("https://a.example/q", None)]


def test_attributes_json_keeps_null_fields(spark):
    df = spark.createDataFrame([(1, [("a", "x"), ("b", None)])], "id int, attributes array<struct<k:string,v:string>>")
    got = crm.attributes_to_json(df).collect()[0]["attributes_json"]
    assert got == '{"k":"a","v":"x"}, {"k":"b","v":null}'


def test_invoice_lines_give_a_repeated_total_once(spark):
    from decimal import Decimal
    kind = ("invoice_id string, crm_account_id string, encoder_id long, li_label string, encoding_id long, isci string, li_quantity long, li_total decimal(18,4)")
    item = lambda invoice, account, encoder, label, creative, quantity, total: (invoice, account, encoder, label, creative, f"I{creative}", quantity, total and Decimal(total))
    items = spark.createDataFrame([item("A", "dev", 1, "x", 1, 2, 30), item("A", "dev", 1, "y", 2, 2, 30), item("A", "dev", 1, "y", 2, 2, 30),
                                   item("B", "lab", 1, "x", 1, 2, 40), item("B", "lab", 2, "x", 1, 2, 40), item("B", "lab", 2, "z", 3, 1, None)], kind)
    lines = lambda today: sorted(tuple(str(value) for value in (row["kind"], row["invoice_id"], row["encoder_id"], row["li_label"], row["encoding_id"], row["li_quantity"], row["li_total"]))
                                 for row in invoicing.encoder_invoice_lines(items, dt.date(2024, 6, 30), today, ["dev"]).collect())
    assert lines(dt.date(2024, 7, 1)) == [
        ("detail", "A", "1", "None", "1", "2", "30.0000"), ("detail", "A", "1", "None", "2", "2", "30.0000"), ("detail", "B", "None", "x", "1", "2", "40.0000"),
        ("summary", "A", "1", "None", "None", "2", "30.0000"), ("summary", "B", "None", "x", "None", "2", "40.0000")]
    assert lines(dt.date(2024, 6, 30)) == []


def test_weekly_lines_give_a_repeated_total_once(spark):
    kind = ("invoice_id string, bcw_index double, category string, category_orig string, affiliate string, callsign string, isci string, spot_estimate string, "
            "cable_estimate string, category_quantity long, category_total double, excluded boolean, exclusion_details struct<exclusion_type: string, exclusion_task_id: string>")
    item = lambda call, isci, quantity, total, why=None: ("A", 2024.22, "spot", "auto", "AFF", call, isci, None, None, quantity, total, bool(why), why and (why, "T1"))
    items = spark.createDataFrame([item("K1", "a", 3, 9.0), item("K1", "a", 3, 9.0), item("K2", "b", 3, 9.0), item("K1", "a", 1, 2.0, "manual")], kind)
    found = sorted((row["kind"], row["callsign"] or "", row["quantity"], row["total"], row["exclusion_type"]) for row in invoicing.weekly_invoice_lines(items).collect())
    assert found == [("detail", "K1", 3, 9.0, None), ("detail", "K2", 3, 9.0, None), ("exclusion", "K1", 1, 2.0, "manual"), ("summary", "", 3, 9.0, None)]
