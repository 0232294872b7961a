"""Invoice back-office operators: encoder and weekly invoice lines, exclusion
splits, approved-invoice selection, review-task change sets, purchase orders
and exchange rates.

All take their source tables as DataFrames (the CRM and pricing systems
that hold them are outside this library) and are plain joins, filters and
grouped aggregates.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.operators.latest import keep_one
from castlake.plans.billing import split_exclusions
from castlake.session import stage
from castlake.sources.versions import Store, merge_buckets, replace_keys

APPROVE_TO_BILL = "approve to bill"
OPPORTUNITY_CREATED = "Opportunity Created"
STALE_AFTER_DAYS = 30


def _one_each(items: DataFrame, kind: str, *keys: str, values: tuple[str, str]) -> DataFrame:
    """One row per key: priced items repeat the quantity and total of their line, so these are kept, not summed."""
    rows = keep_one(items.select(*keys, *values), keys, [F.col(value) for value in reversed(values)])
    return rows.select(F.lit(kind).alias("kind"), "*")


def encoder_invoice_lines(items: DataFrame, month_end: date, today: date,
                          per_device_accounts: list[str]) -> DataFrame:
    """Encoder invoice summary and detail lines, only once the calendar month
    has ended.  Per-device accounts have a line per encoder, other accounts one
    per label (rows with a total only); details add creative and ISCI.  Items
    carry the quantity and total of their whole line."""
    if today <= month_end:
        items = items.limit(0)
    per_device = F.col("crm_account_id").isin(*per_device_accounts) if per_device_accounts else F.lit(False)
    lines = []
    for rows, key in ((items.where(per_device), "encoder_id"), (items.where(~per_device & F.col("li_total").isNotNull()), "li_label")):
        lines += [_one_each(rows, "summary", "invoice_id", key, values=("li_quantity", "li_total")),
                  _one_each(rows, "detail", "invoice_id", key, "encoding_id", "isci", values=("li_quantity", "li_total"))]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), lines)


def weekly_invoice_lines(items: DataFrame) -> DataFrame:
    """Weekly summary lines by (invoice, broadcast week, category), detail
    lines by channel and ISCI, and exclusion lines for excluded items.  Items
    carry the quantity and total of their category's week."""
    billable, excluded = split_exclusions(items)
    week = ["invoice_id", "bcw_index", "category"]
    place = [*week, "affiliate", "callsign", "isci"]
    values = ("category_quantity", "category_total")
    lines = [_one_each(billable, "summary", *week, values=values), _one_each(billable, "detail", *place, values=values),
             _one_each(excluded, "exclusion", *place, "category_orig", "spot_estimate", "cable_estimate", "exclusion_type", "exclusion_task_id", values=values)]
    found = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), lines)
    return found.withColumnsRenamed({"category_quantity": "quantity", "category_total": "total"})


def approved_invoices(headers: DataFrame, lines: DataFrame, tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers (and their lines) whose review task says 'approve to bill' in
    any case and that have no opportunity yet; invoice ids compare as numbers."""
    approved = tasks.where(F.lower(F.trim("status")) == APPROVE_TO_BILL).select(
        F.col("invoice_id").try_cast("decimal(38,0)").alias("__id")).distinct()
    h = headers.where(F.col("opportunity_id").isNull()).withColumn(
        "__id", F.col("invoice_id").try_cast("decimal(38,0)"))
    picked = h.join(approved, "__id", "left_semi").drop("__id")
    return picked, lines.join(picked.select("invoice_id"), "invoice_id", "left_semi")


def opportunities_for(items: DataFrame, lines: DataFrame, crm_customers: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One CRM opportunity per invoice of ``lines``, named after the invoice's lowest account and the billed days.

    Its id comes from the invoice, so building it again never makes a second one.
    """
    accounts = items.groupBy("invoice_id").agg(F.min("crm_account_id").alias("crm_account_id"))
    names = crm_customers.groupBy("crm_account_id").agg(F.min_by("crm_account_name", "crm_id").alias("account"))
    totals = lines.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    name = F.concat(F.coalesce("account", F.lit("")), F.lit(f" - Monthly ({first_day} - {last_day})"))
    return totals.join(accounts, "invoice_id").join(names, "crm_account_id", "left").select(
        opportunity_id("invoice_id").alias("opportunity_id"), "invoice_id", name.alias("opportunity_name"), "lines", "quantity",
        F.col("amount").cast("decimal(28,4)").alias("amount"))


def opportunity_id(invoice: str) -> Column:
    return F.concat(F.lit("OPP-"), F.col(invoice).cast("string"))


def bill_approved_invoices(store: Store, items: DataFrame, crm_customers: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Turns every invoice approved for billing into an opportunity with its lines; returns the new opportunities.

    ``store`` holds ``invoices`` (invoice_id, opportunity_id) and ``tasks`` (task_id, invoice_id, status).  Opportunities,
    their lines, the invoices' new opportunity ids and the closed tasks are committed together, so after a stop
    either all of them are there or none, and a rerun creates no second opportunity.
    """
    billable, _ = split_exclusions(items.distinct())
    lines = billable.where(F.col("li_quantity").isNotNull()).groupBy("invoice_id", "li_label").agg(
        F.sum("li_quantity").alias("quantity"), F.sum(F.coalesce("li_total", F.lit(0).cast("decimal(18,4)"))).alias("amount"))
    tasks = store.read("tasks")
    picked, lines = approved_invoices(store.read("invoices"), lines, tasks)
    lines = stage(lines, "approved-lines")
    created = stage(opportunities_for(items, lines, crm_customers, first_day, last_day), "opportunities")
    billed = created.select("invoice_id", "opportunity_id")
    closed = tasks.where(F.lower(F.trim("status")) == APPROVE_TO_BILL).join(billed, "invoice_id", "left_semi").withColumn(
        "status", F.lit(OPPORTUNITY_CREATED))
    changes = (("opportunities", created, ["invoice_id"]), ("opportunity_lines", lines, ["invoice_id"]),
               ("invoices", picked.drop("opportunity_id").join(billed, "invoice_id").select(*picked.columns), ["invoice_id"]),
               ("tasks", closed.select(*tasks.columns), ["task_id"]))
    store.commit(*(merge_buckets(store, table, rows, "invoice_id", replace_keys(*keys)) for table, rows, keys in changes))
    return created


def task_feed(invoices: DataFrame, tasks: DataFrame, review_status: str = "Review") -> DataFrame:
    """Change set of review tasks: an insert for each invoice without a task,
    and a status update for tasks of adjusted ('Adjusted') or billed
    ('Billed') invoices whose status differs."""
    inserts = invoices.join(tasks.select("invoice_id"), "invoice_id", "left_anti").select(
        F.lit("insert").alias("action"), F.lit(None).cast("string").alias("task_id"), "invoice_id",
        F.lit(review_status).alias("status"),
        F.concat(F.lit("Review invoice "), F.col("invoice_id")).alias("subject"))
    wanted = (F.when(F.col("billed"), F.lit("Billed")).when(F.col("adjusted"), F.lit("Adjusted")))
    changes = tasks.join(invoices.select("invoice_id", "adjusted", "billed"), "invoice_id").withColumn("__s", wanted)
    updates = changes.where(F.col("__s").isNotNull() & ~F.col("__s").eqNullSafe(F.col("status"))).select(
        F.lit("update").alias("action"), "task_id", "invoice_id", F.col("__s").alias("status"), "subject")
    return inserts.unionByName(updates)


def active_purchase_orders(orders: DataFrame) -> DataFrame:
    """Active purchase orders with an integer format id, which the CRM keeps as a floating-point number."""
    return orders.where(F.coalesce("active", F.lit(False))).withColumn(
        "format_id", F.round("format_number").try_cast("bigint")).select(
        "po_id", "po_name", "crm_account_id", "crm_advertiser_id", "po_number", "po_type", "format_id", "start_date", "end_date")


def rates_asof(quotes: DataFrame, dates: DataFrame) -> DataFrame:
    """Rate per (currency, date) from the newest quote on or before the date;
    quotes give units per US dollar, so the rate is their inverse.  Each quote
    is valid until the next one, so the match is an equi-join on the days of
    its validity range (bounded by the gap between quotes and the last date
    asked for), and ``stale`` marks quotes more than 30 days old.  Of several
    quotes on one date the highest counts."""
    quotes = quotes.groupBy("currency", "quote_date").agg(F.max("quote").alias("quote"))
    w = Window.partitionBy("currency").orderBy("quote_date")
    ranges = quotes.withColumn("__next", F.lead("quote_date").over(w))
    horizon = dates.groupBy("currency").agg(F.max("date").alias("__last"))
    bounded = ranges.join(horizon, "currency")
    end = F.coalesce(F.date_sub("__next", 1), F.greatest("quote_date", "__last"))
    days = bounded.select("currency", "quote_date", "quote", F.explode(F.sequence("quote_date", end)).alias("date"))
    j = dates.join(days, ["currency", "date"], "left")
    return j.select("currency", "date", (F.lit(1.0) / F.col("quote")).alias("rate"), "quote_date",
                    (F.datediff("date", "quote_date") > STALE_AFTER_DAYS).alias("stale"))
