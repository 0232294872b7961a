"""Billing: what each account is invoiced for a broadcast month.

Pricing rules live outside this library, so invoice operators start from
priced items (``invoice_id, crm_account_id, crm_advertiser_id, isci,
li_quantity, li_price, li_total``).  Everything per invoice is a grouped
aggregate keyed by invoice_id; "first row" annotations are grouped minimums
joined back, so no invoice is ever sorted whole in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.functions import calendar as cal
from castlake.operators.latest import current_airings, current_creatives
from castlake.plans.creatives import creative_dimension
from castlake.session import stage
from castlake.sources.lake import replace_table
from castlake.sources.tables import Tables
from castlake.sources.versions import Store, merge_buckets, replace_keys

DEFAULT_CURRENCY = "USD"
MINIMUM_LABEL = "Monthly Minimum Adjustment"
MAXIMUM_LABEL = "Monthly Maximum Adjustment"
ACCOUNT_LEVEL = "account"


def in_broadcast_month(df: DataFrame, ts: str, year: int, month: int) -> DataFrame:
    week = cal.broadcast_week(F.col(ts))
    return df.where((week["bcm_year"] == year) & (week["bcm_month"] == month))


def rule_terms(rules: DataFrame) -> DataFrame:
    """Billing terms per advertiser; currency upper-cased, trimmed, USD when null."""
    return rules.select("crm_advertiser_id", "crm_advertiser_name",
                        F.coalesce(F.upper(F.trim("currency")), F.lit(DEFAULT_CURRENCY)).alias("currency"),
                        "billing_type", "min_value", "max_value", "min_applied_at")


def billing_master_rows(t: Tables, year: int, month: int, loadable_only: bool = False) -> DataFrame:
    """One row per current airing of the broadcast month with its creative's
    account, advertiser and rate-card terms (clones not expanded);
    ``loadable_only`` leaves out airings without a loadable creative."""
    a = in_broadcast_month(current_airings(t.detections, ["encoding_id", "date_time", "broadcaster_id"]),
                           "date_time", year, month).select(
        "occurrence_id", "encoding_id", "date_time", "broadcaster_id")
    dim = creative_dimension(t).select("encoding_id", "crm_account_id", "crm_advertiser_id", "isci", "rate_card_id")
    terms = rule_terms(t.advertiser_rules).drop("crm_advertiser_name")
    out = a.join(dim, "encoding_id", "inner" if loadable_only else "left").join(terms, "crm_advertiser_id", "left")
    return out.withColumn("currency", F.coalesce("currency", F.lit(DEFAULT_CURRENCY))).select(
        "occurrence_id", "encoding_id", "date_time", "broadcaster_id", "crm_account_id", "crm_advertiser_id",
        "isci", "rate_card_id", "currency", "billing_type", "min_value", "max_value", "min_applied_at")


def detection_summary_rows(t: Tables, satellites: DataFrame | None = None) -> DataFrame:
    """Airings per broadcast month, account, advertiser and format, counting
    satellite airings; formats and customers must both be live."""
    if satellites is None:
        satellites = t.channels.where(F.col("is_cable")).select("broadcaster_id")
    sat = satellites.select("broadcaster_id").distinct().withColumn("__sat", F.lit(True))
    live_formats = t.formats.where(~F.col("deleted")).select("format_id", "customer_id")
    live_customers = t.customers.where(~F.col("deleted")).select("customer_id")
    dim = (creative_dimension(t).select("encoding_id", "format_id", "crm_account_id", "crm_advertiser_id")
           .join(live_formats, "format_id").join(live_customers, "customer_id"))
    a = current_airings(t.detections, ["encoding_id", "broadcaster_id", "date_time"])
    week = cal.broadcast_week(F.col("date_time"))
    rows = (a.join(dim, "encoding_id").join(sat, "broadcaster_id", "left")
            .withColumns({"bcm_year": week["bcm_year"], "bcm_month": week["bcm_month"]}))
    keys = ["bcm_year", "bcm_month", "crm_account_id", "crm_advertiser_id", "format_id"]
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("airings"),
                                  F.count_if(F.col("__sat").isNotNull()).alias("satellite_airings"))
    return out.withColumn("any_satellite", F.col("satellite_airings") > 0)


def summary_with_totals(summary: DataFrame, year: int, month: int) -> DataFrame:
    """Six totals per summary row of one month (the filter comes first):
    by advertiser, format and account, each with and without satellites.
    The summary is already aggregated, so these windows are small."""
    s = summary.where((F.col("bcm_year") == year) & (F.col("bcm_month") == month))
    no_sat = F.col("airings") - F.col("satellite_airings")
    cols = {}
    for name, key in (("adv", "crm_advertiser_id"), ("fmt", "format_id"), ("acct", "crm_account_id")):
        w = Window.partitionBy(key)
        cols[f"{name}_total"] = F.sum("airings").over(w)
        cols[f"{name}_total_no_sat"] = F.sum(no_sat).over(w)
    return s.withColumns(cols)


def partition_totals_rows(summary: DataFrame, year: int, month: int) -> DataFrame:
    return summary_with_totals(summary, year, month).select(
        "crm_account_id", "crm_advertiser_id", "format_id", "airings", "adv_total", "adv_total_no_sat", "fmt_total",
        "fmt_total_no_sat", "acct_total", "acct_total_no_sat")


def account_names(crm_customers: DataFrame) -> DataFrame:
    """One name per CRM account: the crm_account_name of its lowest crm_id row."""
    best = crm_customers.where(F.col("crm_account_id").isNotNull()).groupBy("crm_account_id").agg(
        F.min(F.struct("crm_id", "crm_account_name")).alias("__a"))
    return best.select("crm_account_id", F.col("__a.crm_account_name").alias("crm_account_name"))


def monthly_invoice_lines(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Summary lines per (invoice, advertiser) and detail lines per item."""
    names = rules.select("crm_advertiser_id", F.col("crm_advertiser_name").alias("li_label"))
    labelled = items.join(names, "crm_advertiser_id", "left")
    summary = labelled.groupBy("invoice_id", "crm_advertiser_id", "li_label").agg(
        F.sum("li_quantity").alias("li_quantity"), F.sum("li_total").cast("decimal(18,4)").alias("li_total"))
    summary = summary.select(F.lit("summary").alias("kind"), "invoice_id", "crm_advertiser_id",
                             F.lit(None).cast("string").alias("isci"), "li_label", "li_quantity",
                             F.lit(None).cast("decimal(18,4)").alias("li_price"), "li_total")
    detail = labelled.select(F.lit("detail").alias("kind"), "invoice_id", "crm_advertiser_id", "isci", "li_label",
                             "li_quantity", "li_price", "li_total")
    return summary.unionByName(detail)


def min_max_adjustments(items: DataFrame, rules: DataFrame) -> DataFrame:
    """One line lifting an invoice to its account-level minimum, or, only when
    it has no minimum, cutting it to its maximum.  A null or 0 limit means none."""
    terms = rules.where(F.lower(F.trim("min_applied_at")) == ACCOUNT_LEVEL).select(
        "crm_advertiser_id", "min_value", "max_value")
    raw = items.groupBy("invoice_id").agg(F.sum("li_total").alias("raw_total"))
    limits = (items.select("invoice_id", "crm_advertiser_id").distinct().join(terms, "crm_advertiser_id")
              .groupBy("invoice_id").agg(F.max("min_value").alias("__min"),
                                         F.min(F.when(F.col("max_value") != 0, F.col("max_value"))).alias("__max")))
    j = raw.join(limits, "invoice_id", "left")
    has_min = F.col("__min").isNotNull() & (F.col("__min") != 0)
    has_max = F.col("__max").isNotNull()
    lift = has_min & (F.col("__min") > F.col("raw_total"))
    cut = ~has_min & has_max & (F.col("__max") < F.col("raw_total"))
    money = "decimal(18,4)"
    out = j.where(lift | cut).select(
        "invoice_id", F.when(lift, F.lit(MINIMUM_LABEL)).otherwise(F.lit(MAXIMUM_LABEL)).alias("li_label"),
        F.lit(1).cast("bigint").alias("li_quantity"),
        F.when(lift, F.col("__min") - F.col("raw_total")).otherwise(F.col("__max") - F.col("raw_total"))
        .cast(money).alias("li_price"),
        F.col("raw_total").cast(money).alias("raw_total"))
    return out


def invoice_totals(items: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Grand quantity and amount (adjustment included) and airings per invoice."""
    base = items.groupBy("invoice_id").agg(F.sum("li_quantity").alias("total_airings"),
                                           F.sum("li_total").alias("__total"))
    adj = adjustments.select("invoice_id", F.col("li_quantity").alias("__aq"), F.col("li_price").alias("__ap"))
    j = base.join(adj, "invoice_id", "left")
    return j.select("invoice_id",
                    (F.col("total_airings") + F.coalesce("__aq", F.lit(0).cast("bigint"))).alias("grand_quantity"),
                    (F.col("__total") + F.coalesce("__ap", F.lit(0).cast("decimal(18,4)"))).cast("decimal(18,4)")
                    .alias("grand_total"), "total_airings")


def invoice_accounts(items: DataFrame, crm_customers: DataFrame) -> DataFrame:
    inv = items.select("invoice_id", "crm_account_id").distinct()
    return inv.join(account_names(crm_customers), "crm_account_id", "left")


def invoice_manifest(items: DataFrame, crm_customers: DataFrame, period: str, kind: str = "monthly",
                     title: str = "Monthly", manager: str = "unassigned") -> DataFrame:
    """Safe workbook name and two delivery paths per invoice; characters other
    than Unicode letters, digits, '_', '-' and '.' become '_'."""
    inv = invoice_accounts(items, crm_customers)
    raw = F.concat(F.lit(f"invoice_{period}_"), F.col("crm_account_name"), F.lit(f"_{title}_"),
                   F.col("invoice_id"), F.lit(".xlsx"))
    name = F.regexp_replace(raw, r"[^\p{L}\p{Nd}_.\-]", "_")
    return inv.select("invoice_id", name.alias("file_name")).select(
        "invoice_id", "file_name",
        F.concat(F.lit(f"invoices/{period}/{kind}/"), F.col("file_name")).alias("path"),
        F.concat(F.lit(f"invoices/{period}/for_csms/{manager}/{kind}/"), F.col("file_name")).alias("csm_path"))


def opportunity_export(items: DataFrame, rules: DataFrame, crm_customers: DataFrame, adjustments: DataFrame,
                       totals: DataFrame, first_day: str, last_day: str, title: str = "Monthly") -> DataFrame:
    """CRM opportunity header per invoice and one line per (invoice, line
    description), adjustment included; equal descriptions are summed."""
    heads = invoice_accounts(items, crm_customers).join(totals, "invoice_id").select(
        F.lit("header").alias("kind"), "invoice_id",
        F.format_string(f"%s - {title} ({first_day} - {last_day})", F.col("crm_account_name")).alias("name_or_desc"),
        F.lit(None).cast("bigint").alias("quantity"), F.col("grand_total").alias("amount"))
    lines = monthly_invoice_lines(items, rules).where(F.col("kind") == "summary").select(
        "invoice_id", F.col("li_label").alias("name_or_desc"), F.col("li_quantity").alias("quantity"),
        F.col("li_total").alias("amount"))
    adj = adjustments.select("invoice_id", F.col("li_label").alias("name_or_desc"),
                             F.col("li_quantity").alias("quantity"), F.col("li_price").alias("amount"))
    summed = lines.unionByName(adj).groupBy("invoice_id", "name_or_desc").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").cast("decimal(18,4)").alias("amount"))
    return heads.unionByName(summed.select(F.lit("line").alias("kind"), "invoice_id", "name_or_desc",
                                           "quantity", "amount"))


def annotate_invoice_detail(items: DataFrame) -> DataFrame:
    """Detail rows with the advertiser's ISCI count on its first row and the
    invoice total on the invoice's first row (order: advertiser, isci, nulls
    last); other rows hold nulls.  First rows come from grouped minimums."""
    def order(*cols):
        return F.struct(*[x for c in cols for x in (F.col(c).isNull().alias(f"{c}_n"), F.col(c))])

    adv_first = items.groupBy("invoice_id", "crm_advertiser_id").agg(
        F.count(F.lit(1)).alias("__n"), F.min(order("isci")).alias("__first_isci"))
    inv_first = items.groupBy("invoice_id").agg(
        F.sum("li_total").alias("__sum"), F.min(order("crm_advertiser_id", "isci")).alias("__first"))
    j = (items.join(adv_first, ["invoice_id", "crm_advertiser_id"], "left")
         .join(inv_first, "invoice_id", "left"))
    is_adv_first = F.col("isci").eqNullSafe(F.col("__first_isci.isci"))
    is_inv_first = (F.col("crm_advertiser_id").eqNullSafe(F.col("__first.crm_advertiser_id"))
                    & F.col("isci").eqNullSafe(F.col("__first.isci")))
    return j.select("invoice_id", "crm_advertiser_id", "isci", "li_total",
                    F.when(is_adv_first, F.col("__n")).alias("isci_count"),
                    F.when(is_inv_first, F.col("__sum")).cast("decimal(18,4)").alias("invoice_total"))


def run_monthly_billing(store: Store, root: str, items: DataFrame, year: int, month: int) -> DataFrame:
    """Month-end billing run into the tables of ``store``.

    Replaces the month's billing snapshot, the month in the airing archive
    and the month's detection summary with partition totals; replaces by
    invoice_id the invoice lines, adjustments, totals, manifest and
    opportunity change set, and drops the month's invoices that ``items`` no
    longer holds.  All tables change in one commit, and rerunning the
    month leaves the same tables.  Returns one row per invoice.
    """
    spark, t = store.spark, Tables(store.spark, root)
    items = stage(items, "billing-items")
    period = f"{year:04d}-{month:02d}"
    archive = current_airings(t.detections).where(
        (F.year("date_time") == year) & (F.month("date_time") == month)).select(
        "occurrence_id", "encoding_id", "date_time", "last_updated")
    current = items.select("invoice_id").distinct()
    monthly = {"billing_snapshot": billing_master_rows(t, year, month), "airing_archive": archive, "invoices": current,
               "detection_summary": summary_with_totals(detection_summary_rows(t), year, month)}
    rules = t.advertiser_rules
    first_day = f"{period}-01"
    last_day = spark.range(1).select(F.last_day(F.make_date(F.lit(year), F.lit(month), F.lit(1)))).first()[0]
    adjustments = min_max_adjustments(items, rules)
    totals = invoice_totals(items, adjustments)
    outputs = {
        "invoice_lines": monthly_invoice_lines(items, rules),
        "adjustments": adjustments,
        "invoice_totals": totals,
        "manifest": invoice_manifest(items, t.crm_customers, period),
        "opportunities": opportunity_export(items, rules, t.crm_customers, adjustments, totals, first_day,
                                            str(last_day)),
    }
    billed = current
    if store.holds("invoices"):
        billed = stage(current.union(store.read("invoices", [period])).distinct(), "billed-invoices")
    store.commit(*(store.put(name, rows, F.lit(period), gone=[period]) for name, rows in monthly.items()),
                 *(merge_buckets(store, name, rows, "invoice_id", replace_keys("invoice_id", gone=billed), billed)
                   for name, rows in outputs.items()))
    tot = store.read("invoice_totals")
    adj = store.read("adjustments").select("invoice_id", F.col("li_price").alias("adjustment"))
    man = store.read("manifest").select("invoice_id", "file_name")
    return (tot.join(current, "invoice_id", "left_semi").join(adj, "invoice_id", "left")
            .join(man, "invoice_id", "left")
            .select("invoice_id", "grand_quantity", "grand_total", "total_airings", "adjustment", "file_name"))


def split_exclusions(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(billable, excluded) items; excluded rows gain exclusion_type and
    exclusion_task_id unpacked from ``exclusion_details``."""
    billable = items.where(~F.coalesce(F.col("excluded"), F.lit(False))).drop("exclusion_details")
    excluded = items.where(F.coalesce(F.col("excluded"), F.lit(False))).withColumns({
        "exclusion_type": F.col("exclusion_details.exclusion_type"),
        "exclusion_task_id": F.col("exclusion_details.exclusion_task_id")}).drop("exclusion_details")
    return billable, excluded


def snapshot_billing_month(spark: SparkSession, root: str, table: str, year: int, month: int) -> DataFrame:
    """Replace the named working table by one broadcast month of rated airings and read it by name."""
    replace_table(spark, billing_master_rows(Tables(spark, root), year, month, loadable_only=True), table)
    return spark.table(table)


# ---------------------------------------------------------------- queries

def billing_month_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The billing working table after May and then June 2024 were loaded into it."""
    snapshot_billing_month(spark, root, "billing_month", 2024, 5)
    return snapshot_billing_month(spark, root, "billing_month", 2024, 6)


def billing_master(spark: SparkSession, root: str, year: int = 2024, month: int = 6) -> DataFrame:
    """Airings of one broadcast month with account, advertiser and terms."""
    return billing_master_rows(Tables(spark, root), year, month)


def detection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Airings per broadcast month, account, advertiser and format, with
    satellite counts (satellites: cable channels)."""
    return detection_summary_rows(Tables(spark, root))


def partition_totals(spark: SparkSession, root: str, year: int = 2024, month: int = 6) -> DataFrame:
    """Detection-summary rows of one month with six partition totals."""
    return partition_totals_rows(detection_summary_rows(Tables(spark, root)), year, month)


def exclusion_report(items: DataFrame) -> DataFrame:
    """Items, airings and amount per invoice, billable or excluded, and exclusion type.

    Copies of an item count once; an item is excluded only where it says so, and only then has a type.
    """
    excluded = F.coalesce("excluded", F.lit(False))
    rows = items.select("item_id", "invoice_id", excluded.alias("excluded"), "airings", "li_total",
                        F.when(excluded, F.col("exclusion_details.exclusion_type")).alias("exclusion_type")).distinct()
    amount = F.sum(F.coalesce("li_total", F.lit(0).cast("decimal(18,4)")))
    return rows.groupBy("invoice_id", "excluded", "exclusion_type").agg(
        F.count(F.lit(1)).alias("items"), F.sum("airings").alias("airings"), amount.alias("amount"))


def invoice_exclusion_report(spark: SparkSession, root: str) -> DataFrame:
    """Billable versus excluded airings and amounts of every invoice."""
    return exclusion_report(Tables(spark, root).invoice_items)


def unbilled_airings(t: Tables) -> DataFrame:
    """Current airings that no invoice will carry, with the first reason that applies and their creative's customer."""
    airings = current_airings(t.detections, ["encoding_id", "date_time"])
    creatives = current_creatives(t.encodings, ["format_id"]).join(
        t.formats.select("format_id", "customer_id"), "format_id", "left").select("encoding_id", "customer_id", F.lit(True).alias("__known"))
    loaded = creative_dimension(t).select("encoding_id", "crm_account_id", "crm_advertiser_id", F.lit(True).alias("__loaded"))
    reason = (F.when(F.col("__known").isNull(), "no creative").when(F.col("__loaded").isNull(), "not loadable")
              .when(F.col("crm_account_id").isNull(), "no account").when(F.col("crm_advertiser_id").isNull(), "no advertiser"))
    return (airings.join(creatives, "encoding_id", "left").join(loaded, "encoding_id", "left")
            .withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("occurrence_id", "encoding_id", "date_time", "reason", "customer_id"))


def unbilled_airing_report(spark: SparkSession, root: str) -> DataFrame:
    """Unbilled airings by broadcast month, reason and customer, so that accounts and rules are fixed before billing."""
    week = cal.broadcast_week(F.col("date_time"))
    return unbilled_airings(Tables(spark, root)).groupBy(
        week["bcm_year"].alias("bcm_year"), week["bcm_month"].alias("bcm_month"), "reason", "customer_id").agg(
        F.count(F.lit(1)).alias("airings"), F.count_distinct("encoding_id").alias("creatives"))


def late_airings(t: Tables, delay_days: int = 7) -> DataFrame:
    """Airings per invoice group as billed and as they are now.

    Returns bcm_year, bcm_month, encoding_id, occurrence_id (null for airings that are the same then and now),
    billed and now (counts).  A month is billed ``delay_days`` after the Monday that follows its last Sunday, from the
    versions known by then.  Only airings with a version that came after the billing of a month they have been in are
    looked at one by one.
    """
    week = cal.broadcast_week(F.col("date_time"))
    last_day = F.last_day(week["bcw_end"])
    billing = F.date_add(last_day, 2 + delay_days - F.dayofweek(last_day)).cast("timestamp")
    versions = t.detections.select("occurrence_id", "last_updated", "encoding_id", last_day.alias("month"), billing.alias("bill"))
    newest = F.max(F.struct("last_updated", "encoding_id", "month")).alias("row")
    airings = stage(versions.groupBy("occurrence_id").agg(newest, F.min("bill").alias("first_bill")).withColumn(
        "late", F.col("row.last_updated") >= F.col("first_bill")), "newest-airings")
    moved = stage(versions.join(airings.where("late").select("occurrence_id"), "occurrence_id", "left_semi").distinct(), "late-airings")
    months = moved.select("occurrence_id", F.col("month").alias("billed_month"), F.col("bill").alias("__bill")).distinct()
    billed = (moved.join(months, "occurrence_id").where("last_updated < __bill").groupBy("occurrence_id", "billed_month").agg(newest)
              .where("row.month = billed_month"))
    count = lambda rows, then, now, id: rows.select(
        F.year("row.month").alias("bcm_year"), F.month("row.month").alias("bcm_month"), "row.encoding_id", id.alias("occurrence_id"),
        F.lit(then).cast("long").alias("billed"), F.lit(now).cast("long").alias("now"))
    same = count(airings.where("not late"), 1, 1, F.lit(None).cast("long")).groupBy("bcm_year", "bcm_month", "encoding_id", "occurrence_id").agg(
        F.sum("billed").alias("billed"), F.sum("now").alias("now"))
    return same.unionByName(count(billed, 1, 0, F.col("occurrence_id"))).unionByName(
        count(airings.where("late"), 0, 1, F.col("occurrence_id")))


def late_airing_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Invoice groups whose airings are no longer those that were billed, to correct invoices already sent."""
    t = Tables(spark, root)
    dim = creative_dimension(t).select("encoding_id", "crm_account_id", "crm_advertiser_id", "isci").where(
        F.col("crm_account_id").isNotNull() & F.col("crm_advertiser_id").isNotNull())
    group = ["bcm_year", "bcm_month", "crm_account_id", "crm_advertiser_id", "isci"]
    airings = late_airings(t).join(dim, "encoding_id").groupBy(*group, "occurrence_id").agg(F.sum("billed").alias("billed"), F.sum("now").alias("now"))
    return airings.groupBy(*group).agg(
        F.sum("billed").alias("billed_airings"), F.sum("now").alias("current_airings"),
        F.sum(F.greatest(F.col("now") - F.col("billed"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("billed") - F.col("now"), F.lit(0))).alias("removed")).where("added > 0 or removed > 0")
