"""Creative dimension: which advertiser and account owns each watermarked ad.

Pipeline: current creatives -> identifiers from attribute chains or the
fixed-width description -> format, customer and CRM account lookups ->
advertiser rule waterfall -> segment group and length -> partitioned table.

Lookup tables (formats, customers, CRM rows, rules) are small dimensions;
Spark broadcasts them when its size estimate is under the broadcast threshold
and falls back to a shuffle join otherwise.  The creative side is never
duplicated: each lookup is first reduced to one row per join key.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.functions import creative as cf
from castlake.functions.conform import stamp_audit, conform_timestamps
from castlake.operators.chains import chain_roots
from castlake.operators.latest import current_creatives
from castlake.operators.rules import WINNER_FIELDS, advertiser_changes, explode_code_list, match_advertisers
from castlake.session import scratch_path, stage
from castlake.sources.tables import Tables
from castlake.sources.versions import Store, merge_buckets, replace_keys

LOADABLE_STATUS = "encoded"


def is_loadable(df: DataFrame) -> DataFrame:
    """Creatives with status 'encoded' (any case, padded) and a real format."""
    return df.where((F.lower(F.trim(F.col("status"))) == LOADABLE_STATUS)
                    & (F.col("format_id") != 0))


def with_identifiers(creatives: DataFrame) -> DataFrame:
    return creatives.withColumns(cf.creative_identifiers())


def customer_accounts(crm_customers: DataFrame) -> DataFrame:
    """One CRM account per customer: the lowest non-null crm_account_id and the
    name on that CRM row."""
    rows = crm_customers.where(F.col("customer_id").isNotNull() & F.col("crm_account_id").isNotNull())
    best = rows.groupBy("customer_id").agg(
        F.min(F.struct("crm_account_id", "crm_account_name")).alias("__a"))
    return best.select("customer_id", "__a.crm_account_id", "__a.crm_account_name")


def enrich_creatives(creatives: DataFrame, formats: DataFrame, customers: DataFrame,
                     crm_customers: DataFrame) -> DataFrame:
    """Attach format, customer and CRM account columns; one row per creative.

    Source keys are unique for formats and customers, and the account lookup
    is reduced to one row per customer, so no join can duplicate a creative.
    """
    fmt = formats.select("format_id", "profile_id", F.col("deleted").alias("format_deleted"),
                         "customer_id")
    cust = customers.select("customer_id", "customer_name",
                            F.col("deleted").alias("customer_deleted"))
    return (creatives.join(fmt, "format_id", "left")
            .join(cust, "customer_id", "left")
            .join(customer_accounts(crm_customers), "customer_id", "left"))


def creative_dimension(t: Tables) -> DataFrame:
    """Current loadable creatives with identifiers, account, advertiser and
    partition keys (the rows of the creative dimension load)."""
    creatives = with_identifiers(is_loadable(current_creatives(
        t.encodings, ["format_id", "status", "attributes", "encoded_timestamp"])))
    creatives = creatives.withColumns({
        "campaign_key": cf.campaign_key(),
        "segment_group": cf.segment_group(F.col("format_id")),
        "length_in_seconds": F.coalesce(cf.duration_seconds(F.col("attributes.length")),
                                        F.lit(0).cast("bigint")),
    })
    enriched = enrich_creatives(creatives, t.formats, t.customers, t.crm_customers)
    matched = match_advertisers(enriched, t.advertiser_rules)
    return enriched.join(matched, "encoding_id", "left").select(*DIMENSION_COLUMNS)


DIMENSION_COLUMNS = [
    "encoding_id", "format_id", "customer_id", "customer_name", "crm_account_id", "isci",
    "product_code", "advertiser_code", "campaign_key", *WINNER_FIELDS, "segment_group",
    "length_in_seconds", "encoded_timestamp", "last_updated",
]


def advertiser_rule_match_rows(t: Tables) -> DataFrame:
    creatives = with_identifiers(is_loadable(current_creatives(t.encodings, ["format_id", "status", "attributes"])))
    enriched = enrich_creatives(creatives, t.formats, t.customers, t.crm_customers)
    return match_advertisers(enriched, t.advertiser_rules)


def reconcile_matches(rules: DataFrame, matches: DataFrame, loadable_count: DataFrame) -> DataFrame:
    """Rule counts per match type, creative counts per assigned type, and a
    check row: loadable input minus matched plus unmatched, which must be 0."""
    rule_rows = rules.groupBy("match_type").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("rules").alias("kind"), "match_type", "n")
    creative_rows = matches.groupBy("match_type").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("creatives").alias("kind"), "match_type", "n")
    balance = (loadable_count.select(F.col("loadable").alias("n"))
               .unionByName(matches.agg((-F.count(F.lit(1))).alias("n"))))
    check = balance.agg(F.sum("n").alias("n")).select(
        F.lit("check").alias("kind"), F.lit(None).cast("string").alias("match_type"), "n")
    return rule_rows.unionByName(creative_rows).unionByName(check)


MISSING_DATE = datetime(1971, 1, 1, tzinfo=timezone.utc)
MISSING_IDS = {"encoding_id": -1, "encoder_id": -1, "encoder_group_id": -1, "format_id": -1, "clone_of": 0}
DATE_COLUMNS = ["encoded_timestamp", "last_updated", "detection_end_date"]


def clean_creatives(encodings: DataFrame) -> DataFrame:
    """Extracted creatives without nulls in ids and dates, with flat attributes and their length in seconds.

    Dates are cut to whole seconds; one row per input row.
    """
    dates = {c: F.coalesce(F.date_trunc("second", c), F.lit(MISSING_DATE).cast("timestamp")) for c in DATE_COLUMNS}
    cleaned = encodings.withColumns(dates).fillna(MISSING_IDS)
    seconds = F.coalesce(cf.duration_seconds(F.col("attributes.length")), F.lit(0).cast("bigint"))
    return cleaned.select(
        "encoding_id", "format_id", "encoder_group_id", "encoder_id", "clone_of", "status", "encoded_timestamp",
        F.unix_seconds("encoded_timestamp").alias("encoded_timestamp_epoch"), "last_updated", "detection_end_date",
        "last_audit_id", seconds.alias("length_in_seconds"),
        *[F.col(f"attributes.{f}").alias(f"attributes_{f}") for f in cf.ATTRIBUTE_FIELDS])


# ---------------------------------------------------------------- queries

def creative_role_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted creative row, cleaned by column role."""
    return clean_creatives(Tables(spark, root).encodings)


def creative_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """ISCI, product and advertiser codes of every current creative."""
    return with_identifiers(current_creatives(Tables(spark, root).encodings)).select(
        "encoding_id", "isci", "product_code", "advertiser_code")


def creative_length_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Creative length in seconds parsed from the free-text length attribute."""
    c = current_creatives(Tables(spark, root).encodings, ["attributes"])
    seconds = cf.duration_seconds(F.col("attributes.length"))
    return c.select("encoding_id", F.col("attributes.length").alias("length_text"),
                    seconds.alias("seconds"),
                    F.coalesce(seconds, F.lit(0).cast("bigint")).alias("length_in_seconds"))


def format_segment_group(spark: SparkSession, root: str) -> DataFrame:
    """Partition group of each creative, in blocks of 1000 format ids."""
    c = current_creatives(Tables(spark, root).encodings, ["format_id"])
    return c.select("encoding_id", "format_id",
                    cf.segment_group(F.col("format_id")).alias("segment_group"))


def creative_campaign_key(spark: SparkSession, root: str) -> DataFrame:
    """Campaign key per creative from advertiser, product and campaign."""
    c = current_creatives(Tables(spark, root).encodings)
    return c.select("encoding_id", cf.campaign_key().alias("campaign_key"))


def flatten_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Creative attributes flattened into ``attributes_<field>`` columns."""
    c = cf.flatten_struct(current_creatives(Tables(spark, root).encodings))
    return c.select("encoding_id", "format_id", "status", "last_updated",
                    *[f"attributes_{f}" for f in cf.ATTRIBUTE_FIELDS])


def creative_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Format, customer and CRM account of each current creative."""
    t = Tables(spark, root)
    out = enrich_creatives(current_creatives(t.encodings, ["format_id"]), t.formats, t.customers, t.crm_customers)
    return out.select("encoding_id", "format_id", "profile_id", "format_deleted", "customer_id",
                      "customer_name", "customer_deleted", "crm_account_id", "crm_account_name")


def advertiser_rule_match(spark: SparkSession, root: str) -> DataFrame:
    """CRM advertiser of each loadable creative from the six-tier waterfall."""
    return advertiser_rule_match_rows(Tables(spark, root))


def rule_code_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per code of each multiple-product rule."""
    return explode_code_list(Tables(spark, root).advertiser_rules)


def match_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rule and creative counts per match type, with a zero-difference check."""
    t = Tables(spark, root)
    loadable = is_loadable(current_creatives(t.encodings, ["format_id", "status"])).agg(
        F.count(F.lit(1)).alias("loadable"))
    return reconcile_matches(t.advertiser_rules, advertiser_rule_match_rows(t), loadable)


def unmatched_creatives(spark: SparkSession, root: str) -> DataFrame:
    """Loadable creatives no rule matched, with the codes that failed."""
    t = Tables(spark, root)
    creatives = with_identifiers(is_loadable(current_creatives(t.encodings, ["format_id", "status", "attributes"])))
    enriched = enrich_creatives(creatives, t.formats, t.customers, t.crm_customers)
    matched = match_advertisers(enriched, t.advertiser_rules)
    return (enriched.join(matched.where(F.col("crm_advertiser_id").isNull()), "encoding_id", "left_semi")
            .select("encoding_id", "format_id", "crm_account_id", "product_code", "advertiser_code"))


def unmatched_customers(spark: SparkSession, root: str) -> DataFrame:
    """Live customers missing from the CRM, per format, with loadable creative counts."""
    t = Tables(spark, root)
    crm_ids = t.crm_customers.where(F.col("customer_id").isNotNull()).select("customer_id")
    orphans = (t.customers.where(~F.col("deleted"))
               .join(crm_ids, "customer_id", "left_anti")
               .select("customer_id", "customer_name"))
    counts = (is_loadable(current_creatives(t.encodings, ["format_id", "status"])).groupBy("format_id")
              .agg(F.count(F.lit(1)).alias("creatives")))
    fmts = t.formats.where(F.col("customer_id").isNotNull()).select("customer_id", "format_id")
    return (orphans.join(fmts, "customer_id", "left")
            .join(counts, "format_id", "left")
            .select("customer_id", "customer_name", "format_id",
                    F.coalesce("creatives", F.lit(0).cast("bigint")).alias("creatives")))


def load_creative_dimension(store: Store, root: str, table: str = "creatives",
                            run_id: str | None = None, run_time: datetime | None = None) -> DataFrame:
    """Full load: compute the dimension, reconcile, stamp and write it.

    Writes the table in parts by segment_group and replaces the previous load
    once matched plus unmatched creatives equal the loadable input; raises and
    leaves the previous load in place otherwise.  Returns the reconciliation rows.
    """
    t = Tables(store.spark, root)
    dim = creative_dimension(t)
    run_id = run_id or str(uuid.uuid4())
    run_time = run_time or datetime.now(timezone.utc)
    stamped = stamp_audit(dim, run_id, run_time)
    earlier = store.parts(table) if store.holds(table) else ()
    load = store.put(table, stamped, F.col("segment_group"), gone=earlier)
    written = store.read(table, pending=load)
    loadable = is_loadable(current_creatives(t.encodings, ["format_id", "status"])).agg(F.count(F.lit(1)).alias("loadable"))
    recon = stage(reconcile_matches(t.advertiser_rules, written, loadable), "reconciled")
    bad = recon.where((F.col("kind") == "check") & (F.col("n") != 0)).count()
    if bad:
        raise ValueError("creative dimension does not reconcile with its input")
    store.commit(load)
    return recon


def creative_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the full creative load into scratch space and read the table back."""
    store = Store(spark, scratch_path(spark, "creative-dimension"))
    load_creative_dimension(store, root)
    return store.read("creatives").select(*DIMENSION_COLUMNS)


def timestamp_conform(spark: SparkSession, root: str) -> DataFrame:
    """Encodings with every time column floored to whole seconds."""
    e = conform_timestamps(Tables(spark, root).encodings)
    return e.select("encoding_id", "encoded_timestamp", "last_updated", "detection_end_date", "status")


def clone_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    """Root creative of every clone chain, followed to its end."""
    c = current_creatives(Tables(spark, root).encodings, ["clone_of"])
    return chain_roots(c, "encoding_id", "clone_of")


def creative_dimension_history(spark: SparkSession, root: str, first: tuple[int, int] = (2024, 1), loads: int = 13) -> DataFrame:
    """Changes of each creative's advertiser between monthly loads, under the rules in force at each of them."""
    t = Tables(spark, root)
    months = [divmod(first[0] * 12 + first[1] - 1 + n, 12) for n in range(loads)]
    times = [datetime(year, month + 1, 1, tzinfo=timezone.utc) for year, month in months]
    creatives = with_identifiers(is_loadable(current_creatives(t.encodings, ["format_id", "status", "attributes"])))
    return advertiser_changes(enrich_creatives(creatives, t.formats, t.customers, t.crm_customers), t.rule_versions, times)


HIGH_WATER_DEFAULT = datetime(1990, 1, 1, tzinfo=timezone.utc)


def incremental_extract(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Current loadable source creatives never loaded ('insert'), plus loaded
    ones updated after the newest update already loaded ('update').

    The high-water mark is one scalar read from the loaded set (a single
    aggregate row), then compared as a literal.
    """
    src = is_loadable(current_creatives(source, ["format_id", "status"])).select("encoding_id", "last_updated")
    mark = loaded.agg(F.max("last_updated")).first()[0] or HIGH_WATER_DEFAULT
    seen = loaded.select(F.col("encoding_id").alias("__seen")).distinct()
    j = src.join(seen, src["encoding_id"] == seen["__seen"], "left")
    unseen = F.col("__seen").isNull()
    newer = F.col("__seen").isNotNull() & (F.col("last_updated") > F.lit(mark).cast("timestamp"))
    return j.where(unseen | newer).select(
        "encoding_id", "last_updated", F.when(unseen, F.lit("insert")).otherwise(F.lit("update")).alias("change"))


def merge_increment(store: Store, table: str, source: DataFrame, extract: DataFrame) -> None:
    """Put the selected creatives' current rows into the loaded table, cut by
    ``bucket("encoding_id")``, in place of their earlier ones; safe to stop and rerun."""
    rows = current_creatives(source).join(extract.select("encoding_id"), "encoding_id", "left_semi")
    store.commit(merge_buckets(store, table, rows, "encoding_id", replace_keys("encoding_id")))
