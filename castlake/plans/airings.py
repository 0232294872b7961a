"""Airing fact: what aired, where, in which broadcast week.

Pipeline: current airings -> copies for clone creatives -> channel, market,
geography and creative format -> broadcast week and date keys -> Parquet
partitioned by month, written one month per unit of work.

Channels, market geos and creatives are dimensions joined by key; Spark
broadcasts them while their size estimates stay under the threshold.  Hot
creatives or networks (one network carries a twelfth of airings) only skew
the fact side of a join, which AQE splits when it is not a broadcast.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.functions import calendar as cal
from castlake.functions.conform import fill_and_override as fill_override
from castlake.functions.conform import stamp_audit
from castlake.operators.latest import current_airings, current_creatives
from castlake.session import scratch_path, stage
from castlake.sources.lake import publish, replace_partition, write_by_period, write_partitioned
from castlake.sources.tables import Tables
from castlake.sources.versions import Store, merge_buckets, update_columns

NATIONAL_MARKET = "808080"
MISSING_SHOW = -10
HIGH_WATER_DEFAULT = datetime(1990, 1, 1, tzinfo=timezone.utc)


def clone_lists(creatives: DataFrame) -> DataFrame:
    """(source encoding_id, clone encoding_id, clone_seq) for one level of clones.

    clone_seq numbers a creative's clones 1, 2, ... in ascending clone id.
    """
    clones = creatives.where(F.col("clone_of").isNotNull() & (F.col("clone_of") != 0)).select(
        F.col("clone_of").alias("source_encoding_id"), F.col("encoding_id").alias("clone_id"))
    w = Window.partitionBy("source_encoding_id").orderBy("clone_id")
    return clones.withColumn("clone_seq", F.row_number().over(w))


def fan_out_clones(airings: DataFrame, creatives: DataFrame) -> DataFrame:
    """Each airing once with clone_seq 0, plus one copy per clone of its creative."""
    own = airings.select("*", F.lit(0).alias("clone_seq"),
                         F.col("encoding_id").alias("source_encoding_id"))
    copies = (airings.withColumnRenamed("encoding_id", "source_encoding_id")
              .join(clone_lists(creatives), "source_encoding_id")
              .withColumnRenamed("clone_id", "encoding_id"))
    return own.unionByName(copies)


def channel_markets(channels: DataFrame, geos: DataFrame) -> DataFrame:
    """Channel attributes with the market id ('808080' when missing) and the
    market's geography."""
    ch = channels.select("broadcaster_id", "affiliate", "callsign",
                         F.coalesce("dma_id", F.lit(NATIONAL_MARKET)).alias("dma_id"), "is_cable")
    markets = geos.where(F.col("geo_type") == "dma").select(
        F.col("geo_location").alias("dma_id"), "geo_market_id", "geo_state")
    return ch.join(markets, "dma_id", "left")


def enrich_airings(airings: DataFrame, channels: DataFrame, geos: DataFrame,
                   creatives: DataFrame) -> DataFrame:
    """Channel, market, geography and creative format for each airing row.

    Every lookup is unique on its key, so the row count is unchanged.
    """
    fmt = creatives.select("encoding_id", "format_id")
    out = (airings.join(channel_markets(channels, geos), "broadcaster_id", "left")
           .join(fmt, "encoding_id", "left"))
    return out.withColumns({
        "dma_id": F.coalesce("dma_id", F.lit(NATIONAL_MARKET)),
        "tv_show_id": F.coalesce("tv_show_id", F.lit(MISSING_SHOW).cast("bigint")),
    })


FACT_COLUMNS = [
    "occurrence_id", "clone_seq", "encoding_id", "date_time", "last_updated", "broadcaster_id",
    "affiliate", "callsign", "dma_id", "tv_show_id", "format_id", "geo_market_id",
    "bcw_start", "bcm_year", "bcm_month", "year", "month", "day",
]
GEO_COLUMNS = ["geo_market_id"]


FACT_INPUT = ["encoding_id", "date_time", "broadcaster_id", "tv_show_id"]


def airing_fact(t: Tables, detections: DataFrame | None = None) -> DataFrame:
    """Rows of the airing fact: one per (current airing, clone_seq), from all ``detections`` or those given."""
    creatives = current_creatives(t.encodings, ["format_id", "clone_of"])
    fanned = fan_out_clones(current_airings(t.detections if detections is None else detections, FACT_INPUT), creatives)
    enriched = enrich_airings(fanned, t.channels, t.geos, creatives)
    week = cal.broadcast_week(F.col("date_time"))
    return enriched.withColumns({
        "bcw_start": week["bcw_start"], "bcm_year": week["bcm_year"], "bcm_month": week["bcm_month"],
        "year": F.year("date_time"), "month": F.month("date_time"), "day": F.dayofmonth("date_time"),
    }).select(*FACT_COLUMNS)


def load_airing_fact(spark: SparkSession, root: str, out_path: str, no_geo_path: str,
                     run_id: str | None = None) -> dict:
    """Write the airing fact one month per unit of work, plus a copy without
    geo columns.  Rerunning with the same ``run_id`` resumes after a stop."""
    fact = airing_fact(Tables(spark, root))
    return write_by_period(spark, fact, [
        {"name": "fact", "path": out_path},
        {"name": "fact_no_geo", "path": no_geo_path, "drop": GEO_COLUMNS},
    ], ["year", "month"], run_id or uuid.uuid4().hex)


FACT, LOADED = "airing_fact", "loaded_until"


def month_of(ts: str) -> Column:
    """The part of a monthly table that a row belongs to, such as 2024-06."""
    return F.date_format(ts, "yyyy-MM")


def _loaded_until(t: Tables) -> DataFrame:
    """Newest update times of the airings and creatives that a load has seen."""
    return t.detections.agg(F.max("last_updated").alias("airings")).join(t.encodings.agg(F.max("last_updated").alias("creatives")))


def store_fact(store: Store, t: Tables) -> int:
    """First load: the whole airing fact, by month, and how far it reaches."""
    return store.commit(store.put(FACT, airing_fact(t), month_of("date_time")), store.put(LOADED, _loaded_until(t)))


def outdated_months(store: Store, t: Tables) -> list[str]:
    """Months that airings or creatives updated since the last load can change.

    A changed airing counts in its months before and after; a changed creative in all months that aired it, or the
    creative it is a clone of, before or now.  Updates at the very time the last load reached are looked at again.
    """
    until = store.read(LOADED).first()
    since = lambda table, time: table if time is None else table.where(F.col("last_updated") >= F.lit(time))
    airings = stage(since(t.detections, until["airings"]).select("occurrence_id", month_of("date_time").alias("month")).distinct(), "changed-airings")
    creatives = since(t.encodings, until["creatives"])
    aired = creatives.select("encoding_id").unionByName(creatives.select(F.col("clone_of").alias("encoding_id"))).distinct()
    fact = store.read(FACT).select("occurrence_id", "encoding_id", month_of("date_time").alias("month"))
    months = (airings.select("month").unionByName(fact.join(airings, "occurrence_id", "left_semi").select("month"))
              .unionByName(fact.join(aired, "encoding_id", "left_semi").select("month")))
    return sorted(row["month"] for row in months.distinct().collect())


def month_fact(t: Tables, month: str) -> DataFrame:
    """One month of the airing fact, from the airings that have any version in it."""
    first = F.to_timestamp(F.lit(f"{month}-01"))
    inside = lambda rows: rows.where((F.col("date_time") >= first) & (F.col("date_time") < first + F.expr("INTERVAL 1 MONTH")))
    versions = t.detections.join(inside(t.detections).select("occurrence_id").distinct(), "occurrence_id", "left_semi")
    return inside(airing_fact(t, versions))


def update_fact(store: Store, t: Tables) -> DataFrame:
    """Brings the stored fact up to date and returns its months that changed (see ``fact_changes``).

    Each outdated month is computed and written by itself; all take effect in one commit.  A restart after a stop
    finds the months that were finished and computes only the others.
    """
    until, before = stage(_loaded_until(t), "loaded-until"), store.version()
    months = outdated_months(store, t)
    run = hashlib.sha256(repr((before, until.first())).encode()).hexdigest()[:16]
    written = [store.put(FACT, month_fact(t, month), month_of("date_time"), gone=[month], run=f"{run}-{month}") for month in months]
    return fact_changes(store, months, before, store.commit(*written, store.put(LOADED, until)))


def fact_changes(store: Store, months: list[str], before: int, after: int) -> DataFrame:
    """Months in which two versions of the fact differ, with rows before and after, added, removed and changed."""
    key = ["year", "month", "occurrence_id", "clone_seq"]
    rest = F.struct(*[name for name in FACT_COLUMNS if name not in key])
    old, new = (store.read(FACT, months, version).select(*key, rest.alias(side)) for version, side in ((before, "old"), (after, "new")))
    both = old.join(new, key, "full")
    was, here = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.groupBy("year", "month").agg(
        F.count_if(was).alias("rows_before"), F.count_if(here).alias("rows_after"), F.count_if(~was).alias("added"),
        F.count_if(~here).alias("removed"), F.count_if(was & here & (F.col("old") != F.col("new"))).alias("changed")).where(
        "added > 0 or removed > 0 or changed > 0")


def publish_airing_fact(spark: SparkSession, root: str, path: str, no_geo_path: str,
                        optional_path: str) -> dict[str, str]:
    """Compute the airing fact once and write it to three destinations by month; the second goes without
    geo columns and the last may fail.  Returns the outcome of each."""
    return publish(airing_fact(Tables(spark, root)), [
        {"name": "whole", "path": path, "partition_cols": ["year", "month"]},
        {"name": "no_geo", "path": no_geo_path, "partition_cols": ["year", "month"], "drop": GEO_COLUMNS},
        {"name": "copy", "path": optional_path, "partition_cols": ["year", "month"], "optional": True},
    ])


AIRINGS_BY_AFFILIATE = """
SELECT affiliate, count(*) AS airings, max(date_time) AS last_airing
FROM detections LEFT JOIN channels USING (broadcaster_id)
WHERE date_time >= CAST(:first AS timestamp) AND date_time < CAST(:end AS timestamp)
GROUP BY affiliate
"""


# ---------------------------------------------------------------- queries

def broadcast_week_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Broadcast week and month of each current airing."""
    a = current_airings(Tables(spark, root).detections, ["date_time"])
    return a.select("occurrence_id", "date_time", *[
        v.alias(k) for k, v in cal.broadcast_week(F.col("date_time")).items()])


def airing_calendar_labels(spark: SparkSession, root: str) -> DataFrame:
    """Day name, media and period labels of each current airing."""
    a = current_airings(Tables(spark, root).detections, ["date_time"]).withColumn(
        "segments_date", F.to_date("date_time"))
    labels = cal.calendar_labels(F.col("segments_date"))
    return a.select("occurrence_id", "segments_date", *[v.alias(k) for k, v in labels.items()])


def partition_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Partition keys of each current airing."""
    a = current_airings(Tables(spark, root).detections, ["date_time"])
    return a.select("occurrence_id", *[
        v.alias(k) for k, v in cal.partition_keys(F.col("date_time")).items()])


def airing_months_present(spark: SparkSession, root: str) -> DataFrame:
    """Months holding current airings: the units of a monthly backfill."""
    a = current_airings(Tables(spark, root).detections, ["date_time"])
    return (a.groupBy(F.year("date_time").alias("year"), F.month("date_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("airings")))


def airing_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Newest update and date bounds that decide a full or incremental load."""
    d = Tables(spark, root).detections
    return d.agg(
        F.coalesce(F.max("last_updated"), F.lit(HIGH_WATER_DEFAULT).cast("timestamp")).alias("high_water"),
        F.min(F.to_date("date_time")).alias("first_date"),
        F.max(F.to_date("date_time")).alias("last_date"),
        F.count(F.lit(1)).alias("rows"))


def monday_week_spine(spark: SparkSession, root: str) -> DataFrame:
    """Every broadcast week from the first to the last airing, with counts."""
    d = Tables(spark, root).detections
    bounds = d.agg(F.min("date_time").alias("lo"), F.max("date_time").alias("hi"))
    spine = bounds.select(F.explode(F.sequence(cal.week_monday(F.col("lo")), cal.week_monday(F.col("hi")),
                                               F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    counts = d.groupBy(cal.week_monday(F.col("date_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("airings"))
    end = F.date_add("week_start", 6)
    return (spine.join(counts, "week_start", "left")
            .select("week_start", end.alias("week_end"), F.year(end).alias("bcm_year"),
                    F.month(end).alias("bcm_month"),
                    F.coalesce("airings", F.lit(0).cast("bigint")).alias("airings")))


def airing_clone_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Each current airing copied to every clone of its creative."""
    t = Tables(spark, root)
    out = fan_out_clones(current_airings(t.detections, ["encoding_id", "date_time"]),
                         current_creatives(t.encodings, ["clone_of"]))
    return out.select("occurrence_id", F.col("clone_seq").cast("int"), "encoding_id",
                      "source_encoding_id", "date_time")


def airing_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Channel, market, geography and format of each current airing."""
    t = Tables(spark, root)
    out = enrich_airings(current_airings(t.detections, FACT_INPUT), t.channels, t.geos,
                         current_creatives(t.encodings, ["format_id"]))
    return out.select("occurrence_id", "encoding_id", "broadcaster_id", "date_time", "affiliate",
                      "callsign", "dma_id", "is_cable", "geo_market_id", "geo_state", "format_id",
                      "tv_show_id")


def fill_and_override(spark: SparkSession, root: str,
                      override_markets: tuple[str, ...] = ("500", "501", "502")) -> DataFrame:
    """Airing lookups with sentinels; listed markets collapse to national."""
    t = Tables(spark, root)
    joined = t.detections.join(t.channels.select("broadcaster_id", "dma_id", "affiliate", "callsign"),
                               "broadcaster_id", "left")
    out = fill_override(joined, {"tv_show_id": MISSING_SHOW, "dma_id": NATIONAL_MARKET,
                                 "affiliate": "", "callsign": ""},
                        {"dma_id": (override_markets, NATIONAL_MARKET)})
    return out.select("occurrence_id", "broadcaster_id", "tv_show_id", "dma_id", "affiliate", "callsign")


def collapse_archive(detections: DataFrame, channels: DataFrame,
                     lo: int | None = None, hi: int | None = None) -> DataFrame:
    """One (affiliate, callsign, dma_id) per airing in ``[lo, hi]``: the
    smallest triple, nulls last, so the choice is deterministic."""
    d = detections
    if lo is not None:
        d = d.where(F.col("occurrence_id") >= lo)
    if hi is not None:
        d = d.where(F.col("occurrence_id") <= hi)
    j = d.select("occurrence_id", "broadcaster_id").join(
        channels.select("broadcaster_id", "affiliate", "callsign", "dma_id"), "broadcaster_id", "left")
    key = F.struct(*[x for c in ("affiliate", "callsign", "dma_id")
                     for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))])
    best = j.groupBy("occurrence_id").agg(F.min(key).alias("__k"))
    return best.select("occurrence_id", "__k.affiliate", "__k.callsign", "__k.dma_id")


def archive_collapse(spark: SparkSession, root: str) -> DataFrame:
    """Archive collapse over the whole occurrence id range."""
    t = Tables(spark, root)
    return collapse_archive(t.detections, t.channels)


def top_channels_by_airings(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` broadcasters with the most current airings (a top-k report)."""
    t = Tables(spark, root)
    counts = (current_airings(t.detections, ["broadcaster_id"]).where(F.col("broadcaster_id").isNotNull())
              .groupBy("broadcaster_id").agg(F.count(F.lit(1)).alias("airings")))
    top = counts.orderBy(F.desc("airings"), F.asc("broadcaster_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("airings"), F.asc("broadcaster_id"))).cast("int"))
    return (ranked.join(t.channels.select("broadcaster_id", "callsign"), "broadcaster_id", "left")
            .select("rank", "broadcaster_id", "callsign", "airings"))


def run_audit_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Every airing row stamped with this run's audit id and time."""
    d = Tables(spark, root).detections.select("occurrence_id", "last_updated")
    return stamp_audit(d, str(uuid.uuid4()), datetime.now(timezone.utc), "audit_id", "audit_time")


def airing_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the monthly airing fact load into scratch space and read it back."""
    out, no_geo = scratch_path(spark, "airing_fact"), scratch_path(spark, "airing_fact_no_geo")
    load_airing_fact(spark, root, out, no_geo)
    return spark.read.parquet(out).select(*FACT_COLUMNS)


def partitioned_table_write(spark: SparkSession, root: str,
                            max_records_per_file: int = 5_000_000) -> DataFrame:
    """Current airings written partitioned by year and month, read back."""
    a = current_airings(Tables(spark, root).detections).select(
        "occurrence_id", "encoding_id", "date_time", "last_updated",
        F.year("date_time").alias("year"), F.month("date_time").alias("month"))
    out = scratch_path(spark, "airings_by_month")
    write_partitioned(a, out, ["year", "month"], mode="overwrite",
                      max_records_per_file=max_records_per_file)
    return spark.read.parquet(out).select("occurrence_id", "encoding_id", "date_time",
                                          "last_updated", "year", "month")


def multi_destination_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the airing fact into scratch space: whole, without geo columns, and as an optional
    copy whose failure is only recorded.  Returns the whole one."""
    whole, no_geo, copy = (scratch_path(spark, f"publish_{name}") for name in ("whole", "no_geo", "copy"))
    publish_airing_fact(spark, root, whole, no_geo, copy)
    return spark.read.parquet(whole).select(*FACT_COLUMNS)


ARCHIVE_COLUMNS = ["occurrence_id", "encoding_id", "date_time", "last_updated"]


def rerun_archive_month(spark: SparkSession, root: str, archive_path: str, year: int, month: int) -> None:
    """Replace one (year, month) partition of the airing archive with the
    current airings of that month; other months are untouched and a month
    without airings becomes empty.  Rerunning gives the same archive."""
    a = current_airings(Tables(spark, root).detections).where(
        (F.year("date_time") == year) & (F.month("date_time") == month)).select(*ARCHIVE_COLUMNS)
    replace_partition(a, archive_path, {"year": year, "month": month})


UPSERT_UPDATE_COLUMNS = ["last_updated", "cost", "tv_show_id", "broadcaster_id", "origin"]
UPSERT_COLUMNS = ["occurrence_id", "encoding_id", "date_time", "broadcaster_id", "tv_show_id", "cost",
                  "origin", "last_updated"]


def merge_restated_airings(store: Store, table: str, incoming: DataFrame) -> None:
    """Merge restated airings into an airing table cut by ``bucket("occurrence_id")``: listed
    columns come from the restatement, the rest stay; new ids are inserted.
    Only buckets with restated airings are written again."""
    store.commit(merge_buckets(store, table, current_airings(incoming).select(*UPSERT_COLUMNS), "occurrence_id",
                               update_columns(["occurrence_id"], UPSERT_UPDATE_COLUMNS)))
