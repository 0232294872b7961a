"""Session lake: which week, place, tracking id and traffic source belong to
each web visit.

Every per-session column is a native expression over the deduplicated
session row; the only joins are with the geography lookup (a fixed-size
table, broadcast under the size threshold) and, for landing referrers, with
pageviews pre-aggregated to one row per session before the join.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlake.functions import calendar as cal
from castlake.functions import web
from castlake.functions.conform import conform_schema, enforce_schema, export_text, stamp_audit
from castlake.operators.latest import current_sessions
from castlake.session import scratch_path
from castlake.sources.lake import read_partitioned, write_by_period
from castlake.sources.tables import Tables

GEO_FIELDS = ["geo_location", "geo_type", "geo_city", "geo_state", "geo_country", "geo_market_id"]
FALLBACK_COUNTRIES = ("US", "CA")


def with_tracking(sessions: DataFrame) -> DataFrame:
    """tracking_type / tracking_value and calculated_source columns."""
    return web.add_traffic_source(web.add_tracking(sessions))


def geo_lookup(sessions: DataFrame, geos: DataFrame) -> DataFrame:
    """Geography by normalised postal code; US and Canadian misses fall back
    to the session's TV market.  One output row per session."""
    g = F.struct(*GEO_FIELDS)
    by_zip = geos.where(F.col("geo_type") == "zip").select(
        F.col("geo_location").alias("__zip"), g.alias("__gz"))
    by_dma = geos.where(F.col("geo_type") == "dma").select(
        F.col("geo_location").alias("__dma"), g.alias("__gd"))
    s = sessions.withColumns({
        "__zip": web.normalize_postal(F.col("zip_code")),
        "__dma": F.when(F.upper(F.trim("country")).isin(*FALLBACK_COUNTRIES),
                        F.col("market_dma_id").cast("string")),
    })
    joined = s.join(by_zip, "__zip", "left").join(by_dma, "__dma", "left")
    best = F.coalesce("__gz", "__gd")
    return joined.withColumns({f: best[f] for f in GEO_FIELDS}).drop("__zip", "__dma", "__gz", "__gd")


LAKE_COLUMNS = [
    "activity_session_id", "created_time", "crm_advertiser_id", "tracking_type", "tracking_value",
    "calculated_source", "geo_location", "geo_type", "geo_market_id", "geo_state", "bcw_start",
    "bcm_year", "bcm_month", "media", "year", "month", "day",
]


def session_lake_rows(t: Tables) -> DataFrame:
    s = geo_lookup(with_tracking(current_sessions(t.web_sessions)), t.geos)
    week = cal.broadcast_week(F.col("created_time"))
    return s.withColumns({
        "bcw_start": week["bcw_start"], "bcm_year": week["bcm_year"], "bcm_month": week["bcm_month"],
        "media": F.lit("DIGITAL"), "year": F.year("created_time"), "month": F.month("created_time"),
        "day": F.dayofmonth("created_time"),
    }).select(*LAKE_COLUMNS)


def load_session_lake(spark: SparkSession, root: str, out_path: str, mirror_path: str | None = None,
                      run_id: str | None = None, run_time: datetime | None = None) -> dict:
    """Write the session lake one day per unit of work, stamped with one run
    id and time; the optional mirror may fail without stopping the run.
    Rerunning with the same ``run_id`` resumes after a stop."""
    run_id = run_id or uuid.uuid4().hex
    rows = stamp_audit(session_lake_rows(Tables(spark, root)), run_id,
                       run_time or datetime.now(timezone.utc))
    dests = [{"name": "lake", "path": out_path}]
    if mirror_path:
        dests.append({"name": "mirror", "path": mirror_path, "optional": True})
    return write_by_period(spark, rows, dests, ["year", "month", "day"], run_id)


def lake_month(spark: SparkSession, lake_path: str, year: int, month: int, columns: list[str]) -> DataFrame:
    """The listed columns of one month of the session lake; only that month's folders are read.
    A month that the lake lacks gives no rows, a missing lake an error."""
    return read_partitioned(spark, lake_path, columns, (F.col("year") == year) & (F.col("month") == month))


# ---------------------------------------------------------------- queries

def session_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per web session, the latest delivery winning."""
    s = current_sessions(Tables(spark, root).web_sessions)
    return s.select("activity_session_id", "created_time", "url", "referrer", "ip_address", "zip_code",
                    "gclid", "crm_advertiser_id")


def url_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Landing-URL parameters of each session."""
    s = web.add_url_parameters(current_sessions(Tables(spark, root).web_sessions))
    return s.select("activity_session_id", "base_url", *[name for name, _ in web.URL_PARAMETERS])


def tracking_parameter(spark: SparkSession, root: str) -> DataFrame:
    """First prioritised tracking parameter of each session."""
    s = web.add_tracking(current_sessions(Tables(spark, root).web_sessions))
    return s.select("activity_session_id", "tracking_type", "tracking_value")


def traffic_source_label(spark: SparkSession, root: str) -> DataFrame:
    """Traffic source of each session."""
    s = with_tracking(current_sessions(Tables(spark, root).web_sessions))
    return s.select("activity_session_id", "calculated_source")


def session_geo_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Geography of each session, by postal code then TV market."""
    t = Tables(spark, root)
    return geo_lookup(current_sessions(t.web_sessions), t.geos).select("activity_session_id", *GEO_FIELDS)


def postal_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Normalised form of every raw postal code in sessions and pageviews."""
    t = Tables(spark, root)
    raw = (t.web_sessions.select(F.col("zip_code").alias("raw"))
           .unionByName(t.pageviews.select(F.col("zip_code").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", web.normalize_postal(F.col("raw")).alias("normalized"))


def first_pageviews(pageviews: DataFrame) -> DataFrame:
    """First pageview per session: earliest view_time, then smallest page_path,
    then smallest referrer (nulls last).  A partial aggregate, so a session
    with many views never lands whole in one task before the shuffle."""
    key = F.struct("view_time", F.col("page_path").isNull().alias("pn"), "page_path",
                   F.col("referrer").isNull().alias("rn"), "referrer")
    first = (pageviews.where(F.col("activity_session_id").isNotNull())
             .groupBy("activity_session_id").agg(F.min(key).alias("__f")))
    return first.select("activity_session_id", F.col("__f.view_time").alias("first_view_time"),
                        F.col("__f.referrer").alias("landing_referrer"))


def landing_referrer(spark: SparkSession, root: str) -> DataFrame:
    """Referrer of each session's first pageview."""
    t = Tables(spark, root)
    sessions = current_sessions(t.web_sessions).select("activity_session_id")
    return first_pageviews(t.pageviews).join(sessions, "activity_session_id", "left_semi")


def export_timestamp_text(spark: SparkSession, root: str) -> DataFrame:
    """Session times as export text."""
    s = current_sessions(Tables(spark, root).web_sessions)
    return s.select("activity_session_id", *[v.alias(k) for k, v in export_text(F.col("created_time")).items()])


SESSION_DECLARED = [
    ("activity_session_id", T.StringType()), ("zip_code", T.StringType()),
    ("market_dma_id", T.LongType()), ("page_count", T.LongType()), ("is_bot", T.BooleanType()),
    ("lat", T.DoubleType()), ("region", T.StringType()),
]


def schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """web_sessions coerced to a declared column list with sentinel fills."""
    return conform_schema(Tables(spark, root).web_sessions, SESSION_DECLARED)


ENFORCED = [
    ("activity_session_id", T.StringType()), ("gclid", T.StringType()), ("region", T.StringType()),
    ("zip_code", T.LongType()), ("market_dma_id", T.LongType()), ("visit_number", T.LongType()),
    ("lat", T.DoubleType()), ("score", T.DoubleType()), ("is_bot", T.BooleanType()), ("is_new", T.BooleanType()),
    ("created_time", T.TimestampType()), ("first_seen", T.TimestampType()),
]


def session_schema_enforce(spark: SparkSession, root: str) -> DataFrame:
    """Web sessions with the declared columns cast or added and all others kept."""
    return enforce_schema(Tables(spark, root).web_sessions, ENFORCED)


def session_lake_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily session lake load into scratch space and read it back."""
    out = scratch_path(spark, "session_lake")
    load_session_lake(spark, root, out)
    return spark.read.parquet(out).select(*LAKE_COLUMNS)
