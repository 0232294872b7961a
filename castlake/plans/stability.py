"""IP geo stability: how long an IP address keeps its postal code, to size
the cache of IP-to-location lookups.

Changes come from the previous pageview of the same IP (hot-IP-safe
``with_previous``), metrics are grouped aggregates, and places come from the
fixed-size geography lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.functions.web import normalize_postal
from castlake.operators.sequence import with_previous
from castlake.session import scratch_path, stage
from castlake.sources.lake import write_csv_report
from castlake.sources.tables import Tables

COUNTRIES = ("us", "ca")
CACHE_FACTOR = 0.8
SECONDS_PER_DAY = 86_400


def postal_changes(pageviews: DataFrame) -> DataFrame:
    """Every view whose raw postal code differs from the previous view of the
    same IP (null vs value differs, null vs null does not), with the whole
    24-hour days since that view.  The first view of an IP yields nothing.
    Views of one IP at one time with the same code are alike here, so no other
    columns are read, and repeated views change nothing."""
    views = pageviews.where(F.lower(F.trim("country")).isin(*COUNTRIES)).select("ip_address", "view_time", "zip_code")
    prev = with_previous(views, "ip_address", ["view_time", "zip_code"], F.date_trunc("hour", F.col("view_time")),
                         ["view_time", "zip_code"])
    changed = prev.where(F.col("prev_view_time").isNotNull() & ~F.col("zip_code").eqNullSafe(F.col("prev_zip_code")))
    days = F.floor((F.unix_micros("view_time") - F.unix_micros("prev_view_time")) / F.lit(SECONDS_PER_DAY * 1_000_000))
    return changed.select("ip_address", "view_time", "zip_code", "prev_zip_code", "prev_view_time",
                          days.cast("bigint").alias("days"))


def ip_metrics(changes: DataFrame) -> DataFrame:
    return changes.groupBy("ip_address").agg(
        F.avg("days").alias("avg_days"), F.max("days").alias("max_days"), F.min("days").alias("min_days"),
        F.count(F.lit(1)).alias("change_count"))


def ip_postal_metrics(changes: DataFrame) -> DataFrame:
    c = changes.where(F.col("zip_code").isNotNull()).withColumn("postal", normalize_postal(F.col("zip_code")))
    return c.groupBy("ip_address", "postal").agg(
        F.avg("days").alias("avg_days"), F.max("days").alias("max_days"), F.min("days").alias("min_days"),
        F.count(F.lit(1)).alias("change_count"))


def cache_age(metrics: DataFrame) -> DataFrame:
    """Mean of per-IP means, global max and min, and 0.8 × mean truncated."""
    out = metrics.agg(F.avg("avg_days").alias("overall_avg"), F.max("max_days").alias("overall_max"),
                      F.min("min_days").alias("overall_min"), F.count(F.lit(1)).alias("ips"))
    return out.select("overall_avg", "overall_max", "overall_min",
                      (F.col("overall_avg") * CACHE_FACTOR).cast("bigint").alias("cache_age_days"), "ips")


def place_stability(postal_metrics: DataFrame, geos: DataFrame, level: list[str]) -> DataFrame:
    """Unweighted mean stability, IP-postal pairs, changes and the rounded
    (half to even) recommended cache duration per place."""
    zips = geos.where(F.col("geo_type") == "zip").select(F.col("geo_location").alias("postal"), *level)
    rows = postal_metrics.join(zips, "postal")
    for col in level[:-1]:
        rows = rows.where(F.col(col).isNotNull())
    out = rows.groupBy(*level).agg(F.avg("avg_days").alias("avg_stability"),
                                   F.count(F.lit(1)).alias("ip_postal_pairs"),
                                   F.sum("change_count").alias("total_changes"))
    return out.withColumn("recommended_cache_days", F.bround(F.col("avg_stability") * CACHE_FACTOR, 0))


STATE_LEVEL = ["geo_state", "geo_country"]
CITY_LEVEL = ["geo_city", "geo_state", "geo_country"]


# ---------------------------------------------------------------- queries

def ip_postal_changes(spark: SparkSession, root: str) -> DataFrame:
    """Postal-code changes between consecutive views of each IP."""
    return postal_changes(Tables(spark, root).pageviews)


def ip_stability_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-IP days between postal-code changes."""
    return ip_metrics(postal_changes(Tables(spark, root).pageviews))


def ip_postal_stability_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per IP and new postal code: days before changing to it."""
    return ip_postal_metrics(postal_changes(Tables(spark, root).pageviews))


def overall_cache_age(spark: SparkSession, root: str) -> DataFrame:
    """Overall stability and the recommended IP-location cache age."""
    return cache_age(ip_metrics(postal_changes(Tables(spark, root).pageviews)))


def state_stability(spark: SparkSession, root: str) -> DataFrame:
    """Stability per state or province."""
    t = Tables(spark, root)
    out = place_stability(ip_postal_metrics(postal_changes(t.pageviews)), t.geos, STATE_LEVEL)
    return out.select(*STATE_LEVEL, "avg_stability", "ip_postal_pairs", "total_changes", "recommended_cache_days")


def city_stability(spark: SparkSession, root: str) -> DataFrame:
    """Stability per city."""
    t = Tables(spark, root)
    out = place_stability(ip_postal_metrics(postal_changes(t.pageviews)), t.geos, CITY_LEVEL)
    return out.select(*CITY_LEVEL, "avg_stability", "ip_postal_pairs", "total_changes", "recommended_cache_days")


def run_stability_study(spark: SparkSession, root: str, out_root: str) -> dict:
    """Write per-IP metrics, state and city summaries as CSV reports (with
    headers) and return their paths plus the overall cache age row."""
    t = Tables(spark, root)
    changes = stage(postal_changes(t.pageviews).select("ip_address", "zip_code", "days"), "postal-changes")
    per_ip = ip_metrics(changes)
    per_postal = stage(ip_postal_metrics(changes), "postal-metrics")
    paths = {n: f"{out_root}/{n}" for n in ("ip_metrics", "state_summary", "city_summary")}
    write_csv_report(per_ip, paths["ip_metrics"])
    state = place_stability(per_postal, t.geos, STATE_LEVEL).select(
        F.col("geo_state").alias("state"), F.col("geo_country").alias("country"),
        F.col("avg_stability").alias("avg_stability_duration"), F.col("ip_postal_pairs").alias("total_ip_count"),
        F.col("total_changes").alias("total_change_count"),
        F.col("recommended_cache_days").alias("recommended_cache_duration"))
    write_csv_report(state, paths["state_summary"])
    write_csv_report(place_stability(per_postal, t.geos, CITY_LEVEL), paths["city_summary"])
    return {"paths": paths, "cache_age": cache_age(per_ip).collect()[0].asDict()}


def ip_geo_stability_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the stability study into scratch space; return the state summary."""
    result = run_stability_study(spark, root, scratch_path(spark, "ip_stability"))
    schema = ("state string, country string, avg_stability_duration double, total_ip_count bigint, "
              "total_change_count bigint, recommended_cache_duration double")
    return spark.read.schema(schema).option("header", True).csv(result["paths"]["state_summary"])


def approx_distinct_ips_by_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct IPs per state (HyperLogLog++, ``rsd`` relative
    standard deviation; 0.01 keeps a 5% error bound at 95% confidence)."""
    t = Tables(spark, root)
    zips = t.geos.where(F.col("geo_type") == "zip").select(F.col("geo_location").alias("__z"), "geo_state", "geo_country")
    pv = t.pageviews.select("ip_address", normalize_postal(F.col("zip_code")).alias("__z"))
    return (pv.join(zips, "__z").groupBy("geo_state", "geo_country")
            .agg(F.approx_count_distinct("ip_address", rsd).alias("ips")))


def last_known_codes(pageviews: DataFrame, cache_days: int | None) -> DataFrame:
    """Views without a postal code, with the last code known for their IP if it is at most ``cache_days`` old.

    The last code is looked for inside the view's hour, then in a summary of one row per IP and hour, so that an IP
    with many views is spread over many tasks.
    """
    views = pageviews.distinct().withColumn("code", F.nullif(normalize_postal(F.col("zip_code")), F.lit(""))).withColumn(
        "hour", F.date_trunc("hour", "view_time"))
    known = views.where("code is not null").groupBy("ip_address", "hour", "view_time").agg(F.min("code").alias("code"))
    known = known.select("ip_address", "hour", "view_time", F.struct("view_time", "code").alias("seen"))
    missing = views.where("code is null").withColumn("view", F.struct("activity_session_id", "page_path", "referrer"))
    rows = known.unionByName(missing.select("ip_address", "hour", "view_time", "view"), allowMissingColumns=True)
    until_now = Window.partitionBy("ip_address", "hour").orderBy("view_time", F.col("seen").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("latest", F.last("seen", ignorenulls=True).over(until_now)).where("view is not null")
    hours = rows.groupBy("ip_address", "hour").agg(F.max("seen").alias("newest"))
    before = Window.partitionBy("ip_address").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("ip_address", "hour", F.last("newest", ignorenulls=True).over(before).alias("earlier"))
    latest = F.coalesce("latest", "earlier")
    fresh = latest["view_time"] >= F.col("view_time") - F.make_dt_interval(F.lit(cache_days))
    filled = found.join(earlier, ["ip_address", "hour"]).withColumn("found", F.when(fresh, latest))
    return filled.select("view.activity_session_id", "ip_address", "view_time", "view.page_path", "view.referrer",
                         F.col("found.code").alias("zip_code"), F.col("found.view_time").alias("known_time"))


def visitor_location_fill(spark: SparkSession, root: str) -> DataFrame:
    """Pageviews without a postal code, filled from their IP while the recommended cache age allows it."""
    views = Tables(spark, root).pageviews
    return last_known_codes(views, cache_age(ip_metrics(postal_changes(views))).first()["cache_age_days"])
