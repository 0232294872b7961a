"""TV-to-web attribution: which web visits followed each airing, how fast,
and with what credit.

Airings of creatives with a matched CRM advertiser are paired with that
advertiser's web sessions through a bucketed band join on
``(crm_advertiser_id, time bucket)``: one shuffle per side, hash join, exact
bounds applied after.  All per-airing and per-source summaries are grouped
aggregates over the pairs, with partial aggregation before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.functions.creative import duration_seconds
from castlake.operators.density import equal_width_counts, kde_mode, offset_histogram
from castlake.operators.intervals import band_join, seconds_between
from castlake.operators.latest import current_airings, current_sessions
from castlake.operators.sequence import with_previous
from castlake.plans.creatives import creative_dimension
from castlake.plans.sessions import with_tracking
from castlake.session import scratch_path, stage
from castlake.sources.tables import Tables

DEFAULT_LENGTH_SECONDS = 30
WINDOW_TAIL_SECONDS = 300
RESPONSE_SPAN_SECONDS = 600
DECAY_PER_SECOND = 0.01
FOLLOW_ON_SECONDS = 300
# Bucket widths near the interval lengths they cut.
WINDOW_BUCKET_SECONDS = 600
SPAN_BUCKET_SECONDS = 1200
MICROS_PER_DAY = 86_400_000_000


def attribution_airings(t: Tables, *extra: str) -> DataFrame:
    """Current airings of creatives with a CRM advertiser, with their window.

    start = air time; length = creative length (null or 0 read as 30 s);
    window_end = start + length + 300 s.  ``extra`` names more columns of the airings to keep.
    """
    dim = creative_dimension(t).where(F.col("crm_advertiser_id").isNotNull()).select(
        "encoding_id", "crm_advertiser_id", "length_in_seconds")
    # Rows equal in (occurrence_id, last_updated) are copies, so only the
    # columns used here need to travel through the dedupe shuffle.
    a = current_airings(t.detections, ["encoding_id", "broadcaster_id", "date_time", *extra]).drop("last_updated")
    length = F.when(F.col("length_in_seconds").isNull() | (F.col("length_in_seconds") == 0),
                    F.lit(DEFAULT_LENGTH_SECONDS).cast("bigint")).otherwise(F.col("length_in_seconds"))
    out = a.join(dim, "encoding_id").select(
        "occurrence_id", "encoding_id", "broadcaster_id", "crm_advertiser_id",
        F.col("date_time").alias("start"), length.alias("length_seconds"), *extra)
    return out.withColumn("window_end", F.timestamp_add(
        "SECOND", F.col("length_seconds") + WINDOW_TAIL_SECONDS, F.col("start")))


def window_span_bound(t: Tables) -> float:
    """Upper bound on any attribution window's length in seconds: the longest
    parsed creative length over all creative rows (a superset of the current
    loadable ones) plus the tail.  One narrow scan of the creative table."""
    longest = t.encodings.agg(F.max(duration_seconds(F.col("attributes.length")))).first()[0]
    return float(max(longest or 0, DEFAULT_LENGTH_SECONDS) + WINDOW_TAIL_SECONDS)


def attribution_sessions(t: Tables, with_source: bool = False) -> DataFrame:
    """Current sessions carrying a CRM advertiser id."""
    s = current_sessions(t.web_sessions).where(F.col("crm_advertiser_id").isNotNull())
    if with_source:
        s = with_tracking(s)
    return s


def window_pairs(airings: DataFrame, sessions: DataFrame, span_bound: float | None = None,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """(airing, session) pairs with start <= created_time <= window_end."""
    pts = sessions.select("crm_advertiser_id", "activity_session_id", "created_time", *extra)
    pairs = band_join(airings.select("occurrence_id", "crm_advertiser_id", "start", "window_end"), pts,
                      ["crm_advertiser_id"], F.col("start"), F.col("window_end"), F.col("created_time"),
                      WINDOW_BUCKET_SECONDS, max_span_seconds=span_bound)
    return pairs.withColumn("seconds_after", seconds_between(F.col("created_time"), F.col("start")))


def response_pair_rows(airings: DataFrame, sessions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pairs with created_time within 600 s either side of the airing start."""
    pts = sessions.select("crm_advertiser_id", "activity_session_id", "created_time", *extra)
    span = F.expr(f"INTERVAL {RESPONSE_SPAN_SECONDS} SECONDS")
    pairs = band_join(airings.select("occurrence_id", "crm_advertiser_id", "start"), pts,
                      ["crm_advertiser_id"], F.col("start") - span, F.col("start") + span,
                      F.col("created_time"), SPAN_BUCKET_SECONDS, max_span_seconds=2.0 * RESPONSE_SPAN_SECONDS)
    return pairs.withColumn("time_diff", seconds_between(F.col("created_time"), F.col("start")))


def credit_per_airing(airings: DataFrame, pairs: DataFrame, decay: float = DECAY_PER_SECOND) -> DataFrame:
    """Sessions in window and exponentially decayed credit per airing (0 when none)."""
    weight = F.when(F.col("seconds_after") < 0, F.lit(0.0)).otherwise(F.exp(-decay * F.col("seconds_after")))
    agg = pairs.groupBy("occurrence_id").agg(F.count(F.lit(1)).alias("sessions_in_window"),
                                             F.sum(weight).alias("credit"))
    return (airings.select("occurrence_id").join(agg, "occurrence_id", "left")
            .select("occurrence_id", F.coalesce("sessions_in_window", F.lit(0).cast("bigint")).alias("sessions_in_window"),
                    F.coalesce("credit", F.lit(0.0)).alias("credit")))


def overlap_pairs(airings: DataFrame, span_bound: float | None = None) -> DataFrame:
    """(airing a, other airing b) of one advertiser with b starting in
    [a.start, max(a.window_end, a.start + 300 s)]."""
    others = airings.select("crm_advertiser_id", F.col("occurrence_id").alias("overlap_id"),
                            F.col("start").alias("other_start"))
    hi = F.greatest(F.col("window_end"), F.timestamp_add("SECOND", F.lit(FOLLOW_ON_SECONDS), F.col("start")))
    pairs = band_join(airings.select("occurrence_id", "crm_advertiser_id", "start", "window_end"), others,
                      ["crm_advertiser_id"], F.col("start"), hi, F.col("other_start"), WINDOW_BUCKET_SECONDS,
                      max_span_seconds=None if span_bound is None else max(span_bound, FOLLOW_ON_SECONDS))
    return pairs.where(F.col("occurrence_id") != F.col("overlap_id"))


def overlap_flags(airings: DataFrame) -> DataFrame:
    """overlaps: another airing starts in [start, window_end); has_overlap:
    one starts in (start, start + 300 s).  Both look forward only.

    The next start of the advertiser and the airings sharing this one decide
    both, so no pairs are built: starts run backwards in time here, and the
    previous row is the next start."""
    starts = airings.groupBy("crm_advertiser_id", "start").agg(F.count(F.lit(1)).alias("__same")).withColumn(
        "__back", -F.unix_micros("start"))
    starts = with_previous(starts, "crm_advertiser_id", ["__back"], F.floor(F.col("__back") / MICROS_PER_DAY), ["__back"])
    upcoming = F.timestamp_micros(-F.col("prev___back"))
    nearest = F.when(F.col("__same") > 1, F.col("start")).otherwise(F.col("__next"))
    follow_end = F.timestamp_add("SECOND", F.lit(FOLLOW_ON_SECONDS), F.col("start"))
    return (airings.select("occurrence_id", "crm_advertiser_id", "start", "window_end")
            .join(starts.select("crm_advertiser_id", "start", "__same", upcoming.alias("__next")),
                  ["crm_advertiser_id", "start"], "left")
            .select("occurrence_id", F.coalesce(nearest < F.col("window_end"), F.lit(False)).alias("overlaps"),
                    F.coalesce(F.col("__next") < follow_end, F.lit(False)).alias("has_overlap")))


def peak_lags(pairs: DataFrame) -> DataFrame:
    """Mode of the kernel density of each airing's time differences."""
    return kde_mode(pairs, "occurrence_id", "time_diff", "peak_lag").withColumnRenamed("n", "pairs")


# ---------------------------------------------------------------- queries

def attribution_window(spark: SparkSession, root: str) -> DataFrame:
    """Attribution window of each airing."""
    a = attribution_airings(Tables(spark, root))
    return a.select("occurrence_id", "crm_advertiser_id", "start", "length_seconds", "window_end")


def airing_session_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Sessions inside each airing's window, sorted; empty list when none."""
    t = Tables(spark, root)
    airings = attribution_airings(t)
    pairs = window_pairs(airings, attribution_sessions(t), window_span_bound(t))
    lists = pairs.groupBy("occurrence_id").agg(F.array_sort(F.collect_list(
        F.struct("seconds_after", "activity_session_id"))).alias("__l"))
    sessions = F.transform(F.coalesce(F.col("__l"), F.array()),
                           lambda s: F.struct(s["activity_session_id"].alias("activity_session_id"),
                                              s["seconds_after"].alias("seconds_after")))
    return airings.select("occurrence_id").join(lists, "occurrence_id", "left").select(
        "occurrence_id", sessions.alias("sessions"))


def airing_credit(spark: SparkSession, root: str) -> DataFrame:
    """Decayed web-visit credit each airing earns from sessions in its window."""
    t = Tables(spark, root)
    airings = attribution_airings(t)
    return credit_per_airing(airings, window_pairs(airings, attribution_sessions(t), window_span_bound(t)))


def channel_response_value(spark: SparkSession, root: str) -> DataFrame:
    """What each advertiser pays per credited web visit on each channel, from the sessions of response studies.

    Airings without a known cost count as airings but take no part in the price.
    """
    t = Tables(spark, root)
    airings = stage(attribution_airings(t, "cost"), "priced-airings")
    sessions = current_sessions(t.response_sessions).where(F.col("crm_advertiser_id").isNotNull())
    credit = credit_per_airing(airings, window_pairs(airings, sessions, window_span_bound(t)))
    known = F.when(F.isnan("cost"), None).otherwise(F.col("cost"))
    by_channel = (airings.join(credit, "occurrence_id").groupBy("crm_advertiser_id", "broadcaster_id").agg(
        F.count(F.lit(1)).alias("airings"), F.sum("sessions_in_window").alias("sessions"), F.sum("credit").alias("credit"),
        F.sum(known).alias("known_cost"), F.sum(F.when(known.isNotNull(), F.col("credit"))).alias("__bought")))
    return by_channel.join(t.channels.select("broadcaster_id", "callsign"), "broadcaster_id", "left").select(
        "crm_advertiser_id", "broadcaster_id", "callsign", "airings", "sessions", "credit", "known_cost",
        F.try_divide("known_cost", "__bought").alias("cost_per_credit"))


def response_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Sessions within ten minutes either side of each airing."""
    t = Tables(spark, root)
    p = response_pair_rows(attribution_airings(t), attribution_sessions(t))
    return p.select("occurrence_id", "activity_session_id", "time_diff")


def market_pairs(t: Tables) -> DataFrame:
    airings = attribution_airings(t).join(
        t.channels.select("broadcaster_id", "dma_id"), "broadcaster_id", "left").where(F.col("dma_id").isNotNull())
    sessions = attribution_sessions(t).where(F.col("market_dma_id").isNotNull()).withColumn(
        "dma_id", F.col("market_dma_id").cast("string"))
    pts = sessions.select("crm_advertiser_id", "dma_id", "activity_session_id", "created_time")
    pairs = band_join(airings.select("occurrence_id", "crm_advertiser_id", "dma_id", "start", "window_end"), pts,
                      ["crm_advertiser_id", "dma_id"], F.col("start"), F.col("window_end"), F.col("created_time"),
                      WINDOW_BUCKET_SECONDS, max_span_seconds=window_span_bound(t))
    return pairs.withColumn("seconds_after", seconds_between(F.col("created_time"), F.col("start")))


def market_session_matches(spark: SparkSession, root: str) -> DataFrame:
    """Airing-session pairs in the same TV market within the window."""
    return market_pairs(Tables(spark, root)).select("occurrence_id", "activity_session_id", "dma_id",
                                                     "seconds_after")


def exact_offset_curve(spark: SparkSession, root: str) -> DataFrame:
    """Same-market sessions per exact offset after an airing."""
    return market_pairs(Tables(spark, root)).groupBy("seconds_after").agg(F.count(F.lit(1)).alias("sessions"))


def airing_overlap_flags(spark: SparkSession, root: str) -> DataFrame:
    """Forward-looking overlap flags per attribution airing."""
    t = Tables(spark, root)
    return overlap_flags(attribution_airings(t))


def airing_overlap_details(spark: SparkSession, root: str) -> DataFrame:
    """Other airings starting inside each airing's window, with the gap."""
    t = Tables(spark, root)
    p = overlap_pairs(attribution_airings(t), window_span_bound(t))
    p = p.where((F.col("other_start") >= F.col("start")) & (F.col("other_start") < F.col("window_end")))
    return p.select("occurrence_id", "overlap_id",
                    (seconds_between(F.col("other_start"), F.col("start")) / 60.0).alias("gap_minutes"))


def sourced_pairs(t: Tables) -> DataFrame:
    return response_pair_rows(attribution_airings(t), attribution_sessions(t, with_source=True),
                              ("calculated_source",))


def response_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Arrival density in 10 s bins over ±600 s, by traffic source."""
    return offset_histogram(sourced_pairs(Tables(spark, root)), "calculated_source", "time_diff")


def response_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample deviation and count of time differences by source."""
    p = sourced_pairs(Tables(spark, root))
    return p.groupBy("calculated_source").agg(F.avg("time_diff").alias("mean_diff"),
                                              F.stddev_samp("time_diff").alias("std_diff"),
                                              F.count(F.lit(1)).alias("pairs"))


def approx_response_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of time difference by source."""
    p = sourced_pairs(Tables(spark, root))
    q = F.percentile_approx("time_diff", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = p.groupBy("calculated_source").agg(F.count(F.lit(1)).alias("pairs"), q.alias("__q"))
    return out.select("calculated_source", "pairs", *[F.col("__q")[i].alias(n) for i, n in
                                                      enumerate(["p25", "p50", "p75", "p90"])])


def peak_response_lag(spark: SparkSession, root: str) -> DataFrame:
    """Kernel-density peak of session arrival lag per airing."""
    t = Tables(spark, root)
    return peak_lags(response_pair_rows(attribution_airings(t), attribution_sessions(t)))


def lag_by_ad_length(spark: SparkSession, root: str) -> DataFrame:
    """Peak-lag statistics and a 30-bin histogram per creative length."""
    t = Tables(spark, root)
    airings = attribution_airings(t)
    peaks = peak_lags(response_pair_rows(airings, attribution_sessions(t))).where(F.col("peak_lag").isNotNull())
    rows = peaks.join(airings.select("occurrence_id", "length_seconds"), "occurrence_id")
    return equal_width_counts(rows, "length_seconds", "peak_lag").select(
        "length_seconds", "airings", "mean_lag", "std_lag", "min_lag", "max_lag", "counts")


def cohort_selection(spark: SparkSession, root: str, advertiser: str = "a0F8b00000QzXkLEAV",
                     start: str = "2024-03-01", end: str = "2024-06-01",
                     excluded_origins: tuple[str, ...] = ("manual",), national_only: bool = False,
                     countries: tuple[str, ...] = ("US", "CA")) -> DataFrame:
    """Airings and sessions of one advertiser in [start, end), filtered, as the
    input of an attribution study."""
    t = Tables(spark, root)
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    dim = creative_dimension(t).where(F.col("crm_advertiser_id") == advertiser).select("encoding_id")
    a = current_airings(t.detections, ["encoding_id", "broadcaster_id", "date_time", "origin"]).where(
        (F.col("date_time") >= lo) & (F.col("date_time") < hi))
    a = a.where(F.lower(F.trim("origin")).isNull() | ~F.lower(F.trim("origin")).isin(*excluded_origins))
    a = a.join(dim, "encoding_id", "left_semi")
    if national_only:
        a = a.join(t.channels.select("broadcaster_id", "dma_id"), "broadcaster_id", "left").where(
            F.col("dma_id").isNull() | (F.col("dma_id") == "808080"))
    s = current_sessions(t.web_sessions).where(
        (F.col("crm_advertiser_id") == advertiser) & (F.col("created_time") >= lo) & (F.col("created_time") < hi)
        & F.upper(F.trim("country")).isin(*countries))
    return (a.select(F.lit("airing").alias("kind"), F.col("occurrence_id").cast("string").alias("id"),
                     F.col("date_time").alias("at"))
            .unionByName(s.select(F.lit("session").alias("kind"), F.col("activity_session_id").alias("id"),
                                  F.col("created_time").alias("at"))))


def attribution_report_rows(t: Tables, staged: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    airings = attribution_airings(t)
    sessions = attribution_sessions(t, with_source=True).select(
        "crm_advertiser_id", "activity_session_id", "created_time", "calculated_source")
    if staged:
        airings, sessions = stage(airings, "attribution-airings"), stage(sessions, "attribution-sessions")
    bound = window_span_bound(t)
    wpairs = window_pairs(airings, sessions, bound)
    rpairs = response_pair_rows(airings, sessions, ("calculated_source",))
    if staged:
        wpairs, rpairs = stage(wpairs, "window-pairs"), stage(rpairs, "response-pairs")
    report = (airings.select("occurrence_id", "crm_advertiser_id", "start", "window_end")
              .join(credit_per_airing(airings, wpairs), "occurrence_id")
              .join(overlap_flags(airings), "occurrence_id")
              .join(peak_lags(rpairs).select("occurrence_id", "peak_lag"), "occurrence_id", "left"))
    weights = wpairs.select("occurrence_id", "activity_session_id", "seconds_after",
                            F.exp(-DECAY_PER_SECOND * F.col("seconds_after")).alias("weight"))
    credit_lists = weights.groupBy("occurrence_id").agg(F.array_sort(F.collect_list(
        F.struct("seconds_after", "activity_session_id", "weight"))).alias("sessions"))
    return report, rpairs, credit_lists


def run_attribution_report(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Write the per-airing report, response histogram and statistics, and the
    per-airing credit lists under ``out_root``; returns the table paths."""
    report, rpairs, credit_lists = attribution_report_rows(Tables(spark, root), staged=True)
    paths = {name: f"{out_root}/{name}" for name in ("report", "histogram", "stats", "credit_lists")}
    report.write.mode("overwrite").parquet(paths["report"])
    offset_histogram(rpairs, "calculated_source", "time_diff").write.mode("overwrite").parquet(paths["histogram"])
    (rpairs.groupBy("calculated_source").agg(F.avg("time_diff").alias("mean_diff"),
                                             F.stddev_samp("time_diff").alias("std_diff"),
                                             F.count(F.lit(1)).alias("pairs"))
     .write.mode("overwrite").parquet(paths["stats"]))
    credit_lists.write.mode("overwrite").parquet(paths["credit_lists"])
    return paths


def tv_web_attribution_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the attribution report into scratch space and read the per-airing rows back."""
    paths = run_attribution_report(spark, root, scratch_path(spark, f"attribution-{uuid.uuid4().hex[:6]}"))
    return spark.read.parquet(paths["report"])


def response_lift(pairs: DataFrame, airings: DataFrame) -> DataFrame:
    """Sessions in the 600 s after each airing against the 600 s before it:
    the baseline-corrected response (lift = after - before).  Airings
    without pairs get zeros."""
    counts = pairs.groupBy("occurrence_id").agg(
        F.count_if(F.col("time_diff") < 0).alias("sessions_before"),
        F.count_if(F.col("time_diff") >= 0).alias("sessions_after"))
    zero = F.lit(0).cast("bigint")
    out = airings.select("occurrence_id", "crm_advertiser_id").join(counts, "occurrence_id", "left").select(
        "occurrence_id", "crm_advertiser_id", F.coalesce("sessions_before", zero).alias("sessions_before"),
        F.coalesce("sessions_after", zero).alias("sessions_after"))
    return out.withColumn("lift", F.col("sessions_after") - F.col("sessions_before"))


def airing_response_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per airing: sessions of its advertiser in the ten minutes before and
    after the start, and their difference."""
    t = Tables(spark, root)
    airings = attribution_airings(t)
    return response_lift(response_pair_rows(airings, attribution_sessions(t)), airings)


def credit_by_source(pairs: DataFrame) -> DataFrame:
    """Sessions, pairs and decayed credit per advertiser and traffic source, with the source's share of the
    advertiser's credit (null if that is 0).  Pairs are counted by session first, so a source that holds most
    sessions is summed from many tasks."""
    weight = F.exp(-DECAY_PER_SECOND * F.col("seconds_after"))
    per_session = pairs.groupBy("crm_advertiser_id", "calculated_source", "activity_session_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(weight).alias("w"))
    totals = per_session.groupBy("crm_advertiser_id", "calculated_source").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("pairs"), F.sum("w").alias("credit"))
    whole = F.sum("credit").over(Window.partitionBy("crm_advertiser_id"))
    return totals.withColumn("credit_share", F.try_divide("credit", whole))


def session_credit_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Which traffic sources carry the visits that airings are credited with, from the response-study sessions."""
    t = Tables(spark, root)
    sessions = with_tracking(current_sessions(t.response_sessions).where(F.col("crm_advertiser_id").isNotNull()))
    return credit_by_source(window_pairs(attribution_airings(t), sessions, window_span_bound(t), ("calculated_source",)))
