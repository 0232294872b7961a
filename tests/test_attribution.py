"""Attribution jobs against their reference SQL, plus boundary cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from castlake.operators.density import kde_mode
from castlake.operators.intervals import band_join
from castlake.plans import attribution, attribution_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (attribution.channel_response_value, attribution_sql.CHANNEL_RESPONSE_VALUE),
    (attribution.attribution_window, attribution_sql.ATTRIBUTION_WINDOW),
    (attribution.airing_session_candidates, attribution_sql.AIRING_SESSION_CANDIDATES),
    (attribution.airing_credit, attribution_sql.AIRING_CREDIT),
    (attribution.response_pairs, attribution_sql.RESPONSE_PAIRS),
    (attribution.market_session_matches, attribution_sql.MARKET_SESSION_MATCHES),
    (attribution.exact_offset_curve, attribution_sql.EXACT_OFFSET_CURVE),
    (attribution.airing_overlap_flags, attribution_sql.AIRING_OVERLAP_FLAGS),
    (attribution.airing_overlap_details, attribution_sql.AIRING_OVERLAP_DETAILS),
    (attribution.response_histogram, attribution_sql.RESPONSE_HISTOGRAM),
    (attribution.response_stats, attribution_sql.RESPONSE_STATS),
    (attribution.peak_response_lag, attribution_sql.PEAK_RESPONSE_LAG),
    (attribution.lag_by_ad_length, attribution_sql.LAG_BY_AD_LENGTH),
    (attribution.cohort_selection, attribution_sql.COHORT_SELECTION),
    (attribution.tv_web_attribution_report, attribution_sql.TV_WEB_ATTRIBUTION_REPORT),
    (attribution.airing_response_lift, attribution_sql.AIRING_RESPONSE_LIFT),
    (attribution.session_credit_by_source, attribution_sql.SESSION_CREDIT_BY_SOURCE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck001.sql(sql)), job.__name__)


def test_national_only_cohort(spark, sf001, duck001):
    got = attribution.cohort_selection(spark, sf001, national_only=True)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck001.sql(attribution_sql.cohort_selection_sql(True))))


def test_window_bounds_and_weights(spark):
    # An airing with length 0 (read as 30 s, window end at +330 s) and
    # sessions at -1, 0, 100, 330 and 331 s.
    airings = spark.createDataFrame([(1, "A", "2024-05-01 10:00:00")], "occurrence_id long, crm_advertiser_id string, s string") \
        .select("occurrence_id", "crm_advertiser_id", F.to_timestamp("s").alias("start")) \
        .withColumn("window_end", F.timestamp_add("SECOND", F.lit(330), F.col("start")))
    offs = [-1, 0, 100, 330, 331]
    sessions = spark.createDataFrame([(f"s{o}", "A", o) for o in offs], "activity_session_id string, crm_advertiser_id string, o int") \
        .select("activity_session_id", "crm_advertiser_id",
                F.timestamp_add("SECOND", F.col("o"), F.to_timestamp(F.lit("2024-05-01 10:00:00"))).alias("created_time"))
    pairs = attribution.window_pairs(airings, sessions)
    credit = attribution.credit_per_airing(airings, pairs).collect()[0]
    assert credit["sessions_in_window"] == 3
    assert math.isclose(credit["credit"], 1 + math.exp(-1) + math.exp(-3.3), rel_tol=1e-12)


def test_band_join_equals_naive_join(spark):
    iv = spark.range(0, 200).select(F.col("id").alias("iid"), (F.col("id") % 3).alias("k"),
                                    F.timestamp_seconds(F.col("id") * 37).alias("lo"))
    iv = iv.withColumn("hi", F.timestamp_add("SECOND", F.lit(95), F.col("lo")))
    pts = spark.range(0, 500).select(F.col("id").alias("pid"), (F.col("id") % 3).alias("k"),
                                     F.timestamp_seconds(F.col("id") * 13).alias("t"))
    fast = band_join(iv, pts, ["k"], F.col("lo"), F.col("hi"), F.col("t"), 60).select("iid", "pid")
    naive = iv.alias("a").join(pts.alias("b"), (F.col("a.k") == F.col("b.k")) & (F.col("b.t") >= F.col("a.lo"))
                               & (F.col("b.t") <= F.col("a.hi"))).select("iid", "pid")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, naive.collect()))


def test_kde_mode_null_for_degenerate_groups(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (2, 7.0), (3, -100.0), (3, 100.0), (3, 110.0)],
                               "g long, x double")
    got = {r["g"]: r["peak"] for r in kde_mode(df, "g", "x").collect()}
    assert got[1] is None and got[2] is None and got[3] is not None and 90 < got[3] < 120


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    approx = {r["calculated_source"]: r for r in attribution.approx_response_quantiles(spark, sf001).collect()}
    pairs = attribution.sourced_pairs(attribution.Tables(spark, sf001)).select("calculated_source", "time_diff")
    exact: dict = {}
    for r in pairs.collect():
        exact.setdefault(r[0], []).append(r[1])
    for src, xs in exact.items():
        xs.sort()
        n = len(xs)
        assert approx[src]["pairs"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            lo = xs[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= approx[src][name] <= hi


def test_band_join_long_intervals_match_naive(spark):
    # Two intervals far longer than the bucket width, among ordinary ones.
    iv = spark.range(0, 50).select(F.col("id").alias("iid"), (F.col("id") % 2).alias("k"),
                                   F.timestamp_seconds(F.col("id") * 37).alias("lo"))
    iv = iv.withColumn("hi", F.timestamp_add("SECOND", F.when(F.col("iid") < 2, F.lit(4_000_000))
                                             .otherwise(F.lit(95)), F.col("lo")))
    pts = spark.range(0, 400).select(F.col("id").alias("pid"), (F.col("id") % 2).alias("k"),
                                     F.timestamp_seconds(F.col("id") * 9973).alias("t"))
    fast = band_join(iv, pts, ["k"], F.col("lo"), F.col("hi"), F.col("t"), 60).select("iid", "pid")
    naive = iv.alias("a").join(pts.alias("b"), (F.col("a.k") == F.col("b.k")) & (F.col("b.t") >= F.col("a.lo"))
                               & (F.col("b.t") <= F.col("a.hi"))).select("iid", "pid")
    got, want = sorted(map(tuple, fast.collect())), sorted(map(tuple, naive.collect()))
    assert got == want and len(want) > 100
