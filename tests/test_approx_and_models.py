"""Approximate aggregates within their error bounds, the bot model's held-out
quality, clone chain roots against a brute-force walk, and audit stamps."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from castlake.plans import airings, bots, creatives, stability


def test_approx_daily_sessions_within_five_percent(spark, sf001, duck001):
    got = {(r["day"], r["crm_advertiser_id"]): r["sessions"] for r in bots.approx_daily_sessions(spark, sf001).collect()}
    exact = duck001.sql("SELECT CAST(timezone('UTC', created_time) AS DATE), crm_advertiser_id, "
                        "count(DISTINCT activity_session_id) FROM web_sessions WHERE activity_session_id IS NOT NULL "
                        "AND crm_advertiser_id IS NOT NULL GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for day, adv, n in exact:
        assert abs(got[(day, adv)] - n) <= max(1, 0.05 * n)


def test_approx_distinct_ips_within_five_percent(spark, sf001, duck001):
    got = {(r[0], r[1]): r[2] for r in stability.approx_distinct_ips_by_state(spark, sf001).collect()}
    exact = duck001.sql("SELECT g.geo_state, g.geo_country, count(DISTINCT p.ip_address) FROM pageviews p "
                        "JOIN geos g ON g.geo_type = 'zip' AND g.geo_location = upper(replace(p.zip_code, ' ', '')) "
                        "GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for st, c, n in exact:
        assert abs(got[(st, c)] - n) <= max(1, 0.05 * n)


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_bot_classifier_held_out_auc(spark, sf001):
    scores = bots.bot_session_classifier(spark, sf001)
    from castlake.operators.latest import current_sessions
    from castlake.sources.tables import Tables
    truth = current_sessions(Tables(spark, sf001).web_sessions).select("activity_session_id", "is_bot")
    rows = scores.join(truth, "activity_session_id").collect()
    assert all(0.0 <= r["bot_score"] <= 1.0 for r in rows)
    assert _auc([(r["bot_score"], r["is_bot"]) for r in rows]) >= 0.70


def test_clone_chain_roots_brute_force(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in creatives.clone_chain_roots(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.sql(f"SELECT encoding_id, clone_of FROM (SELECT *, row_number() OVER (PARTITION BY encoding_id "
                   f"ORDER BY last_updated DESC NULLS LAST) rn FROM read_parquet('{sf001}/encodings.parquet')) "
                   "WHERE rn = 1").fetchall()
    parent = {e: p for e, p in rows}
    for e in parent:
        path, cur = [e], e
        while True:
            p = parent.get(cur)
            if p is None or p == 0 or p not in parent:
                expect = (cur, len(path) - 1)
                break
            if p in path:
                expect = (min(path[path.index(p):]), len(path))
                break
            path.append(p)
            cur = p
        assert got[e] == expect, e


def test_clone_cycle_and_chain(spark):
    from castlake.operators.chains import chain_roots
    df = spark.createDataFrame([(1, None), (2, 1), (3, 2), (10, 11), (11, 12), (12, 10), (13, 12), (20, 99)],
                               "encoding_id long, clone_of long")
    got = {r[0]: (r[1], r[2]) for r in chain_roots(df, "encoding_id", "clone_of").collect()}
    assert got[3] == (1, 2) and got[1] == (1, 0) and got[20] == (20, 0)
    assert got[10] == (10, 3) and got[13] == (10, 4)


def test_audit_stamp_laws(spark, sf001):
    a = airings.run_audit_stamp(spark, sf001)
    b = airings.run_audit_stamp(spark, sf001)
    ids = a.select("audit_id").distinct().collect()
    assert len(ids) == 1 and a.select("audit_time").distinct().count() == 1
    assert ids[0][0] != b.select("audit_id").first()[0]
    assert a.count() == pq.ParquetFile(f"{sf001}/detections.parquet").metadata.num_rows
    assert a.where(F.col("last_updated").isNull()).count() == 0
