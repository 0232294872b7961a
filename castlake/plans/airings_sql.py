"""Reference SQL (DuckDB) for the airing fact jobs."""

from castlake.plans.common_sql import CURRENT_AIRINGS, CURRENT_CREATIVES

_UTC = "timezone('UTC', date_time)"
_MONDAY = f"CAST(date_trunc('week', {_UTC}) AS DATE)"

BROADCAST_WEEK_ASSIGNMENT = (
    f"WITH {CURRENT_AIRINGS} SELECT occurrence_id, date_time, bcw_start, bcw_end, "
    "CAST(year(bcw_end) AS INT) AS bcm_year, CAST(month(bcw_end) AS INT) AS bcm_month FROM "
    f"(SELECT occurrence_id, date_time, {_MONDAY} AS bcw_start, {_MONDAY} + 6 AS bcw_end "
    "FROM current_airings)")

AIRING_CALENDAR_LABELS = (
    f"WITH {CURRENT_AIRINGS} SELECT occurrence_id, d AS segments_date, dayname(d) AS day_of_week, "
    "'TV' AS media, strftime(d, '%Y-%m') AS month_label, "
    "CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_label, "
    "strftime(CAST(date_trunc('week', d) AS DATE), '%Y-%m-%d') || '/' || "
    "strftime(CAST(date_trunc('week', d) AS DATE) + 6, '%Y-%m-%d') AS week_label, "
    "strftime(d, '%Y') AS year_label FROM "
    f"(SELECT occurrence_id, CAST({_UTC} AS DATE) AS d FROM current_airings)")

PARTITION_DATE_KEYS = (
    f"WITH {CURRENT_AIRINGS} SELECT occurrence_id, CAST(year(t) AS INT) AS year, "
    "CAST(month(t) AS INT) AS month, CAST(day(t) AS INT) AS day, strftime(t, '%Y-%m') AS year_month, "
    "CAST(date_trunc('week', t) AS DATE) AS week_monday, "
    "CAST(round((day(t) - 1) / 7 + 1) AS INT) AS week_within_month "
    f"FROM (SELECT occurrence_id, {_UTC} AS t FROM current_airings)")

AIRING_MONTHS_PRESENT = (
    f"WITH {CURRENT_AIRINGS} SELECT CAST(year({_UTC}) AS INT) AS year, "
    f"CAST(month({_UTC}) AS INT) AS month, count(*) AS airings FROM current_airings GROUP BY 1, 2")

AIRING_HIGH_WATER_MARK = (
    "SELECT coalesce(max(last_updated), TIMESTAMPTZ '1990-01-01 00:00:00+00') AS high_water, "
    f"min(CAST({_UTC} AS DATE)) AS first_date, max(CAST({_UTC} AS DATE)) AS last_date, "
    "count(*) AS rows FROM detections")

MONDAY_WEEK_SPINE = (
    f"WITH counts AS (SELECT {_MONDAY} AS week_start, count(*) AS n FROM detections GROUP BY 1), "
    f"bounds AS (SELECT min({_MONDAY}) AS lo, max({_MONDAY}) AS hi FROM detections), "
    "spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM bounds) "
    "SELECT s.week_start, s.week_start + 6 AS week_end, CAST(year(s.week_start + 6) AS INT) AS bcm_year, "
    "CAST(month(s.week_start + 6) AS INT) AS bcm_month, coalesce(c.n, 0) AS airings "
    "FROM spine s LEFT JOIN counts c USING (week_start)")

_CLONES = ("clones AS (SELECT clone_of AS source_encoding_id, encoding_id AS clone_id, "
           "CAST(row_number() OVER (PARTITION BY clone_of ORDER BY encoding_id) AS INT) AS clone_seq "
           "FROM current_creatives WHERE clone_of IS NOT NULL AND clone_of <> 0)")
_FANNED = ("fanned AS (SELECT a.*, 0 AS clone_seq, a.encoding_id AS source_encoding_id FROM current_airings a "
           "UNION ALL SELECT a.* REPLACE (c.clone_id AS encoding_id), c.clone_seq, a.encoding_id "
           "FROM current_airings a JOIN clones c ON c.source_encoding_id = a.encoding_id)")

AIRING_CLONE_FANOUT = (
    f"WITH {CURRENT_AIRINGS}, {CURRENT_CREATIVES}, {_CLONES}, {_FANNED} "
    "SELECT occurrence_id, CAST(clone_seq AS INT) AS clone_seq, encoding_id, source_encoding_id, date_time "
    "FROM fanned")

_CHANNEL_MARKETS = (
    "channel_markets AS (SELECT ch.broadcaster_id, ch.affiliate, ch.callsign, "
    "coalesce(ch.dma_id, '808080') AS dma_id, ch.is_cable, g.geo_market_id, g.geo_state FROM channels ch "
    "LEFT JOIN geos g ON g.geo_type = 'dma' AND g.geo_location = coalesce(ch.dma_id, '808080'))")


def _enriched(src: str) -> str:
    return (f"SELECT a.*, m.affiliate, m.callsign, coalesce(m.dma_id, '808080') AS dma_id, m.is_cable, "
            "m.geo_market_id, m.geo_state, c.format_id, coalesce(a.tv_show_id, -10) AS show_id "
            f"FROM {src} a LEFT JOIN channel_markets m USING (broadcaster_id) "
            "LEFT JOIN current_creatives c ON c.encoding_id = a.encoding_id")


AIRING_ENRICHMENT = (
    f"WITH {CURRENT_AIRINGS}, {CURRENT_CREATIVES}, {_CHANNEL_MARKETS} SELECT occurrence_id, encoding_id, "
    "broadcaster_id, date_time, affiliate, callsign, dma_id, is_cable, geo_market_id, geo_state, format_id, "
    f"show_id AS tv_show_id FROM ({_enriched('current_airings')})")

AIRING_FACT_LOAD = (
    f"WITH {CURRENT_AIRINGS}, {CURRENT_CREATIVES}, {_CLONES}, {_FANNED}, {_CHANNEL_MARKETS} "
    "SELECT occurrence_id, CAST(clone_seq AS INT) AS clone_seq, encoding_id, date_time, last_updated, "
    "broadcaster_id, affiliate, callsign, dma_id, show_id AS tv_show_id, format_id, geo_market_id, "
    f"{_MONDAY} AS bcw_start, CAST(year({_MONDAY} + 6) AS INT) AS bcm_year, "
    f"CAST(month({_MONDAY} + 6) AS INT) AS bcm_month, CAST(year({_UTC}) AS INT) AS year, "
    f"CAST(month({_UTC}) AS INT) AS month, CAST(day({_UTC}) AS INT) AS day FROM ({_enriched('fanned')})")

MULTI_DESTINATION_PUBLISH = AIRING_FACT_LOAD

FILL_AND_OVERRIDE = (
    "SELECT d.occurrence_id, d.broadcaster_id, coalesce(d.tv_show_id, -10) AS tv_show_id, "
    "CASE WHEN c.dma_id IS NULL OR c.dma_id IN ('500', '501', '502') THEN '808080' ELSE c.dma_id END AS dma_id, "
    "coalesce(c.affiliate, '') AS affiliate, coalesce(c.callsign, '') AS callsign "
    "FROM detections d LEFT JOIN channels c USING (broadcaster_id)")

ARCHIVE_COLLAPSE = (
    "SELECT occurrence_id, affiliate, callsign, dma_id FROM (SELECT d.occurrence_id, c.affiliate, c.callsign, "
    "c.dma_id, row_number() OVER (PARTITION BY d.occurrence_id ORDER BY c.affiliate NULLS LAST, "
    "c.callsign NULLS LAST, c.dma_id NULLS LAST) AS rn FROM detections d LEFT JOIN channels c "
    "USING (broadcaster_id)) WHERE rn = 1")

TOP_CHANNELS_BY_AIRINGS = (
    f"WITH {CURRENT_AIRINGS}, counts AS (SELECT broadcaster_id, count(*) AS airings FROM current_airings "
    "WHERE broadcaster_id IS NOT NULL GROUP BY 1), ranked AS (SELECT CAST(row_number() OVER "
    "(ORDER BY airings DESC, broadcaster_id) AS INT) AS rank, broadcaster_id, airings FROM counts) "
    "SELECT r.rank, r.broadcaster_id, c.callsign, r.airings FROM ranked r LEFT JOIN channels c "
    "USING (broadcaster_id) WHERE r.rank <= 20")

PARTITIONED_TABLE_WRITE = (
    f"WITH {CURRENT_AIRINGS} SELECT occurrence_id, encoding_id, date_time, last_updated, "
    f"CAST(year({_UTC}) AS INT) AS year, CAST(month({_UTC}) AS INT) AS month FROM current_airings")
