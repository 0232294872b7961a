"""Reference SQL (DuckDB) for the attribution jobs."""

from castlake.plans.common_sql import ATTRIBUTION_CTES, CURRENT_AIRINGS, DIMENSION_CTES
from castlake.plans.sessions_sql import SOURCES, TRACKING

_SECS = "(epoch_us({a}) - epoch_us({b})) / 1e6"

WINDOW_PAIRS = (
    "window_pairs AS (SELECT a.occurrence_id, s.activity_session_id, "
    f"{_SECS.format(a='s.created_time', b='a.start')} AS seconds_after FROM attribution_windows a "
    "JOIN attribution_sessions s ON s.crm_advertiser_id = a.crm_advertiser_id "
    "AND s.created_time >= a.start AND s.created_time <= a.window_end)")

RESPONSE_PAIR_ROWS = (
    "response_pair_rows AS (SELECT a.occurrence_id, s.activity_session_id, s.calculated_source, "
    f"{_SECS.format(a='s.created_time', b='a.start')} AS time_diff FROM attribution_airings a "
    "JOIN sources s ON s.crm_advertiser_id = a.crm_advertiser_id "
    "AND s.created_time >= a.start - INTERVAL 600 SECOND AND s.created_time <= a.start + INTERVAL 600 SECOND)")

_BASE = f"WITH {ATTRIBUTION_CTES}, {WINDOW_PAIRS}"
_SOURCED = f"WITH {ATTRIBUTION_CTES}, {TRACKING}, {SOURCES}, {RESPONSE_PAIR_ROWS}"

ATTRIBUTION_WINDOW = (f"{_BASE} SELECT occurrence_id, crm_advertiser_id, start, length_seconds, window_end "
                      "FROM attribution_windows")

AIRING_SESSION_CANDIDATES = (
    f"{_BASE} SELECT a.occurrence_id, coalesce(list({{'activity_session_id': p.activity_session_id, "
    "'seconds_after': p.seconds_after} ORDER BY p.seconds_after, p.activity_session_id) "
    "FILTER (WHERE p.activity_session_id IS NOT NULL), []) AS sessions FROM attribution_windows a "
    "LEFT JOIN window_pairs p USING (occurrence_id) GROUP BY a.occurrence_id")

_CREDIT = ("credit AS (SELECT a.occurrence_id, count(p.activity_session_id) AS sessions_in_window, "
           "coalesce(sum(CASE WHEN p.seconds_after < 0 THEN 0.0 ELSE exp(-0.01 * p.seconds_after) END), 0.0) "
           "AS credit FROM attribution_windows a LEFT JOIN window_pairs p USING (occurrence_id) "
           "GROUP BY a.occurrence_id)")

AIRING_CREDIT = f"{_BASE}, {_CREDIT} SELECT * FROM credit"

RESPONSE_PAIRS = (f"WITH {ATTRIBUTION_CTES}, {TRACKING}, {SOURCES}, {RESPONSE_PAIR_ROWS} "
                  "SELECT occurrence_id, activity_session_id, time_diff FROM response_pair_rows")

_MARKET = (
    "market_pairs AS (SELECT a.occurrence_id, s.activity_session_id, c.dma_id, "
    f"{_SECS.format(a='s.created_time', b='a.start')} AS seconds_after FROM attribution_windows a "
    "JOIN channels c USING (broadcaster_id) JOIN attribution_sessions s ON s.crm_advertiser_id = a.crm_advertiser_id "
    "AND CAST(s.market_dma_id AS VARCHAR) = c.dma_id AND s.created_time >= a.start "
    "AND s.created_time <= a.window_end WHERE c.dma_id IS NOT NULL)")

MARKET_SESSION_MATCHES = f"{_BASE}, {_MARKET} SELECT * FROM market_pairs"
EXACT_OFFSET_CURVE = (f"{_BASE}, {_MARKET} SELECT seconds_after, count(*) AS sessions FROM market_pairs "
                      "GROUP BY seconds_after")

_FLAGS = (
    "flags AS (SELECT a.occurrence_id, "
    "EXISTS (SELECT 1 FROM attribution_windows b WHERE b.crm_advertiser_id = a.crm_advertiser_id "
    "AND b.occurrence_id <> a.occurrence_id AND b.start >= a.start AND b.start < a.window_end) AS overlaps, "
    "EXISTS (SELECT 1 FROM attribution_windows b WHERE b.crm_advertiser_id = a.crm_advertiser_id "
    "AND b.start > a.start AND b.start < a.start + INTERVAL 300 SECOND) AS has_overlap "
    "FROM attribution_windows a)")

AIRING_OVERLAP_FLAGS = f"{_BASE}, {_FLAGS} SELECT * FROM flags"

AIRING_OVERLAP_DETAILS = (
    f"{_BASE} SELECT a.occurrence_id, b.occurrence_id AS overlap_id, "
    f"{_SECS.format(a='b.start', b='a.start')} / 60.0 AS gap_minutes FROM attribution_windows a "
    "JOIN attribution_windows b ON b.crm_advertiser_id = a.crm_advertiser_id AND b.occurrence_id <> a.occurrence_id "
    "AND b.start >= a.start AND b.start < a.window_end")

RESPONSE_HISTOGRAM = (
    f"{_SOURCED}, binned AS (SELECT calculated_source, CAST(least(floor((time_diff + 600) / 10) + 1, 120) AS INT) "
    "AS bin FROM response_pair_rows), counts AS (SELECT calculated_source, bin, count(*) AS n FROM binned GROUP BY 1, 2) "
    "SELECT calculated_source, bin, -600 + 10.0 * (bin - 1) AS bin_start, n, "
    "n / (sum(n) OVER (PARTITION BY calculated_source) * 10.0) AS density FROM counts")

RESPONSE_STATS = (f"{_SOURCED} SELECT calculated_source, avg(time_diff) AS mean_diff, stddev_samp(time_diff) "
                  "AS std_diff, count(*) AS pairs FROM response_pair_rows GROUP BY calculated_source")

_PEAKS = (
    "stats AS (SELECT occurrence_id, count(*) AS n, stddev_samp(time_diff) AS s FROM response_pair_rows GROUP BY 1), "
    "usable AS (SELECT occurrence_id, s * pow(CAST(n AS DOUBLE), -0.2) AS h FROM stats WHERE n >= 2 AND s > 0), "
    "dens AS (SELECT occurrence_id, i, sum(exp(-(z * z) / 2)) AS f FROM (SELECT r.occurrence_id, g.i, "
    "((-600.0 + (g.i * 1200.0) / 1199.0) - r.time_diff) / u.h AS z FROM response_pair_rows r "
    "JOIN usable u USING (occurrence_id) CROSS JOIN range(0, 1200) g(i)) GROUP BY 1, 2), "
    "best AS (SELECT occurrence_id, -600.0 + (i * 1200.0) / 1199.0 AS peak_lag FROM (SELECT *, row_number() OVER "
    "(PARTITION BY occurrence_id ORDER BY CAST(printf('%.8e', f) AS DOUBLE) DESC, i) AS rn FROM dens) WHERE rn = 1), "
    "peaks AS (SELECT s.occurrence_id, s.n AS pairs, b.peak_lag FROM stats s LEFT JOIN best b USING (occurrence_id))")

PEAK_RESPONSE_LAG = f"{_SOURCED}, {_PEAKS} SELECT * FROM peaks"

LAG_BY_AD_LENGTH = (
    f"{_SOURCED}, {_PEAKS}, rows AS (SELECT p.peak_lag, a.length_seconds FROM peaks p JOIN attribution_airings a "
    "USING (occurrence_id) WHERE p.peak_lag IS NOT NULL), "
    "g AS (SELECT length_seconds, count(*) AS airings, avg(peak_lag) AS mean_lag, stddev_samp(peak_lag) AS std_lag, "
    "min(peak_lag) AS min_lag, max(peak_lag) AS max_lag FROM rows GROUP BY 1), "
    "b AS (SELECT r.length_seconds, CASE WHEN g.max_lag > g.min_lag THEN CAST(least(floor((r.peak_lag - g.min_lag) "
    "/ (g.max_lag - g.min_lag) * 30), 29) AS INT) ELSE 0 END AS bin FROM rows r JOIN g USING (length_seconds)), "
    "bc AS (SELECT length_seconds, bin, count(*) AS n FROM b GROUP BY 1, 2), "
    "grid AS (SELECT g.length_seconds, k.bin FROM g CROSS JOIN range(0, 30) k(bin)) "
    "SELECT g.*, (SELECT list(coalesce(bc.n, 0) ORDER BY grid.bin) FROM grid LEFT JOIN bc USING (length_seconds, bin) "
    "WHERE grid.length_seconds = g.length_seconds) AS counts FROM g")


def cohort_selection_sql(national_only: bool = False) -> str:
    national = ("AND (c.dma_id IS NULL OR c.dma_id = '808080')" if national_only else "")
    return (
        f"WITH {ATTRIBUTION_CTES} SELECT 'airing' AS kind, CAST(a.occurrence_id AS VARCHAR) AS id, a.date_time AS at "
        "FROM current_airings a JOIN creative_dimension d USING (encoding_id) LEFT JOIN channels c USING (broadcaster_id) "
        "WHERE d.crm_advertiser_id = 'a0F8b00000QzXkLEAV' AND a.date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' "
        "AND a.date_time < TIMESTAMPTZ '2024-06-01 00:00:00+00' AND (a.origin IS NULL OR lower(trim(a.origin)) "
        f"NOT IN ('manual')) {national} UNION ALL SELECT 'session', activity_session_id, created_time "
        "FROM current_sessions WHERE crm_advertiser_id = 'a0F8b00000QzXkLEAV' "
        "AND created_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND created_time < TIMESTAMPTZ '2024-06-01 00:00:00+00' "
        "AND upper(trim(country)) IN ('US', 'CA')")


COHORT_SELECTION = cohort_selection_sql(False)

TV_WEB_ATTRIBUTION_REPORT = (
    f"{_SOURCED}, {WINDOW_PAIRS}, {_CREDIT}, {_FLAGS}, {_PEAKS} SELECT a.occurrence_id, a.crm_advertiser_id, a.start, "
    "a.window_end, c.sessions_in_window, c.credit, f.overlaps, f.has_overlap, p.peak_lag FROM attribution_windows a "
    "JOIN credit c USING (occurrence_id) JOIN flags f USING (occurrence_id) LEFT JOIN peaks p USING (occurrence_id)")

AIRING_RESPONSE_LIFT = (
    f"{_SOURCED}, c AS (SELECT occurrence_id, count(*) FILTER (WHERE time_diff < 0) AS b, "
    "count(*) FILTER (WHERE time_diff >= 0) AS a FROM response_pair_rows GROUP BY 1) "
    "SELECT w.occurrence_id, w.crm_advertiser_id, coalesce(c.b, 0) AS sessions_before, "
    "coalesce(c.a, 0) AS sessions_after, coalesce(c.a, 0) - coalesce(c.b, 0) AS lift "
    "FROM attribution_airings w LEFT JOIN c USING (occurrence_id)")

SESSION_CREDIT_BY_SOURCE = (
    f"WITH {ATTRIBUTION_CTES}, {TRACKING}, {SOURCES}, totals AS (SELECT a.crm_advertiser_id, s.calculated_source, "
    "count(DISTINCT s.activity_session_id) AS sessions, count(*) AS pairs, "
    f"sum(exp(-0.01 * {_SECS.format(a='s.created_time', b='a.start')})) AS credit FROM attribution_windows a "
    "JOIN sources s ON s.crm_advertiser_id = a.crm_advertiser_id AND s.created_time >= a.start "
    "AND s.created_time <= a.window_end GROUP BY ALL) SELECT *, credit / nullif(sum(credit) OVER "
    "(PARTITION BY crm_advertiser_id), 0) AS credit_share FROM totals").replace("web_sessions", "response_sessions")

CHANNEL_RESPONSE_VALUE = (
    f"WITH credit AS ({AIRING_CREDIT.replace('FROM web_sessions', 'FROM response_sessions')}), {DIMENSION_CTES}, {CURRENT_AIRINGS}, priced AS ("
    "SELECT d.crm_advertiser_id, a.broadcaster_id, CASE WHEN NOT isnan(a.cost) THEN a.cost END AS cost, c.sessions_in_window, c.credit "
    "FROM credit c JOIN current_airings a USING (occurrence_id) JOIN creative_dimension d USING (encoding_id)) "
    "SELECT p.crm_advertiser_id, p.broadcaster_id, any_value(h.callsign) AS callsign, count(*) AS airings, sum(sessions_in_window) AS sessions, "
    "sum(credit) AS credit, sum(cost) AS known_cost, CASE WHEN sum(credit) FILTER (WHERE cost IS NOT NULL) <> 0 "
    "THEN sum(cost) / sum(credit) FILTER (WHERE cost IS NOT NULL) END AS cost_per_credit "
    "FROM priced p LEFT JOIN channels h ON h.broadcaster_id = p.broadcaster_id GROUP BY 1, 2")
