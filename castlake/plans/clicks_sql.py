"""Reference SQL (DuckDB) for the paid-click jobs."""

from castlake.plans.common_sql import CURRENT_SESSIONS

_RID = ("CASE WHEN regexp_full_match(regexp_extract({c}, '^[^~]*~([^~]*)', 1), '[0-9]+') "
        "THEN TRY_CAST(regexp_extract({c}, '^[^~]*~([^~]*)', 1) AS BIGINT) END")

CLICK_RESOURCE_IDS = (
    "SELECT click_view_gclid, click_view_keyword, click_view_ad_group_ad, "
    f"{_RID.format(c='click_view_keyword')} AS keyword_criterion_id, {_RID.format(c='click_view_ad_group_ad')} AS ad_id "
    "FROM (SELECT DISTINCT * FROM ad_clicks)")

_CLICKS = (
    "click_rows AS (SELECT DISTINCT * FROM ad_clicks WHERE click_view_gclid IS NOT NULL), "
    "clicks AS (SELECT r.click_view_gclid, d.segments_date, r.customer_id, r.campaign_id, r.ad_group_id, "
    "r.click_view_keyword, r.click_view_ad_group_ad FROM (SELECT *, row_number() OVER (PARTITION BY click_view_gclid "
    "ORDER BY click_view_keyword NULLS LAST, click_view_ad_group_ad NULLS LAST, segments_date, customer_id, "
    "campaign_id, ad_group_id, click_view_gbraid NULLS LAST, click_view_wbraid NULLS LAST, "
    "segments_ad_network_type, segments_click_type, segments_device) AS rn FROM click_rows) r "
    "JOIN (SELECT click_view_gclid, min(segments_date) AS segments_date FROM click_rows GROUP BY 1) d "
    "USING (click_view_gclid) WHERE r.rn = 1)")

_SESSION_LINK = (
    "first_sessions AS (SELECT gclid, created_time, activity_session_id FROM (SELECT *, row_number() OVER "
    "(PARTITION BY gclid ORDER BY created_time, activity_session_id) AS rn FROM current_sessions "
    "WHERE gclid IS NOT NULL) WHERE rn = 1), "
    "session_link AS (SELECT c.*, CASE WHEN CAST(timezone('UTC', f.created_time) AS DATE) BETWEEN c.segments_date "
    "AND c.segments_date + 1 THEN f.activity_session_id END AS activity_session_id, "
    "CASE WHEN CAST(timezone('UTC', f.created_time) AS DATE) BETWEEN c.segments_date AND c.segments_date + 1 "
    "THEN f.created_time END AS session_time FROM clicks c LEFT JOIN first_sessions f ON f.gclid = c.click_view_gclid)")

_CALL_LINK = (
    "last_calls AS (SELECT gclid, call_id, start_time_utc, duration FROM (SELECT *, row_number() OVER "
    "(PARTITION BY gclid ORDER BY start_time_utc DESC, call_id DESC) AS rn FROM calls WHERE gclid IS NOT NULL) "
    "WHERE rn = 1), call_link AS (SELECT s.*, l.call_id, l.start_time_utc AS call_start, l.duration, "
    "coalesce(s.session_time, l.start_time_utc) - INTERVAL 1 SECOND AS view_timestamp FROM session_link s "
    "LEFT JOIN last_calls l ON l.gclid = s.click_view_gclid)")

_BASE = f"WITH {CURRENT_SESSIONS}, {_CLICKS}, {_SESSION_LINK}, {_CALL_LINK}"

CLICK_SESSION_LINK = (f"{_BASE} SELECT click_view_gclid, segments_date, activity_session_id, session_time "
                      "FROM session_link")
CLICK_CALL_LINK = (f"{_BASE} SELECT click_view_gclid, call_id, call_start, duration, view_timestamp FROM call_link")
CLICK_LAKE_LOAD = (
    f"{_BASE} SELECT click_view_gclid, segments_date, customer_id, campaign_id, ad_group_id, "
    f"{_RID.format(c='click_view_keyword')} AS keyword_criterion_id, {_RID.format(c='click_view_ad_group_ad')} AS ad_id, "
    "activity_session_id, session_time, call_id, call_start, duration, view_timestamp FROM call_link")

OFFLINE_CONVERSION_FEED = (
    "WITH recent AS (SELECT DISTINCT * FROM ad_clicks WHERE segments_date BETWEEN DATE '2024-12-31' - 90 "
    "AND DATE '2024-12-31'), good AS (SELECT gclid, min(start_time_utc) AS t FROM calls WHERE gclid IS NOT NULL "
    "AND duration >= 60 GROUP BY 1), rows AS (SELECT CASE WHEN click_view_gclid IS NOT NULL THEN 'gclid' "
    "WHEN click_view_gbraid IS NOT NULL THEN 'gbraid' WHEN click_view_wbraid IS NOT NULL THEN 'wbraid' END AS id_type, "
    "coalesce(click_view_gclid, click_view_gbraid, click_view_wbraid) AS id_value, customer_id, g.t FROM recent r "
    "JOIN good g ON g.gclid = r.click_view_gclid) SELECT id_type, id_value, min(customer_id) AS customer_id, "
    "strftime(timezone('UTC', min(t)), '%Y-%m-%d %H:%M:%S') || '+00:00' AS conversion_time FROM rows GROUP BY 1, 2")

CAMPAIGN_CALL_FUNNEL = (
    "WITH first_click AS (SELECT * FROM ad_clicks WHERE click_view_gclid IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY click_view_gclid ORDER BY segments_date, customer_id, campaign_id) = 1), "
    f"linked AS ({CLICK_SESSION_LINK}) "
    "SELECT customer_id, campaign_id, count(*) AS clicks, "
    "count(*) FILTER (EXISTS (SELECT 1 FROM linked l WHERE l.click_view_gclid = f.click_view_gclid "
    "AND l.session_time IS NOT NULL)) AS clicks_with_session, "
    "count(*) FILTER (EXISTS (SELECT 1 FROM calls c WHERE c.gclid = f.click_view_gclid)) AS clicks_with_call, "
    "count(*) FILTER (EXISTS (SELECT 1 FROM calls c WHERE c.gclid = f.click_view_gclid AND c.duration >= 60)) "
    "AS clicks_with_long_call FROM first_click f GROUP BY ALL")
