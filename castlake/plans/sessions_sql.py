"""Reference SQL (DuckDB) for the session lake jobs."""

from castlake.functions.web import (
    PAID_LABELS, SEARCH_DOMAINS, SHOPPING_DOMAINS, SOCIAL_DOMAINS, TRACKING_PARAMETERS,
    URL_PARAMETERS, VIDEO_DOMAINS)
from castlake.plans.common_sql import CURRENT_SESSIONS

_VALUE = "CASE WHEN strpos(x, '=') > 0 THEN substr(x, strpos(x, '=') + 1) ELSE '' END"
_DECODED = f"coalesce(TRY(url_decode(replace({_VALUE}, '+', ' '))), {_VALUE})"


def _url_columns() -> str:
    cols = []
    for name, keys in URL_PARAMETERS:
        keys = (keys,) if isinstance(keys, str) else keys
        picks = ", ".join(f"list_filter(kv, lambda y: y.k = '{k}')[1].v" for k in keys)
        cols.append(f"CASE WHEN url IS NOT NULL THEN coalesce({picks}) END AS {name}")
    return ", ".join(cols)


URL_PARAMETERS_SQL = (
    f"WITH {CURRENT_SESSIONS}, p AS (SELECT activity_session_id, url, "
    "regexp_extract(url, '^([^?#]*)', 1) AS base, list_filter(list_transform(string_split("
    "regexp_extract(url, '^[^?]*\\?([^#]*)', 1), '&'), lambda x: {'k': split_part(x, '=', 1), "
    f"'v': {_DECODED}}}), lambda y: trim(y.v) <> '') AS kv FROM current_sessions) "
    f"SELECT activity_session_id, CASE WHEN url IS NOT NULL THEN base END AS base_url, {_url_columns()} FROM p")

_PAIRS = (f"list_transform(string_split(CASE WHEN strpos(url, '?') > 0 THEN substr(url, strpos(url, '?') + 1) END, "
          f"'&'), lambda x: {{'k': split_part(x, '=', 1), 'v': {_VALUE}}})")


def _tracking_struct() -> str:
    found = []
    for name in TRACKING_PARAMETERS:
        hit = f"list_filter(pairs, lambda y: y.k = '{name}')[1].v"
        found.append(f"CASE WHEN {hit} IS NOT NULL THEN {{'t': '{name}', 'v': {hit}}} END")
        if name == "gclid":
            found.append("CASE WHEN gclid IS NOT NULL AND gclid <> '' THEN {'t': 'gclid', 'v': gclid} END")
    return f"CASE WHEN url IS NOT NULL AND url <> '' THEN coalesce({', '.join(found)}) END"


TRACKING = (f"tracking AS (SELECT *, best.t AS tracking_type, best.v AS tracking_value FROM "
            f"(SELECT *, {_tracking_struct()} AS best FROM (SELECT *, {_PAIRS} AS pairs FROM current_sessions)))")

TRACKING_PARAMETER = (f"WITH {CURRENT_SESSIONS}, {TRACKING} SELECT activity_session_id, tracking_type, "
                      "tracking_value FROM tracking")

_DOMAIN = ("regexp_extract(split_part(string_split(referrer, '//')[-1], '/', 1), '([^.]*\\.)?[^.]*$', 0)")


def _source_case() -> str:
    parts = ["CASE WHEN referrer IS NULL OR trim(referrer) = '' THEN 'direct'"]
    for t, label in PAID_LABELS.items():
        parts.append(f"WHEN tracking_type = '{t}' THEN '{label}'")
    for group, domains in (("social", SOCIAL_DOMAINS), ("search", SEARCH_DOMAINS),
                           ("shopping", SHOPPING_DOMAINS), ("video", VIDEO_DOMAINS)):
        for dom in domains:
            name = dom.split(".")[0]
            plain = f"{name}-organic" if group == "search" else name
            parts.append(f"WHEN contains(d, '{dom}') THEN CASE WHEN tracking_type IS NOT NULL "
                         f"THEN '{name}-paid' ELSE '{plain}' END")
    parts.append("WHEN coalesce(contains(url, d), false) THEN 'direct' ELSE d END")
    return " ".join(parts)


SOURCES = (f"sources AS (SELECT *, {_source_case()} AS calculated_source FROM "
           f"(SELECT *, {_DOMAIN} AS d FROM tracking))")

TRAFFIC_SOURCE_LABEL = (f"WITH {CURRENT_SESSIONS}, {TRACKING}, {SOURCES} "
                        "SELECT activity_session_id, calculated_source FROM sources")

_GEO = ("geo_sessions AS (SELECT s.*, coalesce(z.geo_location, m.geo_location) AS g_location, "
        "CASE WHEN z.geo_location IS NOT NULL THEN z.geo_type ELSE m.geo_type END AS g_type, "
        "CASE WHEN z.geo_location IS NOT NULL THEN z.geo_city ELSE m.geo_city END AS g_city, "
        "CASE WHEN z.geo_location IS NOT NULL THEN z.geo_state ELSE m.geo_state END AS g_state, "
        "CASE WHEN z.geo_location IS NOT NULL THEN z.geo_country ELSE m.geo_country END AS g_country, "
        "CASE WHEN z.geo_location IS NOT NULL THEN z.geo_market_id ELSE m.geo_market_id END AS g_market_id "
        "FROM {src} s LEFT JOIN geos z ON z.geo_type = 'zip' AND z.geo_location = upper(replace(s.zip_code, ' ', '')) "
        "LEFT JOIN geos m ON m.geo_type = 'dma' AND upper(trim(s.country)) IN ('US', 'CA') "
        "AND m.geo_location = CAST(s.market_dma_id AS VARCHAR))")

SESSION_GEO_LOOKUP = (
    f"WITH {CURRENT_SESSIONS}, {_GEO.format(src='current_sessions')} SELECT activity_session_id, "
    "g_location AS geo_location, g_type AS geo_type, g_city AS geo_city, g_state AS geo_state, "
    "g_country AS geo_country, g_market_id AS geo_market_id FROM geo_sessions")

POSTAL_NORMALIZE = (
    "SELECT raw, upper(replace(raw, ' ', '')) AS normalized FROM (SELECT zip_code AS raw FROM web_sessions "
    "UNION SELECT zip_code FROM pageviews) WHERE raw IS NOT NULL")

LANDING_REFERRER = (
    f"WITH {CURRENT_SESSIONS}, firsts AS (SELECT activity_session_id, view_time, referrer FROM (SELECT *, "
    "row_number() OVER (PARTITION BY activity_session_id ORDER BY view_time, page_path NULLS LAST, "
    "referrer NULLS LAST) AS rn FROM pageviews WHERE activity_session_id IS NOT NULL) WHERE rn = 1) "
    "SELECT f.activity_session_id, f.view_time AS first_view_time, f.referrer AS landing_referrer "
    "FROM firsts f JOIN current_sessions s USING (activity_session_id)")

EXPORT_TIMESTAMP_TEXT = (
    f"WITH {CURRENT_SESSIONS} SELECT activity_session_id, "
    "coalesce(strftime(timezone('UTC', created_time), '%Y-%m-%d %H:%M:%S') || '+00:00', '') AS with_offset, "
    "strftime(timezone('UTC', created_time), '%Y-%m-%d %H:%M:%S') AS plain, "
    "strftime(timezone('UTC', created_time), '%Y-%m-%d %H:%M:%S.%g') AS millis FROM current_sessions")

SESSION_DEDUPE = (
    f"WITH {CURRENT_SESSIONS} SELECT activity_session_id, created_time, url, referrer, ip_address, zip_code, "
    "gclid, crm_advertiser_id FROM current_sessions")

_STRIP = "regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
SCHEMA_CONFORM = (
    f"SELECT coalesce({_STRIP.format(c='activity_session_id')}, '') AS activity_session_id, "
    f"coalesce({_STRIP.format(c='zip_code')}, '') AS zip_code, coalesce(market_dma_id, -1) AS market_dma_id, "
    "coalesce(page_count, -1) AS page_count, coalesce(is_bot, false) AS is_bot, coalesce(lat, -1.0) AS lat, "
    "'' AS region FROM web_sessions")

SESSION_LAKE_LOAD = (
    f"WITH {CURRENT_SESSIONS}, {TRACKING}, {SOURCES}, {_GEO.format(src='sources')} "
    "SELECT activity_session_id, created_time, crm_advertiser_id, tracking_type, tracking_value, "
    "calculated_source, g_location AS geo_location, g_type AS geo_type, g_market_id AS geo_market_id, "
    "g_state AS geo_state, CAST(date_trunc('week', timezone('UTC', created_time)) AS DATE) AS bcw_start, "
    "CAST(year(CAST(date_trunc('week', timezone('UTC', created_time)) AS DATE) + 6) AS INT) AS bcm_year, "
    "CAST(month(CAST(date_trunc('week', timezone('UTC', created_time)) AS DATE) + 6) AS INT) AS bcm_month, "
    "'DIGITAL' AS media, CAST(year(timezone('UTC', created_time)) AS INT) AS year, "
    "CAST(month(timezone('UTC', created_time)) AS INT) AS month, "
    "CAST(day(timezone('UTC', created_time)) AS INT) AS day FROM geo_sessions")

SESSION_SCHEMA_ENFORCE = (
    "SELECT coalesce(activity_session_id, '') AS activity_session_id, created_time, url, referrer, ip_address, "
    "coalesce(CAST(nullif(regexp_extract(zip_code, '^ *([0-9]{1,18}) *$', 1), '') AS BIGINT), -1) AS zip_code, country, "
    "coalesce(market_dma_id, -1) AS market_dma_id, coalesce(CASE WHEN NOT isnan(lat) THEN lat END, -1.0) AS lat, lon, "
    "coalesce(gclid, '') AS gclid, crm_advertiser_id, device_type, page_count, coalesce(is_bot, false) AS is_bot, "
    "'' AS region, CAST(-1 AS BIGINT) AS visit_number, CAST(-1 AS DOUBLE) AS score, false AS is_new, "
    "CAST(NULL AS TIMESTAMPTZ) AS first_seen FROM web_sessions")
