"""Reference SQL (DuckDB) for the IP geo stability jobs."""

CHANGES = (
    "views AS (SELECT DISTINCT ip_address, view_time, zip_code, activity_session_id, page_path, referrer "
    "FROM pageviews WHERE lower(trim(country)) IN ('us', 'ca')), "
    "lagged AS (SELECT *, lag(view_time) OVER w AS prev_view_time, lag(zip_code) OVER w AS prev_zip_code "
    "FROM views WINDOW w AS (PARTITION BY ip_address ORDER BY view_time, zip_code NULLS FIRST, "
    "activity_session_id NULLS FIRST, page_path NULLS FIRST, referrer NULLS FIRST)), "
    "changes AS (SELECT ip_address, view_time, zip_code, prev_zip_code, prev_view_time, "
    "CAST(floor((epoch_us(view_time) - epoch_us(prev_view_time)) / 86400000000.0) AS BIGINT) AS days "
    "FROM lagged WHERE prev_view_time IS NOT NULL AND zip_code IS DISTINCT FROM prev_zip_code)")

IP_METRICS = ("ip_metrics AS (SELECT ip_address, avg(days) AS avg_days, max(days) AS max_days, "
              "min(days) AS min_days, count(*) AS change_count FROM changes GROUP BY 1)")
POSTAL_METRICS = ("postal_metrics AS (SELECT ip_address, upper(replace(zip_code, ' ', '')) AS postal, "
                  "avg(days) AS avg_days, max(days) AS max_days, min(days) AS min_days, count(*) AS change_count "
                  "FROM changes WHERE zip_code IS NOT NULL GROUP BY 1, 2)")

IP_POSTAL_CHANGES = f"WITH {CHANGES} SELECT * FROM changes"
IP_STABILITY_METRICS = f"WITH {CHANGES}, {IP_METRICS} SELECT * FROM ip_metrics"
IP_POSTAL_STABILITY_METRICS = f"WITH {CHANGES}, {POSTAL_METRICS} SELECT * FROM postal_metrics"
OVERALL_CACHE_AGE = (
    f"WITH {CHANGES}, {IP_METRICS} SELECT avg(avg_days) AS overall_avg, max(max_days) AS overall_max, "
    "min(min_days) AS overall_min, CAST(trunc(avg(avg_days) * 0.8) AS BIGINT) AS cache_age_days, "
    "count(*) AS ips FROM ip_metrics")


def _place(level: list[str]) -> str:
    cols = ", ".join(f"g.{c}" for c in level)
    not_null = " AND ".join(f"g.{c} IS NOT NULL" for c in level[:-1])
    return (f"WITH {CHANGES}, {POSTAL_METRICS} SELECT {cols}, avg(p.avg_days) AS avg_stability, "
            "count(*) AS ip_postal_pairs, sum(p.change_count) AS total_changes, "
            "round_even(avg(p.avg_days) * 0.8, 0) AS recommended_cache_days FROM postal_metrics p "
            f"JOIN geos g ON g.geo_type = 'zip' AND g.geo_location = p.postal WHERE {not_null} GROUP BY {cols}")


STATE_STABILITY = _place(["geo_state", "geo_country"])
CITY_STABILITY = _place(["geo_city", "geo_state", "geo_country"])
IP_GEO_STABILITY_REPORT = (
    f"SELECT geo_state AS state, geo_country AS country, avg_stability AS avg_stability_duration, "
    "ip_postal_pairs AS total_ip_count, total_changes AS total_change_count, "
    f"recommended_cache_days AS recommended_cache_duration FROM ({STATE_STABILITY})")

VISITOR_LOCATION_FILL = (
    f"WITH age AS ({OVERALL_CACHE_AGE}), views AS (SELECT DISTINCT *, nullif(upper(replace(zip_code, ' ', '')), '') AS code FROM pageviews), "
    "known AS (SELECT ip_address, view_time, min(code) AS code FROM views WHERE code IS NOT NULL GROUP BY ALL), "
    "found AS (SELECT v.*, k.code AS last_code, k.view_time AS last_time FROM (SELECT * FROM views WHERE code IS NULL) v "
    "ASOF LEFT JOIN known k ON v.ip_address = k.ip_address AND v.view_time >= k.view_time) "
    "SELECT activity_session_id, ip_address, view_time, page_path, referrer, CASE WHEN fresh THEN last_code END AS zip_code, "
    "CASE WHEN fresh THEN last_time END AS known_time FROM (SELECT *, epoch_us(view_time) - epoch_us(last_time) <= "
    "(SELECT cache_age_days FROM age) * 86400000000 AS fresh FROM found)")
