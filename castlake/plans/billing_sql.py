"""Reference SQL (DuckDB) for the billing jobs that read the source tables."""

from castlake.plans.common_sql import CURRENT_AIRINGS, DIMENSION_CTES

_MONDAY = "CAST(date_trunc('week', timezone('UTC', a.date_time)) AS DATE)"


def billing_master_sql(year: int = 2024, month: int = 6) -> str:
    return (
        f"WITH {DIMENSION_CTES}, {CURRENT_AIRINGS} SELECT a.occurrence_id, a.encoding_id, a.date_time, "
        "a.broadcaster_id, d.crm_account_id, d.crm_advertiser_id, d.isci, d.rate_card_id, "
        "coalesce(upper(trim(r.currency)), 'USD') AS currency, r.billing_type, r.min_value, r.max_value, "
        "r.min_applied_at FROM current_airings a LEFT JOIN creative_dimension d USING (encoding_id) "
        "LEFT JOIN advertiser_rules r ON r.crm_advertiser_id = d.crm_advertiser_id "
        f"WHERE year({_MONDAY} + 6) = {year} AND month({_MONDAY} + 6) = {month}")


BILLING_MASTER = billing_master_sql()

SUMMARY = (
    "summary AS (SELECT CAST(year(" + _MONDAY + " + 6) AS INT) AS bcm_year, CAST(month(" + _MONDAY +
    " + 6) AS INT) AS bcm_month, d.crm_account_id, d.crm_advertiser_id, d.format_id, count(*) AS airings, "
    "count(*) FILTER (WHERE a.broadcaster_id IN (SELECT broadcaster_id FROM channels WHERE is_cable)) "
    "AS satellite_airings FROM current_airings a JOIN creative_dimension d USING (encoding_id) "
    "JOIN formats f ON f.format_id = d.format_id AND NOT f.deleted "
    "JOIN customers c ON c.customer_id = f.customer_id AND NOT c.deleted GROUP BY 1, 2, 3, 4, 5)")

DETECTION_SUMMARY = (f"WITH {DIMENSION_CTES}, {CURRENT_AIRINGS}, {SUMMARY} SELECT *, satellite_airings > 0 "
                     "AS any_satellite FROM summary")

PARTITION_TOTALS = (
    f"WITH {DIMENSION_CTES}, {CURRENT_AIRINGS}, {SUMMARY}, m AS (SELECT * FROM summary WHERE bcm_year = 2024 "
    "AND bcm_month = 6) SELECT crm_account_id, crm_advertiser_id, format_id, airings, "
    "sum(airings) OVER (PARTITION BY crm_advertiser_id) AS adv_total, "
    "sum(airings - satellite_airings) OVER (PARTITION BY crm_advertiser_id) AS adv_total_no_sat, "
    "sum(airings) OVER (PARTITION BY format_id) AS fmt_total, "
    "sum(airings - satellite_airings) OVER (PARTITION BY format_id) AS fmt_total_no_sat, "
    "sum(airings) OVER (PARTITION BY crm_account_id) AS acct_total, "
    "sum(airings - satellite_airings) OVER (PARTITION BY crm_account_id) AS acct_total_no_sat FROM m")

BILLING_MONTH_SNAPSHOT = (
    f"SELECT * FROM ({BILLING_MASTER}) WHERE encoding_id IN (WITH {DIMENSION_CTES} "
    "SELECT encoding_id FROM creative_dimension)")

INVOICE_EXCLUSION_REPORT = (
    "SELECT invoice_id, coalesce(excluded, false) AS excluded, CASE WHEN excluded THEN exclusion_details.exclusion_type END AS exclusion_type, "
    "count(*) AS items, sum(airings) AS airings, sum(coalesce(li_total, 0)) AS amount FROM (SELECT DISTINCT * FROM invoice_items) GROUP BY 1, 2, 3")

UNBILLED_AIRING_REPORT = (
    f"WITH {DIMENSION_CTES}, {CURRENT_AIRINGS}, reasons AS (SELECT a.encoding_id, {_MONDAY} + 6 AS sunday, f.customer_id, "
    "CASE WHEN c.encoding_id IS NULL THEN 'no creative' WHEN d.encoding_id IS NULL THEN 'not loadable' "
    "WHEN d.crm_account_id IS NULL THEN 'no account' WHEN d.crm_advertiser_id IS NULL THEN 'no advertiser' END AS reason "
    "FROM current_airings a LEFT JOIN current_creatives c USING (encoding_id) LEFT JOIN formats f ON f.format_id = c.format_id "
    "LEFT JOIN creative_dimension d ON d.encoding_id = a.encoding_id) "
    "SELECT CAST(year(sunday) AS INT) AS bcm_year, CAST(month(sunday) AS INT) AS bcm_month, reason, customer_id, count(*) AS airings, "
    "count(DISTINCT encoding_id) AS creatives FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2, 3, 4")

_VERSION_MONTH = "last_day(CAST(date_trunc('week', timezone('UTC', date_time)) AS DATE) + 6)"
_GROUP = "bcm_year, bcm_month, crm_account_id, crm_advertiser_id, isci"
LATE_AIRING_ADJUSTMENTS = (
    f"WITH {DIMENSION_CTES}, versions AS (SELECT DISTINCT occurrence_id, encoding_id, last_updated, {_VERSION_MONTH} AS month FROM detections), "
    "months AS (SELECT DISTINCT month AS billed_month, month - CAST(dayofweek(month) AS INT) + 8 AS bill FROM versions), "
    "billed AS (SELECT * FROM (SELECT * FROM versions, months WHERE last_updated < timezone('UTC', CAST(bill AS TIMESTAMP)) "
    "QUALIFY row_number() OVER (PARTITION BY billed_month, occurrence_id ORDER BY last_updated DESC) = 1) WHERE month = billed_month), "
    "newest AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY last_updated DESC) = 1), "
    "sides AS (SELECT occurrence_id, encoding_id, month, 1 AS b, 0 AS c FROM billed UNION ALL SELECT occurrence_id, encoding_id, month, 0, 1 FROM newest), "
    "airings AS (SELECT CAST(year(month) AS INT) AS bcm_year, CAST(month(month) AS INT) AS bcm_month, crm_account_id, crm_advertiser_id, isci, "
    "occurrence_id, max(b) AS b, max(c) AS c FROM sides JOIN creative_dimension USING (encoding_id) "
    "WHERE crm_account_id IS NOT NULL AND crm_advertiser_id IS NOT NULL GROUP BY ALL) "
    f"SELECT {_GROUP}, sum(b) AS billed_airings, sum(c) AS current_airings, count(*) FILTER (WHERE c > b) AS added, "
    f"count(*) FILTER (WHERE b > c) AS removed FROM airings GROUP BY {_GROUP} HAVING count(*) FILTER (WHERE b <> c) > 0")
