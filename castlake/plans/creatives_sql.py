"""Reference SQL (DuckDB) for the creative dimension jobs."""

from castlake.plans.common_sql import (
    ACCOUNTS, ADVERTISER_CODE, CAMPAIGN_KEY, CURRENT_CREATIVES, DIMENSION_CTES, ISCI,
    LENGTH_SECONDS, LOADABLE, PRODUCT_CODE, SEGMENT_GROUP)
from castlake.sources.tables import ATTRIBUTE_FIELDS

CREATIVE_IDENTIFIERS = (
    f"WITH {CURRENT_CREATIVES} SELECT encoding_id, {ISCI} AS isci, {PRODUCT_CODE} AS product_code, "
    f"{ADVERTISER_CODE} AS advertiser_code FROM current_creatives")

CREATIVE_LENGTH_SECONDS = (
    f"WITH {CURRENT_CREATIVES} SELECT encoding_id, attributes.length AS length_text, "
    f"{LENGTH_SECONDS} AS seconds, coalesce({LENGTH_SECONDS}, 0) AS length_in_seconds "
    "FROM current_creatives")

FORMAT_SEGMENT_GROUP = (
    f"WITH {CURRENT_CREATIVES} SELECT encoding_id, format_id, {SEGMENT_GROUP} AS segment_group "
    "FROM current_creatives")

CREATIVE_CAMPAIGN_KEY = (
    f"WITH {CURRENT_CREATIVES} SELECT encoding_id, {CAMPAIGN_KEY} AS campaign_key FROM current_creatives")

FLATTEN_ATTRIBUTES = (
    f"WITH {CURRENT_CREATIVES} SELECT encoding_id, format_id, status, last_updated, "
    + ", ".join(f"attributes.{f} AS attributes_{f}" for f in ATTRIBUTE_FIELDS)
    + " FROM current_creatives")

CREATIVE_ENRICHMENT = (
    f"WITH {CURRENT_CREATIVES}, {ACCOUNTS} SELECT c.encoding_id, c.format_id, f.profile_id, "
    "f.deleted AS format_deleted, f.customer_id, u.customer_name, u.deleted AS customer_deleted, "
    "a.crm_account_id, a.crm_account_name FROM current_creatives c "
    "LEFT JOIN formats f USING (format_id) LEFT JOIN customers u ON u.customer_id = f.customer_id "
    "LEFT JOIN accounts a ON a.customer_id = f.customer_id")

ADVERTISER_RULE_MATCH = f"WITH {DIMENSION_CTES} SELECT * FROM rule_match"

RULE_CODE_EXPLODE = (
    "SELECT DISTINCT crm_advertiser_id, encoding_format_id, crm_account_id, code AS product_code "
    "FROM (SELECT r.*, trim(regexp_replace(p.piece, '[''\"]', '', 'g')) AS code FROM advertiser_rules r, "
    "unnest(string_split(r.product_code_list, ',')) AS p(piece) "
    "WHERE r.match_type = 'encoding_product_code_multiple' AND r.product_code_list IS NOT NULL) "
    "WHERE code <> ''")

MATCH_RECONCILIATION = (
    f"WITH {DIMENSION_CTES} "
    "SELECT 'rules' AS kind, match_type, count(*) AS n FROM advertiser_rules GROUP BY match_type "
    "UNION ALL SELECT 'creatives', match_type, count(*) FROM rule_match GROUP BY match_type "
    "UNION ALL SELECT 'check', NULL, (SELECT count(*) FROM loadable) - (SELECT count(*) FROM rule_match)")

UNMATCHED_CREATIVES = (
    f"WITH {DIMENSION_CTES} SELECT i.encoding_id, i.format_id, i.crm_account_id, i.product_code, "
    "i.advertiser_code FROM identified i JOIN rule_match m USING (encoding_id) "
    "WHERE m.crm_advertiser_id IS NULL")

UNMATCHED_CUSTOMERS = (
    f"WITH {CURRENT_CREATIVES}, {LOADABLE}, counts AS (SELECT format_id, count(*) AS n FROM loadable "
    "GROUP BY format_id) SELECT c.customer_id, c.customer_name, f.format_id, coalesce(n.n, 0) AS creatives "
    "FROM customers c LEFT JOIN formats f ON f.customer_id = c.customer_id "
    "LEFT JOIN counts n ON n.format_id = f.format_id WHERE NOT c.deleted AND c.customer_id NOT IN "
    "(SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)")

CREATIVE_DIMENSION_LOAD = f"WITH {DIMENSION_CTES} SELECT * FROM creative_dimension"

TIMESTAMP_CONFORM = (
    "SELECT encoding_id, date_trunc('second', encoded_timestamp) AS encoded_timestamp, "
    "date_trunc('second', last_updated) AS last_updated, "
    "date_trunc('second', detection_end_date) AS detection_end_date, status FROM encodings")

_MISSING_DATE = "TIMESTAMPTZ '1971-01-01 00:00:00+00'"
CREATIVE_ROLE_CLEAN = (
    "SELECT coalesce(encoding_id, -1) AS encoding_id, coalesce(format_id, -1) AS format_id, "
    "coalesce(encoder_group_id, -1) AS encoder_group_id, coalesce(encoder_id, -1) AS encoder_id, "
    "coalesce(clone_of, 0) AS clone_of, status, "
    f"coalesce(date_trunc('second', encoded_timestamp), {_MISSING_DATE}) AS encoded_timestamp, "
    f"CAST(epoch(coalesce(date_trunc('second', encoded_timestamp), {_MISSING_DATE})) AS BIGINT) AS encoded_timestamp_epoch, "
    f"coalesce(date_trunc('second', last_updated), {_MISSING_DATE}) AS last_updated, "
    f"coalesce(date_trunc('second', detection_end_date), {_MISSING_DATE}) AS detection_end_date, last_audit_id, "
    f"coalesce({LENGTH_SECONDS}, 0) AS length_in_seconds, "
    + ", ".join(f"attributes.{f} AS attributes_{f}" for f in ATTRIBUTE_FIELDS) + " FROM encodings")


def _match_at(load: str) -> str:
    """All creatives matched with the rules in force at one load."""
    return (f"SELECT TIMESTAMPTZ '{load}' AS load_time, encoding_id, crm_advertiser_id, match_type FROM (WITH advertiser_rules AS ("
            "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crm_advertiser_id ORDER BY valid_from DESC, version_id DESC) AS newest "
            f"FROM rule_versions WHERE valid_from <= TIMESTAMPTZ '{load}') WHERE newest = 1 AND NOT deleted), {DIMENSION_CTES} SELECT * FROM rule_match)")


CREATIVE_DIMENSION_HISTORY = (
    "WITH matches AS (" + " UNION ALL ".join(_match_at(f"{2024 + n // 12}-{n % 12 + 1:02d}-01 00:00:00+00") for n in range(13)) + "), "
    "compared AS (SELECT encoding_id, load_time, lag(crm_advertiser_id) OVER (PARTITION BY encoding_id ORDER BY load_time) AS previous_advertiser_id, "
    "crm_advertiser_id, match_type FROM matches) SELECT * FROM compared WHERE crm_advertiser_id IS DISTINCT FROM previous_advertiser_id")
