"""Reference SQL (DuckDB dialect) shared by the jobs' reference queries.

Each job module keeps, beside its Spark code, plain SQL stating what the job
returns over the source tables registered as views under their own names.
The test suite runs both and compares.  These are the common building blocks:
current rows, creative identifiers, the creative dimension, attribution
airings and sessions.
"""

from __future__ import annotations

from castlake.sources.tables import SCHEMAS


def _latest(name: str, table: str, key: str, order: list[str], where: str = "TRUE") -> str:
    cols = [f.name for f in SCHEMAS[table].fields if f.name != "attributes"]
    ordering = ", ".join(f"{c} DESC NULLS LAST" for c in order + cols)
    return (f"{name} AS (SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {ordering}) AS __rn FROM {table} WHERE {where}) "
            f"WHERE __rn = 1)")


CURRENT_AIRINGS = _latest("current_airings", "detections", "occurrence_id", ["last_updated"])
CURRENT_CREATIVES = _latest("current_creatives", "encodings", "encoding_id", ["last_updated"])
CURRENT_SESSIONS = _latest("current_sessions", "web_sessions", "activity_session_id",
                           ["created_time", "url", "referrer"], "activity_session_id IS NOT NULL")


def _ident(chain: list[str], usual: tuple[int, int], tv_ra: tuple[int, int]) -> str:
    d = "attributes.description"
    attrs = ", ".join(f"attributes.{k}" for k in chain)
    return (f"coalesce({attrs}, CASE WHEN length({d}) > 10 THEN CASE WHEN starts_with({d}, 'TV') "
            f"OR starts_with({d}, 'RA') THEN trim(substring({d}, {tv_ra[0]}, {tv_ra[1]})) "
            f"ELSE trim(substring({d}, {usual[0]}, {usual[1]})) END END)")


ISCI = _ident(["isci", "project_name"], (9, 10), (19, 10))
PRODUCT_CODE = _ident(["product_code", "product_name", "agency_product_code"], (27, 4), (7, 4))
ADVERTISER_CODE = _ident(["advertiser", "client_code", "agency_advertiser_code"], (23, 4), (3, 4))

LENGTH_SECONDS = (
    "CASE WHEN regexp_full_match(attributes.length, '\\d+:\\d+:\\d+') THEN "
    "TRY_CAST(split_part(attributes.length, ':', 1) AS BIGINT) * 3600 + "
    "TRY_CAST(split_part(attributes.length, ':', 2) AS BIGINT) * 60 + "
    "TRY_CAST(split_part(attributes.length, ':', 3) AS BIGINT) "
    "WHEN regexp_full_match(attributes.length, '\\d+:\\d+') THEN "
    "TRY_CAST(split_part(attributes.length, ':', 1) AS BIGINT) * 60 + "
    "TRY_CAST(split_part(attributes.length, ':', 2) AS BIGINT) "
    "WHEN regexp_full_match(attributes.length, '\\d+') THEN TRY_CAST(attributes.length AS BIGINT) END")

SEGMENT_GROUP = ("CASE WHEN format_id <= 1000 THEN 1 WHEN format_id IS NOT NULL THEN "
                 "CAST(floor((format_id - 1) / 1000) AS BIGINT) + 1 END")

CAMPAIGN_KEY = ("replace(trim(coalesce(attributes.advertiser, '')) || '-' || "
                "trim(coalesce(attributes.product_code, '')) || '-' || "
                "trim(coalesce(attributes.campaign, '')), ' ', '_')")

LOADABLE = ("loadable AS (SELECT * FROM current_creatives "
            "WHERE lower(trim(status)) = 'encoded' AND format_id <> 0)")

ACCOUNTS = ("accounts AS (SELECT customer_id, crm_account_id, crm_account_name FROM (SELECT *, "
            "row_number() OVER (PARTITION BY customer_id ORDER BY crm_account_id, crm_account_name "
            "NULLS FIRST) AS __rn FROM crm_customers WHERE customer_id IS NOT NULL AND "
            "crm_account_id IS NOT NULL) WHERE __rn = 1)")

IDENTIFIED = (f"identified AS (SELECT l.*, {ISCI} AS isci, {PRODUCT_CODE} AS product_code, "
              f"{ADVERTISER_CODE} AS advertiser_code, f.customer_id, a.crm_account_id "
              "FROM loadable l LEFT JOIN formats f USING (format_id) "
              "LEFT JOIN accounts a ON a.customer_id = f.customer_id)")

RULE_CODES = ("rule_codes AS (SELECT DISTINCT r.*, c.code FROM advertiser_rules r, "
              "unnest(string_split(r.product_code_list, ',')) AS c0(piece), "
              "LATERAL (SELECT regexp_replace(c0.piece, '[''\" ]', '', 'g') AS code) c "
              "WHERE r.match_type = 'encoding_product_code_multiple' AND c.code <> '')")

_TIER = ("SELECT i.encoding_id, {tier} AS tier, r.crm_advertiser_id, r.crm_advertiser_name, "
         "r.match_type, r.rate_card_id FROM identified i JOIN {src} r ON "
         "r.crm_account_id = i.crm_account_id AND {cond}")

RULE_HITS = "rule_hits AS (" + " UNION ALL ".join([
    _TIER.format(tier=1, src="rule_codes",
                 cond="r.encoding_format_id = i.format_id AND r.code = i.product_code"),
    _TIER.format(tier=2, src="advertiser_rules",
                 cond="r.match_type = 'encoding_product_code' AND r.encoding_format_id = i.format_id "
                      "AND r.enc_product_code = i.product_code"),
    _TIER.format(tier=3, src="advertiser_rules",
                 cond="r.match_type = 'encoding_product_code_ignore_format' "
                      "AND r.enc_product_code = i.product_code"),
    _TIER.format(tier=4, src="advertiser_rules",
                 cond="r.match_type = 'encoding_advertiser' AND r.encoding_format_id = i.format_id "
                      "AND r.enc_advertiser = i.advertiser_code"),
    _TIER.format(tier=5, src="advertiser_rules",
                 cond="r.match_type = 'encoding_advertiser_ignore_format' "
                      "AND r.enc_advertiser = i.advertiser_code"),
    _TIER.format(tier=6, src="advertiser_rules",
                 cond="r.match_type = 'encoding_format' AND r.encoding_format_id = i.format_id"),
]) + ")"

RULE_MATCH = ("rule_match AS (SELECT i.encoding_id, w.crm_advertiser_id, w.crm_advertiser_name, "
              "w.match_type, w.rate_card_id FROM identified i LEFT JOIN (SELECT * EXCLUDE (__rn) FROM "
              "(SELECT *, row_number() OVER (PARTITION BY encoding_id ORDER BY tier, crm_advertiser_id) "
              "AS __rn FROM rule_hits) WHERE __rn = 1) w USING (encoding_id))")

CREATIVE_DIMENSION = (
    "creative_dimension AS (SELECT i.encoding_id, i.format_id, i.customer_id, c.customer_name, "
    f"i.crm_account_id, i.isci, i.product_code, i.advertiser_code, {CAMPAIGN_KEY} AS campaign_key, "
    "m.crm_advertiser_id, m.crm_advertiser_name, m.match_type, m.rate_card_id, "
    f"{SEGMENT_GROUP} AS segment_group, coalesce({LENGTH_SECONDS}, 0) AS length_in_seconds, "
    "i.encoded_timestamp, i.last_updated FROM identified i "
    "LEFT JOIN customers c ON c.customer_id = i.customer_id "
    "LEFT JOIN rule_match m USING (encoding_id))")

DIMENSION_CTES = ", ".join([CURRENT_CREATIVES, LOADABLE, ACCOUNTS, IDENTIFIED, RULE_CODES,
                            RULE_HITS, RULE_MATCH, CREATIVE_DIMENSION])

ATTRIBUTION_AIRINGS = (
    "attribution_airings AS (SELECT a.occurrence_id, a.broadcaster_id, a.encoding_id, "
    "d.crm_advertiser_id, a.date_time AS start, "
    "CASE WHEN d.length_in_seconds IS NULL OR d.length_in_seconds = 0 THEN 30 "
    "ELSE d.length_in_seconds END AS length_seconds FROM current_airings a "
    "JOIN creative_dimension d USING (encoding_id) WHERE d.crm_advertiser_id IS NOT NULL)")
ATTRIBUTION_WINDOWS = (
    "attribution_windows AS (SELECT *, start + to_seconds(length_seconds + 300) AS window_end "
    "FROM attribution_airings)")
ATTRIBUTION_SESSIONS = (
    "attribution_sessions AS (SELECT * FROM current_sessions WHERE crm_advertiser_id IS NOT NULL)")

ATTRIBUTION_CTES = ", ".join([DIMENSION_CTES, CURRENT_AIRINGS, CURRENT_SESSIONS, ATTRIBUTION_AIRINGS,
                              ATTRIBUTION_WINDOWS, ATTRIBUTION_SESSIONS])


def epoch_seconds(expr: str) -> str:
    """Seconds since the epoch of a timestamp, fractional (microseconds)."""
    return f"(epoch_us({expr}) / 1e6)"


def utc(expr: str) -> str:
    """A timestamp with time zone as a naive UTC timestamp."""
    return f"timezone('UTC', {expr})"
