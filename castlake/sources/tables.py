"""Declared schemas of the source tables and the scan that reads them.

Every table is read with its declared schema, never inferred, so a missing
or retyped column fails at planning time and Parquet column pruning and
filter pushdown see a fixed read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B, TS, DT = (T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(),
                      T.TimestampType(), T.DateType())
MONEY = T.DecimalType(18, 4)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# The creative attribute keys kept from the source system, in source order.
ATTRIBUTE_FIELDS = [
    "isci", "project_name", "product_code", "product_name", "agency_product_code",
    "advertiser", "client_code", "agency_advertiser_code", "description", "campaign",
    "length", "media_type", "spot_estimate", "cable_estimate",
]
ATTRIBUTES = _struct(*[(f, S) for f in ATTRIBUTE_FIELDS])

SCHEMAS: dict[str, T.StructType] = {
    "encodings": _struct(
        ("encoding_id", L), ("format_id", L), ("encoder_group_id", L), ("encoder_id", L),
        ("clone_of", L), ("status", S), ("encoded_timestamp", TS), ("last_updated", TS),
        ("detection_end_date", TS), ("last_audit_id", S), ("attributes", ATTRIBUTES)),
    "detections": _struct(
        ("occurrence_id", L), ("encoding_id", L), ("broadcaster_id", L), ("tv_show_id", L),
        ("date_time", TS), ("cost", D), ("origin", S), ("group_occurrence_id", L),
        ("last_updated", TS)),
    "web_sessions": _struct(
        ("activity_session_id", S), ("created_time", TS), ("url", S), ("referrer", S),
        ("ip_address", S), ("zip_code", S), ("country", S), ("market_dma_id", L),
        ("lat", D), ("lon", D), ("gclid", S), ("crm_advertiser_id", S), ("device_type", S),
        ("page_count", L), ("is_bot", B)),
    "pageviews": _struct(
        ("activity_session_id", S), ("view_time", TS), ("page_path", S), ("referrer", S),
        ("ip_address", S), ("zip_code", S), ("country", S)),
    "ad_clicks": _struct(
        ("click_view_gclid", S), ("segments_date", DT), ("customer_id", L), ("campaign_id", L),
        ("ad_group_id", L), ("click_view_keyword", S), ("click_view_ad_group_ad", S),
        ("click_view_gbraid", S), ("click_view_wbraid", S), ("segments_ad_network_type", S),
        ("segments_click_type", S), ("segments_device", S)),
    "calls": _struct(
        ("call_id", S), ("gclid", S), ("start_time_utc", TS), ("duration", L),
        ("answered", B), ("tracking_source", S)),
    "formats": _struct(
        ("format_id", L), ("profile_id", L), ("customer_id", L), ("format_name", S),
        ("report_breakup", L), ("deleted", B), ("last_updated", TS)),
    "customers": _struct(
        ("customer_id", L), ("customer_name", S), ("account_id", L), ("contract_number", L),
        ("sales_person_code", S), ("deleted", B), ("last_updated", TS)),
    "crm_customers": _struct(
        ("crm_id", S), ("customer_id", L), ("crm_account_id", S), ("crm_account_name", S),
        ("customer_name", S), ("last_updated", TS)),
    "advertiser_rules": _struct(
        ("crm_advertiser_id", S), ("crm_advertiser_name", S), ("crm_account_id", S),
        ("rate_card_id", S), ("match_type", S), ("enc_product_code", S), ("enc_advertiser", S),
        ("product_code_list", S), ("encoding_format_id", L), ("currency", S),
        ("billing_type", S), ("min_value", MONEY), ("max_value", MONEY),
        ("min_applied_at", S), ("last_updated", TS)),
    "rule_versions": _struct(
        ("version_id", L), ("crm_advertiser_id", S), ("crm_advertiser_name", S), ("crm_account_id", S),
        ("rate_card_id", S), ("match_type", S), ("enc_product_code", S), ("enc_advertiser", S),
        ("product_code_list", S), ("encoding_format_id", L), ("valid_from", TS), ("deleted", B)),
    "invoice_items": _struct(
        ("item_id", L), ("invoice_id", L), ("crm_account_id", S), ("crm_advertiser_id", S), ("isci", S),
        ("airings", L), ("li_label", S), ("li_quantity", L), ("li_price", MONEY), ("li_total", MONEY),
        ("excluded", B), ("exclusion_details", _struct(("exclusion_type", S), ("exclusion_task_id", S)))),
    "channels": _struct(
        ("broadcaster_id", L), ("affiliate", S), ("callsign", S), ("dma_id", S),
        ("is_cable", B), ("timezone", S)),
    "geos": _struct(
        ("geo_location", S), ("geo_type", S), ("geo_city", S), ("geo_state", S),
        ("geo_country", S), ("geo_latitude", D), ("geo_longitude", D), ("geo_market_id", L)),
}

# Sessions recorded for response studies, in the shape of web_sessions.
SCHEMAS["response_sessions"] = SCHEMAS["web_sessions"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the source tables of one dataset folder.

    All castlake jobs define dates, weeks and text renderings in UTC, so the
    session time zone is pinned to UTC here.
    """

    def __init__(self, spark: SparkSession, root: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
