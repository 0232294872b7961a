"""Column expressions over creative (encoding) attributes.

All are native Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.sources.tables import ATTRIBUTE_FIELDS

# Fallback chains of attribute keys: the first non-null value wins.
ISCI_CHAIN = ["isci", "project_name"]
PRODUCT_CHAIN = ["product_code", "product_name", "agency_product_code"]
ADVERTISER_CHAIN = ["advertiser", "client_code", "agency_advertiser_code"]

# Fixed-width description layout, 1-based (position, length).  Descriptions
# that start with 'TV' or 'RA' use the second layout.
USUAL_SLICES = {"isci": (9, 10), "product_code": (27, 4), "advertiser_code": (23, 4)}
TV_RA_SLICES = {"isci": (19, 10), "product_code": (7, 4), "advertiser_code": (3, 4)}
MIN_DESCRIPTION_LENGTH = 10


def _attr(name: str, attrs: str = "attributes") -> Column:
    return F.col(f"{attrs}.{name}")


def _identifier(chain: list[str], output: str, attrs: str) -> Column:
    desc = _attr("description", attrs)
    tv_ra = desc.startswith("TV") | desc.startswith("RA")
    u_pos, u_len = USUAL_SLICES[output]
    t_pos, t_len = TV_RA_SLICES[output]
    sliced = F.when(tv_ra, F.trim(F.substring(desc, t_pos, t_len))).otherwise(
        F.trim(F.substring(desc, u_pos, u_len)))
    fallback = F.when(F.length(desc) > MIN_DESCRIPTION_LENGTH, sliced)
    return F.coalesce(*[_attr(k, attrs) for k in chain], fallback)


def creative_identifiers(attrs: str = "attributes") -> dict[str, Column]:
    """isci, product_code and advertiser_code from fallback chains, else slices."""
    return {
        "isci": _identifier(ISCI_CHAIN, "isci", attrs),
        "product_code": _identifier(PRODUCT_CHAIN, "product_code", attrs),
        "advertiser_code": _identifier(ADVERTISER_CHAIN, "advertiser_code", attrs),
    }


def duration_seconds(text: Column) -> Column:
    """'H:M:S', 'M:S' or plain digits to seconds; anything else, too large numbers included, null."""
    def part(i):
        return F.try_element_at(F.split(text, ":"), F.lit(i)).try_cast("bigint")

    minutes = lambda high, low: F.try_add(F.try_multiply(high, F.lit(60)), low)
    return (F.when(text.rlike(r"\A\d+:\d+:\d+\z"), minutes(minutes(part(1), part(2)), part(3)))
            .when(text.rlike(r"\A\d+:\d+\z"), minutes(part(1), part(2)))
            .when(text.rlike(r"\A\d+\z"), text.try_cast("bigint")))


def segment_group(format_id: Column) -> Column:
    """Partition group in blocks of 1000 format ids; 1 up to 1000."""
    return F.when(format_id <= 1000, F.lit(1).cast("bigint")).otherwise(
        F.floor((format_id - 1) / 1000) + 1)


def campaign_key(attrs: str = "attributes") -> Column:
    """'advertiser-product-campaign', trimmed parts, null parts as '', spaces as '_'."""
    def part(k):
        return F.trim(F.coalesce(_attr(k, attrs), F.lit("")))

    key = F.concat_ws("-", part("advertiser"), part("product_code"), part("campaign"))
    return F.replace(key, F.lit(" "), F.lit("_"))


def flatten_struct(df: DataFrame, column: str = "attributes",
                   fields: list[str] | None = None) -> DataFrame:
    """Replace a struct column by ``<column>_<field>`` columns, names lower-cased.

    A null struct gives null fields.  Spaces in field names become '_'.
    """
    names = fields or ATTRIBUTE_FIELDS
    others = [F.col(c) for c in df.columns if c != column]
    flat = [F.col(f"{column}.`{f}`").alias(f"{column}_{f}".lower().replace(" ", "_"))
            for f in names]
    return df.select(*others, *flat)
