"""Advertiser rule waterfall: give each creative the advertiser of the first
rule tier that matches.

Instead of six joins, every rule becomes one match key ``(tier, account,
format, code)`` and every creative proposes one key per tier.  A single
equi-join (the rule table is a small lookup, broadcast when Spark's size
estimate allows) and one grouped ``min(struct(tier, advertiser, ...))`` pick
the winner: lowest tier first, then the lowest advertiser id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Match types in priority order; the tier is the position, starting at 1.
TIERS = [
    "encoding_product_code_multiple",
    "encoding_product_code",
    "encoding_product_code_ignore_format",
    "encoding_advertiser",
    "encoding_advertiser_ignore_format",
    "encoding_format",
]
# Tiers that compare the format id, and the code each compares.
FORMAT_TIERS = {1, 2, 4, 6}
PRODUCT_TIERS = {1, 2, 3}
ADVERTISER_TIERS = {4, 5}
# Stand-in values for keys a tier does not compare (equal on both sides).
ANY_FORMAT = -1
ANY_CODE = ""

MATCH_KEY = ["tier", "k_account", "k_format", "k_code"]
WINNER_FIELDS = ["crm_advertiser_id", "crm_advertiser_name", "match_type", "rate_card_id"]


def split_code_list(codes: Column, drop_spaces: bool = True) -> Column:
    """Array of codes from a quoted, comma-separated list; empty pieces dropped."""
    pattern = "['\" ]" if drop_spaces else "['\"]"
    pieces = F.transform(F.split(codes, ","),
                         lambda p: F.trim(F.regexp_replace(p, pattern, "")))
    return F.filter(pieces, lambda p: p != "")


def explode_code_list(rules: DataFrame) -> DataFrame:
    """One row per (multiple-product rule, distinct code in its list)."""
    multi = rules.where((F.col("match_type") == TIERS[0]) & F.col("product_code_list").isNotNull())
    return (multi.select("crm_advertiser_id", "encoding_format_id", "crm_account_id",
                         F.explode(F.array_distinct(split_code_list(F.col("product_code_list"),
                                                                    drop_spaces=False)))
                         .alias("product_code"))
            .distinct())


def _tier_of(match_type: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(TIERS, start=1))):
        expr = F.when(match_type == name, F.lit(i)).otherwise(expr)
    return expr


def rule_keys(rules: DataFrame, *per: str) -> DataFrame:
    """Match keys of the six rule tiers; rules of other types never match.

    ``per`` names columns whose values each have rules of their own, such as a load date.
    """
    tier = _tier_of(F.col("match_type"))
    base = rules.where(tier.isNotNull() & F.col("crm_account_id").isNotNull()).withColumn("tier", tier)
    codes = F.when(F.col("tier") == 1, split_code_list(F.col("product_code_list"))).otherwise(
        F.array(F.lit(None).cast("string")))
    exploded = base.select("*", F.explode(codes).alias("__code"))
    key_code = (F.when(F.col("tier") == 1, F.col("__code"))
                .when(F.col("tier").isin(*(PRODUCT_TIERS - {1})), F.col("enc_product_code"))
                .when(F.col("tier").isin(*ADVERTISER_TIERS), F.col("enc_advertiser"))
                .otherwise(F.lit(ANY_CODE)))
    key_format = F.when(F.col("tier").isin(*FORMAT_TIERS), F.col("encoding_format_id")).otherwise(
        F.lit(ANY_FORMAT).cast("bigint"))
    keys = exploded.select(
        *per, "tier", F.col("crm_account_id").alias("k_account"), key_format.alias("k_format"),
        key_code.alias("k_code"), *WINNER_FIELDS)
    keys = keys.where(F.col("k_format").isNotNull() & F.col("k_code").isNotNull())
    # Rules that repeat a key are reduced to its winner, so the join never multiplies creatives.
    best = keys.groupBy(*per, *MATCH_KEY).agg(F.min(F.struct(*WINNER_FIELDS)).alias("__w"))
    return best.select(*per, *MATCH_KEY, "__w.*")


def creative_keys(creatives: DataFrame, account: str = "crm_account_id",
                  product: str = "product_code", advertiser: str = "advertiser_code",
                  fmt: str = "format_id") -> DataFrame:
    """One proposed match key per creative and tier (null keys dropped)."""
    proposals = []
    for tier in range(1, len(TIERS) + 1):
        code = (F.col(product) if tier in PRODUCT_TIERS else
                F.col(advertiser) if tier in ADVERTISER_TIERS else F.lit(ANY_CODE))
        key_format = F.col(fmt) if tier in FORMAT_TIERS else F.lit(ANY_FORMAT).cast("bigint")
        proposals.append(F.struct(F.lit(tier).alias("tier"), key_format.alias("k_format"),
                                  code.alias("k_code")))
    out = creatives.select("encoding_id", F.col(account).alias("k_account"),
                           F.explode(F.array(*proposals)).alias("__p"))
    out = out.select("encoding_id", "k_account", "__p.*")
    return out.where(F.col("k_account").isNotNull() & F.col("k_format").isNotNull()
                     & F.col("k_code").isNotNull())


def match_advertisers(creatives: DataFrame, rules: DataFrame) -> DataFrame:
    """Winning rule per creative: ``encoding_id`` plus ``WINNER_FIELDS``.

    Creatives without a match are kept with nulls; the row count equals the
    input's.  ``creatives`` needs encoding_id, format_id, crm_account_id,
    product_code and advertiser_code.
    """
    hits = creative_keys(creatives).join(rule_keys(rules), MATCH_KEY)
    best = hits.groupBy("encoding_id").agg(
        F.min(F.struct("tier", *WINNER_FIELDS)).alias("__w"))
    best = best.select("encoding_id", *[F.col(f"__w.{f}").alias(f) for f in WINNER_FIELDS])
    return creatives.select("encoding_id").join(best, "encoding_id", "left")


def rules_in_force(versions: DataFrame, times: list[datetime]) -> DataFrame:
    """Rules at each of some times: one row per rule and ``at``, the time's place in the list.

    A version holds from ``valid_from`` until the next of its rule; of two with one ``valid_from`` the higher
    ``version_id`` counts.  A version marked deleted ends the rule.
    """
    order = Window.partitionBy("crm_advertiser_id").orderBy("valid_from", "version_id")
    ranged = versions.withColumn("__until", F.lead("valid_from").over(order)).where(~F.col("deleted"))
    held = F.filter(F.array(*(F.struct(F.lit(at).alias("at"), F.lit(time).cast("timestamp").alias("time")) for at, time in enumerate(times))),
                    lambda load: (load["time"] >= F.col("valid_from")) & (F.col("__until").isNull() | (load["time"] < F.col("__until"))))
    return ranged.select("*", F.explode(held["at"]).alias("at")).drop("__until")


def advertiser_changes(creatives: DataFrame, versions: DataFrame, times: list[datetime]) -> DataFrame:
    """Changes of each creative's matched advertiser from one time to the next; before the first nothing is matched.

    A match key has one winner at each time, so the winners of all times travel as one row per key, and creatives
    are joined once however many times there are.  Returns encoding_id, load_time, previous_advertiser_id,
    crm_advertiser_id and match_type.
    """
    winner = F.struct("crm_advertiser_id", "match_type")
    by_time = F.map_from_entries(F.collect_list(F.struct("at", winner.alias("winner"))))  # a row per time at most
    keys = rule_keys(rules_in_force(versions, times), "at").groupBy(*MATCH_KEY).agg(by_time.alias("winners"))
    keys = keys.withColumn("winners", F.transform(F.sequence(F.lit(0), F.lit(len(times) - 1)), lambda at: F.try_element_at("winners", at)))
    hits = creative_keys(creatives).join(keys, MATCH_KEY).groupBy("encoding_id").agg(
        F.sort_array(F.collect_list(F.struct("tier", "winners"))).alias("hits"))  # a row per tier at most
    first = F.transform("hits", lambda hit: hit["winners"])
    best = [F.coalesce(*(F.get(F.get(first, F.lit(tier)), F.lit(at)) for tier in range(len(TIERS)))) for at in range(len(times))]
    moments = F.array(*(F.struct(F.lit(time).cast("timestamp").alias("load_time"), F.get("best", F.lit(at - 1))["crm_advertiser_id"].alias("previous_advertiser_id"),
                                 F.get("best", F.lit(at))["crm_advertiser_id"].alias("crm_advertiser_id"),
                                 F.get("best", F.lit(at))["match_type"].alias("match_type")) for at, time in enumerate(times)))
    changed = F.filter(moments, lambda moment: ~moment["crm_advertiser_id"].eqNullSafe(moment["previous_advertiser_id"]))
    return hits.select("encoding_id", F.array(*best).alias("best")).select("encoding_id", F.inline(changed))
