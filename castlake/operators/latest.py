"""Keep one row per key: the current version of re-delivered records.

Sources re-deliver rows (restatements with a later update time, and exact
copies).  The current row per key is taken with ``max(struct(order..., row))``
grouped by the key: Spark plans this as a partial aggregate before the shuffle
and a final one after it, so copies of a hot key collapse map-side instead of
landing in one task, and the ordering is total, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_field(i: int) -> str:
    return f"__o{i}"


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             latest: bool = True) -> DataFrame:
    """One row per ``keys``: the greatest (``latest``) or least row by ``order``.

    ``order`` lists column expressions compared left to right (nulls lowest).
    All remaining columns break any tie, so the choice never depends on the
    partitioning.  Rows with null keys form their own groups.
    """
    cols = df.columns
    packed = F.struct(*[o.alias(_order_field(i)) for i, o in enumerate(order)],
                      *[F.col(c) for c in cols])
    pick = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("__row")).select(
        *[F.col(f"__row.{c}").alias(c) for c in cols])


def _needed(df: DataFrame, key: str, columns: Sequence[str] | None) -> DataFrame:
    if columns is None:
        return df
    keep = [key, "last_updated", *[c for c in columns if c not in (key, "last_updated")]]
    return df.select(*keep)


def current_airings(detections: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per occurrence_id, greatest last_updated winning.

    Rows equal in (occurrence_id, last_updated) are copies, so passing the
    ``columns`` a caller needs keeps the result exact while only those
    columns are read and shuffled.
    """
    return keep_one(_needed(detections, "occurrence_id", columns), ["occurrence_id"], [F.col("last_updated")])


def current_creatives(encodings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per encoding_id, greatest last_updated winning (null lowest);
    ``columns`` as for ``current_airings``."""
    return keep_one(_needed(encodings, "encoding_id", columns), ["encoding_id"], [F.col("last_updated")])


def current_sessions(web_sessions: DataFrame) -> DataFrame:
    """One row per non-null activity_session_id, latest delivery winning.

    Ties on created_time between differing rows go to the greatest url, then
    the greatest referrer (nulls lowest).
    """
    return keep_one(web_sessions.where(F.col("activity_session_id").isNotNull()),
                    ["activity_session_id"],
                    [F.col("created_time"), F.col("url"), F.col("referrer")])
