"""Range joins: pair points with the intervals that contain them.

Spark plans a bare range condition as a nested-loop join.  Here time is cut
into fixed buckets: each point gets its bucket, each interval is exploded
over the buckets it touches, the two sides equi-join on ``(keys, bucket)``
and the exact bounds are applied after.  A point lies in exactly one bucket,
so every pair is produced once and no dedupe is needed.  The bucket also
splits a hot key (one advertiser with a third of all visits) across many
join partitions, and AQE's skew-join handling splits what remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "__bucket"


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed seconds from ``earlier`` to ``later``, microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def bucket_of(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


MAX_BUCKETS_PER_INTERVAL = 64


def _band_join_level(left: DataFrame, points: DataFrame, keys: Sequence[str], at: Column, width: int,
                     lower: Column, upper: Column) -> DataFrame:
    left = left.withColumn(BUCKET, F.explode(F.sequence(bucket_of(F.col("__lo"), width),
                                                        bucket_of(F.col("__hi"), width))))
    right = points.withColumns({"__at": at, BUCKET: bucket_of(at, width)})
    right = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    right = right.withColumnRenamed(BUCKET, "__r_bucket")
    cond = [F.col(k) == F.col(f"__r_{k}") for k in keys] + [F.col(BUCKET) == F.col("__r_bucket")]
    joined = left.join(right, cond, "inner").where(lower & upper)
    return joined.drop(BUCKET, "__r_bucket", "__lo", "__hi", "__at", "__level", *[f"__r_{k}" for k in keys])


def level_of(span_seconds: float, bucket_seconds: int) -> int:
    """Coarsest bucket level an interval of ``span_seconds`` needs."""
    level, width = 0, bucket_seconds
    while span_seconds / width > MAX_BUCKETS_PER_INTERVAL - 1:
        level, width = level + 1, width * MAX_BUCKETS_PER_INTERVAL
    return level


def band_join(intervals: DataFrame, points: DataFrame, keys: Sequence[str], lo: Column, hi: Column,
              at: Column, bucket_seconds: int, lo_closed: bool = True, hi_closed: bool = True,
              max_span_seconds: float | None = None) -> DataFrame:
    """Rows of ``intervals`` paired with rows of ``points`` whose time ``at``
    lies between ``lo`` and ``hi`` (closed or open ends), on equal ``keys``.

    ``lo``/``hi`` are expressions over ``intervals``, ``at`` over ``points``;
    column names of the two sides must not clash except for ``keys``.
    ``bucket_seconds`` should be near the typical interval length.  An
    interval spanning more than ``MAX_BUCKETS_PER_INTERVAL`` buckets (dirty
    lengths) is joined on buckets ``MAX_BUCKETS_PER_INTERVAL`` times wider,
    level by level, so no interval explodes into more than that many rows per
    level; one small aggregate over the intervals decides which levels exist,
    and the common case is a single join.  Intervals without points are not
    returned: aggregate the pairs and left-join them back by id.
    """
    left = intervals.withColumns({"__lo": lo, "__hi": hi})
    span = (F.unix_micros("__hi") - F.unix_micros("__lo")) / F.lit(bucket_seconds * 1_000_000)
    level = F.greatest(F.lit(0), F.ceil(F.log(float(MAX_BUCKETS_PER_INTERVAL),
                                              F.greatest(span, F.lit(1.0)))) - 1).cast("int")
    left = left.withColumn("__level", F.coalesce(level, F.lit(0)))
    if max_span_seconds is not None:
        top = level_of(max_span_seconds, bucket_seconds)
    else:
        top = left.agg(F.max("__level")).first()[0] or 0
    lower = (F.col("__at") >= F.col("__lo")) if lo_closed else (F.col("__at") > F.col("__lo"))
    upper = (F.col("__at") <= F.col("__hi")) if hi_closed else (F.col("__at") < F.col("__hi"))
    out = None
    for lvl in range(top + 1):
        width = bucket_seconds * MAX_BUCKETS_PER_INTERVAL ** lvl
        # The top level also takes any interval beyond it, so no row is lost
        # even when a caller's span bound is too small.
        rows = left if top == 0 else left.where(
            (F.col("__level") >= lvl) if lvl == top else (F.col("__level") == lvl))
        part = _band_join_level(rows, points, keys, at, width, lower, upper)
        out = part if out is None else out.unionByName(part)
    return out
