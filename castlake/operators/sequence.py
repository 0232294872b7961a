"""Previous row within a key, without sending a hot key to one task.

A plain ``lag`` over ``Window.partitionBy(key)`` puts every row of a key in
one task; one carrier IP can hold a large share of all pageviews.  Here rows
are windowed within ``(key, chunk)`` (a time bucket, so chunk order agrees
with the row order).  Only the first and last row of every chunk go through a
window over the whole key, where a first row finds the last one of the chunk
before; there are at most two a chunk, however many rows it has.  All other
rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: Sequence[str], chunk: Column,
                  carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the value on the previous
    row of the same ``key`` in ``order`` (ascending, nulls first); null on a
    key's first row.  ``order`` must be a total order within a key (append a
    unique tie-breaker otherwise) and ``chunk`` non-decreasing along it."""
    within = Window.partitionBy(key, "__chunk").orderBy(*order)
    rows = df.withColumn("__chunk", chunk)
    rows = rows.withColumns({
        "__prev": F.lag(F.struct(*carry)).over(within), "__first": F.row_number().over(within) == 1,
        "__last": F.lead(F.lit(True), 1, False).over(within) == F.lit(False)})
    ends = rows.where((F.col("__first") | F.col("__last")) & F.col(key).isNotNull())
    across = Window.partitionBy(key).orderBy("__chunk", F.desc("__first"))
    firsts = ends.withColumn("__prev", F.lag(F.struct(*carry)).over(across)).where("__first")
    out = rows.where(~F.col("__first") | F.col(key).isNull()).unionByName(firsts)
    return out.withColumns({f"prev_{c}": F.col("__prev")[c] for c in carry}).drop("__chunk", "__prev", "__first", "__last")
