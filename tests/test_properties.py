"""Laws: results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castlake.operators.latest import keep_one

rows = st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3)), st.sampled_from("abc")),
                min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(data=rows, parts=st.integers(1, 7))
def test_keep_one_ignores_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "k int, t int, v string")
    got = keep_one(df.repartition(parts), ["k"], [F.col("t")])
    best = {}
    for k, t, v in data:
        key = (t is not None, t if t is not None else 0, v)
        if k not in best or key > best[k][0]:
            best[k] = (key, (k, t, v))
    assert sorted(map(tuple, got.collect())) == sorted(v for _, v in best.values())
