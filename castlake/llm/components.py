"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.session import stage


def components(links: DataFrame) -> DataFrame:
    """One row (node, label) per node of ``links`` (a, b: long); nodes share a label if links connect them.

    Each round gives every node a random order, lets it follow the first of
    itself and its neighbours, and maps the links' ends to the nodes followed.
    Links inside one node vanish, so a constant share of the nodes goes in each
    round and the rounds grow with the logarithm of the longest chain.  Every
    round is written to the shared scratch folder: a lost executor costs one
    round at most, and joins on a node with many links can be split.
    """
    links = stage(links.select("a", "b").where("a <> b").distinct(), "links")
    labels, turn = None, 0
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))
        follow = stage(
            both.groupBy("a").agg(F.min(order("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least("near", order("a"))["node"].alias("label")), "follow")
        if labels is None:
            labels = follow
        else:
            later = follow.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = stage(labels.join(later, "label", "left").select("node", F.coalesce("next", "label").alias("label")),
                           "labels")
        for end in ("a", "b"):
            links = links.join(follow.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("label", end)
        links = stage(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "links")
        turn += 1
    return labels
