"""Follow parent links (clone_of) to the root of each chain.

Every round doubles the links: a node that knows the ancestor n steps up, and that
ancestor's own one, knows the one 2n steps up.  A chain of 5,000 links takes 13
rounds, each one join of the nodes still on their way with all nodes.

Chains that run into a cycle never end.  As depths on a chain have no gaps, a round
in which no node arrives shows that only such chains are left.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.session import cut_lineage


def _follow(links: DataFrame) -> tuple[DataFrame, int]:
    """Rows (id, far, steps, low, open) for links (id, parent), where a null parent ends a chain; and how many stay open.

    ``far`` is the root, ``steps`` links away.  Open rows lead into a cycle: their ``far`` lies on it, and their
    ``low`` is the smallest id of at least as many nodes from theirs on as the cycle has.
    """
    moves = F.col("parent").isNotNull()
    nodes = cut_lineage(links.select("id", F.coalesce("parent", "id").alias("far"), moves.cast("long").alias("steps"),
                                     F.col("id").alias("low"), moves.alias("open")))
    left = nodes.where("open").count()
    for doubled in count(1):
        if not left:
            return nodes, 0
        ahead = nodes.select(F.col("id").alias("far"), *(F.col(name).alias(f"next_{name}") for name in ("far", "steps", "low", "open")))
        moved = nodes.where("open").join(ahead, "far").select(
            "id", F.col("next_far").alias("far"), (F.col("steps") + F.col("next_steps")).alias("steps"),
            F.least("low", "next_low").alias("low"), F.col("next_open").alias("open"))
        nodes = cut_lineage(nodes.where("not open").unionByName(moved))
        before, left = left, nodes.where("open").count()
        if left == before and 2 ** doubled >= left:
            return nodes, left


def chain_roots(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """``(id, root_id, depth)`` for every node of ``nodes``, which holds each id once.

    A parent counts only when not null, not 0 and present in ``nodes``.  The root of a chain that runs into a
    cycle is the smallest id on the cycle, and its depth the number of nodes on the way and on the cycle.
    """
    known = nodes.select(F.col(id_col).alias("parent")).where("parent != 0")
    links = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("wanted")).join(
        known, F.col("wanted") == F.col("parent"), "left").select("id", "parent")
    found, endless = _follow(links)
    roots = found.where("not open").select("id", F.col("far").alias("root_id"), F.col("steps").alias("depth"))
    if endless:
        lost = found.where("open").select("id", "far", "low")
        # Many steps on, all of them stand on the cycle, and each of its nodes has one there.
        cycle = lost.join(lost.select(F.col("far").alias("id")).distinct(), "id", "left_semi").select(F.col("id").alias("entry"), F.col("low").alias("root_id"))
        sizes = cycle.groupBy("root_id").agg(F.count("*").alias("size"))
        ways, _ = _follow(links.join(lost.select("id"), "id", "left_semi").join(
            cycle.select(F.col("entry").alias("id"), F.lit(True).alias("ends")), "id", "left").select(
            "id", F.when(F.col("ends").isNull(), F.col("parent")).alias("parent")))
        roots = roots.unionByName(ways.join(cycle.join(sizes, "root_id"), F.col("far") == F.col("entry")).select(
            "id", "root_id", (F.col("steps") + F.col("size")).alias("depth")))
    return roots.select(F.col("id").alias(id_col), "root_id", F.col("depth").cast("int"))
