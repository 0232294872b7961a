"""Mixing sources to target weights by apportioned blocks of words.

Sainte-Lague apportionment gives the next block to the party with the highest
quotient weight / (blocks held + 1/2).  The parties are the shards of all sources,
and a shard's weight is the words it should get.  The blocks handed out are those
whose quotient reaches a common divisor, so a party holds its weight over that
divisor, rounded.  The divisor at which all quotas add up to the blocks at hand is
found from a few sums over the shards; no queue runs over all blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.llm.text import SPACE, documents, free_name
from castlake.session import stage

REPEATS = 3  # most times that a source or document may be taken


def text_size(text: Column) -> Column:
    """Number of words in the whole text, 0 for null."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "))
    return F.when(spaced == "", F.lit(0)).otherwise(
        F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """Adds ``rank`` from 0 by source name, null last, without sorting all in one task.

    Rows are numbered inside each range of names; the ranges' row counts, one
    number a range, give the offsets.
    """
    spread = stage(sources.orderBy(F.asc_nulls_last("source"))
                   .withColumn("range", F.spark_partition_id())
                   .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "sources")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spread.groupBy("range").count().select(
        "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return spread.join(offsets, "range").withColumn("rank", F.col("offset") + F.col("place")).drop("range", "place", "offset")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """One row (source, source_size, docs, target) per source of ``sizes`` (source, size).

    Sources weigh ``weights`` in turn and share all words.  A target stops at
    three times its source; what is cut off is shared again by weight.
    """
    table = stage(_ranked(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")))
                  .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))),
                  "weights")
    most, level = F.col("source_size") * float(REPEATS), 0.0
    while True:
        full = F.col("weight") * level > most if level else F.lit(False)
        row = table.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, most).otherwise(0.0)).alias("capped"),
                        F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        raised = ((row["all"] or 0) - (row["capped"] or 0.0)) / row["open"] if row["open"] else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return table.select("source", "source_size", "docs", F.least(most, F.col("weight") * level).alias("target"))


def _quota(divisor: float | Column) -> Column:
    """Blocks of a party (weight, most) under a divisor."""
    return F.least(F.floor(F.col("weight") / divisor + 0.5), F.col("most"))


def common_divisor(parties: DataFrame, blocks: int, steps: int = 32) -> float:
    """The divisor at which the quotas of ``parties`` (weight, most) add up to ``blocks``.

    Every pass sums the quotas under ``steps`` divisors at once and goes on between the two around the goal.  Equal
    quotients cannot be parted: where they stand at the goal, the quotas stay below it.
    """
    low, high = 1e-9, 1e9
    while high / low > 1 + 1e-14:
        tried = [low * (high / low) ** (step / (steps + 1)) for step in range(1, steps + 1)]
        sums = [total or 0 for total in parties.agg(*(F.sum(_quota(F.lit(divisor))) for divisor in tried)).first()]
        if blocks in sums:
            return tried[sums.index(blocks)]
        above = sum(total > blocks for total in sums)
        low, high = ([low, *tried][above], [*tried, high][above])
    return high


def mix(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", carry: list[str] | None = None,
        weights: tuple[float, ...] = (5.0, 2.0, 1.0), block: int = 1, shard_docs: int = 256, seed: int = 17,
        into: str = "mix") -> DataFrame:
    """``docs`` with a struct: size, source_size, target and taken (words taken, repeats counted).

    A source is dealt to shards of about ``shard_docs`` documents, so a source
    with a third of all rows is as many small groups.  All quotas of blocks add
    up to the words that the targets share.  A shard's quota
    covers it whole as often as it fits; the rest goes to the documents that
    come first in a seeded order.  Empty texts take 0.  Null sources form one
    source.  ``carry`` names the columns to return (default: all).  Blocks of
    more than one word suit sources far larger than a block only.  The struct's
    name gets ``_`` behind it while ``docs`` has a column of that name.
    """
    into = free_name(docs, into)
    kept = docs.columns if carry is None else carry
    size = free_name(docs, "_size")
    sized = docs.withColumn(size, text_size(F.col(text))).select(F.struct(*kept).alias("row"), F.col(id).alias("id"),
                                                                 F.col(source).alias("source"), F.col(size).alias("size"))
    sized = stage(sized, "sized")
    targets = stage(source_targets(sized.select("source", "size"), weights)
                    .withColumnRenamed("source", "of"), "targets")
    drawn = F.xxhash64(F.lit(seed), F.col("id"), F.col("size"))
    shards = F.ceil(F.col("docs") / shard_docs)
    dealt = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("draw", drawn).withColumn("shard", F.pmod(F.xxhash64("draw"), shards)))
    # Equal shards differ by less than any word, so that the last blocks find an owner.
    apart = 1 + F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.lit(1 << 20)) * 2.0 ** -46
    weighed = {"weight": F.col("target") / F.greatest("source_size", F.lit(1)) * F.col("shard_size") / block * apart,
               "most": F.floor(REPEATS * F.col("shard_size") / block)}
    parties = stage(dealt.groupBy("source", "shard", "target", "source_size").agg(F.sum("size").alias("shard_size"))
                    .select(*(column.alias(name) for name, column in weighed.items())), "shards")
    wanted = targets.agg(F.sum("target")).first()[0] or 0.0
    divisor = common_divisor(parties, int(wanted / block + 0.5))
    group = Window.partitionBy("source", "shard")
    before = group.orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rounds = F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1)))
    rest = F.col("quota") - rounds * F.col("shard_size") - F.col("before")
    taken = F.when(F.col("size") == 0, F.lit(0)).otherwise(
        rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("long")
    return (dealt.withColumn("shard_size", F.sum("size").over(group))
            .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .withColumns(weighed).withColumn("quota", _quota(F.lit(divisor)) * block)
            .select("row.*", F.struct("size", "source_size", "target", taken.alias("taken")).alias(into)))


def repeat_documents(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """Whole documents as often as the mix takes them; a part taken counts as one from half the document on."""
    share = F.col(f"{into}.taken") / F.col(f"{into}.size")
    times = F.when(F.col(f"{into}.size") == 0, F.lit(0)).otherwise(F.floor(share + 0.5)).cast("int")
    copy = free_name(mixed, "_copy")
    return mixed.withColumn(copy, F.explode(F.array_repeat(F.lit(1), times))).drop(copy, into)


def source_mix(spark: SparkSession, dataset: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix(documents(spark, dataset).select("doc_id", "source", "text"), carry=["doc_id"])
    return mixed.select("doc_id", "mix.*")
