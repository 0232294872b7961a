"""Near-duplicate vectors by cosine, found inside the cells of a spherical k-means index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.components import components
from castlake.session import stage

SAMPLE = 20_000  # distinct vectors that the cell centres are fitted on
CELL = 2_000     # distinct vectors wanted per cell, and about as many in a block compared at once
CELLS = 4_096    # most cells


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, turns: int = 10, seed: int = 7) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine to their members."""
    units = _unit(sample)
    centres = units[np.random.default_rng(seed).choice(len(units), cells, replace=False)]
    for _ in range(turns):
        home = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _near(left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Whether each left unit vector has cosine ``least`` or more to each right one.

    The product of the leading parts plus that of the other parts' lengths is
    never below the cosine; it rules out most pairs at a third of the work.
    """
    lead = left.shape[1] // 3 + 1
    short = lambda units: np.column_stack([units[:, :lead], np.linalg.norm(units[:, lead:], axis=1)]).astype(np.float32)
    hits = short(left) @ short(right).T >= least - 1e-4  # room for rounding
    if np.count_nonzero(hits) > hits.size // 100:
        return left @ right.T >= least
    a, b = np.nonzero(hits)
    hits[a, b] = np.einsum("ij,ij->i", left[a], right[b]) >= least
    return hits


def _compare(left: dict, right: dict, least: float) -> pd.DataFrame:
    """Links between two blocks, or inside one, and what they connect.

    Returns per linked vector: how many vectors it links with, and the first of
    its connected set inside the two blocks.
    """
    (a_keys, a_copies, a_units), (b_keys, b_copies, b_units) = (
        (np.frombuffer(side["keys"], np.int64), np.frombuffer(side["copies"], np.int64),
         np.frombuffer(side["units"]).reshape(len(side["keys"]) // 8, -1)) for side in (left, right))
    hits, alone = _near(a_units, b_units, least), left["block"] == right["block"]
    if alone:
        np.fill_diagonal(hits, False)
        hits |= hits.T
    a, b = np.nonzero(hits)
    links = [np.bincount(a, b_copies[b], len(a_keys))] + ([] if alone else [np.bincount(b, a_copies[a], len(b_keys))])
    keys = a_keys if alone else np.concatenate([a_keys, b_keys])
    names, node = np.unique(keys, return_inverse=True)
    a, b, label = node[a], node[b if alone else b + len(a_keys)], np.arange(len(names))
    while len(a):
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    out = pd.DataFrame({"key": keys, "links": np.concatenate(links).astype(np.int64), "first": names[label[node]]})
    return out[out["links"] > 0]


def _links(distinct: DataFrame, total: int, least: float) -> DataFrame:
    """Links of ``total`` distinct vectors of one length, as ``_compare`` returns them."""
    sample = np.array([row["vector"] for row in distinct.orderBy("key").limit(SAMPLE).select("vector").collect()])
    centres = fit_centres(sample, min(max(total // CELL, 1), CELLS, len(sample)))
    apart = np.maximum([np.linalg.norm(centres - centre, axis=1) for centre in centres], 1e-9)
    reach = float(np.sqrt(max(2 - 2 * least, 0)) + 1e-6)  # most that two linked vectors lie apart, and some room for rounding

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(home=(_unit(np.stack(frame["vector"])) @ centres.T).argmax(axis=1))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        """One row for a block; ``border`` has the least distance of its vectors to the border with each cell."""
        home, units = block["home"].iloc[0], _unit(np.stack(block["vector"]))
        near = units @ centres.T
        return pd.DataFrame({
            "block": [int(home) << 32 | int(block["part"].iloc[0])], "home": [home],
            "border": [((near[:, [home]] - near) / apart[home]).min(axis=0)],
            **{name: [values.tobytes()] for name, values in (("keys", block["key"].to_numpy()), ("copies", block["copies"].to_numpy()), ("units", units))}})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                pair = batch.slice(at, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pandas(_compare(pair["left"], pair["right"], least), preserve_index=False)

    placed = stage(distinct.select("key", "copies", "vector").mapInPandas(place, "key long, copies long, vector array<double>, home int"), "placed")
    parts = placed.groupBy("home").agg(F.ceil(F.count("*") / CELL).alias("parts"))  # one row a cell, CELLS at most
    packed = placed.join(F.broadcast(parts), "home").withColumn("part", F.pmod(F.xxhash64("key"), "parts")).groupBy("home", "part").applyInPandas(
        pack, "block long, home int, border array<double>, keys binary, copies binary, units binary")
    # Every task pairs some of these files with some others, and reads them again for that: no vector is written once a pair.
    blocks = stage(packed.repartition(math.ceil(math.sqrt(total / CELL)) + 1), "blocks")
    left, right = (blocks.select(F.struct("block", "keys", "copies", "units").alias(side), *(F.col(name).alias(f"{side}_{name}") for name in ("block", "home", "border")))
                   for side in ("left", "right"))
    close = F.get("left_border", F.col("right_home")) + F.get("right_border", F.col("left_home")) <= reach
    pairs = left.join(right.hint("shuffle_replicate_nl"), (F.col("left_block") <= F.col("right_block")) & close)
    return stage(pairs.select("left", "right").mapInArrow(compare, "key long, links long, first long"), "found")


def near_vectors(table: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """One row (id, n_links, component_id) per row of ``table``.

    Equal vectors are compared once and counted as often as they occur.  Cells
    are fitted on ``SAMPLE`` vectors; every vector lies in the block of one cell.
    Two blocks are compared unless the distances of their vectors to the border
    between their cells add up to more than linked vectors lie apart, so every
    link is found.  Crowded cells have several blocks, so no task holds a whole
    cell, and what is written grows with the vectors, not with their pairs.  Vectors that
    are null, zero or hold null or non-finite components, and rows without id,
    link with nothing.  Vectors of different lengths never link; each length has
    cells of its own.
    """
    value = F.transform(vector, lambda part: part.cast("double"))
    sound = (F.coalesce(F.forall("vector", lambda part: part.isNotNull() & ~F.isnan(part) & (F.abs(part) != float("inf"))), F.lit(False))
             & F.exists("vector", lambda part: part != 0) & F.col("id").isNotNull())
    rows = stage(table.select(F.col(id).alias("id"), value.alias("vector"))
                 .withColumn("key", F.when(sound, F.xxhash64("vector"))), "vectors")
    distinct = stage(rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct")
    alone = rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().collect()  # a handful: one for each model that made vectors
    if not lengths:
        return alone
    found = reduce(DataFrame.unionByName, (_links(distinct.where(F.size("vector") == row["length"]), row["count"], least) for row in lengths))

    labels = components(found.select(F.col("key").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "key")
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = stage(rows.where("key is not null").groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
                  .join(counts, "key", "left").join(labels, "key", "left")
                  .select("key", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("label", "key").alias("label")), "known")
    known = known.join(known.groupBy("label").agg(F.min("least").alias("component_id")), "label").drop("label", "least")
    return rows.select("id", "key").join(known, "key", "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def vector_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Direct links and group of every embedding; the first of each group is kept."""
    found = near_vectors(spark.read.parquet(f"{dataset}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
