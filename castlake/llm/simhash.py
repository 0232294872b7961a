"""Near-duplicate documents by SimHash fingerprints within two bits.

Byte-position inverted index with count filtering.  Two 64-bit prints that
differ in at most two bits share at least six of their eight positional bytes.
Posting single bytes would put a 256th of the corpus into every list; each print
is posted under all 28 sets of six positions instead, so two prints meet exactly
when their tally of shared positional bytes reaches six.  A list then holds
prints that differ in two bytes only, 65,536 of them at most however large the
corpus, and they are verified against the bit distance there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.components import components
from castlake.llm.text import documents, free_name
from castlake.session import stage

SEED = 42
CHUNK = 1 << 16  # shingles tallied at once


def text_print(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a whole text, unsigned.

    Words are runs without ASCII white space, A-Z lower-cased; repeated shingles
    count each time.  Fewer words than ``shingle`` make one shingle; none give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum([len(word) + 1 for word in words])])
    last = max(len(words) - shingle + 1, 1)
    ends = starts[min(shingle, len(words)):] - 1
    set_bits = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, last, CHUNK):
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts[at:min(at + CHUNK, last)].tolist(), ends[at:at + CHUNK].tolist())],
                          dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > last).tobytes(), "big")


def with_prints(docs: DataFrame, text: str = "text", into: str = "print", shingle: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of every text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_print(text, shingle) for text in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(into, prints(F.col(text)))


def _masks(bits: int) -> np.ndarray:
    """All 16-bit differences of one to ``bits`` bits."""
    return np.array([sum(1 << bit for bit in chosen) for n in range(1, bits + 1) for chosen in combinations(range(16), n)])


def _chain(rest: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """For values of one list, the smallest value that each reaches by steps in ``masks``."""
    label = np.full(1 << 16, 1 << 16, dtype=np.int64)
    label[rest] = rest
    while True:
        near = label[rest]
        if len(rest) * 4 < len(masks):
            apart = rest[:, None] ^ rest[None]
            near = np.where(np.isin(apart, masks) | (apart == 0), near[None], 1 << 16).min(axis=1)
        else:
            for mask in masks:
                near = np.minimum(near, label[rest ^ mask])
        if (near == label[rest]).all():
            return near
        label[rest] = near


def _bytes_at(*places: int) -> int:
    """Mask of the bytes at ``places``, the first being the highest."""
    return sum(0xFF << 8 * (7 - place) for place in places)


def _signed(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64 if value >> 63 else 0)


def _first_reached(prints: np.ndarray, high: int, low: int, masks: np.ndarray) -> np.ndarray:
    """For prints that differ only in the bytes at ``high`` and ``low``, the first of those that each one reaches."""
    up, down = 8 * (7 - high), 8 * (7 - low)
    near = _chain((prints >> up & 0xFF) << 8 | prints >> down & 0xFF, masks)
    return prints & _signed(~_bytes_at(high, low)) | near >> 8 << up | (near & 0xFF) << down


def print_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect the distinct ``print`` values within ``distance`` (0 to 2) bits.

    Every such pair is connected by the links; a crowded list gives one link a
    print, not all its pairs.
    """
    pairs_apart = list(combinations(range(8), 2))
    postings = [F.struct(F.lit(n).alias("apart"), F.col("print").bitwiseAND(_signed(~_bytes_at(*apart))).alias("shared"))
                for n, apart in enumerate(pairs_apart)]
    lists = (prints.select("print", F.explode(F.array(*postings)).alias("posting"))
             .groupBy("posting").agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1))
    masks = _masks(distance)

    @F.pandas_udf("array<long>")
    def nearest(apart: pd.Series, lists: pd.Series) -> pd.Series:
        return pd.Series([_first_reached(np.asarray(prints), *pairs_apart[at], masks) for at, prints in zip(apart, lists)])

    linked = lists.withColumn("near", nearest("posting.apart", "prints")).select(F.explode(F.arrays_zip("prints", "near")).alias("link"))
    return linked.where("link.prints <> link.near").select(F.col("link.prints").alias("a"), F.col("link.near").alias("b"))


def groups(prints: DataFrame, distance: int = 2) -> DataFrame:
    """One row (print, component_id, first) per distinct fingerprint of ``prints`` (id, print).

    component_id is the smallest id reachable over links; null ids never name a group of others.
    first is the smallest fingerprint with that id.  It tells groups apart whose ids are null or equal.
    """
    known = stage(prints.groupBy("print").agg(F.min("id").alias("least")), "prints")
    labels = components(print_links(known, distance)).withColumnRenamed("node", "print")
    known = stage(known.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print")), "labelled")
    first = known.groupBy("label").agg(F.min(F.struct(F.col("least").isNull().alias("unnamed"), "least", "print")).alias("first"))
    return known.join(first, "label").select("print", F.col("first.least").alias("component_id"), F.col("first.print").alias("first"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row (id, print, component_id) per document."""
    prints = stage(with_prints(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), shingle=shingle).drop("text"), "prints")
    return prints.join(groups(prints, distance), "print").select(F.col("id").alias(id), "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group: the one with the smallest id, nulls last.

    Of rows that repeat that id, the one with the smallest fingerprint stays, and
    of those that share both, the one with the smallest hash over its columns.
    """
    mark, group = free_name(docs, "_print"), free_name(docs, "_group")
    printed = stage(with_prints(docs, text, mark, shingle), "printed")
    grouped = groups(printed.select(F.col(id).alias("id"), F.col(mark).alias("print")), distance)
    first = grouped.where("print = first").select(F.col("print").alias(mark), F.col("component_id").alias(group))
    kept = printed.join(first, mark).where(F.col(id).eqNullSafe(F.col(group)))
    order = F.xxhash64(*(name for name, kind in docs.dtypes if "map<" not in kind))
    return kept.groupBy(mark).agg(F.min_by(F.struct(*docs.columns), order).alias(group)).select(f"{group}.*")


def document_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, dataset))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
