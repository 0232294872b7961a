"""Importance resampling: draw the documents that look most like a target collection.

Every run of one or two words is a feature, kept under its CRC-32.  The share of
a checksum bucket in the target against its share in all documents is the gain
of the features in it; a document weighs their mean, and Gumbel noise turns the
highest scores into a draw without replacement.

Checksums are computed for millions of features at once.  A CRC is a XOR of one
number per byte, which depends on the byte and its distance from the end only,
and a number per length; so a table gives every byte's part and one reduction
adds them up by feature.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.bpe import _slices
from castlake.llm.text import documents
from castlake.session import stage

BUCKETS = 10_000
SHARE = 25   # percent of the documents that may be drawn
LEAST = 20   # words of a document that may be drawn
SEED = 7
REACH = 64   # distances from the end in the table
SLICE = 4_000_000  # bytes looked at together
#: Digits, small letters and all bytes of characters beyond ASCII make up words; the rest parts them.
IN_WORD = np.array([48 <= sign <= 57 or 97 <= sign <= 122 or sign >= 128 for sign in range(256)])


def _further(parts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The same parts further from the end; ``table`` has what each byte of a part becomes."""
    return table[0, parts & 255] ^ table[1, parts >> 8 & 255] ^ table[2, parts >> 16 & 255] ^ table[3, parts >> 24]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a checksum at each distance below REACH, and how a part changes REACH bytes further away."""
    last = np.array([zlib.crc32(bytes([sign])) ^ zlib.crc32(bytes(1)) for sign in range(256)], np.uint32)
    step = lambda parts: last[parts & 255] ^ parts >> 8
    places = [last]
    for _ in range(REACH - 1):
        places.append(step(places[-1]))
    block = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(REACH):
        block = step(block)
    return np.array(places), block


PLACES, BLOCK = _tables()


def span_parts(signs: np.ndarray, distance: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """XOR of the bytes' parts for spans that lie side by side, from each byte's distance to the end of its feature.

    Bytes beyond the table's reach are added up by block; blocks then fold in pairs, the farther one moved by a table
    that doubles its step each time.
    """
    parts = PLACES[distance % REACH, signs]
    if not len(distance) or distance.max() < REACH:
        return np.bitwise_xor.reduceat(parts, starts) if len(starts) else parts[:0]
    block, table = distance // REACH, BLOCK
    span = np.zeros(len(signs), np.int64)
    span[starts] = 1
    span = np.cumsum(span)
    while True:
        cuts = np.flatnonzero(np.diff(span, prepend=0) | np.diff(block, prepend=-1))
        parts, span, block = np.bitwise_xor.reduceat(parts, cuts), span[cuts], block[cuts]
        if not block.any():
            return parts
        parts = np.where(block & 1, _further(parts, table), parts)
        block, table = block >> 1, _further(table, table)


def _checksums(parts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums from the features' parts and lengths: a number per length takes part too."""
    sizes, which = np.unique(length, return_inverse=True)
    return parts ^ np.array([zlib.crc32(bytes(size)) for size in sizes.tolist()], np.uint32)[which]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every word and every pair of words, the text each belongs to, and each text's number of words.

    ``texts`` is a binary column without nulls; A to Z count as small letters.
    """
    raw = np.frombuffer(b" ".join(texts.to_pylist()).lower() + b" ", np.uint8)
    ends_of_text = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    word = IN_WORD[raw]
    after = np.append(False, word[:-1]) & ~word  # the byte after a word; it becomes the space between two
    n_words = np.diff(np.cumsum(after)[ends_of_text - 1], prepend=0)
    kept = word | after
    signs = np.where(word, raw, 32)[kept]
    ends = np.flatnonzero(after[kept])
    sizes = np.diff(ends, prepend=-1)  # with the space
    starts = ends + 1 - sizes
    text = np.repeat(np.arange(len(texts)), n_words)
    at = np.arange(len(signs))

    distance = np.repeat(ends, sizes) - 1 - at
    letters = distance >= 0
    single = span_parts(signs[letters], distance[letters], starts - np.arange(len(starts)))
    paired = text[:-1] == text[1:]
    next_end = np.append(ends[1:], ends[-1:] + 1)  # the last word has no next
    pairs = span_parts(signs, np.repeat(next_end, sizes) - 1 - at, starts)[:-1] ^ single[1:]
    length = sizes[:-1] + sizes[1:] - 1
    return (np.concatenate([_checksums(single, sizes - 1), _checksums(pairs[paired], length[paired])]),
            np.concatenate([text, text[:-1][paired]]), n_words)


def _sliced(column: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
    texts = column.fill_null("").cast(pa.binary())
    for start, end in _slices(pc.binary_length(texts).to_numpy(), SLICE):
        yield start, end, texts[start:end]


def count_features(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features of a one-column table by checksum bucket. A row per bucket comes to the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, part in _sliced(batch.column(0)):
                counts += np.bincount(features(part)[0] % buckets, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "times"])

    found = texts.mapInArrow(run, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["times"].to_numpy()
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in the target over that in the source, rounded down."""
    of_source, of_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * of_source / ((s + 1) * of_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least: int = LEAST, seed: int = SEED,
             buckets: int = BUCKETS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draws ``share`` percent of the documents with ``least`` words, by importance for the texts of ``target``.

    Returns one row per document: id, n_features, weight, score and rank (from 1 in the order drawn; null: not drawn).
    A null or empty text has no features and weighs 0; repeated rows are drawn one by one; null ids share one noise
    value and come last in a tie.  The noise depends on seed and id only, so reruns draw the same documents.
    Other columns are not read, and an empty target gives weights from the documents alone.
    """
    gain = gains(count_features(docs.select(text), buckets), count_features(target.select(text), buckets))

    def noise(name: object) -> int:
        drawn = int(hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, part in _sliced(batch.column(1)):
                crcs, owner, n_words = features(part)
                n = np.bincount(owner, minlength=len(part))
                total = np.zeros(len(part), np.int64)
                np.add.at(total, owner, gain[crcs % buckets])
                weight = total // np.maximum(n, 1)
                names = batch.column(0)[start:end]
                score = weight + np.fromiter(map(noise, names.to_pylist()), np.int64, len(part))
                yield pa.RecordBatch.from_arrays([names, *map(pa.array, (n, weight, score, n_words >= least))],
                                                 names=["id", "n_features", "weight", "score", "fit"])

    kind = docs.schema[id].dataType.simpleString()
    scored = stage(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, n_features long, weight long, score long, fit boolean"), "scores")
    # Row ids number the rows of each sorted part; they also part equal rows, so that no part grows with the copies of a document.
    ordered = stage(scored.where("fit").withColumn("row", F.monotonically_increasing_id()).orderBy(
        F.desc("score"), F.asc_nulls_last("id"), "row").withColumn("row", F.monotonically_increasing_id()), "order")
    part = F.shiftright("row", 33)
    before, count = [], 0
    for held in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():  # a row per task of the sort
        before.append((held["part"], count))
        count += held["count"]
    first = docs.sparkSession.createDataFrame(before, "part long, before long")
    place = F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1) + 1
    drawn = ordered.withColumn("part", part).join(F.broadcast(first), "part").withColumn(
        "rank", F.when(place <= share * count // 100, place))
    columns = [F.col("id").alias(id), "n_features", "weight", "score"]
    return drawn.select(*columns, "rank").unionByName(scored.where("not fit").select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like(spark: SparkSession, dataset: str) -> DataFrame:
    """Draws a quarter of the documents of a dataset folder, most like the texts of its benchmark table."""
    return resample(documents(spark, dataset), spark.read.parquet(f"{dataset}/benchmark.parquet"))
