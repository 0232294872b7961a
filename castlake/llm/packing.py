"""Best-fit packing of documents into training sequences of a fixed length.

Only how many pieces there are of each length decides a packing, so the plan is
made on that histogram: as many numbers as a sequence has tokens, however large
the corpus.  Martello and Toth's dominance rules first fix small sets of lengths
that no other way to fill their sequence can beat, which leaves a smaller
instance; best fit in decreasing order packs the rest.  Spark then numbers the
pieces of each length, and a piece's number finds its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from castlake.llm.bpe import Lists, _slices
from castlake.llm.text import documents
from castlake.session import stage

WORDS = "word_bpe_49k.json"
CAPACITY = 4096
END = 1
KNOWN = 500_000        # words whose ids a task remembers
WORDS_AT_ONCE = 10_000
SLICE = 4_000_000      # bytes encoded at once
PLACE = 50             # bits for a piece's number among those of its length
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")

#: Sequences of equal contents: how many, and each length in them with its copies.
Group = tuple[int, list[tuple[int, int]]]


def dominant_sets(counts: np.ndarray, capacity: int) -> list[Group]:
    """Takes sets of lengths that dominate all others with their longest piece out of ``counts``.

    For a piece of length w and the room beside it, with a the longest piece that fits:
    nothing fits: w stands alone; a fills the room, or no two pieces fit: {w, a};
    no three fit, b is the longest piece that fits beside a, and no two pieces longer than b fit: {w, a, b}.
    In each case every other filling can be exchanged for this one, piece by piece, without more sequences.
    Fewer pieces never break a condition, so a set is fixed as often as its lengths last.
    """
    fixed: list[Group] = []
    found = True
    while found:
        found = False
        for w in np.flatnonzero(counts)[::-1].tolist():
            while counts[w]:
                best = _dominant(counts, w, capacity - w)
                if not best:
                    break
                lengths = Counter(best)
                times = min(int(counts[length]) // copies for length, copies in lengths.items())
                for length, copies in lengths.items():
                    counts[length] -= times * copies
                fixed.append((times, list(lengths.items())))
                found = True
    return fixed


def _dominant(counts: np.ndarray, w: int, room: int) -> list[int] | None:
    others = counts.copy()
    others[w] -= 1
    held = np.flatnonzero(others)
    fitting = held[held <= room]
    if not len(fitting):
        return [w]
    a = int(fitting[-1])
    least = np.repeat(held[:3], np.minimum(others[held[:3]], 3))[:3]
    if a == room or least[:2].sum() > room or len(least) < 2:
        return [w, a]
    if len(least) == 3 and least.sum() <= room:
        return None
    others[a] -= 1
    beside = held[(held <= room - a) & (others[held] > 0)]
    if not len(beside):
        return None
    b = int(beside[-1])
    others[a] += 1
    longer = held[held > b][:2]
    pair = np.repeat(longer, np.minimum(others[longer], 2))[:2]
    return [w, a, b] if len(pair) < 2 or pair.sum() > room else None


def best_fit(counts: np.ndarray, capacity: int) -> list[Group]:
    """Best fit in decreasing order, for all pieces of a length at once: each goes where it leaves the least room."""
    by_room: dict[int, list[Group]] = {}
    for w in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[w])
        for room in sorted(room for room in by_room if room >= w) + [capacity]:
            groups, copies = by_room.pop(room, []), room // w
            if room == capacity:
                groups = [(-(-left // copies), [])]
            for bins, held in groups:
                full = min(bins, left // copies)
                rest = min(left - full * copies, copies) if full < bins else 0
                for number, more in ((full, copies), (int(rest > 0), rest), (bins - full - (rest > 0), 0)):
                    if number:
                        by_room.setdefault(room - more * w, []).append((number, held + [(w, more)] if more else held))
                left -= full * copies + rest
            if not left:
                break
    return [group for groups in by_room.values() for group in groups]


class Plan:
    """Where the n-th piece of each length goes.

    A sequence holds at most 90 different lengths (1 + 2 + ... + 90 fills 4,095 tokens) and a length adds
    at most three groups, so the plan stays below 1.2 million places of 40 bytes for any corpus.
    """

    def __init__(self, counts: np.ndarray, capacity: int):
        counts = counts.copy()
        used, places, self.sequences = np.zeros(capacity + 1, np.int64), [], 0
        for bins, held in dominant_sets(counts, capacity) + best_fit(counts, capacity):
            offset = 0
            for length, copies in held:
                places.append(((length << PLACE) + int(used[length]), copies, self.sequences, offset))
                used[length] += bins * copies
                offset += length * copies
            self.sequences += bins
        self.first, self.copies, self.sequence, self.offset = np.array(sorted(places), np.int64).reshape(-1, 4).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces by length and number."""
        key = (length << PLACE) + number
        at = np.searchsorted(self.first, key, side="right") - 1
        nth = key - self.first[at]
        return self.sequence[at] + nth // self.copies[at], self.offset[at] + nth % self.copies[at] * length


class WordEncoder:
    """Encodes texts with a tokenizers file whose tokens never cross white space or the end of a word, each distinct word once."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merges = Tokenizer(self.tokenizer.model)  # enough for words that need no normalising or splitting
        self.known, self.ids = pa.array([], pa.string()), Lists(np.zeros(0, np.int32), np.zeros(0, np.int64))

    def words(self, words: pa.Array) -> tuple[np.ndarray, Lists]:
        """Where each of some distinct words is among lists of ids."""
        seen = pc.index_in(words, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        flat, sizes, fresh, held = [self.ids.flat], [self.ids.sizes], [], len(self.known)
        letters = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(zero_copy_only=False)
        for chosen, tokenizer in ((letters & (seen < 0), self.merges), (~letters & (seen < 0), self.tokenizer)):
            part = words.filter(pa.array(chosen))
            seen[chosen] = held + np.arange(len(part))
            held += len(part)
            fresh.append(part)
            for at in range(0, len(part), WORDS_AT_ONCE):
                found = tokenizer.encode_batch_fast(part[at:at + WORDS_AT_ONCE].to_pylist(), add_special_tokens=False)
                lists = [encoding.ids for encoding in found]
                flat.append(np.fromiter(chain.from_iterable(lists), np.int32)), sizes.append(np.fromiter(map(len, lists), np.int64))
        ids = Lists(np.concatenate(flat), np.concatenate(sizes))
        if len(ids.sizes) <= KNOWN:
            self.known, self.ids = pa.concat_arrays([self.known, *fresh]), ids
        return seen, ids

    def encode(self, texts: pa.Array) -> Lists:
        """Ids of plain texts (string, no nulls). A sign right after a letter is looked up apart from its word."""
        cut = pc.split_pattern(texts, " ")
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary
        signed = pc.match_substring_regex(distinct, "[a-zà-öø-ÿ][.,;:!?]$")
        stems = pc.if_else(signed, pc.utf8_slice_codeunits(distinct, 0, -1), distinct)
        parts = pa.concat_arrays([stems, pc.utf8_slice_codeunits(distinct.filter(signed), -1)]).dictionary_encode()
        at, ids = self.words(parts.dictionary)
        codes = np.full((len(distinct), 2), -1)
        codes[:, 0] = at[parts.indices[:len(distinct)].to_numpy()]
        codes[signed.to_numpy(zero_copy_only=False), 1] = at[parts.indices[len(distinct):].to_numpy()]
        sizes = np.where(codes < 0, 0, np.append(ids.sizes, 0)[codes]).sum(axis=1)
        by_word, order = Lists(ids.take(codes[codes >= 0]), sizes), words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        last = np.cumsum(cut.value_lengths().to_numpy().astype(np.int64))
        return Lists(by_word.take(order), ends[last] - np.concatenate([[0], ends[last][:-1]]))


def _plain(texts: pa.Array) -> pa.Array:
    """Texts with small letters for A to Z and spaces for line ends and tabs; the vocabulary makes no difference."""
    _, offsets, signs = texts.buffers()
    changed = pa.py_buffer((signs.to_pybytes() if signs else b"").translate(PLAIN))
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, changed], offset=texts.offset)


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text and an end token, cut into pieces of at most ``capacity`` tokens.

    Returns id, piece (from 0), start (tokens before it), length and ids, and part and nth: the piece's number among
    those of its length in its part of the table.  A null or empty text is one piece that holds the end token.
    ``tokenizer`` is the path of a tokenizers file that the Spark driver can read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, counts, part = None, np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            encoder = encoder or WordEncoder(vocabulary)
            names, texts = batch.column(0), _plain(batch.column(1).fill_null(""))
            for begin, end in _slices(pc.binary_length(texts).to_numpy(), SLICE):
                words = encoder.encode(texts[begin:end])
                sizes = words.sizes + 1
                ids = np.insert(words.flat, np.cumsum(words.sizes), END)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(end - begin), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[row] - piece * capacity, capacity)
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                nth = np.empty(len(row), np.int64)
                nth[order] = counts[ordered] + np.arange(len(row)) - np.searchsorted(ordered, ordered)
                counts += np.bincount(length, minlength=capacity + 1)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [names[begin:end].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity), pa.array(length), lists,
                     pa.array(np.full(len(row), part, np.int32)), pa.array(nth)], names=["id", "piece", "start", "length", "ids", "part", "nth"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids array<int>, part int, nth long").withColumnRenamed("id", id)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: id, piece, start, length, ids, sequence_id and offset (its place in the sequence, without
    gaps from 0).  Only documents longer than a sequence are cut.  Repeated rows and null ids are packed like any other;
    other columns of ``docs`` are not read; an empty table gives no rows.
    """
    pieces = stage(tokenize(docs, tokenizer, capacity, id, text), "pieces")
    held = stage(pieces.groupBy("part", "length").count(), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("count").alias("count")).collect():  # a row per length at most
        counts[row["length"]] = row["count"]
    plan = Plan(counts, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def find(length: pa.Array, number: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(map(pa.array, plan.find(length.to_numpy(), number.to_numpy()))), ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = held.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return pieces.join(firsts, ["part", "length"]).withColumn("place", find("length", F.col("first") + F.col("nth"))).select(
        id, "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def document_packing(spark: SparkSession, dataset: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with the checksum of their ids and their place; ``tokenizers`` is the vocabulary folder (default: TOKENIZER_DIR)."""
    packed = pack(documents(spark, dataset), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORDS))

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        raw, ends = memoryview(lists.values.to_numpy().astype("<u4")).cast("B"), (lists.offsets.to_numpy() * 4).tolist()
        return pa.array([zlib.crc32(raw[start:end]) for start, end in zip(ends, ends[1:])], pa.int64())

    return packed.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")
