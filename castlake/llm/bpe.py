"""Byte-level BPE: texts to token ids and back, by relational queries in every partition.

Each partition holds a DuckDB database with the merge table.  Distinct pieces of
text are encoded by a recursive query: the tokens of a word, by position, join
the merge table; the word's pair of lowest rank, leftmost first, is contracted;
and so on until no pair is left.  Decoding joins ids with the vocabulary and
aggregates the bytes in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from castlake.llm.text import documents, free_name

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Split pattern published with the rank files, with \s written out as Unicode white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SLICE = 16_000_000  # bytes encoded at once
TOKENS = 250_000    # words put together, or tokens decoded, at once
WORDS = 10_000      # words in one query
LONG = 200          # bytes from which a word's equal pairs are contracted together

#: One contraction a round: few rounds, as words are short.
MERGE_WORDS = """
WITH RECURSIVE state AS (
  SELECT word, list(token ORDER BY place) AS tokens, 0 AS round FROM bytes GROUP BY word
  UNION ALL
  SELECT state.word, list_concat(tokens[:best.place - 1], [best.rank], tokens[best.place + 2:]), round + 1
  FROM state JOIN (
    SELECT word, min(struct_pack(rank := merges.rank, place := place)) AS best
    FROM (SELECT word, unnest(tokens[:-2]) AS a, unnest(tokens[2:]) AS b, unnest(range(1, len(tokens))) AS place FROM state) AS pairs
    JOIN merges USING (a, b) GROUP BY word) AS found USING (word))
SELECT word, arg_max(tokens, round) AS ids FROM state GROUP BY word ORDER BY word
"""

#: All places of the lowest pair a round, every other one where they overlap: a run of a million equal characters takes few rounds.
MERGE_LONG_WORDS = """
WITH RECURSIVE state AS (
  SELECT word, place, token, 0 AS round FROM bytes
  UNION ALL
  SELECT word, row_number() OVER (PARTITION BY word ORDER BY place)::INT, coalesce(merged, token), round + 1
  FROM (SELECT *, lag(merged) OVER (PARTITION BY word ORDER BY place) AS gone FROM (
    SELECT *, CASE WHEN hit AND row_number() OVER (PARTITION BY word, hit, run ORDER BY place) % 2 = 1 THEN rank END AS merged FROM (
      SELECT *, place - row_number() OVER (PARTITION BY word, hit ORDER BY place) AS run FROM (
        SELECT *, coalesce(rank = lowest, false) AS hit FROM (
          SELECT word, place, token, round, rank, min(rank) OVER (PARTITION BY word) AS lowest FROM (
            SELECT *, lead(token) OVER (PARTITION BY word ORDER BY place) AS following FROM state) AS pairs
          LEFT JOIN merges ON token = a AND following = b) AS ranked
        WHERE lowest IS NOT NULL) AS hits) AS runs) AS chosen) AS contracted
  WHERE gone IS NULL)
SELECT word, list(token ORDER BY place) AS ids FROM state
WHERE round = (SELECT max(round) FROM state AS last WHERE last.word = state.word) GROUP BY word ORDER BY word
"""

DECODE = """
SELECT doc, list(text ORDER BY place) AS texts FROM ids JOIN vocabulary USING (token) GROUP BY doc ORDER BY doc
"""


class Lists:
    """Lists of numbers side by side: the numbers, and where each list starts and how long it is."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        self.flat, self.sizes = flat, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, which: np.ndarray) -> np.ndarray:
        """The chosen lists, one after the other."""
        sizes = self.sizes[which]
        shift = self.starts[which] - (np.cumsum(sizes) - sizes)
        return self.flat[np.arange(sizes.sum()) + np.repeat(shift, sizes)]


class Vocabulary:
    """Ranks of a .tiktoken file, and every way to make a token from two others."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.merges = np.array([(ranks[token[:at]], ranks[token[at:]], rank) for token, rank in ranks.items()
                                for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks], dtype=np.int32)
        self.bytes = np.array([ranks[bytes([value])] for value in range(256)], dtype=np.int32)

    def database(self) -> duckdb.DuckDBPyConnection:
        con = duckdb.connect(config={"threads": 1, "memory_limit": "600MB"})
        merges = pa.table({name: self.merges[:, at] for at, name in enumerate(("a", "b", "rank"))})
        tokens = pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "text": pa.array(self.ranks, pa.binary())})
        con.register("given", merges).execute("CREATE TABLE merges AS FROM given")
        con.register("given", tokens).execute("CREATE TABLE vocabulary AS FROM given")
        return con


class Encoder:
    """Encodes texts in the database of one task."""

    def __init__(self, vocabulary: Vocabulary, split: str):
        self.bytes, self.con, self.pieces = vocabulary.bytes, vocabulary.database(), regex.compile(split).findall
        self.tokens = pa.array(vocabulary.ranks, pa.binary())
        self.ranks = Lists(np.array(list(vocabulary.ranks.values()), dtype=np.int32), np.ones(len(self.tokens), np.int64))
        self.known, self.ids = self.tokens, self.ranks

    def merge(self, words: pa.Array) -> Lists:
        """Ids of distinct words (binary). Tokens, and words of the call before, need no query."""
        seen = pc.index_in(words, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        length = pc.binary_length(words).to_numpy()
        flat, sizes, size = [self.ids.flat], [self.ids.sizes], len(self.ids.sizes)
        for query, chosen in ((MERGE_WORDS, (seen < 0) & (length < LONG)), (MERGE_LONG_WORDS, (seen < 0) & (length >= LONG))):
            chosen = np.flatnonzero(chosen)
            for at in range(0, len(chosen), WORDS):
                part = chosen[at:at + WORDS]
                taken, long = words.take(pa.array(part)), length[part].astype(np.int64)
                table = pa.table({
                    "word": np.repeat(np.arange(len(part), dtype=np.int32), long),
                    "place": (np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long) + 1).astype(np.int32),
                    "token": self.bytes[np.frombuffer(taken.buffers()[2], dtype=np.uint8, count=long.sum())]})
                ids = self.con.register("bytes", table).sql(query).to_arrow_table()["ids"].combine_chunks()
                flat.append(ids.flatten().to_numpy()), sizes.append(ids.value_lengths().to_numpy().astype(np.int64))
                seen[part] = size + np.arange(len(part))
                size += len(part)
        found = Lists(np.concatenate(flat), np.concatenate(sizes))
        merged = Lists(found.take(seen).astype(np.int32), found.sizes[seen])
        self.known = pa.concat_arrays([self.tokens, words])
        self.ids = Lists(np.concatenate([self.ranks.flat, merged.flat]), np.concatenate([self.ranks.sizes, merged.sizes]))
        return merged

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Ids of each text (string, no nulls), some texts at a time.

        No piece of the split pattern crosses a single space that a word follows,
        so text is cut at spaces first and each distinct part is split once.
        Texts with longer runs of spaces are split as they are.
        """
        spaces = pc.or_(pc.match_substring(texts, "  "), pc.ends_with(texts, " "))
        cut = pc.split_pattern(pc.if_else(spaces, "", texts), " ")
        sizes = cut.value_lengths().to_numpy().astype(np.int64)
        coded = cut.flatten().dictionary_encode()
        words = coded.indices.to_numpy().astype(np.int64)
        firsts = np.cumsum(sizes) - sizes
        # A text's first part has no space before it; it is a part of its own, as is a text that is split whole.
        opening = pc.if_else(spaces, texts, cut.flatten().take(pa.array(firsts))).to_pylist()
        words[firsts] = len(coded.dictionary) + np.arange(len(texts))
        distinct = coded.dictionary
        del cut, coded
        flat, held = [], []
        for part in chain(map(" ".__add__, distinct.to_pylist()), opening):
            found = self.pieces(part)
            flat += found
            held.append(len(found))
        pieces = pa.array(flat, pa.string()).dictionary_encode()
        del flat
        merged = self.merge(pieces.dictionary.cast(pa.binary()))
        codes = Lists(pieces.indices.to_numpy(), np.array(held, dtype=np.int64))
        per_part = np.add.reduceat(np.append(merged.sizes[codes.flat], 0), np.minimum(codes.starts, len(codes.flat))) * (codes.sizes > 0)
        parts = Lists(merged.take(codes.flat), per_part)
        for start, end in _slices(sizes, TOKENS):
            part, first = words[firsts[start]:firsts[end - 1] + sizes[end - 1]], firsts[start:end] - firsts[start]
            ends = np.cumsum(np.add.reduceat(per_part[part], first))
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(parts.take(part)))


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``most`` in all; a larger row stands alone."""
    start, held = 0, 0
    for at, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield start, at
            start, held = at, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def encode(docs: DataFrame, ranks: str, text: str = "text", into: str = "ids", split: str = SPLIT,
           carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the token ids of every whole text (null: empty), without special tokens.

    ``ranks`` is the path of a .tiktoken file that the Spark driver can read.
    ``carry`` names the columns to return (default: all).  The ids' name gets
    ``_`` behind it while one of these has that name.
    """
    into = free_name(docs.select(carry or docs.columns), into)
    vocabulary = Vocabulary(ranks)  # sent with the tasks; its size is that of the rank file
    kept = docs.columns if carry is None else carry

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary, split)
            texts, rows, at = batch.column(batch.schema.get_field_index(text)).fill_null(""), batch.select(kept), 0
            for start, end in _slices(pc.binary_length(texts).to_numpy(), SLICE):
                for ids in encoder.encode(texts[start:end]):
                    yield pa.RecordBatch.from_arrays([*rows.slice(at, len(ids)).columns, ids], names=[*kept, into])
                    at += len(ids)

    return docs.mapInArrow(run, StructType([*(docs.schema[name] for name in kept), StructField(into, ArrayType(IntegerType()))]))


def decode(tokens: DataFrame, ranks: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that each row's ids stand for (null or no ids: no bytes)."""
    vocabulary = Vocabulary(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = None
        for batch in batches:
            con = con or vocabulary.database()
            column = batch.column(batch.schema.get_field_index(ids))
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for start, end in _slices(sizes, TOKENS):
                part, flat = sizes[start:end], column[start:end].flatten()
                table = pa.table({"doc": np.repeat(np.arange(len(part), dtype=np.int32), part), "place": np.arange(len(flat), dtype=np.int32),
                                  "token": flat})
                found = con.register("ids", table).sql(DECODE).to_arrow_table()
                texts = [b""] * len(part)
                for chunk in found.to_batches():  # the bytes of a list lie side by side
                    lists = chunk["texts"]
                    raw, at = memoryview(lists.values.buffers()[2]), np.frombuffer(lists.values.buffers()[1], dtype=np.int32)[lists.values.offset:]
                    for doc, i, j in zip(chunk["doc"].to_pylist(), at[lists.offsets[:-1].to_numpy()].tolist(), at[lists.offsets[1:].to_numpy()].tolist()):
                        texts[doc] = bytes(raw[i:j])
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, pa.array(texts, pa.binary())],
                                                 names=[*batch.schema.names, into])

    return tokens.mapInArrow(run, StructType([*tokens.schema.fields, StructField(into, BinaryType())]))


def token_digests(spark: SparkSession, dataset: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document.

    ``tokenizers`` is the folder of rank files (default: environment variable TOKENIZER_DIR).
    """
    return digests(documents(spark, dataset).select("doc_id", "text"), tokenizers)


def digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    decoded = decode(encode(docs, ranks, carry=["doc_id"]), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
