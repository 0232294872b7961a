"""Document probability under a unigram subword model, summed over all segmentations.

A text is its words and an end sign.  The probability of a word is the sum over
every way to cut it into vocabulary pieces, by forward recursion in log space.
The weights of the vocabulary's pieces are their shares in the training
documents.  A word is scored once however many documents hold it.

Words travel as dictionaries: each block of documents lists its distinct words
once and refers to them by number.  Counting and scoring join these lists, not
the running text, and a word that every document holds is one row a block.
"""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.text import documents
from castlake.session import stage

PIECES = "piece_bpe_32k.model"
BLOCK = 2_000_000  # words in a block of documents; one longer document is a block of its own
END = ""           # the end sign; no word is empty
START = "▁"   # how the vocabulary writes the start of a word
SMOOTH = 0.1


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as word numbers, and the dictionary of their block."""
    def block(ids: list, held: list, codes: list, words: dict, trained: Counter) -> pd.DataFrame:
        name, n = uuid.uuid4().hex, len(ids)
        counts = np.zeros(len(words), dtype=np.int64)
        counts[list(trained)] = list(trained.values())
        return pd.DataFrame({"block": name, "id": pd.array([*ids, None], dtype="Int64"), "held_out": [*held, None],
                             "words": [*codes, None], "dictionary": [None] * n + [[word.decode("utf-8", "replace") for word in words]],
                             "trained": [None] * n + [counts]})

    ids, held, codes, words, trained, size = [], [], [], {}, Counter(), 0
    for frame in frames:
        for id, out, text in zip(frame["id"], frame["held_out"], frame["text"]):
            found = (text or "").encode("utf-8", "surrogatepass").lower().split()
            found.append(b"")
            code = [words.setdefault(word, len(words)) for word in found]
            ids.append(None if pd.isna(id) else int(id)), held.append(out), codes.append(np.array(code, dtype=np.int32))
            if not out:
                trained.update(code)
            size += len(code)
            if size >= BLOCK:
                yield block(ids, held, codes, words, trained)
                ids, held, codes, words, trained, size = [], [], [], {}, Counter(), 0
    if ids:
        yield block(ids, held, codes, words, trained)


def piece_counts(words: DataFrame, model: bytes) -> dict[str, int]:
    """How often the vocabulary's own segmentation of ``words`` (word, count) uses each piece."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter, found = sentencepiece.SentencePieceProcessor(model_proto=model), Counter()
        for frame in frames:
            for pieces, times in zip(cutter.encode(frame["word"].tolist(), num_threads=1), frame["count"].tolist()):
                for piece in pieces:
                    found[piece] += times
        yield pd.DataFrame({"piece": list(found), "times": list(found.values())}, dtype="int64")

    rows = words.mapInPandas(count, "piece int, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    names = sentencepiece.SentencePieceProcessor(model_proto=model)
    return {names.id_to_piece(row["piece"]): row["times"] for row in rows.collect()}  # a row per vocabulary entry at most


class Lattice:
    """Log10 probability of words over all their segmentations."""

    def __init__(self, vocabulary: list[str], counts: dict[str, int], ends: int):
        total = math.log(sum(counts.values()) + ends + SMOOTH * (len(vocabulary) + 1))
        self.scores = {piece: math.log(counts.get(piece, 0) + SMOOTH) - total for piece in vocabulary}
        self.end = (math.log(ends + SMOOTH) - total) / math.log(10)
        self.begun = {piece[:size] for piece in vocabulary for size in range(1, len(piece) + 1)}

    def _by_bytes(self, sign: str) -> float:
        return sum(self.scores.get(f"<0x{value:02X}>", -20.0) for value in sign.encode("utf-8", "surrogatepass"))

    def word(self, word: str) -> float:
        """Forward recursion: the log weight of all cuts of each prefix. Unknown signs are spelled in bytes."""
        text, scores, begun, exp = START + word, self.scores, self.begun, math.exp
        arriving: list[list[float]] = [[] for _ in range(len(text) + 1)]
        arriving[0].append(0.0)
        for at, paths in enumerate(arriving[:-1]):
            top = max(paths)
            here = top + math.log(sum([exp(path - top) for path in paths])) if len(paths) > 1 else top
            arriving[at] = paths = None
            if text[at] not in scores:
                arriving[at + 1].append(here + self._by_bytes(text[at]))
            for end in range(at + 1, len(text) + 1):
                piece = text[at:end]
                if piece not in begun:
                    break
                if piece in scores:
                    arriving[end].append(here + scores[piece])
        top = max(arriving[-1])
        return (top + math.log(sum(exp(path - top) for path in arriving[-1]))) / math.log(10)


def score_documents(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: held_out, n_tokens, n_known, train_tokens, base_score and score.

    Documents whose crc32(id as text) ends in 0 in base 10 are held out (null
    ids: taken as empty text, held out); the rest train the model.  base_score
    sums smoothed log10 word shares, score the log10 lattice probabilities.
    ``model`` is the path of a sentencepiece file that the Spark driver can read.
    """
    with open(model, "rb") as file:
        proto = file.read()
    held = F.crc32(F.coalesce(F.col(id).cast("string"), F.lit("")).cast("binary")) % 10 == 0
    packed = stage(docs.select(F.col(id).alias("id"), held.alias("held_out"), F.col(text).alias("text")).mapInPandas(
        _pack, "block string, id long, held_out boolean, words array<int>, dictionary array<string>, trained array<long>"), "packed")
    entries = packed.where("dictionary is not null").select(
        "block", F.posexplode(F.arrays_zip("dictionary", "trained")).alias("number", "entry")).select(
        "block", "number", F.col("entry.dictionary").alias("word"), F.col("entry.trained").alias("trained"))
    words = stage(entries.groupBy("word").agg(F.sum("trained").alias("count")), "words")
    seen = words.agg(F.sum("count").alias("all"), F.count(F.when(F.col("count") > 0, 1)).alias("distinct"),
                     F.max(F.when(F.col("word") == END, F.col("count"))).alias("ends")).first()
    total, ends = seen["all"] or 0, seen["ends"] or 0
    names = sentencepiece.SentencePieceProcessor(model_proto=proto)
    vocabulary = [names.id_to_piece(piece) for piece in range(names.get_piece_size())]
    lattice = Lattice(vocabulary, piece_counts(words.where((F.col("count") > 0) & (F.col("word") != END)), proto), ends)
    share = math.log10(total + SMOOTH * (seen["distinct"] + 1)) if total else 0.0

    @F.pandas_udf("double")
    def marginal(column: pd.Series) -> pd.Series:
        return pd.Series([lattice.word(word) if word else lattice.end for word in column], dtype="float64")

    scored = words.select("word", (F.col("count") > 0).alias("known"), (F.log10(F.col("count") + SMOOTH) - share).alias("base"),
                          marginal("word").alias("score"))
    lists = entries.select("block", "number", "word").join(scored, "word").select("block", "number", "known", "base", "score")
    texts = packed.where("words is not null").select(F.col("block").alias("of"), "id", "held_out", "words")

    def add_up(texts: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((3, len(lists)))
        table[:, lists["number"]] = lists[["known", "base", "score"]].to_numpy(dtype=float).T
        sums = np.array([table[:, codes].sum(axis=1) for codes in texts["words"]]).reshape(-1, 3)
        return pd.DataFrame({"id": texts["id"], "held_out": texts["held_out"], "n_tokens": texts["words"].map(len),
                             "n_known": sums[:, 0].astype("int64"), "base_score": sums[:, 1], "score": sums[:, 2]})

    done = texts.groupBy("of").cogroup(lists.groupBy("block")).applyInPandas(
        add_up, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return done.select(F.col("id").alias(id), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       "base_score", "score")


def document_scores(spark: SparkSession, dataset: str, tokenizers: str | None = None) -> DataFrame:
    """Language-model scores of every document; ``tokenizers`` is the vocabulary folder (default: TOKENIZER_DIR)."""
    return score_documents(documents(spark, dataset), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES))
