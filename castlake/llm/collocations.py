"""Phrase collocations: runs of two to four words that stand together far more often than apart.

A phrase can be frequent only if all shorter ones in it are.  Words, pairs and
triples are therefore counted first.  Then every place where a frequent pair
starts gives one row, the words up to where a rare phrase begins, and equal rows
are added up, in each task before they are shuffled.
What is frequent travels to the tasks as bits under hash values, four megabytes
whatever the corpus: a clash keeps a rare phrase in the count, and never loses one.

Tries count the phrases that begin these rows.  Each task has a range of phrases, so
that one phrase is counted in one task, or in a few at the ends of ranges, however
many tasks read the texts.  The leading bits of the first word's number lead to a
hash container of phrases, a container that grows too large bursts into one per
first word, and when memory runs out whole subtrees leave the trie as a sorted run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castlake.llm.bpe import _slices
from castlake.llm.text import documents
from castlake.session import stage

LONGEST = 4
LEAST = 30          # occurrences of a phrase worth reporting
COVERED = 80        # percent of a phrase's occurrences inside one longer phrase that make it redundant
TOP = 2_000         # phrases reported for each language
SCALE = 2_000_000
BITS = 1 << 25      # of a filter
SPREAD = 1_000_003  # sets the first word of a pair apart from the second
POSITIVE = (1 << 63) - 1
ID = 18             # bits of a word's number in a task
BLOCK = 9           # bits of it that choose a container
HELD = 250_000      # phrases a task's tries hold, and words they take up at once; fewer than there are numbers
BURST = 20_000      # phrases in a container
SLICE = 4_000_000   # bytes split into words at once
SIGNS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


class Filter:
    """A set of word or pair codes as bits under their hash values; it may hold more than was put in, never less."""

    def __init__(self, counts: DataFrame, least: int):
        """Takes the codes of ``counts`` (code, times) with ``least`` times. A row for every 64 bits comes to the driver, at most 524,288."""
        cell = F.col("code") % BITS
        found = counts.groupBy("code").agg(F.sum("times").alias("times")).where(F.col("times") >= least).groupBy(
            F.shiftright(cell, 6).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, cast(code % {BITS} % 64 as int)))").alias("bits")).toArrow()
        bits = np.zeros(BITS // 64, np.int64)
        bits[found["at"].to_numpy()] = found["bits"].to_numpy()
        self.bits = bits.view(np.uint8)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        cells = codes % BITS
        return self.bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 > 0


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """The words of a batch, language by language: numbers in text order and the distinct words. A line end parts pieces."""
    langs = batch.column(0).fill_null("und").dictionary_encode()
    texts = batch.column(1).fill_null("").cast(pa.binary())
    for at, lang in enumerate(langs.dictionary.to_pylist()):
        of_lang = texts.filter(pc.equal(langs.indices, at))
        for start, end in _slices(pc.binary_length(of_lang).to_numpy(), SLICE):
            signs = b"\n".join(of_lang[start:end].to_pylist()).lower().translate(SIGNS).replace(b"\n", b" \n ")
            words = pc.split_pattern(pa.array([signs], pa.large_binary()), " ").flatten().dictionary_encode()
            blank = pc.index(words.dictionary, pa.scalar(b"", pa.large_binary())).as_py()
            codes = words.indices.to_numpy()
            yield lang, codes[codes != blank], words.dictionary


def _codes(words: pa.Array) -> np.ndarray:
    """A number for each word; the line end has 0."""
    return np.fromiter((0 if word == b"\n" else crc32(word) or 1 for word in words.to_pylist()), np.int64, len(words))


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A number from 0 for each run of ``size`` neighbours."""
    found = codes
    for step in range(1, size):
        found = found[:-1] * SPREAD + codes[step:]
    return found & POSITIVE


def _frequent(codes: np.ndarray, filters: tuple[Filter, ...]) -> list[np.ndarray]:
    """Whether the word, pair and so on that starts at each place may be frequent, one array a filter; the line end, 0, never is."""
    levels = [codes > 0]
    for size, held in enumerate(filters, 1):
        if size > 1:
            levels.append(levels[-1][:-1] & levels[-1][1:])
        levels[-1][levels[-1]] = held.holds(_runs(codes, size)[levels[-1]])
    return levels


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of words by language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, distinct in _by_language(batch):
                times = np.bincount(text[_codes(distinct)[text] > 0], minlength=len(distinct))
                met = np.flatnonzero(times)
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(met)), distinct.take(pa.array(met)).cast(pa.string()),
                                                  pa.array(times[met])], names=["lang", "phrase", "times"])

    return docs.mapInArrow(run, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def count_codes(docs: DataFrame, *filters: Filter) -> DataFrame:
    """Occurrences by language and code of runs one word longer than those of the last filter; two may share a code.

    Filters of words, pairs and so on leave out runs that hold a rare shorter one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, distinct in _by_language(batch):
                codes = _codes(distinct)[text]
                kept = _frequent(codes, filters)[-1]
                counts = pc.value_counts(pa.array(_runs(codes, len(filters) + 1)[kept[:-1] & kept[1:]]))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), *counts.flatten()], names=["lang", "code", "times"])

    return docs.mapInArrow(run, "lang string, code long, times long")


def phrase_places(docs: DataFrame, words: Filter, pairs: Filter, triples: Filter) -> DataFrame:
    """A row for each place where a pair in the filters starts: its language and two to four words, as far as all pairs and triples are in them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text, distinct in _by_language(batch):
                known = distinct.cast(pa.binary())
                _, paired, tripled = _frequent(np.append(_codes(distinct)[text], [0] * LONGEST), (words, pairs, triples))
                starts = np.flatnonzero(paired)
                size = 2 + tripled[starts] + (tripled[starts] & tripled[starts + 1])
                for length in range(2, LONGEST + 1):
                    at = starts[size == length]
                    parts = [known.take(pa.array(text[at + step])) for step in range(length)]
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(at)), pc.binary_join_element_wise(
                        *parts, pa.scalar(b" ", pa.binary())).cast(pa.string())], names=["lang", "phrase"])

    return docs.mapInArrow(run, "lang string, phrase string")


class Vocabulary:
    """Numbers from 1 for the words that a task meets; 0 stands where a phrase has ended."""

    def __init__(self):
        self.numbers, self.words = {}, [b""]

    def number(self, words: list[bytes]) -> np.ndarray:
        numbers = self.numbers
        found = np.fromiter((numbers.setdefault(word, len(numbers) + 1) for word in words), np.int64, len(words))
        self.words += [words[at] for at in np.flatnonzero(found >= len(self.words)).tolist()]
        return found


class Trie:
    """Counts of phrases of one language, as numbers made up of their words' numbers."""

    def __init__(self):
        self.containers: defaultdict[int, Counter[int]] = defaultdict(Counter)
        self.burst = np.zeros(1 << ID - BLOCK, bool)

    def __len__(self) -> int:
        return sum(map(len, self.containers.values()))

    def add(self, first: np.ndarray, rest: np.ndarray, times: np.ndarray) -> None:
        """``rest`` holds the numbers of the following words side by side, 0 where the phrase has ended."""
        block = first >> BLOCK
        deep = self.burst[block]
        path = np.where(deep, first + (1 << ID), block)
        left = np.where(deep, rest, (first & (1 << BLOCK) - 1) << 3 * ID | rest)
        order = np.argsort(path, kind="stable")
        path, left, times = path[order], left[order].tolist(), times[order].tolist()
        starts = np.flatnonzero(np.diff(path, prepend=-1)).tolist()
        for at, start, end in zip(path[starts].tolist(), starts, [*starts[1:], len(left)]):
            container = self.containers[at]
            for phrase, more in zip(left[start:end], times[start:end]):
                container[phrase] += more
            if len(container) > BURST and at < 1 << ID:
                self.burst[at] = True
                for phrase, held in self.containers.pop(at).items():
                    self.containers[(1 << ID) + (at << BLOCK) + (phrase >> 3 * ID)][phrase & (1 << 3 * ID) - 1] += held

    def take(self, leave: int) -> tuple[np.ndarray, np.ndarray]:
        """Removes the largest subtrees until ``leave`` phrases are left; the phrases as columns of words, and their counts."""
        held, paths = len(self), []
        for path in sorted(self.containers, key=lambda path: -len(self.containers[path])):
            if held <= leave:
                break
            paths.append(path)
            held -= len(self.containers[path])
        gone = [self.containers.pop(path) for path in paths]
        sizes = np.fromiter(map(len, gone), np.int64, len(gone))
        path = np.repeat(np.array(paths, np.int64), sizes)
        left = np.fromiter(chain.from_iterable(gone), np.int64, sizes.sum())
        times = np.fromiter(chain.from_iterable(held.values() for held in gone), np.int64, sizes.sum())
        first = np.where(path < 1 << ID, path << BLOCK | left >> 3 * ID, path - (1 << ID))
        return np.array([first, *(left >> shift * ID & (1 << ID) - 1 for shift in (2, 1, 0))]), times


def _run(lang: str, words: list[bytes], phrases: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The nodes of subtrees as a sorted run: each phrase of two to four words with its count."""
    order = np.lexsort(phrases[::-1])
    phrases, times, known = phrases[:, order], times[order], pa.array(words, pa.binary())
    new = np.zeros(len(times), bool)
    new[:1] = True
    for size in range(1, LONGEST + 1 if len(times) else 0):
        new[1:] |= phrases[size - 1, 1:] != phrases[size - 1, :-1]
        if size == 1:
            continue
        starts = np.flatnonzero(new)
        counts, real = np.add.reduceat(times, starts), phrases[size - 1, starts] > 0
        nodes = [known.take(pa.array(column[starts][real])) for column in phrases[:size]]
        text = pc.binary_join_element_wise(*nodes, pa.scalar(b" ", pa.binary())).cast(pa.string())
        order = pc.sort_indices(text)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(text), pa.string()), text.take(order),
                                          pa.array(np.full(len(text), size, np.int32)), pa.array(counts[real]).take(order)],
                                         names=["lang", "phrase", "size", "times"])


def phrase_runs(docs: DataFrame, words: Filter, pairs: Filter, triples: Filter) -> DataFrame:
    """Counts by language of the phrases of two to four words whose words, pairs and triples are all in the filters.

    A phrase has one row, or a few that add up where a range of phrases ends within it or a trie ran out of memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tries = Vocabulary(), defaultdict(Trie)

        def spill(leave: int) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                yield from _run(lang, vocabulary.words, *trie.take(leave // len(tries)))

        for batch in batches:
            for at in range(0, len(batch), HELD // LONGEST):
                langs, phrases, times = batch.slice(at, HELD // LONGEST).columns
                parts = pc.split_pattern(phrases.cast(pa.binary()), " ")
                used = parts.flatten().dictionary_encode()
                if len(vocabulary.words) + len(used.dictionary) > 1 << ID:
                    yield from spill(0)
                    vocabulary, tries = Vocabulary(), defaultdict(Trie)
                sizes = pc.list_value_length(parts).to_numpy()
                numbers = np.zeros((len(parts), LONGEST), np.int64)
                numbers[np.arange(LONGEST) < sizes[:, None]] = vocabulary.number(used.dictionary.to_pylist())[used.indices.to_numpy()]
                first, second, third, fourth = numbers.T
                langs = langs.dictionary_encode()
                for code, lang in enumerate(langs.dictionary.to_pylist()):
                    here = langs.indices.to_numpy() == code
                    tries[lang].add(first[here], (second << 2 * ID | third << ID | fourth)[here], times.to_numpy()[here])
                if sum(map(len, tries.values())) > HELD:
                    yield from spill(HELD // 2)
        yield from spill(0) if tries else ()

    places = phrase_places(docs, words, pairs, triples).groupBy("lang", "phrase").agg(F.count("*").alias("times"))
    return places.repartitionByRange("lang", "phrase").mapInArrow(run, "lang string, phrase string, size int, times long")


def collocations(docs: DataFrame, least: int = LEAST, covered: int = COVERED, top: int = TOP, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how firmly their parts stick together.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts where it is cut at its weakest
    place), n (all words of the language) and score, 2,000,000 a / (l + r).  Phrases seen fewer than
    ``least`` times are left out, and those of which a longer phrase covers ``covered`` percent.  A null text is empty,
    a null language ``und``; repeated rows count each time; other columns are not read; an empty table gives no rows.
    """
    docs = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    words = stage(count_words(docs), "word-counts")
    common = Filter(words.select(F.greatest(F.crc32(F.col("phrase").cast("binary")), F.lit(1)).alias("code"), "times"), least)
    pairs = Filter(count_codes(docs, common), least)
    triples = Filter(count_codes(docs, common, pairs), least)
    longer = phrase_runs(docs, common, pairs, triples).groupBy("lang", "phrase").agg(F.first("size").alias("size"), F.sum("times").alias("times"))
    phrases = stage(words.withColumn("size", F.lit(1)).unionByName(longer).where(F.col("times") >= least), "phrases")
    candidates = phrases.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"))
    parts = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"), parts.alias("parts")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("parts", F.col("k") + 1, F.size("parts")), " ").alias("rest"))
    count_of = lambda part, into: phrases.select("lang", F.col("phrase").alias(part), F.col("times").alias(into))
    score = F.expr(f"cast(a as decimal(19, 0)) * {SCALE} div (cast(l as decimal(19, 0)) + r)")
    weakest = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).groupBy(
        "lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = candidates.where("size > 2").select(
        "lang", F.col("a").alias("longer"), "size", parts.alias("parts"), F.explode(F.expr("sequence(2, size - 1)")).alias("length")).select(
        "lang", "longer", "parts", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("at")).groupBy(
        "lang", F.array_join(F.slice("parts", F.col("at"), F.col("length")), " ").alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * covered))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, dataset: str) -> DataFrame:
    """Collocations of the documents of a dataset folder."""
    return collocations(documents(spark, dataset))
