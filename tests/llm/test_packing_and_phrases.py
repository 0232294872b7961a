"""Packing, phrase mining and importance resampling against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from castlake.llm import collocations, packing, resampling

KIND = "doc_id long, text string, lang string, ids string, rank int, times string"


@pytest.fixture(scope="module")
def rows():
    """Nulls, repeated rows, very long texts and words, ties, and columns named like the operators' own."""
    rng = random.Random(3)
    draw = lambda signs, count: "".join(rng.choice(signs) for _ in range(count))
    texts = [None, "", " \n\t", "One", "É à Ünder 日本語 🎉 it's A<|endoftext|>b", "tick tock " * 6_000, "x" * 5_000 + " é" * 3, "a, b; a b.", *(
        " ".join(rng.choices(["red", "Blue", "sky,", "deep", "sea.", "wind\nrose", "o'er"], k=rng.randrange(60))) for _ in range(60)),
        *(draw("ab é12.,:Z\t", rng.randrange(300)) for _ in range(20))]
    held = [(n, text, (None, "und", "en")[n % 3], "kept", 1, "kept") for n, text in enumerate(texts)]
    return [*held, held[9], held[9], (None, None, None, None, None, None), (None, "a b", "", None, None, None)]


def smallest_packing(items, capacity):
    best = len(items)

    def place(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(items):
            best = len(bins)
            return
        for spot in {size: spot for spot, size in enumerate(bins) if size + items[at] <= capacity}.values():
            place(at + 1, [size + items[at] * (n == spot) for n, size in enumerate(bins)])
        place(at + 1, [*bins, items[at]])

    items = sorted(items, reverse=True)
    place(0, [])
    return best


def test_dominant_sets_cost_no_sequence():
    rng, fixed = random.Random(1), 0
    for _ in range(600):
        capacity = rng.randrange(5, 40)
        least = rng.choice([1, 2, max(capacity // 4, 1)])
        items = [rng.randrange(least, capacity + 1) for _ in range(rng.randrange(1, 10))]
        counts = np.bincount(items, minlength=capacity + 1).astype(np.int64)
        taken = sum(times for times, _ in packing.dominant_sets(counts, capacity))
        rest = [length for length in range(capacity + 1) for _ in range(counts[length])]
        assert smallest_packing(items, capacity) == taken + smallest_packing(rest, capacity)
        fixed += taken
    assert fixed > 600


def test_packing(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORDS)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    capacity, want = 64, Counter()
    for key, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END]
        want.update((key, at // capacity, at, tuple(ids[at:at + capacity])) for at in range(0, len(ids), capacity))
    found = packing.pack(spark.createDataFrame(rows, KIND).repartition(3), path, capacity).collect()
    assert Counter((row["doc_id"], row["piece"], row["start"], tuple(row["ids"])) for row in found) == want
    sequences = defaultdict(list)
    for row in found:
        assert row["length"] == len(row["ids"])
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= capacity
    assert len(sequences) <= sum(row["length"] for row in found) / capacity * 1.05 + 1
    assert packing.pack(spark.createDataFrame([], KIND), path).count() == 0


def phrases_by_hand(rows, least, covered, top):
    counts, n, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda sign: sign[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[at:at + size]) for size in range(1, 5) for at in range(len(words) - size + 1))
    for lang, times in counts.items():
        found = {phrase: a for phrase, a in times.items() if len(phrase) > 1 and a >= least}
        inside = {phrase[at:at + size] for phrase, a in found.items() for size in range(2, len(phrase)) for at in range(len(phrase) - size + 1)
                  if 100 * a >= covered * found[phrase[at:at + size]]}
        ranked = []
        for phrase in found.keys() - inside:
            score, cut = min((2_000_000 * found[phrase] // (times[phrase[:k]] + times[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -found[phrase], " ".join(phrase).encode(), times[phrase[:cut]], times[phrase[cut:]]))
        out += [(lang, rank, text.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_collocations(spark, rows, monkeypatch, small):
    if small:  # texts in many parts, containers that burst, tries that spill and start anew, filters full of clashes
        for name, value in {"HELD": 40, "BURST": 3, "SLICE": 500, "ID": 6, "BLOCK": 2, "BITS": 256}.items():
            monkeypatch.setattr(collocations, name, value)
    docs = spark.createDataFrame(rows, KIND).repartition(3)
    found = collocations.collocations(docs, least=5, top=40)
    assert sorted(map(tuple, found.collect())) == phrases_by_hand(rows, 5, 80, 40)
    assert collocations.collocations(spark.createDataFrame([], KIND)).count() == 0


def test_phrase_counts_leave_few_tasks(spark, monkeypatch):
    """Twelve tasks that all read the same 40 words give each phrase about once, not twelve times."""
    monkeypatch.setattr(collocations, "BITS", 256)
    text = " ".join(f"w{n}" for n in range(40))
    docs = spark.createDataFrame([("en", text)] * 120, "lang string, text string").repartition(12)
    whole = collocations.Filter(spark.range(collocations.BITS).selectExpr("id code", "1L times"), 1)
    runs = collocations.phrase_runs(docs, whole, whole, whole)
    times = Counter()
    for row in (rows := runs.collect()):
        times[row["phrase"]] += row["times"]
    assert len(times) == 39 + 38 + 37 and set(times.values()) == {120}
    assert len(rows) < 2 * len(times)


WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda sign: sign[0].lower(), text or ""))
    return len(words), [zlib.crc32(run.encode()) for run in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def test_feature_checksums(rows):
    texts = [text or "" for _, text, *_ in rows] + ["x" * 64 + " " + "y" * 65, "q" * 3_000 + " " + "é" * 777 + ".z", "..a"]
    crcs, owner, n_words = resampling.features(pa.array([text.encode() for text in texts]))
    for at, text in enumerate(texts):
        count, want = features(text)
        assert n_words[at] == count and sorted(crcs[owner == at].tolist()) == sorted(want)


def test_resampling(spark, rows):
    target = [("deep sea",), ("Deep blue sea, red sky",), (None,)]
    seen, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        seen.update(crc % 10_000 for crc in features(text)[1])
    for text, in target:
        wanted.update(crc % 10_000 for crc in features(text)[1])
    of_source, of_target = seen.total() + 10_000, wanted.total() + 10_000
    gain = [math.floor(1000 * math.log((wanted[at] + 1) * of_source / ((seen[at] + 1) * of_target))) for at in range(10_000)]
    want = []
    for key, text, *_ in rows:
        count, crcs = features(text)
        weight = sum(gain[crc % 10_000] for crc in crcs) // max(len(crcs), 1)
        noise = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        want.append([key, len(crcs), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296))), None, count])
    fit = sorted((row for row in want if row[5] >= 20), key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(fit[:25 * len(fit) // 100], 1):
        row[4] = rank
    docs, texts = spark.createDataFrame(rows, KIND).repartition(3), spark.createDataFrame(target, "text string")
    found = resampling.resample(docs, texts).collect()
    assert sorted(map(tuple, found), key=str) == sorted((tuple(row[:5]) for row in want), key=str)
    assert resampling.resample(spark.createDataFrame([], KIND), texts).count() == 0
