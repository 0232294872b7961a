"""Secret scan: candidate strings, and a random forest that drops the false findings.

Hashes of commits, file names with build numbers, host names and long
identifiers look like keys.  The forest tells them apart by length, character
transitions, dictionary coverage, path and neighbouring words.  Spark ML trains
it from labelled findings; its trees are then read as a table of nodes, so that
texts are scanned and judged in one pass without a shuffle.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.text import documents, free_name
from castlake.session import scratch_path

#: Runs of key characters, and values given to a name that speaks of secrets.
RUN = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
GIVEN = re.compile(r"""(?i)(?:passw(?:or)?d|passphrase|secret|token|api[_-]?key|credential)["']?\s{0,3}[:=]\s{0,3}["']?([^\s"'<>]{8,})""")
HINT = re.compile(r"(?i)passw|passphrase|secret|token|api[_-]?key|credential|[0-9]")
NEAR = 40  # characters before and after that count as neighbours
SECRET_WORDS = re.compile(r"(?i)passw|secret|token|key|auth|bearer|credential|login|private")
ENCODED = re.compile(r"(?i)base64|data:|image|font/|integrity|encoding")
#: Parts of an identifier: words in one case, or with a capital first, but not the letters of hexadecimal numbers.
PART = re.compile(r"(?![a-fA-F]+(?:[^a-zA-Z]|$))(?:[A-Z]?[a-z]{3,}|[A-Z]{4,})")
OTHER_WORDS = re.compile(r"(?i)commit|sha\d*|md5|checksum|digest|hash|uuid|revision|version|build|etag|session|order|isbn")
WORDS = ("example sample test demo dummy your change password secret default user admin config index image file data report static "
         "assets bundle module version release build script style theme widget article page content upload download archive backup "
         "table column value name number string object array public private local remote server client service request response error "
         "warning info debug http https www com org net html json the and for with this that from here place holder").split()
DICTIONARY = re.compile("(?i)" + "|".join(sorted(WORDS, key=len, reverse=True)))
FEATURES = ("length", "digits", "upper", "symbols", "turns", "entropy", "hex", "dictionary", "slashes", "path", "extension",
            "secret_words", "other_words", "given", "quoted", "parts", "encoded")


def candidates(text: str) -> list[tuple[int, int, bool]]:
    """Start, end and whether a telling name gives the value; overlapping candidates count once, given ones first."""
    if not HINT.search(text):
        return []
    found = [(*match.span(1), True) for match in GIVEN.finditer(text)]
    taken = {start for start, _, _ in found}
    inside, at = sorted(found), 0
    for match in RUN.finditer(text):
        start, end = match.span()
        while at < len(inside) and inside[at][1] <= start:
            at += 1
        if start not in taken and not (at < len(inside) and inside[at][0] < end) and any(map(str.isdigit, match[0])):
            found.append((start, end, False))
    return sorted(found)


def describe(text: str, start: int, end: int, given: bool) -> list[float]:
    """The forest's features of one candidate, in the order of FEATURES."""
    value, before, after = text[start:end], text[max(0, start - NEAR):start], text[end:end + NEAR]
    kinds = ["d" if sign.isdigit() else "u" if sign.isupper() else "l" if sign.isalpha() else "s" for sign in value]
    size = len(value)
    shares = [value.count(sign) / size for sign in set(value)]
    return [float(size), kinds.count("d") / size, kinds.count("u") / size, kinds.count("s") / size,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / size, -sum(share * math.log2(share) for share in shares),
            float(all(sign in string.hexdigits for sign in value)), sum(len(match[0]) for match in DICTIONARY.finditer(value)) / size,
            float(value.count("/")), float(before[-1:] in ("/", "\\", ".", "@", "-") or "://" in before[-12:] or after[:1] in ("/", "@")),
            float(bool(re.search(r"\.[a-z]{2,4}\d?$", value))), float(bool(SECRET_WORDS.search(before))), float(bool(OTHER_WORDS.search(before))),
            float(given), float(before[-1:] in "\"'" and bool(before)),
            sum(len(match[0]) for match in PART.finditer(value)) / size, float(bool(ENCODED.search(before)))]


def labelled_findings(count: int = 4000, seed: int = 5) -> Iterator[tuple[str, int, int, bool, int]]:
    """Made-up labelled findings (text, start, end, given, is a secret) to train on."""
    rng = random.Random(seed)
    pick = lambda signs, low, high: "".join(rng.choice(signs) for _ in range(rng.randint(low, high)))
    lower, mixed = string.ascii_lowercase, string.ascii_letters + string.digits
    word = lambda: pick(lower, 2, 9)
    words = lambda n: " ".join(word() for _ in range(n))
    real = (
        lambda: (rng.choice(("token = ", "api_key: ", "secret=", "password: ", "auth token ", "private key ")), rng.choice(('"', "'", "")),
                 rng.choice((pick("0123456789abcdef", 16, 64), pick(mixed, 20, 48), pick(mixed + "+/", 40, 64)))),
        lambda: (rng.choice(("password = ", "passwd: ", "secret: ")), rng.choice(('"', "")), pick(mixed + "!#%&*?", 10, 20)),
        lambda: (rng.choice(("use ", "key ", "", "export ")), "", rng.choice(("AKIA", "ghp_", "sk-", "xoxb-", "AIza", "glpat-")) + pick(mixed, 16, 40)))
    named = lambda: [rng.choice(WORDS) if rng.random() < 0.5 else pick(lower, 3, 9) for _ in range(rng.randint(2, 5))]
    camel = lambda: "".join(part.capitalize() if at else part for at, part in enumerate(named()))
    false = (
        # Names in program code, also where they are called or given to a name that speaks of secrets.
        lambda: (rng.choice(("const ", "var ", "return ", "def ", "self.", "new ", "")), "", f"{camel()}{rng.randint(1, 99)}{rng.choice(('', '()', ' = ' + camel() + '2();'))}"),
        lambda: (rng.choice(("token = ", "password: ", "api_key = ", "secret = ")), "", rng.choice((camel, lambda: "_".join(named()), lambda: ".".join(named())))() + rng.choice(("", "()", "();", "2", "(self)"))),
        # Files written into a page as text.
        lambda: (rng.choice(("data:image/png;base64,", "url(data:font/woff2;base64,", "src=\"data:image/jpeg;base64,", "integrity=\"sha384-")), "", pick(mixed + "+/", 40, 900)),
        lambda: (rng.choice(("commit ", "sha256: ", "md5 ", "checksum ", "revision ", "digest: ")), "", pick("0123456789abcdef", 32, 64)),
        lambda: (rng.choice(("see /", "https://", "in ", "src=\"/")), "", "/".join((word(), word(), f"{word()}-{pick('0123456789abcdef', 6, 12)}.{rng.choice(('js', 'png', 'html'))}"))),
        lambda: ("mail " + word() + ".92@", "", f"{word()}{rng.randint(1, 99)}.example.{rng.choice(('com', 'org', 'net'))}"),
        lambda: (words(1) + " ", "", f"{word()}{word()}{word()}_{word()}{rng.randint(1, 2030)}"),
        lambda: (rng.choice(("phone ", "order ", "isbn ", "card ", "")), "", "-".join(pick(string.digits, 3, 5) for _ in range(5))),
        lambda: (rng.choice(("password = ", "token: ", "api_key=")), rng.choice(('"', "")), rng.choice(("your_password_here", "example-token", "changeme-please", "<placeholder>", "default_value", "test_user_secret"))),
        lambda: ("id ", "", "-".join(pick("0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12))))
    while count > 0:
        secret = rng.random() < 0.5
        before, quote, value = rng.choice(real if secret else false)()
        text = f"{words(rng.randint(0, 6))} {before}{quote}{value}{quote} {words(rng.randint(0, 5))}"
        for start, end, given in candidates(text):
            yield text, start, end, given, int(secret)
            count -= 1


class Forest:
    """Trees of a trained model as arrays, to judge many findings at once."""

    def __init__(self, rows: list):
        trees: dict[int, dict[int, tuple]] = {}
        for row in rows:
            trees.setdefault(row["tree"], {})[row["id"]] = (row["feature"], row["threshold"], row["left"], row["right"], row["share"])
        self.trees = [np.array([tree[node] for node in range(len(tree))], dtype=float) for tree in trees.values()]

    def judge(self, features: np.ndarray) -> np.ndarray:
        """Mean share of secrets in the leaves that each row of features falls into."""
        total = np.zeros(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), dtype=int)
            while (inner := tree[node, 2] >= 0).any():
                feature, threshold, left, right = (tree[node, column] for column in range(4))
                value = features[np.arange(len(features)), np.maximum(feature, 0).astype(int)]
                node = np.where(inner, np.where(value <= threshold, left, right), node).astype(int)
            total += tree[node, 4]
        return total / max(len(self.trees), 1)


def train(spark: SparkSession, findings: list[tuple[str, int, int, bool, int]], trees: int = 20, depth: int = 8, seed: int = 3) -> Forest:
    """A forest from labelled findings (text, start, end, given, label), a list that fits the Spark driver."""
    rows = [(float(label), describe(text, start, end, given)) for text, start, end, given, label in findings]
    table = spark.createDataFrame(rows, "label double, features array<double>").withColumn("features", array_to_vector("features"))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(table)
    path = scratch_path(spark, "forest")
    model.save(path)
    node = lambda name: F.col(f"nodeData.{name}")
    counts = node("impurityStats")
    return Forest(spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node("id").alias("id"), node("split.featureIndex").alias("feature"),
        F.coalesce(F.get(node("split.leftCategoriesOrThreshold"), F.lit(0)), F.lit(0.0)).alias("threshold"),
        node("leftChild").alias("left"), node("rightChild").alias("right"), (counts[1] / (counts[0] + counts[1])).alias("share")).collect())


def find_secrets(docs: DataFrame, forest: Forest, text: str = "text", into: str = "secrets", least: float = 0.5) -> DataFrame:
    """``docs`` with the secrets of every whole text: array of (start, end, probability), characters from 0.

    Null and empty texts, and texts with false findings only, have none.
    """
    @F.pandas_udf("starts array<int>, ends array<int>, shares array<double>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [(row, text, *place) for row, text in enumerate(texts) if text for place in candidates(text)]
        shares = forest.judge(np.array([describe(*item[1:]) for item in found])) if found else []
        out = [([], [], []) for _ in range(len(texts))]
        for (row, _, start, end, _), share in zip(found, shares):
            if share >= least:
                for values, value in zip(out[row], (start, end, share)):
                    values.append(value)
        return pd.DataFrame(out, columns=["starts", "ends", "shares"])

    raw = free_name(docs, "_raw")
    return docs.withColumn(raw, scan(F.col(text))).withColumn(into, F.transform(
        F.col(f"{raw}.starts"), lambda start, at: F.struct(start.alias("start"), F.get(F.col(f"{raw}.ends"), at).alias("end"),
                                                          F.get(F.col(f"{raw}.shares"), at).alias("probability")))).drop(raw)


def mask_secrets(docs: DataFrame, forest: Forest, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; other text stays as it is."""
    found, left = free_name(docs, "_found"), F.length(F.col(text))
    places = F.col(found)
    kept = F.transform(places, lambda place, at: F.concat(
        F.substring(F.col(text), F.coalesce(F.get(places, at - 1)["end"], F.lit(0)) + 1,
                    place["start"] - F.coalesce(F.get(places, at - 1)["end"], F.lit(0))), F.lit(mask)))
    last = F.get(places, F.size(places) - 1)["end"]
    masked = F.concat(F.array_join(kept, ""), F.substring(F.col(text), last + 1, left - last))
    return find_secrets(docs, forest, text, found).withColumn(text, F.when(F.size(found) > 0, masked).otherwise(F.col(text))).drop(found)


def document_secrets(spark: SparkSession, dataset: str) -> DataFrame:
    """One row per secret found in the documents: where it stands, its digest and the forest's probability."""
    found = find_secrets(documents(spark, dataset).select("doc_id", "text"), train(spark, list(labelled_findings())))
    rows = found.where(F.size("secrets") > 0).select("doc_id", "text", F.explode("secrets").alias("secret"))
    value = F.substring(F.col("text"), F.col("secret.start") + 1, F.col("secret.end") - F.col("secret.start"))
    return rows.select("doc_id", F.col("secret.start").cast("long").alias("start_char"), F.col("secret.end").cast("long").alias("end_char"),
                       F.sha2(value, 256).alias("secret_sha256"), "secret.probability")
