"""Quality rules whose verdict also weighs the record of a document's host.

A document is measured once.  Two strong rules reject it alone.  The softer
rules misfire on odd but sound pages, so their verdict depends on the host:
failures are counted by host, the failure rates are shrunk towards what all
hosts show (an empirical beta prior, so that a host with three documents is not
judged by them alone), and a host with a clean record is forgiven one failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.text import documents, free_name, words
from castlake.session import stage

WINDOW = 8  # words in a repeated passage
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def measure(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with a struct of counts over each whole text (null: empty).

    Passage hashes are built by doubling: two words, then four, then eight.
    Only texts with a repeated hash are sorted.
    """
    name = {part: free_name(docs, f"_{part}") for part in ("words", "one", "two", "four", "eight", "lines", "placed", "starts")}
    whole = F.coalesce(F.col(text), F.lit(""))
    joined = lambda column, step: F.transform(
        F.col(column), lambda value, i: F.xxhash64(value, F.get(F.col(column), i + step)))
    n_words = F.size(name["words"])
    windows, lines, placed, starts = (F.col(name[part]) for part in ("eight", "lines", "placed", "starts"))
    # Equal windows stand together once sorted; the words they cover are the gaps between their positions, cut at the window.
    repeated = F.filter(placed, lambda row, i: (row["value"] == F.get(placed, i - 1)["value"])
                        | (row["value"] == F.get(placed, i + 1)["value"]))
    gaps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
    out = (
        docs.withColumn(name["words"], words(whole))
        .withColumn(name["lines"], F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn(name["one"], F.transform(name["words"], lambda word: F.xxhash64(word)))
        .withColumn(name["two"], joined(name["one"], 1))
        .withColumn(name["four"], joined(name["two"], 2))
        .withColumn(name["eight"], F.slice(joined(name["four"], 4), F.lit(1), F.greatest(n_words - (WINDOW - 1), F.lit(0))))
        .withColumn(name["placed"], F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
            F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))))
        .withColumn(name["starts"], F.sort_array(F.transform(repeated, lambda row: row["at"]))))
    return out.withColumn(into, F.struct(
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join(name["words"], "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"))).drop(*name.values())


def judge(docs: DataFrame, host: str = "source", into: str = "quality", trusted_rate: float = 0.05,
          text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct: the measures, base_failed, host_rate and kept.

    ``carry`` names the columns to return (default: all).  Rejected: fewer than
    20 words or over 30% of the words in repeated passages; or one softer rule
    (over one symbol in ten words, over 30% of the lines repeated, mean word
    length outside 2 to 15) unless the shrunk failure rate of the host is below
    ``trusted_rate``; or two of them.  Null hosts form one host.
    The struct's name gets ``_`` behind it while ``docs`` has a column of that name.
    """
    into = free_name(docs, into)
    measured = measure(docs, text, into).select(*(docs.columns if carry is None else carry), into)
    m = lambda name: F.col(f"{into}.{name}")
    base = (m("n_words") < 20) | (100 * m("n_repeat_words") > 30 * m("n_words"))
    soft = [10 * m("n_symbols") > m("n_words"), 10 * m("n_dup_lines") > 3 * m("n_lines"),
            (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 15 * m("n_words"))]
    measured = stage(measured.withColumn(into, F.struct(
        *(m(name).alias(name) for name in MEASURES), base.alias("base_failed"),
        sum((rule.cast("int") for rule in soft), F.lit(0)).alias("n_soft"))), "measured")

    hosts = stage(measured.groupBy(F.col(host).alias("_host")).agg(
        F.count("*").alias("docs"), F.sum((m("base_failed") | (m("n_soft") > 0)).cast("long")).alias("failed")), "hosts")
    alpha, beta = beta_prior(hosts)
    rates = stage(hosts.select(F.struct("_host").alias("_key"),
                               ((F.col("failed") + alpha) / (F.col("docs") + alpha + beta)).alias("_rate")), "rates")
    rows = measured.select(F.struct(*measured.columns).alias("_row"))
    joined = rows.join(rates, F.struct(F.col(f"_row.{host}").alias("_host")).eqNullSafe(F.col("_key")))
    found = F.col(f"_row.{into}")
    kept = ~found["base_failed"] & (
        (found["n_soft"] == 0) | ((found["n_soft"] == 1) & (F.col("_rate") < trusted_rate)))
    return joined.select(
        *(F.col(f"_row.{name}").alias(name) for name in measured.columns if name != into),
        F.struct(*(found[name].alias(name) for name in (*MEASURES, "base_failed")), F.col("_rate").alias("host_rate"),
                 kept.alias("kept")).alias(into))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the hosts' failure rates by the method of moments, from one row of sums."""
    rate = F.col("failed") / F.col("docs")
    row = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("docs")).alias("noise")).first()
    mean = min(max(row["mean"] or 0.0, 1e-4), 1 - 1e-4)
    between = max((row["spread"] or 0.0) - mean * (1 - mean) * (row["noise"] or 0.0), 1e-6)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1e4)
    return mean * strength, (1 - mean) * strength


def document_quality(spark: SparkSession, dataset: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(documents(spark, dataset).select("doc_id", "source", "text"), carry=["doc_id", "source"])
    return judged.select("doc_id", *(f"quality.{name}" for name in MEASURES[:-1]), "quality.base_failed", "quality.kept",
                         "quality.host_rate")
