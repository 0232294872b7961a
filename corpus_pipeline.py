"""From raw documents to training tokens: filter, deduplicate, mask secrets, mix sources, encode.

Every stage takes all that the stage before it kept and returns whole documents;
the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm import bpe, mixing, quality, secret_scan, simhash
from castlake.llm.text import documents, free_name
from castlake.session import stage


def keep_quality(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = free_name(docs, "_verdict")
    return quality.judge(docs, into=verdict).where(f"{verdict}.kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Documents with their secrets masked and their length brought up to date."""
    forest = secret_scan.train(spark, list(secret_scan.labelled_findings()))
    masked = secret_scan.mask_secrets(docs, forest)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Documents as often as the mix of their source takes them."""
    mixed = free_name(docs, "_mix")
    return mixing.repeat_documents(mixing.mix(docs, into=mixed), mixed).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, dataset: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS)
    tokens = bpe.decode(bpe.encode(docs.select("doc_id", "source", "lang", "text"), ranks), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "source", "lang", "ids", F.size("ids").cast("long").alias("n_tokens"), exact.alias("exact"))


STAGES = [("quality rules", keep_quality), ("near duplicates", keep_distinct), ("secret scan", hide_secrets),
          ("source mixing", mix_sources), ("tokens", encode_tokens)]


def run(spark: SparkSession, dataset: str) -> DataFrame:
    """Applies all stages to the documents of a dataset folder; each is written to shared scratch and read again."""
    docs = documents(spark, dataset)
    for name, step in STAGES:
        docs = stage(step(spark, docs, dataset), name.replace(" ", "-"))
    return docs
