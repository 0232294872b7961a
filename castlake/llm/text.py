"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, dataset: str) -> DataFrame:
    """The documents table of a dataset folder."""
    return spark.read.parquet(f"{dataset}/documents.parquet")


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; no words for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda word: word != "")


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` does not use yet, compared without case."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
