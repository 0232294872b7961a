"""Bot-traffic scoring for web sessions with a Spark ML pipeline.

Features are per-session columns (device, page count, hour, blank referrer,
country); training and scoring are distributed Spark ML stages.  The split
is a deterministic hash of the session id, so reruns train on the same rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.operators.latest import current_sessions
from castlake.session import scratch_path
from castlake.sources.tables import Tables

TRAIN_SHARE = 80


def session_features(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "activity_session_id", F.col("is_bot").cast("double").alias("label"),
        F.coalesce(F.lower("device_type"), F.lit("unknown")).alias("device"),
        F.coalesce(F.col("page_count"), F.lit(0)).cast("string").alias("pages"),
        F.hour("created_time").cast("string").alias("hour"),
        (F.col("referrer").isNull() | (F.trim("referrer") == "")).cast("double").alias("no_referrer"),
        F.coalesce(F.upper(F.trim("country")), F.lit("unknown")).alias("country_code"),
        (F.pmod(F.xxhash64("activity_session_id"), F.lit(100)) < TRAIN_SHARE).alias("is_train"))


CATEGORIES = ["device", "country_code", "pages", "hour"]


def bot_pipeline() -> Pipeline:
    """Every feature is low-cardinality, so each becomes a one-hot category
    (hours and page counts too, as bot traffic is not linear in either),
    followed by a regularised logistic regression."""
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_i" for c in CATEGORIES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES], outputCols=[f"{c}_v" for c in CATEGORIES],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES] + ["no_referrer"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    return Pipeline(stages=stages)


def train_and_score(sessions: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training share, save the model, score the held-out rows."""
    feats = session_features(sessions)
    model = bot_pipeline().fit(feats.where(F.col("is_train")))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(feats.where(~F.col("is_train")))
    return scored.select("activity_session_id", vector_to_array("probability")[1].alias("bot_score"))


def bot_session_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Bot score for each held-out current session."""
    sessions = current_sessions(Tables(spark, root).web_sessions)
    return train_and_score(sessions, scratch_path(spark, "bot_model"))


def approx_daily_sessions(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions per UTC day and advertiser (HyperLogLog++)."""
    s = Tables(spark, root).web_sessions.where(
        F.col("activity_session_id").isNotNull() & F.col("crm_advertiser_id").isNotNull())
    return s.groupBy(F.to_date("created_time").alias("day"), "crm_advertiser_id").agg(
        F.approx_count_distinct("activity_session_id", rsd).alias("sessions"))
