"""Structured Streaming jobs.

Each job reads its source folder as a file stream and applies every micro-batch
with ``foreachBatch`` to a store of versioned tables: the buckets that a batch
touches are merged and all tables change in one commit.  Merging is idempotent,
so the checkpoint's replay after a stop or an executor loss never double counts,
and the final tables equal the batch jobs over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.operators.intervals import band_join
from castlake.operators.latest import keep_one
from castlake.plans import attribution
from castlake.plans.stability import COUNTRIES, ip_metrics, postal_changes
from castlake.session import stage
from castlake.sources.tables import SCHEMAS, Tables
from castlake.sources.versions import Store, bucket, merge_buckets, replace_keys

AIRING_COLUMNS = ["occurrence_id", "encoding_id", "date_time", "broadcaster_id", "cost", "last_updated"]
SESSION_COLUMNS = ["activity_session_id", "created_time", "url", "referrer", "crm_advertiser_id"]


def _run(spark: SparkSession, stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def file_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All files that have arrived since the last run, as one batch.

    A batch rewrites the buckets it touches, mostly all of them, so many small
    batches would write the whole table as many times."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(source_dir)


def ingest_airings(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str) -> DataFrame:
    """Keep one current row per occurrence_id (greatest last_updated) from a
    stream of airing rows in any order; an older row never replaces a newer."""
    store = Store(spark, out_root)

    def latest(stored: DataFrame, new: DataFrame) -> DataFrame:
        return keep_one(stored.unionByName(new), ["occurrence_id"], [F.col("last_updated")])

    def handle(batch: DataFrame, epoch: int) -> None:
        store.commit(merge_buckets(store, "airings", batch.select(*AIRING_COLUMNS), "occurrence_id", latest))

    _run(spark, file_stream(spark, source_dir, "detections"), handle, checkpoint)
    return store.read("airings")


def credit_sessions_stream(spark: SparkSession, root: str, source_dir: str, out_root: str,
                           checkpoint: str, table: str = "web_sessions") -> DataFrame:
    """Credit static airings as web sessions stream in.

    Sessions are merged into a current-session table (latest delivery per
    session id).  For each batch, the airings whose windows hold an old or a
    new version of a changed session are found with the band join, and their
    credit is recomputed from the current sessions.  Sessions and credit change
    in one commit, so a replayed batch still finds the airings that its sessions
    have left.  Sessions late by any amount are still counted.
    """
    store = Store(spark, out_root)
    if not store.holds("credit"):
        airings = stage(attribution.attribution_airings(Tables(spark, root)).select(
            "occurrence_id", "crm_advertiser_id", "start", "window_end"), "airings")
        none = attribution.credit_per_airing(airings, airings.limit(0).select("occurrence_id", F.lit(0.0).alias("seconds_after")))
        store.commit(store.put("airings", airings), store.put("credit", none, bucket("occurrence_id")))
    airings = store.read("airings")

    def latest(stored: DataFrame, new: DataFrame) -> DataFrame:
        return keep_one(stored.unionByName(new), ["activity_session_id"], [F.col("created_time"), F.col("url"), F.col("referrer")])

    def holding(sessions: DataFrame) -> DataFrame:
        """(airing, session) for the sessions inside an airing's window."""
        return band_join(airings, sessions.where(F.col("crm_advertiser_id").isNotNull()).select(
            "crm_advertiser_id", "activity_session_id", "created_time"), ["crm_advertiser_id"],
            F.col("start"), F.col("window_end"), F.col("created_time"), attribution.WINDOW_BUCKET_SECONDS)

    def handle(batch: DataFrame, epoch: int) -> None:
        new = batch.where(F.col("activity_session_id").isNotNull()).select(*SESSION_COLUMNS)
        merged = merge_buckets(store, "sessions", new, "activity_session_id", latest)
        versions = new
        if store.holds("sessions"):
            versions = new.unionByName(store.read("sessions").join(new.select("activity_session_id").distinct(), "activity_session_id", "left_semi"))
        affected = stage(airings.join(holding(versions).select("occurrence_id").distinct(), "occurrence_id", "left_semi"), "affected")
        current = store.read("sessions", pending=merged).where(F.col("crm_advertiser_id").isNotNull())
        credit = stage(attribution.credit_per_airing(affected, attribution.window_pairs(affected, current)), "credit")
        store.commit(merged, merge_buckets(store, "credit", credit, "occurrence_id", replace_keys("occurrence_id")))

    _run(spark, file_stream(spark, source_dir, table), handle, checkpoint)
    return store.read("credit")


def track_ip_changes(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str) -> DataFrame:
    """Per-IP stability metrics from a pageview stream that arrives out of
    order: views are merged into an IP-bucketed table and, for each batch,
    the metrics of the IPs it touches are recomputed from all their views.
    The table keeps only what tells where an IP was at a time."""
    store = Store(spark, out_root)
    cols = ["ip_address", "view_time", "zip_code", "country"]

    def handle(batch: DataFrame, epoch: int) -> None:
        views = batch.where(F.lower(F.trim("country")).isin(*COUNTRIES)).select(*cols)
        merged = merge_buckets(store, "views", views, "ip_address", lambda stored, new: stored.unionByName(new).distinct())
        ips = stage(views.select("ip_address").distinct(), "ips")
        seen = store.read("views", pending=merged).join(ips, "ip_address", "left_semi")
        metrics = stage(ip_metrics(postal_changes(seen)), "ip-metrics")
        store.commit(merged, merge_buckets(store, "metrics", metrics, "ip_address", lambda stored, new: stored.join(
            ips, "ip_address", "left_anti").unionByName(new), keys=ips))

    _run(spark, file_stream(spark, source_dir, "pageviews"), handle, checkpoint)
    return store.read("metrics")
