"""Spark session settings and the shared scratch folder.

Jobs never pick a machine-local folder on a cluster: anything they must write
between stages goes under ``spark.checkpoint.dir``, the shared folder the
cluster names.  Only local sessions (tests, laptops) get a folder of their own
when that setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every castlake job relies on: UTC session zone, adaptive execution
# with skew-join splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "castlake",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the castlake defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder of the cluster.

    Reads ``spark.checkpoint.dir``.  When it is unset, a local session gets a
    fresh folder of its own (and the setting is filled in); a cluster session
    raises, since a folder on one machine is invisible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="castlake-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set(CHECKPOINT_CONF, root)
    except Exception:
        # Core settings may be read-only at runtime; the context's
        # checkpoint folder, read first above, then carries the choice.
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared scratch folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df, name: str):
    """Write ``df`` once under the shared scratch folder and read it back.

    Used where several outputs reuse one intermediate: the intermediate is
    computed once, its lineage is cut, and the files survive executor loss.
    """
    path = scratch_path(df.sparkSession, f"stage-{name}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
