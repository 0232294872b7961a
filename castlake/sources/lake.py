"""Lake sinks: partitioned Parquet writes, period replacement, named tables,
external-table registration, multi-destination publish and CSV reports.

Tables whose rows change by key are kept in versions (``castlake.sources.versions``).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.session import checkpoint_root, scratch_path

log = logging.getLogger(__name__)

DEFAULT_MAX_RECORDS_PER_FILE = 5_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      mode: str = "overwrite",
                      max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
                      sort_cols: Sequence[str] = ()) -> None:
    """Snappy Parquet under ``col=value`` folders, capped rows per file.

    Rows are brought together by partition key and rebalanced: adaptive
    execution splits a partition value too large for one task and merges small
    ones.  Null keys are kept (they read back as null).  ``overwrite``
    replaces the table, ``append`` only adds files.
    """
    out = df.hint("rebalance", *[F.col(c) for c in partition_cols]) if partition_cols else df
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (out.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
     .option("compression", "snappy").partitionBy(*partition_cols).parquet(path))


def partition_path(path: str, spec: dict) -> str:
    return path.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in spec.items())


def replace_partition(df: DataFrame, path: str, spec: dict,
                      max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE) -> None:
    """Overwrite exactly one partition (static overwrite of its folder).

    ``df`` holds the partition's new rows; it becomes empty when ``df`` is.
    Other partitions are untouched.
    """
    rows = df.drop(*spec.keys())
    (rows.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .parquet(partition_path(path, spec)))


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, old = _fs(spark, source)
    _, new = _fs(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not rename {source} to {target}")


def register_external(spark: SparkSession, name: str, path: str,
                      partition_cols: Sequence[str] = ()) -> DataFrame:
    """Expose a Parquet folder as a catalog table and discover its partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def refresh_external(spark: SparkSession, name: str, partitioned: bool = True) -> DataFrame:
    """Pick up partitions and files added to a registered folder."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish(df: DataFrame, destinations: Sequence[dict]) -> dict[str, str]:
    """Write one result to several destinations, computing it once.

    Each destination is ``{"name", "path", "partition_cols"?, "drop"?,
    "optional"?}``.  The first is written from ``df``; the others are read
    from the first's files, so the upstream plan runs once and no cache is
    needed.  A failing optional destination is logged, not raised.  Returns
    ``{name: "ok" | "failed: <error>"}``.
    """
    status: dict[str, str] = {}
    first = destinations[0]
    spark, source = df.sparkSession, first["path"]
    if first.get("drop"):
        source = scratch_path(spark, "publish")
        df.write.parquet(source)
        df = spark.read.parquet(source)
    write_partitioned(df.drop(*first.get("drop", ())), first["path"],
                      first.get("partition_cols", ()))
    status[first["name"]] = "ok"
    for dest in destinations[1:]:
        try:
            src = spark.read.parquet(source).drop(*dest.get("drop", ()))
            write_partitioned(src, dest["path"], dest.get("partition_cols", ()))
            status[dest["name"]] = "ok"
        except Exception as exc:
            if not dest.get("optional"):
                raise
            log.warning("optional destination %s failed: %s", dest["name"], exc)
            status[dest["name"]] = f"failed: {exc}"
    return status


def write_csv_report(df: DataFrame, path: str) -> None:
    """CSV with a header row, for hand-off to spreadsheet users."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = True) -> None:
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, overwrite)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _periods(spark: SparkSession, path: str, period_cols: Sequence[str]) -> set[str]:
    """Folders of the periods a partitioned table holds, relative to it."""
    fs, pattern = _fs(spark, "/".join([path, *(f"{c}=*" for c in period_cols)]))
    found = fs.globStatus(pattern) or []
    return {"/".join(status.getPath().toString().split("/")[-len(period_cols):]) for status in found}


def write_by_period(spark: SparkSession, df: DataFrame, destinations: Sequence[dict],
                    period_cols: Sequence[str], run_id: str) -> dict:
    """Replace partitioned tables by ``df`` period by period (e.g. months or days), restartably.

    The result is computed once and written beside the first destination; the
    others are copied from there once it is complete.  In each, one period at a
    time is renamed into place, so a period is whole or untouched.  What still
    lies beside a destination is unfinished: rerunning with the same ``run_id``
    after a stop moves only that.  Periods that ``df`` no longer holds leave the
    destination.  Replaced periods stay in ``<path>.old-<run_id>``.
    Destinations are dicts ``{"name", "path", "drop"?, "optional"?}``, each with
    its own marker; a failing optional destination is logged, reported and tried
    again by a rerun.  The first takes all columns and is not optional.
    """
    if destinations[0].get("drop") or destinations[0].get("optional"):
        raise ValueError("the first destination takes all columns and is not optional")
    progress = f"{checkpoint_root(spark)}/progress-{run_id}"
    source = destinations[0]["path"].rstrip("/")
    periods: set[str] = set()
    failed: dict[str, str] = {}
    moved: set[str] = set()
    for dest in destinations:
        path = dest["path"].rstrip("/")
        new, old, marker, listed = f"{path}.new-{run_id}", f"{path}.old-{run_id}", f"{progress}/{dest['name']}", f"{progress}/periods"
        if path_exists(spark, marker):
            continue
        try:
            if not path_exists(spark, f"{new}/_SUCCESS"):
                rows = df if path == source else spark.read.option("basePath", source).parquet(source)
                write_partitioned(rows.drop(*dest.get("drop", ())), new, period_cols)
            pending = _periods(spark, new, period_cols)
            if not path_exists(spark, listed):
                write_text(spark, listed, "\n".join(sorted(pending)))
            periods = periods or set(read_text(spark, listed).split())
            held = _periods(spark, path, period_cols)
            for period in sorted((held - periods) | pending):
                if period in held:
                    _move(spark, f"{path}/{period}", f"{old}/{period}")
                if period in pending:
                    _move(spark, f"{new}/{period}", f"{path}/{period}")
                    moved.add(period)
        except Exception as exc:
            if not dest.get("optional"):
                raise
            log.warning("optional destination %s failed: %s", dest["name"], exc)
            failed[dest["name"]] = str(exc)
            continue
        write_text(spark, marker, "")
        remove_own_folder(spark, new)
    periods = periods or set(read_text(spark, f"{progress}/periods").split())
    return {"periods": len(periods), "skipped": len(periods - moved), "units": len(moved), "failed": failed}


def read_partitioned(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                     where: Column | None = None) -> DataFrame:
    """Scan a Hive-style partitioned Parquet folder with a column list and a
    filter; filters on partition columns prune folders, others are pushed to
    the Parquet reader."""
    df = spark.read.option("basePath", path).parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Make the catalog table ``name`` hold exactly ``df``, columns included (a month's working snapshot).

    The rows are written to a new folder of the warehouse and registered under
    another name first, so ``df`` may read the table it replaces and a failed
    run leaves the old table readable.  The earlier version's files stay.
    With the same columns as before, the name moves to the new folder in one step of the catalog.
    """
    run = uuid.uuid4().hex[:12]
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name.split('.')[-1]}-{run}"
    df.write.parquet(path)
    replaces = spark.catalog.tableExists(name)
    external = replaces and spark.catalog.getTable(name).tableType == "EXTERNAL"
    if external and spark.table(name).schema.simpleString() == df.schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    incoming, outgoing = f"{name}_new_{run}", f"{name}_old_{run}"
    spark.catalog.createTable(incoming, path=path, source="parquet", schema=df.schema)
    if replaces:
        spark.sql(f"ALTER TABLE {name} RENAME TO {outgoing}")
    try:
        spark.sql(f"ALTER TABLE {incoming} RENAME TO {name}")
    except Exception:
        if replaces:
            spark.sql(f"ALTER TABLE {outgoing} RENAME TO {name}")
        raise
    # Dropping an external table forgets its name only; a managed one would lose its files and is kept.
    if external:
        spark.sql(f"DROP TABLE {outgoing}")
