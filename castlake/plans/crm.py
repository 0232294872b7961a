"""CRM synchronisation: change sets that bring CRM records in line with the
encoding system, lookups that fill missing links, and orphan reports.

Change sets are tables (action, key, fields), not per-record API calls; an
applier merges them into a target table and records rows it cannot apply.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.session import scratch_path, stage
from castlake.sources.tables import Tables
from castlake.sources.versions import Store

NEVER_SYNCED = datetime(1990, 1, 1, tzinfo=timezone.utc)


def change_set(source: DataFrame, target: DataFrame, key: str, target_id: str,
               fields: dict[str, str], source_time: str, target_time: str, mode: str = "newer",
               delete_when_null: str | None = None) -> DataFrame:
    """Insert / update / delete rows that bring ``target`` up to date.

    Target rows with a null external ``key`` take no part in matching.  A
    source row without a target row is an insert; each matching target row
    is an update when ``mode='always'`` or, in ``mode='newer'``, when the
    source time is strictly later (a missing target time reads as
    1990-01-01).  Target rows whose ``delete_when_null`` field is null are
    deletes.  Absence from the source never deletes.  ``fields`` maps output
    names to source expressions (SQL).
    """
    tgt = target.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), F.col(target_id).alias("__tid"), F.col(target_time).alias("__tt"))
    src = source.select(F.col(key).alias("__k"), F.col(source_time).alias("__st"),
                        *[F.expr(expr).alias(name) for name, expr in fields.items()])
    inserts = src.join(tgt.select("__k"), "__k", "left_anti").select(
        F.lit("insert").alias("action"), F.lit(None).cast("string").alias(target_id),
        F.col("__k").alias(key), *fields.keys(), F.col("__st").alias(source_time))
    matched = src.join(tgt, "__k")
    if mode == "newer":
        matched = matched.where(F.col("__st") > F.coalesce(F.col("__tt"), F.lit(NEVER_SYNCED).cast("timestamp")))
    elif mode != "always":
        raise ValueError(f"unknown mode {mode}")
    updates = matched.select(F.lit("update").alias("action"), F.col("__tid").alias(target_id),
                             F.col("__k").alias(key), *fields.keys(), F.col("__st").alias(source_time))
    out = inserts.unionByName(updates)
    if delete_when_null:
        deletes = target.where(F.col(delete_when_null).isNull()).select(
            F.lit("delete").alias("action"), F.col(target_id), F.col(key),
            *[F.lit(None).cast(src.schema[n].dataType).alias(n) for n in fields],
            F.lit(None).cast("timestamp").alias(source_time))
        out = out.unionByName(deletes)
    return out


def apply_change_set(target: DataFrame, changes: DataFrame, key: str, target_id: str,
                     fields: list[str], time_col: str) -> tuple[DataFrame, DataFrame]:
    """Apply a change set; returns ``(new_target, rejects)``.

    Deletes drop the row with that target id; updates overwrite the listed
    fields and the time of the row with that target id; inserts add a row
    with a new target id.  Updates and deletes naming no target row, and
    inserts without a key, are rejected (returned, never raised).
    """
    ids = target.select(F.col(target_id).alias("__tid"))
    upd_del = changes.where(F.col("action").isin("update", "delete"))
    rejects = (upd_del.join(ids, upd_del[target_id] == ids["__tid"], "left_anti")
               .unionByName(changes.where((F.col("action") == "insert") & F.col(key).isNull())))
    deletes = changes.where(F.col("action") == "delete").select(target_id)
    kept = target.join(deletes, target_id, "left_anti")
    updates = changes.where(F.col("action") == "update").select(
        target_id, *[F.col(f).alias(f"__u_{f}") for f in fields], F.col(time_col).alias("__u_time"))
    merged = kept.join(updates, target_id, "left").select(
        *[F.coalesce(F.col(f"__u_{c}"), F.col(c)).alias(c) if c in fields else
          (F.coalesce(F.col("__u_time"), F.col(c)).alias(c) if c == time_col else F.col(c))
          for c in target.columns])
    inserts = changes.where((F.col("action") == "insert") & F.col(key).isNotNull()).select(
        F.concat(F.lit("new-"), F.col(key).cast("string")).alias(target_id), key, *fields, time_col)
    return merged.unionByName(inserts, allowMissingColumns=True), rejects


CUSTOMER_FIELDS = {"customer_name": "trim(customer_name)"}


def customer_change_set(t: Tables) -> DataFrame:
    return change_set(t.customers, t.crm_customers, "customer_id", "crm_id", CUSTOMER_FIELDS,
                      "last_updated", "last_updated", mode="newer", delete_when_null="customer_id").select(
        "action", "crm_id", "customer_id", "customer_name", "last_updated")


def run_customer_sync(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Write the customer change set and the rows that fail to apply."""
    t = Tables(spark, root)
    changes = customer_change_set(t)
    paths = {"changes": f"{out_root}/changes", "rejects": f"{out_root}/rejects"}
    changes.write.mode("overwrite").parquet(paths["changes"])
    _, rejects = apply_change_set(t.crm_customers, spark.read.parquet(paths["changes"]), "customer_id", "crm_id",
                                  ["customer_name"], "last_updated")
    rejects.write.mode("overwrite").parquet(paths["rejects"])
    return paths


def format_changes(formats: DataFrame, copy: DataFrame, listed: DataFrame, crm_customers: DataFrame) -> DataFrame:
    """Changes that bring the CRM's copy of formats up to date.

    Formats in ``listed`` (format_id) are inserted where the copy lacks them and updated where they are newer.  Any
    other row of the copy without a customer link gets one (``link``) if exactly one CRM customer has its customer_id.
    """
    links = crm_customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__n"), F.min("crm_id").alias("crm_customer_id")).where("__n = 1").drop("__n")
    held = copy.select("format_id", "crm_id", F.coalesce("last_updated", F.lit(NEVER_SYNCED)).alias("__time"), F.col("crm_customer_id").alias("__link"))
    rows = (formats.select("format_id", "format_name", "customer_id", "last_updated").join(links, "customer_id", "left")
            .join(listed.select("format_id", F.lit(True).alias("__listed")).distinct(), "format_id", "left").join(held, "format_id", "left"))
    absent = F.col("crm_id").isNull()
    action = (F.when(F.col("__listed") & absent, "insert").when(F.col("__listed") & (F.col("last_updated") > F.col("__time")), "update")
              .when(~absent & F.col("__link").isNull() & F.col("crm_customer_id").isNotNull(), "link"))
    return rows.withColumn("action", action).where(F.col("action").isNotNull()).select(
        "action", "crm_id", "format_id", "format_name", "customer_id", "crm_customer_id", "last_updated")


def apply_format_changes(copy: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The copy after all changes that apply, and the changes that do not.

    An insert fails if the copy has the format by now; an update or link fails if its record is gone.
    """
    known = copy.select("format_id", F.col("crm_id").alias("__record"))
    checked = changes.join(known, "format_id", "left")
    new = F.col("action") == "insert"
    fits = F.when(new, F.col("__record").isNull()).otherwise(F.col("__record").eqNullSafe(F.col("crm_id")))
    done = checked.where(fits).withColumn("crm_id", F.coalesce("crm_id", F.concat(F.lit("F"), "format_id")))
    linked = done.where("action = 'link'").select("crm_id", F.col("crm_customer_id").alias("__link"))
    replaced = done.where("action <> 'link'").select(*copy.columns)
    kept = copy.join(replaced.select("crm_id"), "crm_id", "left_anti").join(linked, "crm_id", "left").withColumn(
        "crm_customer_id", F.coalesce("crm_customer_id", "__link"))
    return kept.select(*copy.columns).unionByName(replaced), checked.where(~fits).drop("__record")


def sync_formats(store: Store, formats: DataFrame, listed: DataFrame, crm_customers: DataFrame) -> DataFrame:
    """Applies the format changes to ``crm_formats`` of the store and returns them; running again gives none.

    The new copy, the changes and those that failed are committed together.
    """
    copy = store.read("crm_formats")
    changes = stage(format_changes(formats, copy, listed, crm_customers), "format-changes")
    synced, failed = apply_format_changes(copy, changes)
    store.commit(store.put("crm_formats", synced), store.put("format_changes", changes), store.put("format_rejects", failed))
    return changes


# ---------------------------------------------------------------- queries

def crm_customer_sync(spark: SparkSession, root: str) -> DataFrame:
    """Customer change set (insert, newer-only update, delete), written as a table."""
    paths = run_customer_sync(spark, root, scratch_path(spark, "crm_customer_sync"))
    return spark.read.parquet(paths["changes"])


def crm_missing_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account codes used by advertiser rules that the CRM customer table lacks."""
    t = Tables(spark, root)
    used = (t.advertiser_rules.select(F.trim("crm_account_id").alias("crm_account_id"))
            .where(F.col("crm_account_id").isNotNull() & (F.col("crm_account_id") != "")).distinct())
    known = t.crm_customers.select(F.trim("crm_account_id").alias("crm_account_id")).where(
        F.col("crm_account_id").isNotNull())
    return used.join(known, "crm_account_id", "left_anti")


def fill_unique_parent(child: DataFrame, parents: DataFrame, child_key: str, child_match: str,
                       parent_key: str, parent_match: str) -> DataFrame:
    """Fill a null ``child_key`` only when exactly one parent has the same
    normalised match value (lower-cased, trimmed); adds ``filled``."""
    def norm(c: str):
        return F.lower(F.trim(F.col(c)))

    unique = (parents.where(F.col(parent_match).isNotNull()).groupBy(norm(parent_match).alias("__m"))
              .agg(F.count(F.lit(1)).alias("__n"), F.min(parent_key).alias("__pk"))
              .where(F.col("__n") == 1))
    j = child.withColumn("__m", norm(child_match)).join(unique, "__m", "left")
    fill = F.col(child_key).isNull() & F.col("__pk").isNotNull()
    return j.withColumns({child_key: F.when(fill, F.col("__pk")).otherwise(F.col(child_key)),
                          "filled": fill}).drop("__m", "__n", "__pk")


def unique_parent_lookup(spark: SparkSession, root: str) -> DataFrame:
    """CRM customers with a missing external id filled from a unique name match."""
    t = Tables(spark, root)
    out = fill_unique_parent(t.crm_customers, t.customers, "customer_id", "customer_name",
                             "customer_id", "customer_name")
    return out.select("crm_id", "customer_id", "filled")


def backfill_column(target: DataFrame, lookup: DataFrame, key: str, column: str, mode: str = "blank") -> DataFrame:
    """Copy ``column`` from ``lookup`` by ``key``: only where the target value
    is null or blank (``blank``), or on every matching row (``always``)."""
    src = lookup.select(key, F.col(column).alias("__new"))
    j = target.join(src, key, "left")
    if mode == "blank":
        take = F.col("__new").isNotNull() & (F.col(column).isNull() | (F.trim(F.col(column)) == ""))
    elif mode == "always":
        take = F.col("__new").isNotNull()
    else:
        raise ValueError(f"unknown mode {mode}")
    value = F.when(take, F.col("__new")).otherwise(F.col(column))
    return j.withColumns({column: value, "changed": ~value.eqNullSafe(F.col(column))}).drop("__new")


def crm_column_backfill(spark: SparkSession, root: str, mode: str = "blank") -> DataFrame:
    """CRM customer names filled from the encoding system."""
    t = Tables(spark, root)
    customers = t.customers.select("customer_id", "customer_name")
    out = backfill_column(t.crm_customers, customers, "customer_id", "customer_name", mode)
    return out.select("crm_id", "customer_id", "customer_name", "changed")


def attributes_to_json(df: DataFrame, column: str = "attributes", out: str = "attributes_json") -> DataFrame:
    """Render an array of structs as JSON objects joined by ', ' (null fields
    kept as null, as the CRM field expects every key)."""
    as_json = F.transform(F.col(column), lambda x: F.to_json(x, {"ignoreNullFields": "false"}))
    return df.withColumn(out, F.array_join(as_json, ", "))
