"""Erasure of visitors who asked for deletion, from every table that holds their visits, clicks and calls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.session import stage
from castlake.sources.versions import Store

#: Tables that hold traces of visitors, and the time that decides a row's month.
TIMES = {"web_sessions": "created_time", "response_sessions": "created_time", "pageviews": "view_time",
         "ad_clicks": "segments_date", "calls": "start_time_utc"}
SESSIONS = ("web_sessions", "response_sessions")
VISITS = (*SESSIONS, "pageviews")


def month_of(table: str) -> Column:
    """The part of a stored table that a row belongs to, such as 2024-06."""
    return F.date_format(TIMES[table], "yyyy-MM")


def _mark(rows: DataFrame, **keys: DataFrame) -> DataFrame:
    """Adds ``gone``: whether a row's value of any named column is in that column's one-column table of distinct values."""
    marks = []
    for at, (name, values) in enumerate(keys.items()):
        marks.append(f"__in{at}")
        rows = rows.join(values.select(F.col(values.columns[0]).alias(name), F.lit(True).alias(marks[-1])), name, "left")
    return rows.withColumn("gone", F.coalesce(*marks, F.lit(False))).drop(*marks)


def _values(tables: list[DataFrame], column: str) -> DataFrame:
    rows = reduce(DataFrame.unionByName, (table.select(column) for table in tables))
    return stage(rows.where(F.col(column).isNotNull()).distinct(), column)


def erase_visitors(store: Store, addresses: DataFrame) -> DataFrame:
    """Erases all that belongs to some IP addresses (``ip_address``) from the tables of a store, which are kept by month.

    Their visits go, other visits of the same sessions, and the clicks and calls that led to these.  Only months that
    lose rows are written again, and all tables change in one commit: a stop before it leaves everything as it
    was, and a rerun completes the erasure.  Returns rows erased and kept per table and month that lost any.  The
    files of earlier versions still hold the erased rows until they are deleted.
    """
    addresses = _values([addresses], "ip_address")
    sessions = _values([store.read(table).join(addresses, "ip_address", "left_semi") for table in VISITS], "activity_session_id")
    visits = {"ip_address": addresses, "activity_session_id": sessions}
    clicks = _values([_mark(store.read(table), **visits).where("gone") for table in SESSIONS], "gclid")
    keys = dict.fromkeys(VISITS, visits) | {"ad_clicks": {"click_view_gclid": clicks}, "calls": {"gclid": clicks}}
    counts = stage(reduce(DataFrame.unionByName, (
        _mark(store.read(table), **keys[table]).groupBy(month_of(table).alias("part")).agg(
            F.count_if("gone").alias("erased"), F.count_if(~F.col("gone")).alias("kept")).where("erased > 0").select(F.lit(table).alias("table_name"), "*")
        for table in TIMES)), "erased")
    months: dict[str, list[str]] = {}
    for row in counts.collect():  # a row per table and month
        months.setdefault(row["table_name"], []).append(row["part"])
    store.commit(*(store.put(table, _mark(store.read(table, parts), **keys[table]).where("not gone").drop("gone").select(*store.read(table).columns),
                             month_of(table), gone=parts) for table, parts in months.items()))
    year, month = (F.split_part("part", F.lit("-"), F.lit(at)).cast("int") for at in (1, 2))
    return counts.select("table_name", year.alias("year"), month.alias("month"), "erased", "kept")
