"""Tables that change together, in versions.

A store holds tables cut into parts, such as months or buckets.  New rows are
written to folders of their own; then one small file lists the folders that make
up the next version of all tables.  Readers follow the newest complete list, so a
stop at any step leaves the old or the new version, never a mix of them, and a
change to several tables is seen as a whole.  Nothing is renamed or overwritten,
which also suits object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlake.sources.lake import _fs, path_exists, read_text, remove_own_folder, write_text

PART = "__part"

# Folders written by this process; they may be removed once no version in use lists them.
_written: set[str] = set()


@dataclass
class Written:
    """Rows that lie beside a table until a commit makes them part of it."""

    table: str
    schema: str
    parts: dict[str, str | None]  # part -> folder; None: the part goes
    whole: bool                   # whether all other parts go


class Store:
    """Tables under one folder; every commit makes a new version of them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _lists(self) -> list[int]:
        fs, folder = _fs(self.spark, f"{self.root}/_versions")
        return sorted(int(status.getPath().getName()) for status in fs.listStatus(folder)) if fs.exists(folder) else []

    def _read_list(self, number: int) -> dict | None:
        """The tables of a version, or None if its list was cut short by a stop."""
        try:
            return json.loads(read_text(self.spark, f"{self.root}/_versions/{number:09d}"))
        except ValueError:
            return None

    def version(self) -> int:
        """Number of the newest complete version; 0 before the first."""
        return next((number for number in reversed(self._lists()) if self._read_list(number) is not None), 0)

    def _tables(self, version: int | None = None) -> dict:
        number = self.version() if version is None else version
        return self._read_list(number) if number else {}

    def holds(self, table: str) -> bool:
        return table in self._tables()

    def parts(self, table: str, version: int | None = None) -> list[str]:
        return sorted(self._tables(version)[table]["parts"])

    def read(self, table: str, parts: Iterable[str] | None = None, version: int | None = None,
             pending: Written | None = None) -> DataFrame:
        """Rows of a table, or of some of its parts (those it lacks are empty); ``pending`` shows them as after its commit."""
        tables = self._tables(version)
        held = (self._with(tables, pending) if pending else tables)[table]
        chosen = held["parts"] if parts is None else {part: held["parts"][part] for part in parts if part in held["parts"]}
        schema = StructType.fromJson(json.loads(held["schema"]))
        paths = [f"{self.root}/{folder}" for folder in chosen.values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    @staticmethod
    def _with(tables: dict, change: Written) -> dict:
        held = tables.get(change.table, {"parts": {}})["parts"]
        parts = change.parts if change.whole else held | change.parts
        return tables | {change.table: {"schema": change.schema, "parts": {part: folder for part, folder in parts.items() if folder}}}

    def put(self, table: str, rows: DataFrame, by: Column | None = None, gone: Iterable[str] = (), run: str | None = None) -> Written:
        """Writes rows beside a table, for ``commit`` to take in.

        Without ``by`` they are to replace the whole table.  ``by`` names each row's part: those parts and the ones
        in ``gone`` are replaced, all others stay.  Under a ``run`` name that was finished before a stop, nothing is
        computed again.
        """
        folder = f"{table}/{run or uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            _written.add(path)
            if by is None:
                rows.write.mode("overwrite").parquet(path)
            else:
                rows.withColumn(PART, by.cast("string")).hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(path)
        if by is None:
            return Written(table, rows.schema.json(), {"": folder}, True)
        fs, pattern = _fs(self.spark, f"{path}/{PART}=*")
        found = [status.getPath().getName() for status in fs.globStatus(pattern) or []]
        parts = {name.split("=", 1)[1]: f"{folder}/{name}" for name in found}
        return Written(table, rows.schema.json(), dict.fromkeys(gone) | parts, False)

    def commit(self, *written: Written) -> int:
        """Makes the written rows part of their tables, all at once; the number of the new version.

        Fails if another writer has made that version meanwhile.
        """
        number = self.version()
        before = self._tables(number)
        tables = reduce(self._with, written, before)
        following = max([number, *self._lists()]) + 1
        write_text(self.spark, f"{self.root}/_versions/{following:09d}", json.dumps(tables), overwrite=False)
        self._tidy(before, tables)
        return following

    def _tidy(self, *in_use: dict) -> None:
        """Removes own folders that neither the new version nor the one before it lists."""
        kept = {"/".join(folder.split("/")[:2]) for tables in in_use for held in tables.values() for folder in held["parts"].values()}
        for path in [path for path in _written if path.startswith(f"{self.root}/") and path[len(self.root) + 1:] not in kept]:
            _written.discard(path)
            remove_own_folder(self.spark, path)


def bucket(key: str, buckets: int = 64) -> Column:
    """The part of a row when a table is cut by the hash of a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")


def merge_buckets(store: Store, table: str, batch: DataFrame, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
                  keys: DataFrame | None = None) -> Written:
    """Rewrites the buckets that hold keys of a batch by ``merge(stored rows, batch)``; other buckets stay.

    ``keys`` has the keys where the batch lacks some.  Merges that give the same rows a second time are safe to repeat.
    """
    touched = [row[0] for row in (batch if keys is None else keys).select(bucket(key)).distinct().collect()]  # a row per bucket
    stored = store.read(table, touched) if store.holds(table) else batch.limit(0)
    return store.put(table, merge(stored, batch), bucket(key), touched)


def replace_keys(*keys: str, gone: DataFrame | None = None) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which rows of the batch take the place of stored ones with the same keys, or with those in ``gone``."""
    return lambda stored, new: stored.join((new if gone is None else gone).select(*keys).distinct(), list(keys), "left_anti").unionByName(new)


def update_columns(keys: Sequence[str], updated: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which stored rows take the ``updated`` columns of the batch and keep the others; rows with new keys are added whole."""
    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        old, fresh = (F.col(side) for side in ("_old", "_new"))
        same = reduce(lambda a, b: a & b, (old[key] == fresh[key] for key in keys))
        pairs = stored.select(F.struct("*").alias("_old")).join(new.select(F.struct("*").alias("_new")), same, "full_outer")
        return pairs.select(*(F.when(fresh.isNull() if name in updated else old.isNotNull(), old[name]).otherwise(fresh[name]).alias(name)
                              for name in stored.columns))
    return merge
