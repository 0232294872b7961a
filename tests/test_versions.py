"""Versioned tables and the writers that use them, stopped at every step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from castlake.sources import versions
from castlake.sources.tables import Tables
from castlake.sources.versions import Store, merge_buckets
from castlake.streaming import ingest
from tests.compare import assert_same_rows, rows_of_spark

KIND = "id long, value string"


def rows(df):
    return sorted(map(tuple, df.collect()))


def newest(stored, new):
    return stored.join(new, "id", "left_anti").unionByName(new)


def test_parts_are_replaced_and_cleared(spark, tmp_path):
    store, table = Store(spark, str(tmp_path)), lambda *found: spark.createDataFrame(list(found), KIND)
    store.commit(store.put("a", table((1, "x"), (2, "y"), (3, None)), F.col("value")))
    store.commit(store.put("a", table((4, "y")), F.col("value"), gone=["x"]), store.put("b", table()))
    assert rows(store.read("a")) == [(3, None), (4, "y")] and rows(store.read("b")) == []
    assert rows(store.read("a", ["y", "none"])) == [(4, "y")] and rows(store.read("a", version=1)) == [(1, "x"), (2, "y"), (3, None)]


def test_a_list_cut_short_is_passed_over(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(store.put("a", spark.createDataFrame([(1, "x")], KIND)))
    (tmp_path / "_versions" / "000000002").write_text('{"a": {"sch')
    assert store.version() == 1 and rows(store.read("a")) == [(1, "x")]
    store.commit(store.put("a", spark.createDataFrame([(2, "y")], KIND)))
    assert store.version() == 3 and rows(store.read("a")) == [(2, "y")]


def test_two_writers_cannot_both_commit_a_version(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    change = store.put("a", spark.createDataFrame([(1, "x")], KIND))
    store.commit(change)
    monkeypatch.setattr(store, "_lists", lambda: [])  # as seen by a writer that looked before the first commit
    with pytest.raises(Exception, match="exist"):
        store.commit(change)


class Stop(RuntimeError):
    pass


def stop_at(monkeypatch, step):
    """Makes the n-th write or commit of a store fail: before it begins, or for a write once its files lie there."""
    seen = {"steps": 0}
    put, commit = Store.put, Store.commit

    def counted(real, after):
        def run(*args, **kwargs):
            for late in ((False, True) if after else (False,)):
                if late:
                    done = real(*args, **kwargs)
                seen["steps"] += 1
                if seen["steps"] == step:
                    raise Stop
            return done if after else real(*args, **kwargs)
        return run

    monkeypatch.setattr(Store, "put", counted(put, True))
    monkeypatch.setattr(Store, "commit", counted(commit, False))
    return seen


def test_merge_stopped_at_every_step(spark, tmp_path, monkeypatch):
    old, new = [(n, "old") for n in range(9)], [(n, "new") for n in range(5, 12)]
    for step in range(1, 5):
        store = Store(spark, str(tmp_path / str(step)))
        store.commit(store.put("a", spark.createDataFrame(old, KIND), versions.bucket("id")))
        merge = lambda: store.commit(merge_buckets(store, "a", spark.createDataFrame(new, KIND), "id", newest))
        with monkeypatch.context() as patched:
            stop_at(patched, step)
            if step < 4:
                with pytest.raises(Stop):
                    merge()
                assert rows(store.read("a")) == old
        merge()
        assert rows(store.read("a")) == old[:5] + new


def test_streaming_credit_survives_any_stop(spark, sf001, tmp_path, monkeypatch):
    source = str(tmp_path / "arrivals")
    sessions = Tables(spark, sf001).response_sessions
    for piece in range(2):
        sessions.where(F.pmod(F.xxhash64("activity_session_id", "created_time"), F.lit(2)) == piece).coalesce(1).write.mode("append").parquet(source)
    run = lambda name: ingest.credit_sessions_stream(spark, sf001, source, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"), "response_sessions")
    want = rows_of_spark(run("whole"))
    assert sum(credit for _, _, credit in want) > 10
    for step in (2, 5, 6, 8, 9):
        with monkeypatch.context() as patched:
            stop_at(patched, step)
            with pytest.raises(Exception):
                run(f"stopped-{step}")
        assert_same_rows(rows_of_spark(run(f"stopped-{step}")), want, f"stopped at step {step}")
