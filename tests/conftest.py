"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from castlake.session import build_session
from castlake.sources.tables import SCHEMAS


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="castlake-test-ckpt-")
    session = build_session("local[4]", "castlake-tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": ckpt,
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)
