"""Compare a Spark result with a reference result as unordered bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(rel, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], label: str = "") -> None:
    a = sorted(spark_rows, key=_key)
    b = sorted(ref_rows, key=_key)
    if a == b:
        return
    sa, sb = set(map(_key, a)), set(map(_key, b))
    only_a = [r for r in a if _key(r) not in sb][:5]
    only_b = [r for r in b if _key(r) not in sa][:5]
    raise AssertionError(f"{label}: {len(a)} spark rows vs {len(b)} reference rows\n"
                         f"only in spark: {only_a}\nonly in reference: {only_b}")
