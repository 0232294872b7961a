"""Conforming operators: time columns, declared schemas, sentinels, audit stamps
and export text.  One ``select`` each, so they fuse into the scan's stage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_NAME_PARTS = ("stamp", "date", "_updated")
NULL_TEXT = "None"

# Sentinels for missing values, by type.
DEFAULT_FILLS = {
    T.StringType(): "",
    T.LongType(): -1,
    T.IntegerType(): -1,
    T.DoubleType(): -1.0,
    T.BooleanType(): False,
}


def is_time_column(name: str) -> bool:
    lowered = name.lower()
    return any(part in lowered for part in TIME_NAME_PARTS)


def to_utc_seconds(col: Column, kind: T.DataType) -> Column:
    """A UTC timestamp floored to whole seconds; unparsable text becomes null."""
    if isinstance(kind, T.StringType):
        text = F.when(F.trim(col) != NULL_TEXT, col)
        col = F.try_to_timestamp(text)
    elif isinstance(kind, T.TimestampNTZType):
        col = col.cast("timestamp")
    elif isinstance(kind, T.DateType):
        col = col.cast("timestamp")
    elif not isinstance(kind, T.TimestampType):
        return col
    return F.date_trunc("second", col)


def conform_timestamps(df: DataFrame) -> DataFrame:
    """Every column whose name contains stamp, date or _updated becomes a UTC
    timestamp truncated to whole seconds; other columns are unchanged."""
    out = []
    for field in df.schema.fields:
        if is_time_column(field.name):
            out.append(to_utc_seconds(F.col(field.name), field.dataType).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def strip_text(col: Column) -> Column:
    """Remove spaces, tabs and newlines at both ends."""
    return F.regexp_replace(col, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def _coerce(col: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return strip_text(col.cast("string"))
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return F.coalesce(col.try_cast(kind), col.try_cast("decimal(38,6)").try_cast(kind))
    if isinstance(kind, T.BooleanType):
        text = F.lower(strip_text(col.cast("string")))
        return (F.when(text.isin("1", "true"), F.lit(True))
                .when(text.isin("0", "false"), F.lit(False)))
    return col.try_cast(kind)


def conform_schema(df: DataFrame, declared: Sequence[tuple[str, T.DataType]],
                   fills: dict | None = None) -> DataFrame:
    """Keep the declared columns in order: trim text, cast, fill sentinels.

    Columns absent from ``df`` are added holding the fill value of their type;
    undeclared columns are dropped.
    """
    present = set(df.columns)
    out = []
    for name, kind in declared:
        fill = (fills or {}).get(name, DEFAULT_FILLS.get(kind))
        value = _coerce(F.col(name), kind) if name in present else F.lit(None).cast(kind)
        if fill is not None:
            value = F.coalesce(value, F.lit(fill).cast(kind))
        out.append(value.alias(name))
    return df.select(*out)


def fill_and_override(df: DataFrame, fills: dict, overrides: dict[str, tuple[Iterable, object]]) -> DataFrame:
    """Per-column sentinels, then listed values replaced (e.g. markets that
    collapse to the national market)."""
    out = df.fillna(fills) if fills else df
    for name, (listed, replacement) in overrides.items():
        out = out.withColumn(name, F.when(F.col(name).isin(*listed), F.lit(replacement))
                             .otherwise(F.col(name)))
    return out


def stamp_audit(df: DataFrame, run_id: str, run_time: datetime,
                id_col: str = "run_id", time_col: str = "run_time") -> DataFrame:
    """One id and one time for the whole run on every row (literals, so every
    task and every retry writes the same values)."""
    return df.withColumns({id_col: F.lit(run_id), time_col: F.lit(run_time).cast("timestamp")})


def export_text(ts: Column) -> dict[str, Column]:
    """Export renderings of a UTC timestamp; sub-seconds truncated."""
    plain = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return {
        "with_offset": F.coalesce(F.concat(plain, F.lit("+00:00")), F.lit("")),
        "plain": plain,
        "millis": F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS"),
    }


def enforce_schema(df: DataFrame, declared: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Cast the declared columns in place and add the missing ones at the end; all other columns stay.

    Missing values become the fill of their type (NaN counts as missing),
    missing timestamps stay null.  Text becomes a whole number only if it is 1
    to 18 digits between optional spaces.  Types other than string, bigint,
    double, boolean and timestamp are rejected.
    """
    for name, kind in declared:
        if not isinstance(kind, (T.StringType, T.LongType, T.DoubleType, T.BooleanType, T.TimestampType)):
            raise TypeError(f"unsupported type {kind} for {name}")
    kinds = dict(declared)
    present = [_enforced(F.col(f.name), f.dataType, kinds[f.name]).alias(f.name) if f.name in kinds else F.col(f.name)
               for f in df.schema.fields]
    added = [_enforced(F.lit(None), T.NullType(), kind).alias(name) for name, kind in declared if name not in df.columns]
    return df.select(*present, *added)


def _enforced(col: Column, source: T.DataType, kind: T.DataType) -> Column:
    if isinstance(kind, T.LongType) and isinstance(source, T.StringType):
        digits = F.regexp_extract(col, r"\A *([0-9]{1,18}) *\z", 1)
        value = F.when(digits != "", digits).try_cast(kind)
    else:
        value = col.try_cast(kind)
    if isinstance(kind, T.DoubleType):
        value = F.nanvl(value, F.lit(None).cast(kind))
    fill = DEFAULT_FILLS.get(kind)
    return value if fill is None else F.coalesce(value, F.lit(fill).cast(kind))


def preprocess_by_role(df: DataFrame, roles: dict[str, Sequence[str]]) -> DataFrame:
    """Clean columns by role: ``date`` (UTC timestamp to the second, plus an
    ``<name>_epoch`` seconds copy), ``int``, ``float``, ``bool``, ``lower``
    (trimmed lower-case text), ``string`` (trimmed text, 'None' as null)."""
    cols = {}
    for name in roles.get("date", ()):
        ts = to_utc_seconds(F.col(name), df.schema[name].dataType)
        cols[name] = ts
        cols[f"{name}_epoch"] = F.unix_seconds(ts)
    for name in roles.get("int", ()):
        cols[name] = _coerce(F.col(name), T.LongType())
    for name in roles.get("float", ()):
        cols[name] = F.col(name).try_cast("double")
    for name in roles.get("bool", ()):
        cols[name] = _coerce(F.col(name), T.BooleanType())
    for name in roles.get("lower", ()):
        cols[name] = F.lower(strip_text(F.col(name).cast("string")))
    for name in roles.get("string", ()):
        text = strip_text(F.col(name).cast("string"))
        cols[name] = F.when(text != NULL_TEXT, text)
    return df.withColumns(cols)


def parse_attribute_text(text: Column, schema: T.StructType) -> Column:
    """Struct from attribute text written as JSON or as a Python literal.

    None, True and False are rewritten outside quoted text only; single quotes
    are read as they are.
    """
    for word, json in (("None", "null"), ("True", "true"), ("False", "false")):
        before = rf"""\G((?:"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|(?!\b{word}\b)[^"'])*+)\b{word}\b"""
        text = F.regexp_replace(text, before, f"$1{json}")
    return F.from_json(text, schema)


def stringify_except(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Every column but the excluded ones as text; arrays, maps and structs
    keep their shape with text leaves, nested nulls becoming ''."""
    def text(col: Column, kind: T.DataType) -> Column:
        if isinstance(kind, T.ArrayType):
            return F.transform(col, lambda x: text(x, kind.elementType))
        if isinstance(kind, T.MapType):
            return F.transform_values(col, lambda k, v: text(v, kind.valueType))
        if isinstance(kind, T.StructType):
            return F.struct(*[text(col[f.name], f.dataType).alias(f.name) for f in kind.fields])
        return F.coalesce(col.cast("string"), F.lit(""))

    out = []
    for field in df.schema.fields:
        if field.name in exclude:
            out.append(F.col(field.name))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out.append(F.when(F.col(field.name).isNotNull(), text(F.col(field.name), field.dataType))
                       .alias(field.name))
        else:
            out.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*out)


def clean_values(df: DataFrame, year_columns: Sequence[str] = ()) -> DataFrame:
    """NaN becomes null in every double column; listed year columns become
    null unless they consist of digits only."""
    cols = {f.name: F.nanvl(F.col(f.name), F.lit(None).cast("double"))
            for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    for name in year_columns:
        cols[name] = F.when(F.col(name).cast("string").rlike(r"\A[0-9]+\z"), F.col(name))
    return df.withColumns(cols)
