"""Airing fact jobs against their reference SQL, plus sink behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from castlake.functions import calendar as cal
from castlake.plans import airings, airings_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (airings.broadcast_week_assignment, airings_sql.BROADCAST_WEEK_ASSIGNMENT),
    (airings.airing_calendar_labels, airings_sql.AIRING_CALENDAR_LABELS),
    (airings.partition_date_keys, airings_sql.PARTITION_DATE_KEYS),
    (airings.airing_months_present, airings_sql.AIRING_MONTHS_PRESENT),
    (airings.airing_high_water_mark, airings_sql.AIRING_HIGH_WATER_MARK),
    (airings.monday_week_spine, airings_sql.MONDAY_WEEK_SPINE),
    (airings.airing_clone_fanout, airings_sql.AIRING_CLONE_FANOUT),
    (airings.airing_enrichment, airings_sql.AIRING_ENRICHMENT),
    (airings.fill_and_override, airings_sql.FILL_AND_OVERRIDE),
    (airings.archive_collapse, airings_sql.ARCHIVE_COLLAPSE),
    (airings.top_channels_by_airings, airings_sql.TOP_CHANNELS_BY_AIRINGS),
    (airings.airing_fact_load, airings_sql.AIRING_FACT_LOAD),
    (airings.partitioned_table_write, airings_sql.PARTITIONED_TABLE_WRITE),
    (airings.multi_destination_publish, airings_sql.MULTI_DESTINATION_PUBLISH),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck001.sql(sql)), job.__name__)


def test_week_boundary_and_labels(spark):
    df = spark.createDataFrame([("2024-11-04 00:00:00",), ("2024-11-03 23:59:59",)], "t string") \
        .select(F.to_timestamp("t").alias("t"))
    wk = [tuple(r) for r in df.select(*cal.broadcast_week(F.col("t")).values()).collect()]
    assert str(wk[0][0]) == "2024-11-04" and str(wk[1][0]) == "2024-10-28"
    lab = df.select(*cal.calendar_labels(F.to_date("t")).values()).collect()[1]
    assert tuple(lab)[2:] == ("2024-11", "2024Q4", "2024-10-28/2024-11-03", "2024")


def test_week_within_month_rounding(spark):
    df = spark.createDataFrame([(f"2024-03-{d:02d} 12:00:00",) for d in (4, 5, 11, 12, 26)], "t string") \
        .select(F.to_timestamp("t").alias("t"))
    rounded = [r[0] for r in df.select(cal.partition_keys(F.col("t"))["week_within_month"]).collect()]
    floored = [r[0] for r in df.select(cal.partition_keys(F.col("t"), "floor")["week_within_month"]).collect()]
    assert rounded == [1, 2, 2, 3, 5] and floored == [1, 1, 2, 2, 4]


def test_period_load_is_restartable(spark, sf001, tmp_path):
    out, no_geo = str(tmp_path / "fact"), str(tmp_path / "nogeo")
    first = airings.load_airing_fact(spark, sf001, out, no_geo, run_id="fixed-run")
    again = airings.load_airing_fact(spark, sf001, out, no_geo, run_id="fixed-run")
    assert again["skipped"] == first["periods"]
    fact = spark.read.parquet(out)
    assert fact.count() == fact.select("occurrence_id", "clone_seq").distinct().count()
    assert "geo_market_id" not in spark.read.parquet(no_geo).columns


def test_row_cap_per_file(spark, sf001, tmp_path, monkeypatch):
    import glob
    import pyarrow.parquet as pq
    from castlake import session
    monkeypatch.setattr(session, "scratch_path", lambda s, n: str(tmp_path / n))
    monkeypatch.setattr(airings, "scratch_path", lambda s, n: str(tmp_path / n))
    df = airings.partitioned_table_write(spark, sf001, max_records_per_file=1000)
    files = glob.glob(str(tmp_path / "airings_by_month" / "year=*" / "month=*" / "*.parquet"))
    assert files and max(pq.ParquetFile(f).metadata.num_rows for f in files) <= 1000
    assert df.count() == df.select("occurrence_id").distinct().count()
