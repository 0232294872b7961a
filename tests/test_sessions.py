"""Session lake jobs against their reference SQL, plus the rule examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from castlake.functions import web
from castlake.plans import sessions, sessions_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (sessions.session_schema_enforce, sessions_sql.SESSION_SCHEMA_ENFORCE),
    (sessions.session_dedupe, sessions_sql.SESSION_DEDUPE),
    (sessions.url_parameters, sessions_sql.URL_PARAMETERS_SQL),
    (sessions.tracking_parameter, sessions_sql.TRACKING_PARAMETER),
    (sessions.traffic_source_label, sessions_sql.TRAFFIC_SOURCE_LABEL),
    (sessions.session_geo_lookup, sessions_sql.SESSION_GEO_LOOKUP),
    (sessions.postal_normalize, sessions_sql.POSTAL_NORMALIZE),
    (sessions.landing_referrer, sessions_sql.LANDING_REFERRER),
    (sessions.export_timestamp_text, sessions_sql.EXPORT_TIMESTAMP_TEXT),
    (sessions.schema_conform, sessions_sql.SCHEMA_CONFORM),
    (sessions.session_lake_load, sessions_sql.SESSION_LAKE_LOAD),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck001.sql(sql)), job.__name__)


def test_url_parameter_example(spark):
    df = spark.createDataFrame([("https://x.example/p?q=a+b%20c&ref=&ref=2#frag",), (None,)], "url string")
    got = web.add_url_parameters(df).collect()
    assert got[0]["base_url"] == "https://x.example/p"
    assert got[0]["search_keywords"] == "a b c" and got[0]["ref"] == "2"
    assert all(v is None for v in got[1])


def test_tracking_priority_beats_url_order(spark):
    df = spark.createDataFrame([("https://x.example/?fbclid=f&gclid=g", None), ("", "g2"),
                                ("https://x.example/", "g3"), ("https://x.example/?uid", None)],
                               "url string, gclid string")
    got = [tuple(r) for r in web.add_tracking(df).select("tracking_type", "tracking_value").collect()]
    assert got == [("gclid", "g"), (None, None), ("gclid", "g3"), ("uid", "")]


def test_traffic_source_rules(spark):
    rows = [("", "https://a.example/", "gclid"), ("https://www.bing.com/", "https://a.example/", None),
            ("https://www.bing.com/", "https://a.example/", "uid"), ("https://task.com/x", "u", None),
            ("https://news.bbc.co.uk/", "u", None), ("https://a.example/", "https://a.example/", None)]
    df = spark.createDataFrame(rows, "referrer string, url string, t string")
    got = [r[0] for r in df.select(web.traffic_source(F.col("referrer"), F.col("url"), F.col("t"))).collect()]
    assert got == ["direct", "bing-organic", "bing-paid", "ask-organic", "co.uk", "direct"]
