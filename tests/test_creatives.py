"""Creative dimension jobs against their reference SQL, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from castlake.functions import creative as cf
from castlake.plans import creatives, creatives_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (creatives.creative_dimension_history, creatives_sql.CREATIVE_DIMENSION_HISTORY),
    (creatives.creative_role_clean, creatives_sql.CREATIVE_ROLE_CLEAN),
    (creatives.creative_identifiers, creatives_sql.CREATIVE_IDENTIFIERS),
    (creatives.creative_length_seconds, creatives_sql.CREATIVE_LENGTH_SECONDS),
    (creatives.format_segment_group, creatives_sql.FORMAT_SEGMENT_GROUP),
    (creatives.creative_campaign_key, creatives_sql.CREATIVE_CAMPAIGN_KEY),
    (creatives.flatten_attributes, creatives_sql.FLATTEN_ATTRIBUTES),
    (creatives.creative_enrichment, creatives_sql.CREATIVE_ENRICHMENT),
    (creatives.advertiser_rule_match, creatives_sql.ADVERTISER_RULE_MATCH),
    (creatives.rule_code_explode, creatives_sql.RULE_CODE_EXPLODE),
    (creatives.match_reconciliation, creatives_sql.MATCH_RECONCILIATION),
    (creatives.unmatched_creatives, creatives_sql.UNMATCHED_CREATIVES),
    (creatives.unmatched_customers, creatives_sql.UNMATCHED_CUSTOMERS),
    (creatives.creative_dimension_load, creatives_sql.CREATIVE_DIMENSION_LOAD),
    (creatives.timestamp_conform, creatives_sql.TIMESTAMP_CONFORM),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck001.sql(sql)), job.__name__)


def test_length_text_examples(spark):
    df = spark.createDataFrame([("01:02:03",), ("1:30",), ("45",), (":30",), ("1.5",), (None,),
                                ("",), ("30.0",)], "t string")
    got = [r[0] for r in df.select(cf.duration_seconds(F.col("t"))).collect()]
    assert got == [3723, 90, 45, None, None, None, None, None]


def test_segment_group_examples(spark):
    df = spark.createDataFrame([(-1,), (0,), (1000,), (1001,), (2001,), (None,)], "format_id long")
    got = [r[0] for r in df.select(cf.segment_group(F.col("format_id"))).collect()]
    assert got == [1, 1, 1, 2, 3, None]


def test_identifier_slices(spark):
    schema = "attributes struct<isci:string,project_name:string,product_code:string,product_name:string," \
             "agency_product_code:string,advertiser:string,client_code:string,agency_advertiser_code:string," \
             "description:string>"
    rows = [((None,) * 8 + ("0123456789",),),                      # 10 characters: too short
            ((None,) * 8 + ("TVADVRPRODxxxxxxxxISCI012345",),),   # TV layout
            ((None,) * 8 + ("CAMP:XRRXSTQEYH2H     XSTQ1U69 rest",),),
            (("X1",) + (None,) * 7 + ("CAMP:XRRXSTQEYH2H     XSTQ1U69 rest",),)]
    df = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in df.select(*cf.creative_identifiers().values()).collect()]
    assert got[0] == (None, None, None)
    assert got[1] == ("ISCI012345", "PROD", "ADVR")
    assert got[2] == ("XSTQEYH2H", "1U69", "XSTQ")
    assert got[3][0] == "X1"
