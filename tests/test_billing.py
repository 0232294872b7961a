"""Billing jobs over the source tables against reference SQL, plus rules."""

from __future__ import annotations

from decimal import Decimal

import pytest

from castlake.plans import billing, billing_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (billing.invoice_exclusion_report, billing_sql.INVOICE_EXCLUSION_REPORT),
    (billing.unbilled_airing_report, billing_sql.UNBILLED_AIRING_REPORT),
    (billing.late_airing_adjustments, billing_sql.LATE_AIRING_ADJUSTMENTS),
    (billing.billing_month_snapshot, billing_sql.BILLING_MONTH_SNAPSHOT),
    (billing.billing_master, billing_sql.BILLING_MASTER),
    (billing.detection_summary, billing_sql.DETECTION_SUMMARY),
    (billing.partition_totals, billing_sql.PARTITION_TOTALS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck001.sql(sql)), job.__name__)


def test_min_max_examples(spark):
    items = spark.createDataFrame(
        [("i80", "a1", "x", 1, Decimal("80.0000"), Decimal("80.0000")),
         ("i150", "a2", "x", 1, Decimal("150.0000"), Decimal("150.0000")),
         ("both", "a3", "x", 1, Decimal("150.0000"), Decimal("150.0000"))],
        "invoice_id string, crm_advertiser_id string, isci string, li_quantity long, "
        "li_price decimal(18,4), li_total decimal(18,4)")
    rules = spark.createDataFrame(
        [("a1", Decimal("100"), None, "Account"), ("a2", None, Decimal("120"), "account "),
         ("a3", Decimal("100"), Decimal("120"), "account")],
        "crm_advertiser_id string, min_value decimal(18,4), max_value decimal(18,4), min_applied_at string")
    got = {r["invoice_id"]: (r["li_label"], r["li_price"]) for r in billing.min_max_adjustments(items, rules).collect()}
    assert got == {"i80": ("Monthly Minimum Adjustment", Decimal("20.0000")),
                   "i150": ("Monthly Maximum Adjustment", Decimal("-30.0000"))}
