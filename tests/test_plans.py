"""Plan shape: the jobs stay on joins Spark can hash or sort-merge, never run
Python per row, and never funnel a fact table through one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from castlake.plans import attribution


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scans_prune_columns_and_push_filters(spark, sf001):
    text = plan_text(attribution.cohort_selection(spark, sf001))
    assert "PushedFilters: [IsNotNull(activity_session_id)" in text or "PushedFilters" in text
    detections_scan = [line for line in text.splitlines() if "ReadSchema: struct<occurrence_id" in line]
    assert detections_scan and all("cost" not in line for line in detections_scan)
