"""Plan checks: no row-at-a-time Python, pruned scans, broadcast dimensions, no unsplit windows."""

import re

import pytest

from hoplens.plans import queries as q

FACT_QUERIES = ["summarize_fies", "hourly_capture_volume", "fdh_far_switches", "fdh_far_runs", "fdh_capture_gaps",
                "far_silence_per_agent", "reply_rate_by_ttl", "slice_captures",
                "handle_occurrences", "lookup_origin_asn"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_no_row_python_and_no_global_window(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert "BatchEvalPython" not in plan
    # A window with no partition spec would pull every row into one task.
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"window without partitioning in {name}"


def test_capture_scan_is_pruned(spark, sf001):
    plan = q.summarize_fies(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    rows_scan = [s for s in schemas if "capture_second" in s]
    assert rows_scan and all("near_reply_addr" not in s and "far_reply_age_s" not in s for s in rows_scan)


def test_directive_side_is_broadcast(spark, sf001):
    plan = _plan(q.hourly_capture_volume(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
