"""Rows of large tables that are grouped with few others."""

from hoplens.operators import archive, captures, spread


def test_repeats_are_counted_in_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 100)
    rows = spark.range(900).selectExpr(
        "'f' file_name", "id row_index", "id % 890 pd_id", "cast(id % 890 % 7 as int) capture_second", "cast(null as binary) near_reply_addr", "cast(null as binary) far_reply_addr",
        "1S near_reply_age_s", "2S far_reply_age_s", "3S fie_transit_s")
    found = captures.duplicate_rows(rows)
    assert "capture_second" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 10), REPARTITION_BY_NUM" in plan
    assert [tuple(r) for r in found.collect()] == [("f", 10, 10)]


def test_archive_and_table_are_compared_in_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 100)
    merged = spark.range(450).selectExpr(
        "id pd_id", "7200 + id capture_time", "7199 + id fie_build_time", "cast(null as binary) near_reply_addr", "cast(null as binary) far_reply_addr",
        "cast(null as bigint) near_reply_time", "cast(null as bigint) far_reply_time")
    fies = merged.selectExpr(
        "pd_id", "timestamp_seconds(capture_time) capture_time", "1S fie_transit_s", "near_reply_addr", "far_reply_addr",
        "cast(null as timestamp) near_reply_recv_time", "cast(null as timestamp) far_reply_recv_time")
    found = archive.reconcile(merged, fies)
    assert ", 10), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[1:] for r in found.collect()] == [(450, 450, 450, 0, 0)]
