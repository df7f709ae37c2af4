"""Sequences of keys that hold many rows, and how often handle rows are dealt out."""

import test_algorithms
import test_handles_bruteforce
from pyspark.sql import functions as F

from hoplens.operators import analytics, handles, sequences


def test_a_heavy_key_is_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "HEAVY", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(2000).select(F.lit(1).alias("k"), F.col("id").alias("t")).repartition("k")
        steps = sequences.with_previous(rows, ["k"], [F.col("t")], ["t"], F.floor(F.col("t") / 50))
        got = steps.select("t", "prev_t", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.task for r in got}) > 1
    assert sorted((r.t, r.prev_t) for r in got if r.t) == [(t, t - 1) for t in range(1, 2000)]


def test_results_are_the_same_where_keys_are_cut(spark, monkeypatch):
    monkeypatch.setattr(sequences, "HEAVY", 25)
    test_handles_bruteforce.test_switches_runs_gaps_flaps(spark)
    test_algorithms.test_previous_row_matches_sequential_scan(spark)


def _plan(spark, query):
    rows = spark.createDataFrame(test_handles_bruteforce._rows(), test_handles_bruteforce.SCHEMA)
    return query(rows)._jdf.queryExecution().executedPlan().toString()


def test_handle_rows_are_dealt_out_once_for_all_steps(spark):
    # Besides the rows themselves, only those of heavy keys are read for the steps between their buckets.
    for query in (analytics.flap_summary_per_agent, analytics.route_flaps):
        dealt = _plan(spark, query).count("REPARTITION_BY_COL")
        assert 0 < dealt <= 4, query.__name__


def test_runs_are_grouped_without_sorting(spark):
    assert "SortAggregate" not in _plan(spark, handles.far_runs)


def test_gaps_need_no_distinct_times(spark):
    assert "destination_addr, capture_time" not in "".join(
        line for line in _plan(spark, handles.capture_gaps).splitlines() if "Aggregate" in line)
