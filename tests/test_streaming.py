"""Streams resume from their checkpoint without losing or repeating rows."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hoplens.operators import captures as cap
from hoplens.operators import directives as dirs
from hoplens.operators import handles as fdh
from hoplens.sources import landed
from hoplens.streaming import jobs as streams


def _land_in_parts(src_file, folder, parts):
    """Split one landed table into ``parts`` files, as they would arrive one after another."""
    table = pq.read_table(src_file)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _arrive(landing, staged, n):
    for path in staged[:n]:
        target = os.path.join(landing, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_fie_stream_restarts_exactly_once(spark, data_root, tmp_dir):
    d = os.path.join(data_root, "sf0.001")
    staged_dir, landing = os.path.join(tmp_dir, "staged"), os.path.join(tmp_dir, "landing")
    os.makedirs(staged_dir)
    os.makedirs(landing)
    staged = _land_in_parts(landed.table_path(d, "fie_rows"), staged_dir, 4)
    segments = landed.fie_segments(spark, d)
    target, checkpoint = os.path.join(tmp_dir, "fies"), os.path.join(tmp_dir, "ck")
    _arrive(landing, staged, 2)
    streams.stream_fies(spark, landing, segments, target, checkpoint)
    _arrive(landing, staged, 4)
    out = streams.stream_fies(spark, landing, segments, target, checkpoint)
    streams.stream_fies(spark, landing, segments, target, checkpoint)  # nothing new: no change
    batch = cap.decode_captures(segments, landed.fie_rows(spark, d))
    assert out.count() == batch.count()
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_fdh_and_hourly_streams_equal_batch(spark, data_root, tmp_dir):
    d = os.path.join(data_root, "sf0.001")
    staged_dir, landing = os.path.join(tmp_dir, "staged"), os.path.join(tmp_dir, "landing")
    os.makedirs(staged_dir)
    os.makedirs(landing)
    staged = _land_in_parts(landed.table_path(d, "fie_rows"), staged_dir, 3)
    segments = landed.fie_segments(spark, d)
    pds_path = os.path.join(tmp_dir, "pds")
    dirs.directives(landed.pd_lines(spark, d)).write.parquet(pds_path)
    pds = spark.read.parquet(pds_path)
    _arrive(landing, staged, 1)
    streams.stream_fdhs(spark, landing, segments, pds, os.path.join(tmp_dir, "fdh"), os.path.join(tmp_dir, "ck1"))
    streams.stream_hourly_captures(spark, landing, segments, pds, os.path.join(tmp_dir, "hr"), os.path.join(tmp_dir, "ck2"))
    _arrive(landing, staged, 3)
    got = streams.stream_fdhs(spark, landing, segments, pds, os.path.join(tmp_dir, "fdh"), os.path.join(tmp_dir, "ck1"))
    hourly = streams.stream_hourly_captures(spark, landing, segments, pds, os.path.join(tmp_dir, "hr"),
                                            os.path.join(tmp_dir, "ck2"))
    fies = cap.decode_captures(segments, landed.fie_rows(spark, d))
    want = fdh.fdh_rows(fies, pds)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    want_hourly = (fdh.hourly_capture_volume(fies, pds)
                   .select("agent_id", F.col("hour").alias("window_start"), "captures", "near_replies"))
    assert hourly.exceptAll(want_hourly).count() == 0 and want_hourly.exceptAll(hourly).count() == 0
    emitted = spark.read.parquet(os.path.join(tmp_dir, "hr", "emitted"))
    keys = emitted.select("agent_id", "window_start")
    assert keys.count() == keys.distinct().count() > 0
    assert keys.exceptAll(hourly.select("agent_id", "window_start")).count() == 0


def test_connection_state_stream_restarts(spark, data_root, tmp_dir):
    from hoplens.operators import eventlog
    d = os.path.join(data_root, "sf0.01")
    staged_dir, landing = os.path.join(tmp_dir, "staged"), os.path.join(tmp_dir, "landing")
    os.makedirs(staged_dir)
    os.makedirs(landing)
    staged = _land_in_parts(landed.table_path(d, "event_lines"), staged_dir, 3)
    target, checkpoint = os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ck")
    # Later parts arrive first: the state must still follow event time and log position.
    _arrive(landing, staged[2:], 1)
    streams.stream_connection_state(spark, landing, target, checkpoint)
    _arrive(landing, staged, 3)
    got = streams.stream_connection_state(spark, landing, target, checkpoint)
    want = eventlog.latest_state(eventlog.connection_history(landed.event_lines(spark, d)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
