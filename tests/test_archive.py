"""Archives of three collectors: one even, one with a pause, one whose files overlap."""

from collections import Counter, defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from hoplens.operators import archive, captures
from hoplens.plans import jobs
from hoplens.schemas import FIE, FIE_ROWS, FIE_SEGMENTS
from hoplens.sinks import archive as sink
from hoplens.sinks.tables import PublishError

#: Collector to the minutes after 22:00 at which its 20-minute files start; names run against the time.
STARTS = {"dune": (0, 20, 40), "fjord": (0, 20, 80), "marsh": (0, 15)}


def _landed(spark, length="1200"):
    files = [(f"{name}-{99 - minute}", name, minute) for name, minutes in STARTS.items() for minute in minutes]
    segments = [(file, name, "2a", f"2026-12-31T{22 + minute // 60}:{minute % 60:02}:00Z", length, None) for file, name, minute in files]
    rows = [(file, i, i // 3, 7 * i, b"\x01\x02\x03\x04", None, 2, None, 5) for file, _, minute in files for i in range(30 + minute)]
    return spark.createDataFrame(segments, FIE_SEGMENTS), spark.createDataFrame(rows, FIE_ROWS)


def test_layout(spark):
    segments, _ = _landed(spark)
    got = {(r.collector, r.kind, r.delta_seconds) for r in archive.segment_layout(segments).collect()}
    assert got == {("dune", "ok", 0), ("fjord", "ok", 0), ("fjord", "gap", 2400), ("marsh", "overlap", -300)}


def test_archive_holds_what_its_files_hold(spark, tmp_dir, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    segments, rows = _landed(spark)
    out = f"{tmp_dir}/kept"
    manifest = sink.write_archive(segments, rows, out)
    assert set(manifest["collectors"]) == {"dune", "fjord"} and manifest["rows"] == 30 * 6 + 60 + 100
    assert manifest["collectors"]["fjord"] == {"rows": 190, "files": 3, "first_interval_start": "2026-12-31T22:00:00Z",
                                               "last_interval_start": "2026-12-31T23:20:00Z", "interval_end": "2026-12-31T23:40:00Z"}
    kept = sink.read_archive(spark, out)
    first = kept.filter("collector = 'dune'").orderBy("interval_start", "row_index").first()
    assert (first.capture_time - first.fie_build_time, first.fie_build_time - first.near_reply_time, first.far_reply_time) == (5, 2, None)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, archive.merged_rows(segments, rows).select(kept.columns).collect()))
    for r in archive.verify_archive(kept, segments, rows).collect():
        assert (r.expected_rows, r.backward_steps, r.out_of_order, r.missing) == (r.actual_rows, 0, 0, False)
    with pytest.raises(PublishError):
        sink.write_archive(segments, rows, out)
    assert sink.read_manifest(spark, out) == manifest


def test_files_by_name_are_in_order(spark, tmp_dir):
    segments, rows = _landed(spark)
    manifest = sink.write_archive(segments, rows, f"{tmp_dir}/ordered", file_rows=37)
    data = spark.read.parquet(f"{tmp_dir}/ordered/{manifest['generation']}")
    by_name = data.select("collector", "interval_start", "row_index", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    found = sorted(by_name.collect(), key=lambda r: (r.collector, r.file, r.at))
    assert [(r.collector, r.interval_start, r.row_index) for r in found] == sorted((r.collector, r.interval_start, r.row_index) for r in found)
    assert len({r.file for r in found}) > 340 // 37


def test_files_without_rows_count(spark, tmp_dir):
    segments, rows = _landed(spark)
    manifest = sink.write_archive(segments, rows.filter("not file_name like 'fjord-19'"), f"{tmp_dir}/sparse")
    assert manifest["collectors"]["fjord"] == {"rows": 80, "files": 3, "first_interval_start": "2026-12-31T22:00:00Z",
                                               "last_interval_start": "2026-12-31T23:20:00Z", "interval_end": "2026-12-31T23:40:00Z"}


@pytest.mark.parametrize("collector", ["marsh", None])
def test_overlaps_alone_give_an_empty_archive(spark, tmp_dir, collector):
    segments, rows = _landed(spark)
    overlapping = segments.filter("collector = 'marsh'").withColumn("collector", F.lit(collector).cast("string"))
    merged = jobs.merge_capture_files(overlapping, rows, f"{tmp_dir}/refused")
    assert merged.count() == 0 and sink.read_manifest(spark, f"{tmp_dir}/refused")["rows"] == 0


def test_lost_rows_are_not_published(spark, tmp_dir, monkeypatch):
    segments, rows = _landed(spark)
    expected = archive.archive_metadata
    monkeypatch.setattr(archive, "archive_metadata", lambda layout: expected(layout).withColumn("rows", F.col("rows") + 1))
    with pytest.raises(PublishError):
        sink.write_archive(segments, rows, f"{tmp_dir}/lossy")


def test_archives_load_as_their_capture_files_do(spark, tmp_dir):
    segments, rows = _landed(spark)
    accepted = segments.filter("collector != 'marsh'")
    odd = F.when(F.col("row_index") % 5 == 0, F.lit(b"\x01" * 5)).when(F.col("row_index") % 5 == 1, F.lit(None)).otherwise(F.col("near_reply_addr"))
    rows = rows.withColumn("near_reply_addr", odd).withColumn("fie_transit_s", F.when(F.col("row_index") % 7 > 0, F.col("fie_transit_s")))
    jobs.merge_capture_files(accepted, rows, f"{tmp_dir}/old")
    loaded = jobs.upload_archive(spark, f"{tmp_dir}/old", f"{tmp_dir}/fies")
    assert loaded.schema.names == FIE.names and {r.source_format for r in loaded.collect()} == {"2m"}
    direct = captures.decode_captures(accepted, rows).drop("source_format")
    assert sorted(map(str, loaded.drop("source_format").collect())) == sorted(map(str, direct.collect()))


def test_reconciliation_counts_row_by_row(spark):
    segments, rows = _landed(spark)
    rows = rows.unionByName(rows.filter("row_index < 4"))  # repeated rows
    merged, fies = archive.merged_rows(segments, rows), captures.decode_captures(segments, rows)
    damaged = merged.filter("not (row_index = 2 and collector = 'dune')").unionByName(merged.filter("row_index = 9"))

    def hour(seconds):
        return seconds - seconds % 3600

    def key(r):
        return r.pd_id, r.capture_time, r.fie_build_time, r.near_reply_time
    left = Counter(key(r) for r in damaged.collect())
    right = Counter((r.pd_id, t := int(r.capture_time.replace(tzinfo=timezone.utc).timestamp()), t - 5, t - 7) for r in fies.collect())
    want = defaultdict(lambda: [0] * 5)
    for k in left.keys() | right.keys():
        both = min(left[k], right[k])
        want[hour(k[1])] = [a + b for a, b in zip(want[hour(k[1])], (left[k], right[k], both, left[k] - both, right[k] - both))]
    got = {int(r.hour.replace(tzinfo=timezone.utc).timestamp()): list(r)[1:] for r in archive.reconcile(damaged, fies).collect()}
    assert got == want and any(v[3] for v in got.values()) and any(v[4] for v in got.values())


def test_verification_finds_damage(spark):
    segments, rows = _landed(spark)
    merged = archive.merged_rows(segments, rows).filter("collector = 'dune'")
    gone = merged.filter(F.minute("interval_start") != 20)
    assert [r.missing for r in archive.verify_archive(gone, segments, rows).orderBy("segment").collect() if r.collector == "dune"] == [False, True, False]
    turned = merged.withColumn("pd_id", -F.col("pd_id"))
    assert all(r.out_of_order > 0 for r in archive.verify_archive(turned, segments, rows).collect() if r.collector == "dune")
    uneven = segments.withColumn("interval_seconds", F.when(F.col("file_name") == "dune-59", "600").otherwise(F.col("interval_seconds")))
    with pytest.raises(ValueError):
        archive.verify_archive(merged, uneven, rows)
