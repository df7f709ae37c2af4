"""Capture decoding and selection against plain recomputation over random rows."""

import datetime as dt
import math
import random

import pytest

from hoplens.functions.addresses import V4_MAPPED_PREFIX
from hoplens.operators import captures as cap
from hoplens.operators import slicing
from hoplens.schemas import FIE_ROWS, FIE_SEGMENTS

MIDNIGHT = dt.datetime(2026, 3, 8)
QUARTER = 900


def _landed(spark, files=4, rows=60, seed=5):
    """Quarter-hour files of one collector, filled at random; returns the tables and the plain rows."""
    rnd = random.Random(seed)
    segments = [(f"q{k}.parquet", "mast", "2a", f"2026-03-08T{k // 4:02}:{k % 4 * 15:02}:00Z", str(QUARTER), None) for k in range(files)]
    addresses = [None, b"", bytes([10, 20, 30, 40]), bytes(range(16)), b"odd-size"]
    plain = [(name, i, rnd.randrange(40), rnd.randrange(QUARTER + 60), rnd.choice(addresses), rnd.choice(addresses),
              rnd.choice([None, 0, 3, 255]), rnd.choice([None, 1, 9]), rnd.choice([None, 0, 4])) for name, *_ in segments for i in range(rows)]
    return spark.createDataFrame(segments, FIE_SEGMENTS), spark.createDataFrame(plain, FIE_ROWS), plain


def _captured(row):
    return MIDNIGHT + dt.timedelta(seconds=QUARTER * int(row[0][1]) + row[3])


def test_decoding(spark):
    segments, rows, plain = _landed(spark)

    def address(raw):
        return V4_MAPPED_PREFIX + raw if raw and len(raw) == 4 else raw if raw and len(raw) == 16 else None

    def received(row, raw, age):
        return _captured(row) - dt.timedelta(seconds=row[8] + age) if raw and age is not None and row[8] is not None else None

    want = [(r[2], _captured(r), address(r[4]), address(r[5]), received(r, r[4], r[6]), received(r, r[5], r[7])) for r in plain]
    got = cap.decode_captures(segments, rows).select("pd_id", "capture_time", "near_reply_addr", "far_reply_addr",
                                                     "near_reply_recv_time", "far_reply_recv_time").collect()
    assert sorted(map(repr, want)) == sorted(repr(tuple(None if v is None else bytes(v) if isinstance(v, bytearray) else v for v in r)) for r in got)


def test_footers_are_judged_in_order(spark):
    def footer(name, tag="2a", start="2026-03-08T05:00:00+00:00", seconds="900"):
        return name, "mast", tag, start, seconds, None

    segments = spark.createDataFrame([footer("fine"), footer("tag", tag="3z", start="?"), footer("start", start="yesterday", seconds="0"),
                                      footer("zero", seconds="0"), footer("none", seconds=None)], FIE_SEGMENTS)
    status = {r.file_name: r.status for r in cap.segment_manifest(segments).collect()}
    assert status == {"fine": "ok", "tag": "bad_format", "start": "bad_start", "zero": "bad_length", "none": "bad_length"}


def test_windows_round_up_to_whole_seconds(spark):
    segments, rows, plain = _landed(spark)
    located, rnd = cap.rows_in_good_segments(segments, rows).cache(), random.Random(1)
    for _ in range(6):
        low, high = sorted(rnd.uniform(-50, 4 * QUARTER) for _ in range(2))
        start, end = (MIDNIGHT + dt.timedelta(milliseconds=round(x * 1000)) for x in (low, high + 2))
        want = sum(math.ceil(round(low, 3)) <= (_captured(r) - MIDNIGHT).total_seconds() < math.ceil(round(high + 2, 3)) for r in plain)
        assert cap.time_window(located, start.isoformat() + "Z", end.isoformat() + "Z").count() == want
    with pytest.raises(ValueError):
        cap.time_window(located, "2026-03-08T00:20:00Z", "2026-03-08T00:20:00Z")


def test_listed_directives(spark):
    _, rows, plain = _landed(spark)
    wanted = cap.parse_id_list([31], "\n# night shift\n4\n  31\n")
    assert wanted == [4, 31]
    assert cap.keep_directives(rows, wanted).count() == sum(r[2] in wanted for r in plain)
    for inline, text in (([], "\n#\n"), ([-1], ""), ([], "four"), ([1 << 32], None)):
        with pytest.raises(ValueError):
            cap.parse_id_list(inline, text)


def test_samples_hold_whole_directives_and_nest(spark):
    _, rows, plain = _landed(spark)
    size = {pd: sum(r[2] == pd for r in plain) for pd in {r[2] for r in plain}}
    inner = set()
    for percent in (10, 45, 80):
        counts = {r.pd_id: r["count"] for r in cap.sample_directives(rows, percent, "tide").groupBy("pd_id").count().collect()}
        assert all(size[pd] == n for pd, n in counts.items()) and inner <= set(counts)
        inner = set(counts)
    assert 0 < len(inner) < len(size)
    with pytest.raises(ValueError):
        cap.sample_directives(rows, 101)
    with pytest.raises(ValueError):
        cap.sample_directives(rows, 10, ids=[])


def test_slices_are_those_of_a_list(spark):
    segments, rows, plain = _landed(spark, rows=17)
    located, rnd = cap.rows_in_good_segments(segments, rows).cache(), random.Random(3)
    order = [(r[0], r[1]) for r in plain]
    for offset, limit in [(rnd.randrange(80), rnd.choice([-1, 0, rnd.randrange(40)])) for _ in range(5)]:
        want = order[offset:] if limit < 0 else order[offset:offset + limit]
        got = slicing.slice_rows(located, offset, limit).orderBy("ordinal").collect()
        assert [(r.file_name, r.row_index) for r in got] == want
        total = next(r for r in slicing.profile_selection(located, offset, limit).collect() if r.file_name is None)
        assert (total.matching_rows, total.selected_rows, total.selected_files) == (len(order), len(want), len({f for f, _ in want}))


def test_late_and_repeated_rows(spark):
    segments, rows, plain = _landed(spark)
    late = cap.late_rows(cap.rows_in_good_segments(segments, rows)).collect()
    assert sorted(r.seconds_late for r in late) == sorted(r[3] - QUARTER for r in plain if r[3] >= QUARTER)
    again = spark.createDataFrame([(r[0], r[1] + 1000 * k, *r[2:]) for k in range(3) for r in plain[:1]], FIE_ROWS)
    assert [(r.groups, r.extra_rows) for r in cap.duplicate_rows(again).collect()] == [(1, 2)]
