"""Per-handle switches, runs, gaps and flaps against a sequential scan of made-up handle rows."""

import datetime as dt
import random

from hoplens.operators import analytics
from hoplens.operators import handles as fdh

SCHEMA = ("agent_id string, ip_version short, near_addr binary, destination_addr binary, capture_time timestamp, "
          "pd_id long, near_ttl short, far_addr binary")


def _rows():
    rnd = random.Random(42)
    rows = []
    t0 = dt.datetime(2026, 10, 1)
    for h in range(4):
        near, dest = bytes([h] * 16), bytes([100 + h] * 16)
        for _ in range(rnd.randrange(20, 60)):
            t = t0 + dt.timedelta(seconds=rnd.choice([rnd.randrange(0, 4 * 86400), rnd.randrange(0, 7200)]))
            far = rnd.choice([None, b"\x01" * 16, b"\x02" * 16])
            rows.append(("a", 4, near, dest, t, rnd.choice([1, 2]), 5, far))
    rows += rows[:3]  # repeated rows stay separate rows
    return rows


def _ordered(rows):
    handles = {}
    for r in rows:
        handles.setdefault(r[:4], []).append(r)
    for k in handles:
        handles[k].sort(key=lambda r: (r[4], r[5], (r[7] is not None, r[7] or b"")))
    return handles


def test_switches_runs_gaps_flaps(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    handles = _ordered(rows)
    sw = {tuple(r[:4]): r for r in fdh.far_switches(df).collect()}
    runs = {}
    for r in fdh.far_runs(df).collect():
        runs.setdefault(tuple(r[:4]), []).append((r.run_index, r.far_addr, r.run_start, r.run_end, r.rows))
    gaps = {}
    for r in fdh.capture_gaps(df, 10800).collect():
        gaps.setdefault(tuple(r[:4]), []).append((r.gap_start, r.gap_end, r.gap_seconds))
    flaps = {tuple(r[:4]): r.flaps for r in analytics.route_flaps(df, 21600).collect()}
    summary = analytics.flap_summary_per_agent(df, 21600).collect()
    assert [(r.agent_id, r.fdhs, r.switching_fdhs, r.flapping_fdhs) for r in summary] == [
        ("a", len(handles), sum(1 for r in sw.values() if r.switches > 0), len(flaps))]
    for key, seq in handles.items():
        fars = [r[7] for r in seq]
        switches = sum(1 for a, b in zip(fars, fars[1:]) if a != b)
        s = sw[key]
        assert (s.rows, s.switches, s.distinct_far) == (len(seq), switches, len({f for f in fars if f is not None}))
        want_runs, start = [], 0
        for i in range(1, len(seq) + 1):
            if i == len(seq) or fars[i] != fars[start]:
                want_runs.append((len(want_runs), fars[start], seq[start][4], seq[i - 1][4], i - start))
                start = i
        got_runs = [(i, None if f is None else bytes(f), a, b, n) for i, f, a, b, n in sorted(runs[key])]
        assert got_runs == want_runs
        times = sorted({r[4] for r in seq})
        want_gaps = [(a, b, int((b - a).total_seconds())) for a, b in zip(times, times[1:])
                     if (b - a).total_seconds() > 10800]
        assert sorted(gaps.get(key, [])) == want_gaps
        want_flaps = sum(1 for i in range(2, len(seq))
                         if fars[i] is not None and fars[i - 1] is not None and fars[i - 2] is not None
                         and fars[i] == fars[i - 2] != fars[i - 1]
                         and (seq[i][4] - seq[i - 2][4]).total_seconds() <= 21600)
        assert flaps.get(key, 0) == want_flaps


def test_switches_and_gaps_on_the_tables(spark, data_root):
    import os

    from hoplens.plans import inputs
    d = os.path.join(data_root, "sf0.01")
    df = inputs.fdhs(spark, d)
    rows = [tuple(r) for r in df.collect()]
    rows = [(a, b, bytes(c), bytes(e), t, p, n, None if f is None else bytes(f)) for a, b, c, e, t, p, n, f in rows]
    handles = _ordered(rows)
    sw = {(r[0], r[1], bytes(r[2]), bytes(r[3])): (r.rows, r.switches) for r in fdh.far_switches(df).collect()}
    gaps = {}
    for r in fdh.capture_gaps(df, 10800).collect():
        gaps[(r[0], r[1], bytes(r[2]), bytes(r[3]))] = gaps.get((r[0], r[1], bytes(r[2]), bytes(r[3])), 0) + 1
    for key, seq in handles.items():
        fars = [r[7] for r in seq]
        assert sw[key] == (len(seq), sum(1 for a, b in zip(fars, fars[1:]) if a != b))
        times = sorted({r[4] for r in seq})
        assert gaps.get(key, 0) == sum(1 for a, b in zip(times, times[1:]) if (b - a).total_seconds() > 10800)
