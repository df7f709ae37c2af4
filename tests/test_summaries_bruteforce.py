"""Aggregates recomputed in plain Python from the rows they summarize, and a held-out model check."""

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hoplens.operators import cover, fleet
from hoplens.operators import handles as fdh
from hoplens.plans import inputs
from hoplens.plans import queries as q


def _folder(data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables beside the scale folders")
    return d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_health_and_rollout(spark, data_root, folder):
    sf001 = _folder(data_root, folder)
    runtime = inputs.agent_runtime(spark, sf001).collect()
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in runtime:
        cls = ("lookup_failed" if r.version_error is not None and r.agent_service_state is None else
               "healthy" if r.agent_service_state == "active" and r.agent_container_state == "running" else
               "unhealthy")
        w = want[(r.snapshot_time, r.agent_image)]
        w[0] += 1
        w[["healthy", "unhealthy", "lookup_failed"].index(cls) + 1] += 1
    got = {(r.snapshot_time, r.agent_image): [r.agents, r.healthy, r.unhealthy, r.lookup_failed]
           for r in fleet.fleet_health(spark.createDataFrame(runtime)).collect()}
    assert got == dict(want)
    series = defaultdict(list)
    for r in sorted(runtime, key=lambda r: r.snapshot_time):
        if r.agent_image_digest is not None:
            series[r.agent_id].append(r)
    want_roll = set()
    for agent, rows in series.items():
        prev = None
        for r in rows:
            if r.agent_image_digest != prev:
                want_roll.add((r.snapshot_time, agent, prev, r.agent_image_digest))
            prev = r.agent_image_digest
    got_roll = {(r.snapshot_time, r.agent_id, r.previous_digest, r.digest)
                for r in fleet.image_rollout(spark.createDataFrame(runtime)).collect()}
    assert got_roll == want_roll


def test_cover_summary(spark, sf001):
    chosen = inputs.cover(spark, sf001).collect()
    all_ids = {r.probing_directive_id for r in inputs.event_bulk(spark, sf001).collect()}
    s = q.summarize_cover(spark, sf001).first()
    pct = float((Decimal(100 * len(chosen)) / Decimal(len(all_ids))).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert (s.selected_pds, s.all_pds, s.selected_pct) == (len(chosen), len(all_ids), pct)
    assert s.covered_fdhs == sum(r.covered_fdhs for r in chosen)
    assert s.likely_null_near_pds == sum(1 for r in chosen if r.likely_null_near == 1)
    per_agent = Counter(r.agent_id for r in chosen)
    assert {r.agent_id: r.selected_pds for r in cover.cover_per_agent(spark.createDataFrame(chosen)).collect()} == per_agent


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_handle_summaries(spark, data_root, folder):
    sf001 = _folder(data_root, folder)
    rows = inputs.fdhs(spark, sf001).collect()
    s = fdh.summarize_fdhs(spark.createDataFrame(rows)).first()
    handles = {(r.agent_id, r.ip_version, bytes(r.near_addr), bytes(r.destination_addr)) for r in rows}
    assert (s.rows, s.rows_without_far, s.fdhs, s.agents) == (
        len(rows), sum(1 for r in rows if r.far_addr is None), len(handles), len({r.agent_id for r in rows}))
    approx = fdh.summarize_fdhs(spark.createDataFrame(rows), exact=False).first()
    assert abs(approx.fdhs_estimate - len(handles)) <= 0.1 * len(handles)


def test_far_reply_model_beats_the_global_rate_on_held_out_day(spark, sf001):
    model = [r for r in q.far_reply_model(spark, sf001).collect() if r.holdout_captures and r.train_captures]
    assert model
    train = sum(r.train_far_rate * r.train_captures for r in model) / sum(r.train_captures for r in model)
    weight = sum(r.holdout_captures for r in model)
    err_model = sum(abs(r.predicted_far_rate - r.holdout_far_rate) * r.holdout_captures for r in model) / weight
    err_global = sum(abs(train - r.holdout_far_rate) * r.holdout_captures for r in model) / weight
    assert err_model <= err_global


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_greedy_cover_on_the_tables(spark, data_root, folder):
    d = _folder(data_root, folder)
    sets = {}
    for r in q.handle_occurrences(spark, d).collect():
        sets.setdefault(r.probing_directive_id, set()).add((r.near_address, r.destination_address))
    covered, want = set(), []
    remaining = dict(sets)
    while True:
        best = max(remaining, key=lambda p: (len(remaining[p] - covered), -p), default=None)
        if best is None or not remaining[best] - covered:
            break
        want.append((best, len(remaining[best] - covered)))
        covered |= remaining.pop(best)
    got = [(r.probing_directive_id, r.new_fdhs) for r in q.greedy_probe_cover(spark, d).orderBy("round").collect()]
    assert got == want
