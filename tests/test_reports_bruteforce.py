"""Reports over captures, handles and events against plain counting of the same rows."""

import hashlib
import ipaddress
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hoplens.operators import eventlog
from hoplens.operators import handles as handle_reports
from hoplens.plans import inputs
from hoplens.plans import queries as q
from hoplens.sources import landed

SILENT = (None, bytes(16), bytes(10) + b"\xff\xff" + bytes(4))


def _bytes(value):
    return None if value is None else bytes(value)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    found = os.path.join(data_root, request.param)
    if not os.path.isdir(found):
        pytest.skip(f"no {request.param} tables")
    return found


@pytest.fixture(scope="module")
def fies(spark, folder):
    return [(r.pd_id, r.capture_time, _bytes(r.near_reply_addr) not in SILENT, _bytes(r.far_reply_addr) not in SILENT)
            for r in inputs.fies(spark, folder).collect()]


@pytest.fixture(scope="module")
def pds(spark, folder):
    return {r.pd_id: r for r in inputs.pds(spark, folder).collect()}


@pytest.fixture(scope="module")
def handles(spark, folder):
    return inputs.fdhs(spark, folder).collect()


def _same(got, want):
    got = [tuple(_bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got.collect()]
    assert len(got) == len(want) and set(got) == set(want)


def test_answers_to_unknown_directives(spark, folder, fies, pds):
    times = defaultdict(list)
    for pd_id, at, near, _ in fies:
        if near and pd_id not in pds:
            times[pd_id].append(at)
    _same(q.orphan_fies(spark, folder), [(k, len(v), min(v), max(v)) for k, v in times.items()])


def test_silent_directives(spark, folder, fies, pds):
    captured, answered = {f[0] for f in fies}, {f[0] for f in fies if f[2]}
    want = defaultdict(lambda: [0, 0, 0])
    for pd_id, pd in pds.items():
        row = want[pd.agent_id, pd.protocol]
        for k, counts in enumerate((True, pd_id not in answered, pd_id not in captured)):
            row[k] += counts
    _same(q.silent_directives(spark, folder), [(*k, *v) for k, v in want.items()])


def test_reply_rates(spark, folder, fies, pds):
    replies = defaultdict(list)
    for pd_id, _, near, far in fies:
        if pd_id in pds:
            replies[pds[pd_id].ip_version, pds[pd_id].protocol, pds[pd_id].near_ttl].append((near, far))
    _same(q.reply_rate_by_ttl(spark, folder),
          [(*k, len(v), sum(n for n, _ in v) / len(v), sum(f for _, f in v) / len(v)) for k, v in replies.items()])


def test_handles_per_agent_hop_and_day(spark, folder, handles):
    agents, hops, days = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in handles:
        agents[r.agent_id].append(r)
        hops[_bytes(r.near_addr)].append(r)
        days[r.pd_id, r.agent_id, r.capture_time.date()].append(r)

    def distinct(rows, *columns):
        return len({tuple(_bytes(r[c]) if c.endswith("addr") else r[c] for c in columns) for r in rows})

    silent = {agent: sum(r.far_addr is None for r in rows) for agent, rows in agents.items()}
    _same(q.far_silence_per_agent(spark, folder), [(a, distinct(rows, "ip_version", "near_addr", "destination_addr"), len(rows), silent[a], silent[a] / len(rows))
                                                   for a, rows in agents.items()])
    _same(q.near_addr_sharing(spark, folder), [(hop, distinct(rows, "agent_id"), distinct(rows, "destination_addr"), len(rows), distinct(rows, "pd_id"))
                                               for hop, rows in hops.items() if distinct(rows, "agent_id") > 1])
    got = {(r.pd_id, r.agent_id, r.day.date()): (r.rows, r.near_hops, r.far_hops) for r in q.directive_yield(spark, folder).collect()}
    assert got == {k: (len(rows), distinct(rows, "near_addr"), distinct([r for r in rows if r.far_addr is not None], "far_addr")) for k, rows in days.items()}


def test_router_components(spark, folder, handles):
    near = defaultdict(set)
    for r in handles:
        if r.far_addr is not None and r.far_addr != r.near_addr:
            near[_bytes(r.near_addr)].add(_bytes(r.far_addr))
            near[_bytes(r.far_addr)].add(_bytes(r.near_addr))
    want, seen = [], set()
    for start in near:
        if start not in seen:
            piece, new = {start}, [start]
            while new:
                new = list({n for v in new for n in near[v]} - piece)
                piece.update(new)
            seen |= piece
            want += [(v, min(piece), len(piece), len(near[v])) for v in piece]
    _same(q.router_graph_components(spark, folder), want)


def test_agents_of_the_connection_log(spark, folder):
    history = inputs.connection_history(spark, folder).collect()
    logged = set()
    for r in landed.event_lines(spark, folder).collect():
        try:
            event = json.loads(r.line)
        except (TypeError, ValueError):
            continue
        if isinstance(event, dict) and event.get("type") == "AgentDisconnectedEvent":
            logged.add(event["agent_id"])
    times = defaultdict(list)
    for r in history:
        times[r.agent_id].append(r.event_time)
    assert logged <= set(times)
    _same(q.connected_agents(spark, folder), [(agent, len(v), min(v), max(v)) for agent, v in times.items()])


def test_estimates_are_close(spark, folder, handles, pds):
    days, delays = defaultdict(list), defaultdict(list)
    for r in handles:
        days[r.agent_id, r.capture_time.date()].append(_bytes(r.near_addr))
    got = {(r.agent_id, r.day.date()): r for r in q.approx_distinct_near_per_agent(spark, folder).collect()}
    assert set(got) == set(days)
    for key, hops in days.items():
        exact = len(set(hops))
        assert got[key].rows == len(hops) and abs(got[key].near_estimate - exact) <= (0.1 * exact if exact >= 100 else 0)
    for r in inputs.fies(spark, folder).collect():
        if r.pd_id in pds and r.near_reply_recv_time is not None:
            delays[pds[r.pd_id].agent_id].append((r.capture_time - r.near_reply_recv_time).total_seconds())
    got = {r.agent_id: r for r in q.approx_reply_delay_quantiles(spark, folder).collect()}
    assert set(got) == set(delays)
    for agent, known in delays.items():
        assert got[agent].samples == len(known)
        for share, value in ((0.5, got[agent].p50), (0.9, got[agent].p90), (0.99, got[agent].p99)):
            below, up_to = sum(d < value for d in known), sum(d <= value for d in known)
            assert below - 1 - 0.01 * len(known) <= share * len(known) <= up_to + 0.01 * len(known)


def test_probe_order(spark, folder):
    def place(r):
        address = ipaddress.IPv6Address(_bytes(r.destination_addr))
        digest = hashlib.md5(f"{r.agent_id}:{address.ipv4_mapped or address}".encode()).hexdigest()
        return r.near_ttl, int(digest[:15], 16), r.probing_directive_id

    directives = eventlog.first_directives(eventlog.bulk_directives(landed.event_lines(spark, folder))).collect()
    _same(q.order_pds(spark, folder), [(r.probing_directive_id, rank) for rank, r in enumerate(sorted(directives, key=place))])


def test_twin_hops(spark, folder):
    """Addresses cut to their last digit and times to the day, so that hops of twins agree now and then."""
    coarse = inputs.fdhs(spark, folder).withColumn("capture_time", F.date_trunc("day", "capture_time"))
    for column in ("near_addr", "far_addr"):
        coarse = coarse.withColumn(column, F.encode(F.substring(F.hex(column), 32, 1), "UTF-8"))
    near, far, pds = defaultdict(set), defaultdict(set), inputs.pds(spark, folder)
    for r in coarse.collect():
        key = r.pd_id, r.capture_time.replace(minute=0, second=0, microsecond=0)
        near[key].add(_bytes(r.near_addr))
        far[key].update({_bytes(r.far_addr)} - {None})
    hours, targets = defaultdict(set), defaultdict(list)
    for pd_id, hour in near:
        hours[pd_id].add(hour)
    for pd in pds.collect():
        targets[pd.agent_id, _bytes(pd.destination_addr), pd.near_ttl].append(pd.pd_id)
    want = []
    for (agent, destination, ttl), lower in targets.items():
        for a in lower:
            for b in targets.get((agent, destination, ttl + 1), ()):
                common = hours[a] & hours[b]
                if common:
                    want.append((a, b, agent, destination, len(common), sum(bool(far[a, h] & near[b, h]) for h in common)))
    assert any(row[-1] for row in want)
    _same(handle_reports.twin_hop_agreement(coarse, pds), want)
