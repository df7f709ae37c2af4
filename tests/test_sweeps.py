"""Reroutes, load balancers and single points of failure against plain Python, over small invented sweeps."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from hoplens.operators import sweeps

START = dt.datetime(2027, 3, 1)
NONE = [None, b"\x00" * 16, b"\x00" * 10 + b"\xff\xff" + b"\x00" * 4, b"abcd"]


def _router(k):
    return bytes([240, k]) + b"\x05" * 14


@pytest.fixture(scope="module")
def rows():
    """Paths of up to six hops over few routers; some hops are silent, some sweeps are missing, rows repeat."""
    rnd, found = random.Random(11), []
    for agent in "ab":
        for to in (_router(1), _router(9)):
            for sweep in range(6):
                for flow in range(3):
                    if rnd.random() < 0.85:
                        path = [_router(10), _router(rnd.choice([20, 20, 21])), _router(30 + flow % 2 * (sweep > 1)), _router(rnd.choice([40, 40, 40, 41])), _router(50), to]
                        for ttl in range(1, 6):
                            hops = [path[ttl - 1] if rnd.random() < 0.93 else rnd.choice(NONE), path[ttl] if rnd.random() < 0.93 else rnd.choice(NONE)]
                            found += [(agent, to, flow, START + dt.timedelta(hours=8 * sweep), ttl, *hops)] * rnd.choice([0, 1, 1, 1, 1, 1, 2])
    return found + [("c", _router(1), 0, START, 3, None, None), ("c", _router(1), 0, START, 255, _router(2), _router(3))]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "agent_id string, destination_addr binary, flow int, sweep_start timestamp, near_ttl short, near_addr binary, far_addr binary")


def _shown(rows):
    for *path, ttl, near, far in rows:
        for at, address in ((ttl, near), (ttl + 1, far)):
            yield tuple(path), at, None if address in NONE else address


def _plain(row):
    return tuple(bytes(v) if isinstance(v, bytearray) else v for v in row)


def test_first_changed_hops(spark, rows, table):
    votes = defaultdict(lambda: defaultdict(Counter))
    for path, ttl, address in _shown(rows):
        votes[path][ttl].update([address] if address else [])
    hops = {path: {ttl: min(c, key=lambda a, c=c: (-c[a], a)) for ttl, c in ttls.items() if c} for path, ttls in votes.items()}
    want = set()
    for path, now in hops.items():
        earlier = [p for p in hops if p[:3] == path[:3] and p[3] < path[3]]
        old = hops[max(earlier, key=lambda p: p[3])] if earlier else {}
        both = sorted(now.keys() & old.keys())
        changed = [t for t in both if now[t] != old[t]]
        if changed:
            common = [now[t] for t in both if t < changed[0]]
            last = common[-1] if common else None
            want.add((*path, changed[0], old[changed[0]], now[changed[0]], last, {None: None, _router(10): 64510}.get(last, 64500)))
    prefixes = spark.createDataFrame([("f000::/8", 64500), ("f00a::/16", 64510)], "cidr string, asn long")
    got = sweeps.locate_reroutes(table, prefixes).collect()
    assert set(map(_plain, got)) == want and len(got) == len(want) > 10


def test_splits_that_meet_again(rows, table):
    hops, found = defaultdict(lambda: defaultdict(set)), defaultdict(list)
    for (agent, to, _, sweep), ttl, address in _shown(rows):
        if address:
            hops[agent, to, sweep][ttl].add(address)
    for sweep, ttls in hops.items():
        for first in ttls:
            last = first
            while len(ttls.get(last, ())) > 1:
                last += 1
            if last > first and len(ttls.get(first - 1, ())) == 1 == len(ttls.get(last, ())):
                found[(*ttls[first - 1], *ttls[last])].append((max(len(ttls[t]) for t in range(first, last)), last - first, *sweep))
    want = {(*ends, max(d[0] for d in ds), max(d[1] for d in ds), *(len({d[k] for d in ds}) for k in (2, 3, 4))) for ends, ds in found.items()}
    got = sweeps.load_balancers(table).collect()
    assert set(map(_plain, got)) == want and len(got) == len(want) > 2


def test_routers_without_a_way_around(rows, table):
    paths = defaultdict(lambda: defaultdict(set))
    for path, ttl, address in _shown(rows):
        if address:
            paths[path[:2]][path].add((ttl, address))
    uses = defaultdict(list)
    for pair, shown in paths.items():
        for router in {a for hops in shown.values() for _, a in hops} - {pair[1]}:
            at = {t for hops in shown.values() for t, a in hops if a == router}
            around = any(router not in {a for _, a in hops} and at <= {t for t, _ in hops} for hops in shown.values())
            uses[router].append((pair, not around))
    want = {(router, len(pairs), sum(c for _, c in pairs), len({p[0] for p, c in pairs if c}), len({p[1] for p, c in pairs if c})) for router, pairs in uses.items()}
    got = sweeps.single_points_of_failure(table).collect()
    assert set(map(_plain, got)) == want and len(got) == len(want)
    assert any(0 < w[2] for w in want) and any(w[2] < w[1] for w in want)
