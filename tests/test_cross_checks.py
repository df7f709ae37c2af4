"""Delays of links, captures per snapshot, probed prefixes and the cutover of systems against plain Python, over small invented rows."""

import datetime as dt
import ipaddress
import random
from collections import defaultdict

from hoplens.operators import delays, fleet
from hoplens.schemas import FIE, PD

START = dt.datetime(2027, 3, 1)
PACKED = ("file_name string, row_index long, probing_directive_id long, near_reply_address binary, far_reply_address binary, "
          "capture_second int, time_deltas long")
MAPPED = b"\x00" * 10 + b"\xff\xff"
ZEROS = (b"\x00" * 16, MAPPED + b"\x00" * 4)


def _wide(address):
    return MAPPED + address if address is not None and len(address) == 4 else address


def _packed(rnd, count):
    addresses = [None, b"\x00" * 4, b"\x00" * 16, bytes([10, 0, 0, 1]), MAPPED + bytes([10, 0, 0, 1]), bytes([10, 0, 0, 2]), b"r" * 16]
    rows = []
    for k in range(count):
        ages = [rnd.choice([63, rnd.randrange(40)]) if rnd.random() < 0.3 else base + rnd.randrange(3) for base in (0, 9, 7, 8, 5)]
        rows.append(("fies-20270301T000000Z-o001.parquet", k, rnd.randrange(8), rnd.choice(addresses), rnd.choice(addresses),
                     rnd.randrange(4 * 86400), sum(a << 6 * i for i, a in enumerate(ages))))
    return rows + rows[:30]


def _fies(rnd, count, addresses, days=4):
    rows = [("2a", rnd.randrange(8), START + dt.timedelta(seconds=rnd.randrange(days * 86400)), None, rnd.choice(addresses), rnd.choice(addresses),
             None, None, None, None) for _ in range(count)]
    return rows + rows[:30]


def _pds(spark, agents, destinations=(b"d" * 16,)):
    return spark.createDataFrame([(k, agent, 6, 17, destinations[k % len(destinations)], 3, 0, 0) for k, agent in enumerate(agents)], PD)


def test_delay_of_links_rises_over_their_least(spark):
    packed = _packed(random.Random(3), 3000)
    agents = {k: "ab"[k % 2] for k in range(6)}  # directives 6 and 7 are unknown
    hours = defaultdict(list)
    for _, _, pd, near, far, second, packed_ages in packed:
        _, near_sent, near_got, far_sent, far_got = ages = [packed_ages >> 6 * i & 63 for i in range(5)]
        if pd in agents and near is not None and far is not None and 63 not in ages[1:] and near_sent >= near_got and far_sent >= far_got:
            hours[(agents[pd], _wide(near), _wide(far)), START + dt.timedelta(hours=second // 3600)].append((near_sent - near_got, far_sent - far_got))
    best = {at: tuple(min(trip[side] for trip in trips) for side in (0, 1)) for at, trips in hours.items()}
    least = {link: tuple(min(trip[side] for (other, _), trip in best.items() if other == link) for side in (0, 1)) for link, _ in best}
    want = {(*link, hour, len(hours[link, hour]), *trip, trip[0] - least[link][0], trip[1] - least[link][1]) for (link, hour), trip in best.items()}
    known = spark.createDataFrame(list(agents.items()), "probing_directive_id long, agent_id string")
    got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in delays.link_delay_rise(spark.createDataFrame(packed, PACKED), known).collect()]
    assert len(got) == len(want) > 500 and set(got) == want


def test_captures_count_for_the_snapshot_before_them(spark):
    rnd = random.Random(4)
    agents = ["a", "a", "b", "b", "c", "d"]  # d has no snapshot; directives 6 and 7 are unknown
    fies = _fies(rnd, 2000, [None, *ZEROS, b"r" * 16])
    edge = START + dt.timedelta(hours=30)
    fies += [("2a", 0, edge + dt.timedelta(seconds=s), None, b"r" * 16, None, None, None, None, None) for s in (-1, 0, 1)]
    times = {"a": [START + dt.timedelta(hours=h) for h in (6, 30, 30.5, 77)], "b": [START - dt.timedelta(days=2)], "c": [START + dt.timedelta(days=9)], "e": [START]}
    states = [("active", "running", None, "healthy"), ("active", "exited", None, "unhealthy"), (None, None, "timeout", "lookup_failed")]
    rows = [(at, agent, f"sha256:{k}", *states[k % 3]) for agent, found in times.items() for k, at in enumerate(found)]
    rows += rows[:1]
    runtime = spark.createDataFrame([r[:6] for r in rows], "snapshot_time timestamp, agent_id string, agent_image_digest string, "
                                                           "agent_service_state string, agent_container_state string, version_error string")
    want = []
    for at, agent, digest, _, _, _, health in rows:
        until = min((t for t in times[agent] if t > at), default=dt.datetime.max)
        here = [f for f in fies if f[1] < len(agents) and agents[f[1]] == agent and at <= f[2] < until]
        want.append((at, agent, health, digest, len(here), *(sum(f[side] not in (None, *ZEROS) for f in here) for side in (4, 5))))
    got = fleet.capture_check(runtime, spark.createDataFrame(fies, FIE), _pds(spark, agents)).collect()
    assert sorted(map(tuple, got)) == sorted(want) and sum(r[4] for r in want) > 900
