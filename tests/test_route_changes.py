"""Unusual numbers of far-hop changes against plain Python, over small invented handle rows."""

import datetime as dt
import random
import statistics
from collections import defaultdict

from hoplens.operators import analytics
from hoplens.schemas import FDH

START = dt.datetime(2027, 3, 1)


def test_a_day_of_unusual_changes_is_flagged(spark):
    rnd, rows = random.Random(9), []
    for handle in range(12):
        for day in range(5):
            for minute in rnd.sample(range(1440), 12):
                restless = handle == 3 and day == 4 or rnd.random() < 0.1
                far = bytes([rnd.randrange(9) if restless else 1]) * 16
                rows.append(("a", 4, bytes([handle]) * 16, b"x" * 16, START + dt.timedelta(days=day, minutes=minute), 7, 3, far))
    handles, days = defaultdict(list), defaultdict(lambda: [0] * 5)
    for row in rows:
        handles[row[2]].append((row[4], row[7]))
    for handle, found in handles.items():
        found.sort()
        for (_, before), (at, far) in zip(found, found[1:]):
            days[handle][(at - START).days] += far != before
    got = analytics.route_changes(spark.createDataFrame(rows, FDH), peer_quantile=0.9).collect()
    assert len(got) == 60
    for r in got:
        counts, day = days[bytes(r.near_addr)], (r.day - START).days
        past = counts[:day]
        # The peers' rate is the least that nine tenths of the day's handles do not exceed.
        peers = sorted(c[day] / 12 for c in days.values())[10]
        assert (r.rows, r.switches, r.history_days) == (12, counts[day], day) and abs(r.peer_rate - peers) < 1e-9
        limit = statistics.mean(past) + 3 * statistics.pstdev(past) if day >= 2 else float("inf")
        assert r.flagged == (counts[day] > limit + 1e-9 and counts[day] / 12 > peers)
    assert {(r.near_addr[0], (r.day - START).days) for r in got if r.flagged} >= {(3, 4)}
