"""Paths, their stability and delay trends against plain Python, over small invented captures."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from hoplens.operators import delays
from hoplens.schemas import FIE, PD

START = dt.datetime(2027, 3, 1)


@pytest.fixture(scope="module")
def fdhs():
    """Few agents, destinations and routers over days with gaps; rows repeat, and far hops may be silent."""
    rnd = random.Random(21)
    routers = [bytes([k]) * 16 for k in (1, 2, 3, 130, 200)]
    rows = []
    for _ in range(1500):
        day = rnd.choice([0, 1, 4, 5, 9])
        rows.append((rnd.choice("ab"), 4, rnd.choice(routers), rnd.choice([b"x" * 16, b"y" * 16, b"z" * 16]),
                     START + dt.timedelta(days=day, seconds=rnd.randrange(86400)), 1, rnd.choice([1, 2, 3, 7, 8, 255]), rnd.choice([*routers, None])))
    return rows + rows[:50]


def test_delay_trend_has_exact_medians(spark):
    rnd = random.Random(3)
    rows, by_agent = [], defaultdict(list)
    for _ in range(900):
        pd, at = rnd.randrange(6), START + dt.timedelta(days=rnd.choice([0, 1, 3]), hours=rnd.randrange(5), seconds=rnd.randrange(3600))
        delay = rnd.choice([0, 1, 2, 3, 9, 255, None])
        rows.append(("2a", pd, at, 1, None, None, None, None if delay is None else at - dt.timedelta(seconds=delay), None, None))
        if delay is not None and pd < 5:
            by_agent["ab"[pd % 2]].append((at, delay))
    want = set()
    for agent, found in by_agent.items():
        for hour in {at.replace(minute=0, second=0) for at, _ in found}:
            now = [d for at, d in found if at.replace(minute=0, second=0) == hour]
            past = [d for at, d in found if at.date() < hour.date()]
            want.add((agent, hour, len(now), median(now), median(past) if past else None, median(now) - median(past) if past else None))
    pds = spark.createDataFrame([(k, "ab"[k % 2], 4, 1, b"x" * 16, 3, 0, 0) for k in range(5)], PD)
    got = delays.reply_delay_trend(spark.createDataFrame(rows, FIE), pds).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
