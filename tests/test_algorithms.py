"""Distributed building blocks checked against brute force on small built inputs."""

import random

from pyspark.sql import functions as F

from hoplens.functions.addresses import mask_bits
from hoplens.operators import cover, graph
from hoplens.operators.ordinals import with_ordinal
from hoplens.operators.sequences import with_previous


def test_ordinal_matches_enumeration(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.randrange(0, 50)) for _ in range(400)]
    df = spark.createDataFrame(rows, "f string, p long").repartition(7)
    got = with_ordinal(df, [F.col("f"), F.col("p")], bucket=F.struct("f", F.floor(F.col("p") / 8)), name="o")
    out = sorted((r.o, r.f, r.p) for r in got.collect())
    assert [o for o, _, _ in out] == list(range(len(rows)))
    assert [(f, p) for _, f, p in out] == sorted(rows)


def test_previous_row_matches_sequential_scan(spark):
    rnd = random.Random(3)
    rows = [("k" + str(rnd.randrange(3)), rnd.randrange(0, 10_000), rnd.choice([None, 1, 2])) for _ in range(500)]
    rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
    df = spark.createDataFrame(rows, "k string, t long, v int")
    got = with_previous(df, ["k"], [F.col("t")], ["v", "t"], F.floor(F.col("t") / 1000))
    seen = {(r.k, r.t): (r.has_prev, r.prev_t, r.prev_v) for r in got.collect()}
    for k in {r[0] for r in rows}:
        series = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, v) in enumerate(series):
            want = (False, None, None) if i == 0 else (True, series[i - 1][0], series[i - 1][1])
            assert seen[(k, t)] == want
    nxt = with_previous(df, ["k"], [F.col("t")], ["t"], F.floor(F.col("t") / 1000), prefix="next_", reverse=True)
    for r in nxt.collect():
        later = [t for kk, t, _ in rows if kk == r.k and t > r.t]
        assert r.next_t == (min(later) if later else None)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in parent if find(u) == find(v)) for v in parent}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(70)] + [(100 + i, 101 + i) for i in range(30)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in graph.connected_components(df).collect()}
    assert got == _components(edges)


def _greedy(sets):
    covered, picks = set(), []
    while True:
        best = max(sets, key=lambda p: (len(sets[p] - covered), -p))
        gain = len(sets[best] - covered)
        if gain == 0:
            return picks
        covered |= sets[best]
        picks.append((best, gain))


def test_greedy_cover_matches_sequential_greedy(spark):
    rnd = random.Random(5)
    occ = []
    for pid in range(1, 80):
        dest = bytes([rnd.randrange(6)] * 16)
        for _ in range(rnd.randrange(1, 5)):
            near = None if rnd.random() < 0.2 else bytes([rnd.randrange(8)] * 16)
            occ.append((near, dest, pid, 1, 0))
    df = spark.createDataFrame(occ, "near_address binary, destination_address binary, probing_directive_id long, "
                                    "occurrences long, far_replies long")
    sets = {}
    for near, dest, pid, _, _ in occ:
        sets.setdefault(pid, set()).add((near, dest))
    want = _greedy(sets)
    got = [(r.probing_directive_id, r.new_fdhs) for r in cover.greedy_cover(df).orderBy("round").collect()]
    assert got == want
    assert sum(g for _, g in got) == len(set().union(*sets.values()))
    assert cover.greedy_cover(df.limit(0)).count() == 0


def test_greedy_cover_with_a_directive_that_spans_destinations(spark):
    # Directive 9 competes with all others, so each pick changes what the next one gains.
    sets = {9: {(bytes([n]) * 4, bytes([d]) * 4) for n in range(3) for d in range(4)}}
    sets |= {k: {(bytes([n]) * 4, bytes([k % 4]) * 4) for n in range(k % 3, 5)} for k in range(1, 9)}
    df = spark.createDataFrame([(*handle, pid) for pid, handles in sets.items() for handle in handles],
                               "near_address binary, destination_address binary, probing_directive_id long")
    got = [(r.probing_directive_id, r.new_fdhs) for r in cover.greedy_cover(df).orderBy("round").collect()]
    assert got == _greedy(sets)


def test_cover_is_complete(spark):
    occ = spark.createDataFrame([
        (None, b"d" * 16, 1, 3, 0), (b"n" * 16, b"d" * 16, 1, 1, 1), (b"n" * 16, b"d" * 16, 2, 5, 0),
        (b"m" * 16, b"e" * 16, 3, 2, 2)],
        "near_address binary, destination_address binary, probing_directive_id long, occurrences long, far_replies long")
    dirs = occ.select("probing_directive_id").distinct().select(
        "probing_directive_id", F.lit("a").alias("agent_id"), F.lit(6).cast("short").alias("ip_version"),
        F.lit(58).cast("short").alias("protocol"), F.lit(b"d" * 16).alias("destination_addr"),
        F.lit(3).cast("short").alias("near_ttl"))
    chosen = cover.select_cover(occ, dirs)
    got = {r.probing_directive_id: (r.covered_fdhs, r.likely_null_near) for r in chosen.collect()}
    assert got == {1: (1, 1), 2: (1, 0), 3: (1, 0)}
    check = cover.verify_cover(occ, chosen).first()
    assert check.complete and check.fdhs == 3


def test_mask_bits(spark):
    df = spark.createDataFrame([(bytes(range(16)), b) for b in (0, 7, 8, 13, 100, 128)], "a binary, b int")
    for r in df.select("b", mask_bits("a", "b").alias("m")).collect():
        n = int.from_bytes(bytes(range(16)), "big")
        mask = ((1 << r.b) - 1) << (128 - r.b) if r.b else 0
        assert int.from_bytes(r.m, "big") == n & mask
