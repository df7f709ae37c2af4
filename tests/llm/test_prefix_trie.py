"""Tries of conversation prefixes against plain counting. All chat turns are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from hoplens.llm.prefix_trie import build_trie, subtree_totals


def _expected(turns, others):
    chats = defaultdict(list, {c: [] for c in others if c is not None})
    for conv, turn, role, text in turns:
        if conv is not None:
            chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(chats):
        path = tuple(t[2:] for t in sorted(chats[conv]))
        for k in range(len(path) + 1):
            members[path[:k]].append((conv, k == len(path)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for k in range(len(node) + 1):
            leaves[node[:k]] += node not in children
            saved[node[:k]] += (len(convs) - 1) * words
    return sorted(((convs[0][0], len(n), members[n[:-1]][0][0] if n else None, len(convs), children[n], leaves[n], saved[n],
                    sha256(",".join(str(c) for c, end in convs if end).encode()).hexdigest()) for n, convs in members.items()), key=str)


def test_against_plain_counting(spark):
    rnd = random.Random(8)
    turns = [(conv, k, ("user", "assistant")[k % 2], rnd.choice(["hello there", "tide times?", "high\nwater", ""]))
             for conv in range(60) for k in range(rnd.randrange(6))]
    turns += [(conv, k, "user", "the same long chat") for conv in (9000, 100, 70) for k in range(12)]
    turns += [(71, None, None, "first"), (71, 3, "user", None), (71, 3, "user", None), (71, 3, "assistant", "tie"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumns({"node": F.lit(1), "depth": F.lit("x")})
    others = [0, 1, 2, 3, 800, 801, None]
    got = build_trie(table, spark.createDataFrame([(c,) for c in others], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == _expected(turns, others)


def test_totals_of_a_long_chain_with_twigs(spark):
    parents = {0: None, **{k: k - 1 for k in range(1, 60)}, **{1000 + k: k for k in range(0, 60, 9)}}
    totals = {node: node for node in parents}
    for node in parents:
        above = parents[node]
        while above is not None:
            totals[above] += node
            above = parents[above]
    tree = spark.createDataFrame([(str(n), None if p is None else str(p), n) for n, p in parents.items()], "node string, parent string, value long")
    assert {int(r.node): r.value for r in subtree_totals(tree, ["value"]).collect()} == totals


def test_no_turns(spark):
    assert build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
