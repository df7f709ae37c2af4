"""Merkle manifests against trees built level by level, over small invented tables."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hoplens.llm import merkle


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def _steps(levels, index):
    out = []
    for level in levels[:-1]:
        out.append((level[index ^ 1] if index ^ 1 < len(level) else None, bool(index & 1)))
        index >>= 1
    return out


@pytest.mark.parametrize("extra_levels", [0, 3])
def test_log_holds_every_node_at_its_address(extra_levels):
    for count in range(1, 70):
        levels = _tree([str(k) for k in range(count)])
        for _ in range(extra_levels):
            levels.append([_digest(*levels[-1])])
        log = merkle.append_nodes(levels[0], len(levels) - 1)
        assert len(log) == sum(map(len, levels))
        assert all(log[merkle.address(h, k, count)] == node for h, level in enumerate(levels) for k, node in enumerate(level))


def test_proofs_over_several_layers(spark):
    sizes = {None: 3, "": 1, "a": 70, "b": 16, "Z": 17, "é": 4}  # blocks of 4 leaves give up to four layers
    rows = [(k if k else None, group, f"text {k}") for group, size in sizes.items() for k in range(size)] + [(5, "a", "text 5"), (5, "a", "other")]
    table = spark.createDataFrame(rows, "tree long, `group` string, digest string").withColumns({"place": F.lit(1), "root_": F.lit("x")})
    leaves = table.withColumn("leaf", merkle.leaf_digest("tree", "group", "digest"))
    got = merkle.prove_rows(leaves, "group", "tree", block_levels=2)
    assert got.columns == leaves.columns + ["subroot", "root", "proof"]

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, _digest(*map(field, row))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {name: _tree([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    over = _tree([trees[name][-1][0] for name in names])
    want = {(name, leaf): (trees[name][-1][0], over[-1][0], _steps(trees[name], k) + _steps(over, names.index(name)))
            for name in names for k, leaf in enumerate(trees[name][0])}
    found = got.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn("wrong", merkle.fold(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert len(found) == len(rows)
    for row in found:
        subroot, root, steps = want[row.group, row.leaf]
        assert (row.subroot, row.root, row.folded) == (subroot, root, root) and row.wrong != root
        assert [tuple(step) for step in row.proof] == steps or (row.tree, row.digest) == (5, "text 5")  # equal rows have two places


def test_no_rows(spark):
    assert merkle.prove_rows(spark.createDataFrame([], "doc_id long, lang string, leaf string"), "lang", "doc_id").count() == 0
