"""A Merkle manifest of a dataset: one digest per group of rows and one for all, with a proof for every row.

The digests of a group form a tree over its leaves in order. Builders take
aligned blocks of leaves, each in a task of its own, and append nodes to the
block's log in the order in which they are complete, children before parents.
A node's place in that log follows from the sizes of the subtrees before it, so
proofs read siblings by address and nothing searches or links nodes. The blocks'
top nodes are the leaves of the next layer, up to one node per group; the groups'
nodes in turn are the leaves of the tree that gives the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplens.session import new_run_dir

#: A block has 2 to this power leaves, which one task holds.
BLOCK_LEVELS = 12
#: A step of a proof, from the leaf up: the sibling (null where a node has none) and whether it is on the left.
PROOF = "array<struct<sibling: string, left: boolean>>"
_PROOF_ARROW = pa.list_(pa.struct([("sibling", pa.string()), ("left", pa.bool_())]))


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 in hex of a row's values, each with its length in bytes before it, so that no two rows read the same; ``-`` is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it is the manifest's root only if the row is unchanged."""
    def above(node: Column, step: Column) -> Column:
        sibling = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)
    return F.aggregate(proof, leaf, above)


def address(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree with ``leaves`` leaves holds node ``index`` of a level (leaves are level 0).

    After n leaves, the log holds 2n - (ones in binary n) nodes with full
    subtrees. A node with a full subtree follows its last leaf; at most one node
    of each level has fewer leaves, and these end the log.
    """
    end = (index + 1) << level
    if end <= leaves:
        return 2 * (end - 1) - (end - 1).bit_count() + level
    last_full = (leaves & -leaves).bit_length() - 1  # above this level, the last node is not full
    return 2 * leaves - leaves.bit_count() + level - last_full - 1


def append_nodes(leaves: Sequence[str], levels: int) -> list[str]:
    """The log of a tree: its leaves and all nodes above them up to a level, each written once its children are."""
    log: list[str] = []
    for k, leaf in enumerate(leaves):
        log.append(leaf)
        level, index = 0, k
        while index & 1 and level < levels:  # a right child completes its parent
            level, index = level + 1, index >> 1
            children = [log[address(level - 1, 2 * index + side, len(leaves))] for side in (0, 1)]
            log.append(sha256("".join(children).encode()).hexdigest())
    for level in range(1, levels + 1):
        index = (len(leaves) - 1) >> level
        if (index + 1) << level > len(leaves):
            children = [log[address(level - 1, child, len(leaves))] for child in (2 * index, 2 * index + 1)
                        if child <= (len(leaves) - 1) >> (level - 1)]
            log.append(sha256("".join(children).encode()).hexdigest())
    return log


def siblings(log: Sequence[str], leaf: int, leaves: int, levels: int) -> list[dict]:
    """The proof of a leaf up to the top of its block."""
    steps = []
    for level in range(levels):
        index = leaf >> level
        other = index ^ 1
        exists = other <= (leaves - 1) >> level
        steps.append({"sibling": log[address(level, other, leaves)] if exists else None, "left": bool(index & 1)})
    return steps


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add (place, leaves): each row's place in its tree by ``order``, and the tree's number of leaves.

    Rows are sorted over all tasks at once; a small table of where each tree
    begins in each task turns their positions into places. The sorted rows are
    written, since a second sort might part them differently.
    """
    spark, where = rows.sparkSession, new_run_dir(rows.sparkSession, "leaves")
    rows.write.parquet(f"{where}/found")  # sorting samples its input, which would read and digest all texts twice
    found = spark.read.schema(rows.schema).parquet(f"{where}/found")
    (found.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)).write.parquet(f"{where}/sorted"))
    ordered = spark.read.parquet(f"{where}/sorted")
    runs = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("leaves"))
    return ordered.join(runs, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _layers(leaves: DataFrame, block_levels: int) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Layers of (leaves, logs of their blocks), from the lowest up, and the top of each tree as (tree, digest)."""
    spark, where, layers = leaves.sparkSession, new_run_dir(leaves.sparkSession, "log"), []
    schema = "tree string, block long, leaves long, levels int, log array<string>"

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        total = block.column("leaves")[0].as_py()
        levels = min(block_levels, (total - 1).bit_length())  # the top block ends where one node is left
        return pa.table([[block.column("tree")[0].as_py()], [block.column("block")[0].as_py()], [total], [levels],
                         [append_nodes(block.column("digest").to_pylist(), levels)]],
                        schema=pa.schema([("tree", pa.string()), ("block", pa.int64()), ("leaves", pa.int64()), ("levels", pa.int32()),
                                          ("log", pa.list_(pa.string()))]))

    while True:
        leaves = leaves.withColumn("block", F.shiftright("place", block_levels))
        (leaves.select("tree", "block", "place", "leaves", "digest").groupBy("tree", "block").applyInArrow(build, schema)
         .write.parquet(f"{where}/{len(layers)}"))
        logs = spark.read.schema(schema).parquet(f"{where}/{len(layers)}")
        layers.append((leaves, logs))
        tops = logs.select("tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / (1 << block_levels)).alias("leaves"),
                           F.element_at("log", -1).alias("digest"))  # a block's top node is complete last
        if not (tops.agg(F.max("leaves")).first()[0] or 0) > 1:
            return layers, tops.select("tree", "digest")
        leaves = tops


def _proofs(layers: list[tuple[DataFrame, DataFrame]], above: DataFrame, block_levels: int) -> DataFrame:
    """The lowest layer's leaves with the columns of ``above`` (tree, proof and others), their proofs put before those."""
    extra = [c for c in above.columns if c not in ("tree", "proof")]

    def extract(rows: pa.Table, block: pa.Table) -> pa.Table:
        known = block.to_pylist()[0]
        first = known["block"] << block_levels
        proofs = [siblings(known["log"], place - first, len(rows), known["levels"]) + known["proof"] for place in rows.column("place").to_pylist()]
        rows = rows.drop_columns(["block", "leaves"]).append_column("proof", pa.array(proofs, _PROOF_ARROW))
        for column in extra:
            rows = rows.append_column(column, pa.array([known[column]] * len(rows), pa.string()))
        return rows

    above = above.withColumn("place", F.lit(0).cast("long"))
    for leaves, logs in reversed(layers):
        blocks = logs.join(above.select("tree", F.col("place").alias("block"), "proof", *extra), ["tree", "block"])
        schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name not in ("block", "leaves")]
                           + [f"proof {PROOF}"] + [f"{c} string" for c in extra])
        above = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(extract, schema)
    return above


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str = "leaf", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add (subroot, root, proof) to every row.

    ``leaf`` is the row's :func:`leaf_digest`; ``subroot`` is the top of the tree
    of its ``group``, and ``proof`` leads from the leaf over the subroot to the
    root. Leaves go by ``order``, rows that tie by leaf; groups go by the bytes
    of their names. Null is the first in both. A node without a sibling is
    digested alone. A block has 2 to the power ``block_levels`` leaves. An empty table has no root and gives no row.
    """
    names = [f"column{k}" for k in range(len(rows.columns))]  # so that no name can clash
    named = dict(zip(rows.columns, names))
    leaves = rows.toDF(*names).withColumn("digest", F.col(named[leaf]))
    leaves = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(named[group]).cast("string")), F.lit("")))
    layers, subroots = _layers(_numbered(leaves, [named[order], "digest"]), block_levels)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    over, root = _layers(_numbered(groups, ["name"]), block_levels)
    top = root.select("tree", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    subtrees = _proofs(over, top, block_levels).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _proofs(layers, subtrees, block_levels).select(*[F.col(new).alias(old) for old, new in named.items()], "subroot", "root", "proof")
