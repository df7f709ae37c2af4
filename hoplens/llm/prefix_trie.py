"""The trie of conversation prefixes: which conversations begin alike, and how many words they share.

A node is a distinct sequence of first turns. It is named by a sum of its
turns' hashes, so each conversation finds the names of its prefixes in one pass.

Totals over subtrees come from tree contraction. Each round rakes all nodes
without children into their parents, then takes nodes with a single child out
of their chains, about a quarter of each chain at once. The number of rounds
thus grows with the logarithm of the number of nodes, also for very long
conversations. Nodes taken out of chains get their totals at the end, in
reverse order, from the child that each was above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplens.operators.ordinals import with_ordinal
from hoplens.session import new_run_dir

#: A conversation's turns are handled in stretches of so many turn numbers.
TURNS_AT_ONCE = 4096
#: Member IDs are joined in stretches of so many IDs.
IDS_AT_ONCE = 4096
WORD = r"[^\x20\x09-\x0D]+"
#: Names of nodes are 128 bits, summed in parts that cannot overflow.
_PARTS = 4
ROOT = "0" * 32


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text): turns numbered from 1 in turn order, null first; ties go by role and text, null as empty."""
    rows = turns.select("conv_id", F.col("turn").alias("_turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.asc_nulls_first("_turn"), "role", "text"]
    numbered = with_ordinal(rows, order, F.coalesce(F.floor(F.col("_turn") / TURNS_AT_ONCE), F.lit(-1 << 62)), "_place", ["conv_id"])
    return numbered.select("conv_id", (F.col("_place") + 1).alias("depth"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, words, last, node, parent) per turn; ``node`` is the name of the turns up to it, ``last`` marks a conversation's end."""
    digest = F.sha2(F.concat_ws(":", "depth", F.octet_length("role"), "role", "text"), 256)
    parts = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(_PARTS)]
    rows = (turns.select("conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), digest.alias("digest"))
            .select("conv_id", "depth", "words", F.floor(F.col("depth") / TURNS_AT_ONCE).alias("stretch"),
                    *[part.alias(f"h{k}") for k, part in enumerate(parts)]))
    stretch = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    rows = rows.select("conv_id", "depth", "words", "stretch", *[F.col(f"h{k}").alias(f"own{k}") for k in range(_PARTS)],
                       *[F.sum(f"h{k}").over(stretch).alias(f"h{k}") for k in range(_PARTS)])
    # What earlier stretches of a conversation add up to; most have one stretch only.
    sums = rows.groupBy("conv_id", "stretch").agg(F.max("depth").alias("end"), *[F.max(f"h{k}").alias(f"s{k}") for k in range(_PARTS)])
    before, whole = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("conv_id")
    sums = sums.select("conv_id", "stretch", F.max("end").over(whole).alias("end"),
                       *[F.coalesce(F.sum(f"s{k}").over(before), F.lit(0)).alias(f"s{k}") for k in range(_PARTS)])
    rows = rows.join(sums, ["conv_id", "stretch"])

    def name(sums: list[Column]) -> Column:
        return F.concat(*[F.lpad(F.hex(s.bitwiseAND(0xFFFFFFFF)), 8, "0") for s in sums])

    totals = [F.col(f"s{k}") + F.col(f"h{k}") for k in range(_PARTS)]
    return rows.select("conv_id", "depth", "words", (F.col("depth") == F.col("end")).alias("last"), name(totals).alias("node"),
                       F.when(F.col("depth") == 1, F.lit(ROOT)).otherwise(name([t - F.col(f"own{k}") for k, t in enumerate(totals)])).alias("parent"))


def _joined_ids(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of the IDs that end at each node, ascending and joined by commas.

    IDs are joined in stretches by many tasks; one task per node then only runs
    through these texts, so its memory does not grow with the node.
    """
    stretches = (ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("stretch"))
                 .agg(F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids")):
                if name != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = name, sha256(ids.as_py().encode())
                else:
                    state.update(b"," + ids.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return (stretches.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
            .mapInArrow(digests, "node string, ends_sha256 string"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, and the sum of each of ``values`` over the node's subtree) for a tree given as (node, parent, values).

    The root's parent is null; there must be no cycles. Values are longs.
    """
    spark, where = tree.sparkSession, new_run_dir(tree.sparkSession, "contraction")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{where}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{where}/{name}")

    def empty(prefix: str) -> list[Column]:
        return [F.lit(0).cast("long").alias(f"{prefix}_{v}") for v in values]

    # "up" is what nodes taken out above a node add to the parent that it now has; "above" is the one taken out
    # in the last round, and "own" what that one has more than the node.
    children = tree.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    first = tree.join(children, "node", "left").select("node", "parent", F.coalesce("children", F.lit(0)).alias("children"),
                                                       F.lit(None).cast("string").alias("above"), F.lit(0).alias("round"), *values, *empty("up"), *empty("own"))
    rounds = [kept(first, "rest0")]
    while not rounds[-1].isEmpty():
        rest, toss = rounds[-1], len(rounds)
        # Rake: nodes without children have their totals, and their parents take them over.
        gone = (rest.groupBy(F.col("parent").alias("node"))
                .agg(F.count_if(F.col("children") == 0).alias("raked"), F.min(F.when(F.col("children") > 0, F.col("node"))).alias("child"),
                     *[F.sum(F.when(F.col("children") == 0, F.col(v) + F.col(f"up_{v}"))).alias(f"more_{v}") for v in values]))
        inner = kept(rest.filter("children > 0").join(gone, "node")
                     .select("node", "parent", (F.col("children") - F.col("raked")).alias("children"), "child",
                             *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values], *[f"up_{v}" for v in values]), f"raked{toss}")

        # Compress: a node with one child leaves its chain if its coin shows heads and the child's tails, so no two neighbours leave at once.
        def heads(node: str, toss: int = toss) -> Column:
            return F.xxhash64(node, F.lit(toss)).bitwiseAND(1) == 1

        leaves = (F.col("children") == 1) & F.col("parent").isNotNull() & heads("node") & ~heads("child")
        taken = inner.filter(leaves).select(F.col("child").alias("node"), F.col("node").alias("above"), F.col("parent").alias("grandparent"),
                                            *[F.col(v).alias(f"taken_{v}") for v in values], *[F.col(f"up_{v}").alias(f"over_{v}") for v in values])
        linked = inner.filter(~leaves).join(taken, "node", "left")
        added = {v: F.coalesce(f"taken_{v}", F.lit(0)) + F.col(f"up_{v}") for v in values}
        rounds.append(kept(linked.select("node", F.coalesce("grandparent", "parent").alias("parent"), "children", "above", F.lit(toss).alias("round"), *values,
                                         *[(added[v] + F.coalesce(f"over_{v}", F.lit(0))).alias(f"up_{v}") for v in values],
                                         *[added[v].alias(f"own_{v}") for v in values]), f"rest{toss}"))
    steps = spark.read.schema(rounds[0].schema).parquet(*[f"{where}/rest{k}" for k in range(len(rounds))])
    totals = kept(steps.filter("children = 0").select("node", *values), "totals")
    known = [f"{where}/totals"]
    for (number,) in sorted(steps.filter("above is not null").select("round").distinct().collect(), reverse=True):
        below = spark.read.schema(totals.schema).parquet(*known).select("node", *[F.col(v).alias(f"below_{v}") for v in values])
        found = rounds[number].filter("above is not null").join(below, "node")
        kept(found.select(F.col("above").alias("node"), *[(F.col(f"own_{v}") + F.col(f"below_{v}")).alias(v) for v in values]), f"found{number}")
        known.append(f"{where}/found{number}")
    return spark.read.schema(totals.schema).parquet(*known)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    Returns conv_id (the least that begins so), depth in turns, parent_conv_id
    (null at the root), n_convs, n_children, n_leaves (prefixes in the subtree
    that nothing continues), saved_tokens (words that need not be handled again
    when shared prefixes are handled once) and ends_sha256 (of the IDs of the
    conversations that end here).

    ``conversations`` (conv_id) may name some without turns. Null roles and texts
    are empty ones, repeated rows are further turns, and rows without a conv_id
    are left out. Without conversations there is no row.
    """
    spark, where = turns.sparkSession, new_run_dir(turns.sparkSession, "trie")
    _prefixes(number_turns(turns.filter(F.col("conv_id").isNotNull()))).write.parquet(f"{where}/prefixes")
    prefixes = spark.read.parquet(f"{where}/prefixes")
    ids = prefixes.filter("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").filter(F.col("conv_id").isNotNull())).distinct()
    starts = ids.join(prefixes.filter("depth = 1").select("conv_id", F.lit(True).alias("begun")), "conv_id", "left")
    starts = starts.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), F.col("begun").isNull().alias("last"),
                           F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"))
    members = prefixes.unionByName(starts)
    nodes = members.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                        F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"))
    nodes.write.parquet(f"{where}/nodes")
    nodes = spark.read.parquet(f"{where}/nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    tree = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtree_totals(tree, ["n_leaves", "saved_tokens"]), "node").join(parents, "parent", "left")
            .join(_joined_ids(members.filter("last").select("node", "conv_id")), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
