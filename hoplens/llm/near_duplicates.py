"""Texts with nearly the same five-word shingles, by MinHash values in fixed bands.

Each distinct text is signed with MinHash values, a run of them per tree. All
runs have one length: the longest at which two texts at the least similarity
agree in a whole run of some tree with the target probability. Texts with the
same run in a tree share a node there and are candidates of each other.

Pairs are never written out. A node's texts meet at its hub, the least text in
it; two candidates have at least one hub in common and are compared exactly at
the least such hub, so every pair is verified once. Large hubs are dealt out as
pairs of blocks. Each comparison task returns a row per text: how many links it
has there and what it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplens.llm.text_arrays import mixed, word_hashes
from hoplens.operators.graph import connected_components
from hoplens.session import work_dir

SHINGLE_WORDS = 5
SIMILAR = 0.8
TREES, LONGEST_PREFIX, RECALL = 20, 8, 0.999
#: Texts of a block; a task compares two blocks at most.
BLOCK = 512
_RANDOM = np.random.default_rng(11)
_PLACES = _RANDOM.integers(0, 2 ** 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASHES = _RANDOM.integers(0, 2 ** 63, TREES * LONGEST_PREFIX, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similar: float = SIMILAR, recall: float = RECALL) -> int:
    """The length of all trees' runs: the longest that texts of this similarity share in some tree with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similar ** length) ** TREES < recall:
        length -= 1
    return length


def same_text(text: Column) -> Column:
    """A 64-bit hash of the words, whatever their case and the white space between them."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")))


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All shingle hashes in order, and each text's first (one more entry than texts)."""
    words, first = word_hashes(column)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    hashes = np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        hashes += words[k:k + count] * _PLACES[k]
    sizes = np.maximum(np.diff(first) - SHINGLE_WORDS + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    kept = np.repeat(first[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    return mixed(hashes[kept]), bounds


def _sign(length: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, bounds = _shingles(batch.column("text"))
            filled = np.flatnonzero(np.diff(bounds))
            nodes = np.zeros((len(filled), TREES), dtype=np.uint64)
            starts, at = bounds[filled], 0
            while at < len(filled):  # as many texts at once as the processor's cache holds
                end = max(at + 1, int(np.searchsorted(starts, starts[at] + 16_384)))
                part = shingles[starts[at]:bounds[filled[end - 1] + 1]]
                for tree in range(TREES):
                    for hash_function in _HASHES[tree * LONGEST_PREFIX:tree * LONGEST_PREFIX + length]:
                        least = np.minimum.reduceat(part * hash_function, starts[at:end] - starts[at])
                        nodes[at:end, tree] = mixed(nodes[at:end, tree] + least + np.uint64(tree + 1))
                at = end
            lists = np.zeros(batch.num_rows + 1, dtype=np.int32)
            lists[1:] = np.cumsum((np.diff(bounds) > 0) * TREES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("same"), pa.ListArray.from_arrays(pa.array(lists), pa.array(nodes.ravel().view(np.int64)))],
                ["id", "same", "nodes"])
    return signed


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingles in place of the text."""
    for batch in batches:
        shingles, bounds = _shingles(batch.column("text"))
        sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        rest = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, rest), pa.array(sets, pa.binary())], [*rest, "shingles"])


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))
    sizes = np.diff(edges)
    shared = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = max(1, (1 << 22) // len(sets))  # shingles at once
    common = np.flatnonzero(sizes > 1)
    for at in range(0, len(common), width):
        here = common[at:at + width]
        rows = np.zeros((len(sets), len(here)), dtype=np.float32)
        rows[owner[np.concatenate([np.arange(edges[k], edges[k + 1]) for k in here])], np.repeat(np.arange(len(here)), sizes[here])] = 1
        shared += np.rint(rows @ rows.T).astype(np.int64)
    return shared


def _compare(similar: float):
    def compared(key: tuple, group: pa.Table) -> pa.Table:
        hub, left, right = (part.as_py() for part in key)
        same = group.column("same").to_numpy()
        block = group.column("block").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in group.column("shingles").combine_chunks()]
        sizes = np.array([len(s) for s in sets])
        shared = _shared_counts(sets)
        linked = shared >= similar * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block[None, :]
        hubs = [frozenset(h for h in hs if h < hub) for hs in group.column("hubs").to_pylist()]
        if any(hubs):  # a pair with a lesser common hub is counted there
            for a, b in np.argwhere(np.triu(linked)):
                if hubs[a] and not hubs[a].isdisjoint(hubs[b]):
                    linked[a, b] = linked[b, a] = False
        root = np.arange(len(sets))
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1, initial=len(sets)))
            if (least == root).all():
                break
            root = least
        count = linked.sum(axis=1)
        some = np.flatnonzero(count)
        return pa.table({"same": same[some], "root": same[root[some]], "links": count[some].astype(np.int64)})
    return compared


def _links(documents: DataFrame, signed: DataFrame, similar: float) -> DataFrame:
    """(same, root, links) rows: texts with links, what they are connected to, and parts of their number of links."""
    entries = signed.dropDuplicates(["same"]).select("same", F.explode("nodes").alias("node"))
    hubs = entries.groupBy("node").agg(F.min("same").alias("hub"), F.count("*").alias("texts")).filter("texts > 1")
    meetings = entries.join(hubs, "node").select("same", "hub").distinct().checkpoint()
    blocks = meetings.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # The number of blocks comes along with the hub, so that the large rows below meet no single hub in a join.
    members = meetings.join(blocks, "hub").groupBy("same").agg(F.collect_set("hub").alias("hubs"), F.collect_set(F.struct("hub", "blocks")).alias("dealt"))
    texts = documents.select("same", "text").dropDuplicates(["same"]).join(members, "same")
    sets = texts.select("same", "hubs", "dealt", "text").mapInArrow(
        _sets, "same long, hubs array<long>, dealt array<struct<hub: long, blocks: int>>, shingles binary")
    own = F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int")
    dealt = (sets.select("same", "hubs", "shingles", F.inline("dealt")).withColumn("block", own)
             .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("same", "hubs", "shingles", "block", "hub", F.least("block", "other").alias("left"),
                     F.greatest("block", "other").alias("right")))
    return dealt.groupBy("hub", "left", "right").applyInArrow(_compare(similar), "same long, root long, links long").checkpoint()


def _classes(documents: DataFrame, id_column: str, text: str, similar: float) -> tuple[DataFrame, DataFrame]:
    """(id, same) of every row, and per distinct text its counts and the least ID and text of its class."""
    work_dir(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("id", same_text(F.col("text")).alias("same"), F.lower("text").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = rows.mapInArrow(_sign(prefix_length(similar)), f"id {kind}, same long, nodes array<long>").checkpoint()
    links = _links(rows, signed, similar)
    connected = connected_components(links, "same", "root").withColumnRenamed("vertex", "same")
    texts = (signed.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
             .join(connected, "same", "left")
             .join(links.groupBy("same").agg(F.sum("links").alias("n_links")), "same", "left")
             .withColumn("component", F.coalesce("component", "same")).withColumn("n_links", F.coalesce("n_links", F.lit(0))))
    least = texts.groupBy("component").agg(F.min(F.struct("id", "same")).alias("least"))
    return signed.select("id", "same"), texts.drop("id").join(least, "component")


def group_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """(``id_column``, class_id, n_links, n_copies) for every row.

    Texts with the same words are copies. Different texts whose shingles have a
    Jaccard similarity of ``similar`` or more are linked; ``n_links`` counts a
    text's links to other texts, each once however many copies it has, and
    ``n_copies`` the rows with the text's own words. A class is all that copies
    and links connect; ``class_id`` is the least ID in it. Texts of fewer than
    five words have copies but no links. Null and empty texts are copies of
    each other. Repeated rows stay.
    """
    rows, texts = _classes(documents, id_column, text, similar)
    return rows.join(texts, "same").select(F.col("id").alias(id_column), F.col("least.id").alias("class_id"), "n_links", "n_copies")


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """``documents`` with one row of each class: the one with the least ID. Of repeated rows, one stays."""
    _, texts = _classes(documents, id_column, text, similar)
    kept = texts.select(F.xxhash64("least.id", "least.same").alias("key")).distinct()
    rows = documents.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row"),
                            F.xxhash64(F.col(id_column), same_text(F.col(text))).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
