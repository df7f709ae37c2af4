"""Connected components of large undirected graphs with DataFrame operations.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) links every vertex to the
least vertex of its component in O(log^2 n) rounds. Each round is a grouped
minimum and a join; the edge set is checkpointed every round (reliably, in
the session's work folder) so lineage and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplens.session import work_dir

MAX_ROUNDS = 64


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the least vertex of N(u) ∪ {u}."""
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return (d.join(m, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    d = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = d.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = d.join(m, "u")
    out = (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(linked.select("u", F.col("m").alias("v")).distinct()))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a leaf to its component's least vertex.

    That holds when no vertex has two smaller neighbours and no smaller
    endpoint is itself the larger endpoint of another edge.
    """
    d = e.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo"))
    counts = d.agg(F.count(F.lit(1)).alias("edges"), F.count_distinct("hi").alias("leaves")).first()
    if counts.edges != counts.leaves:
        return False
    chained = d.join(d.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi")
    return chained.limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex on an edge; component = least vertex connected to it.

    Edge direction, repeats and self-loops do not matter.
    """
    work_dir(edges.sparkSession)  # registers a checkpoint folder when none is configured
    e = (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
         .filter(F.col("u").isNotNull() & F.col("v").isNotNull()))
    vertices = e.select(F.col("u").alias("vertex")).unionByName(e.select(F.col("v").alias("vertex"))).distinct()
    e = e.filter(F.col("u") != F.col("v")).select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    e = e.distinct().checkpoint()
    vertices = vertices.checkpoint()
    for _ in range(MAX_ROUNDS):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At the fixed point every non-root vertex has exactly one edge, to its root.
    parent = e.select(F.col("u").alias("a"), F.col("v").alias("b"))
    parent = parent.select(F.greatest("a", "b").alias("vertex"), F.least("a", "b").alias("component"))
    parent = parent.groupBy("vertex").agg(F.min("component").alias("component"))
    return (vertices.join(parent, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))


def router_components(fdhs: DataFrame) -> DataFrame:
    """Routers linked near hop -> far hop: component (least address), its size and each degree."""
    work_dir(fdhs.sparkSession)
    edges = (fdhs.filter(F.col("far_addr").isNotNull() & (F.col("far_addr") != F.col("near_addr")))
             .select(F.least("near_addr", "far_addr").alias("src"), F.greatest("near_addr", "far_addr").alias("dst"))
             .distinct().checkpoint())  # built once from the handle table, then reused
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    nbrs = edges.select(F.col("src").alias("address"), F.col("dst").alias("n")).unionByName(
        edges.select(F.col("dst").alias("address"), F.col("src").alias("n")))
    degree = nbrs.groupBy("address").agg(F.count_distinct("n").alias("degree"))
    return (comps.withColumnRenamed("vertex", "address").join(sizes, "component").join(degree, "address")
            .select("address", "component", "size", "degree"))
