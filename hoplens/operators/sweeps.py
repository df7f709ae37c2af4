"""What whole-path sweeps tell about routes: where they changed, where they split, and which routers they cannot do without.

A sweep probes every TTL up to a destination, for several flows. Each row shows
its near address at its TTL and its far address at the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplens.functions.addresses import is_reply
from hoplens.operators.routing import longest_prefix

TARGET = ["agent_id", "destination_addr"]
PATH = [*TARGET, "flow", "sweep_start"]


def shown_addresses(sweep_rows: DataFrame) -> DataFrame:
    """(path columns, ttl, address): two rows for each sweep row; the address is NULL where no router replied."""
    def hop(ttl: Column, address: str) -> Column:
        real = is_reply(address) & (F.length(address) == 16)
        return F.struct(ttl.cast("int").alias("ttl"), F.when(real, F.col(address)).alias("address"))

    return sweep_rows.select(*PATH, F.inline(F.array(hop(F.col("near_ttl"), "near_addr"), hop(F.col("near_ttl") + 1, "far_addr"))))


def locate_reroutes(sweep_rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Paths that differ from the one before, with the first changed hop, the last common one and its origin network.

    A path's hop is the address shown most often at its TTL, the least of equals.
    Paths are compared at the TTLs at which both have a hop. A path that showed
    no address at all is still the one before the next.
    """
    votes = shown_addresses(sweep_rows).groupBy(*PATH, "ttl", "address").agg(F.count(F.lit(1)).alias("n"))
    hops = votes.groupBy(*PATH, "ttl").agg(F.min(F.when(F.col("address").isNotNull(), F.struct(-F.col("n"), "address"))).alias("best"))
    hop = F.when(F.col("best").isNotNull(), F.struct("ttl", F.col("best.address").alias("address")))
    paths = hops.groupBy(*PATH).agg(F.array_sort(F.collect_list(hop)).alias("hops"))  # one hop per TTL
    before = F.lag("hops").over(Window.partitionBy(*TARGET, "flow").orderBy("sweep_start"))  # one row per sweep
    known = paths.withColumn("before", F.map_from_entries(before)).filter(F.col("before").isNotNull())
    both = F.filter(F.transform("hops", lambda h: F.struct(h["ttl"].alias("ttl"), h["address"].alias("new"), F.try_element_at("before", h["ttl"]).alias("old"))),
                    lambda h: h["old"].isNotNull())
    known = known.select(*PATH, both.alias("both"))
    known = known.withColumn("changed", F.get(F.filter("both", lambda h: h["new"] != h["old"]), F.lit(0))).filter(F.col("changed").isNotNull())
    common = F.filter("both", lambda h: h["ttl"] < F.col("changed.ttl"))
    found = known.select(*PATH, F.col("changed.ttl").alias("changed_ttl"), F.col("changed.old").alias("old_addr"), F.col("changed.new").alias("new_addr"),
                         F.try_element_at(common, F.lit(-1))["new"].alias("last_common_addr"))
    origins = longest_prefix(found.select(F.col("last_common_addr").alias("address")).filter("address is not null"), prefixes)
    return found.join(origins.select(F.col("address").alias("last_common_addr"), "asn"), "last_common_addr", "left").select(
        *PATH, "changed_ttl", "old_addr", "new_addr", "last_common_addr", "asn")


def load_balancers(sweep_rows: DataFrame) -> DataFrame:
    """Where the flows of one sweep split at a router and meet again at another, with the greatest width and length between them.

    Between the two routers, each TTL shows several addresses; the TTLs just
    before and after show one each.
    """
    sweep = [*TARGET, "sweep_start"]
    hops = (shown_addresses(sweep_rows).filter(F.col("address").isNotNull()).select(*sweep, "ttl", "address").distinct()
            .groupBy(*sweep, "ttl").agg(F.count(F.lit(1)).alias("width"), F.min("address").alias("address")))
    by_ttl = Window.partitionBy(*sweep).orderBy("ttl")  # one row per TTL
    hop = F.struct("ttl", "width", "address")
    wide = hops.withColumns({"before": F.lag(hop).over(by_ttl), "after": F.lead(hop).over(by_ttl)}).filter("width > 1")
    runs = (wide.withColumn("run", F.col("ttl") - F.row_number().over(by_ttl)).groupBy(*sweep, "run")
            .agg(F.min("ttl").alias("first"), F.max("ttl").alias("last"), F.max("width").alias("width"), F.count(F.lit(1)).alias("length"),
                 F.min_by("before", "ttl").alias("split"), F.max_by("after", "ttl").alias("join")))
    diamonds = runs.filter("split.width = 1 and split.ttl = first - 1 and join.width = 1 and join.ttl = last + 1")
    return diamonds.groupBy(F.col("split.address").alias("split_addr"), F.col("join.address").alias("join_addr")).agg(
        F.max("width").alias("width"), F.max("length").alias("length"), F.count_distinct("agent_id").alias("agents"),
        F.count_distinct("destination_addr").alias("destinations"), F.count_distinct("sweep_start").alias("sweeps"))


def single_points_of_failure(sweep_rows: DataFrame) -> DataFrame:
    """Per router, the agent-destination pairs that use it, and those of them that no observed path leads around it.

    A path leads around a router if it never shows it but has an answer at every
    TTL at which the pair's paths show it. Paths are counted by the TTLs that
    they have answers at, so a pair's routers meet these few patterns and not
    every path.
    """
    shown = shown_addresses(sweep_rows).filter(F.col("address").isNotNull()).distinct()
    paths = shown.groupBy(*PATH).agg(F.sort_array(F.collect_set("ttl")).alias("answered"), F.collect_set("address").alias("routers"))
    patterns = paths.groupBy(*TARGET, "answered").agg(F.count(F.lit(1)).alias("paths"))
    through = (paths.select(*TARGET, "answered", F.explode("routers").alias("address")).groupBy(*TARGET, "answered", "address")
               .agg(F.count(F.lit(1)).alias("through")))
    used = (shown.filter(F.col("address") != F.col("destination_addr")).groupBy(*TARGET, "address").agg(F.collect_set("ttl").alias("ttls")))
    complete = F.size(F.array_except("ttls", "answered")) == 0
    around = F.sum(F.when(complete, F.col("paths") - F.coalesce("through", F.lit(0))).otherwise(0))
    pairs = (used.join(patterns, TARGET).join(through, [*TARGET, "answered", "address"], "left")
             .groupBy(*TARGET, "address").agg((around == 0).alias("captive")))
    return pairs.groupBy("address").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("captive").alias("captive_pairs"),
        F.count_distinct(F.when(F.col("captive"), F.col("agent_id"))).alias("agents"),
        F.count_distinct(F.when(F.col("captive"), F.col("destination_addr"))).alias("destinations"))
