"""Probe covers: a small set of directives that still yields every observed handle.

The older system's handle has no agent: ``(near_address, destination_address)``,
where a NULL near address (a silent near hop) is a handle of its own.
:func:`select_cover` keeps, per handle, the directive with the most
occurrences (then any far reply, then a hash of its ID) — one grouped
aggregation. :func:`greedy_cover` runs classic greedy set cover exactly, many
picks at a time: a directive that outranks all others it shares an uncovered
handle with (by gain, then lower ID) is picked at once, because theirs can only
shrink before its turn. Sorted by (gain desc, ID asc), the picks are in the order
in which one-by-one greedy makes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplens.functions.addresses import to16
from hoplens.functions.hashing import md5_60
from hoplens.operators.ordinals import with_ordinal
from hoplens.session import work_dir

HANDLE = ["near_address", "destination_address"]


def handle_occurrences(packed: DataFrame, directives: DataFrame) -> DataFrame:
    """Occurrences and far replies per (near, destination, directive); NULL near is a group."""
    fies = packed.select("probing_directive_id", to16("near_reply_address").alias("near_address"),
                         to16("far_reply_address").alias("far_address"))
    dirs = directives.select("probing_directive_id", F.col("destination_addr").alias("destination_address"))
    joined = fies.join(dirs, "probing_directive_id", "inner")
    return joined.groupBy(*HANDLE, "probing_directive_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("far_address").isNotNull()).alias("far_replies"))


def select_cover(occurrences: DataFrame, first_dirs: DataFrame) -> DataFrame:
    """One row per directive that wins at least one handle, with its directive columns,
    the handles it wins and whether one of them has a silent near hop."""
    key = F.struct(F.col("occurrences"), F.col("far_replies") > 0,
                   md5_60(F.col("probing_directive_id").cast("string")))
    winners = occurrences.groupBy(*HANDLE).agg(F.max_by("probing_directive_id", key).alias("probing_directive_id"))
    per_pd = winners.groupBy("probing_directive_id").agg(
        F.count(F.lit(1)).alias("covered_fdhs"),
        F.max(F.col("near_address").isNull().cast("short")).alias("likely_null_near"))
    d = first_dirs.select("probing_directive_id", "agent_id", "ip_version", "protocol",
                          F.col("destination_addr").alias("destination_address"), "near_ttl")
    return per_pd.join(d, "probing_directive_id", "left").select(
        "probing_directive_id", "agent_id", "ip_version", "protocol", "destination_address", "near_ttl",
        "covered_fdhs", F.col("likely_null_near").cast("short"))


def verify_cover(occurrences: DataFrame, cover: DataFrame) -> DataFrame:
    """Distinct handles overall against those the cover's directives yield."""
    handles = occurrences.select(*HANDLE).distinct()
    chosen = occurrences.join(cover.select("probing_directive_id"), "probing_directive_id", "left_semi")
    covered = chosen.select(*HANDLE).distinct()
    a = handles.agg(F.count(F.lit(1)).alias("fdhs"))
    b = covered.agg(F.count(F.lit(1)).alias("covered"))
    return a.crossJoin(b).withColumn("complete", F.col("fdhs") == F.col("covered"))


def summarize_cover(cover: DataFrame, all_ids: DataFrame) -> DataFrame:
    """selected_pds, all_pds, selected_pct (2 places, halves away from zero),
    likely_null_near_pds and covered_fdhs, as one row."""
    sel = cover.agg(F.count(F.lit(1)).alias("selected_pds"),
                    F.count_if(F.col("likely_null_near") == 1).alias("likely_null_near_pds"),
                    F.coalesce(F.sum("covered_fdhs"), F.lit(0)).cast("long").alias("covered_fdhs"))
    total = all_ids.agg(F.count_distinct("probing_directive_id").alias("all_pds"))
    pct = F.round(F.col("selected_pds").cast("decimal(38,0)") * 100 / F.col("all_pds").cast("decimal(38,0)"), 2)
    return sel.crossJoin(total).select("selected_pds", "all_pds", pct.cast("double").alias("selected_pct"),
                                       "likely_null_near_pds", "covered_fdhs")


def cover_per_agent(cover: DataFrame) -> DataFrame:
    return cover.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("selected_pds"),
        F.count_if(F.col("likely_null_near") == 1).alias("likely_null_near_pds"))


# ----------------------------------------------------------------- greedy cover

def greedy_cover(occurrences: DataFrame) -> DataFrame:
    """Rounds of greedy set cover over the handles each directive yields.

    Each round takes the directive with the most handles not yet covered
    (ties to the lower ID) until every handle is covered.
    """
    work_dir(occurrences.sparkSession)  # a checkpoint folder must exist
    # A handle as one text key; NULL near addresses stay distinct from any address.
    handle = F.concat_ws("|", F.coalesce(F.hex("near_address"), F.lit("-")),
                         F.coalesce(F.hex("destination_address"), F.lit("-")))
    uncovered = occurrences.select("probing_directive_id", handle.alias("handle")).distinct().checkpoint()
    picks = None
    while True:
        gains = uncovered.groupBy("probing_directive_id").agg(F.count(F.lit(1)).alias("gain"))
        rank = F.struct("gain", (-F.col("probing_directive_id")).alias("minus_id"))
        best = uncovered.join(gains, "probing_directive_id").groupBy("handle").agg(F.max(rank).alias("best"))
        # A directive that is the best for all its handles comes before every directive it competes with.
        chosen = (best.groupBy("best").agg(F.count(F.lit(1)).alias("new_fdhs"))
                  .filter(F.col("new_fdhs") == F.col("best.gain"))
                  .select((-F.col("best.minus_id")).alias("probing_directive_id"), "new_fdhs").checkpoint())
        picks = chosen if picks is None else picks.unionByName(chosen)
        if chosen.isEmpty():
            break
        covered = uncovered.join(chosen, "probing_directive_id", "left_semi").select("handle").distinct()
        uncovered = uncovered.join(covered, "handle", "left_anti").checkpoint()
    ranked = with_ordinal(picks, [F.col("new_fdhs").desc(), F.col("probing_directive_id")],
                          bucket=F.struct(-F.col("new_fdhs"), F.floor(F.col("probing_directive_id") / (1 << 24))),
                          name="_r")
    return ranked.select((F.col("_r") + 1).alias("round"), "probing_directive_id", "new_fdhs")
