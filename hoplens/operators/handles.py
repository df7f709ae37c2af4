"""Forwarding-decision handles (FDHs) and what is measured on them.

An FDH is ``(agent_id, ip_version, near_addr, destination_addr)``: the router
answering at ``near_ttl`` on the way to a destination, seen from one agent.
Its rows over time carry the router behind it (``far_addr``). The FDH table is
an inner equi-join of FIEs and PDs on ``pd_id``; analyses on it are grouped
aggregations or time-bucketed windows (see :mod:`hoplens.operators.sequences`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplens.functions.addresses import is_all_zero, is_reply
from hoplens.operators.sequences import hour_bucket, running_count, with_previous
from hoplens.schemas import FDH_KEY

FDH_COLUMNS = ["agent_id", "ip_version", "near_addr", "destination_addr", "capture_time", "pd_id",
               "near_ttl", "far_addr"]
FDH_CLUSTER = ["agent_id", "ip_version", "near_addr", "destination_addr", "capture_time", "pd_id"]


def pd_side(pds: DataFrame, cols=("agent_id", "ip_version", "destination_addr", "near_ttl")) -> DataFrame:
    """The directive columns that a join needs."""
    return pds.select("pd_id", *cols)


def near_reply_fies(fies: DataFrame) -> DataFrame:
    return fies.filter(is_reply("near_reply_addr"))


def fdh_rows(fies: DataFrame, pds: DataFrame) -> DataFrame:
    """One row per FIE with a near reply and a PD; all-zero far addresses become NULL.

    Each task looks its FIEs up in a hash table of its PDs, which are far fewer, so FIEs are never sorted by directive.
    """
    joined = near_reply_fies(fies).join(pd_side(pds).hint("shuffle_hash"), "pd_id", "inner")
    far = F.when(is_all_zero("far_reply_addr"), F.lit(None).cast("binary")).otherwise(F.col("far_reply_addr"))
    return joined.select("agent_id", "ip_version", F.col("near_reply_addr").alias("near_addr"),
                         "destination_addr", "capture_time", "pd_id", "near_ttl", far.alias("far_addr"))


def audit_sources(fies: DataFrame, pds: DataFrame) -> DataFrame:
    """near_reply_fies, without_pd and expected_fdhs; a PD listed twice counts once."""
    ids = pds.select("pd_id").distinct().withColumn("_has_pd", F.lit(True))
    joined = near_reply_fies(fies).select("pd_id").join(ids, "pd_id", "left")
    return (joined.agg(F.count(F.lit(1)).alias("near_reply_fies"),
                       F.count_if(F.col("_has_pd").isNull()).alias("without_pd"))
            .withColumn("expected_fdhs", F.col("near_reply_fies") - F.col("without_pd")))


def orphan_fies(fies: DataFrame, pds: DataFrame) -> DataFrame:
    """Directive IDs answered by near-reply FIEs that no valid PD defines."""
    ids = pds.select("pd_id").distinct()
    return (near_reply_fies(fies).join(ids, "pd_id", "left_anti").groupBy("pd_id")
            .agg(F.count(F.lit(1)).alias("fies"), F.min("capture_time").alias("first_capture"),
                 F.max("capture_time").alias("last_capture")))


def duplicated_pd_ids(pds: DataFrame) -> DataFrame:
    """pd_id values that more than one PD carries (the handle join must refuse them)."""
    return pds.groupBy("pd_id").agg(F.count(F.lit(1)).alias("pds")).filter(F.col("pds") > 1)


def summarize_fies(fies: DataFrame) -> DataFrame:
    return fies.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("pd_id").alias("distinct_pds"),
                    F.min("capture_time").alias("first_capture"), F.max("capture_time").alias("last_capture"))


def _fdh_struct():
    return F.struct(*[F.col(c) for c in FDH_KEY])


def _estimated_distinct(value) -> F.Column:
    """Number of distinct values by a theta sketch of 2^14 hashes: exact until the sketch is full, then within about 1 %."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, 14))


def summarize_fdhs(fdhs: DataFrame, exact: bool = True) -> DataFrame:
    """rows, rows_without_far, distinct handles (exact, or estimated in one pass) and agents."""
    handles = F.count_distinct(_fdh_struct()) if exact else _estimated_distinct(F.xxhash64(*FDH_KEY))
    name = "fdhs" if exact else "fdhs_estimate"
    out = fdhs.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("far_addr").isNull()).alias("rows_without_far"),
                   handles.alias(name), F.count_distinct("agent_id").alias("agents"))
    return out.select("rows", "rows_without_far", F.col(name).cast("long"), "agents")


def far_silence_per_agent(fdhs: DataFrame) -> DataFrame:
    out = fdhs.groupBy("agent_id").agg(
        F.count_distinct(F.struct("ip_version", "near_addr", "destination_addr")).alias("fdhs"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("far_addr").isNull()).alias("silent_rows"))
    return out.withColumn("silent_share", F.col("silent_rows") / F.col("rows"))


def near_addr_sharing(fdhs: DataFrame, min_agents: int = 2) -> DataFrame:
    out = fdhs.groupBy("near_addr").agg(
        F.count_distinct("agent_id").alias("agents"),
        F.count_distinct("destination_addr").alias("destinations"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pd_id").alias("pds"))
    return out.filter(F.col("agents") >= min_agents)


def _fdh_order():
    return [F.col("capture_time"), F.col("pd_id"), F.col("far_addr")]


def far_switches(fdhs: DataFrame) -> DataFrame:
    """Per FDH: rows, far-hop changes between consecutive rows, distinct far hops, time bounds."""
    prev = with_previous(fdhs, FDH_KEY, _fdh_order(), ["far_addr"], hour_bucket("capture_time"))
    changed = F.col("has_prev") & ~F.col("far_addr").eqNullSafe(F.col("prev_far_addr"))
    return prev.groupBy(*FDH_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("switches"),
        F.count_distinct("far_addr").alias("distinct_far"),
        F.min("capture_time").alias("first_capture"), F.max("capture_time").alias("last_capture"))


def far_runs(fdhs: DataFrame) -> DataFrame:
    """Per FDH, maximal runs of one unchanged far hop (two NULLs are equal)."""
    prev = with_previous(fdhs, FDH_KEY, _fdh_order(), ["far_addr"], hour_bucket("capture_time"), keep_bucket=True)
    starts = prev.withColumn("_run_start", ~F.col("has_prev") | ~F.col("far_addr").eqNullSafe(F.col("prev_far_addr")))
    # Among equal rows the start comes first, whichever of them the first window put there.
    numbered = running_count(starts, FDH_KEY, [*_fdh_order(), F.col("_run_start").desc()], "_run_start", None, "_runs")
    # A run has one far hop. As a key it needs no sort, which an aggregate of binary values would.
    return (numbered.groupBy(*FDH_KEY, (F.col("_runs") - 1).alias("run_index"), "far_addr")
            .agg(F.min("capture_time").alias("run_start"), F.max("capture_time").alias("run_end"),
                 F.count(F.lit(1)).alias("rows")))


def capture_gaps(fdhs: DataFrame, threshold_seconds: int = 10800) -> DataFrame:
    """Per FDH, consecutive distinct capture times more than ``threshold_seconds`` apart.

    Repeated times are no time apart, so they need not be removed first.
    """
    times = fdhs.select(*FDH_KEY, "capture_time")
    prev = with_previous(times, FDH_KEY, [F.col("capture_time")], ["capture_time"], hour_bucket("capture_time"))
    gap = (F.unix_micros("capture_time") - F.unix_micros("prev_capture_time"))
    return (prev.filter(F.col("has_prev") & (gap > threshold_seconds * 1_000_000))
            .select(*FDH_KEY, F.col("prev_capture_time").alias("gap_start"),
                    F.col("capture_time").alias("gap_end"),
                    F.floor(gap / 1_000_000).cast("long").alias("gap_seconds")))


def hourly_capture_volume(fies: DataFrame, pds: DataFrame) -> DataFrame:
    joined = fies.join(pd_side(pds, ("agent_id",)), "pd_id", "inner")
    return joined.groupBy("agent_id", F.date_trunc("hour", "capture_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(is_reply("near_reply_addr")).alias("near_replies"),
        F.count_if(is_reply("far_reply_addr")).alias("far_replies"))


def reply_rate_by_ttl(fies: DataFrame, pds: DataFrame) -> DataFrame:
    joined = fies.join(pd_side(pds, ("ip_version", "protocol", "near_ttl")), "pd_id", "inner")
    out = joined.groupBy("ip_version", "protocol", "near_ttl").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(is_reply("near_reply_addr")).alias("_near"),
        F.count_if(is_reply("far_reply_addr")).alias("_far"))
    return out.select("ip_version", "protocol", "near_ttl", "captures",
                      (F.col("_near") / F.col("captures")).alias("near_rate"),
                      (F.col("_far") / F.col("captures")).alias("far_rate"))


def silent_directives(fies: DataFrame, pds: DataFrame) -> DataFrame:
    """Per (agent, protocol): directives, silent ones (no near reply) and never-captured ones."""
    per_pd = fies.groupBy("pd_id").agg(
        F.count(F.lit(1)).alias("_fies"), F.count_if(is_reply("near_reply_addr")).alias("_near"))
    joined = pds.select("pd_id", "agent_id", "protocol").join(per_pd, "pd_id", "left")
    return joined.groupBy("agent_id", "protocol").agg(
        F.count(F.lit(1)).alias("pds"),
        F.count_if(F.coalesce(F.col("_near"), F.lit(0)) == 0).alias("silent"),
        F.count_if(F.col("_fies").isNull()).alias("never_captured"))


def top_pds_by_captures(fies: DataFrame, k: int = 20) -> DataFrame:
    """The k directives with the most FIEs (ties by lower ID) and their share of all FIEs."""
    counts = fies.groupBy("pd_id").agg(F.count(F.lit(1)).alias("captures"))
    total = fies.agg(F.count(F.lit(1)).alias("_total"))
    top = counts.orderBy(F.col("captures").desc(), F.col("pd_id").asc()).limit(k)
    # The window runs over the k rows left after the distributed top-k.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("captures").desc(), F.col("pd_id").asc())))
    return (ranked.crossJoin(total)
            .select(F.col("rank").cast("int"), "pd_id", "captures",
                    (F.col("captures") / F.col("_total")).alias("share")))


def twin_hop_agreement(fdhs: DataFrame, pds: DataFrame) -> DataFrame:
    """Next-TTL twin pairs (same agent and destination, TTL t and t+1) and how often, per common
    hour, a far hop of the lower one equals a near hop of the upper one."""
    directives = pds.select("pd_id", "agent_id", "destination_addr", "near_ttl")
    pairs = (directives.alias("a").join(
        directives.alias("b"),
        (F.col("a.agent_id") == F.col("b.agent_id")) & (F.col("a.destination_addr") == F.col("b.destination_addr"))
        & (F.col("b.near_ttl") == F.col("a.near_ttl") + 1))
        .select(F.col("a.pd_id").alias("pd_a"), F.col("b.pd_id").alias("pd_b"),
                F.col("a.agent_id").alias("agent_id"), F.col("a.destination_addr").alias("destination_addr")))
    hourly = fdhs.withColumn("hour", F.date_trunc("hour", "capture_time"))
    a_hours = hourly.select(F.col("pd_id").alias("pd_a"), "hour").distinct()
    b_hours = hourly.select(F.col("pd_id").alias("pd_b"), "hour").distinct()
    common = (pairs.join(a_hours, "pd_a").join(b_hours, ["pd_b", "hour"]))
    a_far = hourly.filter(F.col("far_addr").isNotNull()).select(
        F.col("pd_id").alias("pd_a"), "hour", F.col("far_addr").alias("addr")).distinct()
    b_near = hourly.select(F.col("pd_id").alias("pd_b"), "hour", F.col("near_addr").alias("addr")).distinct()
    agree = (pairs.join(a_far, "pd_a").join(b_near, ["pd_b", "hour", "addr"])
             .select("pd_a", "pd_b", "hour").distinct().withColumn("_agree", F.lit(1)))
    return (common.join(agree, ["pd_a", "pd_b", "hour"], "left")
            .groupBy("pd_a", "pd_b", "agent_id", "destination_addr")
            .agg(F.count(F.lit(1)).alias("common_hours"), F.count("_agree").alias("agree_hours")))


def approx_distinct_near_per_agent(fdhs: DataFrame) -> DataFrame:
    """Rows and an estimate of distinct near hops per agent and day; small numbers are exact."""
    return fdhs.groupBy("agent_id", F.date_trunc("day", "capture_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), _estimated_distinct(F.col("near_addr")).alias("near_estimate"))


def approx_reply_delay_quantiles(fies: DataFrame, pds: DataFrame) -> DataFrame:
    joined = fies.join(pd_side(pds, ("agent_id",)), "pd_id", "inner")
    delay = (F.unix_seconds("capture_time") - F.unix_seconds("near_reply_recv_time"))
    with_delay = joined.select("agent_id", delay.alias("delay")).filter(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000)
    return (with_delay.groupBy("agent_id").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("agent_id", "samples", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))
