"""Analyses on the handle table beyond fixed counts: far-reply prediction and route-change alarms.

Both are grouped aggregations and joins, so they scale with the handle table:
no model object or per-row Python is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplens.functions.addresses import is_reply
from hoplens.operators.sequences import hour_bucket, with_previous
from hoplens.schemas import FDH_KEY
from hoplens.session import work_dir


def _rate(far, n, prior_far, prior_n):
    return (far + prior_far) / (n + prior_n)


def far_reply_model(fies: DataFrame, pds: DataFrame, holdout_days: int = 1, threshold: float = 0.2) -> DataFrame:
    """Predict, per directive, the chance that a capture gets a far reply.

    Captures before the last ``holdout_days`` UTC days train an empirical-Bayes (beta-binomial)
    rate: each directive's own far-reply rate is shrunk toward the rate of its
    (agent, protocol, near_ttl) group, and each group's toward the overall
    rate. The shrinkage strength is estimated from the data (method of
    moments): if directives differ no more than sampling noise explains,
    predictions fall back to the group and overall rates. Directives with a
    predicted chance below ``threshold`` are marked to reschedule. Captures
    from then on are held out and reported next to the prediction.
    """
    d = fies.join(pds.select("pd_id", "agent_id", "protocol", "near_ttl"), "pd_id", "inner")
    d = d.withColumn("_far", is_reply("far_reply_addr").cast("long"))
    start = fies.agg((F.date_trunc("day", F.max("capture_time")) - F.make_dt_interval(F.lit(holdout_days - 1))).alias("start"))
    d = d.crossJoin(F.broadcast(start)).withColumn("_train", F.col("capture_time") < F.col("start"))
    per_pd = d.groupBy("pd_id", "agent_id", "protocol", "near_ttl").agg(
        F.sum(F.col("_train").cast("long")).alias("train_captures"),
        F.sum(F.when(F.col("_train"), F.col("_far")).otherwise(0)).alias("train_far"),
        F.sum((~F.col("_train")).cast("long")).alias("holdout_captures"),
        F.sum(F.when(~F.col("_train"), F.col("_far")).otherwise(0)).alias("holdout_far"))
    # One row per directive, read by three small estimates and the final join.
    work_dir(fies.sparkSession)
    per_pd = per_pd.checkpoint()
    trained = per_pd.filter(F.col("train_captures") > 0)
    overall = trained.agg((F.sum("train_far") / F.sum("train_captures")).alias("p")).first().p or 0.0
    k_pd = _prior_strength(trained, overall)
    group = trained.groupBy("agent_id", "protocol", "near_ttl").agg(
        F.sum("train_far").alias("g_far"), F.sum("train_captures").alias("g_n"))
    k_group = _prior_strength(group.select(F.col("g_far").alias("train_far"), F.col("g_n").alias("train_captures")),
                              overall)
    group = group.select("agent_id", "protocol", "near_ttl",
                         _rate(F.col("g_far"), F.col("g_n"), F.lit(overall * k_group), F.lit(k_group)).alias("prior"))
    m = per_pd.join(group, ["agent_id", "protocol", "near_ttl"], "left").withColumn(
        "prior", F.coalesce("prior", F.lit(overall)))
    predicted = _rate(F.col("train_far"), F.col("train_captures"), F.col("prior") * k_pd, F.lit(k_pd))
    return m.select(
        "pd_id", "agent_id", "protocol", "near_ttl", "train_captures",
        F.try_divide(F.col("train_far"), F.col("train_captures")).alias("train_far_rate"),
        predicted.alias("predicted_far_rate"),
        F.when(predicted < threshold, "reschedule").otherwise("keep").alias("decision"),
        "holdout_captures",
        F.try_divide(F.col("holdout_far"), F.col("holdout_captures")).alias("holdout_far_rate"))


MAX_PRIOR = 1e6  # prior strength when units differ no more than sampling noise


def _prior_strength(units: DataFrame, p: float) -> float:
    """Beta prior strength k from the spread of unit rates around ``p`` (method of moments)."""
    rate = F.col("train_far") / F.col("train_captures")
    stats = units.agg(F.avg((rate - F.lit(p)) ** 2).alias("spread"),
                      F.avg(F.lit(p * (1 - p)) / F.col("train_captures")).alias("noise")).first()
    between = (stats.spread or 0.0) - (stats.noise or 0.0)
    if between <= 0 or p <= 0 or p >= 1:
        return MAX_PRIOR
    return min(MAX_PRIOR, max(0.0, p * (1 - p) / between - 1))


def route_changes(fdhs: DataFrame, min_history_days: int = 2, sigmas: float = 3.0,
                  peer_quantile: float = 0.99) -> DataFrame:
    """Per handle and day: far-hop switches against the handle's own past days and its peers.

    A day is flagged when its switch count exceeds the handle's mean over
    earlier days by ``sigmas`` standard deviations (with at least
    ``min_history_days`` earlier days) and its switches per row exceed the
    ``peer_quantile`` of all handles that day.
    """
    order = [F.col("capture_time"), F.col("pd_id"), F.col("far_addr")]
    prev = with_previous(fdhs, FDH_KEY, order, ["far_addr"], hour_bucket("capture_time"))
    changed = F.col("has_prev") & ~F.col("far_addr").eqNullSafe(F.col("prev_far_addr"))
    daily = prev.groupBy(*FDH_KEY, F.date_trunc("day", "capture_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("switches"))
    daily = daily.withColumn("switch_rate", F.col("switches") / F.col("rows"))
    # One row per handle and day: the handle's own history is a short series.
    past = Window.partitionBy(*FDH_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = (daily.withColumn("history_days", F.count(F.lit(1)).over(past))
             .withColumn("history_mean", F.avg("switches").over(past))
             .withColumn("history_std", F.coalesce(F.stddev_pop("switches").over(past), F.lit(0.0))))
    peers = daily.groupBy("day").agg(F.percentile_approx("switch_rate", peer_quantile, 10000).alias("peer_rate"))
    d = daily.join(F.broadcast(peers), "day")
    unusual_self = ((F.col("history_days") >= min_history_days)
                    & (F.col("switches") > F.col("history_mean") + sigmas * F.col("history_std")))
    unusual_peers = F.col("switch_rate") > F.col("peer_rate")
    return d.select(*FDH_KEY, "day", "rows", "switches", "switch_rate", "history_days", "history_mean",
                    "history_std", "peer_rate",
                    F.coalesce(unusual_self & unusual_peers, F.lit(False)).alias("flagged"))


def _far_steps(fdhs: DataFrame, within_seconds: int) -> DataFrame:
    """Handle rows in order, with ``switched`` (the far hop differs from the row before) and ``flapped``
    (it completes a far-hop flap A-B-A within ``within_seconds``)."""
    order = [F.col("capture_time"), F.col("pd_id"), F.col("far_addr")]
    rows = with_previous(fdhs, FDH_KEY, order, ["far_addr", "capture_time"], hour_bucket("capture_time"), steps=2)
    a, b, c = F.col("prev_2_far_addr"), F.col("prev_far_addr"), F.col("far_addr")
    flap = (a.isNotNull() & b.isNotNull() & c.isNotNull() & (a == c) & (a != b)
            & ((F.unix_seconds("capture_time") - F.unix_seconds("prev_2_capture_time")) <= within_seconds))
    return rows.select(*FDH_KEY, "far_addr", (F.col("has_prev") & ~c.eqNullSafe(b)).alias("switched"), F.coalesce(flap, F.lit(False)).alias("flapped"))


def route_flaps(fdhs: DataFrame, within_seconds: int = 21600) -> DataFrame:
    """Per handle: far-hop flaps A-B-A (three consecutive rows, the first and third equal, the
    middle different, all with a far reply) completed within ``within_seconds``.

    Flapping between two routers points at load balancing rather than a route
    change, so it is counted apart from switches.
    """
    # Counted per far hop first, so that distinct ones are counted without another pass.
    per_far = _far_steps(fdhs, within_seconds).groupBy(*FDH_KEY, "far_addr").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("flapped").alias("flaps"))
    return per_far.groupBy(*FDH_KEY).agg(
        F.sum("rows").alias("rows"), F.sum("flaps").alias("flaps"), F.count("far_addr").alias("distinct_far")).filter(F.col("flaps") > 0)


def directive_yield(fdhs: DataFrame) -> DataFrame:
    """Per directive and day: rows, distinct near hops and distinct far hops it revealed."""
    return fdhs.groupBy("pd_id", "agent_id", F.date_trunc("day", "capture_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("near_addr").alias("near_hops"),
        F.count_distinct("far_addr").alias("far_hops"))


def flap_summary_per_agent(fdhs: DataFrame, within_seconds: int = 21600) -> DataFrame:
    """Per agent: handles, those whose far hop ever changed, those that flap A-B-A, and shares."""
    handles = _far_steps(fdhs, within_seconds).groupBy(*FDH_KEY).agg(
        F.count_if("switched").alias("switches"), F.count_if("flapped").alias("flaps"))
    out = handles.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("fdhs"), F.count_if(F.col("switches") > 0).alias("switching_fdhs"),
        F.count_if(F.col("flaps") > 0).alias("flapping_fdhs"))
    return (out.withColumn("switching_share", F.col("switching_fdhs") / F.col("fdhs"))
            .withColumn("flapping_share", F.col("flapping_fdhs") / F.col("fdhs")))
