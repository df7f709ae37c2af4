"""Probe rates that follow how often a directive's answers change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplens.operators.sequences import hour_bucket, with_previous

#: Probes per second: the least and the most for one directive, and the mean over all.
LEAST, MOST, MEAN = 1 / 60, 2.0, 0.1


def answer_changes(fdhs: DataFrame) -> DataFrame:
    """(pd_id, changes): how often a directive's (near, far) answer differs from the one before; silent far hops are no answers."""
    pair = ["near_addr", "far_addr"]
    answers = fdhs.filter(F.col("far_addr").isNotNull()).select("pd_id", "capture_time", *pair)
    steps = with_previous(answers, ["pd_id"], [F.col("capture_time"), *map(F.col, pair)], pair, hour_bucket("capture_time"))
    changed = F.col("has_prev") & ((F.col("near_addr") != F.col("prev_near_addr")) | (F.col("far_addr") != F.col("prev_far_addr")))
    return steps.groupBy("pd_id").agg(F.count_if(changed).alias("changes"))


def rate_factor(weights: DataFrame, least: float = LEAST, most: float = MOST, mean: float = MEAN) -> DataFrame:
    """One row with ``factor``, by which weights become rates between the limits that have the given mean.

    The sum of all rates is a line between the factors at which a weight leaves
    the lower or reaches the upper limit. Sums over these points, of which there
    are two per distinct weight, give each line, and the factor is read off the
    line that the wanted sum lies on.
    """
    counts = weights.groupBy("weight").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("all"))
    rising, capped = (F.struct((F.lit(limit) / F.col("weight")).alias("at"), (F.lit(sign) * F.col("weight") * F.col("n")).cast("double").alias("slope"),
                               (F.lit(-sign * limit) * F.col("n")).alias("fixed")) for limit, sign in ((least, 1), (most, -1)))
    points = counts.select(F.inline(F.array(rising, capped))).groupBy("at").agg(F.sum("slope").alias("slope"), F.sum("fixed").alias("fixed"))
    upto = Window.orderBy("at")
    lines = points.select("at", F.sum("slope").over(upto).alias("slope"), F.sum("fixed").over(upto).alias("fixed")).crossJoin(F.broadcast(total))
    rates = F.col("all") * least + F.col("fixed") + F.col("slope") * F.col("at")  # the sum of all rates at the line's first point
    on_line = lines.filter(rates <= F.col("all") * mean * (1 + 1e-12))
    start = on_line.agg(F.max_by(F.struct("at", "slope", "fixed", "all"), "at").alias("line")).select("line.*")
    factor = (F.col("all") * (mean - least) - F.col("fixed")) / F.col("slope")
    return start.select(F.when(F.col("slope") > 1e-9, factor).otherwise(F.col("at")).alias("factor"))


def plan_rates(pds: DataFrame, fdhs: DataFrame) -> DataFrame:
    """(pd_id, changes, rate): probes per second for every directive, in proportion to its changes plus one, within the limits."""
    weighed = (pds.select("pd_id").join(answer_changes(fdhs), "pd_id", "left").withColumn("changes", F.coalesce("changes", F.lit(0)))
               .withColumn("weight", F.col("changes") + 1))
    rate = F.least(F.greatest(F.col("factor") * F.col("weight"), F.lit(LEAST)), F.lit(MOST))
    return weighed.crossJoin(F.broadcast(rate_factor(weighed))).select("pd_id", "changes", rate.alias("rate"))
