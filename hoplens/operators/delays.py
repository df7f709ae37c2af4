"""Reply delays over time, with exact medians from counts of values.

Delays are whole seconds in a small range, so the number of captures per value
says all about their distribution. Medians of long histories are read from
sums of these counts; captures are never sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplens.functions.addresses import to16
from hoplens.operators.legacy import age, with_capture_time


def medians(counts: DataFrame, keys: Sequence[str], value: str, count: str, name: str) -> DataFrame:
    """(keys, samples, ``name``): the exact median of values that each occur ``count`` times."""
    keys = list(keys)
    group = Window.partitionBy(*keys)
    sums = (counts.filter(F.col(count) > 0)
            .withColumns({"_upto": F.sum(count).over(group.orderBy(value)), "_all": F.sum(count).over(group)}))
    # The middle values are at places (n + 1) // 2 and n // 2 + 1, which are one for odd n.
    low = F.min(F.when(F.col("_upto") >= F.floor((F.col("_all") + 1) / 2), F.col(value)))
    high = F.min(F.when(F.col("_upto") >= F.floor(F.col("_all") / 2) + 1, F.col(value)))
    return sums.groupBy(*keys).agg(F.max("_all").alias("samples"), ((low + high) / 2).alias(name))


def reply_delay_trend(fies: DataFrame, pds: DataFrame) -> DataFrame:
    """Per agent and UTC hour: samples, the median delay from near reply to capture, and its rise over all earlier days."""
    delay = F.unix_seconds("capture_time") - F.unix_seconds("near_reply_recv_time")
    counts = (fies.filter(F.col("near_reply_recv_time").isNotNull()).join(pds.select("pd_id", "agent_id"), "pd_id")
              .groupBy("agent_id", F.date_trunc("hour", "capture_time").alias("hour"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("n")))
    daily = counts.groupBy("agent_id", F.to_date("hour").alias("day"), "delay").agg(F.sum("n").alias("n"))
    # Every value of an agent on every day, so that each day finds what all values had added up to before it.
    grid = daily.select("agent_id", "day").distinct().join(daily.select("agent_id", "delay").distinct(), "agent_id")
    earlier = F.sum("n").over(Window.partitionBy("agent_id", "delay").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    history = grid.join(daily, ["agent_id", "day", "delay"], "left").withColumn("before", F.coalesce(earlier, F.lit(0)))
    previous = medians(history, ["agent_id", "day"], "delay", "before", "previous_median").drop("samples")
    hourly = medians(counts, ["agent_id", "hour"], "delay", "n", "median_delay").withColumn("day", F.to_date("hour"))
    return (hourly.join(previous, ["agent_id", "day"], "left")
            .select("agent_id", "hour", "samples", "median_delay", "previous_median", (F.col("median_delay") - F.col("previous_median")).alias("rise")))


def link_delay_rise(packed: DataFrame, directives: DataFrame) -> DataFrame:
    """Per link and UTC hour: the least round trips to its near and far end, and their rise over the link's least of all hours.

    A link is an agent's pair of addresses that reply one after the other. If only
    the far end's round trip rises, the link itself is congested. Captures
    without a directive, an address or a usable round trip on either side are left out.
    ``directives`` has one row per ``probing_directive_id``.
    """
    link = ["agent_id", "near_addr", "far_addr"]
    # Ages count back from the capture, so the probe's age is the greater one.
    trips = [(age(sent) - age(received)).cast("long").alias(name) for name, sent, received in (("near_rtt", 6, 12), ("far_rtt", 18, 24))]
    samples = (with_capture_time(packed).join(directives.select("probing_directive_id", "agent_id"), "probing_directive_id")
               .select("agent_id", to16("near_reply_address").alias("near_addr"), to16("far_reply_address").alias("far_addr"),
                       F.date_trunc("hour", "capture_time").alias("hour"), *trips)
               .dropna().filter("near_rtt >= 0 and far_rtt >= 0"))
    hours = samples.groupBy(*link, "hour").agg(F.count(F.lit(1)).alias("samples"), F.min("near_rtt").alias("near_rtt"), F.min("far_rtt").alias("far_rtt"))
    ever = Window.partitionBy(*link)  # one row per hour
    return hours.select(*link, "hour", "samples", "near_rtt", "far_rtt", (F.col("near_rtt") - F.min("near_rtt").over(ever)).alias("near_rise"),
                        (F.col("far_rtt") - F.min("far_rtt").over(ever)).alias("far_rise"))
