"""URL block lists over time: was a page listed when it was fetched?

A list changes: each dated entry says that a domain is listed, or no longer is,
from then on. Entries become validity intervals, and every capture is judged by
the intervals that hold at its fetch time, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplens.llm.joins import join_spread


def host_of(url: Column) -> Column:
    """The host in a URL, in lower case and without a final dot; empty where there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.rtrim(F.lower(host), F.lit("."))


def validity_intervals(entries: DataFrame, domain: str = "domain", since: str = "since", listed: str = "listed") -> DataFrame:
    """(domain, valid_from, valid_until) for each time that a domain was listed; an open end is null.

    An entry holds until the domain's next one. Of entries with the same
    instant, one that lists the domain wins. Entries with a null count as absent.
    """
    rows = entries.select(F.lower(domain).alias("domain"), F.col(since).alias("valid_from"), F.col(listed).alias("listed")).dropna()
    # One entry per instant; a domain's history is as long as the list has editions.
    rows = rows.groupBy("domain", "valid_from").agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("domain").orderBy("valid_from")
    return (rows.withColumn("valid_until", F.lead("valid_from").over(history)).filter("listed")
            .select("domain", "valid_from", "valid_until"))


def judge_captures(captures: DataFrame, entries: DataFrame, id_column: str = "page_id", url: str = "url",
                   fetched: str = "fetched_at") -> DataFrame:
    """(``id_column``, ``url``, ``fetched``, blocked, domain, listed_since) for every row.

    A listed domain blocks its own host and all below it. ``domain`` is the
    longest that blocks, null if none does. A capture at the instant of an
    entry is judged by that entry. Captures without a host or a fetch time are
    not blocked; repeated rows stay.
    """
    rows = captures.select(F.col(id_column).alias("id"), F.col(url).alias("url"), F.col(fetched).alias("at"), host_of(F.col(url)).alias("host"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    # Lists are looked up once per host, so that a host with many captures costs no more than any other.
    hosts = rows.select("host").filter("host != ''").distinct().select("host", F.explode(above).alias("domain"))
    intervals = (hosts.join(validity_intervals(entries), "domain").groupBy("host")
                 .agg(F.collect_list(F.struct(F.length("domain").alias("size"), "domain", "valid_from", "valid_until")).alias("intervals")))
    active = F.filter("intervals", lambda i: (i["valid_from"] <= F.col("at")) & (i["valid_until"].isNull() | (F.col("at") < i["valid_until"])))
    judged = join_spread(rows, intervals, "host", F.struct("id", "url", "at"), "left").withColumn("by", F.array_max(active))
    return judged.select(F.col("id").alias(id_column), F.col("url").alias(url), F.col("at").alias(fetched), F.col("by").isNotNull().alias("blocked"),
                         F.col("by.domain").alias("domain"), F.col("by.valid_from").alias("listed_since"))
