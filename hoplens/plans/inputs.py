"""The shared inputs of the query catalog, built from a folder of landed tables.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame, so a
query that needs FIEs, PDs and FDHs composes one plan and Catalyst prunes what
it does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoplens.operators import captures as cap
from hoplens.operators import directives as dirs
from hoplens.operators import handles as fdh
from hoplens.sources import landed


def located_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture rows of good segments with their segment columns and capture_time."""
    return cap.rows_in_good_segments(landed.fie_segments(spark, data_dir), landed.fie_rows(spark, data_dir))


def fies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FIE table as the capture load decodes it (unpublished)."""
    return cap.decode_rows(located_rows(spark, data_dir))


def pds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PD table as the directive load builds it (unpublished)."""
    return dirs.directives(landed.pd_lines(spark, data_dir))


def fdhs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FDH rows of the handle join (unpublished)."""
    return fdh.fdh_rows(fies(spark, data_dir), pds(spark, data_dir))


def event_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directive records of the event log's bulk insertions, with their log position."""
    from hoplens.operators import eventlog
    return eventlog.bulk_directives(landed.event_lines(spark, data_dir))


def event_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-log directives with equal repeats under one ID collapsed."""
    from hoplens.operators import eventlog
    return eventlog.distinct_directives(event_bulk(spark, data_dir))


def first_event_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event-log directive per ID (its first occurrence) and how many variants the ID has."""
    from hoplens.operators import eventlog
    return eventlog.first_directives(event_bulk(spark, data_dir))


def connection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from hoplens.operators import eventlog
    return eventlog.connection_history(landed.event_lines(spark, data_dir))


def occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle occurrences of packed captures joined with event-log directives."""
    from hoplens.operators import cover
    return cover.handle_occurrences(landed.packed_fies(spark, data_dir), event_directives(spark, data_dir))


def cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-handle cover selection (unpublished)."""
    from hoplens.operators import cover as cov
    return cov.select_cover(occurrences(spark, data_dir), first_event_directives(spark, data_dir))


def agent_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    from hoplens.operators import fleet
    return fleet.agent_snapshot(landed.vm_instances(spark, data_dir), landed.vm_subnets(spark, data_dir))


def agent_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    from hoplens.operators import fleet
    return fleet.agent_runtime(agent_snapshot(spark, data_dir), landed.agent_reports(spark, data_dir))


def reply_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct real reply addresses (near and far) of the FIE table, 16 bytes."""
    from pyspark.sql import functions as F

    from hoplens.functions.addresses import is_reply
    f = fies(spark, data_dir)
    both = (f.select(F.col("near_reply_addr").alias("address"))
            .unionByName(f.select(F.col("far_reply_addr").alias("address"))))
    return both.filter(is_reply("address")).distinct()


def prefix_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    from hoplens.operators import routing
    return routing.prefix_origins(landed.rib_lines(spark, data_dir))


def origin_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    from hoplens.operators import routing
    return routing.longest_prefix(reply_addresses(spark, data_dir), prefix_origins(spark, data_dir))
