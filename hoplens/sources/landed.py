"""Readers for landed tables: one Parquet dataset per table below a data folder.

Capture files, directive files, event logs and dumps arrive as rows that keep
their file name and position (``row_index`` / ``line_number``), so file order
is an explicit column and never depends on how Spark splits the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoplens.session import ensure_utc

LANDED_TABLES = ("fie_segments", "fie_rows", "pd_lines", "event_lines", "packed_fies",
                 "rib_lines", "vm_instances", "vm_subnets", "agent_reports")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table by name; column pruning and filters reach the Parquet scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def fie_segments(spark, data_dir):
    return read_table(spark, data_dir, "fie_segments")


def fie_rows(spark, data_dir):
    return read_table(spark, data_dir, "fie_rows")


def pd_lines(spark, data_dir):
    return read_table(spark, data_dir, "pd_lines")


def event_lines(spark, data_dir):
    return read_table(spark, data_dir, "event_lines")


def packed_fies(spark, data_dir):
    return read_table(spark, data_dir, "packed_fies")


def rib_lines(spark, data_dir):
    return read_table(spark, data_dir, "rib_lines")


def vm_instances(spark, data_dir):
    return read_table(spark, data_dir, "vm_instances")


def vm_subnets(spark, data_dir):
    return read_table(spark, data_dir, "vm_subnets")


def agent_reports(spark, data_dir):
    return read_table(spark, data_dir, "agent_reports")


def sweep_rows(spark, data_dir):
    return read_table(spark, data_dir, "sweep_rows")


def agent_successors(spark, data_dir):
    return read_table(spark, data_dir, "agent_successors")
