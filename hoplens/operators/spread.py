"""Partitions that stay small however large a stored table is.

Where nearly every row is a group of its own, combining rows before the
shuffle saves nothing and fills a task's memory with its whole input. Such
rows are dealt out first, into as many partitions as their number asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups or sorts.
TASK_ROWS = 500_000


def tasks_for(rows: int) -> int:
    return rows // TASK_ROWS + 1


def spread(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, partitioned by ``cols`` into partitions of about ``TASK_ROWS`` rows."""
    return df.repartition(tasks_for(rows), *cols)
