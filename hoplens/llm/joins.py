"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that share a key's rows.
PARTS = 16


def join_spread(rows: DataFrame, table: DataFrame, key: str, by: Column, how: str = "inner") -> DataFrame:
    """``rows`` with the columns that ``table``, of one small row per ``key``, has for theirs.

    A key's rows are dealt over PARTS tasks by ``by``, and its row of ``table`` is sent to each of them.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copies, [key, "_part"], how).drop("_part")
