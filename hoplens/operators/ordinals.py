"""Dense ordinals (0, 1, 2, ...) in a total order, without a single-partition window.

Rows are cut into buckets that follow the order (for example a file and a
block of a million row positions). A window numbers rows inside each bucket,
a small table of per-bucket counts is prefix-summed, and the two are added.
Every task sees at most one bucket, so a huge file or group never lands in a
single task, and no global ``row_number`` is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1_000_000


def block_of(position, block: int = DEFAULT_BLOCK) -> Column:
    position = F.col(position) if isinstance(position, str) else position
    return F.floor(position / F.lit(block)).cast("long")


def with_ordinal(df: DataFrame, order_cols: Sequence, bucket: Column, name: str = "ordinal",
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_cols`` order within ``group_cols``.

    ``bucket`` must be an expression that never decreases along the order (for
    instance ``struct(file_name, block_of(row_index))`` for the order
    ``(file_name, row_index)``). Rows that tie on the whole order are numbered
    in an arbitrary but consistent way.
    """
    group_cols = list(group_cols)
    d = df.withColumn("_ord_bucket", bucket)
    inner = Window.partitionBy(*group_cols, "_ord_bucket").orderBy(*order_cols)
    d = d.withColumn("_ord_local", F.row_number().over(inner) - 1)
    counts = d.groupBy(*group_cols, "_ord_bucket").agg(F.count(F.lit(1)).alias("_ord_n"))
    before = (Window.partitionBy(*group_cols).orderBy("_ord_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*group_cols, "_ord_bucket",
                           F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_before"))
    joined = d.join(counts, [*group_cols, "_ord_bucket"], "inner")
    return (joined.withColumn(name, (F.col("_ord_before") + F.col("_ord_local")).cast("long"))
            .drop("_ord_bucket", "_ord_local", "_ord_before"))
