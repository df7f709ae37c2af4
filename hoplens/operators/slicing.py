"""Offset and limit over capture rows in file order, and the dry-run profile of a selection.

File order is (interval_start, file_name, row_index). Matching rows of one
file are contiguous in that order, so per-file counts and their prefix sums
decide which files a slice touches; only those files' rows are numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplens.operators.ordinals import block_of, with_ordinal

FILE_ORDER = ["interval_start", "file_name"]


def file_offsets(located: DataFrame) -> DataFrame:
    """Per file: matching rows and how many matching rows come before it in file order.

    One row per file, so the prefix-sum window runs over a small table.
    """
    counts = located.groupBy(*FILE_ORDER).agg(F.count(F.lit(1)).alias("matching_rows"))
    before = Window.orderBy(*FILE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("rows_before", F.coalesce(F.sum("matching_rows").over(before), F.lit(0)))


def slice_rows(located: DataFrame, offset: int = 0, limit: int = -1, ordinal: str = "ordinal") -> DataFrame:
    """Rows ``offset`` .. ``offset + limit - 1`` in file order (a negative limit means all),
    each with its 0-based ``ordinal`` before skipping."""
    if offset < 0:
        raise ValueError("offset must not be negative")
    hi = None if limit < 0 else offset + limit
    files = file_offsets(located)
    touched = files.filter(F.col("rows_before") + F.col("matching_rows") > offset)
    if hi is not None:
        touched = touched.filter(F.col("rows_before") < hi)
    touched = F.broadcast(touched.select(*FILE_ORDER, "rows_before"))  # at most one row per file
    rows = located.join(touched, FILE_ORDER, "inner")
    numbered = with_ordinal(rows, [F.col("row_index")], bucket=block_of("row_index"),
                            name="_in_file", group_cols=["file_name"])
    numbered = numbered.withColumn(ordinal, F.col("rows_before") + F.col("_in_file")).drop("_in_file", "rows_before")
    numbered = numbered.filter(F.col(ordinal) >= offset)
    if hi is not None:
        numbered = numbered.filter(F.col(ordinal) < hi)
    return numbered


def profile_selection(located: DataFrame, offset: int = 0, limit: int = -1) -> DataFrame:
    """Per file with matching rows, and a NULL-named total row: matching rows, distinct PDs
    (before offset and limit), rows selected by the slice and selected files."""
    files = file_offsets(located)
    hi = F.lit(None) if limit < 0 else F.lit(offset + limit)
    start = F.greatest(F.lit(offset), F.col("rows_before"))
    end = F.col("rows_before") + F.col("matching_rows")
    end = end if limit < 0 else F.least(end, hi)
    files = files.withColumn("selected_rows", F.greatest(end - start, F.lit(0)).cast("long"))
    distinct = located.groupBy("file_name").agg(F.count_distinct("pd_id").alias("distinct_pds"))
    per_file = (files.join(distinct, "file_name")
                .select("file_name", F.col("matching_rows").cast("long"), "distinct_pds", "selected_rows",
                        (F.col("selected_rows") > 0).cast("long").alias("selected_files")))
    total = located.agg(F.count(F.lit(1)).alias("matching_rows"),
                        F.count_distinct("pd_id").alias("distinct_pds"))
    total_sel = per_file.agg(F.sum("selected_rows").alias("selected_rows"),
                             F.sum("selected_files").alias("selected_files"))
    total_row = total.crossJoin(total_sel).select(
        F.lit(None).cast("string").alias("file_name"), F.col("matching_rows").cast("long"), "distinct_pds",
        F.coalesce("selected_rows", F.lit(0)).cast("long").alias("selected_rows"),
        F.coalesce("selected_files", F.lit(0)).cast("long").alias("selected_files"))
    return per_file.unionByName(total_row)
