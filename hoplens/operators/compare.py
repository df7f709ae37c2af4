"""Positional comparison of two full-FIE exports.

Two exporters of the same captures can differ in harmless ways: the source
address may be absent, times may carry sub-second digits, and one side's probe
times may sit in another clock offset. Rows are normalized for those
differences and compared position by position with a full outer join, so the
first real mismatch (or the end of the shorter export) is found without
bringing either export to one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplens.operators.ordinals import block_of, with_ordinal

COMPARED = ["probing_directive_id", "status", "agent_id", "ip_version", "protocol", "destination_address",
            "production_time", "capture_time", "near_info", "far_info"]


def _cut(ts) -> F.Column:
    return F.date_trunc("second", ts)


def _info(info: F.Column, shift_seconds: int) -> F.Column:
    def moved(ts):
        return F.timestamp_seconds(F.unix_seconds(_cut(ts)) - shift_seconds)
    return F.when(info.isNotNull(), F.struct(
        info["probe_ttl"].alias("probe_ttl"), info["reply_address"].alias("reply_address"),
        moved(info["sent_timestamp"]).alias("sent_timestamp"),
        moved(info["received_timestamp"]).alias("received_timestamp")))


def normalize(export: DataFrame, shift_hours: float = 0, order_col: str = "sequence_number") -> DataFrame:
    """(position, row) with source_address ignored, times cut to seconds and the four probe
    times moved back by ``shift_hours``."""
    shift = int(shift_hours * 3600)
    positioned = with_ordinal(export, [F.col(order_col)], bucket=block_of(order_col), name="position")
    row = F.struct(
        F.col("probing_directive_id"), F.col("status"), F.col("agent_id"), F.col("ip_version"),
        F.col("protocol"), F.col("destination_address"), _cut(F.col("production_time")).alias("production_time"),
        _cut(F.col("capture_time")).alias("capture_time"),
        _info(F.col("near_info"), shift).alias("near_info"), _info(F.col("far_info"), shift).alias("far_info"))
    return positioned.select("position", row.alias("row"))


def compare_exports(a: DataFrame, b: DataFrame, shift_hours: float = 2) -> DataFrame:
    """One row: rows on each side, mismatching positions, the first mismatch and the shorter side."""
    na = normalize(a, 0).withColumnRenamed("row", "a")
    nb = normalize(b, shift_hours).withColumnRenamed("row", "b")
    j = na.join(nb, "position", "full_outer")
    differs = ~F.col("a").eqNullSafe(F.col("b"))
    out = j.agg(
        F.count("a").alias("rows_a"), F.count("b").alias("rows_b"),
        F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull() & differs).alias("mismatched_rows"),
        F.min(F.when(differs, F.col("position"))).alias("first_mismatch"))
    shorter = (F.when(F.col("rows_a") < F.col("rows_b"), "a").when(F.col("rows_b") < F.col("rows_a"), "b"))
    return out.select("rows_a", "rows_b", "mismatched_rows", "first_mismatch", shorter.alias("shorter_side"),
                      F.col("first_mismatch").isNull().alias("equal"))
