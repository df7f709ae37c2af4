"""Previous-row values along an order, with heavy keys split by time so that they stay parallel.

Most keys (a handle, a directive) have few rows, and a window partitioned by
the key alone reads them in one sort. A key that holds a large share of all
rows would land in one task that way, so its rows are cut into time buckets
(an hour by default): the first row of each bucket takes its predecessor from
the last row of the key's previous non-empty bucket, found in a summary of one
row per bucket. The result equals ``lag`` over the whole key.

Keys are counted by hash slot, so finding the heavy ones costs a small
aggregation. A light key that shares its slot with a heavy one is cut as well,
which changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_seq_b"
#: Rows of a slot above which its keys are cut into buckets.
HEAVY = 200_000
SLOTS = 1 << 16


def hour_bucket(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


def cut_heavy_keys(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``_seq_b``: ``bucket`` for rows of heavy keys, NULL for all others, and partition by key and ``_seq_b``.

    Rows without a key or a bucket belong to no sequence and are left out.
    """
    known = df.withColumn(BUCKET, bucket).dropna(subset=[*keys, BUCKET])
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).alias("_seq_slot")
    heavy = known.groupBy(slot).agg(F.count(F.lit(1)).alias("_seq_n")).filter(F.col("_seq_n") > HEAVY)
    cut = known.withColumn("_seq_slot", slot).join(F.broadcast(heavy), "_seq_slot", "left")
    return cut.withColumn(BUCKET, F.when(F.col("_seq_n").isNotNull(), F.col(BUCKET))).drop("_seq_slot", "_seq_n").repartition(*keys, BUCKET)


def with_previous(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column],
                  carry: Sequence[str], bucket: Column | None, prefix: str = "prev_",
                  reverse: bool = False, keep_bucket: bool = False, steps: int = 1) -> DataFrame:
    """Add ``prev_<c>`` for each carried column and ``has_prev`` (False on a key's first row).

    ``bucket`` must not decrease along ``order_cols`` within a key (for example
    the hour of the first order column); pass None to reuse a ``_seq_b``
    column already present. With ``reverse`` the order runs backwards, which
    yields the next row's values instead. ``keep_bucket`` keeps ``_seq_b`` so a
    following step can partition the same way without another shuffle. With
    ``steps`` above 1, ``prev_2_<c>`` and so on come from the rows before that.
    """
    keys, carry = list(keys), list(carry)
    d = df if bucket is None else cut_heavy_keys(df, keys, -bucket if reverse else bucket)
    sort_cols = [o.desc() for o in order_cols] if reverse else list(order_cols)
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(*sort_cols)
    values = F.struct(*[F.col(c).alias(c) for c in carry])
    # A bucket's last rows, latest first, and those of all buckets before it.
    tail = F.array_compact(F.array(values, *[F.lag(values, i).over(w) for i in range(1, steps)]))
    last = (d.filter(F.col(BUCKET).isNotNull()).withColumn("_seq_last_row", F.lead(F.lit(1)).over(w).isNull())
            .withColumn("_seq_tail", tail).filter("_seq_last_row").select(*part, "_seq_tail"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    before = F.flatten(F.array_compact(F.array(*[F.lag("_seq_tail", i).over(wb) for i in range(1, steps + 1)])))
    last = last.select(*part, before.alias("_seq_before"))
    lags = {(i, c): f"_seq_lag_{i}_{c}" for i in range(1, steps + 1) for c in carry}
    d = d.select("*", F.row_number().over(w).alias("_seq_rn"), *[F.lag(c, i).over(w).alias(name) for (i, c), name in lags.items()])
    d = d.join(last, part, "left")
    rn = F.col("_seq_rn")
    for (i, c), name in lags.items():
        d = d.withColumn(f"{prefix}{c}" if i == 1 else f"{prefix}{i}_{c}",
                         F.when(rn <= i, F.get("_seq_before", i - rn)[c]).otherwise(F.col(name)))
    d = d.withColumn("has_prev", (rn > 1) | F.get("_seq_before", F.lit(0)).isNotNull())
    d = d.drop("_seq_rn", "_seq_before", *lags.values())
    return d if keep_bucket else d.drop(BUCKET)


def running_count(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], flag: str,
                  bucket: Column | None, name: str) -> DataFrame:
    """``name`` = number of rows with ``flag`` true at or before each row, per key, in order.

    Where a key is cut into buckets, a per-bucket running count plus the flags
    of earlier buckets; pass ``bucket=None`` to reuse a ``_seq_b`` column
    already present.
    """
    keys = list(keys)
    d = df if bucket is None else cut_heavy_keys(df, keys, bucket)
    part = [*keys, BUCKET]
    flagged = F.col(flag).cast("long")
    per_bucket = d.filter(F.col(BUCKET).isNotNull()).groupBy(*part).agg(F.sum(flagged).alias("_rc_n"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*part, F.sum("_rc_n").over(wb).alias("_rc_before"))
    w = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_rc_local", F.sum(flagged).over(w)).join(per_bucket, part, "left")
    return (d.withColumn(name, (F.coalesce("_rc_before", F.lit(0)) + F.col("_rc_local")).cast("long"))
            .drop(BUCKET, "_rc_local", "_rc_before"))
