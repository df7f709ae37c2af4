"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def even_sample(rows: DataFrame, label: str, key: Column, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, where there are fewer), chosen by a hash of ``key``.

    Rows without a label are left out. One count per label decides the shares,
    and the same rows are chosen in every run.
    """
    labelled = rows.filter(F.col(label).isNotNull())
    shares = [(r[0], min(1.0, per_label / r[1])) for r in labelled.groupBy(label).count().collect()]
    if not shares:
        return labelled
    share = F.lit(0.0)
    for value, part in shares:
        share = F.when(F.col(label) == F.lit(value), F.lit(part)).otherwise(share)
    return labelled.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
