"""Deterministic hashes for sampling and tie-breaking.

A value's hash is the first 15 hex digits of its MD5 digest read as a
non-negative 60-bit integer. It is a built-in expression (no UDF), it is the
same on every executor and in every run, and SQL engines can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_BUCKETS = 1_000_000


def md5_60(text) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 15), 16, 10).cast("long")


def keyed_hash(key, seed) -> Column:
    """Hash of the text ``'<key>:<seed>'``."""
    key = F.col(key) if isinstance(key, str) else key
    return md5_60(F.concat_ws(":", key.cast("string"), F.lit(str(seed))))


def sample_threshold(percent: float) -> int:
    """Buckets below this value are in a ``percent`` sample: trunc(percent / 100 * 1e6)."""
    return int(percent / 100 * SAMPLE_BUCKETS)


def in_sample(key, percent: float, seed) -> Column:
    """All rows of a key are in or out together; samples nest as the percentage grows."""
    return F.pmod(keyed_hash(key, seed), F.lit(SAMPLE_BUCKETS)) < F.lit(sample_threshold(percent))
