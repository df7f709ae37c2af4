"""Full FIEs of the older system put together by hand, their flat rows, and comparisons of their exports."""

import datetime as dt
import os

import pytest
from hoplens.sinks.tables import JSON_EXPORT

BASE = dt.datetime(2026, 8, 9, 10)
V4, V6 = b"\x00" * 10 + b"\xff\xff" + bytes([192, 0, 2, 9]), bytes(range(16))
#: Invented captures: directive, near and far address, seconds after the base time, and the five ages.
CAPTURES = [(1, bytes([10, 0, 0, 1]), bytes([10, 0, 0, 2]), 100, (1, 2, 3, 4, 5)), (1, None, bytes([10, 0, 0, 2]), 200, (63, 2, 3, 4, 63)),
            (2, V6, None, 300, (0, 0, 0, 63, 63)), (2, None, None, 400, (9, 9, 9, 9, 9)), (3, V6, V6, 500, (1,) * 5), (4, V6, V6, 600, (1,) * 5),
            (1, V6, V6, 5, (1,) * 5), (2, V6, V6, 900, (1,) * 5), (5, V6, V6, 700, (1,) * 5)]


def _second(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_exports_are_compressed_in_small_files(spark, tmp_dir):
    spark.range(1_100_000).coalesce(1).write.options(**JSON_EXPORT).json(f"{tmp_dir}/export")
    files = [name for name in os.listdir(f"{tmp_dir}/export") if name.startswith("part-")]
    assert len(files) == 3 and all(name.endswith(".json.gz") for name in files)
    assert spark.read.json(f"{tmp_dir}/export").count() == 1_100_000
