"""Publishing tables: create-only writes that are verified before they become visible.

A table is written to a staging folder next to its target, counted, and only
then renamed into place. A failed check removes the staging folder this run
created; an existing target is never touched. File-system calls go through
Hadoop's ``FileSystem`` so the same code works on HDFS, object stores and
local disks.
"""

from __future__ import annotations

import getpass
import socket
import sys
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

import hoplens
from hoplens.schemas import RUN_HISTORY


class PublishError(RuntimeError):
    """A table failed its checks and was not published."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging output or a failed table)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(hsrc, hdst):
        raise PublishError(f"could not move {src} to {dst}")


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise PublishError(f"{what} lacks required columns: {missing}")


def publish_table(df: DataFrame, target: str, cluster_by: Sequence[str] = (),
                  expected_rows: int | None = None, refuse_empty: bool = False,
                  partitions: int | None = None, compression: str = "zstd",
                  count_while_writing: bool = False) -> DataFrame:
    """Write ``df`` create-only at ``target`` and return the published table.

    Rows are range-partitioned and sorted by ``cluster_by`` so that files hold
    disjoint, ordered key ranges (scans that filter on the leading keys skip
    files and row groups). The written row count must equal
    ``expected_rows`` when given; otherwise nothing is published. With
    ``count_while_writing`` the expected count is observed on the rows as they
    flow into the write, which saves a separate counting pass.
    """
    spark = df.sparkSession
    if path_exists(spark, target):
        raise PublishError(f"table already exists: {target}")
    staging = f"{target.rstrip('/')}._staging-{uuid.uuid4().hex[:8]}"
    out = df
    if cluster_by:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *cluster_by).sortWithinPartitions(*cluster_by)
    observation = None
    if count_while_writing:
        # Observed above the range exchange, so the sampling pass is not counted.
        observation = Observation(f"rows_in_{uuid.uuid4().hex[:8]}")
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    try:
        out.write.option("compression", compression).parquet(staging)
        if observation is not None:
            expected_rows = observation.get["rows"]
        written = spark.read.parquet(staging).count()
        if refuse_empty and written == 0:
            raise PublishError(f"refusing to publish an empty table at {target}")
        if expected_rows is not None and written != expected_rows:
            raise PublishError(f"{target}: wrote {written} rows, expected {expected_rows}")
        _rename(spark, staging, target)
    except Exception:
        _remove_own(spark, staging)
        raise
    return spark.read.parquet(target)


def record_run(spark: SparkSession, history_path: str, operation: str, table_name: str,
               command: str, started: float, error: BaseException | None = None) -> None:
    """Append one row to the run history; a failed append only warns."""
    try:
        data = [(operation, table_name, command, "failure" if error else "success",
                 None if error is None else str(error), float(time.time() - started),
                 hoplens.__version__, getpass.getuser(), socket.gethostname())]
        cols = [f.name for f in RUN_HISTORY.fields if f.name != "time"]
        frame = spark.createDataFrame(data, ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in RUN_HISTORY.fields if f.name != "time"))
        frame = frame.select(F.current_timestamp().alias("time"), *cols)
        frame.write.mode("append").parquet(history_path)
    except Exception as exc:  # the job's own outcome matters more than its log line
        print(f"warning: could not append to run history at {history_path}: {exc}", file=sys.stderr)


def run_lineage(spark: SparkSession, history_path: str, table_name: str | None = None) -> DataFrame:
    """Runs per table over time: the lineage view of the run history."""
    runs = spark.read.schema(RUN_HISTORY).parquet(history_path)
    if table_name is not None:
        runs = runs.filter(F.col("table_name") == table_name)
    return runs.orderBy("table_name", "time")


JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"  # JSON exports keep microseconds and the zone offset
#: Full FIEs as JSON lines repeat their field names in every row; a compressed file is read by one task, so files stay small.
JSON_EXPORT = {"timestampFormat": JSON_TIME, "compression": "gzip", "maxRecordsPerFile": 500_000}


def export_dataset(df: DataFrame, out: str, fmt: str = "parquet", order_by: Sequence[str] = ()) -> int:
    """Write ``df`` create-only as Parquet or JSON lines (in ``order_by`` order when given)
    and return the number of rows read back."""
    spark = df.sparkSession
    if path_exists(spark, out):
        raise PublishError(f"output already exists: {out}")
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    writer = df.write
    if fmt == "json":
        writer.option("timestampFormat", JSON_TIME).json(out)
        return spark.read.text(out).count()
    writer.parquet(out)
    return spark.read.parquet(out).count()
