"""Structured Streaming jobs over arriving capture rows and event-log lines.

Sources are file streams (new Parquet files in a landing folder). Every sink
is a ``foreachBatch`` that writes the micro-batch to its own folder
(``batch=<id>``) with overwrite, so a batch replayed after a failure replaces
its own output: with the checkpoint this gives exactly-once tables that a
restart resumes without loss or duplicates. How the static sides (segment
manifest, directive table) are joined is left to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoplens.functions.addresses import is_reply
from hoplens.operators import captures as cap
from hoplens.operators import eventlog
from hoplens.operators import handles as fdh
from hoplens.schemas import FIE_ROWS


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                max_files: int | None = None) -> DataFrame:
    """New Parquet files matching ``glob`` in ``folder``, as a stream of rows."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    return write


def run_to_end(stream: DataFrame, target: str, checkpoint: str, writer=None, mode: str = "append") -> None:
    """Process everything available now, then stop; a later run resumes from ``checkpoint``."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(writer or _batch_writer(target))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_batches(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """The table a batch sink built (``batch`` partition column dropped)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())]))
    return reader.parquet(target).drop("batch")


def _located(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    from hoplens.functions.times import plus_seconds
    return (rows.join(manifest, "file_name", "inner")
            .withColumn("capture_time", plus_seconds("interval_start", "capture_second")))


def stream_fies(spark: SparkSession, rows_folder: str, segments: DataFrame, target: str, checkpoint: str,
                glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Decode arriving capture rows of good segments and append them to the FIE table."""
    manifest = cap.good_segments(segments)
    rows = file_stream(spark, rows_folder, FIE_ROWS, glob, max_files)
    run_to_end(cap.decode_rows(_located(rows, manifest)), target, checkpoint)
    return read_batches(spark, target)


def stream_fdhs(spark: SparkSession, rows_folder: str, segments: DataFrame, pds: DataFrame, target: str,
                checkpoint: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Append handle rows as capture rows arrive; FIEs without a PD are counted per batch."""
    manifest = cap.good_segments(segments)
    directives = pds
    rows = file_stream(spark, rows_folder, FIE_ROWS, glob, max_files)
    fies = cap.decode_rows(_located(rows, manifest))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        fdh.fdh_rows(batch, directives).write.mode("overwrite").parquet(f"{target}/rows/batch={batch_id}")
        (fdh.orphan_fies(batch, directives).agg(F.coalesce(F.sum("fies"), F.lit(0)).alias("fies_without_pd"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{target}/without_pd/batch={batch_id}"))
        batch.unpersist()

    run_to_end(fies, target, checkpoint, write)
    return read_batches(spark, f"{target}/rows")


def stream_hourly_captures(spark: SparkSession, rows_folder: str, segments: DataFrame, pds: DataFrame,
                           target: str, checkpoint: str, glob: str = "*.parquet",
                           max_files: int | None = None, allowed_lateness_hours: int = 24) -> DataFrame:
    """Captures and near replies per agent and event-time hour over the arriving rows.

    A streaming aggregation keeps one row per window in its state, and every
    micro-batch writes the new totals of the windows it changed. No window is
    ever dropped from the state, so rows that arrive late, even hours after
    their window, still count. Every batch also emits, once, the windows that
    ended more than ``allowed_lateness_hours`` before the latest event time seen
    (``<target>/emitted``), for consumers that want final windows only.
    """
    manifest = cap.good_segments(segments)
    directives = pds.select("pd_id", "agent_id")
    rows = file_stream(spark, rows_folder, FIE_ROWS, glob, max_files)
    fies = cap.decode_rows(_located(rows, manifest)).join(directives, "pd_id", "inner")
    totals = (fies.groupBy("agent_id", F.window("capture_time", "1 hour").alias("hour"))
              .agg(F.count(F.lit(1)).alias("captures"), F.count_if(is_reply("near_reply_addr")).alias("near_replies"))
              .select("agent_id", F.col("hour.start").alias("window_start"), "captures", "near_replies"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/totals/batch={batch_id}")
        _emit_closed(spark, target, batch_id, allowed_lateness_hours)

    run_to_end(totals, target, checkpoint, write, mode="update")
    return hourly_totals(spark, target)


def _emit_closed(spark: SparkSession, target: str, batch_id: int, lateness_hours: int) -> None:
    from hoplens.sinks.tables import path_exists
    closed = closed_windows(spark, target, lateness_hours)
    emitted_path = f"{target}/emitted"
    if path_exists(spark, emitted_path):
        # A replayed batch rewrites its own folder, so earlier batches decide what is new.
        earlier = spark.read.parquet(emitted_path).filter(F.col("batch") != batch_id)
        closed = closed.join(earlier.select("agent_id", "window_start"), ["agent_id", "window_start"], "left_anti")
    closed.write.mode("overwrite").parquet(f"{emitted_path}/batch={batch_id}")


def hourly_totals(spark: SparkSession, target: str) -> DataFrame:
    """Per (agent, hour) counts of everything the stream has read so far: each window's latest totals."""
    from hoplens.sinks.tables import path_exists
    path = f"{target}/totals"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "agent_id string, window_start timestamp, captures long, near_replies long")
    return (spark.read.parquet(path).groupBy("agent_id", "window_start")
            .agg(F.max_by(F.struct("captures", "near_replies"), "batch").alias("latest"))
            .select("agent_id", "window_start", "latest.*"))


def closed_windows(spark: SparkSession, target: str, allowed_lateness_hours: int = 24) -> DataFrame:
    """Windows that can no longer change: they ended more than the allowed lateness before
    the latest event time seen so far."""
    totals = hourly_totals(spark, target)
    latest = totals.agg(F.max("window_start").alias("_latest"))
    return (totals.crossJoin(latest)
            .filter(F.col("window_start") + F.expr(f"INTERVAL {allowed_lateness_hours + 1} HOURS") <= F.col("_latest"))
            .drop("_latest"))


_EVENT_LINE = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
                            T.StructField("line", T.StringType())])


def stream_connection_state(spark: SparkSession, lines_folder: str, target: str, checkpoint: str,
                            glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Each agent's latest connection state, kept by a streaming aggregation.

    The state store (in the checkpoint) holds one row per agent; every
    micro-batch rewrites the small state table with the agents it updated
    merged over the previous version.
    """
    lines = file_stream(spark, lines_folder, _EVENT_LINE, glob, max_files)
    history = eventlog.connection_history(lines)
    order = F.struct("event_time", "file_name", "line_number")
    state = history.groupBy("agent_id").agg(
        F.max_by(F.struct("connected", "agent_address", "event_time"), order).alias("s"),
        F.max(order).alias("_order"), F.count(F.lit(1)).alias("events"))
    out = state.select("agent_id", F.col("s")["connected"].alias("connected"),
                       F.col("s")["agent_address"].alias("agent_address"),
                       F.col("s")["event_time"].alias("last_event_time"), "events")

    run_to_end(out, target, checkpoint, _batch_writer(f"{target}/updates"), mode="update")
    return current_state(spark, target)


def current_state(spark: SparkSession, target: str) -> DataFrame:
    """The state table: per agent, its row from the latest batch that updated it."""
    updates = spark.read.parquet(f"{target}/updates")
    latest = updates.groupBy("agent_id").agg(F.max_by(F.struct(*[c for c in updates.columns if c not in
                                                                  ("agent_id", "batch")]), "batch").alias("r"))
    return latest.select("agent_id", "r.*").select("agent_id", "connected", "agent_address", "last_event_time", "events")
