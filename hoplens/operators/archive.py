"""Segment layout checks, merged archives of capture segments and their verification.

A collector writes one segment per interval. Merging turns a collector's good
segments into one ordered archive in the merged (``2m``) format, where times
are Unix seconds and the receive-side arithmetic is done once. Layout and
verification work on the manifest (one row per file) or on the archive with
time-bucketed windows, never on one collector in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplens.functions.addresses import to16
from hoplens.operators.captures import good_segments
from hoplens.operators.sequences import with_previous
from hoplens.operators.spread import spread

MERGED_FORMAT = "2m"
ARCHIVE_ORDER = ["collector", "interval_start", "row_index"]

#: Rows of a capture file that are checked together.
ROW_BLOCK = 1_000_000
#: Rows of an archive file.
FILE_ROWS = 4_000_000


def segment_layout(segments: DataFrame) -> DataFrame:
    """Each good segment against the previous one of its collector: overlap, gap or ok.

    The window runs over the manifest, one row per file.
    """
    good = good_segments(segments)
    w = Window.partitionBy("collector").orderBy("interval_start", "file_name")
    prev_end = F.timestamp_seconds(F.lag(F.unix_seconds("interval_start")).over(w)
                                   + F.lag("interval_seconds").over(w))
    d = good.withColumn("previous_end", prev_end).filter(F.col("previous_end").isNotNull())
    delta = (F.unix_seconds("interval_start") - F.unix_seconds("previous_end")).cast("long")
    kind = F.when(delta < 0, "overlap").when(delta > 0, "gap").otherwise("ok")
    return d.select("collector", "file_name", "interval_start", "previous_end", kind.alias("kind"),
                    delta.alias("delta_seconds"))


def refused_collectors(segments: DataFrame) -> DataFrame:
    """Collectors with an overlapping segment; merging refuses them."""
    return segment_layout(segments).filter(F.col("kind") == "overlap").select("collector").distinct()


def accepted_segments(segments: DataFrame) -> DataFrame:
    """Good segments of collectors that are not refused; segments without a collector are those of one unnamed collector."""
    refused = refused_collectors(segments).withColumnRenamed("collector", "_refused")
    return good_segments(segments).join(refused, F.col("collector").eqNullSafe(F.col("_refused")), "left_anti")


def archive_layout(segments: DataFrame, rows: DataFrame) -> DataFrame:
    """Accepted segments with their number of ``rows`` and the rows ``before`` them in archive order.

    A row's place in the archive follows from this table, which has one row per
    capture file, without sorting all rows.
    """
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), (F.max("row_index") + 1).alias("_span"))
    layout = accepted_segments(segments).join(counts, "file_name", "left").withColumn("_span", F.coalesce("_span", F.lit(0)))
    upto = F.sum("_span").over(Window.orderBy("collector", "interval_start", "file_name"))
    return layout.withColumn("rows", F.coalesce("rows", F.lit(0))).withColumn("before", upto - F.col("_span")).drop("_span")


def merged_rows(segments: DataFrame, rows: DataFrame) -> DataFrame:
    """Archive rows of every collector whose good segments do not overlap.

    Times are Unix seconds; each derived time is NULL when an operand is;
    addresses are copied byte for byte.
    """
    return rows.join(accepted_segments(segments), "file_name", "inner").select(*archive_columns())


def archive_columns() -> list[F.Column]:
    """Archive columns of capture rows that are joined with their segments."""
    capture = F.unix_seconds("interval_start") + F.col("capture_second")
    build = capture - F.col("fie_transit_s")
    return ["collector", "interval_start", "row_index", "pd_id",
            capture.cast("long").alias("capture_time"), build.cast("long").alias("fie_build_time"),
            (build - F.col("near_reply_age_s")).cast("long").alias("near_reply_time"),
            (build - F.col("far_reply_age_s")).cast("long").alias("far_reply_time"),
            "near_reply_addr", "far_reply_addr"]


def archive_metadata(layout: DataFrame) -> DataFrame:
    """Per collector, what its archive must hold by its capture files: rows, files and interval bounds in UTC."""
    def instant(seconds):
        return F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ssXXX")

    start = F.unix_seconds("interval_start")
    return layout.groupBy("collector").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
        instant(F.min(start)).alias("first_interval_start"), instant(F.max(start)).alias("last_interval_start"),
        instant(F.max(start + F.col("interval_seconds"))).alias("interval_end"))


def decode_merged(merged: DataFrame) -> DataFrame:
    """Archive rows to the FIE schema, as :func:`hoplens.operators.captures.decode_rows` does for capture rows."""
    def received(seconds, address):
        return F.when(F.length(address) > 0, F.timestamp_seconds(seconds))

    unknown = F.lit(None).cast("timestamp")
    return merged.select(
        F.lit(MERGED_FORMAT).alias("source_format"), "pd_id", F.timestamp_seconds("capture_time").alias("capture_time"),
        (F.col("capture_time") - F.col("fie_build_time")).cast("short").alias("fie_transit_s"),
        to16("near_reply_addr").alias("near_reply_addr"), to16("far_reply_addr").alias("far_reply_addr"),
        unknown.alias("near_probe_sent_time"), received("near_reply_time", "near_reply_addr").alias("near_reply_recv_time"),
        unknown.alias("far_probe_sent_time"), received("far_reply_time", "far_reply_addr").alias("far_reply_recv_time"))


COMPARED = ["pd_id", "capture_time", "fie_build_time", "near_reply_addr", "far_reply_addr", "near_reply_time", "far_reply_time"]


def reconcile(merged: DataFrame, fies: DataFrame) -> DataFrame:
    """Per hour, how many captures the archive and the FIE table hold, share, and hold alone.

    Equal rows are counted on both sides and the lesser number matches, so
    repeated rows count one by one and no row has to meet its partner.
    """
    def widened(address: str) -> F.Column:
        return F.when(F.length(address) == 4, to16(address)).otherwise(F.col(address)).alias(address)

    archived = merged.select("pd_id", "capture_time", "fie_build_time", widened("near_reply_addr"), widened("far_reply_addr"),
                             "near_reply_time", "far_reply_time", F.lit(1).alias("a"), F.lit(0).alias("t"))
    built = F.floor((F.unix_micros("capture_time") - F.col("fie_transit_s").cast("long") * 1_000_000) / 1_000_000)
    loaded = fies.select("pd_id", F.unix_seconds("capture_time").alias("capture_time"), built.alias("fie_build_time"), "near_reply_addr",
                         "far_reply_addr", F.unix_seconds("near_reply_recv_time").alias("near_reply_time"),
                         F.unix_seconds("far_reply_recv_time").alias("far_reply_time"), F.lit(0).alias("a"), F.lit(1).alias("t"))
    both = spread(archived.unionByName(loaded), merged.count() + fies.count(), "pd_id", "capture_time")
    rows = both.groupBy(*COMPARED).agg(F.sum("a").alias("a"), F.sum("t").alias("t"))
    matched = F.least("a", "t")
    return (rows.groupBy(F.date_trunc("hour", F.timestamp_seconds("capture_time")).alias("hour"))
            .agg(F.sum("a").alias("archive_rows"), F.sum("t").alias("table_rows"), F.sum(matched).alias("matched"),
                 F.sum(F.col("a") - matched).alias("only_archive"), F.sum(F.col("t") - matched).alias("only_table")))


def verify_archive(merged: DataFrame, segments: DataFrame, rows: DataFrame) -> DataFrame:
    """Per (collector, segment): expected and archived rows, backward steps, order breaks, missing.

    A row's segment is (capture_time - origin) div L, where all the
    collector's good segments share the length L and align to the first
    start (the origin). A collector that breaks this is an error.
    """
    good = good_segments(segments)
    shape = good.groupBy("collector").agg(F.min("interval_start").alias("origin"),
                                          F.min("interval_seconds").alias("L"),
                                          F.max("interval_seconds").alias("_lmax"))
    return _verify(merged, good, shape, rows)


def _verify(merged, good, shape, rows):
    misaligned = (good.join(shape, "collector")
                  .withColumn("_bad", F.pmod(F.unix_seconds("interval_start") - F.unix_seconds("origin"), F.col("L")) != 0)
                  .groupBy("collector").agg(F.max(F.col("_bad").cast("int")).alias("_bad")))
    shape = shape.join(misaligned, "collector").join(merged.select("collector").distinct(), "collector", "left_semi")
    uneven = shape.filter((F.col("L") != F.col("_lmax")) | (F.col("_bad") != 0)).select("collector").collect()
    if uneven:
        raise ValueError(f"segments of unequal length or off the grid: {sorted(r.collector for r in uneven)}")
    ok_shape = shape.select("collector", "origin", "L")
    seg_of = ((F.col("capture_time") - F.unix_seconds("origin")) / F.col("L"))
    a = merged.join(F.broadcast(ok_shape), "collector").withColumn("segment", F.floor(seg_of).cast("long"))
    prev = with_previous(a, ["collector"], [F.col("interval_start"), F.col("row_index")],
                         ["segment", "pd_id", "capture_time"],
                         F.unix_seconds("interval_start") * 1_000_000 + F.floor(F.col("row_index") / ROW_BLOCK))
    backward = F.col("has_prev") & (F.col("segment") < F.col("prev_segment"))
    same = F.col("has_prev") & (F.col("segment") == F.col("prev_segment"))
    lower = ((F.col("pd_id") < F.col("prev_pd_id"))
             | ((F.col("pd_id") == F.col("prev_pd_id")) & (F.col("capture_time") < F.col("prev_capture_time"))))
    actual = prev.groupBy("collector", "segment").agg(
        F.count(F.lit(1)).alias("actual_rows"), F.count_if(backward).alias("backward_steps"),
        F.count_if(same & lower).alias("out_of_order"))
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    expected = (good.join(ok_shape, "collector").join(counts, "file_name", "left")
                .withColumn("segment", F.floor((F.unix_seconds("interval_start") - F.unix_seconds("origin"))
                                               / F.col("L")).cast("long"))
                .groupBy("collector", "segment").agg(F.sum(F.coalesce("_n", F.lit(0))).alias("expected_rows")))
    out = expected.join(actual, ["collector", "segment"], "full_outer")
    exp_rows = F.coalesce("expected_rows", F.lit(0)).cast("long")
    act_rows = F.coalesce("actual_rows", F.lit(0)).cast("long")
    return out.select("collector", "segment", exp_rows.alias("expected_rows"), act_rows.alias("actual_rows"),
                      F.coalesce("backward_steps", F.lit(0)).cast("long").alias("backward_steps"),
                      F.coalesce("out_of_order", F.lit(0)).cast("long").alias("out_of_order"),
                      ((exp_rows > 0) & (act_rows == 0)).alias("missing"))
