"""Capture segments and rows: footer checks, decoding, filters and sampling.

A capture file (segment) covers ``interval_seconds`` from ``interval_start``;
each row stores seconds after that start. The footer, not the file name, is
authoritative. Row-level work joins the rows to the checked manifest (one row
per file, broadcast after a size check) and stays in native expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplens.functions.addresses import family, to16
from hoplens.functions.hashing import SAMPLE_BUCKETS, in_sample, keyed_hash, sample_threshold
from hoplens.functions.times import ceil_second, minus_seconds, parse_rfc3339, plus_seconds
from hoplens.operators.spread import spread

GOOD = "ok"
CAPTURE_FORMAT = "2a"


def segment_manifest(segments: DataFrame) -> DataFrame:
    """Checked footer values per file, with the first failing check as ``status``.

    ``bad_format`` (tag not exactly '2a'), ``bad_start`` (start not RFC 3339),
    ``bad_length`` (length not an integer above 0), else ``ok``.
    """
    start = parse_rfc3339("interval_start")
    text = F.col("interval_seconds")
    seconds = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))
    status = (F.when(~F.col("format").eqNullSafe(CAPTURE_FORMAT), "bad_format")
              .when(start.isNull(), "bad_start")
              .when(seconds.isNull() | (seconds <= 0), "bad_length")
              .otherwise(GOOD))
    return segments.select("file_name", "collector", start.alias("interval_start"),
                           seconds.alias("interval_seconds"), status.alias("status"))


def good_segments(segments: DataFrame) -> DataFrame:
    return segment_manifest(segments).filter(F.col("status") == GOOD).drop("status")


def capture_manifest(segments: DataFrame, rows: DataFrame) -> DataFrame:
    """Every segment with its checked footer, row count and status (before any decoding)."""
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    return (segment_manifest(segments).join(counts, "file_name", "left")
            .select("file_name", "collector", "interval_start", "interval_seconds",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "status"))


def rows_in_good_segments(segments: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of good segments with ``interval_start``, ``interval_seconds``, ``collector``
    and ``capture_time`` attached. Rows of bad or unknown files are left out."""
    manifest = good_segments(segments)
    return (rows.join(manifest, "file_name", "inner")
            .withColumn("capture_time", plus_seconds("interval_start", "capture_second")))


def _recv_time(capture_time, transit, age, raw_addr):
    ok = raw_addr.isNotNull() & (F.length(raw_addr) > 0) & transit.isNotNull() & age.isNotNull()
    return F.when(ok, minus_seconds(capture_time, transit.cast("long") + age.cast("long")))


def decode_rows(located: DataFrame) -> DataFrame:
    """Capture rows (with ``capture_time``) to the FIE schema.

    Addresses become 16 bytes (IPv4 mapped; other lengths NULL); a receive time
    is capture - (transit + age), NULL when transit, age or the raw address is
    NULL or empty. A saturated 255 is subtracted as is. Sent times are unknown.
    """
    near, far = F.col("near_reply_addr"), F.col("far_reply_addr")
    transit = F.col("fie_transit_s")
    return located.select(
        F.lit(CAPTURE_FORMAT).alias("source_format"),
        F.col("pd_id").cast("long").alias("pd_id"),
        F.col("capture_time"),
        transit.cast("short").alias("fie_transit_s"),
        to16(near).alias("near_reply_addr"),
        to16(far).alias("far_reply_addr"),
        F.lit(None).cast("timestamp").alias("near_probe_sent_time"),
        _recv_time(F.col("capture_time"), transit, F.col("near_reply_age_s"), near).alias("near_reply_recv_time"),
        F.lit(None).cast("timestamp").alias("far_probe_sent_time"),
        _recv_time(F.col("capture_time"), transit, F.col("far_reply_age_s"), far).alias("far_reply_recv_time"),
    )


def decode_captures(segments: DataFrame, rows: DataFrame) -> DataFrame:
    """FIEs of every row of every good segment; repeated rows stay."""
    return decode_rows(rows_in_good_segments(segments, rows))


def time_window(located: DataFrame, start=None, end=None) -> DataFrame:
    """Half-open ``[start, end)`` on ``capture_time``; bounds are rounded up to whole seconds.

    Late rows are judged by their own capture time, so only segments that
    start at or after ``end`` can be skipped as a whole.
    """
    lo, hi = ceil_second(start), ceil_second(end)
    if lo is not None and hi is not None and not lo < hi:
        raise ValueError(f"time window start {lo} must precede end {hi}")
    out = located
    if hi is not None:
        out = out.filter(F.col("interval_start") < F.lit(hi)).filter(F.col("capture_time") < F.lit(hi))
    if lo is not None:
        out = out.filter(F.col("capture_time") >= F.lit(lo))
    return out


def parse_id_list(inline: Iterable[int] | None = None, list_text: str | None = None) -> list[int]:
    """Union of inline IDs and an ID-list file's lines ('#' and blank lines skipped).

    An empty result, a non-number or an ID of 2**32 or more is an error.
    """
    ids = set()
    for value in inline or []:
        ids.add(int(value))
    for raw in (list_text or "").splitlines():
        line = raw.strip()
        if not line or line.startswith("#"):
            continue
        if not line.lstrip("+").isdigit():
            raise ValueError(f"not a directive ID: {line!r}")
        ids.add(int(line))
    if not ids:
        raise ValueError("the directive ID list is empty")
    bad = [i for i in ids if i < 0 or i >= 2 ** 32]
    if bad:
        raise ValueError(f"directive IDs out of the 32-bit range: {sorted(bad)}")
    return sorted(ids)


def keep_directives(df: DataFrame, ids: list[int], id_col: str = "pd_id") -> DataFrame:
    """Rows whose directive is listed: a semi join with the ID list, which Spark broadcasts if it is small."""
    spark = df.sparkSession
    id_df = spark.createDataFrame([(i,) for i in ids], f"{id_col} long")
    return df.join(id_df, id_col, "left_semi")


def sample_directives(df: DataFrame, percent: float, seed=0, id_col: str = "pd_id",
                      ids: list[int] | None = None) -> DataFrame:
    """All rows of a deterministic ``percent`` of directives; 0 and 100 mean everything."""
    if ids is not None and percent:
        raise ValueError("a sample percentage cannot be combined with an ID list")
    if percent < 0 or percent > 100:
        raise ValueError(f"sample percentage out of range: {percent}")
    if percent in (0, 100):
        return df
    return df.filter(in_sample(id_col, percent, seed))


def sample_tiers(df: DataFrame, percents=(1, 5, 25, 50, 100), seed=0, id_col: str = "pd_id") -> DataFrame:
    """One scan, one output row per (tier, row) the row belongs to; tiers nest.

    A row is in tier p when its directive's bucket is below trunc(p / 100 * 1e6);
    tier 100 holds every row.
    """
    bucket = F.pmod(keyed_hash(id_col, seed), F.lit(SAMPLE_BUCKETS))
    tiers = F.array(*[F.struct(F.lit(int(p)).alias("p"), F.lit(sample_threshold(p)).alias("t"))
                      for p in sorted(percents)])
    keep = F.filter(tiers, lambda tier: (tier["p"] >= 100) | (bucket < tier["t"]))
    return df.withColumn("tier_percent", F.explode(F.transform(keep, lambda tier: tier["p"])))


def late_rows(located: DataFrame) -> DataFrame:
    """Rows whose second lies at or past their segment's length."""
    return (located.filter(F.col("capture_second") >= F.col("interval_seconds"))
            .select("file_name", "row_index", "pd_id", "capture_time",
                    (F.col("capture_second") - F.col("interval_seconds")).cast("long").alias("seconds_late")))


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Groups of rows written more than once in one file (NULLs compare equal)."""
    value_cols = ["pd_id", "capture_second", "near_reply_addr", "far_reply_addr",
                  "near_reply_age_s", "far_reply_age_s", "fie_transit_s"]
    dealt = spread(rows.select("file_name", *value_cols), rows.count(), "file_name", "pd_id", "capture_second")
    # groupBy treats NULL keys as one value, which is the copy semantics wanted here.
    groups = dealt.groupBy("file_name", *value_cols).agg(F.count(F.lit(1)).alias("n"))
    return (groups.filter(F.col("n") > 1).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("groups"), F.sum(F.col("n") - 1).cast("long").alias("extra_rows")))


def reply_age_profile(located: DataFrame) -> DataFrame:
    """Counts per (family of the near address, measure, value) for ages and transit."""
    fam = family(to16("near_reply_addr"))
    measures = F.array(
        F.struct(F.lit("near_age").alias("measure"), F.col("near_reply_age_s").alias("value")),
        F.struct(F.lit("far_age").alias("measure"), F.col("far_reply_age_s").alias("value")),
        F.struct(F.lit("transit").alias("measure"), F.col("fie_transit_s").alias("value")))
    exploded = located.select(fam.alias("family"), F.inline(measures)).filter(F.col("value").isNotNull())
    return (exploded.groupBy("family", "measure", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("family").cast("int"), "measure", F.col("value").cast("short"), "rows"))
