"""Readers for files as collectors and orchestrators write them.

- Capture files (``fies2a-*.parquet``): rows with their file name and row
  position from Spark's hidden ``_metadata`` columns, and a manifest of footer
  values (format tag, interval start, interval length) in the shape of the
  landed ``fie_segments`` table. Any file system that Spark can open will do.
- JSON-lines files (directives, event logs): one row per line with its file
  name and 1-based line number, numbered per split and prefix-summed, so no
  file is read by one task unless it is one split. Gzip files are read by
  their ``.gz`` extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoplens.operators.ordinals import with_ordinal

# Footer keys of capture files end in these names: the format tag, the interval
# start and its length in seconds (the part before them names the writer).
FOOTER_FORMAT = "fies.format"
FOOTER_START = "fies.interval_start"
FOOTER_SECONDS = "fies.interval_seconds"
CAPTURE_GLOB = "fies2a-*.parquet"



def _footer(spark: SparkSession, path: str) -> dict[str, str]:
    """A Parquet file's own metadata by the last two parts of each key, through Hadoop's file systems."""
    hadoop, parquet = spark._jvm.org.apache.hadoop, spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(hadoop.fs.Path(path), spark._jsc.hadoopConfiguration())
    reader = parquet.ParquetFileReader.open(file)
    try:
        return {".".join(key.split(".")[-2:]): value for key, value in dict(reader.getFileMetaData().getKeyValueMetaData()).items()}
    finally:
        reader.close()


def capture_rows(spark: SparkSession, folder: str, glob: str = CAPTURE_GLOB) -> DataFrame:
    """Capture rows with ``file_name`` and ``row_index`` (position in the file)."""
    df = spark.read.option("pathGlobFilter", glob).parquet(folder)
    return df.select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.row_index").alias("row_index"), *df.columns)


def capture_manifest(spark: SparkSession, folder: str, glob: str = CAPTURE_GLOB) -> DataFrame:
    """One row per capture file with its footer values, in the landed segment table's shape.

    An empty folder is an error.
    """
    # Listing files, not rows, also finds captures without any row.
    found = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
             .select(F.col("path"), F.unix_micros("modificationTime").alias("written")).collect())
    if not found:
        raise FileNotFoundError(f"no capture files matching {glob} in {folder}")
    footers = [(r.path.rsplit("/", 1)[-1], *map(_footer(spark, r.path).get, (FOOTER_FORMAT, FOOTER_START, FOOTER_SECONDS)), r.written)
               for r in found]
    manifest = spark.createDataFrame(footers, "file_name string, format string, interval_start string, interval_seconds string, written long")
    return manifest.select("file_name", F.lit(None).cast("string").alias("collector"), "format", "interval_start", "interval_seconds",
                           F.timestamp_micros("written").alias("written_at"))


def text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """(file_name, line_number, line) for every line, blank ones included, numbered from 1."""
    reader = spark.read if glob is None else spark.read.option("pathGlobFilter", glob)
    df = reader.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    numbered = with_ordinal(df, [F.col("_block"), F.col("_pos")], bucket=F.col("_block"), name="_n",
                            group_cols=["file_name"])
    return numbered.select("file_name", (F.col("_n") + 1).alias("line_number"), "line")


def directive_lines(spark: SparkSession, path: str, first_id: int = 0, glob: str | None = None) -> DataFrame:
    """Directive file lines with the first ID of each file: files take consecutive ID ranges
    in name order, starting at ``first_id``."""
    lines = text_lines(spark, path, glob)
    counts = (lines.filter(~F.col("line").rlike(r"^\s*$")).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("_n")))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    firsts = counts.select("file_name", (F.lit(first_id) + F.coalesce(F.sum("_n").over(before), F.lit(0)))
                           .alias("first_id"))
    return lines.join(F.broadcast(firsts), "file_name", "left").select(
        "file_name", "line_number", "line", F.coalesce("first_id", F.lit(first_id)).cast("long").alias("first_id"))
