"""Writing merged capture archives.

An archive folder holds generations of zstd Parquet (``gen-<id>/``, one
sub-folder per collector, rows sorted by interval start and row position) and
``_manifest.json`` naming the current generation with its format, rows, files
and interval bounds per collector. The manifest is written last, after the
written rows were counted, so it is the commit marker: a reader never sees a
half-written archive, and replacing an archive (``overwrite``) publishes a new
generation without deleting the old one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplens.operators import archive
from hoplens.schemas import MERGED
from hoplens.session import new_run_dir
from hoplens.sinks.tables import PublishError, path_exists

MANIFEST = "_manifest.json"
#: No archive is cut into files of fewer rows for the sake of more tasks.
SMALLEST_FILE = 50_000


def _write_text(spark, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _read_text(spark, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_archive(segments: DataFrame, rows: DataFrame, out: str, overwrite: bool = False, file_rows: int = archive.FILE_ROWS) -> dict:
    """Merge capture files into a new archive generation and commit it with the manifest.

    Read by name, the files of a collector give its rows in order. The archive
    is committed only if it holds as many rows as its capture files. Where every
    collector is refused, the archive is empty.
    """
    spark = rows.sparkSession
    root = out.rstrip("/")
    if path_exists(spark, out) and not overwrite:
        raise PublishError(f"archive already exists: {out}")
    where = new_run_dir(spark, "archive_layout")
    archive.archive_layout(segments, rows).write.parquet(where)
    layout = spark.read.parquet(where)
    collectors = {r.collector: r.asDict() for r in archive.archive_metadata(layout).collect()}
    total = layout.agg(F.max(F.col("before") + F.col("rows"))).first()[0] or 0
    # Small archives have smaller files, so that all cores write them.
    file_rows = min(file_rows, max(SMALLEST_FILE, total // spark.sparkContext.defaultParallelism + 1))
    files = total // file_rows + 1
    gen = f"gen-{uuid.uuid4().hex[:12]}"
    number = F.floor((F.col("before") + F.col("row_index")) / file_rows).cast("int")
    (rows.join(layout, "file_name").select(*archive.archive_columns(), number.alias("_file"))
     .repartitionById(files, "_file").sortWithinPartitions(*archive.ARCHIVE_ORDER).drop("_file")
     .write.option("compression", "zstd").partitionBy("collector").parquet(f"{root}/{gen}"))
    written, expected = spark.read.schema(MERGED).parquet(f"{root}/{gen}").count(), sum(c["rows"] for c in collectors.values())
    if written != expected:
        raise PublishError(f"archive wrote {written} rows, its capture files hold {expected}; not published")
    manifest = {"generation": gen, "format": archive.MERGED_FORMAT, "rows": written,
                "collectors": {name or "": {k: v for k, v in c.items() if k != "collector"} for name, c in collectors.items()}}
    _write_text(spark, f"{root}/{MANIFEST}", json.dumps(manifest, sort_keys=True))
    return manifest


def read_manifest(spark, out: str) -> dict:
    return json.loads(_read_text(spark, f"{out.rstrip('/')}/{MANIFEST}"))


def read_archive(spark, out: str) -> DataFrame:
    """The current generation of an archive, as merged rows."""
    data = spark.read.schema(MERGED).parquet(f"{out.rstrip('/')}/{read_manifest(spark, out)['generation']}")
    return data.select("collector", *[c for c in data.columns if c != "collector"])
