"""Table-loading jobs: check inputs, build, publish create-only, verify, log the run.

Each job is a short sequence of DataFrame plans around :func:`publish_table`.
A dry run is ``build_*`` plus ``explain()``; nothing is written until the
counts that decide success are known.
"""

from __future__ import annotations

import sys
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplens.operators import archive
from hoplens.operators import captures as cap
from hoplens.operators import directives as dirs
from hoplens.operators import handles as fdh
from hoplens.operators.compare import compare_exports
from hoplens.schemas import FULL_FIE
from hoplens.session import new_run_dir
from hoplens.sinks.archive import read_archive, read_manifest, write_archive
from hoplens.sinks.tables import JSON_TIME, PublishError, publish_table, record_run, require_columns
from hoplens.sources import files

FIE_ROW_COLUMNS = ["file_name", "row_index", "pd_id", "capture_second", "near_reply_addr",
                   "far_reply_addr", "near_reply_age_s", "far_reply_age_s", "fie_transit_s"]
PD_LINE_COLUMNS = ["file_name", "line_number", "line", "first_id"]


def _logged(spark, history, operation, table, command, body):
    started = time.time()
    try:
        result = body()
    except BaseException as exc:
        if history:
            record_run(spark, history, operation, table, command, started, exc)
        raise
    if history:
        record_run(spark, history, operation, table, command, started)
    return result


def upload_fies(segments: DataFrame, rows: DataFrame, target: str, history: str | None = None,
                strict: bool = False, start=None, end=None, ids=None, percent: float = 0,
                seed=0, offset: int = 0, limit: int = -1, dry_run: bool = False) -> DataFrame:
    """Decode capture rows of good segments into a published FIE table.

    Files with a bad footer are reported on stderr and left out (``strict``
    raises instead). The write is create-only, clustered by (pd_id,
    capture_time), and its count must equal the selected rows. A dry run
    prints the physical plan and returns the unpublished rows.
    """
    spark = rows.sparkSession
    require_columns(rows, FIE_ROW_COLUMNS, "capture rows")

    def selected() -> DataFrame:
        located = cap.time_window(cap.rows_in_good_segments(segments, rows), start, end)
        located = cap.sample_directives(located, percent, seed, ids=ids)
        if ids is not None:
            located = cap.keep_directives(located, cap.parse_id_list(ids))
        if offset or limit >= 0:
            from hoplens.operators.slicing import slice_rows
            located = slice_rows(located, offset, limit)
        return cap.decode_rows(located)

    if dry_run:
        fies = selected()
        fies.explain("formatted")
        return fies

    def body():
        manifest = cap.segment_manifest(segments)
        bad = manifest.filter(F.col("status") != cap.GOOD).select("file_name", "status").collect()
        if bad:
            if strict:
                raise PublishError(f"capture files with a bad footer: {[tuple(b) for b in bad]}")
            for b in bad:
                print(f"skipping {b.file_name}: {b.status}", file=sys.stderr)
        if manifest.filter(F.col("status") == cap.GOOD).limit(1).count() == 0:
            raise PublishError("no capture file with a good footer")
        # The selected rows are counted while they are written (one pass), then checked
        # against the rows the published files hold.
        # Large tables get more files, so that no task sorts more rows than an archive file holds.
        files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // archive.FILE_ROWS + 1)
        return publish_table(selected(), target, cluster_by=["pd_id", "capture_time"], partitions=files, count_while_writing=True)

    return _logged(spark, history, "upload_fies", target, "upload-fies", body)


def upload_capture_files(spark: SparkSession, folder: str, target: str, **options) -> DataFrame:
    """:func:`upload_fies` for a folder of capture files as collectors write them."""
    return upload_fies(files.capture_manifest(spark, folder), files.capture_rows(spark, folder), target, **options)


def merge_capture_files(segments: DataFrame, rows: DataFrame, out: str, overwrite: bool = False) -> DataFrame:
    """Merge each collector's good capture files into an ordered archive and return its rows.

    Gaps and files with a bad footer are reported on stderr; a collector whose
    files overlap is reported and left out.
    """
    for r in archive.segment_layout(segments).filter(F.col("kind") != "ok").collect():
        level = "refusing collector" if r.kind == "overlap" else "warning"
        print(f"{level} {r.collector}: {r.kind} of {r.delta_seconds} s before {r.file_name}", file=sys.stderr)
    for r in cap.segment_manifest(segments).filter(F.col("status") != cap.GOOD).collect():
        print(f"leaving out {r.file_name}: {r.status}", file=sys.stderr)
    write_archive(segments, rows, out, overwrite=overwrite)
    return read_archive(rows.sparkSession, out)


def merge_capture_folder(spark: SparkSession, folder: str, out: str, overwrite: bool = False) -> DataFrame:
    """:func:`merge_capture_files` for a folder of one collector's capture files."""
    return merge_capture_files(files.capture_manifest(spark, folder), files.capture_rows(spark, folder), out, overwrite)


def upload_archive(spark: SparkSession, folder: str, target: str, history: str | None = None) -> DataFrame:
    """Load a merged archive into a published FIE table, once the hourly capture files are gone.

    The archive's format tag must be right, and the table must get as many rows
    as the archive says it has.
    """
    def body():
        manifest = read_manifest(spark, folder)
        if manifest.get("format") != archive.MERGED_FORMAT:
            raise PublishError(f"{folder} has format {manifest.get('format')!r}, expected {archive.MERGED_FORMAT!r}")
        return publish_table(archive.decode_merged(read_archive(spark, folder)), target, cluster_by=["pd_id", "capture_time"],
                             expected_rows=manifest["rows"])

    return _logged(spark, history, "upload_archive", target, "upload-archive", body)


def upload_pds(lines: DataFrame, target: str, history: str | None = None, strict: bool = False) -> DataFrame:
    """Load directive lines into a published PD table ordered by pd_id.

    Every invalid line is reported with file, line, ID and reason; ``strict``
    fails on the first. An empty input or an ID of 4294967295 or more fails.
    """
    spark = lines.sparkSession
    require_columns(lines, PD_LINE_COLUMNS, "directive lines")

    def body():
        # Lines are parsed and numbered once; the counts, the rejects and the table all read the result.
        where = new_run_dir(spark, "checked_lines")
        (dirs.checked_lines(lines).select("file_name", "line_number", "reason", *dirs.directive_columns(F.col("pd_id"))).write.parquet(where))
        checked = spark.read.parquet(where)
        stats = checked.agg(F.count(F.lit(1)).alias("n"), F.max("pd_id").alias("max_id"),
                            F.count_if(F.col("reason").isNull()).alias("valid")).first()
        if not stats.n:
            raise PublishError("no directive lines in the input")
        if stats.max_id is not None and stats.max_id >= dirs.MAX_ID:
            raise PublishError(f"directive ID {stats.max_id} is out of range")
        rejects = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_number", "pd_id", "reason")
        shown = rejects.orderBy("file_name", "line_number").limit(10).collect()
        if strict and shown:
            raise PublishError(f"invalid directive {tuple(shown[0])}")
        # The full reject report is a table beside the PD table; only a preview is printed.
        rejects.write.parquet(f"{target.rstrip('/')}_rejects")
        for r in shown:
            print(f"invalid directive {r.file_name}:{r.line_number} id {r.pd_id}: {r.reason}", file=sys.stderr)
        pds = checked.filter(F.col("reason").isNull()).drop("file_name", "line_number", "reason")
        published = publish_table(pds, target, cluster_by=["pd_id"], expected_rows=stats.valid)
        for r in dirs.directives_per_agent(published).orderBy("agent_id").collect():  # one row per agent
            print(f"{r.agent_id}: {r.pds} directives", file=sys.stderr)
        return published

    return _logged(spark, history, "upload_pds", target, "upload-pds", body)


def consolidate_directives(pds: DataFrame, out: str) -> DataFrame:
    """Write each directive once, as JSON lines in the order of new IDs, and return the map from old IDs to new ones.

    The written lines are loaded back with the first ID 0; unless that gives
    exactly the directives under their new IDs, the job fails.
    """
    spark = pds.sparkSession
    numbered = publish_table(dirs.renumber_directives(pds), f"{out}/id_map")
    wanted = numbered.filter(~F.col("repeated")).select(F.col("new_pd_id").alias("pd_id"), *dirs.DIRECTIVE_VALUES)
    (dirs.directive_json_lines(wanted).repartitionByRange("pd_id").sortWithinPartitions("pd_id").select("line").write.text(f"{out}/directives"))
    loaded = dirs.directives(files.directive_lines(spark, f"{out}/directives"))
    same = wanted.select(F.struct(*wanted.columns).alias("wanted"), "pd_id").join(
        loaded.select(F.struct(*wanted.columns).alias("loaded"), "pd_id"), "pd_id", "full_outer")
    wrong = same.filter(~F.col("wanted").eqNullSafe(F.col("loaded"))).count()
    if wrong:
        raise PublishError(f"{wrong} directives of {out}/directives do not load back as they were")
    return numbered.select("pd_id", "new_pd_id", "repeated")


def compute_fdhs(fies: DataFrame, pds: DataFrame, target: str, history: str | None = None,
                 dry_run: bool = False) -> DataFrame:
    """Join FIEs and PDs into a published FDH table, checked by the count law.

    Written rows must equal near-reply FIEs minus those without a PD; a pd_id
    held by two PDs breaks that law and nothing is published. A dry run prints
    the physical plan and returns the unpublished rows.
    """
    if dry_run:
        rows = fdh.fdh_rows(fies, pds)
        rows.explain("formatted")
        return rows
    spark = fies.sparkSession
    require_columns(fies, ["pd_id", "capture_time", "near_reply_addr", "far_reply_addr"], "FIE table")
    require_columns(pds, ["pd_id", "agent_id", "ip_version", "destination_addr", "near_ttl"], "PD table")

    # The PD table is a dimension read by the audit, the duplicate check and the join:
    # keep it in executor memory for the job (recomputed from its source if a copy is lost).
    pds = pds.persist()

    def body():
        audit = fdh.audit_sources(fies, pds).first()
        if audit.without_pd:
            print(f"{audit.without_pd} FIEs with a near reply have no PD", file=sys.stderr)
        duplicated = fdh.duplicated_pd_ids(pds)
        if duplicated.limit(1).count():
            duplicated.write.parquet(f"{target.rstrip('/')}_duplicates")
            raise PublishError(f"IDs held by more than one PD are listed in {target.rstrip('/')}_duplicates")
        if audit.expected_fdhs == 0:
            raise PublishError("the handle join would be empty")
        rows = fdh.fdh_rows(fies, pds)
        return publish_table(rows, target, cluster_by=fdh.FDH_CLUSTER, expected_rows=audit.expected_fdhs)

    try:
        return _logged(spark, history, "compute_fdhs", target, "compute-fdhs", body)
    finally:
        pds.unpersist()


def upload_agents(instances: DataFrame, subnets: DataFrame, reports: DataFrame, target: str,
                  history: str | None = None) -> DataFrame:
    """Append agent snapshots (inventory plus runtime columns) to the agents table.

    Each snapshot's appended rows are counted back from the table; the table
    is only ever appended to, never dropped. Records with a bad creation time
    are reported, and agents per image are printed. Returns the health counts
    per snapshot of the appended rows.
    """
    from hoplens.operators import fleet

    spark = instances.sparkSession

    def body():
        where = new_run_dir(spark, "rejects")
        fleet.rejected_instances(instances).write.parquet(where)
        rejected = spark.read.parquet(where).count()
        if rejected:
            print(f"{rejected} inventory records rejected for a bad creation time: {where}", file=sys.stderr)
        snapshot = fleet.agent_snapshot(instances, subnets)
        table = snapshot.join(fleet.agent_runtime(snapshot, reports), ["snapshot_time", "agent_id"], "inner")
        table = table.persist()
        try:
            expected = {r.snapshot_time: r.n for r in  # one row per snapshot
                        table.groupBy("snapshot_time").agg(F.count(F.lit(1)).alias("n")).collect()}
            times = list(expected)
            before = {}
            from hoplens.sinks.tables import path_exists
            if path_exists(spark, target):
                before = {r.snapshot_time: r.n for r in spark.read.parquet(target)
                          .filter(F.col("snapshot_time").isin(times))
                          .groupBy("snapshot_time").agg(F.count(F.lit(1)).alias("n")).collect()}
            table.write.mode("append").parquet(target)
            after = {r.snapshot_time: r.n for r in spark.read.parquet(target)
                     .filter(F.col("snapshot_time").isin(times))
                     .groupBy("snapshot_time").agg(F.count(F.lit(1)).alias("n")).collect()}
            for t, n in expected.items():
                if after.get(t, 0) - before.get(t, 0) != n:
                    raise PublishError(f"snapshot {t}: appended {after.get(t, 0) - before.get(t, 0)} rows, expected {n}")
            appended = spark.read.parquet(target).filter(F.col("snapshot_time").isin(times))
            for r in (appended.groupBy("agent_image").agg(F.count(F.lit(1)).alias("n"))
                      .orderBy("agent_image").collect()):  # one row per image
                print(f"image {r.agent_image}: {r.n} agent snapshots", file=sys.stderr)
            return fleet.health_counts(appended)
        finally:
            table.unpersist()

    return _logged(spark, history, "upload_agents", target, "upload-agents", body)


def compare_export_files(spark: SparkSession, first: str, second: str, shift_hours: float = 2) -> DataFrame:
    """:func:`hoplens.operators.compare.compare_exports` for two folders or files of full FIEs as JSON lines."""
    exports = [spark.read.schema(FULL_FIE).option("timestampFormat", JSON_TIME).json(path) for path in (first, second)]
    return compare_exports(*exports, shift_hours)
