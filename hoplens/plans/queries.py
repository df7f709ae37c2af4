"""The query catalog: one function of ``(spark, data_dir)`` per named result.

``data_dir`` is a folder of landed tables (see :mod:`hoplens.sources.landed`).
Jobs that publish tables write them below the session's work folder
(:func:`hoplens.session.new_run_dir`) and return the published table.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplens.operators import captures as cap
from hoplens.operators import analytics, archive, cover, delays, eventlog, fleet, graph, rates, slicing, sweeps
from hoplens.operators import directives as dirs
from hoplens.operators import handles as fdh
from hoplens.plans import inputs, jobs
from hoplens.session import new_run_dir, work_dir
from hoplens.sinks.tables import JSON_EXPORT, JSON_TIME, export_dataset, is_folder, publish_table
from hoplens.streaming import jobs as streams
from hoplens.sources import landed


def run_history_path(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/run_history"


# ---------------------------------------------------------------- captures

def capture_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture file with its checked footer values, row count and status."""
    return cap.capture_manifest(landed.fie_segments(spark, data_dir), landed.fie_rows(spark, data_dir))


def upload_fies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all good capture files into a published FIE table (checked, logged)."""
    return jobs.upload_fies(landed.fie_segments(spark, data_dir), landed.fie_rows(spark, data_dir),
                            target=new_run_dir(spark, "fies"), history=run_history_path(spark))


def summarize_fies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct directives and the capture time range of the FIE table."""
    return fdh.summarize_fies(inputs.fies(spark, data_dir))


def filter_capture_time(spark: SparkSession, data_dir: str, start="2026-10-02T06:00:00.5Z",
                        end="2026-10-03T18:00:00Z") -> DataFrame:
    """Captures in [start, end) after rounding both bounds up to whole seconds."""
    rows = cap.time_window(inputs.located_rows(spark, data_dir), start, end)
    return rows.select("file_name", "row_index", "pd_id", "capture_time")


# A made-up list file as an operator would write it: a comment, a blank line, padded IDs.
EXAMPLE_ID_LIST = "# chosen\n\n40000002\n 3 \n"


def filter_capture_pds(spark: SparkSession, data_dir: str, inline=(1, 7, 7, 20000001),
                       list_text: str = EXAMPLE_ID_LIST) -> DataFrame:
    """Capture rows of listed directives (inline IDs united with an ID-list file)."""
    ids = cap.parse_id_list(inline, list_text)
    rows = cap.keep_directives(inputs.located_rows(spark, data_dir), ids)
    return rows.select("file_name", "row_index", "pd_id", "capture_time")


def sample_capture_pds(spark: SparkSession, data_dir: str, percent: float = 30, seed=1) -> DataFrame:
    """All capture rows of a deterministic percentage of directives."""
    rows = cap.sample_directives(inputs.located_rows(spark, data_dir), percent, seed)
    return rows.select("file_name", "row_index", "pd_id", "capture_time")


def sample_percentages(spark: SparkSession, data_dir: str, seed=0) -> DataFrame:
    """Nested 1/5/25/50/100 % directive samples from one scan, written one folder per tier."""
    tiers = cap.sample_tiers(inputs.located_rows(spark, data_dir), (1, 5, 25, 50, 100), seed)
    out = tiers.select("tier_percent", "file_name", "row_index", "pd_id", "capture_time")
    target = new_run_dir(spark, "samples")
    out.write.partitionBy("tier_percent").parquet(target)
    return spark.read.parquet(target).select("tier_percent", "file_name", "row_index", "pd_id", "capture_time")


def slice_captures(spark: SparkSession, data_dir: str, offset: int = 1000, limit: int = 5000,
                   start="2026-10-01T12:00:00Z") -> DataFrame:
    """Offset and limit over time-filtered capture rows in file order."""
    rows = cap.time_window(inputs.located_rows(spark, data_dir), start, None)
    sliced = slicing.slice_rows(rows, offset, limit)
    return sliced.select("ordinal", "file_name", "row_index", "pd_id", "capture_time")


def profile_selection(spark: SparkSession, data_dir: str, start="2026-10-02T00:00:00Z",
                      end="2026-10-04T00:00:00Z", offset: int = 0, limit: int = 100000) -> DataFrame:
    """What a capture selection would load, per file and in total (the dry run)."""
    rows = cap.time_window(inputs.located_rows(spark, data_dir), start, end)
    return slicing.profile_selection(rows, offset, limit)


def late_capture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose second lies past their file's interval."""
    return cap.late_rows(inputs.located_rows(spark, data_dir))


def duplicate_capture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written more than once, per file."""
    return cap.duplicate_rows(landed.fie_rows(spark, data_dir))


def reply_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of reply ages and transit per address family."""
    return cap.reply_age_profile(inputs.located_rows(spark, data_dir))


def top_pds_by_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 directives with the most captures."""
    return fdh.top_pds_by_captures(inputs.fies(spark, data_dir), 20)


# -------------------------------------------------------------- directives

def upload_pds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load directive files into a published PD table (rejects reported, run logged)."""
    return jobs.upload_pds(landed.pd_lines(spark, data_dir), target=new_run_dir(spark, "pds"),
                           history=run_history_path(spark))


def validate_pd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid directive line with its ID and the first rule it breaks."""
    return dirs.invalid_lines(landed.pd_lines(spark, data_dir))


def import_pds_traced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older import: IDs are 0-based line numbers, the file's own ID kept for tracing.

    Lines that give no row are reported, and the rows per file are checked
    against the valid lines per file.
    """
    lines = landed.pd_lines(spark, data_dir)
    traced = dirs.directives_traced(lines)
    _report("directive lines give no row", dirs.invalid_lines(lines).select("file_name", "line_number", "reason"))
    valid = (dirs.checked_lines(lines).filter(F.col("reason").isNull())
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("valid")))
    rows = traced.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    off = valid.join(rows, "file_name", "full_outer").filter(
        ~F.coalesce(F.col("valid"), F.lit(0)).eqNullSafe(F.coalesce(F.col("rows"), F.lit(0))))
    if off.limit(1).count():
        raise RuntimeError("traced directive rows do not match the valid lines of their file")
    return traced


def summarize_pds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the PD table."""
    return dirs.summarize_directives(inputs.pds(spark, data_dir))


def pds_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid directives per agent."""
    return dirs.directives_per_agent(inputs.pds(spark, data_dir))


# ----------------------------------------------------------------- handles

def compute_fdhs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published FDH table, checked by the count law."""
    return jobs.compute_fdhs(inputs.fies(spark, data_dir), inputs.pds(spark, data_dir),
                             target=new_run_dir(spark, "fdhs"), history=run_history_path(spark))


def audit_fdh_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-reply FIEs, those without a PD, and the rows the handle join must yield."""
    return fdh.audit_sources(inputs.fies(spark, data_dir), inputs.pds(spark, data_dir))


def orphan_fies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directive IDs answered by captures but defined by no valid directive."""
    return fdh.orphan_fies(inputs.fies(spark, data_dir), inputs.pds(spark, data_dir))


def summarize_fdhs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary of the FDH rows."""
    return fdh.summarize_fdhs(inputs.fdhs(spark, data_dir), exact=True)


def approx_fdh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post-join summary with an HLL++ estimate of distinct handles."""
    return fdh.summarize_fdhs(inputs.fdhs(spark, data_dir), exact=False)


def far_silence_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles per agent and how often the far hop is silent."""
    return fdh.far_silence_per_agent(inputs.fdhs(spark, data_dir))


def near_addr_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-hop routers seen by at least two agents."""
    return fdh.near_addr_sharing(inputs.fdhs(spark, data_dir), 2)


def fdh_far_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Far-hop changes per handle over time."""
    return fdh.far_switches(inputs.fdhs(spark, data_dir))


def fdh_far_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of one unchanged far hop per handle."""
    return fdh.far_runs(inputs.fdhs(spark, data_dir))


def fdh_capture_gaps(spark: SparkSession, data_dir: str, threshold_seconds: int = 10800) -> DataFrame:
    """Silent stretches longer than the threshold between a handle's captures."""
    return fdh.capture_gaps(inputs.fdhs(spark, data_dir), threshold_seconds)


def hourly_capture_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures per agent and hour with near and far reply counts."""
    return fdh.hourly_capture_volume(inputs.fies(spark, data_dir), inputs.pds(spark, data_dir))


def reply_rate_by_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near and far reply rates by probe TTL, protocol and family."""
    return fdh.reply_rate_by_ttl(inputs.fies(spark, data_dir), inputs.pds(spark, data_dir))


def silent_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directives that never got a near reply, per agent and protocol."""
    return fdh.silent_directives(inputs.fies(spark, data_dir), inputs.pds(spark, data_dir))


def twin_hop_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Far hop at TTL t against the near hop of the TTL t+1 twin, per common hour."""
    return fdh.twin_hop_agreement(inputs.fdhs(spark, data_dir), inputs.pds(spark, data_dir))


def approx_distinct_near_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct near-hop routers per agent and day."""
    return fdh.approx_distinct_near_per_agent(inputs.fdhs(spark, data_dir))


def approx_reply_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of near-reply delay per agent."""
    return fdh.approx_reply_delay_quantiles(inputs.fies(spark, data_dir), inputs.pds(spark, data_dir))



# ---------------------------------------------------------------- event log

def event_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-log lines that are not usable events, with the first reason."""
    return eventlog.rejects(landed.event_lines(spark, data_dir))


def _report(what: str, df: DataFrame) -> None:
    """Keep the full list of rejected records as a table, and print where it is."""
    where = new_run_dir(df.sparkSession, "rejects")
    df.write.parquet(where)
    count = df.sparkSession.read.parquet(where).count()
    if count:
        print(f"{count} {what}: {where}", file=sys.stderr)


def connection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connect and disconnect events with the agent's address (no port); bad lines are reported."""
    lines = landed.event_lines(spark, data_dir)
    bad = eventlog.rejects(lines).filter(F.col("reason").isin("bad_json", "bad_address"))
    _report("event-log lines with malformed JSON or a bad address", bad)
    return inputs.connection_history(spark, data_dir)


def connected_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct agents of the connection log with their first and last event."""
    return eventlog.connected_agents(inputs.connection_history(spark, data_dir))


def agent_session_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-agent sessions: address, start, end and how they ended."""
    return eventlog.session_intervals(inputs.connection_history(spark, data_dir))


def event_pds(spark: SparkSession, data_dir: str, export: bool = False) -> DataFrame:
    """Directives unnested from bulk-insertion events, with their own IDs; malformed lines are
    reported, and with ``export`` the rows are also written as JSON lines."""
    _report("event-log lines that are not JSON objects",
            eventlog.rejects(landed.event_lines(spark, data_dir)).filter(F.col("reason") == "bad_json"))
    rows = inputs.event_bulk(spark, data_dir)
    if export:
        export_dataset(rows, new_run_dir(spark, "event_pds"), "json", ["file_name", "line_number", "position"])
    return rows


def extract_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status events as a series, exported as JSON lines and loaded into a status table."""
    series = eventlog.status_series(landed.event_lines(spark, data_dir))
    out = new_run_dir(spark, "statuses")
    series.write.option("timestampFormat", JSON_TIME).json(f"{out}/jsonl")
    loaded = spark.read.schema(series.schema).option("timestampFormat", JSON_TIME).json(f"{out}/jsonl")
    return publish_table(loaded, f"{out}/table", cluster_by=["timestamp"], expected_rows=series.count())


def status_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly issuances, insertions, late occurrences and mean rates per orchestrator."""
    return eventlog.status_hourly(eventlog.status_series(landed.event_lines(spark, data_dir)))


# ---------------------------------------------------------- packed captures


def link_delay_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link and hour, the least round trips to both ends and their rise over the link's least."""
    return delays.link_delay_rise(landed.packed_fies(spark, data_dir), inputs.first_event_directives(spark, data_dir))


# ------------------------------------------------------------------- cover

def handle_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and far replies per (near, destination, directive)."""
    return inputs.occurrences(spark, data_dir)


def select_cover_pds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cover: written create-only, verified complete, summarized."""
    occ = publish_table(inputs.occurrences(spark, data_dir), new_run_dir(spark, "occurrences"))  # read for the choice and for its check
    chosen = cover.select_cover(occ, inputs.first_event_directives(spark, data_dir))
    table = publish_table(chosen, new_run_dir(spark, "cover"), cluster_by=["probing_directive_id"])
    check = cover.verify_cover(occ, table).first()
    if not check.complete:
        raise RuntimeError(f"the cover misses handles: {check.covered} of {check.fdhs}")
    import sys
    summary = cover.summarize_cover(table, inputs.event_bulk(spark, data_dir)).first()
    print(f"cover: {summary.selected_pds} of {summary.all_pds} directives ({summary.selected_pct} %), "
          f"{summary.likely_null_near_pds} likely silent near hops, {summary.covered_fdhs} handles", file=sys.stderr)
    for r in cover.cover_per_agent(table).orderBy("agent_id").collect():  # one row per agent
        print(f"  {r.agent_id}: {r.selected_pds} selected, {r.likely_null_near_pds} likely silent near",
              file=sys.stderr)
    return table


def verify_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the cover's directives yield every observed handle."""
    return cover.verify_cover(inputs.occurrences(spark, data_dir), inputs.cover(spark, data_dir))


def summarize_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the cover."""
    return cover.summarize_cover(inputs.cover(spark, data_dir), inputs.event_bulk(spark, data_dir))


def cover_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected and likely-silent-near directives per agent."""
    return cover.cover_per_agent(inputs.cover(spark, data_dir))


def greedy_probe_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy set cover rounds over the observed handles."""
    return cover.greedy_cover(inputs.occurrences(spark, data_dir))


# ---------------------------------------------------------------- topology

def router_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected pieces of the router graph linking near hops to far hops."""
    return graph.router_components(inputs.fdhs(spark, data_dir))


def reply_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent and hour, the median near-reply delay and its rise over that of all earlier days."""
    return delays.reply_delay_trend(inputs.fies(spark, data_dir), inputs.pds(spark, data_dir))


def plan_probe_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probing budget divided over all directives by how often their answers change."""
    return rates.plan_rates(inputs.pds(spark, data_dir), inputs.fdhs(spark, data_dir))


# ------------------------------------------------------------------- fleet

def agent_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent rows flattened from the inventory, with region, addresses and prefixes; records
    with an unparsable creation time are reported and left out."""
    _report("inventory records with a bad creation time",
            fleet.rejected_instances(landed.vm_instances(spark, data_dir)))
    return inputs.agent_snapshot(spark, data_dir)


def agent_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image, digest, container and service state read from each agent's report."""
    return inputs.agent_runtime(spark, data_dir)


def fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health counts by class and image per snapshot."""
    return fleet.fleet_health(inputs.agent_runtime(spark, data_dir))


def fleet_capture_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent snapshot's health and image against the captures delivered until the next one."""
    return fleet.capture_check(inputs.agent_runtime(spark, data_dir), inputs.fies(spark, data_dir), inputs.pds(spark, data_dir))


def image_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots where an agent's image digest changed."""
    return fleet.image_rollout(inputs.agent_runtime(spark, data_dir))


def upload_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append agent snapshots to the agents table (verified per snapshot) and report health."""
    return jobs.upload_agents(landed.vm_instances(spark, data_dir), landed.vm_subnets(spark, data_dir),
                              landed.agent_reports(spark, data_dir), target=new_run_dir(spark, "agents"),
                              history=run_history_path(spark))


# ----------------------------------------------------------------- routing

def build_prefix_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix-to-origin tables from dump text, written one per family."""
    origins = inputs.prefix_origins(spark, data_dir)
    origins = origins.checkpoint()  # checked before anything is published
    missing = {4, 6} - {r.family for r in origins.select("family").distinct().collect()}
    if missing:
        raise RuntimeError(f"no prefix for IP family {sorted(missing)}")
    out = new_run_dir(spark, "prefix_origins")
    origins.write.partitionBy("family").parquet(out)
    written = spark.read.parquet(out)
    return written.select(F.col("family").cast("int"), "cidr", "asn", "lines")


def lookup_origin_asn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest-prefix origin of every reply address seen in captures."""
    return inputs.origin_lookup(spark, data_dir)


# ------------------------------------------------------------------ sweeps

def locate_reroutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each changed path first differs from the sweep before, and the network in front of it."""
    return sweeps.locate_reroutes(landed.sweep_rows(spark, data_dir), inputs.prefix_origins(spark, data_dir))


def load_balancers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routers between which the flows of one sweep split and meet again."""
    return sweeps.load_balancers(landed.sweep_rows(spark, data_dir))


def single_points_of_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routers by the agent-destination pairs that no observed path leads around them."""
    return sweeps.single_points_of_failure(landed.sweep_rows(spark, data_dir))


# ----------------------------------------------------------------- archive

def check_segment_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good segment against its collector's previous one: overlap, gap or ok."""
    return archive.segment_layout(landed.fie_segments(spark, data_dir))


def merge_fies(spark: SparkSession, data_dir: str, overwrite: bool = False) -> DataFrame:
    """Merge each collector's segments into an ordered archive (2m format) with its manifest."""
    return jobs.merge_capture_files(landed.fie_segments(spark, data_dir), landed.fie_rows(spark, data_dir), new_run_dir(spark, "archive"), overwrite)


def load_archive_fies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merged archives into a published FIE table, without the hourly files they came from."""
    out = new_run_dir(spark, "archive")
    jobs.merge_capture_files(landed.fie_segments(spark, data_dir), landed.fie_rows(spark, data_dir), out)
    return jobs.upload_archive(spark, out, new_run_dir(spark, "fies"), history=run_history_path(spark))


def reconcile_archive_fies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, captures that the stored archive and the published FIE table share, and those that only one has."""
    return archive.reconcile(merge_fies(spark, data_dir), upload_fies(spark, data_dir))


def verify_merged_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector and segment: expected against archived rows, order breaks and gaps."""
    segments = landed.fie_segments(spark, data_dir)
    rows = landed.fie_rows(spark, data_dir)
    return archive.verify_archive(merge_fies(spark, data_dir), segments, rows)


# ------------------------------------------------------ directive exports

def consolidate_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All directive files as one without repeats or gaps, and the map from every old ID to its new one."""
    return jobs.consolidate_directives(inputs.pds(spark, data_dir), new_run_dir(spark, "directives"))


def order_pds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older system's probe order of its directives."""
    ordered = eventlog.probe_order(inputs.first_event_directives(spark, data_dir))
    return ordered.select("probing_directive_id", "rank")


def export_pds_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directives as orchestrator JSON lines in probe order, written as text and verified."""
    ordered = eventlog.probe_order(inputs.first_event_directives(spark, data_dir))
    lines = eventlog.orchestrator_lines(ordered)
    out = new_run_dir(spark, "pds_jsonl")
    staged = publish_table(lines, f"{out}/by_rank", cluster_by=["rank"])
    (staged.repartitionByRange("rank").sortWithinPartitions("rank").select("line").write.text(f"{out}/lines"))
    written = spark.read.text(f"{out}/lines").count()
    expected = staged.count()
    if written != expected:
        raise RuntimeError(f"wrote {written} lines for {expected} directives")
    return staged


# --------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_run_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def _arriving(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files: its own folder, or its one file among the other tables."""
    path = landed.table_path(data_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{name}.parquet")


def stream_upload_fies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture rows decoded as they arrive and appended to the FIE table."""
    target, checkpoint = _stream_dirs(spark, "stream_fies")
    folder, names = _arriving(spark, data_dir, "fie_rows")
    return streams.stream_fies(spark, folder, landed.fie_segments(spark, data_dir), target, checkpoint,
                               glob=names)


def _static_pds(spark: SparkSession, data_dir: str) -> DataFrame:
    # The directive table is built once per run so every micro-batch joins the same rows.
    return publish_table(inputs.pds(spark, data_dir), new_run_dir(spark, "stream_pds"), cluster_by=["pd_id"])


def stream_fdhs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle rows built continuously from arriving capture rows."""
    target, checkpoint = _stream_dirs(spark, "stream_fdhs")
    folder, names = _arriving(spark, data_dir, "fie_rows")
    return streams.stream_fdhs(spark, folder, landed.fie_segments(spark, data_dir), _static_pds(spark, data_dir),
                               target, checkpoint, glob=names)


def stream_hourly_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures per agent and event-time hour over the arriving capture rows."""
    target, checkpoint = _stream_dirs(spark, "stream_hourly")
    folder, names = _arriving(spark, data_dir, "fie_rows")
    return streams.stream_hourly_captures(spark, folder, landed.fie_segments(spark, data_dir),
                                          _static_pds(spark, data_dir), target, checkpoint, glob=names)


def stream_connection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's current connection state from the event log read as a stream."""
    target, checkpoint = _stream_dirs(spark, "stream_connections")
    folder, names = _arriving(spark, data_dir, "event_lines")
    return streams.stream_connection_state(spark, folder, target, checkpoint, glob=names)


# ---------------------------------------------------------------- analyses

def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load FIEs, PDs and FDHs with a fresh run history, then list the runs per table over time."""
    from hoplens.sinks.tables import run_lineage as lineage
    history = f"{new_run_dir(spark, 'lineage')}/run_history"
    fies = jobs.upload_fies(landed.fie_segments(spark, data_dir), landed.fie_rows(spark, data_dir),
                            target=new_run_dir(spark, "fies"), history=history)
    pds = jobs.upload_pds(landed.pd_lines(spark, data_dir), target=new_run_dir(spark, "pds"), history=history)
    jobs.compute_fdhs(fies, pds, target=new_run_dir(spark, "fdhs"), history=history)
    return lineage(spark, history)


def far_reply_model(spark: SparkSession, data_dir: str, holdout_days: int = 1) -> DataFrame:
    """Per directive: predicted far-reply chance from earlier captures, checked on the last day."""
    fies = inputs.fies(spark, data_dir)
    return analytics.far_reply_model(fies, inputs.pds(spark, data_dir), holdout_days)


def route_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles whose far hop changes unusually often against their own past and their peers."""
    return analytics.route_changes(inputs.fdhs(spark, data_dir))


def fdh_route_flaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles whose far hop alternates A-B-A within six hours: load balancing, not route change."""
    return analytics.route_flaps(inputs.fdhs(spark, data_dir))


def directive_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directive and day, how many distinct near and far hops it revealed."""
    return analytics.directive_yield(inputs.fdhs(spark, data_dir))


def fdh_flap_summary_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent, the share of its handles whose far hop switches and the share that flap."""
    return analytics.flap_summary_per_agent(inputs.fdhs(spark, data_dir))
