"""The orchestrator event log of the older system: connections, directives and status.

Each line is one JSON event routed by ``type``. Lines keep their file name and
line number, which is the log position used to order events that share a
timestamp. Parsing uses a narrow schema per event type so that a surprise in
one field of an unrelated type cannot spoil a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoplens.functions.addresses import is_v4_mapped, parse_ip, strip_port
from hoplens.functions.json_lines import is_one_object
from hoplens.functions.times import parse_rfc3339, seconds_between
from hoplens.schemas import EVENT_DIRECTIVE, EVENT_TYPES, STATUS_COUNTERS, STATUS_RATES, struct
from hoplens.operators.sequences import with_previous

CONNECTED, DISCONNECTED = "AgentConnectedEvent", "AgentDisconnectedEvent"
BULK, STATUS = "PDBulkInsertionEvent", "CurrentStatusEvent"
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                "columnNameOfCorruptRecord": "_corrupt_record"}

_ENVELOPE = struct(("type", T.StringType()), ("_corrupt_record", T.StringType()))
_CONNECTION = struct(("type", T.StringType()), ("timestamp", T.StringType()), ("agent_id", T.StringType()),
                     ("remote_address", T.StringType()), ("_corrupt_record", T.StringType()))
_BULK = struct(("type", T.StringType()), ("pds", T.ArrayType(EVENT_DIRECTIVE)),
               ("_corrupt_record", T.StringType()))
_STATUS = struct(("type", T.StringType()), ("timestamp", T.StringType()),
                 *[(c, T.DecimalType(38, 0)) for c in STATUS_COUNTERS],
                 *[(c, T.DoubleType()) for c in STATUS_RATES], ("_corrupt_record", T.StringType()))
MAX_COUNTER = 2 ** 63 - 1


def _is_object(j) -> F.Column:
    return j.isNotNull() & j["_corrupt_record"].isNull()


def _events(lines: DataFrame, schema: T.StructType, *types: str) -> DataFrame:
    """(file_name, line_number, j): the lines that are one JSON object of the given types, read by their schema."""
    parsed = lines.select("file_name", "line_number", "line", F.from_json("line", schema, JSON_OPTIONS).alias("j"))
    return parsed.filter(_is_object(F.col("j")) & F.col("j")["type"].isin(*types) & is_one_object(F.col("line"))).drop("line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``type`` and ``reason``: bad_json, unknown_type, bad_address or NULL."""
    env = F.from_json("line", _ENVELOPE, JSON_OPTIONS)
    conn = F.from_json("line", _CONNECTION, JSON_OPTIONS)
    d = lines.select("file_name", "line_number", "line", env.alias("env"), conn.alias("conn"))
    kind = d["env"]["type"]
    addr = F.when(kind == CONNECTED, parse_ip(strip_port(d["conn"]["remote_address"])))
    reason = (F.when(~_is_object(d["env"]) | ~is_one_object(d["line"]), "bad_json")
              .when(~kind.isin(*EVENT_TYPES) | kind.isNull(), "unknown_type")
              .when((kind == CONNECTED) & addr.isNull(), "bad_address"))
    return d.select("file_name", "line_number", kind.alias("type"), reason.alias("reason"))


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not usable events, with the first reason that applies."""
    return (classify_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_number", "reason"))


def connection_events(lines: DataFrame) -> DataFrame:
    """Connect and disconnect lines with parsed time and address, plus ``bad_address``.

    ``agent_address`` is the 16-byte remote address without its port for
    connects and NULL for disconnects.
    """
    d = _events(lines, _CONNECTION, CONNECTED, DISCONNECTED)
    connected = F.col("j")["type"] == CONNECTED
    addr = F.when(connected, parse_ip(strip_port(F.col("j")["remote_address"])))
    return d.select(
        F.col("j")["agent_id"].alias("agent_id"),
        parse_rfc3339(F.col("j")["timestamp"]).alias("event_time"),
        connected.alias("connected"),
        addr.alias("agent_address"),
        "file_name", "line_number",
        (connected & addr.isNull()).alias("bad_address"))


def connection_history(lines: DataFrame) -> DataFrame:
    """Connect and disconnect events; connects with an unparsable address are left out."""
    return (connection_events(lines).filter(~F.col("bad_address"))
            .select("agent_id", "event_time", "connected", "agent_address", "file_name", "line_number"))


def connected_agents(history: DataFrame) -> DataFrame:
    return history.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))


def _day(ts) -> F.Column:
    return F.floor(F.unix_seconds(ts) / 86400).cast("long")


EVENT_ORDER = ("event_time", "file_name", "line_number")


def session_intervals(history: DataFrame) -> DataFrame:
    """One row per connect: the session it starts, up to the agent's next event.

    Events without an agent are those of one unnamed agent; events without a
    readable time come before all others of their agent.
    """
    keyed = history.withColumn("_agent", F.coalesce(F.concat(F.lit("="), "agent_id"), F.lit("")))  # joins lose null keys
    nxt = with_previous(keyed, ["_agent"], [F.col(c) for c in EVENT_ORDER], ["event_time", "connected"],
                        F.coalesce(_day(F.col("event_time")), F.lit(-1 << 40)), prefix="next_", reverse=True)
    sessions = nxt.filter(F.col("connected"))
    has_next = F.col("has_prev")
    return sessions.select(
        "agent_id", F.col("event_time").alias("session_start"), "file_name", "line_number",
        "agent_address",
        F.when(has_next, F.col("next_event_time")).alias("session_end"),
        F.when(has_next, F.when(F.col("next_connected"), "reconnect").otherwise("disconnect")).alias("ended_by"),
        F.when(has_next, seconds_between(F.col("next_event_time"), F.col("event_time"))).alias("seconds"))


def bulk_directives(lines: DataFrame) -> DataFrame:
    """Directive records of bulk-insertion events, keeping their own IDs and log position."""
    d = _events(lines, _BULK, BULK)
    e = d.select("file_name", "line_number", F.posexplode(F.col("j")["pds"]).alias("position", "p"))
    p = F.col("p")
    dest = parse_ip(p["destination_address"])
    h = p["next_header"]
    second = (F.when(h["icmp_next_header"].isNotNull(), h["icmp_next_header"]["second_half_word"])
              .when(h["icmpv6_next_header"].isNotNull(), h["icmpv6_next_header"]["second_half_word"])
              .when(h["udp_next_header"].isNotNull(), h["udp_next_header"]["destination_port"]))
    first = (F.when(h["icmp_next_header"].isNotNull(), h["icmp_next_header"]["first_half_word"])
             .when(h["icmpv6_next_header"].isNotNull(), h["icmpv6_next_header"]["first_half_word"])
             .when(h["udp_next_header"].isNotNull(), h["udp_next_header"]["source_port"]))
    return e.select(
        "file_name", "line_number", F.col("position").cast("int"),
        p["probing_directive_id"].alias("probing_directive_id"),
        p["agent_id"].alias("agent_id"),
        F.when(is_v4_mapped(dest), 4).otherwise(6).cast("short").alias("ip_version"),
        p["protocol"].cast("short").alias("protocol"),
        dest.alias("destination_addr"),
        p["near_ttl"].cast("short").alias("near_ttl"),
        first.cast("int").alias("first_half_word"),
        second.cast("int").alias("second_half_word"))


DIRECTIVE_VALUES = ["agent_id", "ip_version", "protocol", "destination_addr", "near_ttl",
                    "first_half_word", "second_half_word"]


def distinct_directives(bulk: DataFrame) -> DataFrame:
    """Directive records with repeats of an equal record under one ID collapsed."""
    return bulk.select("probing_directive_id", *DIRECTIVE_VALUES).distinct()


def first_directives(bulk: DataFrame) -> DataFrame:
    """One record per ID: its first occurrence in (file_name, line_number, position) order,
    with ``variants`` = the number of differing records that share the ID."""
    pos = F.struct("file_name", "line_number", "position")
    rec = F.struct(*DIRECTIVE_VALUES)
    agg = bulk.groupBy("probing_directive_id").agg(
        F.min_by(rec, pos).alias("r"), F.count_distinct(F.to_json(rec)).alias("variants"))
    return agg.select("probing_directive_id", *[F.col("r")[c].alias(c) for c in DIRECTIVE_VALUES], "variants")


def status_series(lines: DataFrame) -> DataFrame:
    """Status events as a time series; absent numbers are 0.

    Counters must fit a signed 64-bit value; a larger counter fails the job at
    execution.
    """
    d = _events(lines, _STATUS, STATUS)
    cols = []
    for c in STATUS_COUNTERS:
        v = F.coalesce(F.col("j")[c], F.lit(0).cast("decimal(38,0)"))
        too_big = v > F.lit(MAX_COUNTER).cast("decimal(38,0)")
        v = F.when(too_big, F.raise_error(F.lit(f"status counter {c} is 2^63 or more"))).otherwise(v)
        cols.append(v.cast("long").alias(c))
    rates = [F.coalesce(F.col("j")[c], F.lit(0.0)).alias(c) for c in STATUS_RATES]
    return d.select("file_name", "line_number", parse_rfc3339(F.col("j")["timestamp"]).alias("timestamp"),
                    *cols, *rates)


def status_hourly(series: DataFrame) -> DataFrame:
    """Per orchestrator and hour: samples, issuances and late occurrences in the hour,
    the greatest PD count and the mean issuance rate. Repeated lines count once."""
    numbers = STATUS_COUNTERS + STATUS_RATES
    orch = F.regexp_extract("file_name", r".*-(o[^-.]*)", 1)
    dedup = (series.withColumn("orchestrator", orch)
             .select("orchestrator", "timestamp", *numbers).distinct())
    return dedup.groupBy("orchestrator", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        (F.max("cumulative_issuances") - F.min("cumulative_issuances")).alias("issuances"),
        (F.max("cumulative_late_occurrences") - F.min("cumulative_late_occurrences")).alias("late"),
        F.max("current_pd_count").alias("max_pd_count"),
        F.avg("realized_issuance_rate").alias("mean_issuance_rate"))


def latest_state(history: DataFrame) -> DataFrame:
    """Each agent's latest event by (event_time, file_name, line_number) and its event count."""
    order = F.struct("event_time", "file_name", "line_number")
    agg = history.groupBy("agent_id").agg(
        F.max_by(F.struct("connected", "agent_address", "event_time"), order).alias("s"),
        F.count(F.lit(1)).alias("events"))
    return agg.select("agent_id", F.col("s")["connected"].alias("connected"),
                      F.col("s")["agent_address"].alias("agent_address"),
                      F.col("s")["event_time"].alias("last_event_time"), "events")



def probe_order(first_dirs: DataFrame) -> DataFrame:
    """Directives in probe order (near_ttl, h, ID) with their 0-based ``rank``.

    h hashes '<agent_id>:<canonical destination>', which scatters the TTL
    twins of one target far apart while keeping the order reproducible.
    """
    from hoplens.functions.addresses import ip_text
    from hoplens.functions.hashing import md5_60
    from hoplens.operators.ordinals import with_ordinal

    d = first_dirs.withColumn("destination_text", ip_text("destination_addr"))
    d = d.withColumn("_h", md5_60(F.concat_ws(":", F.col("agent_id"), F.col("destination_text"))))
    order = [F.col("near_ttl"), F.col("_h"), F.col("probing_directive_id")]
    return with_ordinal(d, order, bucket=F.struct(F.col("near_ttl"), F.shiftright(F.col("_h"), 50)),
                        name="rank").drop("_h")


def orchestrator_lines(ordered: DataFrame) -> DataFrame:
    """(rank, line): each ICMP or ICMPv6 directive as one orchestrator JSON line.

    Half-words are zero, IPv4 destinations are written dotted; any other
    protocol fails the job at execution.
    """
    proto = F.col("protocol")
    zero = F.struct(F.lit(0).alias("first_half_word"), F.lit(0).alias("second_half_word"))
    header = F.struct(F.when(proto == 1, zero).alias("icmp_next_header"),
                      F.when(proto == 58, zero).alias("icmpv6_next_header"))
    record = F.struct(
        F.col("probing_directive_id").alias("probing_directive_id"),
        F.when(F.col("destination_text").contains(":"), 6).otherwise(4).alias("ip_version"),
        proto.cast("int").alias("protocol"), F.col("agent_id").alias("agent_id"),
        F.col("destination_text").alias("destination_address"), F.col("near_ttl").cast("int").alias("near_ttl"),
        header.alias("next_header"))
    checked = F.when(proto.isin(1, 58), F.to_json(record)).otherwise(
        F.raise_error(F.concat(F.lit("only ICMP and ICMPv6 directives can be exported, not protocol "),
                               proto.cast("string"))))
    return ordered.select("rank", checked.alias("line"))
