"""Fixed schemas of the tables the jobs read and write. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B, TS, D, SH = (T.LongType(), T.IntegerType(), T.StringType(), T.BinaryType(),
                         T.TimestampType(), T.DoubleType(), T.ShortType())


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed capture rows (one row per row of a capture file).
FIE_ROWS = struct(("file_name", S), ("row_index", L), ("pd_id", L), ("capture_second", I),
                  ("near_reply_addr", B), ("far_reply_addr", B), ("near_reply_age_s", SH),
                  ("far_reply_age_s", SH), ("fie_transit_s", SH))

# Footer values of each capture file.
FIE_SEGMENTS = struct(("file_name", S), ("collector", S), ("format", S), ("interval_start", S),
                      ("interval_seconds", S), ("written_at", TS))

# The published forwarding-information-element table.
FIE = struct(("source_format", S), ("pd_id", L), ("capture_time", TS), ("fie_transit_s", SH),
             ("near_reply_addr", B), ("far_reply_addr", B), ("near_probe_sent_time", TS),
             ("near_reply_recv_time", TS), ("far_probe_sent_time", TS), ("far_reply_recv_time", TS))

# Rows of merged archives; times are Unix seconds.
MERGED = struct(("interval_start", TS), ("row_index", L), ("pd_id", L), ("capture_time", L), ("fie_build_time", L),
                ("near_reply_time", L), ("far_reply_time", L), ("near_reply_addr", B), ("far_reply_addr", B), ("collector", S))

# The published probing-directive table.
PD = struct(("pd_id", L), ("agent_id", S), ("ip_version", SH), ("protocol", SH),
            ("destination_addr", B), ("near_ttl", SH), ("first_half_word", I), ("second_half_word", I))

# The forwarding-decision-handle table.
FDH = struct(("agent_id", S), ("ip_version", SH), ("near_addr", B), ("destination_addr", B),
             ("capture_time", TS), ("pd_id", L), ("near_ttl", SH), ("far_addr", B))
FDH_KEY = ["agent_id", "ip_version", "near_addr", "destination_addr"]

# Directive JSON as orchestrators write it. The file's own ID and version are
# read as text because loaders ignore them; every number a loader uses is a
# long so that range checks happen explicitly.
_HALF_WORDS = struct(("first_half_word", L), ("second_half_word", L))
DIRECTIVE_JSON = struct(
    ("probing_directive_id", S), ("ip_version", S), ("protocol", L), ("agent_id", S),
    ("destination_address", S), ("near_ttl", L),
    ("next_header", struct(("icmp_next_header", _HALF_WORDS), ("icmpv6_next_header", _HALF_WORDS),
                           ("udp_next_header", struct(("source_port", L), ("destination_port", L))))),
    ("_corrupt_record", S))

# Directive records inside bulk-insertion events keep their own IDs.
EVENT_DIRECTIVE = struct(
    ("probing_directive_id", L), ("ip_version", L), ("protocol", L), ("agent_id", S),
    ("destination_address", S), ("near_ttl", L),
    ("next_header", struct(("icmp_next_header", _HALF_WORDS), ("icmpv6_next_header", _HALF_WORDS),
                           ("udp_next_header", struct(("source_port", L), ("destination_port", L))))))

STATUS_COUNTERS = ["current_pd_count", "cumulative_insertions", "cumulative_issuances",
                   "cumulative_updates", "distinct_impacted_addrs", "pds_clamped_at_min",
                   "pds_clamped_at_max", "pds_with_full_history", "update_channel_occupancy",
                   "insert_channel_occupancy", "cumulative_late_occurrences"]
STATUS_RATES = ["aggregate_requested_rate", "aggregate_period_between_issuances",
                "realized_issuance_rate", "realized_update_rate", "period_min", "period_max"]

# Envelope of one event-log line; only the parts of its type are filled.
# Counters are decimals so that values of 2**63 or more are seen, not lost.
EVENT_JSON = struct(
    ("type", S), ("timestamp", S), ("agent_id", S), ("remote_address", S),
    ("pds", T.ArrayType(EVENT_DIRECTIVE)),
    *[(c, T.DecimalType(38, 0)) for c in STATUS_COUNTERS],
    *[(c, D) for c in STATUS_RATES],
    ("_corrupt_record", S))

EVENT_TYPES = ["AgentConnectedEvent", "AgentDisconnectedEvent", "PDBulkInsertionEvent",
               "CurrentStatusEvent"]

# Run history appended by table-writing jobs.
RUN_HISTORY = struct(("time", TS), ("operation", S), ("table_name", S), ("command", S),
                     ("status", S), ("error", S), ("duration_s", D), ("version", S),
                     ("os_user", S), ("host", S))

ADDRESS_INFO = struct(("probe_ttl", I), ("reply_address", B), ("sent_timestamp", TS),
                      ("received_timestamp", TS))

# Full FIEs of the older system, as their JSON-lines exports hold them.
FULL_FIE = struct(("sequence_number", L), ("probing_directive_id", L), ("status", S), ("agent_id", S), ("ip_version", SH), ("protocol", SH),
                  ("source_address", B), ("destination_address", B), ("production_time", TS), ("capture_time", TS),
                  ("near_info", ADDRESS_INFO), ("far_info", ADDRESS_INFO))
