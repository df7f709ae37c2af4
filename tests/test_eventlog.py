"""Event log: connection history, sessions, the as-of address lookup, status series."""

import datetime as dt
import json

from hoplens.functions.addresses import V4_MAPPED_PREFIX
from hoplens.operators import eventlog

SCHEMA = "file_name string, line_number long, line string"


def conn(kind, t, agent, remote=None):
    rec = {"type": kind, "timestamp": t, "agent_id": agent}
    if remote is not None:
        rec["remote_address"] = remote
    return json.dumps(rec)


# A made-up log: connects, a disconnect at the same instant as a connect, a reconnect, a bad address.
LOG = [
    conn("AgentConnectedEvent", "2026-10-01T01:00:00.123456789Z", "a1", "100.64.0.1:5000"),
    conn("AgentDisconnectedEvent", "2026-10-01T02:00:00Z", "a1"),
    conn("AgentConnectedEvent", "2026-10-01T02:00:00Z", "a1", "[2001:db8::7]:443"),
    conn("AgentConnectedEvent", "2026-10-01T03:00:00Z", "a1", "100.64.0.9:1"),
    conn("AgentConnectedEvent", "2026-10-01T03:30:00Z", "a2", "not-an-address:1"),
    conn("AgentConnectedEvent", "2026-10-01T03:40:00Z", "a3", "2001:db8::9"),
    "{broken",
    json.dumps({"type": "SomethingElse"}),
]


def lines(spark, log=LOG):
    return spark.createDataFrame([("events-20261001T000000Z-o001.jsonl", i + 1, t) for i, t in enumerate(log)], SCHEMA)


def test_history_and_rejects(spark):
    hist = sorted(eventlog.connection_history(lines(spark)).collect(), key=lambda r: r.line_number)
    assert [(r.line_number, r.connected) for r in hist] == [(1, True), (2, False), (3, True), (4, True), (6, True)]
    assert hist[4].agent_address == bytes.fromhex("20010db8000000000000000000000009")  # no port: taken whole
    assert hist[0].event_time == dt.datetime(2026, 10, 1, 1, 0, 0, 123456)
    assert hist[0].agent_address == V4_MAPPED_PREFIX + bytes([100, 64, 0, 1])
    assert hist[1].agent_address is None
    assert hist[2].agent_address == bytes.fromhex("20010db8000000000000000000000007")
    rej = {r.line_number: r.reason for r in eventlog.rejects(lines(spark)).collect()}
    assert rej == {5: "bad_address", 7: "bad_json", 8: "unknown_type"}


def test_sessions(spark):
    s = {r.line_number: r for r in eventlog.session_intervals(eventlog.connection_history(lines(spark))).collect()}
    assert s[1].ended_by == "disconnect" and s[1].seconds == 3599
    assert s[3].ended_by == "reconnect" and s[3].seconds == 3600
    assert s[4].session_end is None and s[4].ended_by is None


def test_status_series_defaults_and_hourly(spark):
    log = [json.dumps({"type": "CurrentStatusEvent", "timestamp": "2026-10-01T00:10:00Z", "cumulative_issuances": 5,
                       "realized_issuance_rate": 2.0}),
           json.dumps({"type": "CurrentStatusEvent", "timestamp": "2026-10-01T00:40:00Z", "cumulative_issuances": 9,
                       "realized_issuance_rate": 4.0})]
    log = log + [log[1]]
    series = eventlog.status_series(lines(spark, log))
    rows = series.collect()
    assert len(rows) == 3 and rows[0].current_pd_count == 0 and rows[0].period_max == 0.0
    hourly = eventlog.status_hourly(series).collect()
    assert [(h.orchestrator, h.samples, h.issuances, h.mean_issuance_rate) for h in hourly] == [("o001", 2, 4, 3.0)]
