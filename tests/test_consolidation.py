"""Directive files combined into one, and lines that are more than one JSON object. All lines are made up for the tests."""

import json

from hoplens.functions.json_lines import is_one_object
from hoplens.operators import directives, eventlog
from hoplens.plans import jobs
from hoplens.sources import files


def _line(agent="vp", to="192.0.2.7", ttl=4, protocol=1, words=(5, 0)):
    header = {1: "icmp_next_header", 17: "udp_next_header", 58: "icmpv6_next_header"}[protocol]
    names = ("source_port", "destination_port") if protocol == 17 else ("first_half_word", "second_half_word")
    return json.dumps({"agent_id": agent, "destination_address": to, "near_ttl": ttl, "protocol": protocol, "next_header": {header: dict(zip(names, words))}})


def test_directives_are_combined(spark, tmp_dir):
    lines = [_line(), _line(ttl=5), "", "{broken", f"  {_line()} ", _line(to="::ffff:192.0.2.7"), _line(to="2001:DB8::1", protocol=58),
             _line(to="2001:db8::1", protocol=58), _line(protocol=17, words=(9, 53)), _line(protocol=17, words=(9, 54)), _line(agent="vp 2 \"é\"")]
    other = [("b.jsonl", k + 1, line, 100) for k, line in enumerate(reversed(lines))]
    table = spark.createDataFrame([("a.jsonl", k + 1, line, 0) for k, line in enumerate(lines)] + other, "file_name string, line_number long, line string, first_id long")
    pds = directives.directives(table)
    kept, want = {}, set()
    for r in sorted(pds.collect()):
        number = kept.setdefault(tuple(r)[1:], len(kept))
        want.add((r.pd_id, number, any(number == n for _, n, _ in want)))
    got = jobs.consolidate_directives(pds, tmp_dir)
    assert set(map(tuple, got.collect())) == want and len(kept) == 6
    loaded = directives.directives(files.directive_lines(spark, f"{tmp_dir}/directives"))
    assert {tuple(r)[1:]: r.pd_id for r in loaded.collect()} == kept


def test_only_lines_of_one_object_count(spark):
    good = '{"type": "AgentDisconnectedEvent", "timestamp": "2027-01-01T00:00:00Z", "agent_id": "a"}'
    bad = [good + end for end in ("]", "] xyz", "]" + good, " xyz", good, "," + good, '"', "}", ',"x"]')] + ["[" + good + "]", "", "null", "7", '"{}"', None]
    table = spark.createDataFrame([("f", k, line) for k, line in enumerate([good, f" {good}\t", "{}"] + bad)], "file_name string, line_number long, line string")
    assert [r[0] for r in table.orderBy("line_number").select(is_one_object(table.line)).collect()] == [True] * 3 + [False] * len(bad)
    assert {r.line_number for r in eventlog.connection_events(table).collect()} == {0, 1}
    assert {r.line_number for r in eventlog.rejects(table).collect()} == set(range(2, 3 + len(bad)))
    rejected = directives.invalid_lines(table.selectExpr("file_name", "line_number", "replace(line, 'type', 'agent') as line", "0L as first_id"))
    blank = {3 + k for k, line in enumerate(bad) if not line}
    assert {r.line_number for r in rejected.filter("reason = 'bad_json'").collect()} == set(range(3, 3 + len(bad))) - blank


def test_sessions_keep_every_connect(spark):
    lines = ['{"type": "AgentConnectedEvent", "timestamp": "2027-01-01T00:00:00Z", "remote_address": "192.0.2.1:7"}',
             '{"type": "AgentConnectedEvent", "timestamp": "no time", "agent_id": "a", "remote_address": "192.0.2.1:7"}',
             '{"type": "AgentDisconnectedEvent", "timestamp": "2027-01-02T00:00:00Z", "agent_id": "a"}']
    table = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_number long, line string")
    got = {(r.line_number, r.agent_id, r.ended_by, r.seconds) for r in eventlog.session_intervals(eventlog.connection_history(table)).collect()}
    assert got == {(0, None, None, None), (1, "a", "disconnect", None)}
