"""The directive load against a plain-Python reading of the same lines (brute force)."""

import ipaddress
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from hoplens.operators import directives as dirs
from hoplens.sources import landed

BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")


def _int_ok(v, hi):
    if v is None:
        return True
    return isinstance(v, int) and not isinstance(v, bool) and 0 <= v <= hi


def _is_int(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63)


def judge(line):
    """(reason or None, record) for one non-blank line, following the documented rules in order."""
    try:
        j = json.loads(line, parse_constant=lambda c: float("nan"))
    except ValueError:
        return "bad_json", None
    if not isinstance(j, dict):
        return "bad_json", None
    h = j.get("next_header")
    headers = {}
    if h is not None:
        if not isinstance(h, dict):
            return "bad_json", None
        for name, fields in (("icmp_next_header", ("first_half_word", "second_half_word")),
                             ("icmpv6_next_header", ("first_half_word", "second_half_word")),
                             ("udp_next_header", ("source_port", "destination_port"))):
            sub = h.get(name)
            if sub is not None and not isinstance(sub, dict):
                return "bad_json", None
            if sub is not None and not all(_int_ok(sub.get(f), 65535) for f in fields):
                return "bad_json", None
            headers[name] = sub
    if not _int_ok(j.get("near_ttl"), 255) or not _is_int(j.get("protocol")):
        return "bad_json", None
    agent = j.get("agent_id")
    if agent is None or agent == "":
        return "empty_agent", None
    dest = j.get("destination_address")
    try:
        if not isinstance(dest, str) or "%" in dest:
            raise ValueError
        addr = ipaddress.ip_address(dest)
    except ValueError:
        return "bad_address", None
    proto = j.get("protocol") or 0
    if proto not in (1, 17, 58):
        return "bad_protocol", None
    need = {1: "icmp_next_header", 17: "udp_next_header", 58: "icmpv6_next_header"}[proto]
    hdr = headers.get(need)
    if hdr is None:
        return "missing_header", None
    if proto == 17:
        first, second = hdr.get("source_port") or 0, hdr.get("destination_port") or 0
    else:
        first, second = hdr.get("first_half_word") or 0, 0
    mapped = addr.version == 4 or (addr.version == 6 and addr.ipv4_mapped is not None)
    packed = (bytes(10) + b"\xff\xff" + addr.packed) if addr.version == 4 else addr.packed
    return None, (str(agent), 4 if mapped else 6, proto, packed, j.get("near_ttl") or 0, first, second)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directive_load_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables beside the scale folders")
    table = pq.read_table(landed.table_path(d, "pd_lines")).to_pylist()
    by_file = {}
    for r in table:
        by_file.setdefault(r["file_name"], []).append(r)
    want_rows, want_rejects = [], []
    for f, rows in by_file.items():
        pos = 0
        for r in sorted(rows, key=lambda r: r["line_number"]):
            if BLANK.match(r["line"]):
                continue
            pd_id = r["first_id"] + pos
            pos += 1
            reason, rec = judge(r["line"])
            if reason:
                want_rejects.append((f, r["line_number"], pd_id, reason))
            else:
                want_rows.append((pd_id, *rec))
    lines = landed.pd_lines(spark, d)
    got_rows = [tuple(r) for r in dirs.directives(lines).collect()]
    got_rejects = [tuple(r) for r in dirs.invalid_lines(lines).collect()]
    got_rows = [(r[0], r[1], r[2], r[3], bytes(r[4]), r[5], r[6], r[7]) for r in got_rows]
    assert sorted(got_rejects) == sorted(want_rejects)
    assert sorted(got_rows) == sorted(want_rows)
