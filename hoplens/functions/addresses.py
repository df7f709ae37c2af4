"""IP address expressions.

Addresses are stored as 16-byte binary values: IPv6 as is, IPv4 in its
IPv4-mapped form ``::ffff:a.b.c.d``. Fact tables only ever use the native
expressions below (``concat``, ``substring``, ``hex``); text is parsed or
printed by small Arrow-batched helpers that run on dimension tables or on
distinct values only.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 12-byte prefix of IPv4-mapped IPv6 addresses (::ffff:0:0/96).
V4_MAPPED_PREFIX = bytes(10) + b"\xff\xff"
# The two all-zero addresses that mean "no reply": :: and ::ffff:0.0.0.0.
ZERO_V6 = bytes(16)
ZERO_V4_MAPPED = V4_MAPPED_PREFIX + bytes(4)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to16(c) -> Column:
    """4 bytes become the IPv4-mapped 16-byte form, 16 bytes stay, anything else is NULL."""
    c = _col(c)
    return (F.when(F.length(c) == 4, F.concat(F.lit(V4_MAPPED_PREFIX), c))
            .when(F.length(c) == 16, c))


def is_v4_mapped(c16) -> Column:
    """True when a 16-byte address lies in ::ffff:0:0/96."""
    return F.substring(_col(c16), 1, 12) == F.lit(V4_MAPPED_PREFIX)


def is_reply(c16) -> Column:
    """A real reply address: not NULL and neither :: nor ::ffff:0.0.0.0 (NULL-safe, never NULL)."""
    c16 = _col(c16)
    return (c16.isNotNull() & (c16 != F.lit(ZERO_V6)) & (c16 != F.lit(ZERO_V4_MAPPED)))


def is_all_zero(c16) -> Column:
    """True for :: and ::ffff:0.0.0.0, False otherwise (NULL gives False)."""
    c16 = _col(c16)
    return F.coalesce((c16 == F.lit(ZERO_V6)) | (c16 == F.lit(ZERO_V4_MAPPED)), F.lit(False))


def family(c16) -> Column:
    """4 for IPv4-mapped addresses, 6 for other 16-byte ones, NULL otherwise."""
    c16 = _col(c16)
    return (F.when(c16.isNull() | (F.length(c16) != 16), F.lit(None).cast("int"))
            .when(is_v4_mapped(c16), F.lit(4)).otherwise(F.lit(6)))


def _parse_one(text):
    if text is None or "%" in text:
        return None
    try:
        addr = ipaddress.ip_address(text)
    except ValueError:
        return None
    if addr.version == 4:
        return V4_MAPPED_PREFIX + addr.packed
    return addr.packed


def _print_one(raw):
    if raw is None or len(raw) != 16:
        return None
    raw = bytes(raw)
    if raw[:12] == V4_MAPPED_PREFIX:
        return str(ipaddress.IPv4Address(raw[12:]))
    return str(ipaddress.IPv6Address(raw))


def _map_unique(series: pd.Series, fn) -> pd.Series:
    # Values repeat a lot (destinations, routers); convert each distinct one once.
    uniques = {v: fn(v) for v in series.dropna().unique()}
    return series.map(lambda v: None if v is None else uniques.get(v))


@F.pandas_udf(T.BinaryType())
def _parse_ip_udf(texts: pd.Series) -> pd.Series:
    return _map_unique(texts, _parse_one)


@F.pandas_udf(T.StringType())
def _ip_text_udf(raws: pd.Series) -> pd.Series:
    return raws.map(lambda v: None if v is None else _print_one(v))


def parse_ip(text) -> Column:
    """IPv4 or IPv6 text (any case, no %zone) to 16 bytes; NULL when it does not parse."""
    return _parse_ip_udf(_col(text))


def ip_text(c16) -> Column:
    """Canonical text: dotted IPv4 for ::ffff:a.b.c.d, else lower-case shortest IPv6 (RFC 5952)."""
    return _ip_text_udf(_col(c16))


def strip_port(remote) -> Column:
    """The host of ``host:port`` or ``[host]:port``; text without a port is taken whole."""
    remote = _col(remote)
    bracketed = r"^\[([^\]]*)\]:([^:\[\]]*)$"
    plain = r"^([^:\[\]]*):([^:\[\]]*)$"
    return (F.when(remote.rlike(bracketed), F.regexp_extract(remote, bracketed, 1))
            .when(remote.rlike(plain), F.regexp_extract(remote, plain, 1))
            .otherwise(remote))


def _canonical_prefix(text, bits=None):
    if text is None:
        return None
    try:
        net = ipaddress.ip_network(text if bits is None else f"{text}/{int(bits)}", strict=False)
    except (ValueError, TypeError):
        return None
    return str(net)


@F.pandas_udf(T.StringType())
def _cidr_text_udf(texts: pd.Series) -> pd.Series:
    return _map_unique(texts, _canonical_prefix)


@F.pandas_udf(T.StringType())
def _cidr_from_parts_udf(addrs: pd.Series, bits: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(addrs, bits):
        out.append(None if a is None or b is None or pd.isna(b) else _canonical_prefix(a, b))
    return pd.Series(out, dtype=object)


def canonical_cidr(text) -> Column:
    """CIDR text with host bits cleared, IPv6 lower-case and shortest; NULL if invalid."""
    return _cidr_text_udf(_col(text))


def cidr_from_parts(addr_text, bits) -> Column:
    """Canonical CIDR text from an address and a prefix length."""
    return _cidr_from_parts_udf(_col(addr_text), _col(bits))


def mask_bits(c16, bits) -> Column:
    """Keep the first ``bits`` bits of a 16-byte address and zero the rest."""
    c16, bits = _col(c16), _col(bits)
    hexed = F.hex(c16)
    full = F.floor(bits / 8).cast("int")
    rem = (bits % 8).cast("int")
    head = hexed.substr(F.lit(1), full * 2)
    byte = F.conv(hexed.substr(full * 2 + 1, F.lit(2)), 16, 10).cast("int")
    keep = (F.lit(256) - F.pow(F.lit(2), F.lit(8) - rem)).cast("int")  # the top ``rem`` bits
    partial = F.when(rem == 0, F.lit("")).otherwise(F.lpad(F.hex(byte.bitwiseAND(keep)), 2, "0"))
    return F.unhex(F.rpad(F.concat(head, partial), 32, "0"))
