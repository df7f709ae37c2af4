"""Secrets in texts, by fixed patterns and by what literals are assigned to.

Fixed patterns find assignments to a few names, cloud access keys and long hex
runs. Beyond them, ``name = literal`` pairs are read from source and
configuration syntax (quoted, joined, in several lines or bare, after ``=``,
``:``, ``:=`` or ``=>``, and XML elements and attributes), names that are
assigned other names are followed to their literal, and a literal is a secret if
the names it reaches are sensitive and it does not look like a placeholder or a
plain word. Private keys in PEM blocks are secrets wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The fixed kinds; results list them in this order, then "literal".
KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Words of names, and how far each says that the value is secret. A score of 1 is enough; words with it may also end a longer word.
NAME_SCORES = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0, "credential": 1.0,
               "apikey": 1.0, "api_key": 1.0, "private_key": 1.0, "access_key": 1.0, "auth": 0.6, "signature": 0.6, "session": 0.4,
               "cookie": 0.6, "salt": 0.6, "bearer": 0.6, "key": 0.4}
#: Last words of names that tell about a secret and do not hold it.
DESCRIBING = set("url uri endpoint host name type kind path file dir id count limit length size expiry expires ttl hint field header prefix "
                 "policy format version class model".split())
#: A type between a name and its literal, as in "apiKey: string = ..."; the literal must be quoted and on the same line.
_TYPE = (r"""(?:[ \t]*+:[ \t]*+(?:&(?:'\w++[ ])?)?[A-Za-z_][\w.]*+"""
         r"""(?:\[(?:[^\[\]\n"'=]|\[[^\[\]\n"'=]*+\])*+\]|<(?:[^<>\n"'=]|<[^<>\n"'=]*+>)*+>)?"""
         r"""\??(?:[ \t]*+\|[ \t]*+[\w.]++)*+(?=[ \t]*+=[ \t]*+["']))?""")
_STRING = r""""((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'"""
#: A name and its literal: a string of several lines, an indented block, a string, or a bare word.
_PAIR = re.compile(r"""(?a:(?<![\w.-])([A-Za-z_][\w.-]*+))["']?\]?""" + _TYPE + r"""\s*+(?::=|=>|=(?!=)|:(?!:|//))\s*+(?P<open>\(\s*+)?"""
                   r"""(?:(?:\"{3}(?P<long>(?:(?!\"{3})[\s\S])++)\"{3}|'{3}(?P<other>(?:(?!'{3})[\s\S])++)'{3})"""
                   r"""|[|>][-+]?[ \t]*+\n(?P<indent>[ \t]++)(?P<block>[^\n]++(?:\n(?P=indent)[^\n]++)*+)"""
                   r"""|(?P<strings>""" + _STRING + r""")|(?P<bare>[^\s"'`,;<>(){}\[\]]++))""")
#: A string that is joined to the one before it; without a sign only where brackets hold both.
_JOINED = re.compile(r"\s*+(?:\+|\.\.?|&|\\\n)\s*+(?:" + _STRING + ")")
_BESIDE = re.compile(r"\s*+(?:(?:\+|\.\.?|&|\\\n)\s*+)?(?:" + _STRING + ")")
_TAG = re.compile(r"<[A-Za-z][^<>]*+>")
_ATTRIBUTE = re.compile(r"""(?a:([A-Za-z]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'))""")
_ELEMENT = re.compile(r"(?a:<([A-Za-z_][\w.-]*+)>([^<>\s]+)</\1>)")
_PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:(?!-----).)*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----", re.S)
_PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your.|dummy|redacted|^x+$|^\*+$|\{\{|^(?:null|none|true|false)$")
#: Variables of shells, build files, PHP ("->" ends a bare literal after "-"), PowerShell, Windows and Python formats.
_VARIABLE = re.compile(r"(?ai)\$\{[^{}]*\}|\$\([^()]*\)|\$(?:\w+:)?[a-z_]\w*-?|%\w+%|%\(\w+\)s")
SHORTEST = 8

Span = tuple[int, int, str]


def fixed_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, as (start, end, kind) in code points."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return spans + [(*m.span(), "hex") for m in _HEX.finditer(text)]


_WORDS = [(re.compile(rf"{'' if score == 1 else '(?<![a-z])'}{word}s?(?![a-z])"), score) for word, score in NAME_SCORES.items()]


def _name_parts(name: str) -> list[float]:
    """The scores of a name's sensitive words; camel case counts as separate words."""
    plain = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower().replace("-", "_").replace(".", "_")
    if plain.rstrip("_0123456789").rsplit("_", 1)[-1] in DESCRIBING:
        return []
    return [score for word, score in _WORDS if word.search(plain)]


def _is_secret(literal: str, phrases: bool) -> bool:
    """Not a placeholder, and either of mixed signs or of more different signs than a word has.

    Literals with spaces are secrets only where ``phrases`` may be.
    """
    if len(literal) < SHORTEST or _PLACEHOLDER.search(literal) or _VARIABLE.fullmatch(literal) or " " in literal and not phrases:
        return False
    kinds = sum(map(bool, (re.search("[a-z]", literal), re.search("[A-Z]", literal), re.search("[0-9]", literal),
                           re.search("[^A-Za-z0-9]", literal))))
    counts = Counter(literal).values()
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts)
    return entropy >= 2.5 and (kinds >= 3 or kinds == 2 and bool(re.search("[0-9]", literal)) or " " in literal)


def _pairs(text: str) -> Iterator[tuple[str, int, int, str, bool]]:
    """(name, start, end, literal, bare) of all assignments; joined strings are one literal."""
    for m in _PAIR.finditer(text):
        kind = next(k for k in ("long", "other", "block", "bare", "strings") if m[k] is not None)
        start, end = m.span(kind)
        literal = m[kind]
        if kind == "strings":
            start, end, literal = start + 1, end - 1, literal[1:-1]
            joined = _BESIDE if m["open"] else _JOINED
            while more := joined.match(text, end + 1):
                end, literal = more.end() - 1, literal + more[more.lastindex]
        yield m[1], start, end, literal, kind == "bare"
    for m in _ELEMENT.finditer(text):
        yield m[1], *m.span(2), m[2], False
    for tag in _TAG.finditer(text):
        if "value" in tag[0]:
            found = {m[1]: m for m in _ATTRIBUTE.finditer(text, *tag.span())}
            name, value = found.get("key") or found.get("name"), found.get("value")
            if name and value:
                yield name[name.lastindex], *value.span(value.lastindex), value[value.lastindex], False


def _reached(names: list[str], follows: dict[str, set[str]]) -> set[str]:
    """The names and all whose values they are assigned."""
    reached, new = set(names), names
    while new:
        new = list({other for name in new for other in follows.get(name, ())} - reached)
        reached.update(new)
    return reached


def literal_spans(text: str) -> list[Span]:
    """Literals that sensitive names are assigned, directly or through other names."""
    lower = text.lower()
    if not any(part in lower for part in NAME_SCORES):
        return []
    literals: dict[str, list[tuple[int, int, str]]] = {}
    follows: dict[str, set[str]] = {}
    pairs = list(_pairs(text))
    names = {name for name, *_ in pairs}
    for name, start, end, literal, bare in pairs:
        if bare and (other := literal.removeprefix("$")) in names:
            follows.setdefault(name, set()).add(other)
        else:
            literals.setdefault(name, []).append((start, end, literal))
    keys = {m.span() for m in _PEM.finditer(text)}
    found = set(keys)
    scores = {name: parts for name in names if sum(parts := _name_parts(name)) >= 1}
    certain = _reached([name for name, parts in scores.items() if max(parts) == 1], follows)
    for name in _reached(list(scores), follows):
        found.update((start, end) for start, end, literal in literals.get(name, ())
                     if _is_secret(literal, name in certain) and not (keys and _PEM.search(text, start, end)))
    return [(*span, "literal") for span in found]


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id_column``, spans) for every row, each span with its start, end (exclusive, in code points) and kind.

    Spans are in order of start, then kind. Spans of different kinds may
    overlap. Null and empty texts have none; repeated rows stay.
    """
    span = "array<struct<start: long, end: long, kind: string>>"
    kind_order = {kind: k for k, kind in enumerate(KINDS)}
    arrow_span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.column("text"):
                value = row.as_py() or ""
                spans = sorted(fixed_spans(value) + literal_spans(value), key=lambda s: (s[0], kind_order[s[2]], s[1]))
                found.append([{"start": a, "end": b, "kind": kind} for a, b, kind in spans])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, arrow_span)], ["id", "spans"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return (rows.mapInArrow(scanned, f"id {rows.schema['id'].dataType.simpleString()}, spans {span}")
            .withColumnRenamed("id", id_column))


def redact(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with every secret, and whatever overlaps it, replaced by ``mask``."""
    if not text:
        return text
    out, at = [], 0
    for start, end, _ in sorted(fixed_spans(text) + literal_spans(text)):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the secrets in ``text`` masked; rows and other columns stay as they are."""
    @F.arrow_udf("string")
    def masked(column: pa.Array) -> pa.Array:
        return pa.array([redact(row.as_py()) for row in column], pa.string())

    return documents.withColumn(text, masked(text))
