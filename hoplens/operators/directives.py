"""Probing directives (PDs): validation, ID assignment and the PD table.

Directive files are JSON lines. Each non-blank line of a file takes the next
ID after the file's first ID; the file's own ``probing_directive_id`` and
``ip_version`` are not trusted. A line is valid when it passes, in order:
``bad_json`` (a JSON object with integer numbers in range), ``empty_agent``,
``bad_address`` (IPv4 or IPv6 without a zone), ``bad_protocol`` (1, 17 or 58)
and ``missing_header`` (the header of that protocol; an empty object counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplens.functions.addresses import ip_text, is_v4_mapped, parse_ip
from hoplens.functions.json_lines import is_one_object
from hoplens.operators.ordinals import block_of, with_ordinal
from hoplens.schemas import DIRECTIVE_JSON

ICMP, UDP, ICMPV6 = 1, 17, 58
MAX_ID = 4294967295  # IDs are unsigned 32-bit; the all-ones value is refused
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                "allowNumericLeadingZeros": "false", "allowNonNumericNumbers": "false",
                "columnNameOfCorruptRecord": "_corrupt_record"}
BLANK = r"^\s*$"


def _in_range(c: Column, hi: int) -> Column:
    return c.isNull() | ((c >= 0) & (c <= hi))


def _ranges_ok(j: Column) -> Column:
    h = j["next_header"]
    return (_in_range(j["near_ttl"], 255)
            & _in_range(h["icmp_next_header"]["first_half_word"], 65535)
            & _in_range(h["icmp_next_header"]["second_half_word"], 65535)
            & _in_range(h["icmpv6_next_header"]["first_half_word"], 65535)
            & _in_range(h["icmpv6_next_header"]["second_half_word"], 65535)
            & _in_range(h["udp_next_header"]["source_port"], 65535)
            & _in_range(h["udp_next_header"]["destination_port"], 65535))


def parse_directive_json(line: Column) -> Column:
    return F.from_json(line, DIRECTIVE_JSON, JSON_OPTIONS)


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``dest16`` and ``reason`` (NULL for a valid line) to rows with a parsed ``j``."""
    j = F.col("j")
    protocol = F.coalesce(j["protocol"], F.lit(0))
    header = j["next_header"]
    dest16 = F.when(j["destination_address"].isNotNull(), parse_ip(j["destination_address"]))
    reason = (F.when(j.isNull() | j["_corrupt_record"].isNotNull() | ~is_one_object(F.col("line")) | ~_ranges_ok(j), "bad_json")
              .when(j["agent_id"].isNull() | (j["agent_id"] == ""), "empty_agent")
              .when(F.col("dest16").isNull(), "bad_address")
              .when(~protocol.isin(ICMP, UDP, ICMPV6), "bad_protocol")
              .when(((protocol == ICMP) & header["icmp_next_header"].isNull())
                    | ((protocol == UDP) & header["udp_next_header"].isNull())
                    | ((protocol == ICMPV6) & header["icmpv6_next_header"].isNull())
                    | header.isNull(), "missing_header"))
    return parsed.withColumn("dest16", dest16).withColumn("reason", reason)


def directive_columns(id_col: Column) -> list[Column]:
    """The PD table columns from a classified row."""
    j = F.col("j")
    protocol = F.coalesce(j["protocol"], F.lit(0))
    h = j["next_header"]
    icmp_first = F.when(protocol == ICMP, h["icmp_next_header"]["first_half_word"]).otherwise(
        h["icmpv6_next_header"]["first_half_word"])
    first = F.when(protocol == UDP, h["udp_next_header"]["source_port"]).otherwise(icmp_first)
    second = F.when(protocol == UDP, h["udp_next_header"]["destination_port"]).otherwise(F.lit(0))
    return [
        id_col.cast("long").alias("pd_id"),
        j["agent_id"].alias("agent_id"),
        F.when(is_v4_mapped("dest16"), 4).otherwise(6).cast("short").alias("ip_version"),
        protocol.cast("short").alias("protocol"),
        F.col("dest16").alias("destination_addr"),
        F.coalesce(j["near_ttl"], F.lit(0)).cast("short").alias("near_ttl"),
        F.coalesce(first, F.lit(0)).cast("int").alias("first_half_word"),
        F.coalesce(second, F.lit(0)).cast("int").alias("second_half_word"),
    ]


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``pd_id`` = first_id + non-blank lines before it in its file."""
    nonblank = lines.filter(~F.col("line").rlike(BLANK))
    numbered = with_ordinal(nonblank, [F.col("line_number")],
                            bucket=block_of("line_number"), name="_pos", group_cols=["file_name"])
    return numbered.withColumn("pd_id", (F.col("first_id") + F.col("_pos")).cast("long")).drop("_pos")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its ID, parsed JSON and first failing rule."""
    numbered = numbered_lines(lines).withColumn("j", parse_directive_json(F.col("line")))
    return classify(numbered)


def invalid_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_number, pd_id, reason for each non-blank line that fails a rule."""
    return (checked_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_number", "pd_id", "reason"))


def directives(lines: DataFrame) -> DataFrame:
    """The PD table: one row per valid line, repeated lines included."""
    return (checked_lines(lines).filter(F.col("reason").isNull())
            .select(*directive_columns(F.col("pd_id"))))


def directives_traced(lines: DataFrame) -> DataFrame:
    """Older import: ID = 0-based line number (blank lines counted); the file's ID is kept."""
    parsed = (lines.filter(~F.col("line").rlike(BLANK))
              .withColumn("j", parse_directive_json(F.col("line"))))
    valid = classify(parsed).filter(F.col("reason").isNull())
    cols = directive_columns(F.col("line_number") - 1)
    return valid.select(
        "file_name", cols[0].alias("probing_directive_id"),
        F.col("j")["probing_directive_id"].try_cast("long").alias("source_probing_directive_id"),
        *cols[1:])


DIRECTIVE_VALUES = ["agent_id", "ip_version", "protocol", "destination_addr", "near_ttl", "first_half_word", "second_half_word"]


def renumber_directives(pds: DataFrame) -> DataFrame:
    """Every PD with ``new_pd_id``: equal directives share one, numbered from 0 in the order of their lowest ID.

    ``repeated`` is false for the PD with the lowest ID of its directive.
    """
    firsts = pds.groupBy(*DIRECTIVE_VALUES).agg(F.min("pd_id").alias("_first"))
    numbered = with_ordinal(firsts, [F.col("_first")], block_of("_first"), "new_pd_id")
    return (pds.join(numbered, DIRECTIVE_VALUES)
            .select("pd_id", "new_pd_id", (F.col("pd_id") != F.col("_first")).alias("repeated"), *DIRECTIVE_VALUES))


def directive_json_lines(pds: DataFrame) -> DataFrame:
    """(pd_id, line): PDs as the JSON lines that :func:`directives` reads."""
    def header(protocol: int, first: str, second: str) -> Column:
        words = F.struct(F.col("first_half_word").alias(first), F.col("second_half_word").alias(second))
        return F.when(F.col("protocol") == protocol, words)

    halves = ("first_half_word", "second_half_word")
    record = F.struct(
        F.col("pd_id").alias("probing_directive_id"), "ip_version", "protocol", "agent_id",
        ip_text("destination_addr").alias("destination_address"), "near_ttl",
        F.struct(header(ICMP, *halves).alias("icmp_next_header"), header(ICMPV6, *halves).alias("icmpv6_next_header"),
                 header(UDP, "source_port", "destination_port").alias("udp_next_header")).alias("next_header"))
    return pds.select("pd_id", F.to_json(record).alias("line"))


def summarize_directives(pds: DataFrame) -> DataFrame:
    """Rows, agents, families, protocols and the ID range of a PD table."""
    return pds.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("agent_id").alias("agents"),
        F.count_if(F.col("ip_version") == 4).alias("ipv4"),
        F.count_if(F.col("ip_version") == 6).alias("ipv6"),
        F.count_if(F.col("protocol") == ICMP).alias("icmp"),
        F.count_if(F.col("protocol") == UDP).alias("udp"),
        F.count_if(F.col("protocol") == ICMPV6).alias("icmpv6"),
        F.min("pd_id").alias("min_id"),
        F.max("pd_id").alias("max_id"))


def directives_per_agent(pds: DataFrame) -> DataFrame:
    return pds.groupBy("agent_id").agg(F.count(F.lit(1)).alias("pds"))
