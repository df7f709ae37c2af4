"""Dropping repeated lines against plain counting, over small invented texts."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from hoplens.llm.repeated_lines import drop_repeated_lines

LINES = ["All rights reserved.", "  all RIGHTS reserved.\t", "ALL RIGHTS RESERVED.\r", "Ärger im Hafen", "ärger im hafen", "ärger im Hafen",
         "short", "Short", "ten chars!", "nine char", "", "  ", " Read more ", "Low water at noon", "Low  water at noon"]


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


def _expected(rows, min_documents):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= 10:
                holders[_key(line)].add((doc is not None, doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders[_key(line)]) < min_documents or min(holders[_key(line)]) == (doc is not None, doc)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_against_plain_counting(spark):
    rnd = random.Random(4)
    rows = [(k, "\n".join(rnd.choices(LINES + [f"line {k} alone"], k=rnd.randrange(1, 9)))) for k in range(120)]
    rows += [(500, None), (501, ""), (502, "\n"), (None, "Low water at noon\nunknown origin"), (7, "Low water at noon\nother text of an ID"), rows[3], rows[3],
             (503, "\n".join(["Low water at noon", "own line"] * 20_000))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_lines": F.lit("x"), "key": F.lit("y"), "version": F.lit(1)})
    for least in (2, 60):
        got = drop_repeated_lines(table, min_documents=least)
        assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        assert sorted(map(tuple, got.collect()), key=str) == _expected(rows, least)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
