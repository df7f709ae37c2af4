"""Checks of JSON lines that Spark's parser does not make by itself."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_object(line: Column) -> Column:
    """Whether the line is one JSON object and nothing else.

    The parser stops where the first value ends and ignores what follows. So the
    line is read as the first of two elements, of which the second is a digest
    that the line cannot contain: with anything after the object, the second
    element is missing or something else.
    """
    mark = F.md5(line)
    elements = F.from_json(F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]')), "array<string>")
    whole = (F.size(elements) == 2) & (F.get(elements, F.lit(1)) == mark) & F.ltrim(line).startswith("{")
    return F.coalesce(whole, F.lit(False))
