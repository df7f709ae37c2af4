"""Lines that many documents repeat, such as menus, licence headers and boilerplate, left out of all but the first.

Lines are compared by a normal form: without white space at both ends and with
ASCII letters in lower case. Only hashes and positions of lines are shuffled to
count the documents of each line; texts meet the positions of their dropped
lines once, by document.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hoplens.session import new_run_dir

#: White space that does not count at the ends of a line.
BLANKS = " \t\n\x0b\f\r"
#: Shorter lines, such as brackets and single words, are never dropped.
MIN_CHARS = 10
MIN_DOCUMENTS = 2


def line_keys(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """A 128-bit hash of each line's normal form, in text order; null for lines of fewer characters."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([[_key(line, min_chars) for line in text.as_py().split("\n")] for text in texts], pa.list_(pa.binary()))

    return keys(text)


def _key(line: str, min_chars: int) -> bytes | None:
    line = line.strip(BLANKS)
    return hashlib.md5(line.encode().lower()).digest() if len(line) >= min_chars else None  # bytes have ASCII letters only


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, positions: pa.Array) -> pa.Array:
    out = []
    for text, dropped in zip(texts, positions):
        body = text.as_py()
        if dropped.is_valid:
            gone = set(dropped.as_py())
            body = "\n".join([line for k, line in enumerate(body.split("\n")) if k not in gone])
        out.append(body)
    return pa.array(out, pa.string())


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(``id_column``, text, n_lines, n_dropped) for every row of ``documents``.

    A line of at least ``min_chars`` characters found in ``min_documents`` or
    more documents stays only in the document with the least ID, there at every
    place. Null and empty texts are one empty line. Rows with the same ID are
    one document, so a line that only they share stays; null is an ID of its
    own, before all others.
    """
    # Structs compare nulls as equal, in joins too.
    docs = documents.select(F.struct(F.col(id_column).alias("id")).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))  # tells rows with the same ID apart
    lines = (docs.select("doc", "version", F.posexplode(line_keys(F.col("text"), min_chars)).alias("position", "key"))
             .filter(F.col("key").isNotNull()))
    repeated = (lines.groupBy("key").agg(F.min("doc").alias("keeper"), F.count_distinct("doc").alias("documents"))
                .filter(F.col("documents") >= min_documents).select("key", "keeper"))
    where = new_run_dir(documents.sparkSession, "lines")
    repeated.write.parquet(where)  # reread, so that Spark can split the rows of a very common line between tasks
    repeated = documents.sparkSession.read.schema(repeated.schema).parquet(where)
    dropped = (lines.join(repeated, "key").filter(F.col("doc") != F.col("keeper"))
               .groupBy("doc", "version").agg(F.collect_set("position").alias("dropped")))
    return (docs.join(dropped, ["doc", "version"], "left")
            .select(F.col("doc.id").alias(id_column), _without_lines("text", "dropped").alias("text"),
                    (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))
