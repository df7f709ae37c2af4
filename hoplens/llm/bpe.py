"""Byte-level BPE encoding and decoding of texts of any length.

Short texts are encoded where they are read. A longer text is halved until its
parts are short; the parts are encoded in parallel and joined pairwise, as a
tree. At each join a window of tokens around it is encoded anew and grows until
its outer tokens are those that both sides already have. BPE merges depend on
neighbours only, so from there on both sides are right as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplens.llm.byte_bpe import Vocabulary, read_vocabulary

PART_CHARS = 1 << 15
#: Texts whose IDs a task holds at once.
ROWS = 256


def halves(text: str, size: int) -> list[str]:
    """The text in order, halved until no part is longer than ``size`` characters."""
    if len(text) <= size:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], size) + halves(text[middle:], size)


def _inside_character(token: bytes) -> bool:
    return token[0] & 0xC0 == 0x80


def join_pair(left: list[int], right: list[int], vocabulary: Vocabulary) -> list[int]:
    """The tokens of two neighbouring parts' text, from the tokens of each part."""
    if not left or not right:
        return left + right
    known = vocabulary.token_bytes
    # At first the window reaches further than the longest special string, which could lie across the join.
    reach = max([16, *(len(s.encode()) + 4 for s in vocabulary.specials)])
    while True:
        start, end = max(0, len(left) - reach), min(len(right), reach)
        while start > 0 and _inside_character(known[left[start]]):
            start -= 1
        while end < len(right) and _inside_character(known[right[end]]):
            end += 1
        window = vocabulary.encode(b"".join(map(known.__getitem__, left[start:] + right[:end])).decode())
        same = reach // 4
        if ((start == 0 or window[:same] == left[start:start + same])
                and (end == len(right) or window[-same:] == right[end - same:end])):
            return left[:start] + window + right[end:]
        reach *= 2


def join_parts(parts: list[list[int]], vocabulary: Vocabulary) -> list[int]:
    """Join neighbours pairwise until one list is left."""
    while len(parts) > 1:
        parts = [join_pair(*parts[k:k + 2], vocabulary) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    return parts[0] if parts else []


def encode(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
           part_chars: int = PART_CHARS) -> DataFrame:
    """(``id_column``, ids) for every row; null and empty texts have no IDs, and repeated rows stay.

    Special strings inside a text become their special token.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rest = [name for name in whole.schema.names if name != "text"]
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                ids = [np.array(shared.value.encode(text.as_py() or ""), dtype=np.int32) for text in batch.column("text")]
                yield pa.RecordBatch.from_arrays([*map(batch.column, rest), pa.array(ids, pa.list_(pa.int32()))], [*rest, "ids"])

    def halved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                parts = halves(batch.column("text")[k].as_py(), part_chars)
                row = batch.column("row").take(pa.array([k] * len(parts)))
                yield pa.RecordBatch.from_arrays([row, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string())],
                                                 ["row", "part", "text"])

    def joined(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        ids = join_parts(group.column("ids").to_pylist(), shared.value)
        return pa.table({"id": group.column("row").combine_chunks().field("id")[:1], "ids": pa.array([ids], pa.list_(pa.int32()))})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    length = F.coalesce(F.length("text"), F.lit(0))
    short = rows.filter(length <= part_chars).mapInArrow(encoded, f"id {kind}, ids array<int>")
    # The number tells repeated rows apart.
    long = rows.filter(length > part_chars).select(F.struct("id", F.monotonically_increasing_id().alias("n")).alias("row"), "text")
    parts = (long.mapInArrow(halved, f"row struct<id: {kind}, n: long>, part int, text string").repartition("row", "part")
             .mapInArrow(encoded, f"row struct<id: {kind}, n: long>, part int, ids array<int>"))
    whole = parts.groupBy("row").applyInArrow(joined, f"id {kind}, ids array<int>")
    return short.unionByName(whole).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", output: str = "text") -> DataFrame:
    """``encoded`` with a column ``output``: the text of each row's token IDs, special tokens included.

    Bytes that are not valid UTF-8 become U+FFFD; null and empty lists give an
    empty text. An ID outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        known = shared.value.token_bytes.__getitem__
        return pa.array([b"".join(map(known, row.as_py() or ())).decode(errors="replace") for row in column], pa.string())

    return encoded.withColumn(output, text_of(ids))
