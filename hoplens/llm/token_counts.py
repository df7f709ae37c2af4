"""Token counts per text, without encoding the texts.

A text is split into the pieces that BPE never merges across, and the token
counts of the pieces are added up. Two tables give a piece's count: a broadcast
one of the pieces that are frequent in general text, and a cache in each worker
that encodes every other piece once. No piece is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplens.llm.byte_bpe import SPLIT, Vocabulary, read_vocabulary

#: Characters that recent Unicode versions added. Libraries disagree on whether
#: they are letters, so texts with any of them are encoded as a whole.
RECENT = (r"[԰-֏ࡰ-࢟ౘ-౟೘-೟₀-₟Ꟁ-ꟿꭠ-꭯"
          r"\U00010000-\U0001F2FF\U0002A6E0-\U0010FFFF]")
#: Entries and characters per entry that a worker's cache may hold.
CACHED_PIECES = 400_000
CACHED_LENGTH = 64


class _Counts(dict):
    """Piece to token count; encodes what it does not know."""

    def __init__(self, frequent: dict[str, int], vocabulary: Vocabulary):
        super().__init__(frequent)
        self.frequent, self.encode = frequent, vocabulary.encoding.encode_ordinary

    def __missing__(self, piece: str) -> int:
        count = len(self.encode(piece))
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = count
        return count


def frequent_pieces(vocabulary: Vocabulary) -> dict[str, int]:
    """Token counts of the vocabulary's entries that are pieces of their own.

    A BPE vocabulary lists the most frequent pieces of general text, so the
    table needs no pass over the texts and cannot outgrow the vocabulary.
    """
    split, table = regex.compile(SPLIT), {}
    for token in vocabulary.ranks:
        try:
            piece = token.decode()
        except UnicodeDecodeError:
            continue
        if split.fullmatch(piece):
            table[piece] = len(vocabulary.encoding.encode_ordinary(piece))
    return table


def count_tokens(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id_column``, n_bytes, n_tokens) for every row; null and empty texts have 0 of both.

    Strings of special tokens inside a text count as the one token they are.
    Repeated rows stay.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, frequent_pieces(vocabulary)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequent = shared.value
        split, recent = regex.compile(SPLIT).findall, regex.compile(RECENT).search
        special = regex.compile("|".join(map(regex.escape, known.specials)) or r"(?!)")
        count = _Counts(frequent, known).__getitem__
        for batch in batches:
            tokens = []
            for text in batch.column("text"):
                value = text.as_py() or ""
                if not value.isascii() and recent(value):
                    tokens.append(len(known.encode(value)))
                else:
                    found = len(special.findall(value))
                    parts = special.split(value) if found else [value]
                    tokens.append(found + sum(sum(map(count, split(part))) for part in parts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"),
                            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
