"""Language of texts by the nearest of several centroids per language.

A text is a vector of its hashed byte n-grams, weighted by TF-IDF and scaled to
length 1. The labelled texts of each language are clustered, so that prose,
lists or headlines of one language may have centroids of their own. The
language of the most similar centroid wins; below a similarity learned from the
labelled texts the answer counts as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplens.llm.samples import even_sample
from hoplens.llm.text_arrays import gram_hashes, slices, text_bytes

BINS = 1 << 12
GRAM_LENGTHS = (1, 2, 3)
#: Documents whose vectors are held at once.
ROWS = 256
UNKNOWN = "und"
#: ASCII letters and the bytes of other characters stay; all else parts words.
_KEPT = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``centroids``: unit vectors, one row each; ``languages``: the language of each row."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_similarity: float


def _count_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of n-gram counts per document."""
    count = len(offsets) - 1
    data = _KEPT[data]
    document = np.repeat(np.arange(count), np.diff(offsets))
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32) | (document[1:] != document[:-1])
    data, document = data[keep], document[keep]
    total = np.zeros(count * BINS, dtype=np.int64)
    for length in GRAM_LENGTHS:
        bins = (gram_hashes(data, length) % np.uint32(BINS)).astype(np.int64)
        same = document[length - 1:] == document[:len(bins)]
        total += np.bincount((document[:len(bins)] * BINS + bins)[same], minlength=len(total))
    return total.reshape(count, BINS)


def _vectors(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, gram counts of it and the rows after it), for all rows of the column."""
    for first in range(0, len(column), ROWS):
        data, offsets = text_bytes(column.slice(first, ROWS))
        counts = np.zeros((len(offsets) - 1, BINS), dtype=np.int64)
        for at, part, bounds in slices(data, offsets):
            counts[at:at + len(bounds) - 1] += _count_grams(part, bounds)
        yield first, counts


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = (np.log1p(counts) * idf).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, clusters: int, random: np.random.Generator) -> np.ndarray:
    """Unit centroids by k-means on the cosine; never more than there are vectors."""
    centroids = vectors[random.choice(len(vectors), min(clusters, len(vectors)), replace=False)]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bins with any n-gram, and their counts."""
    for batch in batches:
        for first, counts in _vectors(batch.column("text")):
            rows, bins = np.nonzero(counts)
            offsets = pa.array(np.searchsorted(rows, np.arange(len(counts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(counts)), pa.ListArray.from_arrays(offsets, pa.array(bins, pa.int32())),
                                              pa.ListArray.from_arrays(offsets, pa.array(counts[rows, bins], pa.int32()))], ["label", "bins", "counts"])


def train(labelled: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "lang", rows_per_label: int = 400,
          clusters: int = 4, rejected_share: float = 0.001, seed: int = 7) -> LanguageModel:
    """Learn from texts with a language; rows without one, or without a letter, are left out.

    About ``rows_per_label`` whole texts of each language are used. The least
    similarity is the one that ``rejected_share`` of them stay below.
    """
    rows = (labelled.select(F.col(id_column).alias("id"), F.lower(text).alias("text"), F.col(label).alias("label"))
            .filter(F.col("text").rlike(r"\p{L}")))
    table = (even_sample(rows, "label", F.col("id"), rows_per_label).select("label", "text")
             .mapInArrow(_counted, "label string, bins array<int>, counts array<int>").toArrow())
    if not table.num_rows:
        return LanguageModel(np.ones(BINS), np.zeros((0, BINS), np.float32), [], 0.0)
    labels = np.array(table.column("label").to_pylist())
    bins, values = (table.column(c).combine_chunks() for c in ("bins", "counts"))
    idf = np.log((1 + len(labels)) / (1 + np.bincount(bins.flatten().to_numpy(), minlength=BINS))) + 0.1
    order = np.random.default_rng(seed).random(BINS)

    def vectors(name: str) -> np.ndarray:
        """One language's texts, in the same order whatever order tasks answer in."""
        at = np.flatnonzero(labels == name)
        counts = np.zeros((len(at), BINS), dtype=np.int64)
        for row, k in enumerate(at):
            counts[row, bins[k].values.to_numpy()] = values[k].values.to_numpy()
        return _unit(counts[np.argsort(counts @ order, kind="stable")], idf)

    random, names = np.random.default_rng(seed), np.unique(labels)
    parts = {str(name): _cluster(vectors(name), clusters, random) for name in names}
    centroids = np.concatenate(list(parts.values()))
    nearest = np.concatenate([(vectors(name) @ centroids.T).max(axis=1) for name in names])
    return LanguageModel(idf, centroids, [name for name, part in parts.items() for _ in part],
                         float(np.quantile(nearest, rejected_share)))


def identify(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id_column``, language, score, rejected) for every row, from the whole text.

    ``score`` is the cosine to the nearest centroid, from 0 to 1. ``rejected``
    marks texts too far from every centroid; their nearest language is still
    given. Texts that are null or have no letter get "und", score 0 and count
    as rejected. Repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            if known.languages:
                for first, counts in _vectors(batch.column("text")):
                    near = _unit(counts, known.idf) @ known.centroids.T
                    best[first:first + len(near)] = near.argmax(axis=1)
                    score[first:first + len(near)] = np.clip(near.max(axis=1), 0, 1)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & (best >= 0)
            names = np.array([*known.languages, UNKNOWN], dtype=object)
            score = np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[np.where(lettered, best, -1)], pa.string()), pa.array(score),
                 pa.array(~lettered | (score < known.least_similarity))], ["id", "language", "score", "rejected"])

    rows = documents.select(F.col(id_column).alias("id"), F.lower(text).alias("text"),
                            F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(identified, f"id {kind}, language string, score double, rejected boolean")
            .withColumnRenamed("id", id_column))
