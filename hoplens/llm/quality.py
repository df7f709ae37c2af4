"""Text quality by supervised subword embeddings.

A text is the average of learned vectors: one for each hashed word, one for
each hashed byte n-gram of a word with its edges, and one for each word that
repeats the word before it. A softmax layer on the average gives the score.
Vectors and layer are trained together by stochastic gradient descent.

Because the layer is linear, scoring needs one number per bucket: the part of
the bucket's vector in the difference of the two outputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplens.llm.samples import even_sample
from hoplens.llm.text_arrays import gram_hashes, slices, span_hashes, text_bytes, word_spans

BUCKETS = 1 << 16
GRAM_LENGTHS = (3, 4, 5)
#: The last bucket belongs to words that repeat the word before them.
REPEAT = BUCKETS - 1
#: Bucket weights are whole multiples of this, so sums do not depend on their order.
STEP = 2.0 ** -24


@dataclass(frozen=True)
class QualityModel:
    """``weights``: a whole number of STEPs per bucket; ``bias``: the logit of a text without words."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of arrays: positions in ascending order, and the buckets found there."""
    starts, ends, first_words = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    yield starts, (words % np.uint64(REPEAT)).astype(np.int32)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = words[1:] == words[:-1]
    again[first_words[first_words < len(words)]] = False
    yield starts[again], np.full(int(again.sum()), REPEAT, dtype=np.int32)
    blank = data <= 32
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[offsets] = True
    for length in GRAM_LENGTHS:
        grams = gram_hashes(data, length)
        whole = np.ones(len(grams), dtype=bool)
        for k in range(1, length):
            whole &= ~opens[k:k + len(grams)]
            if k < length - 1:
                whole &= ~blank[k:k + len(grams)]
        at = np.flatnonzero(whole)
        yield at, (grams[at] % np.uint32(REPEAT)).astype(np.int32)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct buckets with their counts."""
    for batch in batches:
        buckets, counts = [], []
        for k in range(batch.num_rows):
            total = np.zeros(BUCKETS, dtype=np.int64)
            for _, part, bounds in slices(*text_bytes(batch.column("text").slice(k, 1))):
                for _, found in _features(part, bounds):
                    total += np.bincount(found, minlength=BUCKETS)
            buckets.append(np.flatnonzero(total))
            counts.append(total[buckets[-1]])
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
            ["label", "buckets", "counts"])


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
          rows_per_label: int = 1000, dimensions: int = 8, epochs: int = 15, rate: float = 1.0,
          seed: int = 7) -> QualityModel:
    """Learn from ``documents`` that ``labels`` marks 0 or 1; other labels are left out.

    About ``rows_per_label`` labels of each kind are chosen first, and sent to
    the documents, so no text is shuffled. Their whole texts are used; the
    driver receives bucket counts, not texts. Without both labels, every
    text scores 0.5.
    """
    marks = labels.select(F.col(id_column).alias("id"), F.col(label).alias("label")).filter(F.col("label").isin(0, 1))
    chosen = F.broadcast(even_sample(marks, "label", F.col("id"), rows_per_label))
    sample = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(chosen, "id")
    table = (sample.select("text", F.col("label").cast("int"))
             .mapInArrow(_count_buckets, "label int, buckets array<int>, counts array<int>").toArrow())
    labels = table.column("label").to_numpy()
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS, np.int64), 0.0)
    # Views of the received table, not copies of it.
    texts = [(np.asarray(b.values), np.asarray(c.values)) for b, c in zip(table.column("buckets"), table.column("counts"))]
    # One order whatever order the tasks answered in, so that a run can be repeated.
    order = sorted(range(len(texts)), key=lambda k: sha256(texts[k][0].tobytes() + texts[k][1].tobytes()).digest())
    return _descend([texts[k] for k in order], labels[order], dimensions, epochs, rate, seed)


def _descend(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int, epochs: int,
             rate: float, seed: int) -> QualityModel:
    """Stochastic gradient descent on the cross-entropy, one text a step."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, dimensions)) / dimensions
    layer, bias = np.zeros((dimensions, 2)), np.zeros(2)
    steps = epochs * len(texts)
    for step in range(steps):
        if step % len(texts) == 0:
            order = random.permutation(len(texts))
        k = order[step % len(texts)]
        buckets, counts = texts[k]
        share = counts / max(counts.sum(), 1)
        mean = share @ vectors[buckets]
        out = mean @ layer + bias
        error = np.exp(out - out.max())
        error /= error.sum()
        error[labels[k]] -= 1
        now = rate * (1 - step / steps)
        # Averages over many features leave each vector a tiny gradient, so its step is scaled by the distinct features.
        vectors[buckets] -= now * len(buckets) ** 0.5 * np.outer(share, layer @ error)
        layer -= now * np.outer(mean, error)
        bias -= now * 0.1 * error
    weights = vectors @ (layer[:, 1] - layer[:, 0])
    return QualityModel(np.rint(weights / STEP).astype(np.int64), float(bias[1] - bias[0]))


def score(text: Column, model: QualityModel) -> Column:
    """How likely label 1 is, from 0 to 1.

    The whole text counts. Null, empty and blank texts get the score of the
    bias alone; equal texts get equal scores.
    """
    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        sums, counts = np.zeros((2, len(column)), dtype=np.int64)
        for first, part, bounds in slices(*text_bytes(column)):
            here = np.s_[first:first + len(bounds) - 1]
            for at, buckets in _features(part, bounds):
                edges = np.searchsorted(at, bounds)
                running = np.zeros(len(at) + 1, dtype=np.int64)
                np.cumsum(model.weights[buckets], out=running[1:])
                sums[here] += np.diff(running[edges])
                counts[here] += np.diff(edges)
        logit = np.clip(sums * STEP / np.maximum(counts, 1) + model.bias, -30, 30)
        return pa.array(1 / (1 + np.exp(-logit)))

    return scored(text)
