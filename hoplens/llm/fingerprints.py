"""Similarity fingerprints from a text's improbable features.

Every window of ``WINDOW`` bytes has an entropy. How common each entropy is over
all texts ranks the windows: the rarer, the better. A window that is the best
of many neighbourhoods it lies in is a feature. The features' hashes fill Bloom
filters, a new one whenever the last is full, and two texts are as alike as
their filters share more bits than chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplens.llm.text_arrays import slices, span_hashes, text_bytes, word_spans

WINDOW = 16
#: Windows of a neighbourhood, and how many neighbourhoods a feature must lead.
NEIGHBOURS, LEADS = 32, 8
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
#: Bytes that are handled at once.
RUN = 1 << 17
#: Entropies are counted in this many steps.
LEVELS = 1024
_PLOGP = np.concatenate([[0], np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))])
#: What one more equal byte adds to a window's sum of n * log n, in whole steps so that sums are exact.
_GAIN = np.rint(np.diff(_PLOGP) * 1024).astype(np.int64)


def _levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that starts at each byte."""
    size = len(data)
    if size < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros((2, size), dtype=np.uint8)  # equal bytes among the WINDOW - 1 before and after
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    # In the first window, each byte adds to those already there; then one byte leaves and one enters at a time.
    first = sum(int(_GAIN[np.count_nonzero(data[:k] == data[k])]) for k in range(WINDOW))
    change = _GAIN[before[WINDOW:]] - _GAIN[after[:size - WINDOW]]
    entropy = np.log2(WINDOW) - np.concatenate([[first], first + np.cumsum(change)]) / 1024 / WINDOW
    return np.clip(np.rint(entropy / np.log2(WINDOW) * (LEVELS - 1)), 0, LEVELS - 1).astype(np.int64)


def _inside(offsets: np.ndarray, count: int) -> np.ndarray:
    """Whether the window at each of ``count`` positions lies within one document."""
    inside = np.ones(count + WINDOW, dtype=bool)
    for offset in offsets[1:-1]:
        inside[max(0, offset - WINDOW + 1):offset] = False
    return inside[:count]


def entropy_ranks(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Each entropy level's rank over all windows of all texts, the rarest first.

    Tasks send one count per level, whatever they have read.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, dtype=np.int64)
        for batch in batches:
            for _, part, bounds in slices(*text_bytes(batch.column(0)), size=RUN, after=WINDOW - 1):
                levels = _levels(part)[:bounds[-1]]
                total += np.bincount(levels[_inside(bounds, len(levels))], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(total)], ["level", "windows"])

    counts = (documents.select(text).mapInArrow(counted, "level int, windows long")
              .groupBy("level").agg(F.sum("windows").alias("windows")).toArrow())
    windows = np.zeros(LEVELS, dtype=np.int64)
    windows[counts.column("level").to_numpy()] = counts.column("windows").to_numpy()
    ranks = np.empty(LEVELS, dtype=np.int64)
    ranks[np.argsort(windows, kind="stable")] = np.arange(LEVELS)
    return ranks


def _features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, each document's first and one end more, whether it has features): of features in order, or of words where there are none."""
    levels = _levels(data)
    at = np.zeros(0, dtype=np.int64)
    if len(levels) >= NEIGHBOURS:
        best = (ranks[levels] << 32) + np.arange(len(levels))
        span = 1
        while span < NEIGHBOURS:  # after each step, the best of the next 2 * span windows
            best = np.minimum(best[:-span], best[span:])
            span *= 2
        # Only neighbourhoods within one text count, so that its features do not depend on the texts beside it.
        crossing = np.concatenate([[0], np.cumsum(~_inside(offsets, len(levels)))])
        best = best[crossing[NEIGHBOURS:] == crossing[:-NEIGHBOURS]]
        at = np.flatnonzero(np.bincount(best & 0xFFFFFFFF, minlength=len(levels)) >= LEADS)
        at = at[(at >= offsets[0]) & (at < offsets[-1])]
    featured = np.zeros(len(offsets) - 1, dtype=bool)
    featured[np.searchsorted(offsets, at, side="right") - 1] = True
    starts, ends, first_words = word_spans(data, offsets)
    lone = first_words[0] + np.flatnonzero(~np.repeat(featured, np.diff(first_words)))
    starts, ends = np.concatenate([at, starts[lone]]), np.concatenate([at + WINDOW, ends[lone]])
    document = np.searchsorted(offsets, starts, side="right") - 1
    order = np.argsort(document, kind="stable")
    return span_hashes(data, starts, ends)[order], np.searchsorted(document[order], np.arange(len(offsets))), featured


def _digest(hashes: np.ndarray) -> str:
    """Bloom filters of the distinct features in order, as base64."""
    _, first = np.unique(hashes, return_index=True)
    hashes = hashes[np.sort(first)]
    filters = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), dtype=bool)
    for k in range(HASHES):
        filters[np.arange(len(hashes)) // FILTER_FEATURES, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def _digests(texts: pa.Array, ranks: np.ndarray, run: int = RUN) -> list[str]:
    """Each text's fingerprint, the same for every size of ``run`` unless words without features are longer."""
    words, features = ([[] for _ in range(len(texts))] for _ in range(2))
    # A feature leads neighbourhoods that reach this far to both sides of it.
    for first, part, bounds in slices(*text_bytes(texts), size=run, before=NEIGHBOURS - 1, after=NEIGHBOURS + WINDOW - 2):
        hashes, edges, featured = _features(part, bounds, ranks)
        for k, found in enumerate(featured):
            (features if found else words)[first + k].append(hashes[edges[k]:edges[k + 1]])
    return [_digest(np.concatenate(f or w)) if f or w else "" for f, w in zip(features, words)]


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """The fingerprint of each text as a string; null and empty texts have an empty one.

    Equal texts have equal fingerprints under equal ``ranks``.
    """
    @F.arrow_udf("string")
    def digests(column: pa.Array) -> pa.Array:
        return pa.array(_digests(column, ranks), pa.string())

    return digests(text)


def _filters(digest: str | None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(base64.b64decode(digest or ""), dtype=np.uint8).reshape(-1, FILTER_BITS // 8), axis=1)


def _likeness(left: np.ndarray, right: np.ndarray) -> float:
    """The mean over the shorter fingerprint's filters of their best match, 0 for chance and 1 for a contained filter."""
    if len(left) > len(right):
        left, right = right, left
    if not len(left):
        return float(len(right) == 0)
    left, right = left.astype(np.float32), right.astype(np.float32)
    bits, others = left.sum(axis=1)[:, None], right.sum(axis=1)[None, :]
    chance, most = bits * others / FILTER_BITS, np.minimum(bits, others)
    over = (left @ right.T - chance) / np.maximum(most - chance, 1e-6)
    # Filters with few bits fit by chance into full ones, so they are weighed by how many bits they have.
    return float(np.clip(over.max(axis=1) @ bits[:, 0] / bits.sum(), 0, 1))


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; two empty ones are alike."""
    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([1.0 if x == y else _likeness(_filters(x), _filters(y)) for x, y in zip(a.to_pylist(), b.to_pylist())],
                        pa.float64())

    return compared(left, right)
