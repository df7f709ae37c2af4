"""Hashes of the words and byte n-grams of Arrow text columns, as numpy arrays.

Texts are handled as one run of UTF-8 bytes with document offsets, a slice at a
time, so the memory needed follows the slice and not the column. White space
is any byte up to 0x20. A text's hashes depend on the text alone, not on its
neighbours in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each text in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.zeros(0, np.uint8)
    if not len(column):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray, size: int = SLICE_BYTES, before: int = 0,
           after: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, bytes, offsets in them) of runs of whole documents.

    A document above ``size`` comes alone, in parts that end with white space
    where there is any within ``size`` bytes; a longer word is several words.
    Each part has up to ``before`` and ``after`` bytes of its neighbours around
    it, outside its offsets, for features that reach over its ends.
    """
    count, first = len(offsets) - 1, 0
    while first < count:
        start = offsets[first]
        last = max(first + 1, int(np.searchsorted(offsets, start + size, side="right")) - 1)
        end = offsets[last]
        if end - start <= size:
            yield first, data[start:end], offsets[first:last + 1] - start
        else:
            while start < end:
                stop = min(start + size, end)
                if stop < end:
                    blank = np.flatnonzero(data[start:stop] <= 32)
                    stop = start + int(blank[-1]) + 1 if len(blank) else stop
                lead = max(offsets[first], start - before)
                yield first, data[lead:min(stop + after, end)], np.array([start - lead, stop - lead])
                start = stop
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with well-spread bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(name: str, base: np.uint64, length: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return known[:length]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(data) + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each document's first word (one more entry than documents)."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = data > 32
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    follows = solid[:-2].copy()
    follows[inner] = False
    leads = solid[2:].copy()
    leads[inner - 1] = False
    starts = np.flatnonzero(solid[1:-1] & ~follows)
    ends = np.flatnonzero(solid[1:-1] & ~leads) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each document's first word (one more entry than documents)."""
    data, offsets = text_bytes(column)
    parts, counts = [np.zeros(0, np.uint64)], np.zeros(len(offsets) - 1, dtype=np.int64)
    for first, part, bounds in slices(data, offsets):
        starts, ends, words = word_spans(part, bounds)
        parts.append(span_hashes(part, starts, ends))
        counts[first:first + len(bounds) - 1] += np.diff(words)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(counts)])


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 32-bit hash of the bytes at each position and the ``length - 1`` that follow it."""
    total = max(0, len(data) - length + 1)
    out = np.full(total, 0x811C9DC5 + length, dtype=np.uint32)
    for k in range(length):
        out ^= data[k:k + total]
        out *= np.uint32(0x01000193)
    return out ^ (out >> np.uint32(15))
