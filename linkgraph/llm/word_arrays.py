"""Words of many texts as numpy arrays: offsets, 64-bit hashes and hashes of word windows.

Operators that look at every word of a corpus use these inside Arrow tasks, so a
text costs a few array passes instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# U+0020 and U+0009 to U+000D end a word; every other byte belongs to one.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True


def ended(text: Column) -> Column:
    """A text with a line feed after it, as `text_groups` expects; a null text counts as empty."""
    return F.concat(F.coalesce(text.cast("string"), F.lit("")), F.lit("\n"))


def text_groups(batches: Iterator[pa.RecordBatch], size: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows with about `size` bytes in their `text` column.

    Gives each run with all its texts as one byte array and the offsets where
    the texts start (one more than there are rows).
    """
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string())
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            first = last


def word_spans(data: np.ndarray, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end offsets of the runs of bytes that are not separators."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_powers = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; the longest run so far is kept."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= 1 << 22:
            _powers[base] = known
    return known[:count]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span, whatever its place in the array."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(MULTIPLIER, len(values)), out=sums[1:])
    shifted = (sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts]
    return mixed(shifted + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of `width` consecutive word hashes."""
    starts = np.arange(max(0, len(words) - width + 1))
    return span_hashes(words, starts, starts + width)


def take_runs(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs values[bounds[i]:bounds[i + 1]] for each i in `picks`, one after another, and where each ends."""
    lengths = bounds[picks + 1] - bounds[picks]
    ends = np.cumsum(lengths)
    index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[picks] - ends + lengths, lengths)
    return values[index], ends


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Offsets of consecutive runs of these sizes, starting with 0."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


_WEIGHTS = np.random.default_rng(17).integers(1 << 63, size=1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: int = 1 << 18) -> np.ndarray:
    """Hashes of words given by their offsets, worked out in blocks so that a very long text needs little memory.

    Each byte is multiplied by a random number for its place in the word, so no
    pattern of letters makes two words equal.  Words of over 4,096 bytes are hashed
    in pieces of that length, whose hashes are hashed again.
    """
    parts = [np.empty(0, np.uint64)]
    for first in range(0, len(starts), words):
        a, b = starts[first:first + words], ends[first:first + words]
        sizes = b - a
        if sizes.max() > len(_WEIGHTS):
            parts.append(np.array([_long_hash(data[i:j]) for i, j in zip(a, b, strict=True)], np.uint64))
            continue
        edges = np.cumsum(sizes)
        place = np.arange(edges[-1]) - np.repeat(edges - sizes, sizes)
        values = (data[place + np.repeat(a, sizes)].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[place]
        parts.append(mixed(np.add.reduceat(values, edges - sizes) + sizes.astype(np.uint64)))
    return np.concatenate(parts)


def _long_hash(word: np.ndarray) -> np.uint64:
    """The same hash for one word of any length."""
    values, size = word.astype(np.uint64) + np.uint64(1), np.uint64(len(word))
    while len(values) > len(_WEIGHTS):
        values = np.array([mixed((piece * _WEIGHTS[:len(piece)]).sum()) for piece in np.split(values, range(len(_WEIGHTS), len(values), len(_WEIGHTS)))])
    return mixed((values * _WEIGHTS[:len(values)]).sum() + size)
