"""Vectorised helpers over Arrow arrays of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word hashes are 64-bit; sums and products wrap.
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
# Bytes hashed at a time, which bounds the memory needed for a very long text.
HASH_BYTES = 1 << 20


def slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``size`` bytes; a longer text is one alone."""
    after = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        before = after[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(after, before + size, side="right")))
        yield texts.slice(start, end - start)
        start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of BASE modulo 2^64."""
    steps = np.full(count, BASE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


POWERS = powers(256)


def spaces(data: np.ndarray) -> np.ndarray:
    """Which bytes part words: the space and the control characters 9 to 13."""
    return (data == 32) | (data - np.uint8(9) < 5)


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text begin and end."""
    edges = np.ones(len(text) + 2, bool)
    edges[1:-1] = spaces(np.frombuffer(text, np.uint8))
    at = np.flatnonzero(edges[1:] != edges[:-1])
    return at[::2], at[1::2]


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, given where they begin and end."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASH_BYTES, "right")))
        data = np.frombuffer(text, np.uint8)[starts[first]:ends[last - 1]]
        letters = data[~spaces(data)]
        sizes = ends[first:last] - starts[first:last]
        at = np.cumsum(sizes) - sizes
        place = np.arange(len(letters)) - np.repeat(at, sizes)
        steps = POWERS if sizes.max() <= len(POWERS) else powers(int(sizes.max()))
        hashes[first:last] = np.add.reduceat(BYTE_VALUES[letters] * steps[place], at)
        first = last
    return mixed(hashes)
