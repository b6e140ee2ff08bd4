"""Vectorised reading of text columns inside Arrow batches.

An Arrow string column is one byte buffer plus offsets. The helpers here find
words and hash spans over that buffer with numpy, so no Python object is made
for a word. Texts are read whole; ``slices`` only bounds how many are looked at
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=U64) | U64(1)
_powers = (np.ones(1, U64), np.ones(1, U64))

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets (one more than rows); null reads as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at * 0
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` each; a longer text stands alone and whole."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield start, min(end, rows)
        start = min(end, rows)


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte as it is."""
    return _LOWER[data]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked bytes; a run never crosses texts."""
    size = len(inside)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < size)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        grown = []
        for step in (_STEP, _STEP_INVERSE):
            table = np.full(max(size, 1 << 21), step, U64)
            table[0] = 1
            grown.append(np.multiply.accumulate(table))
        _powers = tuple(grown)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, independent of where the span stands."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each white-space separated word, and the word offsets of each text."""
    starts, ends = runs(~SPACES[data], offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``length`` words, and their offsets.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(counts)), made)
    first = np.arange(bounds[-1]) - bounds[text] + offsets[text]
    padded = np.concatenate([hashes, np.zeros(length, U64)])
    out = np.zeros(len(first), U64)
    for k in range(length):
        factor = U64((_STEP * (2 * k + 3) | 1) & (2**64 - 1))
        word = padded[first + k]
        out += np.where(first + k < offsets[text + 1], word, U64(0)) * factor
    return mix(out), bounds
