"""Words of whole texts as arrays: positions, lower-cased hashes and n-word shingles.

Every function works on a slice of an Arrow column at once, so no Python code runs per word. Hashes
are 64 bits: two different words or shingles share one with a chance of about one in 10^19.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporary arrays take about 40 times as much.
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of consecutive texts: the text's row, first byte and end byte of each word."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (first row, rows) of about ``most`` bytes; a longer text stands alone."""
    sizes = np.diff(text_offsets(column))
    first, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield first, column.slice(first, row - first)
            first, held = row, 0
        held += size
    if first < len(column):
        yield first, column.slice(first)


def text_offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], kind)
    return offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)


def split_words(column: pa.Array, space: np.ndarray = _SPACE) -> Words:
    """Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.

    ``space`` may mark other bytes that end words. A null text has no words.
    """
    offsets = text_offsets(column)
    body = column.buffers()[2] if len(column) else None
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(space[data], out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, np.searchsorted(offsets, start, side="right") - 1, start, end)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def word_texts(words: Words, chosen: np.ndarray, lower: bool = False) -> pa.Array:
    """The chosen words as text, with A-Z as a-z if ``lower``."""
    sizes = words.end[chosen] - words.start[chosen]
    body = words.data[spread(words.start[chosen], sizes)]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets), pa.py_buffer(_LOWER[body] if lower else body))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def hash_words(words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z read as a-z if ``lower``."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    sizes = words.end - words.start
    hashes = values[words.data[words.start]]
    rest = np.flatnonzero(sizes > 1)
    at = 1
    while len(rest):
        if at >= 24 and len(rest) < 64:
            for k in rest.tolist():
                hashes[k] = _fold(hashes[k], values[words.data[words.start[k] + at:words.end[k]]])
            break
        hashes[rest] = hashes[rest] * _STEP + values[words.data[words.start[rest] + at]]
        at += 1
        rest = rest[sizes[rest] > at]
    return mix(hashes + sizes.astype(np.uint64))


def _fold(seed: np.uint64, values: np.ndarray) -> np.uint64:
    """The same running product for one long word."""
    powers = np.full(len(values) + 1, _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return np.uint64((np.sum(values * powers[:-1][::-1]) + powers[-1:] * seed)[0])


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, however long, at the cost of one pass over the data."""
    powers, inverse = _powers(len(data))
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=running[1:])
    return mix((running[end] - running[start]) * inverse[start] + (end - start).astype(np.uint64))


@functools.lru_cache(maxsize=1)
def _powers_to(count: int) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for step in (int(_STEP), pow(int(_STEP), -1, 1 << 64)):
        powers = np.full(count, step, np.uint64)
        powers[0] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's step and of its inverse, kept for the largest slice so far."""
    return _powers_to(1 << max(21, int(count).bit_length()))


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive hashes; one for each place where a run begins."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _STEP + hashes[k:k + count]
    return mix(total + np.uint64(n))


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each text as (bounds, values): sorted hashes, text after text.

    A text of fewer than ``n`` words has its whole sequence as its one shingle; one without words has none.
    """
    words = split_words(column)
    hashes, rows = hash_words(words), words.row
    runs = join_hashes(hashes, n)
    whole = rows[:len(runs)] == rows[n - 1:n - 1 + len(runs)]
    values, owners = runs[whole], rows[:len(runs)][whole]
    counts = np.bincount(rows, minlength=len(column))
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        sequences = [join_hashes(hashes[ends[k] - counts[k]:ends[k]], int(counts[k]))[0] for k in short.tolist()]
        values = np.concatenate([values, np.array(sequences, np.uint64)])
        owners = np.concatenate([owners, short])
    order = np.lexsort((values, owners))
    values, owners = values[order], owners[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[new], owners[new]
    return np.searchsorted(owners, np.arange(len(column) + 1)), values
