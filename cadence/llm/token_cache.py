"""Encoding whole texts through the distinct pieces that they are made of.

A tokenizer that never merges across the start of a run of white space gives a text the ids of its
pieces, one after another, where a piece is a run of white space and the word behind it. Most pieces of a
corpus repeat, so a worker encodes a piece once and looks it up afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from cadence.llm.words import hash_words, slices, split_words, spread

#: Distinct pieces that a worker remembers; later ones are encoded each time they come.
MOST_PIECES = 400_000
#: Bytes of text looked up at once.
SLICE_BYTES = 2 << 20


# A task has one core; threads of its own would only hold memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class PieceEncoder:
    """Turns a text column into ids with ``encode``: a list of strings to (number of ids of each, all ids).

    ``keep_space``: white space before a word is part of its piece; otherwise the tokenizer ignores it.
    ``whole``: tells, from a text's bytes, whether it must be encoded in one go because pieces would not do.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], keep_space: bool,
                 whole: Callable[[bytes], bool] = lambda text: False):
        self.encode, self.keep_space, self.whole = encode, keep_space, whole
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.sizes = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.ids, self.used = np.zeros(4096, np.int32), 0

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(bounds, ids): the ids of text k are ids[bounds[k]:bounds[k + 1]]; a null text has none."""
        sizes, found = [], []
        for _, part in slices(texts, SLICE_BYTES):
            counts, ids = self._slice(part)
            sizes.append(counts)
            found.append(ids)
        if not sizes:
            return np.zeros(1, np.int64), np.zeros(0, np.int32)
        return np.append(0, np.cumsum(np.concatenate(sizes))), np.concatenate(found)

    def _slice(self, part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(part)
        raw = words.data.tobytes()
        odd = [k for k, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()))
               if b > a and self.whole(raw[a:b])]
        if self.keep_space:
            words = _with_space(words)
        places, keys = pd.factorize(hash_words(words, lower=False))
        first = np.empty(len(keys), np.int64)
        first[places[::-1]] = np.arange(len(places) - 1, -1, -1)
        at = self._known(keys)
        new = np.flatnonzero(at < 0)
        if len(new):
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
            at[new] = self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
        chosen = at[places]
        sizes = self.sizes[chosen]
        ids = self.ids[spread(self.starts[chosen], sizes)]
        counts = np.bincount(words.row, sizes, minlength=len(part)).astype(np.int64)
        return self._replace(part, odd, counts, ids) if odd else (counts, ids)

    def _known(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each piece, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[places] == keys, self.slots[places], -1)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> np.ndarray:
        sizes, ids = self.encode(pieces)
        known, used = len(self.keys), self.used
        kept = min(len(keys), MOST_PIECES - known)
        if kept:
            merged = np.concatenate([self.keys, keys[:kept]])
            order = np.argsort(merged, kind="stable")
            self.keys, self.slots = merged[order], np.append(self.slots, np.arange(known, known + kept))[order]
        self.starts = _room(self.starts, known, len(keys))
        self.sizes = _room(self.sizes, known, len(keys))
        self.ids = _room(self.ids, used, len(ids))
        self.starts[known:known + len(keys)] = used + np.cumsum(sizes) - sizes
        self.sizes[known:known + len(keys)] = sizes
        self.ids[used:used + len(ids)] = ids
        self.used += int(sizes[:kept].sum())
        return np.arange(known, known + len(keys))

    def _replace(self, part: pa.Array, odd: list[int], counts: np.ndarray, ids: np.ndarray):
        """Put the ids of the texts encoded in one go in place of those of their pieces."""
        rows = np.split(ids, np.cumsum(counts)[:-1])
        sizes, own = self.encode([part[k].as_py() for k in odd])
        counts[odd] = sizes
        for k, found in zip(odd, np.split(own, np.cumsum(sizes)[:-1])):
            rows[k] = found
        return counts, np.concatenate(rows)


def flat_ids(encoded: list) -> tuple[np.ndarray, np.ndarray]:
    """(number of ids of each, all ids) of a tokenizer's results."""
    ids = [found.ids for found in encoded]
    sizes = np.array([len(x) for x in ids], np.int64)
    return sizes, np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))


def _room(held: np.ndarray, used: int, more: int) -> np.ndarray:
    if used + more <= len(held):
        return held
    larger = np.zeros(max(2 * len(held), used + more), held.dtype)
    larger[:used] = held[:used]
    return larger


def _with_space(words):
    """Let each word begin where the one before it ended; white space that ends a text is a piece too."""
    opens = np.append(True, words.row[1:] != words.row[:-1]) if len(words.row) else np.zeros(0, bool)
    start = np.where(opens, words.offsets[words.row], np.append(0, words.end[:-1])) if len(opens) else words.start
    last = words.offsets[:-1].copy()
    last[words.row] = words.end
    tail = np.flatnonzero(last < words.offsets[1:])
    if not len(tail):
        return words._replace(start=start)
    rows = np.append(words.row, tail)
    order = np.argsort(rows, kind="stable")
    return words._replace(row=rows[order], start=np.append(start, last[tail])[order],
                          end=np.append(words.end, words.offsets[1:][tail])[order])
