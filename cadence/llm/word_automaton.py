"""A set of words as a minimal acyclic transducer: it reads a word byte by byte and adds up the word's number.

Words that end alike share the states of their endings. Each transition carries how many words come before those
behind it, so the sum along a word's path is its place in byte order. All arrays stand in one file that is mapped
into memory: the Python workers of a machine share one copy, and nothing is read before it is looked up.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cadence.llm.words import Words, mix

#: Longer words are left out of an automaton; they hardly repeat.
MOST_BYTES = 64

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


class WordAutomaton(NamedTuple):
    """States as rows; each has four runs of transitions, one per quarter of the 256 byte values.

    ``labels`` marks the byte values with a transition, ``first`` is where a quarter's transitions begin in
    ``target`` and ``skips``, and ``final`` marks the states in which a word ends.
    """

    root: np.ndarray
    labels: np.ndarray
    first: np.ndarray
    final: np.ndarray
    target: np.ndarray
    skips: np.ndarray

    def numbers(self, words: Words) -> np.ndarray:
        """The number of each word, or -1 for words that aren't in the set."""
        state = np.full(len(words.start), self.root[0], np.int64)
        number = np.zeros(len(words.start), np.int64)
        size = words.end - words.start
        found = np.full(len(words.start), -1, np.int64)
        live = np.flatnonzero(size <= MOST_BYTES)
        at = 0
        while len(live):
            value = words.data[words.start[live] + at]
            place = state[live] * 4 + (value >> 6)
            marks, bit = self.labels[place], (value & 63).astype(np.uint64)
            known = (marks >> bit) & _ONE == _ONE
            live, place, marks, bit = live[known], place[known], marks[known], bit[known]
            arc = self.first[place] + np.bitwise_count(marks & ((_ONE << bit) - _ONE))
            state[live] = self.target[arc]
            number[live] += self.skips[arc]
            at += 1
            ended = size[live] == at
            done = live[ended]
            done = done[self.final[state[done]]]
            found[done] = number[done]
            live = live[~ended]
        return found


def build_automaton(words: list[bytes]) -> WordAutomaton:
    """The automaton of distinct words of 1 to ``MOST_BYTES`` bytes in ascending order.

    States are compared by a 64-bit hash of all endings that lead from them to the end of a word.
    """
    size = np.array([len(w) for w in words], np.int64)
    width = int(size.max(initial=0))
    letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    shared = np.zeros(len(words), np.int64)  # leading bytes that a word shares with the one before it
    if len(words) > 1:
        differs = np.append(letters[1:] != letters[:-1], np.ones((len(words) - 1, 1), bool), axis=1)
        shared[1:] = np.minimum(differs.argmax(axis=1), np.minimum(size[1:], size[:-1]))
    # A prefix is known by its length and the first word that has it.
    levels = [np.zeros(1, np.int64)] + [
        np.flatnonzero((size >= n) & ((shared < n) | (np.arange(len(words)) == 0))) for n in range(1, width + 1)]
    base = np.cumsum([0, *map(len, levels)])
    endings = np.zeros(base[-1], np.uint64)
    final, parent = np.zeros(base[-1], bool), np.zeros(base[-1], np.int64)
    label, skips = np.zeros(base[-1], np.int64), np.zeros(base[-1], np.int64)
    for n in range(width, -1, -1):
        here = slice(base[n], base[n + 1])
        if len(words):
            final[here] = size[levels[n]] == n
        endings[here] = mix(endings[here] + final[here].astype(np.uint64) + _ONE)
        if n:
            above = np.searchsorted(levels[n - 1], levels[n], side="right") - 1
            label[here], parent[here] = letters[levels[n], n - 1], base[n - 1] + above
            skips[here] = levels[n] - levels[n - 1][above]
            np.add.at(endings, parent[here], mix(endings[here] + label[here].astype(np.uint64) * _STEP))
    _, kept, state = np.unique(endings, return_index=True, return_inverse=True)
    chosen = np.zeros(len(endings), bool)
    chosen[kept] = True
    arcs = np.flatnonzero(chosen[parent] & (np.arange(len(endings)) > 0))
    key = state[parent[arcs]] * 256 + label[arcs]
    order = np.argsort(key)
    arcs, key = arcs[order], key[order]
    labels = np.zeros(len(kept) * 4, np.uint64)
    np.bitwise_or.at(labels, key >> 6, _ONE << (key & 63).astype(np.uint64))
    first = np.searchsorted(key >> 6, np.arange(len(kept) * 4))
    return WordAutomaton(state[:1], labels, first, final[kept], state[arcs], skips[arcs])


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays of any length as one Arrow file, uncompressed so that it can be mapped."""
    columns = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a.view(np.uint8) if a.dtype == bool else a))
               for a in arrays.values()]
    batch = pa.RecordBatch.from_arrays(columns, list(arrays))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as file:
        file.write_batch(batch)
    return sink.getvalue().to_pybytes()


def map_file(path: str) -> dict[str, np.ndarray]:
    """The arrays of a packed file, mapped into memory."""
    batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
    return {name: batch.column(name).values.to_numpy() for name in batch.schema.names}


def mapped_automaton(arrays: dict[str, np.ndarray]) -> WordAutomaton:
    named = {name: arrays[name] for name in WordAutomaton._fields}
    return WordAutomaton(**named | {"final": named["final"].view(bool)})
