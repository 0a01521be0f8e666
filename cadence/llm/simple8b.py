"""Simple-8b coding of unsigned integers, with array operations for whole blocks at once.

A 64-bit word holds a selector in its top four bits and as many equally wide values as fit below it.
Values that need over 60 bits escape: a word with the selector ``ESCAPE`` announces one that follows in full.
Values are coded in blocks of ``BLOCK`` that start at known words, so blocks are coded side by side.
"""

from __future__ import annotations

import numpy as np

#: Values in a block; only a stream's last block may hold fewer.
BLOCK = 1024
#: Values in a word and bits of each, by selector. Selectors 0 and 1 stand for runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: This selector's one value is below 2^60 but for the highest pattern, which announces a full word.
ESCAPE = np.uint64(0xFFFFFFFFFFFFFFFF)
_LARGEST = np.uint64((1 << 60) - 2)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (words, offsets): block k begins at words[offsets[k]]; the last offset is the number of words."""
    values = np.ascontiguousarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    selector = _selectors(values)
    ends = np.minimum((np.arange(blocks) + 1) * BLOCK, len(values))
    at = np.arange(blocks) * BLOCK
    steps, owners = [], []
    live = np.arange(blocks)
    while len(live):
        places = at[live]
        chosen = selector[places]
        over = places + COUNTS[chosen] > ends[live]
        while over.any():
            chosen = np.where(over, chosen + 1, chosen)
            over = places + COUNTS[chosen] > ends[live]
        selector[places] = chosen
        steps.append(places)
        owners.append(live)
        at[live] = places + COUNTS[chosen]
        live = live[at[live] < ends[live]]
    starts, owners = np.concatenate(steps), np.concatenate(owners)
    order = np.argsort(starts)
    starts, owners = starts[order], owners[order]
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for code in np.unique(chosen).tolist():
        if BITS[code]:
            mine = np.flatnonzero(chosen == code)
            for k in range(COUNTS[code]):
                words[mine] |= values[starts[mine] + k] << np.uint64(k * BITS[code])
    full = (chosen == 15) & (values[starts] > _LARGEST)
    words[full] = ESCAPE
    place = np.cumsum(1 + full) - 1 - full
    out = np.zeros(len(words) + int(full.sum()), np.uint64)
    out[place] = words
    out[place[full] + 1] = values[starts[full]]
    return out, np.append(place[np.searchsorted(owners, np.arange(blocks))], len(out))


def _selectors(values: np.ndarray) -> np.ndarray:
    """The selector that packs most values from each place on, if the stream went on long enough."""
    limits = np.array([1 << int(bits) for bits in BITS[2:-1]], np.uint64)
    widest = np.searchsorted(limits, values, side="right").astype(np.uint8) + np.uint8(2)
    widest[values == 0] = 0
    best = np.full(len(values), 15, np.int64)
    window, reach = widest, 1  # the widest selector needed by the next ``reach`` values
    for code in range(14, -1, -1):
        count = int(COUNTS[code])
        if count > len(values):
            break
        while 2 * reach <= count:
            window, reach = np.maximum(window[:-reach], window[reach:]), 2 * reach
        whole = window if reach == count else np.maximum(window[:len(values) - count + 1], window[count - reach:])
        fits = whole <= max(code, 1) if code else whole == 0
        if not fits.any():
            break
        best[:len(fits)][fits] = code
    return best


def decode(words: np.ndarray) -> np.ndarray:
    """The values of any run of whole blocks."""
    escaped = np.zeros(len(words), bool)
    marks = np.flatnonzero(words == ESCAPE)
    if len(marks):
        last = -2
        for mark in marks.tolist():
            if mark != last + 1:
                escaped[mark + 1], last = True, mark
        raw, words = words[escaped], words[~escaped]
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[chosen]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for code in np.unique(chosen).tolist():
        if BITS[code]:
            mine, mask = np.flatnonzero(chosen == code), np.uint64((1 << int(BITS[code])) - 1)
            for k in range(COUNTS[code]):
                values[starts[mine] + k] = (words[mine] >> np.uint64(k * BITS[code])) & mask
    if len(marks):
        values[starts[words == ESCAPE]] = raw
    return values
