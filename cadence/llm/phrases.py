"""Phrases whose words come together more often than chance, from exact counts of all word sequences.

Every place in a text where a word begins points to the words that follow it there. Equal pointers of a batch are
merged, and all of them are dealt to groups by their leading words: by one, or by as many as it takes to split what is
very common. A group then sorts its pointers by a three-way quicksort on one word after another. The pointers
that equal the pivot at each step are one phrase, and how many they are is its count. Parts of the sort with fewer
pointers than a phrase must have are dropped at once.

Words travel as small numbers if they are frequent and as 64-bit hashes otherwise. Their text is joined back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tables import write_step
from cadence.llm.words import hash_words, mix, slices, split_words, spread, word_texts

#: Characters that end a piece of text, which no phrase crosses.
BREAKS = b".,;:!?\n\v\f\r"
#: Most words of a phrase.
MOST_WORDS = 5
#: Pointers that a group holds on average.
GROUP_POINTERS = 1 << 19
#: Words and languages that make up at least one in this many get a small number, so no more than twice this many do.
NUMBERED = 30_000
#: Leading words found at one in this many places are split by the next word; no more than this many of each length are.
SPLIT_SHARE = 4096
#: Bytes of text handled at once, and pointers held before they are sent.
PART_BYTES, HELD_POINTERS = 2 << 20, 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))
_SPACE = _IS_BREAK | np.isin(np.arange(256), [0x20, 0x09])


def mine_phrases(docs: DataFrame, language: Column | None = None, least: int = 100, most: int = 2000,
                 contained_percent: int = 100, text_column: str = "text") -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score): the ``most`` best phrases of two to five words per language.

    Words are in lower case (A-Z) and end at space or tab; no phrase crosses one of ``BREAKS``. ``a`` counts a phrase,
    ``n`` all words of the language. A phrase is cut where its score, floor(1000 * a * n / (l * r)), is lowest, for
    ``l`` and ``r`` as counts of the two parts; of equal scores, at the first such place. Phrases found fewer than
    ``least`` times are left out, as are those within a longer phrase that has ``contained_percent`` of their count.
    Ties in score go to the more frequent phrase, then to the first in byte order.

    A null language is ``und``. Null and empty texts have no words, and repeated rows count each time. Texts of any
    length are read whole. Without any phrase the result is empty.
    """
    language = F.coalesce(F.col("lang") if language is None else language, F.lit("und"))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("language"), F.col(text_column).alias("text"))
    counts = write_step(texts.mapInArrow(_count, "length int, language long, hash long, lang string, word string, n long")
                        .groupBy("length", "language", "hash")
                        .agg(F.any_value("lang").alias("lang"), F.any_value("word").alias("word"), F.sum("n").alias("n")))
    words = counts.where("length = 0").drop("length")
    sizes = write_step(words.groupBy("language").agg(F.any_value("lang").alias("lang"), F.sum("n").alias("n")))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    numbered = [_hashes(frame.where(F.col("n") * NUMBERED >= total).orderBy(F.desc("n")).select(name))
                for frame, name in ((sizes, "language"), (words.groupBy("hash").agg(F.sum("n").alias("n")), "hash"))]
    numbered = np.array(list(dict.fromkeys(np.concatenate(numbered).tolist())), np.uint64)
    split = np.sort(_hashes(counts.where((F.col("length") > 0) & (F.col("n") * SPLIT_SHARE >= total)).select("hash")))
    groups = total // GROUP_POINTERS + 1

    pointers = texts.select("language", "text").mapInArrow(
        lambda batches: _deal(batches, numbered, split, groups), "group long, size int, words binary, rare binary")
    found = (pointers.groupBy("group").applyInArrow(lambda table: _sort(table, numbered, split, least),
                                                   "language long, words array<long>, n long")
             .groupBy("language", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    single = words.where(F.col("n") >= least).select("language", F.array("hash").alias("words"), "n")
    phrases = write_step(found.unionByName(single), free_shuffles=True)
    best = _scored(phrases, sizes, contained_percent).withColumn("place", F.rank().over(
        Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a")))).where(F.col("place") <= most)
    spelled = (best.select("language", "words", F.posexplode("words").alias("at", "hash"))
               .join(words.select("language", "hash", "word"), ["language", "hash"])
               .groupBy("language", "words").agg(F.array_join(F.transform(
                   F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(spelled, ["language", "words"]).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _scored(phrases: DataFrame, sizes: DataFrame, contained_percent: int) -> DataFrame:
    """(language, words, lang, a, l, r, n, score) of the phrases that no longer one stands for."""
    longer = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")
    part = lambda name, count: phrases.select("language", F.col("words").alias(name), F.col("n").alias(count))
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "*", F.slice("words", F.lit(1), F.col("cut")).alias("before"),
        F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")).alias("after"))
    wide = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"({wide('a * 1000')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    scored = (cuts.join(part("before", "l"), ["language", "before"]).join(part("after", "r"), ["language", "after"])
              .join(sizes, "language")
              .groupBy("language", "words", "lang", "a", "n")
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at")))
    inner = longer.where(F.size("words") > 2).select("language", "a", "words", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("length")).select("language", "a", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
            lambda start: F.slice("words", start, F.col("length")))).alias("words"))
    covered = inner.groupBy("language", "words").agg(F.max("a").alias("longer"))
    return (scored.join(covered, ["language", "words"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))
            .select("language", "words", "lang", "a", "at.l", "at.r", "n", "at.score"))


def _hashes(frame: DataFrame) -> np.ndarray:
    return frame.toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64)


def _pointers(part: pa.Array, language: np.ndarray) -> tuple:
    """(words, hashes, rows of up to five words from every place on, after the language); 0 is the end of a piece."""
    words = split_words(part, _SPACE)
    hashes = hash_words(words)
    breaks = np.append(0, np.cumsum(_IS_BREAK[words.data], dtype=np.int32))
    follows = np.zeros(len(hashes) + MOST_WORDS, bool)  # a word of the same piece comes next
    follows[:max(0, len(hashes) - 1)] = (words.row[1:] == words.row[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]])
    pointers = np.zeros((MOST_WORDS + 1, len(hashes)), np.uint64)
    pointers[0] = language[words.row]
    inside = np.ones(len(hashes), bool)
    for k in range(MOST_WORDS):
        pointers[k + 1, :len(hashes) - k] = np.where(inside, np.roll(hashes, -k), 0)[:len(hashes) - k]
        inside &= follows[k:k + len(hashes)]
    return words, hashes, pointers


def _prefixes(pointers: np.ndarray) -> np.ndarray:
    """Row k holds a hash of the language and the first k + 1 words."""
    found = np.empty((MOST_WORDS, pointers.shape[1]), np.uint64)
    last = mix(pointers[0])
    for k in range(MOST_WORDS):
        last = found[k] = mix(last * _STEP + pointers[k + 1] + np.uint64(k))
    return found


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[place] == values, place, -1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all words (length 0), and of the leading words that are common in a part (their number as length)."""
    for batch in batches:
        language = batch.column("language").to_numpy().view(np.uint64)
        for start, part in slices(batch.column("text"), PART_BYTES):
            own = language[start:start + len(part)]
            words, hashes, pointers = _pointers(part, own)
            if not len(hashes):
                continue
            leading = _prefixes(pointers)
            for length in range(MOST_WORDS):
                if length:  # a phrase that ends before ``length`` words is no prefix of that length
                    usable = np.flatnonzero(pointers[length] > 0)
                    places, found = pd.factorize(leading[length - 1, usable])
                    n = np.bincount(places, minlength=len(found))
                    chosen = np.flatnonzero(n * SPLIT_SHARE >= len(hashes))
                    first, found, n = np.zeros(len(chosen), np.int64), found[chosen], n[chosen]
                    texts = [pa.nulls(len(chosen), pa.string())] * 2
                    of = np.zeros(len(chosen), np.int64)
                else:
                    places, keys = pd.factorize(leading[0])
                    n = np.bincount(places, minlength=len(keys))
                    first = np.empty(len(keys), np.int64)
                    first[places] = np.arange(len(places))
                    found = hashes[first]
                    of = pointers[0, first].view(np.int64)
                    texts = [batch.column("lang").take(pa.array(start + words.row[first])), word_texts(words, first, lower=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), length, np.int32)), pa.array(of), pa.array(found.view(np.int64)), *texts,
                     pa.array(n)], ["length", "language", "hash", "lang", "word", "n"])


def _deal(batches: Iterator[pa.RecordBatch], numbered: np.ndarray, split: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Send each part's distinct pointers to the groups of their leading words."""
    order = np.argsort(numbered)
    ordered = numbered[order]
    held, count = [], 0
    for batch in batches:
        language = batch.column("language").to_numpy().view(np.uint64)
        for start, part in slices(batch.column("text"), PART_BYTES):
            _, _, pointers = _pointers(part, language[start:start + len(part)])
            pointers = pointers[:, pointers[2] > 0]
            leading = _prefixes(pointers)
            places, found = pd.factorize(leading[-1])
            first = np.empty(len(found), np.int64)
            first[places] = np.arange(len(places))
            route, rest = leading[0, first], np.arange(len(first))
            for k in range(1, MOST_WORDS):
                rest = rest[_among(route[rest], split) >= 0]
                route[rest] = leading[k, first[rest]]
            numbers = np.empty((MOST_WORDS + 3, len(first)), np.uint16)  # 0: no word, 1: its hash is sent
            for k, column in enumerate(pointers[:, first]):
                place = _among(column, ordered)
                numbers[k] = np.where(place >= 0, order[place] + 2, column > 0)
            times = np.bincount(places, minlength=len(first)).astype(np.uint32)
            numbers[-2], numbers[-1] = times & 0xFFFF, times >> 16
            rare = pointers[:, first].T[(numbers[:-2] == 1).T]
            held.append((route % np.uint64(groups), numbers, (numbers[:-2] == 1).sum(axis=0), rare))
            count += len(first)
            if count >= HELD_POINTERS:
                yield _packed(held)
                held, count = [], 0
    if held:
        yield _packed(held)


def _packed(held: list[tuple]) -> pa.RecordBatch:
    """One row per group: its pointers as columns of numbers, and the hashes of words without one."""
    group, numbers, spelled, rare = (np.concatenate(parts, axis=-1) for parts in zip(*held))
    order = np.argsort(group, kind="stable")
    group, numbers = group[order], numbers[:, order]
    begins = np.cumsum(spelled) - spelled
    rare = rare[spread(begins[order], spelled[order])]
    ends = np.append(0, np.cumsum(spelled[order]))
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=group[:1] + np.uint64(1))), len(group))
    squeeze = lambda part: pa.compress(part.view(np.uint8).reshape(-1, 2).T.tobytes(), codec="zstd", asbytes=True)
    runs = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
    return pa.RecordBatch.from_arrays(
        [pa.array(group[cuts[:-1]].astype(np.int64)), pa.array(np.diff(cuts).astype(np.int32)),
         pa.array([squeeze(np.ascontiguousarray(numbers[:, a:b])) for a, b in runs], pa.binary()),
         pa.array([rare[ends[a]:ends[b]].tobytes() for a, b in runs], pa.binary())], ["group", "size", "words", "rare"])


def _unpacked(table: pa.Table, numbered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pointers, how often each came) of a group."""
    known = np.concatenate([np.zeros(2, np.uint64), numbered])
    pointers, times = [], []
    for size, words, rare in zip(*(table.column(name).to_pylist() for name in ("size", "words", "rare"))):
        width = size * (MOST_WORDS + 3)
        raw = np.frombuffer(pa.decompress(words, 2 * width, codec="zstd", asbytes=True), np.uint8)
        numbers = np.ascontiguousarray(raw.reshape(2, width).T).view(np.uint16).reshape(MOST_WORDS + 3, size)
        part = known[numbers[:-2]]
        part.T[(numbers[:-2] == 1).T] = np.frombuffer(rare, np.uint64)
        pointers.append(part)
        times.append(numbers[-2] + (numbers[-1].astype(np.int64) << 16))
    return np.concatenate(pointers, axis=1), np.concatenate(times)


def _sort(table: pa.Table, numbered: np.ndarray, split: np.ndarray, least: int) -> pa.Table:
    """The phrases of a group with their counts.

    Leading words that are split over groups are counted first, since no group has all of them; the counts of all
    groups add up.
    """
    pointers, times = _unpacked(table, numbered)
    leading = _prefixes(pointers)
    found = []
    for length in range(2, MOST_WORDS):
        place = np.where(pointers[length] > 0, _among(leading[length - 1], split), -1)
        shared = np.flatnonzero(place >= 0)
        kinds, first, member = np.unique(place[shared], return_index=True, return_inverse=True)
        found += zip(shared[first].tolist(), [length] * len(kinds), np.bincount(member, times[shared]).astype(int).tolist())
    found += [(row, length, n) for row, length, n in frequent_prefixes(pointers, times, least)
              if length > 1 and (length == MOST_WORDS or _among(leading[length - 1, row:row + 1], split)[0] < 0)]
    signed = pointers.view(np.int64)
    return pa.table({"language": pa.array([int(signed[0, row]) for row, _, _ in found], pa.int64()),
                     "words": pa.array([signed[1:length + 1, row].tolist() for row, length, _ in found], pa.list_(pa.int64())),
                     "n": pa.array([n for _, _, n in found], pa.int64())})


def frequent_prefixes(pointers: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Yield (a pointer, length, count) of every run of leading words that comes ``least`` times or more.

    ``pointers`` holds a pointer per column, its language first. A part of them is split by a pivot into those that
    sort before it, equal it and come after it in one row; the equal ones go on with the next row.
    """
    parts = [(np.arange(pointers.shape[1]), 0)] if times.sum() >= least else []
    while parts:
        rows, depth = parts.pop()
        values = pointers[depth, rows]
        pivot = values[len(values) // 2]
        for side in (rows[values < pivot], rows[values > pivot]):
            if len(side) and times[side].sum() >= least:
                parts.append((side, depth))
        equal = rows[values == pivot]
        count = int(times[equal].sum())
        if count < least or (depth and not pivot):
            continue
        if depth:
            yield int(equal[0]), depth, count
        if depth < MOST_WORDS:
            parts.append((equal, depth + 1))
