"""Hard negatives for contrastive training: other-label vectors that score almost as high as an anchor's positives.

Scores are exact: components become whole numbers, and tiles of anchors and candidates are multiplied by Strassen's
method, which splits both into quarters and needs seven products of quarters instead of eight. Each tile keeps only
the best few of every anchor, and such lists merge into the best of all tiles. The first pass finds the positives.
The second finds, for the score of each positive, the best negatives within a window below it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tables import write_step

#: Anchors and candidates of a tile.
TILE_ANCHORS, TILE_CANDIDATES = 16384, 8192
#: Anchors whose scores are held at once.
STRIP = 256
#: A matrix side from which Strassen's method splits.
SPLIT_FROM = 64
#: Steps that a vector's length must stay below. A hundredfold inner product of two such vectors fits 64 bits.
LONGEST = 2.0 ** 28


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two matrices of 64-bit integers, if its sums fit them.

    Odd sides are padded with zeros and cut off again.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) < SPLIT_FROM:
        return _small_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    product = np.empty((2 * m, 2 * n), np.int64)
    product[:m, :n] = p1 + p4 - p5 + p7
    product[:m, n:] = p3 + p5
    product[m:, :n] = p2 + p4
    product[m:, n:] = p1 - p2 + p3 + p6
    return product[:rows, :columns]


def _small_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Doubles hold whole numbers below 2^53 exactly and multiply faster; larger sums are taken in integers."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def mine_hard_negatives(vectors: DataFrame, anchors: Column, label: Column | None = None, positives: int = 5,
                        negatives: int = 5, lowest_percent: int = 80, steps: int = 256, id_column: str = "vec_id",
                        vector_column: str = "embedding") -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` marks the rows to mine for. Their positives are the best ``positives`` other rows of the same label,
    and each positive gets the best ``negatives`` rows of other labels that score at most as high as it and at least
    ``lowest_percent`` of it. Ties go to the smaller id. A score is the inner product of both vectors with each
    component x taken as floor(steps * x).

    Rows take no part if their id, label or vector is null, if a component is null or not finite, if there is none,
    or if the vector is 2^28 steps long or more, since scores might not fit 64 bits then. Vectors of different
    dimensions don't meet. An anchor without positives gives no row, nor does a positive without negatives in its
    window. Rows that share an id count as several vectors of that name, but never as each other's positives.
    """
    value = lambda x: x.cast("double") * steps
    size = F.aggregate(vector_column, F.lit(0.0), lambda total, x: total + F.pow(F.floor(value(x)), 2))
    usable = (F.size(vector_column) > 0) & F.forall(vector_column, lambda x: F.abs(value(x)) < LONGEST) & (size < LONGEST ** 2)
    rows = write_step(vectors.select(
        F.col(id_column).cast("long").alias("id"), (F.col("label") if label is None else label).cast("string").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.when(usable, F.transform(vector_column, lambda x: F.floor(value(x)).cast("int"))).alias("codes"),
    ).dropna(subset=["id", "label", "codes"]))
    wanted = rows.where("anchor").drop("anchor")
    found = _best(wanted.withColumn("tops", F.array(F.lit(0).cast("long"))), rows, positives, _of_same_label)
    best = write_step(found.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")))
    tops = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
    near = _best(wanted.join(tops, "id"), rows, negatives, lambda *tile: _in_window(*tile, lowest_percent))
    return best.join(near.withColumnRenamed("top", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _of_same_label(scores: np.ndarray, same: np.ndarray, own: np.ndarray, top: np.ndarray) -> np.ndarray:
    return same & ~own


def _in_window(scores: np.ndarray, same: np.ndarray, own: np.ndarray, top: np.ndarray, lowest: int) -> np.ndarray:
    return ~same & (scores <= top) & (100 * scores >= lowest * top)


def _best(anchors: DataFrame, rows: DataFrame, most: int, wanted: Callable[..., np.ndarray]) -> DataFrame:
    """(anchor_id, top, other_id, score, rank): for each anchor and each of its ``tops``, the first ``most`` rows.

    ``wanted`` tells which rows qualify, from (scores, same label, same id, top) of a strip of a tile.
    """
    tiles = lambda frame, size: max(1, math.ceil(frame.count() / size))
    uppers, lowers = tiles(anchors, TILE_ANCHORS), tiles(rows, TILE_CANDIDATES)
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    meeting = (anchors.select("id", "label", "codes", "tops", own(uppers).alias("upper"), every(lowers).alias("lower"))
               .unionByName(rows.select("id", "label", "codes", F.lit(None).cast("array<long>").alias("tops"),
                                        own(lowers).alias("lower"), every(uppers).alias("upper"))))
    found = meeting.groupBy(F.size("codes"), "upper", "lower").applyInArrow(
        lambda table: _best_of_tile(table, most, wanted), "anchor_id long, top long, other_id long, score long")
    order = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _best_of_tile(table: pa.Table, most: int, wanted: Callable[..., np.ndarray]) -> pa.Table:
    table = table.sort_by("id").combine_chunks()  # among equal scores the smaller id comes first
    ids = table.column("id").to_numpy()
    labels = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
    codes = pc.list_flatten(table.column("codes")).to_numpy().reshape(len(ids), -1).astype(np.int64)
    tops = table.column("tops").to_pylist()
    is_anchor = table.column("tops").is_valid().to_numpy()
    anchors, others = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
    columns = np.ascontiguousarray(codes[others].T)
    found = [np.zeros((4, 0), np.int64)]
    for start in range(0, len(anchors) if len(others) else 0, STRIP):
        strip = anchors[start:start + STRIP]
        scores = multiply(codes[strip], columns)
        for k in range(max(len(tops[a]) for a in strip.tolist())):
            has = np.array([len(tops[a]) > k for a in strip.tolist()])
            top = np.array([tops[a][k] for a in strip[has].tolist()], np.int64)
            chosen = strip[has]
            mask = wanted(scores[has], labels[chosen, None] == labels[others], ids[chosen, None] == ids[others], top[:, None])
            row, column = _first(scores[has], mask, most)
            found.append(np.array([ids[chosen[row]], top[row], ids[others[column]], scores[has][row, column]]))
    return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "top", "other_id", "score"])


def _first(scores: np.ndarray, mask: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` highest scores of each row within the mask; the leftmost of equal ones."""
    if scores.shape[1] > most:
        held = np.where(mask, scores, np.iinfo(np.int64).min)
        mask = mask & (scores >= np.partition(held, -most, axis=1)[:, -most, None])
    row, column = np.nonzero(mask)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[kept], column[kept]
