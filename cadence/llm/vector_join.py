"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors at a cosine of c lie 2 - 2c apart in squared distance. The vectors are rotated and split into
low-dimensional blocks, and each block gets a part of that distance in proportion to its variance. A pair that
is close enough as a whole stays within its budget in at least one block. So each block is joined on its own:
a grid over its strongest coordinates brings together what may be in range, and distances within the block
pick the candidates. Candidates are then compared in full.

The rotation puts the directions of largest variance first and deals them to the blocks in turn. It is fitted
to a sample; any rotation gives the same links, a good one only makes the grid tell more apart.

Block distances are taken on coordinates rounded to integers, so they are the same wherever a pair meets. That
lets each pair count only in the first block that finds it, without listing pairs to remove repeats. Crowded
grid cells are cut into tiles, and a task compares two tiles. A task returns a row per vector, not per pair.

In a crowded cell a vector travels once for each tile there. So tiles are as large as a task's memory allows, and
only the vector itself travels, as it was given: the tasks work out its direction and coordinates again, in sums
that come out the same everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.components import connected_components
from cadence.llm.tables import write_step

#: Blocks that the rotated coordinates are dealt into.
BLOCKS = 4
#: Coordinates of a block that its grid uses.
GRID_COORDINATES = 1
#: Vectors that the rotation is fitted to.
SAMPLE = 10_000
#: Vectors of a tile.
TILE_ROWS = 65_536
#: Rows of either side that are compared at a time, few enough for a processor's cache.
PART = 256, 8192
#: Steps to which a unit vector's coordinates are rounded; sums of their products stay exact in 32-bit floats.
STEPS = 512
#: Steps to which vectors and the rotation are rounded before they are multiplied, which makes the sums exact.
FINE = 2.0 ** 26


class Blocks:
    """A rotation, its blocks, and what squared distance each of them may use, in rounded steps."""

    def __init__(self, sample: np.ndarray, dims: int, cosine: float):
        spread = sample.T @ sample / max(1, len(sample)) + np.eye(dims) * 1e-6
        variance, axes = np.linalg.eigh(spread)
        self.rotation = np.rint(axes[:, ::-1] * FINE)
        count = min(BLOCKS, dims)
        self.columns = [np.arange(k, dims, count) for k in range(count)]
        share = np.array([variance[::-1][own].sum() for own in self.columns])
        share = np.sqrt((2 - 2 * cosine) * share / share.sum())
        rounding = np.array([np.sqrt(len(own)) for own in self.columns])  # both vectors are off by half a step
        self.reach = (share * STEPS + rounding) * (1 + 1e-5)
        self.budget = np.floor(self.reach ** 2)

    def codes(self, unit: np.ndarray) -> np.ndarray:
        return np.rint(np.rint(unit * FINE) @ self.rotation * (STEPS / FINE ** 2)).astype(np.int16)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision, none of them zero, at a length of one."""
    vectors = vectors / np.abs(vectors).max(axis=1, initial=0)[:, None]
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def unit_vectors(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, unit vectors in double precision) of the vectors that have a direction and ``dims`` components."""
    rows, values = [], []
    for row, vector in enumerate(column):
        if vector.is_valid and len(vector.values) == dims and not vector.values.null_count:
            rows.append(row)
            values.append(vector.values.to_numpy())
    vectors = np.array(values, np.float64).reshape(-1, dims)
    largest = np.abs(vectors).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    return np.array(rows, np.int64)[good], directions(vectors[good])


def vector_links(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Return (id, n_links, component_id, kept) for each row of ``vectors``.

    Two vectors of equal length link when their cosine is at least ``cosine``. component_id is the smallest id
    that links reach, the own one included, and kept marks the vector that has it. A vector that is null, all
    zeros, or holds a null, an infinity or not-a-number links with nothing. An id should come once.
    """
    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    found = None
    for row in chosen.where(F.size("vector") > 0).groupBy(F.size("vector").alias("dims")).count().collect():
        tiles = _joined(chosen.where(F.size("vector") == row["dims"]), row["dims"], cosine)
        found = tiles if found is None else found.unionByName(tiles)
    if found is None:
        return chosen.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                             F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = write_step(found)
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component_id", "id")
    return chosen.select("id").join(write_step(counts.join(groups, "id")), "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _joined(vectors: DataFrame, dims: int, cosine: float) -> DataFrame:
    """(id, links, root): links of a vector found in a tile, and an id that stands for those it hangs with."""
    sample = vectors.limit(SAMPLE).toArrow().column("vector").combine_chunks()
    blocks = Blocks(unit_vectors(sample, dims)[1], dims, cosine)
    kind = np.float32 if vectors.schema["vector"].dataType.elementType == T.FloatType() else np.float64
    placed = vectors.mapInArrow(_place(blocks, dims, kind), "id long, cell long, block int, visits boolean, vector binary")
    cells = write_step(placed.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("visits")) / TILE_ROWS).cast("int").alias("homes"),
        F.ceil(F.count_if("visits") / TILE_ROWS).cast("int").alias("visitors")).where("homes > 0"))
    own = lambda tiles: F.pmod(F.xxhash64("id"), F.col(tiles)).cast("int")
    each = lambda tiles: F.when(F.col(tiles) > 0, F.sequence(F.lit(0), F.col(tiles) - 1)).otherwise(F.array().cast("array<int>"))
    pair = lambda kind, upper, lower, first: F.struct(
        F.lit(kind).alias("kind"), upper.alias("upper"), lower.alias("lower"), first.alias("first"))
    home = F.concat(
        F.transform(each("homes"), lambda k: pair("home", F.least(k, "tile"), F.greatest(k, "tile"), F.col("tile") <= k)),
        F.transform(each("visitors"), lambda k: pair("visit", k, F.col("tile"), F.lit(False))))
    visit = F.transform(each("homes"), lambda k: pair("visit", F.col("tile"), k, F.lit(True)))
    tiled = (placed.join(cells, "cell").withColumn("tile", F.when(F.col("visits"), own("visitors")).otherwise(own("homes")))
             .withColumn("at", F.explode(F.when(F.col("visits"), visit).otherwise(home)))
             .select("cell", "block", "at.*", "id", "vector"))
    return tiled.groupBy("cell", "kind", "upper", "lower").applyInArrow(
        lambda table: _compare(table, blocks, cosine, kind), "id long, links long, root long")


def _place(blocks: Blocks, dims: int, kind: type):
    """Put each vector into its grid cell of each block, and as a visitor into the next cells within reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, unit = unit_vectors(batch.column("vector"), dims)
            if not len(rows):
                continue
            ids = batch.column("id").take(pa.array(rows))
            codes = blocks.codes(unit)
            given = batch.column("vector").take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(kind)
            packed = pa.array([vector.tobytes() for vector in given.reshape(-1, dims)], pa.binary())
            for k, (columns, reach) in enumerate(zip(blocks.columns, blocks.reach)):
                lead = codes[:, columns[:GRID_COORDINATES]].astype(np.float64)
                width = 2 * reach
                cell = np.floor(lead / width + 0.5)
                inside = lead - (cell - 0.5) * width
                for step in product((0, 1, -1), repeat=lead.shape[1]):
                    if step < (0,) * len(step):
                        continue
                    gap = np.where(np.array(step) > 0, width - inside, np.where(np.array(step) < 0, inside, 0.0))
                    near = np.flatnonzero((gap * gap).sum(axis=1) <= reach * reach)
                    if len(near):
                        key = np.full(len(near), dims * 64 + k, np.int64)
                        for c in (cell[near] + np.array(step)).astype(np.int64).T:
                            key = key * 4099 + c
                        at = pa.array(near)
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(at), pa.array(key), pa.array(np.full(len(near), k, np.int32)),
                             pa.array(np.full(len(near), any(step))), packed.take(at)],
                            ["id", "cell", "block", "visits", "vector"])
    return run


def _compare(table: pa.Table, blocks: Blocks, cosine: float, kind: type) -> pa.Table:
    """Links between the table's first and other rows, or among all its rows if it has no others."""
    ids = table.column("id").to_numpy()
    block = table.column("block")[0].as_py()
    given = np.frombuffer(b"".join(table.column("vector").to_pylist()), kind).reshape(len(ids), -1)
    unit = directions(given.astype(np.float64))
    codes = blocks.codes(unit)
    first = table.column("first").to_numpy()
    left, right = np.flatnonzero(first), np.flatnonzero(~first)
    alone = table.column("kind")[0].as_py() == "home" and table.column("upper")[0] == table.column("lower")[0]
    if alone:
        left = right = np.arange(len(ids))
    own = codes[:, blocks.columns[block]].astype(np.float32)
    half = (own * own).sum(axis=1) / 2
    other, other_half = np.ascontiguousarray(own[right].T), half[right] - np.float32(blocks.budget[block] / 2)
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    kept, waiting = [], 0
    for upper, lower in product(range(0, len(left), PART[0]), range(0, len(right), PART[1])):
        rows, others = left[upper:upper + PART[0]], right[lower:lower + PART[1]]
        if alone and rows[0] > others[-1]:
            continue
        close = own[rows] @ other[:, lower:lower + PART[1]]
        close -= other_half[lower:lower + PART[1]]
        a, b = np.nonzero(close >= half[rows, None])
        a, b = rows[a], others[b]
        if alone:
            a, b = a[a < b], b[a < b]
        for k in range(0, len(a), 1 << 16):
            kept.append(_verified(a[k:k + (1 << 16)], b[k:k + (1 << 16)], ids, codes, unit, block, blocks, cosine))
            waiting += len(kept[-1][0])
            if waiting > 1 << 20:
                group, kept, waiting = _settle(links, group, kept), [], 0
    group = _settle(links, group, kept)
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "links": links[found], "root": ids[group[found]]})


def _settle(links: np.ndarray, group: np.ndarray, kept: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Count the linked pairs in ``links`` and return the groups that they make."""
    if not kept:
        return group
    a, b = (np.concatenate(side) for side in zip(*kept))
    links += np.bincount(a, minlength=len(links)) + np.bincount(b, minlength=len(links))
    return _merge(group, a, b)


def _verified(a, b, ids, codes, unit, block: int, blocks: Blocks, cosine: float):
    """The candidates that no earlier block finds and whose cosine is high enough."""
    new = ids[a] != ids[b]
    for k in range(block):
        apart = codes[a][:, blocks.columns[k]].astype(np.int64) - codes[b][:, blocks.columns[k]]
        new &= (apart * apart).sum(axis=1) > blocks.budget[k]
    a, b = a[new], b[new]
    linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
    return a[linked], b[linked]


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Let linked rows have the same group, the smallest of theirs."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group != group[group]).any():
            group = group[group]
    return group
