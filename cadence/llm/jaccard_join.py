"""Documents that share most of their n-word shingles, joined by a blocked sparse matrix product.

Documents are the rows of a 0/1 matrix and shingles its columns. Multiplying the matrix by its own
transpose counts the shingles that two documents share. Two bounds keep the product small:

* **Column blocks.** Documents of s and t shingles at similarity J differ in at most
  (s + t)(1 - J)/(1 + J) of them. The columns are dealt into a few more blocks than that, so a pair that
  links agrees on at least one whole block. Only documents with an equal block meet. The number of
  blocks follows from the documents' sizes, in classes that are narrow enough for J.
* **Row tiles.** Documents that meet, directly or through others, form a row block, which is cut into
  tiles of bounded size. Each task multiplies one pair of tiles, adds up overlaps shingle by shingle,
  and drops the pairs that their two sizes rule out.

Copies with equal shingle sets are one row of the matrix. Where there are many blocks, those with only one or
two shingles don't count as equal, since a common phrase would bring unrelated documents together. A pair is
missed if it agrees on no larger block. Documents with few shingles have few blocks, so theirs are dealt anew
several times over; a pair exactly at the threshold is then missed with a chance of about one in 100,000 at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.tables import free_name, write_step
from cadence.llm.words import mix, shingle_sets, slices

#: Documents in a tile of the product.
TILE_ROWS = 1024
#: Column blocks beyond the largest number of differing shingles.
SPARE_BLOCKS = 2
#: Sets of fewer shingles are dealt into blocks this many times, each time in another way.
SMALL_SET, DEALS = 128, 4

_CONTENT = np.uint64(0x5851F42D4C957F2D)


def jaccard_components(docs: DataFrame, shingle_words: int = 3, percent: int = 90,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, n_shingles, component_id) for each row of ``docs``.

    Two documents link when 100 * shared >= percent * all of their distinct lower-cased shingles. A text of
    fewer words is one shingle; a null or blank text has no shingles, links with nothing and is its own
    component. component_id is the smallest id that links reach. Other columns are not read.
    """
    text = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = write_step(text.mapInArrow(_contents(shingle_words), "id long, n long, content long"))
    heads = write_step(sets.where("n > 0").groupBy("content").agg(F.min("id").alias("id")))
    met = connected_components(_meeting(text.mapInArrow(_block_keys(shingle_words, percent), "block long, id long")))
    row_blocks = write_step(met.withColumnRenamed("component_id", "row_block").join(heads.select("id"), "id"))
    linked = connected_components(_multiply(text, row_blocks, shingle_words, percent))
    classes = write_step(heads.join(linked, "id", "left")
                         .select("content", F.coalesce("component_id", "id").alias("component_id")))
    return sets.join(classes, "content", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their component, with all their columns."""
    own = free_name(docs, "dropped_id")
    groups = jaccard_components(docs, shingle_words, percent, id_column, text_column)
    dropped = write_step(groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias(own)))
    return docs.join(dropped, docs[id_column].cast("long") == dropped[own], "left_anti")


def _meeting(keys: DataFrame) -> DataFrame:
    """Link each document with the one before it among those with an equal column block."""
    before = F.lag("id").over(Window.partitionBy("block").orderBy("id"))
    return keys.select(F.col("id").alias("a"), before.alias("b")).where("a <> b")


def size_classes(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Lower bounds of set sizes such that sets two classes apart are too different in size to link."""
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds, np.int64)


def column_blocks(largest: int, percent: int) -> int:
    """Blocks for sets of at most ``largest`` shingles: more than the shingles in which a pair may differ."""
    return 2 * largest * (100 - percent) // (100 + percent) + 1 + SPARE_BLOCKS


def _contents(shingle_words: int):
    """Each text's number of distinct shingles and a hash of them all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                bounds, values = shingle_sets(part, shingle_words)
                total = np.append(np.uint64(0), np.cumsum(mix(values ^ _CONTENT)))
                content = mix(total[bounds[1:]] - total[bounds[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(part)), pa.array(np.diff(bounds)),
                     pa.array(content.view(np.int64))], ["id", "n", "content"])
    return run


def _block_keys(shingle_words: int, percent: int):
    """A key for what each text has in each column block, for its size class and the next one if that is close."""
    classes = size_classes(percent)
    counts = np.array([column_blocks(int(c) - 1, percent) for c in classes[1:]], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column("text")):
                bounds, values = shingle_sets(part, shingle_words)
                if not len(values):
                    continue
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(part)), sizes)
                kind = np.searchsorted(classes, sizes, side="right") - 1
                ids = batch.column("id").slice(start, len(part))
                close = (sizes > 0) & (sizes * 100 // percent >= classes[kind + 1])
                small = sizes < SMALL_SET
                every, owner_of = values, owner
                for deal, level in product(range(DEALS), (kind, kind + 1)):
                    chosen = np.ones(len(every), bool) if level is kind else close[owner_of]
                    if deal:
                        chosen &= small[owner_of]
                    values, owner = every[chosen], owner_of[chosen]
                    if not len(values):
                        continue
                    if deal:
                        values = mix(values + np.uint64(deal))
                        order = np.lexsort((values, owner))
                        values = values[order]
                    scattered = mix(values)
                    block = ((values >> np.uint64(32)) * counts[level[owner]]) >> np.uint64(32)
                    new = np.append(True, (block[1:] != block[:-1]) | (owner[1:] != owner[:-1]))
                    first = np.flatnonzero(new)
                    count = counts[level[owner[first]]]
                    telling = np.diff(first, append=len(values)) >= 1 + (count >= 16) + (count >= 32)
                    place = mix(block[first] * np.uint64(4096) + level[owner[first]].astype(np.uint64))
                    keys = mix(np.add.reduceat(scattered, first) + place)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[telling].view(np.int64)), ids.take(pa.array(owner[first[telling]]))],
                        ["block", "id"])
    return run


def _multiply(text: DataFrame, row_blocks: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Multiply each pair of tiles of a row block; return links that connect what belongs together."""
    tiles = F.ceil(F.count("*") / TILE_ROWS).cast("int")
    sizes = row_blocks.groupBy("row_block").agg(tiles.alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    tiled = write_step(row_blocks.join(sizes, "row_block").select("id", "row_block", "tiles", tile.alias("tile")))
    # Row blocks grow with the texts, so they are merged with them and never sent to every task.
    rows = text.join(tiled.hint("merge"), "id").mapInArrow(
        _sets_as_bytes(shingle_words), "id long, row_block long, tiles int, tile int, shingles binary")
    placed = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "row_block", F.least("tile", "other").alias("upper"), F.greatest("tile", "other").alias("lower"), "id", "shingles")
    return placed.groupBy("row_block", "upper", "lower").applyInArrow(
        lambda table: _link_tile(table, percent), "a long, b long")


def _sets_as_bytes(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                bounds, values = shingle_sets(part, shingle_words)
                sets = [values[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                names = ["id", "row_block", "tiles", "tile"]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(first, len(part)) for name in names), pa.array(sets, pa.binary())],
                    [*names, "shingles"])
    return run


def _link_tile(table: pa.Table, percent: int) -> pa.Table:
    ids = table.column("id").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    a, b = link_sets(sets, percent)
    return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})


def link_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Find links among sets that connect the same sets as all links would.

    The search goes from set to set. Overlaps of one row of the product are added up over its shingles'
    columns, for sets of a fitting size that no link has reached yet.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    columns = owners[order]
    new = np.ones(len(values), bool)
    new[1:] = values[order][1:] != values[order][:-1]
    starts = np.append(np.flatnonzero(new), len(values))
    column_of = np.empty(len(values), np.int64)
    column_of[order] = np.cumsum(new) - 1
    first = np.append(0, np.cumsum(sizes))
    open_sets = np.ones(len(sets), bool)
    found: list[tuple[int, int]] = []
    for root in range(len(sets)):
        if not open_sets[root]:
            continue
        open_sets[root] = False
        reached = [root]
        while reached and open_sets.any():
            row = reached.pop()
            mine = column_of[first[row]:first[row + 1]]
            mine = mine[starts[mine + 1] - starts[mine] > 1]
            lengths = starts[mine + 1] - starts[mine]
            if not len(mine):
                continue
            places = np.repeat(starts[mine] - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(lengths.sum())
            shared = np.bincount(columns[places], minlength=len(sets))
            fits = open_sets & (100 * shared >= percent * (sizes + sizes[row] - shared))
            for other in np.flatnonzero(fits).tolist():
                found.append((row, other))
                open_sets[other] = False
                reached.append(other)
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]
