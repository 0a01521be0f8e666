"""Mix overlapping sources to target weights by min-cost flow.

Documents with the same memberships are one node of the flow, so the network is as small as the list of
sources and their overlaps. Words flow from these nodes to the sources' quotas. Using a document again costs
more each time, which makes the flow take every fitting document once before it repeats any. What the flow
takes of a node is then drawn from its documents in an order given by a seed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tables import free_name, write_step
from cadence.llm.words import slices, split_words

#: Distinct membership patterns that a mix may have; their totals are handled on the driver.
MOST_PATTERNS = 100_000
#: Documents of a pattern among which the last words up to its share are picked one by one.
LAST_CHOICE = 1000
#: Weights of the sources in order, over and over.
WEIGHTS = (5, 2, 1)
_HASH_BITS = 62
_BIN_BITS = 8


def share_words(sizes: np.ndarray, weights: np.ndarray, total: float, most_repeats: int) -> np.ndarray:
    """Split ``total`` by weight; a source gets ``most_repeats`` times its size at most, others share the rest."""
    caps = sizes.astype(float) * most_repeats
    targets, open_sources = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_sources.any():
        rest = total - targets[~open_sources].sum()
        fair = rest * weights / weights[open_sources].sum()
        above = open_sources & (fair > caps)
        if not above.any():
            targets[open_sources] = fair[open_sources]
            break
        targets[above] = caps[above]
        open_sources &= ~above
    return targets


def route(sizes: list[int], members: list[list[int]], quotas: list[int], most_repeats: int) -> list[int]:
    """Words to take of each pattern so that the quotas are met with the fewest repeats.

    The k-th use of a word costs k. All patterns cost the same, so the cheapest flow fills all first uses
    as far as the quotas allow, then all second uses, and so on; each step pushes words along shortest paths
    and may move earlier words to another quota.
    """
    flow: list[dict[int, int]] = [dict.fromkeys(own, 0) for own in members]
    users: list[set[int]] = [set() for _ in quotas]
    left, taken = list(quotas), [0] * len(sizes)
    for repeat in range(1, most_repeats + 1):
        for pattern, size in enumerate(sizes):
            while taken[pattern] < repeat * size:
                path = _path_to_room(pattern, flow, users, left)
                if path is None:
                    break
                words = min([repeat * size - taken[pattern], left[path[-1][1]],
                             *(flow[p][back] for p, _, back in path if back is not None)])
                for p, source, back in path:
                    flow[p][source] += words
                    users[source].add(p)
                    if back is not None:
                        flow[p][back] -= words
                        if not flow[p][back]:
                            users[back].discard(p)
                left[path[-1][1]] -= words
                taken[pattern] += words
    return taken


def _path_to_room(pattern: int, flow, users, left) -> list[tuple[int, int, int | None]] | None:
    """Steps (pattern, source that gains, source that loses or None) to a quota that isn't full."""
    came: dict[int, tuple[int, int | None]] = {source: (pattern, None) for source in flow[pattern]}
    queue = deque(came)
    while queue:
        source = queue.popleft()
        if left[source]:
            path = []
            at: int | None = source
            while at is not None:
                p, back = came[at]
                path.append((p, at, back))
                at = back
            return path[::-1]
        for other in users[source]:
            for next_source in flow[other]:
                if next_source not in came:
                    came[next_source] = (other, source)
                    queue.append(next_source)
    return None


def word_counts(docs: DataFrame, sources: Column, id_column: str, text_column: str) -> DataFrame:
    """(id, sources, pattern, size, place): distinct sources, their text form, words, and a seeded order below."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                sizes = np.bincount(split_words(part).row, minlength=len(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(part)), batch.column("sources").slice(first, len(part)),
                     pa.array(sizes.astype(np.int64))], ["id", "sources", "size"])
    chosen = docs.select(F.col(id_column).cast("long").alias("id"),
                         F.array_sort(F.array_distinct(sources.cast("array<string>"))).alias("sources"),
                         F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "id long, sources array<string>, size long") \
        .withColumn("pattern", F.to_json("sources"))


def mix_sources(docs: DataFrame, sources: Column, percent: int = 150, most_repeats: int = 2, seed: int = 1,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return (id, size, source_size, target, taken, uses) for each document.

    ``sources`` is an array of the sources that a document belongs to; a null in it is a source too, the last.
    Sources in code point order have the ``WEIGHTS`` in turn and share ``percent`` of all words, none more than
    ``most_repeats`` times its own. taken is the document's words times its uses in the mix.
    source_size and target belong to its first source. A null text has no words. Reruns with a seed agree.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id")), 64 - _HASH_BITS)
    counted = write_step(word_counts(docs, sources, id_column, text_column)).withColumn("place", place)
    patterns = (counted.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size"))
                .orderBy("pattern").limit(MOST_PATTERNS + 1).collect())
    if len(patterns) > MOST_PATTERNS:
        raise ValueError(f"over {MOST_PATTERNS} combinations of sources; name fewer sources")
    names = sorted({s for row in patterns for s in row["sources"] or []}, key=lambda s: (s is None, s or ""))
    number = {name: k for k, name in enumerate(names)}
    members = [[number[s] for s in row["sources"] or []] for row in patterns]
    totals = np.zeros(len(names), np.int64)
    for row, own in zip(patterns, members):
        totals[own] += row["size"]
    weights = np.array([WEIGHTS[k % len(WEIGHTS)] for k in range(len(names))], float)
    words = sum(row["size"] for row in patterns)
    targets = share_words(totals, weights, words * percent / 100, most_repeats)
    taken = route([row["size"] for row in patterns], members, [round(t) for t in targets.tolist()], most_repeats)
    shares = []
    for row, own, take in zip(patterns, members, taken):
        uses, rest = divmod(take, row["size"]) if row["size"] else (0, 0)
        shares.append((row["pattern"], int(totals[own[0]]) if own else 0, float(targets[own[0]]) if own else 0.0, uses, rest))
    plan = docs.sparkSession.createDataFrame(
        shares, "pattern string, source_size long, target double, uses long, rest long")
    drawn = counted.join(write_step(_draw(counted, plan)), "pattern", "left")
    again = F.when(F.col("place") < F.col("low"), True).otherwise(F.array_contains("picked", F.col("id")))
    uses = F.col("uses") + F.coalesce(again, F.lit(False)).cast("long")
    return drawn.select(F.col("id").alias(id_column), "size", "source_size", "target",
                        (F.col("size") * uses).alias("taken"), uses.alias("uses"))


def draw_mix(docs: DataFrame, sources: Column, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` uses it, with all its columns."""
    own, uses = free_name(docs, "mixed_id"), free_name(docs, "mixed_uses")
    drawn = mix_sources(docs, sources, id_column=id_column, text_column=text_column, **options)
    drawn = drawn.where("uses > 0").groupBy(F.col(id_column).alias(own)).agg(F.max("uses").cast("int").alias(uses))
    return docs.join(drawn, docs[id_column].cast("long") == drawn[own]) \
        .withColumn(own, F.explode(F.array_repeat(F.lit(0), F.col(uses)))).select(*(docs[f"`{c}`"] for c in docs.columns))


def _draw(counted: DataFrame, plan: DataFrame) -> DataFrame:
    """Find for each pattern the documents that are used once more: those placed below ``low``, and ``picked``.

    Histograms of the seeded places narrow down where a pattern's share is reached, until few documents are left.
    """
    spark = plan.sparkSession
    state = write_step(plan.select("*", F.lit(0).cast("long").alias("low")))
    for used in range(_BIN_BITS, _HASH_BITS, _BIN_BITS):
        width = 1 << (_HASH_BITS - used + _BIN_BITS)
        open_docs = counted.join(state.where("rest > 0").select("pattern", "low", "rest"), "pattern") \
            .where((F.col("place") >= F.col("low")) & (F.col("place") - F.col("low") < width))
        fullest = open_docs.groupBy("pattern").count().agg(F.max("count")).first()[0] or 0
        if fullest <= LAST_CHOICE:
            break
        step = width >> _BIN_BITS
        bins = open_docs.groupBy("pattern", "rest", (F.col("low") + F.floor((F.col("place") - F.col("low")) / step) * step)
                                 .alias("bin")).agg(F.sum("size").alias("size"))
        before = F.sum("size").over(Window.partitionBy("pattern").orderBy("bin")) - F.col("size")
        reached = (bins.withColumn("before", before).where("before <= rest").groupBy("pattern")
                   .agg(F.max(F.struct("bin", "before")).alias("at")))
        state = write_step(state.join(reached, "pattern", "left").select(
            "pattern", "source_size", "target", "uses",
            (F.col("rest") - F.coalesce("at.before", F.lit(0))).alias("rest"), F.coalesce("at.bin", "low").alias("low")))
    picked = open_docs.select("pattern", "rest", "place", "id", "size").groupBy("pattern").applyInPandas(
        _pick, "pattern string, picked array<long>")
    return state.join(picked, "pattern", "left")


def _pick(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents in their seeded order while they fit; end with one too large if that comes nearer."""
    rows = rows.sort_values(["place", "id"])
    rest, picked, left = int(rows["rest"].iloc[0]), [], []
    for doc, size in zip(rows["id"].tolist(), rows["size"].tolist()):
        if size <= rest:
            picked.append(doc)
            rest -= size
        else:
            left.append((size, doc))
    if left and min(left)[0] - rest < rest:
        picked.append(min(left)[1])
    return pd.DataFrame({"pattern": [rows["pattern"].iloc[0]], "picked": [picked]})
