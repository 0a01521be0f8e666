"""Connected components of links between integer ids, by random contraction.

Each pass merges every id into its smallest neighbour under an order that changes from pass to pass, so
the ids left shrink by a constant share even along chains; a star collapses in one pass. Links only ever
meet in joins and pre-aggregated minima, so an id with very many links puts no more work on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.tables import write_step


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` holds long columns a and b; returns (id, component_id) for every id in a link.

    component_id is the smallest id that links reach. Repeated links, links of an id with itself and links
    in both directions are fine; a link with a null end is left out. Without links the result is empty.
    """
    edges = write_step(_between_different(links.select("a", "b").where("a is not null and b is not null")))
    steps = []
    while not edges.isEmpty():
        seed = len(steps)
        order = (lambda c: F.col(c)) if seed == 0 else (lambda c, s=seed: F.xxhash64(F.lit(s), F.col(c)))
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("end")).select("end.*")
        near = ends.groupBy("id").agg(F.min(F.struct(order("other").alias("rank"), F.col("other").alias("to"))).alias("best"))
        into = write_step(near.select("id", F.when(F.col("best.rank") < order("id"), F.col("best.to"))
                                      .otherwise(F.col("id")).alias("to")))
        steps.append(into)
        edges = write_step(_between_different(
            edges.join(into.select(F.col("id").alias("a"), F.col("to").alias("ta")), "a")
            .join(into.select(F.col("id").alias("b"), F.col("to").alias("tb")), "b")
            .select(F.col("ta").alias("a"), F.col("tb").alias("b"))))
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component_id")).where("false")
    merged = steps[-1]
    for step in reversed(steps[:-1]):
        later = merged.select(F.col("id").alias("to"), F.col("to").alias("last"))
        merged = step.join(later, "to", "left").select("id", F.coalesce("last", "to").alias("to"))
    merged = write_step(merged) if len(steps) > 1 else merged
    smallest = merged.groupBy("to").agg(F.min("id").alias("least"))
    return merged.join(smallest, "to").select("id", F.least("least", "to").alias("component_id"))


def _between_different(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
