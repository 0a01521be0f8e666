"""Spark settings the jobs are planned for, and a session builder that applies them.

* Broadcast joins are chosen on measured sizes only. The planner's size estimates for joined or
  aggregated inputs are guesses (a join's estimate is the product of its sides), and a wrong
  guess can broadcast the largest table of all. With the static threshold off, adaptive query
  execution still broadcasts any join side whose shuffle output it has measured below
  ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and every other join stays a shuffle join.
* Adaptive execution coalesces small shuffle partitions and splits skewed join partitions, so
  ``spark.sql.shuffle.partitions`` can be sized for the largest stage.
* Lineage is cut under ``spark.checkpoint.dir``, which on a cluster must be a shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None,
              checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """Apply :data:`SETTINGS` to ``builder``; optionally the shuffle width and checkpoint folder."""
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
