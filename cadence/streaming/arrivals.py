"""Streams over the feed delivery log: current version per agency, distinct archives.

Both are streaming aggregations whose state lives in the query checkpoint, so a restart resumes
where the last committed micro-batch ended and never counts a delivery twice. No watermark is
set: a delivery that arrives weeks late counts like any other, and the state is one row per feed
or archive, which grows with deliveries, not with timetable rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import versions
from cadence.sources.tables import FEED_ARRIVALS_SCHEMA
from cadence.streaming.store import SnapshotTable


def read_arrivals_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery log as a stream of Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(FEED_ARRIVALS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def feed_delivery_state(arrivals: DataFrame) -> DataFrame:
    """Running per-feed aggregates: version, publication, deliveries, first receipt, last archive."""
    return (arrivals.groupBy("agency_slug", "feed_id")
            .agg(F.max("feed_version").alias("feed_version"),
                 F.max("published_at").alias("published_at"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received_at"),
                 F.max(F.struct("received_at", "archive_sha256")).alias("_last")))


def _run(query_df: DataFrame, checkpoint: str, handle, trigger_once: bool = True):
    writer = (query_df.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    q.awaitTermination()
    return q


def maintain_current_versions(spark: SparkSession, arrivals_path: str, work: str,
                              max_files_per_trigger: int | None = None) -> SnapshotTable:
    """Run the stream to the end of the log; keeps ``feeds`` and ``current`` snapshot tables.

    Each micro-batch upserts the changed feeds' running totals into ``feeds`` and rewrites
    ``current`` (keyed by agency_slug) from it. Rerunning with the same ``work`` folder resumes.
    """
    feeds = SnapshotTable(spark, work + "/feeds")
    current = SnapshotTable(spark, work + "/current")

    def handle(batch: DataFrame, batch_id: int):
        changed = batch.drop("_last")
        merged = feeds.upsert(changed, batch_id, ["agency_slug", "feed_id"])
        current.replace(versions.current_versions(merged), batch_id)

    stream = read_arrivals_stream(spark, arrivals_path, max_files_per_trigger)
    _run(feed_delivery_state(stream), work + "/_checkpoint", handle)
    return current


def archive_state(arrivals: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("received_at", "delivery_id", "archive_bytes"))
    return (arrivals.groupBy("feed_id", "archive_sha256")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 earliest.alias("_first")))


def maintain_distinct_archives(spark: SparkSession, arrivals_path: str, work: str,
                               max_files_per_trigger: int | None = None) -> SnapshotTable:
    """Run the dedupe stream to the end of the log; keeps one row per (feed_id, archive)."""
    archives = SnapshotTable(spark, work + "/archives")

    def handle(batch: DataFrame, batch_id: int):
        changed = batch.select("feed_id", "archive_sha256", "deliveries", "first_received_at",
                               "last_received_at",
                               F.col("_first.archive_bytes").alias("archive_bytes"))
        archives.upsert(changed, batch_id, ["feed_id", "archive_sha256"])

    stream = read_arrivals_stream(spark, arrivals_path, max_files_per_trigger)
    _run(archive_state(stream), work + "/_checkpoint", handle)
    return archives
