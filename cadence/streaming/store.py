"""A keyed table kept by a stream: each micro-batch writes a new immutable snapshot.

``foreachBatch`` hands over the rows of keys that changed, with their full aggregate values (the
streaming aggregation keeps its state in the checkpoint). Merging is an anti-join on the key plus
a union, written as a fresh snapshot folder; a commit log records which folder holds each batch.
Readers take the newest committed snapshot, so a batch cut off halfway is never seen, and a
replayed batch writes a fresh folder and a fresh log line rather than touching the old ones.
Nothing is ever deleted. The merged table is one row per key (per feed or per archive), so
rewriting it each batch costs far less than the stop events behind it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_if_there


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = self.root + "/_commits"

    def _commits(self) -> DataFrame | None:
        return read_if_there(self.spark, self.log_path, "batch_id long, path string, committed_at timestamp")

    def newest_batch(self) -> int | None:
        """The highest batch that has a committed snapshot."""
        log = self._commits()
        return None if log is None else log.agg(F.max("batch_id")).first()[0]

    def latest_path(self, before_batch: int | None = None) -> str | None:
        log = self._commits()
        if log is None:
            return None
        if before_batch is not None:
            log = log.where(F.col("batch_id") < before_batch)
        row = log.orderBy(F.desc("batch_id"), F.desc("committed_at")).select("path").first()
        return None if row is None else row["path"]

    def read(self, before_batch: int | None = None) -> DataFrame | None:
        path = self.latest_path(before_batch)
        return None if path is None else self.spark.read.parquet(path)

    def commit(self, df: DataFrame, batch_id: int) -> str:
        path = f"{self.root}/batch={batch_id}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        line = self.spark.createDataFrame(
            [(int(batch_id), path)], "batch_id long, path string"
        ).withColumn("committed_at", F.current_timestamp())
        line.coalesce(1).write.mode("append").parquet(self.log_path)
        return path

    def upsert(self, changed: DataFrame, batch_id: int, key) -> DataFrame:
        """Replace the rows of changed keys (and add new keys); returns the merged snapshot."""
        key = list(key)
        prev = self.read(before_batch=batch_id)
        merged = changed if prev is None else (
            prev.join(changed.select(*key), key, "left_anti").unionByName(changed))
        path = self.commit(merged, batch_id)
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        path = self.commit(df, batch_id)
        return self.spark.read.parquet(path)
