"""Keep weekday route statistics of every agency's current feed, recomputing only what changed.

The delivery log is read as a stream. Each micro-batch updates the running per-feed delivery
totals, derives the current version of each agency, and then:

* computes statistics only for current feeds whose newest archive has not been computed yet
  (a redelivery of the same archive changes nothing), group by group: each group's rows are
  written to a folder of their own, and a ledger then lists its feeds as finished;
* writes the rows of all current feeds as a new snapshot, so those of superseded feeds go
  (see :class:`cadence.streaming.store.SnapshotTable`).

A restart continues after the last committed batch. Feeds that the ledger lists are not computed
again, even if the stop came in the middle of a batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import PARITY, WEEKDAY
from cadence.operators import headways as hw
from cadence.operators import stats, versions
from cadence.sources.tables import FeedSubset, read_if_there
from cadence.streaming.arrivals import _run, feed_delivery_state, read_arrivals_stream
from cadence.streaming.store import SnapshotTable

ROUTE_STATS = ("feed_id string, period string, route_id string, median_headway long, mean_headway long, "
               "sd_headway double, departures long, stop_count long")
ARCHIVE = ["feed_id", "archive_sha256"]


def refresh_route_stats(spark: SparkSession, tables_dir: str, arrivals_path: str, work: str,
                        max_files_per_trigger: int | None = None, groups: int = 4) -> SnapshotTable:
    """Run the refresh stream to the end of the log; returns the statistics snapshot table.

    Feeds to compute are dealt into ``groups`` groups; a stop loses the work of one group at most.
    """
    feeds = SnapshotTable(spark, work + "/feeds")
    table = SnapshotTable(spark, work + "/route_stats")

    def finished() -> DataFrame:
        schema = "feed_id string, archive_sha256 string, part string"
        ledger = read_if_there(spark, work + "/finished", schema)
        return spark.createDataFrame([], schema) if ledger is None else ledger

    def compute(todo: DataFrame) -> None:
        part = "p" + uuid.uuid4().hex
        rows = stats.route_stats(hw.assign_periods(
            hw.headways(FeedSubset(spark, tables_dir, todo), WEEKDAY, PARITY), PARITY))
        rows.write.parquet(f"{work}/parts/part={part}")
        todo.withColumn("part", F.lit(part)).write.mode("append").parquet(work + "/finished")

    def handle(batch: DataFrame, batch_id: int):
        changed = batch.withColumn("archive_sha256", F.col("_last.archive_sha256")).drop("_last")
        merged = feeds.upsert(changed, batch_id, ["agency_slug", "feed_id"])
        current = (versions.current_versions(merged).select("feed_id")
                   .join(merged.select(*ARCHIVE), "feed_id"))
        for group in range(groups):
            own = current.where(F.pmod(F.xxhash64("feed_id"), F.lit(groups)) == group)
            todo = own.join(finished(), ARCHIVE, "left_anti").cache()
            if not todo.isEmpty():
                compute(todo)
            todo.unpersist()
        live = current.join(finished(), ARCHIVE).groupBy("feed_id").agg(F.min("part").alias("part"))
        rows = read_if_there(spark, work + "/parts", ROUTE_STATS + ", part string")
        rows = spark.createDataFrame([], ROUTE_STATS) if rows is None else (
            rows.join(live, ["feed_id", "part"], "left_semi").drop("part"))
        table.replace(rows, batch_id)

    stream = read_arrivals_stream(spark, arrivals_path, max_files_per_trigger)
    _run(feed_delivery_state(stream), work + "/_checkpoint", handle)
    return table
