"""Weekday route statistics kept up to date from stop events that land as a stream.

Events of one series may arrive in any order and over many micro-batches, so no headway is final
until its feed is complete. Each micro-batch only joins its events to the static trip context and
appends the distinct departures to a landed table. When the stream has reached its end, headways and
statistics are computed once for each feed that got new departures, over all it has landed.

Appending is safe to replay: departures are a set and are deduplicated when read, so a batch
written twice after a failure changes nothing. A run cut off before its statistics are stored leaves
batches newer than the last snapshot, which the next run takes up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.config import PARITY, WEEKDAY, Profile
from cadence.operators import headways as hw
from cadence.operators import services, stats
from cadence.sources.tables import RAW_SCHEMAS, FeedTables, read_if_there
from cadence.streaming.store import SnapshotTable


#: The batch number under which statistics are stored while nothing has landed; the stream's first batch is 0.
BEFORE_ANY = -1


def read_stop_times_stream(spark: SparkSession, path: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS["stop_times"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _departures(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct timed departures of the given trips, dealt by feed while those of a series are still one row."""
    return hw.parsed_departures(hw.departure_sets(hw.events_of_trips(events, trips)).hint("rebalance", "feed_id"))


def maintain_route_stats(spark: SparkSession, static: FeedTables, stop_times_path: str,
                         work: str, day_type: str = WEEKDAY, profile: Profile = PARITY,
                         max_files_per_trigger: int | None = None) -> SnapshotTable:
    """Run the stop-event stream to its end; returns the statistics snapshot table."""
    landed = work.rstrip("/") + "/departures"
    table = SnapshotTable(spark, work.rstrip("/") + "/route_stats")
    trips = hw.trip_context(static, services.services_for(static.calendar, day_type, profile),
                            profile)
    empty = _departures(spark.createDataFrame([], RAW_SCHEMAS["stop_times"]), trips)

    def handle(batch: DataFrame, batch_id: int):
        (_departures(batch, trips).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch", "feed_id").parquet(landed))

    stream = read_stop_times_stream(spark, stop_times_path, max_files_per_trigger)
    q = (stream.writeStream.option("checkpointLocation", work.rstrip("/") + "/_checkpoint")
         .foreachBatch(handle).trigger(availableNow=True).start())
    q.awaitTermination()

    schema = T.StructType([*empty.schema.fields, T.StructField("batch", T.LongType())])
    rows = read_if_there(spark, landed, schema)
    rows = spark.createDataFrame([], schema) if rows is None else rows
    done = table.newest_batch()
    new = rows if done is None else rows.where(F.col("batch") > done)
    last = new.agg(F.max("batch")).first()[0]
    if last is None and done is not None:
        return table
    touched = new.select("feed_id").distinct()
    departures = hw.parsed_departures(hw.departure_sets(rows.join(F.broadcast(touched), "feed_id", "left_semi")))
    fresh = stats.route_stats(hw.assign_periods(
        hw.headways_from_departures(departures, profile.cap_minutes), profile))
    stored = table.read()
    table.replace(fresh if stored is None else
                  stored.join(touched, "feed_id", "left_anti").unionByName(fresh), BEFORE_ANY if last is None else last)
    return table
