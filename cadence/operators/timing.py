"""Times for stop events that the agency left untimed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.clock import strict_seconds


def fill_untimed_stops(stop_times: DataFrame) -> DataFrame:
    """Every stop event with its clocks in seconds; untimed ones between timed ones get a time in even steps.

    An event with one usable clock takes it for both. Between the latest departure at the last timed place of the
    trip and the earliest arrival at the next one, time passes evenly from place to place. Events before the first
    timed place or after the last, and those without a trip or place, stay untimed.

    The events of a trip move together once, and every step works on them where they are.
    """
    events = stop_times.select("feed_id", "trip_id", "stop_id", "stop_sequence", strict_seconds("arrival_time").alias("_arrival"),
                               strict_seconds("departure_time").alias("_departure"))
    rows = events.select("feed_id", "trip_id", "stop_id", "stop_sequence",
                         F.coalesce("_arrival", "_departure").alias("arrival_seconds"),
                         F.coalesce("_departure", "_arrival").alias("departure_seconds"))
    placed = F.col("trip_id").isNotNull() & F.col("stop_sequence").isNotNull()
    trip = Window.partitionBy("feed_id", "trip_id")
    # Places are numbered from 1. Seen from the trip's end, the next timed place is the last one before.
    up, down = trip.orderBy("place"), trip.orderBy(F.desc("place"))
    known = lambda time: F.when(F.col(time).isNotNull(), F.struct(F.col("place"), F.col(time).cast("long").alias("at")))
    before = F.max(known("departure_seconds")).over(up.rangeBetween(Window.unboundedPreceding, -1))
    after = F.min(known("arrival_seconds")).over(down.rangeBetween(Window.unboundedPreceding, -1))
    step = (F.col("after.at") - F.col("before.at")) * (F.col("place") - F.col("before.place"))
    steps = F.col("after.place") - F.col("before.place")
    # Whole numbers only: a quotient of doubles could round up to the next second.
    between = (F.col("before.at") + (step - F.pmod(step, steps)) / steps).cast("int")
    filled = F.when(F.col("arrival_seconds").isNull() & F.col("before").isNotNull() & F.col("after").isNotNull(), between)
    in_trips = (rows.where(placed).withColumn("place", F.dense_rank().over(trip.orderBy("stop_sequence")))
                .withColumn("before", before).withColumn("after", after).withColumn("filled_at", filled)
                .select("feed_id", "trip_id", "stop_id", "stop_sequence",
                        F.coalesce("arrival_seconds", "filled_at").alias("arrival_seconds"),
                        F.coalesce("departure_seconds", "filled_at").alias("departure_seconds"),
                        F.col("filled_at").isNotNull().alias("filled")))
    return in_trips.unionByName(rows.where(~placed).withColumn("filled", F.lit(False)))
