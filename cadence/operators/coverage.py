"""Analyses around the headway fact table: spans, long gaps, dedupe effects, what maps miss.

All take DataFrames produced by :mod:`cadence.operators.headways`, :mod:`.stats` and
:mod:`.geometry`, so they share the same route key (the short name) and day-type selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.clock import service_seconds

SERIES = ["feed_id", "route_id", "direction_id", "stop_id"]


def service_span(departures: DataFrame) -> DataFrame:
    """First and last departure seconds and distinct departure times per series."""
    return (departures.groupBy(*SERIES)
            .agg(F.min("dep_seconds").alias("first_seconds"),
                 F.max("dep_seconds").alias("last_seconds"),
                 F.count_distinct("dep_seconds").alias("departures")))


def long_gaps(uncapped_headways: DataFrame, cap_minutes: int = 240) -> DataFrame:
    """Per route: gaps of ``cap_minutes`` or more that the cap removes, and the longest one."""
    return (uncapped_headways.where(F.col("gap_seconds") >= cap_minutes * 60)
            .groupBy("feed_id", "route_id")
            .agg(F.count(F.lit(1)).alias("long_gaps"), F.max("headway_min").alias("longest_min")))


def unserved_stops(stops: DataFrame, departures: DataFrame) -> DataFrame:
    """Stops (not stations) of a feed with no departure in the headway data."""
    platforms = (stops.where(F.col("location_type").isNull() | (F.col("location_type") == 0))
                 .select("feed_id", "stop_id").distinct())
    served = departures.select("feed_id", "stop_id").distinct()
    return platforms.join(served, ["feed_id", "stop_id"], "left_anti")


def trips_per_hour(stop_times: DataFrame, trip_ctx: DataFrame) -> DataFrame:
    """Trips starting in each hour of the service day per route and direction.

    A trip starts at the parsed time of its lowest-sequence event with a usable clock; events
    without a sequence come last. One aggregate per trip finds it (a trip's events are few), then
    trips are counted per hour.
    """
    starts = (stop_times
              .select("feed_id", "trip_id", "stop_sequence",
                      service_seconds("departure_time").alias("_sec"))
              .where(F.col("_sec").isNotNull())
              .groupBy("feed_id", "trip_id")
              .agg(F.min(F.struct(F.col("stop_sequence").isNull().alias("_last"), "stop_sequence", "_sec"))
                   .alias("_first"))
              .select("feed_id", "trip_id", F.col("_first._sec").alias("_start")))
    trips = trip_ctx.select("feed_id", "trip_id", "route_id", "direction_id").distinct()
    return (starts.join(trips, ["feed_id", "trip_id"])
            .withColumn("hour", F.floor(F.col("_start") / 3600).cast("int"))
            .groupBy("feed_id", "route_id", "direction_id", "hour")
            .agg(F.count_distinct("trip_id").alias("trips")))


def duplicate_departures(events: DataFrame, headway_rows: DataFrame) -> DataFrame:
    """Per route: timed events, distinct departures, zero headways, clocks under several statuses.

    ``events`` are the weekday stop events before any dedupe, with route, direction, stop,
    departure_time and status.
    """
    # A series moves once, as a set of departures and a count of events. The rest is counted where it arrives.
    series = (events.groupBy(*SERIES)
              .agg(F.collect_set(F.struct("departure_time", "status")).alias("_set"), F.count(F.lit(1)).alias("_events")))
    per_time = (series.select(*SERIES, "_events", F.inline("_set"))
                .groupBy(*SERIES, "_events", "departure_time").agg(F.count(F.lit(1)).alias("_statuses")))
    per_series = (per_time.groupBy(*SERIES, "_events")
                  .agg(F.sum("_statuses").alias("_distinct"), F.count(F.when(F.col("_statuses") >= 2, 1)).alias("_same")))
    per_route = (per_series.groupBy("feed_id", "route_id")
                 .agg(F.sum("_events").alias("events"), F.sum("_distinct").alias("distinct_departures"),
                      F.sum("_same").alias("same_time_statuses")))
    zeros = (headway_rows.where(F.col("gap_seconds") == 0)
             .groupBy("feed_id", "route_id").agg(F.count(F.lit(1)).alias("zero_headways")))
    return (per_route.join(zeros, ["feed_id", "route_id"], "left")
            .select("feed_id", "route_id", F.col("events").cast("long"),
                    F.col("distinct_departures").cast("long"),
                    F.coalesce("zero_headways", F.lit(0)).cast("long").alias("zero_headways"),
                    "same_time_statuses"))


def stop_report_multiplication(stop_stats_df: DataFrame) -> DataFrame:
    """Per stop-report key: distinct statuses and the number of wide-report rows it yields."""
    per_period = (stop_stats_df.groupBy(*SERIES, "period")
                  .agg(F.count(F.lit(1)).alias("_rows")))
    rows = (per_period.groupBy(*SERIES)
            .agg(F.product("_rows").cast("long").alias("report_rows")))
    statuses = (stop_stats_df.groupBy(*SERIES)
                .agg(F.count_distinct("status").alias("statuses")))
    return statuses.join(rows, SERIES).select(*SERIES, "statuses", "report_rows")


def route_list_coverage(route_stats_df: DataFrame, feeds: DataFrame, route_list) -> DataFrame:
    """Listed names without statistics in each of ``feeds``, and routes with statistics the list drops."""
    names = list(dict.fromkeys(route_list))
    routes = route_stats_df.select("feed_id", F.col("route_id").alias("route_name")).distinct()
    listed = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    wanted = feeds.select("feed_id", F.posexplode(listed).alias("_pos", "route_name"))
    # One join finds both kinds, so the statistics are worked out once.
    unlisted = F.col("_pos").isNull() & ~F.coalesce(F.array_contains(listed, F.col("route_name")), F.lit(False))
    finding = F.when(F.col("_served").isNull(), "listed_without_data").when(unlisted, "unlisted")
    return (wanted.join(routes.withColumn("_served", F.lit(True)), ["feed_id", "route_name"], "full")
            .select("feed_id", "route_name", finding.alias("finding"), (F.col("_pos") + 1).cast("long").alias("position"))
            .where(F.col("finding").isNotNull()))


def served_stops_without_location(stop_stats_df: DataFrame, points: DataFrame) -> DataFrame:
    """Stops with statistics that the stop maps cannot place: 'missing' or 'unlocated'."""
    served = (stop_stats_df.groupBy("feed_id", "stop_id")
              .agg(F.count(F.lit(1)).alias("stat_rows")))
    listing = (points.groupBy("feed_id", "stop_id")
               .agg(F.max(F.col("located").cast("int")).alias("_located")))
    problem = (F.when(F.col("_located").isNull(), "missing")
               .when(F.col("_located") == 0, "unlocated"))
    return (served.join(listing, ["feed_id", "stop_id"], "left")
            .withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("feed_id", "stop_id", "problem", "stat_rows"))


def routes_without_geometry(route_stats_df: DataFrame, lines_by_route: DataFrame) -> DataFrame:
    """Routes with statistics but no line, with how many periods they have statistics in."""
    return (route_stats_df.join(lines_by_route.select("feed_id", "route_id"),
                                ["feed_id", "route_id"], "left_anti")
            .groupBy("feed_id", "route_id")
            .agg(F.count_distinct("period").alias("periods")))


