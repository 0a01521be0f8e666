"""Feed profiles: how big each feed is and which dates it serves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.versions import service_date_span

_COUNTS = ("agencies", "routes", "trips", "stops", "services", "stop_events")


def feed_summary(agency, routes, trips, stops, stop_times, calendar,
                 calendar_dates) -> DataFrame:
    """Per feed found in any table: distinct ids per table, stop events, service date span.

    Each table is reduced to one row per feed on its own (partial aggregation on the scan), and
    the small per-feed rows are then combined with one union and one grouping.
    """
    def distinct_ids(df, col, name):
        return (df.groupBy("feed_id").agg(F.count_distinct(col).alias(name)))

    services = (calendar.select("feed_id", "service_id")
                .unionByName(calendar_dates.select("feed_id", "service_id")))
    parts = [
        distinct_ids(agency, "agency_id", "agencies"),
        distinct_ids(routes, "route_id", "routes"),
        distinct_ids(trips, "trip_id", "trips"),
        distinct_ids(stops, "stop_id", "stops"),
        distinct_ids(services, "service_id", "services"),
        stop_times.groupBy("feed_id").agg(F.count(F.lit(1)).alias("stop_events")),
    ]
    long = None
    for part in parts:
        name = [c for c in part.columns if c != "feed_id"][0]
        cells = part.select("feed_id", F.lit(name).alias("_what"),
                            F.col(name).cast("long").alias("_n"))
        long = cells if long is None else long.unionByName(cells)
    counts = long.groupBy("feed_id").pivot("_what", list(_COUNTS)).agg(F.first("_n"))
    span = service_date_span(calendar, calendar_dates)
    feeds = (counts.select("feed_id")
             .unionByName(span.select("feed_id")).distinct())
    return (feeds.join(counts, "feed_id", "left").join(span, "feed_id", "left")
            .select("feed_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in _COUNTS],
                    "first_service_date", "last_service_date"))
