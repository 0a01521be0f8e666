"""Runnable jobs: each takes a SparkSession and the folder holding the timetable tables.

Every job returns a lazy DataFrame over all feeds in the folder; nothing is collected. Jobs that
write (landing, layers, incremental stores) take their output location from the session; see
:func:`cadence.plans.workspace.work_dir`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import (CORRECTED, HOLIDAY, PARITY, SATURDAY, SUNDAY, WEEKDAY, Profile)
from cadence.functions.clock import service_seconds
from cadence.operators import headways as hw
from cadence.operators import (changes, coverage, geometry, journeys, matching, profile, quality, reports, segments, services,
                               stats, streets, tiles, timing, transfers, versions, waits)
from cadence.plans import exports, refresh
from cadence.sources import ingest
from cadence.sources.gtfs_files import land_gtfs_files
from cadence.streaming import arrivals, stop_events
from cadence.plans.workspace import work_dir
from cadence.sources.tables import FeedSubset, FeedTables

# --- building blocks ------------------------------------------------------------------------


def _feed(spark: SparkSession, tables_dir: str) -> FeedTables:
    return FeedTables(spark, tables_dir)


def _steps(spark: SparkSession, folder: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a frame to a place of its own in ``folder`` and returns it as read back."""
    def keep(frame: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)
    return keep


def period_headways_of(feed: FeedTables, day_type: str = WEEKDAY,
                       profile: Profile = PARITY) -> DataFrame:
    return hw.assign_periods(hw.headways(feed, day_type, profile), profile)


def route_stats_of(feed: FeedTables, day_type: str = WEEKDAY,
                   profile: Profile = PARITY) -> DataFrame:
    return stats.route_stats(period_headways_of(feed, day_type, profile))


def stop_stats_of(feed: FeedTables, day_type: str = WEEKDAY,
                  profile: Profile = PARITY) -> DataFrame:
    key = stats.STOP_KEY if profile.status_in_key else tuple(
        k for k in stats.STOP_KEY if k != "status")
    return stats.stop_stats(period_headways_of(feed, day_type, profile), key)


# --- services -------------------------------------------------------------------------------


def service_day_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday / saturday / sunday / holiday class of every calendar service."""
    return services.service_day_types(_feed(spark, tables_dir).calendar)


def service_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pattern id per set of service dates within a feed."""
    f = _feed(spark, tables_dir)
    return services.service_patterns(f.calendar, f.calendar_dates)


def active_services_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services running and trips carried per feed and date."""
    f = _feed(spark, tables_dir)
    return services.active_services_by_date(f.calendar, f.calendar_dates, f.trips)


# --- the headway fact table and its statistics ----------------------------------------------


def weekday_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept weekday headway (below 240 minutes) of every route, direction and stop."""
    return hw.headways(_feed(spark, tables_dir)).select(*hw.HEADWAY_COLUMNS)


def weekday_period_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday headways tagged with each period of the day holding their earlier departure."""
    return (period_headways_of(_feed(spark, tables_dir))
            .select("feed_id", "period", "route_id", "direction_id", "stop_id", "status",
                    "dep_seconds", "headway_min"))


def weekday_stop_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, mean and count of weekday headways per stop, direction, status and period."""
    return stop_stats_of(_feed(spark, tables_dir))


def weekday_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, mean, sd, count and distinct stops of weekday headways per route and period."""
    return route_stats_of(_feed(spark, tables_dir))


def uncapped_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday route statistics with no gap dropped for length."""
    return route_stats_of(_feed(spark, tables_dir), profile=PARITY.uncapped())


def corrected_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday route statistics under the corrected profile."""
    return route_stats_of(_feed(spark, tables_dir), profile=CORRECTED)


def day_flag_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday route statistics of feeds without day codes, chosen by Monday-Friday flags."""
    f = _feed(spark, tables_dir)
    return stats.route_stats(hw.assign_periods(hw.day_flag_headways(f), PARITY))


def day_type_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route statistics of all four day types in one pass, tagged with ``day_type``.

    Services are tagged with every day type they reach, and ``day_type`` joins the series key,
    so the four day types share one scan, one join and one window instead of four.
    """
    f = _feed(spark, tables_dir)
    typed = services.service_day_types(f.calendar)
    tagged = hw.assign_periods(hw.headways(f, profile=PARITY, services=typed,
                                           tags=("day_type",)), PARITY)
    key = ("feed_id", "day_type", "period", "route_id")
    return stats.route_stats(tagged, key)


def day_type_stop_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop statistics of all four day types in one pass, tagged with ``day_type``.

    As for the route statistics, ``day_type`` joins every key, so the four day types share one
    scan, one join, one dedupe and one window.
    """
    f = _feed(spark, tables_dir)
    typed = services.service_day_types(f.calendar)
    tagged = hw.assign_periods(hw.headways(f, profile=PARITY, services=typed,
                                           tags=("day_type",)), PARITY)
    key = ("feed_id", "day_type", *stats.STOP_KEY[1:])
    return stats.stop_stats(tagged, key)


def route_headways_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route statistics of each service date, over all services that run on it."""
    f = _feed(spark, tables_dir)
    running = services.running_services(services.service_dates(f.calendar, f.calendar_dates))
    dates = running.select("feed_id", "first_date", F.explode("service_dates").alias("service_date"))
    tagged = hw.assign_periods(hw.headways_of_days(f, running.select(
        "feed_id", "first_date", F.explode("service_ids").alias("service_id"))), PARITY)
    by_day = stats.route_stats(tagged, ("feed_id", "first_date", "period", "route_id"))
    return (by_day.join(dates, ["feed_id", "first_date"])
            .select("feed_id", "service_date", *[c for c in by_day.columns if c not in ("feed_id", "first_date")]))


def hot_feed_route_stats(spark: SparkSession, tables_dir: str,
                         feed_id: str | None = None) -> DataFrame:
    """Weekday route statistics of one feed, by default the one with most stop events."""
    f = _feed(spark, tables_dir)
    if feed_id is None:
        chosen = (f.stop_times.groupBy("feed_id").agg(F.count(F.lit(1)).alias("_n"))
                  .orderBy(F.desc("_n"), "feed_id").limit(1).select("feed_id"))
    else:
        chosen = spark.createDataFrame([(feed_id,)], "feed_id string")
    # Every table is cut to the chosen feed before any join, so only its rows are shuffled.
    return route_stats_of(FeedSubset(spark, tables_dir, F.broadcast(chosen)))


# --- wide reports ---------------------------------------------------------------------------


def _route_report(spark, tables_dir, day_type, route_list=None):
    return reports.route_report(route_stats_of(_feed(spark, tables_dir), day_type),
                                route_list, spark)


def _stop_report(spark, tables_dir, day_type, profile=PARITY):
    return reports.stop_report(stop_stats_of(_feed(spark, tables_dir), day_type, profile))


def weekday_route_report(spark: SparkSession, tables_dir: str, route_list=None) -> DataFrame:
    """The wide weekday route report, in route-list order when a list is given."""
    return _route_report(spark, tables_dir, WEEKDAY, route_list)


def saturday_route_report(spark: SparkSession, tables_dir: str, route_list=None) -> DataFrame:
    """The wide route report of Saturday service."""
    return _route_report(spark, tables_dir, SATURDAY, route_list)


def sunday_route_report(spark: SparkSession, tables_dir: str, route_list=None) -> DataFrame:
    """The wide route report of Sunday service."""
    return _route_report(spark, tables_dir, SUNDAY, route_list)


def holiday_route_report(spark: SparkSession, tables_dir: str, route_list=None) -> DataFrame:
    """The wide route report of holiday service."""
    return _route_report(spark, tables_dir, HOLIDAY, route_list)


def weekday_stop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide weekday stop report (rows multiply by status under the default profile)."""
    return _stop_report(spark, tables_dir, WEEKDAY)


def saturday_stop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide stop report of Saturday service."""
    return _stop_report(spark, tables_dir, SATURDAY)


def sunday_stop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide stop report of Sunday service."""
    return _stop_report(spark, tables_dir, SUNDAY)


def holiday_stop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide stop report of holiday service."""
    return _stop_report(spark, tables_dir, HOLIDAY)


def corrected_stop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide weekday stop report under the corrected profile: one row per key."""
    return _stop_report(spark, tables_dir, WEEKDAY, CORRECTED)


def write_route_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       day_type: str = WEEKDAY, route_list=None) -> DataFrame:
    """Write the wide route report as one CSV file per feed, in list order; returns its records."""
    out_dir = out_dir or work_dir(spark, f"{day_type}_route_report")
    report = reports.with_display_headers(_route_report(spark, tables_dir, day_type, route_list))
    exports.write_ordered_report(report, out_dir, order_by="position")
    return exports.read_ordered_report(spark, out_dir)


def write_stop_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      day_type: str = WEEKDAY) -> DataFrame:
    """Write the wide stop report as CSV files per feed; returns their records, headers once."""
    out_dir = out_dir or work_dir(spark, f"{day_type}_stop_report")
    report = reports.with_display_headers(_stop_report(spark, tables_dir, day_type))
    exports.write_large_report(report, out_dir)
    return exports.read_large_report(spark, out_dir)


# --- geometry and maps ----------------------------------------------------------------------


def stop_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A point and a located flag for every stops row."""
    return geometry.stop_points(_feed(spark, tables_dir).stops)


def shape_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shape's points as an ordered line."""
    return geometry.shape_lines(_feed(spark, tables_dir).shapes)


def route_lines_of(feed: FeedTables, day_type: str = WEEKDAY) -> DataFrame:
    return geometry.route_lines(feed.trips, feed.routes,
                                services.services_for(feed.calendar, day_type),
                                geometry.shape_lines(feed.shapes))


def route_lines(spark: SparkSession, tables_dir: str, day_type: str = WEEKDAY) -> DataFrame:
    """One multi-line per route from the shapes of its trips on a day type."""
    return route_lines_of(_feed(spark, tables_dir), day_type)


def weekday_stop_map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data behind the five weekday stop maps."""
    f = _feed(spark, tables_dir)
    return geometry.stop_map_layer(stop_stats_of(f), f.stops)


def weekday_route_map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data behind the five weekday route maps."""
    f = _feed(spark, tables_dir)
    return geometry.route_map_layer(route_stats_of(f), route_lines_of(f))


def route_map_tiles(spark: SparkSession, tables_dir: str, zooms=range(13), out_dir: str | None = None) -> DataFrame:
    """Write the weekday route maps of all feeds as web map tiles, a folder for each; return them as read back."""
    f = _feed(spark, tables_dir)
    lines = route_lines_of(f)
    layer = geometry.route_map_layer(route_stats_of(f), lines).drop("geometry")
    out_dir = out_dir or work_dir(spark, "route_map_tiles")
    found = layer.join(tiles.line_tiles(lines.select("feed_id", "route_id", "lines"), zooms), ["feed_id", "route_id"])
    return tiles.write_tiles(found.select(*tiles.TILE_COLUMNS), out_dir)


def write_map_layers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ten weekday map layers of every feed as GeoJSON features; count what was written.

    Both layers come from one headway fact table, persisted so the scan, join and window run
    once for the two writes.
    """
    f = _feed(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "map_layers")
    period_rows = period_headways_of(f).persist()
    try:
        stop_layer = geometry.stop_map_layer(stats.stop_stats(period_rows), f.stops)
        route_layer = geometry.route_map_layer(stats.route_stats(period_rows), route_lines_of(f))
        features = (exports.stop_features(stop_layer)
                    .unionByName(exports.route_features(route_layer)))
        exports.write_features(features, out_dir)
    finally:
        period_rows.unpersist()
    return exports.layer_feature_counts(spark, out_dir)


def segment_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday headways per road segment between consecutive stops, drawn as segment maps."""
    f = _feed(spark, tables_dir)
    return segments.segment_map_layer(segments.segment_headways(f), f.stops)


def street_headways(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combined weekday headways of all routes that share a street, for riders who can take any of them."""
    f = _feed(spark, tables_dir)
    chosen = services.services_for(f.calendar, WEEKDAY, PARITY)
    given = f.table_or_empty("shape_stops")
    filled = matching.fill_shape_stops(f.trips, f.stop_times, f.stops, f.shapes, given)
    return streets.street_headways(streets.timed_rides(f.trips, f.routes, f.stop_times, chosen),
                                   given.unionByName(filled.select(*given.columns)), f.shapes,
                                   _steps(spark, out_dir or work_dir(spark, "street_headways")))


def write_segment_maps(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Write the five weekday segment maps of every feed as GeoJSON lines along the road; return them as read back."""
    f = _feed(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "segment_maps")
    layer = segments.segment_map_layer(segments.segment_headways(f), f.stops).persist()
    try:
        used = geometry.route_shapes(f.trips, f.routes, services.services_for(f.calendar), by=["direction_id"])
        roads = segments.road_lines(layer, used, f.shapes, f.table_or_empty("shape_stops"))
        exports.write_features(exports.segment_features(segments.along_roads(layer, roads)), out_dir)
    finally:
        layer.unpersist()
    return exports.read_segment_features(spark, out_dir)


# --- checks and analyses --------------------------------------------------------------------

# The list that route_list_coverage checks when the caller gives none.
EXAMPLE_ROUTE_LIST = ("A", "C", "1", "2", "Night Bus")


def quarantine_stop_times(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stop events that headway jobs cannot use to a side table, with the first reason for each."""
    f = _feed(spark, tables_dir)
    rows = quality.quarantine_stop_times(f.stop_times, f.trips, f.stops)
    out_dir = out_dir or work_dir(spark, "quarantined_stop_times")
    rows.write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)


def feed_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken references between a feed's tables, counted per check."""
    f = _feed(spark, tables_dir)
    return quality.feed_reference_check(f.routes, f.trips, f.calendar, f.calendar_dates,
                                        f.stop_times, f.stops, f.shapes)


def route_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short names shared by several route ids, which the headway jobs merge."""
    return quality.route_name_collisions(_feed(spark, tables_dir).routes)


def calendar_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows with problems that change which services a day type selects."""
    return quality.calendar_validation(_feed(spark, tables_dir).calendar)


def shape_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated sequence numbers, missing coordinates and repeated rows per shape."""
    return quality.shape_validation(_feed(spark, tables_dir).shapes)


def clock_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untimed, unparseable, late-night and unpadded departure clocks per feed."""
    return quality.clock_quality(_feed(spark, tables_dir).stop_times)


def duplicate_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the departure dedupe removes, and the zero-minute headways it leaves, per route."""
    f = _feed(spark, tables_dir)
    weekday = services.services_for(f.calendar)
    return coverage.duplicate_departures(hw.service_events(f, weekday),
                                         hw.headways(f, services=weekday))


def service_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last weekday departure and departure count per route, direction and stop."""
    f = _feed(spark, tables_dir)
    return coverage.service_span(hw.timed_departures(f, services.services_for(f.calendar)))


def long_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday gaps of 240 minutes or more per route, which the cap removes."""
    return coverage.long_gaps(hw.headways(_feed(spark, tables_dir), profile=PARITY.uncapped()))


def unserved_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops of a feed with no weekday departure."""
    f = _feed(spark, tables_dir)
    return coverage.unserved_stops(f.stops,
                                   hw.timed_departures(f, services.services_for(f.calendar)))


def trips_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday trips starting in each hour of the service day, per route and direction."""
    f = _feed(spark, tables_dir)
    ctx = hw.trip_context(f, services.services_for(f.calendar))
    return coverage.trips_per_hour(f.stop_times, ctx)


def stop_report_multiplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-report keys whose rows multiply by status, and by how much."""
    return coverage.stop_report_multiplication(stop_stats_of(_feed(spark, tables_dir)))


def route_list_coverage(spark: SparkSession, tables_dir: str,
                        route_list=EXAMPLE_ROUTE_LIST) -> DataFrame:
    """Listed route names without weekday data in a feed, and weekday routes the list would drop."""
    f = _feed(spark, tables_dir)
    feeds = (f.calendar.select("feed_id").unionByName(f.trips.select("feed_id"))
             .unionByName(f.routes.select("feed_id")).unionByName(f.stop_times.select("feed_id")).distinct())
    return coverage.route_list_coverage(route_stats_of(f), feeds, route_list)


def served_stops_without_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops with weekday statistics that the stop maps cannot place."""
    f = _feed(spark, tables_dir)
    return coverage.served_stops_without_location(stop_stats_of(f), geometry.stop_points(f.stops))


def routes_without_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday routes with statistics but no line, which drop out of the route maps."""
    f = _feed(spark, tables_dir)
    return coverage.routes_without_geometry(route_stats_of(f), route_lines_of(f))


def frequent_routes(spark: SparkSession, tables_dir: str, max_minutes: int = 15,
                    periods=("AM", "BASE", "PM")) -> DataFrame:
    """Routes whose weekday median is at most ``max_minutes`` in every chosen period."""
    return stats.frequent_routes(route_stats_of(_feed(spark, tables_dir)), max_minutes, periods)


def headway_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday headways per feed, period and whole-minute bin."""
    return stats.headway_histogram(period_headways_of(_feed(spark, tables_dir)))


def direction_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday headway counts and medians of the two directions of each route and period."""
    return stats.direction_balance(period_headways_of(_feed(spark, tables_dir)))


def headway_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of weekday headways per route and period: coefficient of variation, long-gap share."""
    return stats.headway_regularity(period_headways_of(_feed(spark, tables_dir)))


def feed_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes, stops and headways with weekday service per feed and period."""
    rows = period_headways_of(_feed(spark, tables_dir))
    return stats.feed_period_summary(rows, stats.route_stats(rows))


def approx_route_median_headway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median weekday headway per feed, period and route."""
    return stats.approx_route_median(period_headways_of(_feed(spark, tables_dir)))


def approx_stops_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct stops with a weekday headway per route and period."""
    return stats.approx_stops_per_route(period_headways_of(_feed(spark, tables_dir)))


def overnight_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waits from each service date's last departure to the next one, per route, direction and stop."""
    f = _feed(spark, tables_dir)
    return waits.overnight_waits(f, services.service_dates(f.calendar, f.calendar_dates))


def fill_untimed_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop events in seconds, with a time for untimed ones between timed ones."""
    return timing.fill_untimed_stops(_feed(spark, tables_dir).stop_times)


def walking_transfers(spark: SparkSession, tables_dir: str, max_metres: float = 300,
                      metres_per_second: float = 1.0) -> DataFrame:
    """Stops of a feed within walking distance of each other."""
    return transfers.walking_transfers(_feed(spark, tables_dir).stops, max_metres, metres_per_second)


def fill_shape_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where shapes pass their stops, for the shapes that the feed doesn't place."""
    f = _feed(spark, tables_dir)
    return matching.fill_shape_stops(f.trips, f.stop_times, f.stops, f.shapes, f.table_or_empty("shape_stops"))


def travel_times(spark: SparkSession, tables_dir: str, service_date: str | None = None, origin: str | None = None,
                 start: str = "08:00:00", out_dir: str | None = None) -> DataFrame:
    """The earliest arrival at every stop for riders who set out from one stop of each feed.

    By default they set out from the stop with most trips, on the date (``yyyy-MM-dd``) with most trips.
    """
    f = _feed(spark, tables_dir)
    keep = _steps(spark, out_dir or work_dir(spark, "travel_times"))
    dates = services.service_dates(f.calendar, f.calendar_dates)
    if service_date is None:
        day = journeys.busiest_date(services.active_services_by_date(f.calendar, f.calendar_dates, f.trips))
    else:
        day = f.stop_times.select("feed_id", F.lit(service_date).cast("date").alias("service_date")).distinct()
    if origin is None:
        origins = journeys.busiest_stop(f.stop_times)
    else:
        origins = f.stop_times.where(F.col("stop_id") == origin).select("feed_id", "stop_id").distinct()
    hours, minutes, seconds = map(int, start.split(":"))
    return journeys.travel_times(journeys.running_events(f.stop_times, f.trips, dates, day), transfers.walking_transfers(f.stops),
                                 origins, hours * 3600 + minutes * 60 + seconds, keep)


# --- feeds and deliveries -------------------------------------------------------------------


def feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and service span of every feed; a table that the folder lacks counts as empty."""
    f = _feed(spark, tables_dir)
    return profile.feed_summary(*[f.table_or_empty(name) for name in (
        "agency", "routes", "trips", "stops", "stop_times", "calendar", "calendar_dates")])


def late_feed_deliveries(spark: SparkSession, tables_dir: str,
                         max_delay_seconds: int = versions.DEFAULT_MAX_DELAY_SECONDS) -> DataFrame:
    """Deliveries received long after publication."""
    return versions.late_deliveries(_feed(spark, tables_dir).feed_arrivals, max_delay_seconds)


def agency_feed_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's delivered versions with their service span and current flag."""
    f = _feed(spark, tables_dir)
    return versions.agency_feed_timeline(f.feed_arrivals, f.calendar, f.calendar_dates)


def route_headway_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday route medians of each feed version next to its predecessor's."""
    f = _feed(spark, tables_dir)
    return versions.route_headway_change(route_stats_of(f), f.feed_arrivals)


def stop_headway_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday stop medians of each feed version next to its predecessor's, for change maps.

    Stop statistics come from the corrected profile, which keeps one row per route, direction,
    stop and period, so two versions meet on that key alone.
    """
    f = _feed(spark, tables_dir)
    return versions.headway_change(stop_stats_of(f, WEEKDAY, CORRECTED), f.feed_arrivals,
                                   ["period", "route_id", "direction_id", "stop_id"])


def feed_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that each feed version added, removed or changed, in every table."""
    f = _feed(spark, tables_dir)
    return changes.feed_version_changes({name: f.table_or_empty(name) for name in changes.ID_OF_TABLE}, f.feed_arrivals)


def match_renamed_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services of consecutive feed versions, paired by the dates on which they run."""
    f = _feed(spark, tables_dir)
    return changes.match_renamed_services(f.feed_arrivals, f.calendar, f.calendar_dates,
                                          services.service_dates(f.calendar, f.calendar_dates))


def current_route_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday route report of each agency's current feed version."""
    f = _feed(spark, tables_dir)
    current = versions.current_feed_versions(f.feed_arrivals).select("agency_slug", "feed_id")
    report = reports.route_report(route_stats_of(FeedSubset(spark, tables_dir, current)))
    return report.join(current, "feed_id").select("agency_slug", *reports.ROUTE_REPORT_COLUMNS)


# --- landing, streams and incremental stores -------------------------------------------------


def _glob(tables_dir: str, name: str) -> str:
    return tables_dir.rstrip("/") + "/" + name + ".parquet*"


def unpack_feed_archives(spark: SparkSession, archives: str, out_dir: str | None = None) -> DataFrame:
    """Land all zipped feeds under ``archives`` as typed tables; return the stop events with their clocks in seconds."""
    landed = land_gtfs_files(spark, archives, out_dir or work_dir(spark, "unpacked_archives"))
    return _feed(spark, landed).stop_times.select(
        "*", service_seconds("arrival_time").alias("arrival_seconds"),
        service_seconds("departure_time").alias("departure_seconds"))


def ingest_feed_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every raw table as typed per-feed tables with quarantine; rows read/kept/quarantined."""
    return ingest.ingest_feed_tables(spark, _feed(spark, tables_dir),
                                     out_dir or work_dir(spark, "landing"))


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Land delivered feeds in order of first delivery, resuming a landing that was stopped."""
    return ingest.resume_ingest(spark, _feed(spark, tables_dir),
                                out_dir or work_dir(spark, "resumable_landing"))


def current_feed_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest delivered version of each agency, maintained by a stream over the log."""
    store = arrivals.maintain_current_versions(spark, _glob(tables_dir, "feed_arrivals"),
                                               out_dir or work_dir(spark, "current_versions"))
    return store.read()


def distinct_feed_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming dedupe of the delivery log: one row per distinct archive."""
    store = arrivals.maintain_distinct_archives(spark, _glob(tables_dir, "feed_arrivals"),
                                                out_dir or work_dir(spark, "archives"))
    return store.read()


def streamed_route_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekday route statistics maintained from stop events read as a stream."""
    store = stop_events.maintain_route_stats(spark, _feed(spark, tables_dir),
                                             _glob(tables_dir, "stop_times"),
                                             out_dir or work_dir(spark, "streamed_route_stats"))
    return store.read()


def refresh_reports_for_new_feeds(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Weekday route statistics of all current feeds, kept incrementally as deliveries arrive."""
    store = refresh.refresh_route_stats(spark, tables_dir, _glob(tables_dir, "feed_arrivals"),
                                        out_dir or work_dir(spark, "refresh"))
    return store.read()
