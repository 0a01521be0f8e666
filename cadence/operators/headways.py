"""The shared fact table: headways between consecutive departures of one route, direction, stop.

Plan shape, per run over all feeds at once (``feed_id`` leads every key):

1. Trip context: trips joined to their route (the route key becomes the route's short name, so
   routes sharing a name merge) and to the calendar rows of the chosen services (the status
   text). Small next to stop events, and deduplicated before it meets them.
2. Stop events with a stop and a clock, joined to the trip context on (feed_id, trip_id).
3. Distinct departures, then ``lead`` over each series ordered by seconds, clock text and status.
   Each task gathers the departures of a series in a set, and the sets meet in one shuffle on the
   series key. So repeated departures collapse before they move, the key moves once for many
   departures, and the window finds each series in one place without a shuffle of its own.
   Clocks are parsed once per distinct departure, after the dedupe.
   A series holds at most (distinct clocks x distinct statuses) departures, a bound that does not
   grow with the number of trips, so neither a set nor a window partition can grow with the data.
4. Headways below the cap, then each one placed in every period holding its earlier departure.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import PARITY, WEEKDAY, Period, Profile
from cadence.functions.clock import service_seconds
from cadence.operators.services import day_flag_weekday_services, services_for
from cadence.sources.tables import FeedTables

SERIES_KEY = ("feed_id", "route_id", "direction_id", "stop_id")

HEADWAY_COLUMNS = ("feed_id", "route_id", "direction_id", "stop_id", "status", "departure_time",
                   "dep_seconds", "next_seconds", "headway_min")


def trip_context(feed: FeedTables, services: DataFrame, profile: Profile = PARITY,
                 tags: tuple[str, ...] = ()) -> DataFrame:
    """(feed_id, trip_id, route_id, direction_id, status) of the trips of the chosen services.

    ``tags`` names extra columns of ``services`` (such as ``day_type``) carried onto each trip;
    a trip whose service carries several tag values appears once per value.

    ``route_id`` is the route's short name as written. Trips with an unknown route, a null name
    or a null direction cannot form a series and are left out here. When the profile keys on
    status, every calendar row of a chosen service lends its ``events_and_status`` (null read
    as ''), so a service listed under two statuses yields its trips under both.
    """
    routes = (feed.routes.where(F.col("route_short_name").isNotNull())
              .select("feed_id", "route_id", F.col("route_short_name").alias("_route_name")))
    trips = (feed.trips
             .where(F.col("direction_id").isNotNull() & F.col("trip_id").isNotNull())
             .select("feed_id", "trip_id", "route_id", "service_id", "direction_id")
             .join(routes, ["feed_id", "route_id"]))
    if profile.status_in_key:
        statuses = (feed.calendar
                    .select("feed_id", "service_id",
                            F.coalesce(F.col("events_and_status"), F.lit("")).alias("status"))
                    .join(services.select("feed_id", "service_id").distinct(),
                          ["feed_id", "service_id"], "left_semi"))
        trips = trips.join(statuses, ["feed_id", "service_id"])
    else:
        trips = trips.withColumn("status", F.lit(None).cast("string"))
    if tags:
        trips = trips.join(services.select("feed_id", "service_id", *tags).distinct(),
                           ["feed_id", "service_id"])
    elif not profile.status_in_key:
        trips = trips.join(services, ["feed_id", "service_id"], "left_semi")
    return (trips.select("feed_id", *tags, "trip_id", F.col("_route_name").alias("route_id"),
                         "direction_id", "status")
            .distinct())


def timed_departures(feed: FeedTables, services: DataFrame, profile: Profile = PARITY,
                     tags: tuple[str, ...] = ()) -> DataFrame:
    """Distinct parsed departures (series key, departure_time, status, dep_seconds).

    Untimed events, unparseable clocks and events of unknown trips drop out.
    """
    return parsed_departures(departure_sets(events_of_trips(feed.stop_times, trip_context(feed, services, profile, tags)), tags), tags)


def events_of_trips(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """The stop events of the given trips that have a stop and a clock text, with the trips' columns.

    Trips are few beside their events, so each task keeps its trips in a hash table and sorts no events.
    """
    events = (stop_times.where(F.col("stop_id").isNotNull() & F.col("departure_time").isNotNull())
              .select("feed_id", "trip_id", "stop_id", "departure_time"))
    return events.join(trips.hint("shuffle_hash"), ["feed_id", "trip_id"])


def departure_sets(events: DataFrame, tags: tuple[str, ...] = ()) -> DataFrame:
    """One row per series, with the set of its departures."""
    return events.groupBy(*tags, *SERIES_KEY).agg(F.collect_set(F.struct("departure_time", "status")).alias("_set"))


def parsed_departures(sets: DataFrame, tags: tuple[str, ...] = ()) -> DataFrame:
    """A row for each departure of the sets whose clock can be read.

    Seconds are a function of the clock text, so the clock is parsed once per distinct departure
    instead of once per stop event.
    """
    return (sets.select(*tags, *SERIES_KEY, F.inline("_set"))
            .withColumn("dep_seconds", service_seconds("departure_time"))
            .where(F.col("dep_seconds").isNotNull()))


def series_window(tags: tuple[str, ...] = ()) -> Window:
    return (Window.partitionBy(*tags, *SERIES_KEY)
            .orderBy("dep_seconds", "departure_time", "status"))


def headways_from_departures(departures: DataFrame, cap_minutes: int | None,
                             tags: tuple[str, ...] = ()) -> DataFrame:
    """Lead each departure to the next of its series; keep gaps below the cap.

    Adds ``next_seconds``, ``gap_seconds`` (whole seconds) and ``headway_min``. The last
    departure of a series has no successor and is dropped. Equal times give 0 and are kept.
    """
    led = (departures
           .withColumn("next_seconds", F.lead("dep_seconds").over(series_window(tags)))
           .where(F.col("next_seconds").isNotNull())
           .withColumn("gap_seconds", F.col("next_seconds") - F.col("dep_seconds"))
           .withColumn("headway_min", F.col("gap_seconds") / 60.0))
    if cap_minutes is not None:
        led = led.where(F.col("gap_seconds") < cap_minutes * 60)
    return led


def chosen_services(feed: FeedTables, day_type: str, profile: Profile) -> DataFrame:
    return services_for(feed.calendar, day_type, profile)


def headways(feed: FeedTables, day_type: str = WEEKDAY, profile: Profile = PARITY,
             services: DataFrame | None = None, tags: tuple[str, ...] = ()) -> DataFrame:
    """Every kept headway of one day type: the fact table behind all reports.

    ``services`` overrides the day-type selection with any (feed_id, service_id) set; its
    ``tags`` columns, if any, become part of every series key.
    """
    if services is None:
        services = chosen_services(feed, day_type, profile)
    deps = timed_departures(feed, services, profile, tags)
    return headways_from_departures(deps, profile.cap_minutes, tags)


def headways_of_days(feed: FeedTables, running: DataFrame, profile: Profile = PARITY) -> DataFrame:
    """(first_date, series key, dep_seconds, gap_seconds) of departures of all services that run together on a day.

    ``running`` lists (feed_id, first_date, service_id): the services of each kind of day. Departures are
    gathered by series and service, and only then repeated for the days that share a service, where no step
    has to move them any more. Status never splits a group.
    """
    keyless = replace(profile, status_in_key=False)
    each = running.select("feed_id", "service_id", F.col("service_id").alias("service"))
    days = running.groupBy("feed_id", F.col("service_id").alias("service")).agg(F.collect_set("first_date").alias("days"))
    served = (timed_departures(feed, each, keyless, ("service",)).groupBy("service", *SERIES_KEY)
              .agg(F.collect_list(F.struct("dep_seconds", "departure_time")).alias("clocks"))
              .join(days, ["feed_id", "service"]).repartition(*SERIES_KEY))
    together = F.sort_array(F.array_distinct(F.flatten(F.collect_list("clocks"))))
    by_day = (served.select(F.explode("days").alias("first_date"), *SERIES_KEY, "clocks")
              .groupBy("first_date", *SERIES_KEY).agg(together.alias("clocks")))
    others = F.size("clocks") - 1
    gaps = F.zip_with(F.slice("clocks", 1, others), F.slice("clocks", 2, others), lambda here, following: F.struct(
        here["dep_seconds"].alias("dep_seconds"), (following["dep_seconds"] - here["dep_seconds"]).alias("gap_seconds")))
    found = by_day.select("first_date", *SERIES_KEY, F.inline(gaps))
    return found if profile.cap_minutes is None else found.where(F.col("gap_seconds") < profile.cap_minutes * 60)


def day_flag_headways(feed: FeedTables, profile: Profile = PARITY) -> DataFrame:
    """Weekday headways of feeds without day codes, chosen by the Monday-Friday flags.

    Status is taken as null, so it never splits a group.
    """
    flagged = replace(profile, status_in_key=False)
    return headways(feed, profile=flagged,
                    services=day_flag_weekday_services(feed.calendar))


def in_period(t, p: Period):
    """Whether the departure ``t``, in seconds, lies in the period."""
    cond = None
    if p.lower is not None:
        cond = (t >= p.lower) if p.lower_inclusive else (t > p.lower)
    if p.upper is not None:
        upper = t < p.upper
        cond = upper if cond is None else (cond & upper)
    return F.lit(True) if cond is None else cond


def assign_periods(headway_rows: DataFrame, profile: Profile = PARITY) -> DataFrame:
    """One row per (headway, period holding its earlier departure); adds ``period``.

    Periods may overlap (the parity night period spans the whole day), so a headway can sit in
    two periods; one past every period sits in none.
    """
    t = F.col("dep_seconds")
    names = F.array(*[F.when(in_period(t, p), F.lit(p.name)) for p in profile.periods])
    return headway_rows.withColumn("period", F.explode(names)).where(F.col("period").isNotNull())


def service_events(feed: FeedTables, services: DataFrame, profile: Profile = PARITY) -> DataFrame:
    """Stop events of the chosen services before the dedupe of departures.

    Each stop event appears once per status of its service, however often the trip, its route or
    its service are listed; events with a null route name, direction, stop or time are left out.
    """
    return (events_of_trips(feed.stop_times, trip_context(feed, services, profile))
            .select(*SERIES_KEY, "departure_time", "status"))
