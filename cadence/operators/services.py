"""Which calendar services run on a type of day, and on which dates.

Day types come from the agency's ``operating_days`` code and ``events_and_status`` text; feeds
without those extension columns can fall back to the standard Monday-Friday flags. Dates of a
service come from its calendar range and weekday flags, adjusted by ``calendar_dates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.config import (HOLIDAY, HOLIDAY_CODE, SATURDAY, SATURDAY_CODE, SUNDAY, SUNDAY_CODE,
                            WEEKDAY, Profile, PARITY)
from cadence.functions.clock import gtfs_date
from cadence.functions.status import is_weekday_code, status_passes

WEEKDAY_FLAGS = ("monday", "tuesday", "wednesday", "thursday", "friday")
# Spark's dayofweek: 1 = Sunday ... 7 = Saturday.
_FLAG_BY_DAYOFWEEK = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday",
                      "saturday")


def service_day_types(calendar: DataFrame, status_match: str = "substring") -> DataFrame:
    """One row per distinct (feed_id, service_id, day_type) that holds.

    weekday: a day code that is none of holiday, Saturday or Sunday, and a status that passes
    (see :func:`cadence.functions.status.status_passes`). saturday, sunday, holiday: the exact
    code; status ignored. A null code gives no class; a null service_id is classed like any other.
    One pass over calendar.
    """
    days = F.col("operating_days")
    status = F.col("events_and_status")
    classes = F.array_compact(F.array(
        F.when(is_weekday_code(days) & status_passes(status, status_match), F.lit(WEEKDAY)),
        F.when(days == SATURDAY_CODE, F.lit(SATURDAY)),
        F.when(days == SUNDAY_CODE, F.lit(SUNDAY)),
        F.when(days == HOLIDAY_CODE, F.lit(HOLIDAY)),
    ))
    return (calendar
            .select("feed_id", "service_id", F.explode(classes).alias("day_type"))
            .distinct())


def day_flag_weekday_services(calendar: DataFrame) -> DataFrame:
    """Weekday services of feeds that carry no day codes, chosen by the Monday-Friday flags.

    A feed qualifies when ``operating_days`` is null on every calendar row. A service is weekday
    when any weekday flag of one of its rows is 1.
    """
    no_codes = (calendar.groupBy("feed_id")
                .agg(F.count("operating_days").alias("_coded"))
                .where(F.col("_coded") == 0)
                .select("feed_id"))
    any_weekday = F.lit(False)
    for flag in WEEKDAY_FLAGS:
        any_weekday = any_weekday | F.coalesce(F.col(flag) == 1, F.lit(False))
    return (calendar
            .where(F.col("service_id").isNotNull() & any_weekday)
            .join(no_codes, "feed_id", "left_semi")
            .select("feed_id", "service_id")
            .distinct())


def services_for(calendar: DataFrame, day_type: str = WEEKDAY,
                 profile: Profile = PARITY) -> DataFrame:
    """(feed_id, service_id) of the services of one day type under a profile."""
    return (service_day_types(calendar, profile.status_match)
            .where(F.col("day_type") == day_type)
            .select("feed_id", "service_id"))


def service_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Distinct (feed_id, service_id, service_date) on which each service runs.

    Calendar rows contribute every day of their valid range whose weekday flag is 1; exceptions
    of type 1 add a date and type 2 remove one. Invalid dates, reversed ranges and other
    exception types are ignored.
    """
    start = gtfs_date("start_date")
    end = gtfs_date("end_date")
    flag_of_day = F.element_at(
        F.array(*[F.col(f) for f in _FLAG_BY_DAYOFWEEK]), F.dayofweek("service_date"))
    from_calendar = (calendar
                     .where(F.col("service_id").isNotNull())
                     .select("feed_id", "service_id", *_FLAG_BY_DAYOFWEEK,
                             start.alias("_start"), end.alias("_end"))
                     .where(F.col("_start").isNotNull() & F.col("_end").isNotNull()
                            & (F.col("_end") >= F.col("_start")))
                     .select("feed_id", "service_id", *_FLAG_BY_DAYOFWEEK,
                             F.explode(F.sequence("_start", "_end")).alias("service_date"))
                     .where(flag_of_day == 1)
                     .select("feed_id", "service_id", "service_date"))
    exceptions = (calendar_dates
                  .select("feed_id", "service_id", gtfs_date("date").alias("service_date"),
                          "exception_type")
                  .where(F.col("service_id").isNotNull() & F.col("service_date").isNotNull()))
    added = (exceptions.where(F.col("exception_type") == 1)
             .select("feed_id", "service_id", "service_date"))
    removed = (exceptions.where(F.col("exception_type") == 2)
               .select("feed_id", "service_id", "service_date"))
    return (from_calendar.unionByName(added)
            .join(removed, ["feed_id", "service_id", "service_date"], "left_anti")
            .distinct())


def running_services(dates: DataFrame) -> DataFrame:
    """Group the dates of a feed on which the same services run, given ``service_dates`` rows.

    Returns (feed_id, first_date, service_ids, service_dates). A list holds at most a feed's services
    or its dates, which don't grow with its trips.
    """
    by_date = (dates.groupBy("feed_id", "service_date")
               .agg(F.array_sort(F.collect_set("service_id")).alias("service_ids")))
    return (by_date.groupBy("feed_id", "service_ids")
            .agg(F.min("service_date").alias("first_date"), F.collect_list("service_date").alias("service_dates"))
            .select("feed_id", "first_date", "service_ids", "service_dates"))


def service_patterns(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Give services of a feed that run on the same set of dates one pattern id.

    The id is a digest of the feed, the set's size, first and last date, and two independent
    64-bit hashes summed over the set's dates. The sums are order-free, so the set never has to be
    gathered in one place: each service reduces with partial aggregation like a count.
    """
    dates = service_dates(calendar, calendar_dates)
    day = F.col("service_date").cast("string")
    per_service = (dates.groupBy("feed_id", "service_id")
                   .agg(F.count(F.lit(1)).alias("n_dates"),
                        F.min("service_date").alias("first_date"),
                        F.max("service_date").alias("last_date"),
                        F.sum(F.xxhash64(day).cast("decimal(38,0)")).alias("_h1"),
                        F.sum(F.xxhash64(day, F.lit("set")).cast("decimal(38,0)")).alias("_h2")))
    pattern = F.sha2(F.concat_ws("|", "feed_id", F.col("n_dates").cast("string"),
                                 F.col("first_date").cast("string"),
                                 F.col("last_date").cast("string"),
                                 F.col("_h1").cast("string"), F.col("_h2").cast("string")), 256)
    return per_service.select("feed_id", "service_id", pattern.alias("pattern_id"),
                              "n_dates", "first_date", "last_date")


def active_services_by_date(calendar: DataFrame, calendar_dates: DataFrame,
                            trips: DataFrame) -> DataFrame:
    """Per feed and date: services running and distinct trips they carry.

    Expanding every trip to every date it runs would multiply the largest dimension by the
    calendar span. Instead, trips that belong to one service are counted per service and the
    counts summed per date; only trips listed under several services are expanded to dates, so
    that each is still counted once per date.
    """
    dates = service_dates(calendar, calendar_dates)
    trip_services = (trips.where(F.col("trip_id").isNotNull() & F.col("service_id").isNotNull())
                     .select("feed_id", "trip_id", "service_id").distinct())
    per_trip = (trip_services.groupBy("feed_id", "trip_id")
                .agg(F.count(F.lit(1)).alias("_n_services"),
                     F.min("service_id").alias("service_id")))
    single = (per_trip.where(F.col("_n_services") == 1)
              .groupBy("feed_id", "service_id").agg(F.count(F.lit(1)).alias("_trips")))
    multi_trips = per_trip.where(F.col("_n_services") > 1).select("feed_id", "trip_id")
    multi = (trip_services.join(multi_trips, ["feed_id", "trip_id"], "left_semi")
             .join(dates, ["feed_id", "service_id"])
             .select("feed_id", "service_date", "trip_id").distinct()
             .groupBy("feed_id", "service_date").agg(F.count(F.lit(1)).alias("_multi")))
    per_date = (dates.join(single, ["feed_id", "service_id"], "left")
                .groupBy("feed_id", "service_date")
                .agg(F.count(F.lit(1)).alias("services"),
                     F.coalesce(F.sum("_trips"), F.lit(0)).alias("_single")))
    return (per_date.join(multi, ["feed_id", "service_date"], "left")
            .select("feed_id", "service_date", "services",
                    (F.col("_single") + F.coalesce(F.col("_multi"), F.lit(0)))
                    .cast("long").alias("trips")))
