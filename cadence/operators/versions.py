"""Feed deliveries and versions: which archive is current per agency, and how feeds change.

The delivery log has one row per delivery; the same archive may be delivered again days later,
and deliveries arrive late and out of order. Everything here is order-free (counts, minima,
maxima and a ranking per agency), so a batch over the whole log and a stream over it in any
order end with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.clock import gtfs_date

DEFAULT_MAX_DELAY_SECONDS = 24 * 3600


def feed_deliveries(arrivals: DataFrame) -> DataFrame:
    """One row per (agency_slug, feed_id): version, publication time, deliveries, first receipt."""
    return (arrivals.groupBy("agency_slug", "feed_id")
            .agg(F.max("feed_version").alias("feed_version"),
                 F.max("published_at").alias("published_at"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received_at")))


def newest_first() -> Window:
    """Versions of an agency, newest first: greatest version, later publication, greater id."""
    return (Window.partitionBy("agency_slug")
            .orderBy(F.col("feed_version").desc_nulls_last(),
                     F.col("published_at").desc_nulls_last(), F.col("feed_id").desc()))


def current_versions(per_feed: DataFrame) -> DataFrame:
    """Per agency, the newest delivered feed (see :func:`newest_first`).

    The ranking window holds one agency's versions, a handful that grows only with the number of
    versions that agency has ever published.
    """
    return (per_feed.withColumn("_rank", F.row_number().over(newest_first()))
            .where(F.col("_rank") == 1)
            .select("agency_slug", "feed_id", "feed_version", "published_at",
                    "first_received_at", "deliveries"))


def current_feed_versions(arrivals: DataFrame) -> DataFrame:
    return current_versions(feed_deliveries(arrivals))


def distinct_archives(arrivals: DataFrame) -> DataFrame:
    """One row per (feed_id, archive_sha256): deliveries, first and last receipt, size."""
    earliest = F.min(F.struct("received_at", "delivery_id", "archive_bytes"))
    return (arrivals.groupBy("feed_id", "archive_sha256")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 earliest.alias("_first"))
            .select("feed_id", "archive_sha256", "deliveries", "first_received_at",
                    "last_received_at", F.col("_first.archive_bytes").alias("archive_bytes")))


def late_deliveries(arrivals: DataFrame,
                    max_delay_seconds: int = DEFAULT_MAX_DELAY_SECONDS) -> DataFrame:
    """Deliveries received more than ``max_delay_seconds`` after publication, or never published."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("published_at")
    delay = F.floor(delay_us / 1_000_000).cast("long")
    return (arrivals
            .where(F.col("published_at").isNull() | (delay_us > max_delay_seconds * 1_000_000))
            .select("delivery_id", "feed_id", "agency_slug", "published_at", "received_at",
                    delay.alias("delay_seconds")))


def service_date_span(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Per feed: first and last valid service date over calendar ranges and exception dates."""
    starts = calendar.select("feed_id", gtfs_date("start_date").alias("_lo"),
                             gtfs_date("end_date").alias("_hi"))
    exceptions = calendar_dates.select("feed_id", gtfs_date("date").alias("_lo"),
                                       gtfs_date("date").alias("_hi"))
    return (starts.unionByName(exceptions).groupBy("feed_id")
            .agg(F.min("_lo").alias("first_service_date"),
                 F.max("_hi").alias("last_service_date")))


def agency_feed_timeline(arrivals: DataFrame, calendar: DataFrame,
                         calendar_dates: DataFrame) -> DataFrame:
    """Each delivered version of each agency: rank (1 = newest), service span, current flag."""
    per_feed = feed_deliveries(arrivals)
    ranked = per_feed.withColumn("version_rank", F.row_number().over(
        Window.partitionBy("agency_slug").orderBy(F.col("feed_version").desc_nulls_last(),
                                                  F.col("feed_id").desc())).cast("long"))
    current = (current_versions(per_feed).select("agency_slug", "feed_id")
               .withColumn("is_current", F.lit(True)))
    return (ranked.join(service_date_span(calendar, calendar_dates), "feed_id", "left")
            .join(current, ["agency_slug", "feed_id"], "left")
            .select("agency_slug", "feed_id", "feed_version", "version_rank",
                    "first_service_date", "last_service_date",
                    F.coalesce("is_current", F.lit(False)).alias("is_current")))


def consecutive_versions(arrivals: DataFrame) -> DataFrame:
    """(agency_slug, feed_id, previous_feed_id) for every version that has a predecessor."""
    # A feed redelivered with its version left blank keeps the version its other rows give.
    per_feed = (arrivals.groupBy("agency_slug", "feed_id")
                .agg(F.max("feed_version").alias("feed_version")))
    order = Window.partitionBy("agency_slug").orderBy("feed_version", "feed_id")
    return (per_feed.withColumn("previous_feed_id", F.lag("feed_id").over(order))
            .where(F.col("previous_feed_id").isNotNull())
            .select("agency_slug", "feed_id", "previous_feed_id"))


def headway_change(stats_df: DataFrame, arrivals: DataFrame, key) -> DataFrame:
    """Medians and headway counts per ``key`` of each version next to its predecessor's.

    A full join on (agency, version pair, key): a key served in only one of the two versions
    keeps its row, with the other side null.
    """
    key = list(key)
    pairs = consecutive_versions(arrivals)
    slim = stats_df.select("feed_id", *key, "median_headway", "departures")
    new = (pairs.join(slim, "feed_id")
           .select("agency_slug", "feed_id", "previous_feed_id", *key,
                   F.col("median_headway").alias("new_median"),
                   F.col("departures").alias("new_departures")))
    old = (pairs.join(slim.withColumnRenamed("feed_id", "previous_feed_id"), "previous_feed_id")
           .select("agency_slug", "feed_id", "previous_feed_id", *key,
                   F.col("median_headway").alias("old_median"),
                   F.col("departures").alias("old_departures")))
    full_key = ["agency_slug", "feed_id", "previous_feed_id", *key]
    return (new.join(old, full_key, "full")
            .select(*full_key, "old_median", "new_median",
                    (F.col("new_median") - F.col("old_median")).alias("median_change"),
                    "old_departures", "new_departures"))


def route_headway_change(route_stats_df: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Route medians and headway counts of each version next to those of its predecessor."""
    return headway_change(route_stats_df, arrivals, ["period", "route_id"])
