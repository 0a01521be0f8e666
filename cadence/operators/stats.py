"""Headway statistics per stop and per route, kept long with a ``period`` column.

Both aggregations run over the period-tagged headways of :mod:`cadence.operators.headways`.
Route statistics pool the raw headways of all stops, directions and statuses of a route; they
are not a roll-up of stop statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.stats import (finish_headway_stats, headway_stats, sample_sd_minutes,
                                     whole_minutes)

STOP_KEY = ("feed_id", "period", "route_id", "direction_id", "stop_id", "status")
ROUTE_KEY = ("feed_id", "period", "route_id")

STOP_STATS_COLUMNS = (*STOP_KEY, "median_headway", "mean_headway", "departures")
ROUTE_STATS_COLUMNS = (*ROUTE_KEY, "median_headway", "mean_headway", "sd_headway",
                       "departures", "stop_count")


def stop_stats(period_headways: DataFrame, key=STOP_KEY) -> DataFrame:
    """Rounded median and mean headway and the headway count per stop-level key."""
    agg = period_headways.groupBy(*key).agg(*headway_stats(with_spread=False))
    out = finish_headway_stats(agg, with_spread=False)
    return out.select(*key, "median_headway", "mean_headway", "departures")


def route_stats(period_headways: DataFrame, key=ROUTE_KEY) -> DataFrame:
    """Rounded median, mean and sample sd of headways, headway count and distinct stops.

    The stops are gathered in a set beside the other aggregates, so the headways are worked out
    once. A set holds at most the stops of one route.
    """
    stops = F.size(F.collect_set("stop_id")).cast("long").alias("stop_count")
    agg = period_headways.groupBy(*key).agg(*headway_stats(with_spread=True), stops)
    out = finish_headway_stats(agg, with_spread=True)
    return out.select(*key, "median_headway", "mean_headway", "sd_headway", "departures",
                      "stop_count")


def approx_route_median(period_headways: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median headway per feed, period and route, with the exact headway count.

    ``percentile_approx`` keeps a fixed-size sketch per group; with accuracy 10000 its rank
    error is at most 1/10000 of the group, well inside a 1% rank tolerance.
    """
    return (period_headways.groupBy(*ROUTE_KEY)
            .agg(F.percentile_approx("headway_min", 0.5, accuracy).alias("approx_median"),
                 F.count(F.lit(1)).alias("departures")))


def approx_stops_per_route(period_headways: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stops per feed, period and route.

    A sketch of this accuracy takes about 20 KB. So each series gives its stop once, and a route's stops meet before
    they are counted: no task makes a sketch of its own for a route, and none moves.
    """
    served = period_headways.select(*ROUTE_KEY, "direction_id", "stop_id").distinct()
    return (served.repartition(*ROUTE_KEY).groupBy(*ROUTE_KEY)
            .agg(F.approx_count_distinct("stop_id", rsd).alias("approx_stop_count")))


def direction_balance(period_headways: DataFrame) -> DataFrame:
    """Headway counts and rounded exact medians of direction 0 and 1 per route and period."""
    g = F.col("gap_seconds")
    d = F.col("direction_id")
    return (period_headways.where(d.isin(0, 1))
            .groupBy(*ROUTE_KEY)
            .agg(F.count(F.when(d == 0, 1)).alias("dir0_headways"),
                 F.count(F.when(d == 1, 1)).alias("dir1_headways"),
                 F.median(F.when(d == 0, g)).alias("_m0"),
                 F.median(F.when(d == 1, g)).alias("_m1"))
            .select(*ROUTE_KEY, "dir0_headways", "dir1_headways",
                    whole_minutes(F.col("_m0") / 60.0).alias("dir0_median"),
                    whole_minutes(F.col("_m1") / 60.0).alias("dir1_median")))


def headway_histogram(period_headways: DataFrame) -> DataFrame:
    """Headway rows per feed, period and whole-minute bin (floor of the minutes)."""
    return (period_headways
            .groupBy("feed_id", "period",
                     F.floor(F.col("gap_seconds") / 60).cast("int").alias("bin_minute"))
            .agg(F.count(F.lit(1)).alias("headways")))


def feed_period_summary(period_headways: DataFrame, route_stats_df: DataFrame) -> DataFrame:
    """Routes, stops and headways per feed and period, with the median of route medians."""
    # Two distinct counts in one aggregate would copy every row once per counted column; each
    # is a pre-aggregated distinct of its own instead, and the three small results are joined.
    key = ["feed_id", "period"]
    headways = period_headways.groupBy(*key).agg(F.count(F.lit(1)).alias("headways"))
    routes = (period_headways.select(*key, "route_id").distinct()
              .groupBy(*key).agg(F.count(F.lit(1)).alias("routes")))
    stops = (period_headways.select(*key, "stop_id").distinct()
             .groupBy(*key).agg(F.count(F.lit(1)).alias("stops")))
    counts = headways.join(routes, key).join(stops, key)
    medians = (route_stats_df.groupBy("feed_id", "period")
               .agg(F.median("median_headway").alias("median_of_route_medians")))
    return (counts.join(medians, ["feed_id", "period"], "left")
            .select("feed_id", "period", "routes", "stops", "headways",
                    F.col("median_of_route_medians").cast("double")))


def frequent_routes(route_stats_df: DataFrame, max_minutes: int = 15,
                    periods=("AM", "BASE", "PM")) -> DataFrame:
    """Routes whose rounded median is at most ``max_minutes`` in every chosen period."""
    chosen = list(periods)
    return (route_stats_df.where(F.col("period").isin(chosen))
            .groupBy("feed_id", "route_id")
            .agg(F.count_distinct(F.when(F.col("median_headway") <= max_minutes,
                                         F.col("period"))).alias("_ok"),
                 F.max("median_headway").alias("worst_median"))
            .where(F.col("_ok") == len(set(chosen)))
            .select("feed_id", "route_id", "worst_median"))


def headway_regularity(period_headways: DataFrame) -> DataFrame:
    """How evenly a route's departures are spread, per feed, period and route.

    ``cv`` is the coefficient of variation of its headways (sample sd over mean, from exact
    integer sums, null below two headways or for a zero mean), rounded to four decimals.
    ``long_gap_share`` is the share of headways longer than twice the route's exact median: a
    timetable whose gaps bunch up and open out scores high on both. Headways are first counted by
    length, so they are worked out once, and a group gathers one count for each second below the cap at most.
    """
    g = F.col("gap_seconds").cast("long")
    n = F.col("_n")
    exact = "decimal(38,0)"
    groups = (period_headways.groupBy(*ROUTE_KEY, "gap_seconds").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy(*ROUTE_KEY)
              .agg(F.percentile("gap_seconds", F.lit(0.5), n).alias("_median"),
                   F.sum(n).alias("headways"),
                   F.sum(g * n).alias("_s1"),
                   F.sum(((g * g).cast("decimal(19,0)") * n.cast("decimal(18,0)")).cast(exact)).alias("_s2"),
                   F.collect_list(F.struct("gap_seconds", "_n")).alias("_gaps")))
    longer = F.filter("_gaps", lambda gap: gap["gap_seconds"] > 2 * F.col("_median"))
    sums = groups.withColumn("_long", F.aggregate(longer, F.lit(0).cast("long"), lambda total, gap: total + gap["_n"]))
    n = F.col("headways")
    sd = sample_sd_minutes(n, F.col("_s1"), F.col("_s2")) * 60.0
    mean = F.col("_s1") / n
    cv = F.when((n > 1) & (F.col("_s1") > 0), F.bround(sd / mean, 4))
    return sums.select(*ROUTE_KEY, "headways", cv.alias("cv"),
                       (F.col("_long") / n).alias("long_gap_share"))
