"""Aggregate and rounding expressions for headway statistics.

Headways are kept as whole seconds (``gap_seconds``) next to fractional minutes. Statistics are
computed over the seconds and divided by 60 at the end, so medians and means are exact: the
middle of two whole-second gaps is a multiple of half a second, and a half-minute tie stays an
exact tie that half-to-even rounding then settles (12.5 minutes gives 12).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_minutes(c: Column) -> Column:
    """Round half to even to a whole number, as a long."""
    return F.bround(c, 0).cast("long")


def one_decimal(c: Column) -> Column:
    """Round half to even to one decimal place."""
    return F.bround(c, 1)


def median_seconds(gap: str = "gap_seconds") -> Column:
    """Exact median; an even count averages the middle two.

    Spark's exact percentile keeps one counter per distinct value of the group, and gaps are
    whole seconds below the cap, so a group holds at most cap*60 counters however many rows it has.
    """
    return F.median(F.col(gap))


def mean_minutes(sum_seconds: Column, n: Column) -> Column:
    """Arithmetic mean in minutes from a sum of seconds and a count; exact up to one rounding."""
    return sum_seconds / (n * F.lit(60.0))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.nanvl(c, F.lit(None).cast("double"))


def headway_stats(with_spread: bool) -> list[Column]:
    """Aggregates over ``gap_seconds`` rows: median and mean minutes, optional sd, row count.

    Returned columns are unrounded: ``_median_sec``, ``_sum_sec``, ``departures`` and, with
    ``with_spread``, ``_sum_sq`` (exact sum of squared seconds). Use :func:`finish_headway_stats` to round them.
    """
    aggs = [
        median_seconds().alias("_median_sec"),
        F.sum("gap_seconds").alias("_sum_sec"),
        F.count(F.lit(1)).alias("departures"),
    ]
    if with_spread:
        square = F.col("gap_seconds").cast("long") * F.col("gap_seconds")
        aggs.append(exact_sum(square).alias("_sum_sq"))
    return aggs


# Exact integers for sums of squared seconds: the variance then comes out the same whatever
# order partial aggregates are merged in, so a rerun reproduces every rounded value.
_EXACT = "decimal(38,0)"


def exact_sum(c: Column) -> Column:
    """The sum of longs that are not negative, as a decimal.

    Upper and lower halves are summed apart as longs, which takes far less time than a decimal for each row.
    """
    upper, lower = F.sum(F.shiftright(c, 32)), F.sum(c.bitwiseAND(F.lit((1 << 32) - 1)))
    return (upper.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + lower.cast("decimal(20,0)")).cast(_EXACT)


def sample_sd_minutes(n: Column, sum_seconds: Column, sum_squares: Column) -> Column:
    """Sample standard deviation in minutes from exact sums; null for fewer than two values."""
    n_dec = n.cast(_EXACT)
    spread = sum_squares * n_dec - sum_seconds.cast(_EXACT) * sum_seconds.cast(_EXACT)
    variance = F.try_divide(spread, n_dec * (n_dec - F.lit(1))).cast("double")
    return F.when(n > 1, F.sqrt(variance) / 60.0)


def finish_headway_stats(df, with_spread: bool):
    """Round the raw aggregates of :func:`headway_stats` into report values."""
    out = (df
           .withColumn("median_headway", whole_minutes(F.col("_median_sec") / 60.0))
           .withColumn("mean_headway", whole_minutes(mean_minutes(F.col("_sum_sec"),
                                                                  F.col("departures")))))
    drop = ["_median_sec", "_sum_sec"]
    if with_spread:
        sd = sample_sd_minutes(F.col("departures"), F.col("_sum_sec"), F.col("_sum_sq"))
        out = out.withColumn("sd_headway", one_decimal(nan_to_null(sd)))
        drop.append("_sum_sq")
    return out.drop(*drop)
