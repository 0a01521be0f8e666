"""Service-day clocks and calendar dates as column expressions.

GTFS clocks are ``H:MM:SS`` text of the service day: hours may pass 23 (a trip leaving at 25:10
runs after midnight on the same service day) and may be unpadded (``7:05:00``). Timestamp parsers
reject such values, so the clock is split with a regular expression and summed in seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more hour digits, two minute digits, two second digits, nothing else.
CLOCK_PATTERN = r"^([0-9]+):([0-9]{2}):([0-9]{2})\z"
# The same with minutes and seconds below 60.
STRICT_CLOCK_PATTERN = r"^[0-9]+:[0-5][0-9]:[0-5][0-9]\z"
# A calendar date: exactly eight digits, then it must be a real day.
DATE_PATTERN = r"^[0-9]{8}\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_part(c, index: int) -> Column:
    """Hour (1), minute (2) or second (3) of a clock as a long; null when the text is no clock."""
    c = _as_col(c)
    return F.when(c.rlike(CLOCK_PATTERN), F.split(c, ":")[index - 1].try_cast("long"))


def service_seconds(c) -> Column:
    """Seconds from the start of the service day: ``h*3600 + m*60 + s``.

    Null for null or unparseable text, and for more seconds than an int holds. Minutes and seconds are not range-checked here (a clock
    of ``7:75:00`` reads as 7 h 75 min), matching how the headway jobs read clocks; use
    :func:`is_strict_clock` to require both below 60. The pattern test fixes where the parts are,
    so they are cut out by place, which takes about half the time of splitting at colons.
    """
    return _seconds(_as_col(c), CLOCK_PATTERN)


def strict_seconds(c) -> Column:
    """:func:`service_seconds` of a clock that :func:`is_strict_clock` accepts, else null, with one pattern test."""
    return _seconds(_as_col(c), STRICT_CLOCK_PATTERN)


def _seconds(c: Column, pattern: str) -> Column:
    hours = F.try_multiply(F.substring(c, F.lit(1), F.length(c) - 6).try_cast("long"), F.lit(3600))
    total = F.try_add(hours, F.substring(c, -5, 2).try_cast("long") * 60 + F.substring(c, -2, 2).try_cast("long"))
    return F.when(c.rlike(pattern), total).try_cast("int")


def is_clock(c) -> Column:
    """True when the text has the ``H:MM:SS`` shape and fits an int of seconds."""
    return service_seconds(c).isNotNull()


def is_strict_clock(c) -> Column:
    """``H:MM:SS`` with minutes and seconds below 60."""
    return is_clock(c) & (clock_part(c, 2) < 60) & (clock_part(c, 3) < 60)


def gtfs_date(c) -> Column:
    """A ``yyyyMMdd`` text as a date; null unless it names a real calendar day."""
    c = _as_col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))
