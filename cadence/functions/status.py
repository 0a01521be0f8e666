"""Tests on the agency's calendar columns ``operating_days`` and ``events_and_status``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.config import HOLIDAY_CODE, SATURDAY_CODE, SUNDAY_CODE

# "on" with no letter or digit on either side.
_ON_WORD = r"(^|[^\p{L}\p{N}])on([^\p{L}\p{N}]|$)"


def status_passes(status: Column, match: str) -> Column:
    """Whether a service's status lets it run.

    ``substring``: null, or "on" anywhere, case-sensitive, untrimmed (so "Monday off" passes and
    "Summer ON" and "" fail). ``word``: null or blank, or "on" as a whole word.
    """
    if match == "substring":
        return status.isNull() | status.contains("on")
    if match == "word":
        return status.isNull() | (F.trim(status) == "") | status.rlike(_ON_WORD)
    raise ValueError(f"unknown status match {match!r}")


def is_weekday_code(days: Column) -> Column:
    """A day code that is present and names none of holiday, Saturday or Sunday service."""
    return days.isNotNull() & ~days.isin(HOLIDAY_CODE, SATURDAY_CODE, SUNDAY_CODE)


def direction_label(direction: Column, labels: dict) -> Column:
    """Direction 0 and 1 as text; any other value is null."""
    out = None
    for value, label in labels.items():
        out = (F.when(direction == value, label) if out is None
               else out.when(direction == value, label))
    return out
