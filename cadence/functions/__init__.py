"""Column expressions: clocks and dates, status tests, rounding, geometry."""

from cadence.functions.clock import gtfs_date, is_clock, is_strict_clock, service_seconds
from cadence.functions.stats import nan_to_null, one_decimal, whole_minutes
from cadence.functions.status import direction_label, is_weekday_code, status_passes

__all__ = [
    "direction_label", "gtfs_date", "is_clock", "is_strict_clock",
    "is_weekday_code", "nan_to_null", "one_decimal", "service_seconds",
    "status_passes", "whole_minutes",
]
