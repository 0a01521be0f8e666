"""Settings shared by the headway jobs: periods of the day, the gap cap and the two profiles.

A profile fixes every choice that changes which headways exist and how they are grouped:

* ``PARITY`` (the default, and the published reports' method) has periods with strict bounds, a
  night period that spans the whole service day, ``on`` found anywhere in the status text, and the
  calendar status kept as part of every stop-level key.
* ``CORRECTED`` follows what the period titles promise: five non-overlapping periods with
  inclusive lower bounds, ``on`` matched as a whole word, and no status in any key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Day types a calendar service can be classified as.
WEEKDAY = "weekday"
SATURDAY = "saturday"
SUNDAY = "sunday"
HOLIDAY = "holiday"
DAY_TYPES = (WEEKDAY, SATURDAY, SUNDAY, HOLIDAY)

# Agency day codes that name a non-weekday service: holiday service, Saturday, Sunday.
HOLIDAY_CODE = "smuwtfa"
SATURDAY_CODE = "a"
SUNDAY_CODE = "s"

# Period names in report order.
PERIOD_NAMES = ("EM", "AM", "BASE", "PM", "NT")

# Seconds from the start of the service day.
SIX_AM = 21600
NINE_AM = 32400
TWO_PM = 50400
SIX_PM = 64800
FOUR_AM_NEXT_DAY = 100800

# Gaps of this many minutes or more are dropped as express or few-trip artefacts.
DEFAULT_CAP_MINUTES = 240

# Labels of direction_id 0 and 1 in the stop report.
DIRECTION_LABELS = {0: "West", 1: "East"}


@dataclass(frozen=True)
class Period:
    """A period of the service day over ``t`` = seconds of a headway's earlier departure.

    ``lower`` / ``upper`` of None mean unbounded. The upper bound is always exclusive.
    """

    name: str
    lower: int | None
    upper: int | None
    lower_inclusive: bool = False


PARITY_PERIODS = (
    Period("EM", None, SIX_AM),
    Period("AM", SIX_AM, NINE_AM),
    Period("BASE", NINE_AM, TWO_PM),
    Period("PM", TWO_PM, SIX_PM),
    # The night period is bounded above only, so it covers the whole day up to 28:00.
    Period("NT", None, FOUR_AM_NEXT_DAY),
)

CORRECTED_PERIODS = (
    Period("EM", None, SIX_AM),
    Period("AM", SIX_AM, NINE_AM, lower_inclusive=True),
    Period("BASE", NINE_AM, TWO_PM, lower_inclusive=True),
    Period("PM", TWO_PM, SIX_PM, lower_inclusive=True),
    Period("NT", SIX_PM, None, lower_inclusive=True),
)


@dataclass(frozen=True)
class Profile:
    """How headways are selected, cut into periods and grouped."""

    name: str
    periods: tuple[Period, ...] = PARITY_PERIODS
    # 'substring': status passes when it contains "on" anywhere (or is null).
    # 'word': status passes when null, blank, or "on" appears as a whole word.
    status_match: str = "substring"
    # Whether the calendar status is part of the departure dedupe and the stop-level keys.
    status_in_key: bool = True
    # Headways of cap_minutes or more are dropped; None keeps every headway.
    cap_minutes: int | None = DEFAULT_CAP_MINUTES
    direction_labels: dict = field(default_factory=lambda: dict(DIRECTION_LABELS))

    def uncapped(self) -> "Profile":
        return Profile(self.name + "_uncapped", self.periods, self.status_match,
                       self.status_in_key, None, self.direction_labels)


PARITY = Profile("parity")
CORRECTED = Profile("corrected", CORRECTED_PERIODS, status_match="word", status_in_key=False)
