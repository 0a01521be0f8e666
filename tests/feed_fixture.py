"""A hand-sized timetable whose headway statistics can be worked out on paper.

Every row is made up for the tests. Each listed departure is one trip with one stop event, so a
test can read the expected headways straight off the lists below.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from cadence.sources.tables import RAW_SCHEMAS

FEED = "fixture_20200301"

# service_id, operating_days, events_and_status, Monday..Sunday flags
CALENDAR = (
    ("S0", "muwtf", None, "1111100"),
    ("S1", "muwtf", None, "1111100"),
    ("S2", "muwtf", "school on", "1111100"),
    ("S3", "m", "Monday off", "1000000"),
    ("S4", "muwtf", "school off", "1111100"),
    ("S5", "a", None, "0000010"),
    ("S6", "s", None, "0000001"),
    ("S7", "smuwtfa", None, "0000000"),
    ("S8", None, "school on", "1111100"),
    ("S9", "muwtf", None, "1111100"),
)
START, END = "20200301", "20200314"
# On 2020-03-09, S0 is removed and S7 added.
CALENDAR_DATES = (("S0", "20200309", 2), ("S7", "20200309", 1))

ROUTES = (("r1", "1"), ("r1b", "1"), ("r2", "A"), ("r3", "Z9"), ("r4", "2"))

# route_id, service_id, direction_id, stop_id, departure clocks (None is an untimed event)
SCHEDULE = (
    ("r1", "S0", 0, "s1", ["05:00", "05:12", "05:25", "06:00", "06:20", "09:00", "9:30",
                           "10:00", "14:00", "14:30", "18:00", "21:00", "24:30", "27:50",
                           "28:00", "28:20"]),
    ("r1", "S0", 1, "s2", ["07:00", "07:12", None, "bad"]),
    ("r1b", "S1", 1, "s2", ["07:12", "07:25"]),
    ("r2", "S0", 0, "s1", ["07:00", "07:20", "07:40"]),
    ("r2", "S2", 0, "s1", ["07:20", "07:30"]),
    ("r2", "S4", 0, "s1", ["07:05"]),
    ("r2", "S5", 0, "s1", ["07:10"]),
    ("r2", "S0", None, "s1", ["07:01", "07:02"]),
    ("r3", "S3", 0, "s9", ["15:00", "15:45"]),
    ("r4", "S0", 0, "s1", ["08:00"]),
)

STOPS = (("s1", "Main St", -157.85, 21.30), ("s2", "Harbor", -157.86, 21.31),
         ("s9", "Depot", 0.0, 0.0))


def _clock(text):
    if text is None or ":" not in text:
        return text
    return text + ":00"


def rows(feed: str = FEED) -> dict[str, list[tuple]]:
    """The fixture's raw rows per table, in the raw schemas' column order."""
    calendar = [(feed, sid, days, status, *[int(c) for c in flags], START, END)
                for sid, days, status, flags in CALENDAR]
    calendar_dates = [(feed, sid, d, t) for sid, d, t in CALENDAR_DATES]
    routes = [(feed, rid, "ag", name, None, 3) for rid, name in ROUTES]
    trips, stop_times = [], []
    for route, service, direction, stop, clocks in SCHEDULE:
        for i, clock in enumerate(clocks):
            trip = f"{route}_{service}_{direction}_{i}"
            trips.append((feed, trip, route, service, direction, f"sh_{route}", None, None))
            stop_times.append((feed, trip, _clock(clock), _clock(clock), stop, 1))
    stops = [(feed, sid, None, name, lat, lon, 0, None) for sid, name, lon, lat in STOPS]
    shapes = [(feed, "sh_r1", 2, 21.31, -157.86), (feed, "sh_r1", 1, 21.30, -157.85),
              (feed, "sh_r2", 1, 21.30, -157.85), (feed, "sh_r2", 2, 21.32, -157.84)]
    agency = [(feed, "ag", "Fixture Transit", None, "Pacific/Honolulu", None)]
    return {"calendar": calendar, "calendar_dates": calendar_dates, "routes": routes,
            "trips": trips, "stop_times": stop_times, "stops": stops, "shapes": shapes,
            "agency": agency}


def write_feed(spark: SparkSession, folder: str, tables: dict[str, list[tuple]] | None = None,
               drop_columns: dict[str, tuple[str, ...]] | None = None) -> str:
    """Write the tables as ``<folder>/<table>.parquet``; returns the folder."""
    tables = tables or rows()
    for name, data in tables.items():
        df = spark.createDataFrame(data, RAW_SCHEMAS[name])
        for c in (drop_columns or {}).get(name, ()):
            df = df.drop(c)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
