"""Results worked out by hand where a service, a trip or a table is listed oddly, and on single dates."""

from __future__ import annotations

import datetime

import pytest

from cadence.plans import jobs
from feed_fixture import FEED, rows, write_feed


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """The fixture with a nameless service, two rare day codes, a service listed twice and a trip without a sequence."""
    tables = rows()
    first = tables["calendar"][0]
    tables["calendar"] += [first, (FEED, None, "muwtf", *first[3:]), (FEED, "S10", "sa", *first[3:]), (FEED, "S11", "muwt", *first[3:])]
    tables["stop_times"] = [(*r[:5], None) if r[1] == "r4_S0_0_0" else r for r in tables["stop_times"]]
    del tables["agency"]
    return write_feed(spark, str(tmp_path_factory.mktemp("odd")), tables)


def test_a_service_without_id_has_a_day_type(spark, odd_dir):
    assert (FEED, None, "weekday") in {tuple(r) for r in jobs.service_day_types(spark, odd_dir).collect()}


def test_day_codes_name_neighbouring_days(spark, odd_dir):
    found = {r.service_id: r.problems for r in jobs.calendar_validation(spark, odd_dir).collect()}
    assert found == {"S0": "duplicate_service", "S8": "no_day_code", "S10": "unknown_day_code"}


def test_repeated_services_add_no_events(spark, odd_dir):
    found = {r.route_id: tuple(r)[2:] for r in jobs.duplicate_departures(spark, odd_dir).collect()}
    # Route A leaves s1 at 7:00, 7:20 and 7:40 without a status and at 7:20 and 7:30 with 'school on'.
    assert found["A"] == (5, 5, 1, 1)


def test_trips_without_a_sequence_still_start(spark, odd_dir):
    assert (FEED, "2", 0, 8, 1) in {tuple(r) for r in jobs.trips_per_hour(spark, odd_dir).collect()}


def test_a_missing_table_counts_as_empty(spark, odd_dir):
    row = jobs.feed_summary(spark, odd_dir).first()
    assert (row.feed_id, row.agencies, row.routes) == (FEED, 0, 5)


def test_headways_of_single_dates(spark, odd_dir):
    found = {(r.service_date, r.period): tuple(r)[4:] for r in jobs.route_headways_by_date(spark, odd_dir).where("route_id = 'A'").collect()}
    day = lambda k: datetime.date(2020, 3, k)
    # All weekday services: 7:00, 7:05, 7:20, 7:30, 7:40. On Monday the 9th S0 is off: 7:05, 7:20, 7:30.
    usual, without = (10, 10, 4.1, 4, 1), (12, 12, 3.5, 2, 1)
    assert found == {(day(k), p): without if k == 9 else usual for k in (2, 3, 4, 5, 6, 9, 10, 11, 12, 13) for p in ("AM", "NT")}
