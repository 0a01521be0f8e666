"""What large tables must not do: cross the cluster more often than a job needs."""

from __future__ import annotations

import pytest

from cadence.operators import changes, headways
from cadence.operators.services import services_for
from cadence.plans import jobs
from cadence.sources.tables import FeedTables
from cadence.streaming import stop_events


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _shuffles(df, *columns) -> list[str]:
    """The shuffles that are keyed on all of these columns."""
    return [line for line in _plan(df) if "Exchange hashpartitioning" in line and all(f"{c}#" in line for c in columns)]


@pytest.mark.parametrize("name", ["weekday_headways", "day_type_route_stats", "weekday_stop_stats", "segment_headways",
                                  "duplicate_departures"])
def test_departures_move_once_with_their_series(spark, small_dir, name):
    assert not _shuffles(getattr(jobs, name)(spark, small_dir), "departure_time")


def test_streamed_departures_move_with_their_series_and_unsorted(spark, small_dir):
    f = FeedTables(spark, small_dir)
    found = stop_events._departures(f.stop_times, headways.trip_context(f, services_for(f.calendar)))
    assert not _shuffles(found, "departure_time")
    assert sum("ShuffledHashJoin" in line for line in _plan(found)) == 1


@pytest.mark.parametrize("name", ["weekday_route_stats", "route_list_coverage", "headway_regularity"])
def test_route_statistics_work_out_headways_once(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert sum("Window [lead" in line for line in plan) == 1


def test_no_sketch_of_stops_moves(spark, small_dir):
    plan = "\n".join(_plan(jobs.approx_stops_per_route(spark, small_dir)))
    assert plan.index("approx_count_distinct(") < plan.index("partial_approx_count_distinct(") < plan.index("Exchange")


def test_departures_repeated_for_days_do_not_move(spark, small_dir):
    assert not _shuffles(jobs.route_headways_by_date(spark, small_dir), "first_date", "stop_id")


def test_untimed_stops_are_filled_in_one_move(spark, small_dir):
    assert len(_shuffles(jobs.fill_untimed_stops(spark, small_dir))) == 1


def test_digests_of_rows_move_once(spark, small_dir):
    assert len(_shuffles(changes.row_digests(FeedTables(spark, small_dir).stop_times, "stop_times"))) == 1
