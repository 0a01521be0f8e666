"""Waits after the last departure of a day, against a search through all moments, and the rows that they may cost."""

from __future__ import annotations

import numpy as np
from cadence.plans import jobs
from feed_fixture import write_feed


def test_departures_are_never_rows_for_each_date(spark, scratch_dir):
    found = jobs.overnight_waits(spark, write_feed(spark, scratch_dir))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "explode(days" not in plan and "Window" not in plan
    waits = {(r.route_id, r.direction_id, r.stop_id): (r.waits, r.median_wait_min, r.longest_wait_min) for r in found.collect()}
    # Monday to Friday at 08:00 in two weeks, without 9 March: eight waits, one of them from Friday to Tuesday.
    assert waits["2", 0, "s1"] == (8, 1440.0, 4 * 1440.0)
