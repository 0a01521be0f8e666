"""Properties of the headway fact table over generated, made-up departure lists.

n distinct departures of one series give n - 1 uncapped headways that sum to last - first, and
under the corrected profile every kept headway lies in exactly one period.
"""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadence.config import CORRECTED, PARITY
from cadence.operators import headways as hw
from cadence.sources.tables import FeedTables
from feed_fixture import FEED, rows, write_feed

clocks = st.lists(st.integers(min_value=0, max_value=29 * 3600 + 59 * 60), min_size=2,
                  max_size=40, unique=True)


def _feed(spark, seconds):
    tables = rows()
    tables["trips"] = [(FEED, f"t{i}", "r2", "S0", 0, None, None, None)
                       for i in range(len(seconds))]
    tables["stop_times"] = [
        (FEED, f"t{i}", None, f"{s // 3600}:{s // 60 % 60:02d}:{s % 60:02d}", "s1", 1)
        for i, s in enumerate(seconds)]
    return FeedTables(spark, write_feed(spark, tempfile.mkdtemp(prefix="prop-"), tables))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(seconds=clocks)
def test_uncapped_headways_telescope(spark, seconds):
    got = hw.headways(_feed(spark, seconds), profile=PARITY.uncapped()).collect()
    assert len(got) == len(seconds) - 1
    assert sum(r.gap_seconds for r in got) == max(seconds) - min(seconds)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(seconds=clocks)
def test_corrected_periods_hold_each_headway_once(spark, seconds):
    feed = _feed(spark, seconds)
    kept = hw.headways(feed, profile=CORRECTED)
    tagged = hw.assign_periods(kept, CORRECTED)
    assert tagged.count() == kept.count()
    assert tagged.select("dep_seconds", "next_seconds").distinct().count() == kept.count()
