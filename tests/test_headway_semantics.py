"""Headway semantics on the hand-sized feed: day selection, dedupe, periods, rounding, reports."""

from __future__ import annotations

import os

import pytest

from cadence.config import CORRECTED, PARITY
from cadence.plans import jobs
from cadence.sources.tables import FeedTables
from feed_fixture import FEED, write_feed

# (profile, route, period): (median, mean, sd, departures, stops), worked out from the fixture.
EXPECTED_ROUTE_STATS = {
    ("parity", "1", "EM"): (13, 20, 13.0, 3, 1),
    ("parity", "1", "AM"): (13, 62, 85.2, 3, 2),
    ("parity", "1", "BASE"): (30, 30, None, 1, 1),
    ("parity", "1", "PM"): (210, 210, None, 1, 1),
    ("parity", "1", "NT"): (30, 78, 84.8, 15, 2),
    ("parity", "A", "AM"): (10, 10, 8.2, 4, 1),
    ("parity", "A", "NT"): (10, 10, 8.2, 4, 1),
    ("parity", "Z9", "PM"): (45, 45, None, 1, 1),
    ("parity", "Z9", "NT"): (45, 45, None, 1, 1),
    ("corrected", "1", "EM"): (13, 20, 13.0, 3, 1),
    ("corrected", "1", "AM"): (16, 51, 72.6, 4, 2),
    ("corrected", "1", "BASE"): (30, 30, 0.0, 2, 1),
    ("corrected", "1", "PM"): (120, 120, 127.3, 2, 1),
    ("corrected", "1", "NT"): (180, 124, 100.1, 5, 1),
    ("corrected", "A", "AM"): (10, 13, 5.8, 3, 1),
}


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    return write_feed(spark, str(tmp_path_factory.mktemp("fixture")))


def _route_stats(spark, folder, profile):
    f = FeedTables(spark, folder)
    return {(profile.name, r["route_id"], r["period"]):
            (r["median_headway"], r["mean_headway"], r["sd_headway"], r["departures"],
             r["stop_count"])
            for r in jobs.route_stats_of(f, profile=profile).collect()}


def test_route_stats_parity(spark, feed_dir):
    got = _route_stats(spark, feed_dir, PARITY)
    want = {k: v for k, v in EXPECTED_ROUTE_STATS.items() if k[0] == "parity"}
    assert got == want


def test_route_stats_corrected(spark, feed_dir):
    got = _route_stats(spark, feed_dir, CORRECTED)
    want = {k: v for k, v in EXPECTED_ROUTE_STATS.items() if k[0] == "corrected"}
    assert got == want


def test_headway_counts(spark, feed_dir):
    f = FeedTables(spark, feed_dir)
    from cadence.operators import headways as hw
    from cadence.operators.services import services_for
    deps = hw.timed_departures(f, services_for(f.calendar))
    # 07:20 of route A runs under two statuses, so it is two departures.
    assert deps.count() == 27
    assert hw.headways(f, profile=PARITY.uncapped()).count() == 22
    assert hw.headways(f).count() == 21


def test_half_minute_tie_rounds_to_even(spark, feed_dir):
    rows = jobs.weekday_stop_stats(spark, feed_dir).collect()
    assert len(rows) == 13
    s2 = [r for r in rows if r["route_id"] == "1" and r["direction_id"] == 1
          and r["stop_id"] == "s2" and r["period"] == "AM"]
    assert [(r["median_headway"], r["mean_headway"]) for r in s2] == [(12, 12)]


def test_stop_report_multiplies_by_status(spark, feed_dir):
    rows = jobs.weekday_stop_report(spark, feed_dir).collect()
    assert len(rows) == 7
    keys = {(r["route"], r["direction"], r["stop_id"]) for r in rows}
    assert len(keys) == 4
    assert sum(1 for r in rows if r["route"] == "A" and r["stop_id"] == "s1") == 4
    assert {r["direction"] for r in rows} == {"West", "East"}


def test_corrected_stop_report_one_row_per_key(spark, feed_dir):
    rows = jobs.corrected_stop_report(spark, feed_dir).collect()
    keys = [(r["route"], r["direction"], r["stop_id"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_route_report_follows_list(spark, feed_dir):
    rows = jobs.weekday_route_report(spark, feed_dir, route_list=["A", "2", "1"]).collect()
    assert [(r["route"], r["position"]) for r in rows] == [("A", 1), ("1", 3)]
    a = rows[0]
    assert a["em_median_headway_min"] is None and a["base_departures"] is None
    assert a["pm_sd_headway_min"] is None and a["am_median_headway_min"] == 10


def test_route_report_without_list_is_in_name_order(spark, feed_dir):
    rows = jobs.weekday_route_report(spark, feed_dir).collect()
    assert sorted((r["position"], r["route"]) for r in rows) == [(1, "1"), (2, "A"), (3, "Z9")]


def test_service_day_types(spark, feed_dir):
    got = {(r["service_id"], r["day_type"]) for r in jobs.service_day_types(spark, feed_dir)
           .collect()}
    assert got == {("S0", "weekday"), ("S1", "weekday"), ("S2", "weekday"), ("S3", "weekday"),
                   ("S9", "weekday"), ("S5", "saturday"), ("S6", "sunday"),
                   ("S7", "holiday")}


def test_service_patterns(spark, feed_dir):
    rows = jobs.service_patterns(spark, feed_dir).collect()
    by_pattern = {}
    for r in rows:
        by_pattern.setdefault(r["pattern_id"], set()).add((r["service_id"], r["n_dates"]))
    groups = sorted(sorted(g) for g in by_pattern.values())
    assert groups == sorted([
        sorted([("S1", 10), ("S2", 10), ("S4", 10), ("S8", 10), ("S9", 10)]),
        [("S0", 9)], [("S3", 2)], [("S5", 2)], [("S6", 2)], [("S7", 1)]])
    assert {r["feed_id"] for r in rows} == {FEED}


def test_two_feeds_do_not_mix(spark, tmp_path):
    from feed_fixture import rows as fixture_rows
    both = {}
    for feed in ("fa_20200301", "fb_20200301"):
        for name, data in fixture_rows(feed).items():
            both.setdefault(name, []).extend(data)
    folder = write_feed(spark, str(tmp_path / "two"), both)
    stats = jobs.weekday_route_stats(spark, folder)
    per_feed = {}
    for r in stats.collect():
        per_feed.setdefault(r["feed_id"], set()).add(
            (r["period"], r["route_id"], r["median_headway"], r["departures"], r["stop_count"]))
    assert per_feed["fa_20200301"] == per_feed["fb_20200301"]
    assert len(per_feed["fa_20200301"]) == 9


def test_day_flag_fallback(spark, tmp_path):
    folder = write_feed(spark, str(tmp_path / "flags"),
                        drop_columns={"calendar": ("operating_days", "events_and_status")})
    stats = {(r["route_id"], r["period"]): (r["departures"], r["sd_headway"])
             for r in jobs.day_flag_route_stats(spark, folder).collect()}
    # Without day codes, S4 runs on weekdays too and status no longer splits 07:20, so route A
    # has gaps of 5, 15, 10 and 10 minutes.
    assert stats[("A", "AM")] == (4, 4.1)
    assert ("Z9", "PM") in stats


def test_headways_ignore_partitioning(spark, feed_dir):
    before = sorted(tuple(r) for r in jobs.weekday_headways(spark, feed_dir).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(tuple(r) for r in jobs.weekday_headways(spark, feed_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_map_layers_and_lines(spark, feed_dir):
    lines = {r["route_id"]: r for r in jobs.route_lines(spark, feed_dir).collect()}
    assert set(lines) == {"1", "A"}
    assert [p["lat"] for p in lines["1"]["lines"][0]] == [21.30, 21.31]
    layer = jobs.weekday_stop_map_layer(spark, feed_dir).collect()
    assert all(0.0 <= r["color_position"] <= 1.0 for r in layer)
    # Stop s9 sits at (0, 0), so it has no map position.
    assert {r["stop_id"] for r in jobs.served_stops_without_location(spark, feed_dir)
            .collect()} == {"s9"}
    route_layer = jobs.weekday_route_map_layer(spark, feed_dir).collect()
    assert {r["route_id"] for r in route_layer} == {"1", "A"}


def test_write_map_layers_reads_back(spark, feed_dir, tmp_path):
    out = str(tmp_path / "layers")
    counts = {(r["kind"], r["period"]): r["features"]
              for r in jobs.write_map_layers(spark, feed_dir, out).collect()}
    stop_layer = jobs.weekday_stop_map_layer(spark, feed_dir)
    route_layer = jobs.weekday_route_map_layer(spark, feed_dir)
    want = {("stops", r["period"]): r["n"]
            for r in stop_layer.groupBy("period").count().withColumnRenamed("count", "n")
            .collect()}
    want.update({("routes", r["period"]): r["n"]
                 for r in route_layer.groupBy("period").count().withColumnRenamed("count", "n")
                 .collect()})
    assert counts == want
    # Every period keeps its own name, the night one included.
    assert ("routes", "NT") in counts and ("routes", "PM") in counts
    assert os.path.isdir(out)


def test_written_reports_carry_published_headers(spark, feed_dir, tmp_path):
    route_dir = str(tmp_path / "routes")
    records = jobs.write_route_report(spark, feed_dir, route_dir).collect()
    assert [(r.feed_id, r.record_no) for r in records] == [(FEED, n) for n in (1, 2, 3, 4)]
    route_csv = spark.read.option("header", "true").csv(route_dir)
    assert route_csv.columns[:3] == ["Route", "EM Median Headways (Min)", "AM Median Headways (Min)"]
    assert "NT Headway Std Dev (Min)" in route_csv.columns and "PM Stop Count" in route_csv.columns
    stop_dir = str(tmp_path / "stops")
    jobs.write_stop_report(spark, feed_dir, stop_dir)
    stop_csv = spark.read.option("header", "true").csv(stop_dir)
    assert stop_csv.columns[:4] == ["Route", "Direction", "Stop ID", "EM Median Headways (Min)"]
    assert stop_csv.count() == jobs.weekday_stop_report(spark, feed_dir).count()
