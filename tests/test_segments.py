"""Segment headways on a made-up three-stop line, worked out by hand.

Route 1 runs a -> b -> c. One trip skips b, one repeats its stop event at b, and one passes b
untimed, so the test covers skipped stops, repeated rows and untimed stops at once.
"""

from __future__ import annotations

import json

import pytest

from cadence.plans import jobs
from cadence.sources.tables import SCHEMAS
from feed_fixture import FEED, rows, write_feed

# trip_id: [(stop_sequence, stop_id, departure clock or None)]
TRIPS = {
    "t1": [(1, "a", "07:00:00"), (2, "b", "07:05:00"), (3, "c", "07:10:00")],
    "t2": [(1, "a", "07:10:00"), (2, "b", "07:15:00"), (2, "b", "07:15:00"), (3, "c", "07:20:00")],
    "t3": [(1, "a", "07:30:00"), (3, "c", "07:40:00")],
    "t4": [(1, "a", "07:40:00"), (2, "b", None), (3, "c", "07:50:00")],
}


@pytest.fixture(scope="module")
def line_dir(spark, tmp_path_factory):
    tables = rows()
    tables["trips"] = [(FEED, t, "r1", "S0", 0, None, None, None) for t in TRIPS]
    tables["stop_times"] = [(FEED, t, dep, dep, stop, seq)
                            for t, events in TRIPS.items() for seq, stop, dep in events]
    tables["stops"] = [(FEED, "a", None, "A", 21.30, -157.85, 0, None),
                       (FEED, "b", None, "B", 21.31, -157.86, 0, None),
                       (FEED, "b", None, "B", 21.31, -157.86, 0, None),
                       (FEED, "c", None, "C", None, None, 0, None)]
    return write_feed(spark, str(tmp_path_factory.mktemp("line")), tables)


def test_segment_statistics_and_lines(spark, line_dir):
    got = {(r.period, r.from_stop_id, r.to_stop_id):
           (r.median_headway, r.mean_headway, r.departures,
            None if r.geometry is None else [(p.lon, p.lat) for p in r.geometry],
            r.color_position)
           for r in jobs.segment_headways(spark, line_dir).collect()}
    ab = [(-157.85, 21.30), (-157.86, 21.31)]
    assert got == {
        ("AM", "a", "b"): (20, 20, 2, ab, 1.0),
        ("NT", "a", "b"): (20, 20, 2, ab, 1.0),
        ("AM", "b", "c"): (10, 10, 1, None, 0.0),
        ("NT", "b", "c"): (10, 10, 1, None, 0.0),
    }


def test_segments_follow_the_road(spark, line_dir, scratch_dir):
    """Of the passes from a to b, the one with the fewest steps on the first shape counts; b to c has none."""
    tables = rows()
    tables["trips"] = [(FEED, t, "r1", "S0", 0, shape, None, None) for t, shape in zip(TRIPS, ["x", "x", "w", None])]
    tables["shapes"] = [(FEED, "x", k, 21.0 + k, -157.0) for k in (9, 1, 2, 4, 5, 5)] + [(FEED, "w", 1, 20.0, -150.0)]
    stops = [("x", "a", 1), ("x", "a", 2), ("x", "b", 1), ("x", "b", 5), ("x", "b", 5), ("x", "c", 1), ("x", "c", None),
             ("w", "a", 1), ("w", "b", 2)]
    for name in ("stop_times", "stops", "calendar", "routes"):
        spark.read.parquet(f"{line_dir}/{name}.parquet").write.parquet(f"{scratch_dir}/in/{name}.parquet")
    for name in ("trips", "shapes"):
        spark.createDataFrame(tables[name], SCHEMAS[name]).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    spark.createDataFrame([(FEED, *s) for s in stops], SCHEMAS["shape_stops"]).write.parquet(
        f"{scratch_dir}/in/shape_stops.parquet")
    found = jobs.write_segment_maps(spark, scratch_dir + "/in", scratch_dir + "/maps")
    assert found.columns == ["feed_id", "period", "route_id", "direction_id", "from_stop_id", "to_stop_id",
                             "mean_headway", "color_position", "line"]
    assert {(r.period, r.from_stop_id, r.to_stop_id): (r.feed_id, r.mean_headway, r.color_position, r.line)
            for r in found.collect()} == {
        (period, *ends): (FEED, *values) for period in ("AM", "NT") for ends, values in {
            ("a", "b"): (20, 1.0, [(-157.0, 23.0), (-157.0, 25.0), (-157.0, 26.0)]), ("b", "c"): (10, 0.0, None)}.items()}


def test_segment_features_are_geojson_lines(spark, line_dir, scratch_dir):
    out = scratch_dir + "/features"
    jobs.write_segment_maps(spark, line_dir, out)
    features = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(features) == 4
    placed = [f for f in features if f["geometry"] is not None]
    assert {(f["properties"]["from_stop_id"], f["properties"]["to_stop_id"]) for f in placed} == {
        ("a", "b")}
    for f in placed:
        assert f["type"] == "Feature" and f["geometry"]["type"] == "LineString"
        assert f["geometry"]["coordinates"] == [[-157.85, 21.30], [-157.86, 21.31]]
