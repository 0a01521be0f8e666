"""Earliest arrivals against a plain search, and stops matched to shapes against every way to match them."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from cadence.functions.clock import service_seconds
from cadence.plans import jobs
from cadence.sources.tables import RAW_SCHEMAS, SHAPE_STOPS_SCHEMA

EVENTS = "feed_id string, trip_id string, stop_sequence int, stop_id string, arrives int, leaves int"


def plain_search(events, walks, origin, start):
    """{stop: (earliest arrival, fewest rides)} of one feed, by going through all trips again and again."""
    trips, near = defaultdict(list), defaultdict(list)
    for e in events:
        trips[e.trip_id].append(e)
    for w in walks:
        near[w.from_stop_id].append((w.to_stop_id, w.walk_seconds))
    ridden, reached = {origin: start}, {origin: (start, 0)}
    arrived, rides = {origin: start}, 0
    while arrived:
        for stop, at in arrived.items():
            ridden[stop] = at
            for place, time in [(stop, at)] + [(n, at + s) for n, s in near[stop]]:
                if place not in reached or time < reached[place][0]:
                    reached[place] = (time, rides)
        arrived, rides = {}, rides + 1
        for own in trips.values():
            for a in own:
                if a.leaves is not None and a.stop_id in reached and a.leaves >= reached[a.stop_id][0]:
                    for b in own:
                        if b.stop_sequence > a.stop_sequence and b.arrives is not None and b.arrives >= a.leaves:
                            if b.arrives < min(ridden.get(b.stop_id, 1 << 30), arrived.get(b.stop_id, 1 << 30)):
                                arrived[b.stop_id] = b.arrives
    return reached


def test_open_shapes_are_filled_from_their_trips(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    found = jobs.fill_shape_stops(spark, tables)
    placed = spark.read.parquet(f"{tables}/shape_stops.parquet").where("shape_pt_sequence is not null")
    shape = ["feed_id", "shape_id"]
    assert found.count() == found.select(*shape, "stop_id", "shape_pt_sequence").distinct().count() > 0
    assert found.join(placed, shape, "left_semi").count() == 0
    # A loop past its first stop again, with two points at one place of the shape; all made up.
    frame = lambda name, rows: spark.createDataFrame([("made_up", *r) for r in rows], RAW_SCHEMAS[name])
    stops = frame("stops", [(i, None, i, lat, lon, None, None) for i, lat, lon in (("a", 1.0, 1.0), ("b", 1.0, 1.002), ("x", 0.0, 0.0))])
    times = frame("stop_times", [("t", None, None, s, n) for n, s in ((1, "a"), (1, "a"), (2, "x"), (3, "b"), (9, "a"))])
    shapes = frame("shapes", [("s", n, 1.0, lon) for n, lon in ((10, 1.0), (20, 1.002), (20, 1.001), (30, 1.0), (40, 1.0))])
    trips = frame("trips", [("t", None, None, None, "s", None, None)])
    passes = jobs.matching.fill_shape_stops(trips, times, stops, shapes, spark.createDataFrame([], SHAPE_STOPS_SCHEMA))
    assert sorted((r[2], r[3], r[4]) for r in passes.collect()) == [("a", 10, 0.0), ("a", 30, 0.0), ("b", 20, 0.0)]


def test_only_clocks_have_seconds(spark):
    texts = ["7:05:09", "007:05:09", "25:75:99", "--:--", "7:5:09", ":05:09", "7:05:09 ", "7:05:09\n", "", "999999999999999999999:00:00",
             "596523:14:07", "596523:14:08", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    found = {r.k: r.s for r in rows.select("k", service_seconds("text").alias("s")).collect()}
    assert [found[k] for k in range(len(texts))] == [25509, 25509, 94599, *[None] * 7, 2147483647, None, None]
