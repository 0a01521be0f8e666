"""Walks between stops against every pair of stops, near the pole and across the 180th meridian too."""

from __future__ import annotations

import math
import os
from cadence.plans import jobs


def brute_walks(rows, most):
    places = {}
    for r in rows:
        usable = None not in (r.stop_id, r.stop_lat, r.stop_lon) and (r.stop_lat, r.stop_lon) != (0, 0)
        if usable and not r.location_type and abs(r.stop_lat) <= 90 and abs(r.stop_lon) <= 180:
            places.setdefault(r.feed_id, {}).setdefault(r.stop_id, set()).add((math.radians(r.stop_lat), math.radians(r.stop_lon)))

    def metres(p, q):
        inner = math.sin((p[0] - q[0]) / 2) ** 2 + math.cos(p[0]) * math.cos(q[0]) * math.sin((p[1] - q[1]) / 2) ** 2
        return 2 * 6_371_000 * math.asin(min(1, math.sqrt(inner)))
    found = {}
    for feed, stops in places.items():
        for a in stops:
            for b in stops:
                apart = min(metres(p, q) for p in stops[a] for q in stops[b])
                if a != b and apart <= most:
                    found[feed, a, b] = apart
    return found


def assert_walks(frame, rows, most):
    want, got = brute_walks(rows, most), {(r[0], r[1], r[2]): r for r in frame.collect()}
    assert frame.count() == len(got) and set(got) == set(want)
    for key, apart in want.items():
        assert abs(got[key].distance_m - apart) < 1e-3
        assert got[key].walk_seconds in (math.ceil(apart - 1e-3), math.ceil(apart + 1e-3))
    return len(want)


def test_walks_match_every_pair(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        rows = spark.read.parquet(f"{tables}/stops.parquet").collect()
        assert assert_walks(jobs.walking_transfers(spark, tables), rows, 300) > 0
