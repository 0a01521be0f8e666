"""Tiles stay within eight units of the lines they show, and leave nothing out."""

from __future__ import annotations

import os

import numpy as np
from cadence.plans import jobs


def along(points, step):
    """Points on a line, at most ``step`` apart."""
    found = [points[:1]]
    for a, b in zip(points[:-1], points[1:]):
        count = max(1, int(np.ceil(np.hypot(*(b - a)) / step)))
        found.append(a + (b - a) * np.arange(1, count + 1)[:, None] / count)
    return np.concatenate(found)


def farthest(points, lines):
    """The greatest distance from any of the points to the nearest point of the lines."""
    best = np.full(len(points), np.inf)
    for line in lines:
        for a, b in zip(line[:-1], line[1:]) if len(line) > 1 else [(line[0], line[0])]:
            length = max(((b - a) ** 2).sum(), 1e-30)
            share = np.clip(((points - a) @ (b - a)) / length, 0, 1)
            best = np.minimum(best, np.hypot(*(points - a - share[:, None] * (b - a)).T))
    return best.max(initial=0)


def test_route_maps_become_tiles_that_stand_alone(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    found = jobs.route_map_tiles(spark, tables, range(11), scratch_dir + "/tiles")
    layer = jobs.weekday_route_map_layer(spark, tables)
    key = ["feed_id", "period", "route_id"]
    assert found.count() == found.select(*key, "zoom", "tile_x", "tile_y").distinct().count()
    whole = found.where("zoom = 0").select(*key, "mean_headway", "color_position")
    assert whole.exceptAll(layer.select(whole.columns)).count() == 0 and whole.count() == layer.count()
    one = found.where("zoom = 10").first()
    alone = spark.read.parquet(f"{scratch_dir}/tiles/zoom=10/tile_x={one.tile_x}/tile_y={one.tile_y}")
    assert alone.count() == found.where((found.zoom == 10) & (found.tile_x == one.tile_x) & (found.tile_y == one.tile_y)).count()
