"""Jobs whose exact output text is open: pattern ids and sketch-based estimates.

Pattern ids are checked against the date sets DuckDB computes: services share an id exactly when
their date sets are equal. Estimates are checked against the exact statistics they approximate,
within the accuracy each job promises.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from cadence.plans import jobs
from cadence.plans import job_sql
from oracle import duck_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_patterns_group_equal_date_sets(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = {(r.feed_id, r.service_id): (r.pattern_id, r.n_dates, r.first_date, r.last_date)
           for r in jobs.service_patterns(spark, tables).collect()}
    cols, rows = duck_rows(job_sql.SERVICE_DATE_SETS_SQL, tables)
    want = {(r[0], r[1]): r[2:] for r in rows}
    assert set(got) == set(want)
    ids_by_set = defaultdict(set)
    sets_by_id = defaultdict(set)
    for key, (pattern, n, first, last) in got.items():
        n_want, first_want, last_want, dates = want[key]
        assert (n, first, last) == (n_want, first_want, last_want), key
        ids_by_set[(key[0], tuple(dates))].add(pattern)
        sets_by_id[pattern].add((key[0], tuple(dates)))
    assert all(len(v) == 1 for v in ids_by_set.values())
    assert all(len(v) == 1 for v in sets_by_id.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_rank_is_near_the_middle(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    values = defaultdict(list)
    for r in jobs.weekday_period_headways(spark, tables).collect():
        values[(r.feed_id, r.period, r.route_id)].append(r.headway_min)
    got = jobs.approx_route_median_headway(spark, tables).collect()
    assert {(r.feed_id, r.period, r.route_id) for r in got} == set(values)
    for r in got:
        group = sorted(values[(r.feed_id, r.period, r.route_id)])
        n = len(group)
        assert r.departures == n
        slack = max(1, math.ceil(0.01 * n))
        middle = (n + 1) / 2
        ranks = [i + 1 for i, v in enumerate(group) if abs(v - r.approx_median) < 1e-9]
        assert ranks, (r, group[:5])
        assert min(abs(k - middle) for k in ranks) <= slack, (r, n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_stop_counts_are_close(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = {(r.feed_id, r.period, r.route_id): r.stop_count
             for r in jobs.weekday_route_stats(spark, tables).collect()}
    got = {(r.feed_id, r.period, r.route_id): r.approx_stop_count
           for r in jobs.approx_stops_per_route(spark, tables).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, v in got.items() if abs(v - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(got)
