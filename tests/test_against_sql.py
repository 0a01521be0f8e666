"""Every job that has an SQL statement of its result returns exactly that SQL's rows.

Both the clean and the odd tables are checked.

The odd tables hold nulls, repeated rows and repeated keys; the small scale holds every kind of
dirt the timetables promise. Rows are compared as multisets, column names and order included.
"""

from __future__ import annotations

import os

import pytest

from cadence.plans import jobs
from cadence.plans import job_sql as ref
from oracle import assert_same

PAIRS = sorted(
    (name, getattr(ref, name.upper() + "_SQL"))
    for name in dir(jobs)
    if not name.startswith("_") and hasattr(ref, name.upper() + "_SQL")
)


def test_every_sql_has_a_job():
    sql_names = {n[:-4].lower() for n in dir(ref) if n.endswith("_SQL") and not n.startswith("_")}
    job_names = {n for n, _ in PAIRS}
    assert sql_names - job_names <= {"day_flag_services", "service_date_sets"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[n for n, _ in PAIRS])
def test_job_matches_sql(spark, data_root, folder, name, sql):
    tables = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, sql, tables)
