"""Streams over the delivery log resume after a stop and end as one run over the whole log.

The log is split by receipt time into two drops of files: the stream runs over the first drop,
stops, and is restarted over the same folder once the second drop has landed.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadence.plans import job_sql
from cadence.sources.tables import FeedTables
from cadence.streaming import arrivals, stop_events
from oracle import assert_same


def _two_drops(spark, tables, folder):
    log = spark.read.parquet(os.path.join(tables, "feed_arrivals.parquet"))
    cut = log.approxQuantile("delivery_id", [0.5], 0.0)[0]
    log.where(F.col("delivery_id") <= cut).write.parquet(folder + "/drop=1")
    return lambda: log.where(F.col("delivery_id") > cut).write.parquet(folder + "/drop=2")


def test_current_versions_resume_across_drops(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    land_second = _two_drops(spark, tables, scratch_dir + "/log")
    work = scratch_dir + "/current"
    arrivals.maintain_current_versions(spark, scratch_dir + "/log/*/*.parquet", work)
    land_second()
    store = arrivals.maintain_current_versions(spark, scratch_dir + "/log/*/*.parquet", work)
    assert_same(store.read(), job_sql.CURRENT_FEED_VERSIONS_SQL, tables)


def test_distinct_archives_resume_across_drops(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    land_second = _two_drops(spark, tables, scratch_dir + "/log")
    work = scratch_dir + "/archives"
    arrivals.maintain_distinct_archives(spark, scratch_dir + "/log/*/*.parquet", work)
    land_second()
    store = arrivals.maintain_distinct_archives(spark, scratch_dir + "/log/*/*.parquet", work)
    assert_same(store.read(), job_sql.DISTINCT_FEED_ARCHIVES_SQL, tables)


def test_statistics_of_an_empty_folder_take_up_what_lands_later(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    events = spark.read.parquet(os.path.join(tables, "stop_times.parquet"))
    os.makedirs(scratch_dir + "/events")
    run = lambda: stop_events.maintain_route_stats(spark, FeedTables(spark, tables), scratch_dir + "/events", scratch_dir + "/stats")
    assert run().read().count() == 0 and run().read().count() == 0
    events.write.mode("append").parquet(scratch_dir + "/events")
    assert_same(run().read(), job_sql.STREAMED_ROUTE_STATS_SQL, tables)
