"""Typed landing: a landing stopped and resumed any number of times ends as one whole run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadence.sources import ingest
from cadence.sources.tables import FeedTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resumed_landing_equals_one_run(spark, data_root, scratch_dir):
    raw = FeedTables(spark, os.path.join(data_root, "sf0.001"))
    whole = ingest.ingest_feed_tables(spark, raw, scratch_dir + "/whole")

    root = scratch_dir + "/resumed"
    ingest.resume_ingest(spark, raw, root, batches=4, max_batches=1)
    landing = ingest.Landing(spark, root)
    after_first = landing.counts().select("feed_id").distinct().count()
    all_feeds = whole.select("feed_id").distinct().count()
    assert 0 < after_first < all_feeds

    # A stop in the middle of a write leaves files of an attempt that never reached the ledger;
    # they must stay invisible and the feed must be landed whole later.
    stray = (raw.stop_times.select("feed_id", "trip_id").limit(5)
             .withColumn("kept", F.lit(True)))
    stray.write.partitionBy("feed_id", "kept").parquet(root + "/checked/stop_times/attempt=stopped")

    ingest.resume_ingest(spark, raw, root, batches=4, max_batches=1)
    final = ingest.resume_ingest(spark, raw, root, batches=4)
    assert _rows(final) == _rows(whole)
    assert final.groupBy("feed_id", "table_name").count().where("count > 1").count() == 0

    typed_whole = ingest.Landing(spark, scratch_dir + "/whole").typed_table("stop_times")
    typed_resumed = landing.typed_table("stop_times")
    assert typed_resumed.count() == typed_whole.count()


def test_counts_add_up_and_ids_stay_text(spark, data_root, scratch_dir):
    raw = FeedTables(spark, os.path.join(data_root, "odd"))
    counts = ingest.ingest_feed_tables(spark, raw, scratch_dir + "/odd")
    assert counts.where("rows_kept + rows_quarantined != rows_read").count() == 0
    landed = ingest.Landing(spark, scratch_dir + "/odd").typed_table("stops")
    raw_ids = {r.stop_id for r in raw.stops.where("stop_id IS NOT NULL").select("stop_id").collect()}
    assert {r.stop_id for r in landed.select("stop_id").collect()} <= raw_ids


def test_typed_and_quarantined_rows_come_from_one_write(spark, data_root, scratch_dir):
    raw = FeedTables(spark, os.path.join(data_root, "odd"))
    root = scratch_dir + "/one_pass"
    counts = ingest.ingest_feed_tables(spark, raw, root)
    landing = ingest.Landing(spark, root)
    per_table = {r.table_name: (r.kept, r.bad) for r in counts.groupBy("table_name").agg(
        F.sum("rows_kept").alias("kept"), F.sum("rows_quarantined").alias("bad")).collect()}
    times = landing.typed_table("stop_times")
    assert dict(times.dtypes)["departure_seconds"] == "int"
    assert times.count() == per_table["stop_times"][0]
    bad = landing.quarantine_table("stop_times")
    assert bad.count() == per_table["stop_times"][1]
    assert bad.where("reason IS NULL").count() == 0
    assert dict(bad.dtypes)["departure_time"] == "string"
    assert dict(landing.typed_table("calendar").dtypes)["start_date"] == "date"


def test_small_tables_are_written_by_many_tasks(spark, scratch_dir):
    raw = FeedTables(spark, scratch_dir + "/raw")
    rows = spark.range(40).select(F.format_string("feed %d", "id").alias("feed_id"), F.lit("r").alias("route_id"))
    rows.write.parquet(raw.root + "/routes.parquet")
    landing = ingest.Landing(spark, scratch_dir + "/spread")
    attempt = landing.land(raw, tables=("routes",))
    files = spark.read.parquet(f"{landing.root}/checked/routes/attempt={attempt}").inputFiles()
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
