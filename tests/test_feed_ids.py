"""Feed ids stay text wherever tables are written by feed, and stopped jobs go on where they were.

The feeds are copies of the hand-sized timetable named ``007`` and ``7``, made up to catch ids read as numbers.
"""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cadence.functions.clock import service_seconds
from cadence.functions.status import status_passes
from cadence.plans import jobs, refresh
from cadence.sources import ingest
from cadence.sources.tables import FEED_ARRIVALS_SCHEMA, RAW_SCHEMAS, FeedTables, read_if_there
from cadence.streaming import stop_events
from feed_fixture import rows

FEEDS = ("007", "7")


@pytest.fixture(scope="module")
def two_feeds(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("feeds"))
    for table, schema in RAW_SCHEMAS.items():
        found = [row for feed in FEEDS for row in rows(feed).get(table, [])]
        # Feed 7 lacks route A, so that merged feeds would show.
        found = [r for r in found if not (table == "routes" and r[0] == "7" and r[3] == "A")]
        spark.createDataFrame(found, schema).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_landed_feeds_stay_apart(spark, two_feeds, scratch_dir):
    counts = ingest.ingest_feed_tables(spark, FeedTables(spark, two_feeds), scratch_dir)
    assert dict(counts.dtypes)["feed_id"] == "string"
    assert {(r.feed_id, r.rows_read) for r in counts.where("table_name = 'routes'").collect()} == {("007", 5), ("7", 4)}
    typed = ingest.Landing(spark, scratch_dir).typed_table("stop_times")
    assert {r.feed_id for r in typed.select("feed_id").distinct().collect()} == set(FEEDS)


def test_streamed_statistics_equal_one_run_over_three_batches(spark, two_feeds, scratch_dir):
    events = spark.read.parquet(two_feeds + "/stop_times.parquet")
    drops = [events.where("trip_id like 'r2_S5%'"), events.where("trip_id like 'r1_%'"),
             events.where("trip_id not like 'r2_S5%' and trip_id not like 'r1_%'")]
    for k, drop in enumerate(drops):  # the first holds no weekday event
        drop.coalesce(1).write.parquet(f"{scratch_dir}/log/drop={k}")
        store = stop_events.maintain_route_stats(spark, FeedTables(spark, two_feeds), scratch_dir + "/log/*/*.parquet",
                                                 scratch_dir + "/work", max_files_per_trigger=1)
        assert k or store.read().count() == 0
    assert _sorted(store.read()) == _sorted(jobs.weekday_route_stats(spark, two_feeds))


def test_refresh_goes_on_after_a_stop_and_drops_superseded_feeds(spark, two_feeds, scratch_dir, monkeypatch):
    at = datetime(2024, 1, 1)
    line = lambda n, feed, agency, version: (n, feed, agency, version, at, at, f"sha{feed}", 1, "uri")
    log = [line(1, "007", "north", "20240101"), line(2, "7", "south", "20240101")]
    spark.createDataFrame(log, FEED_ARRIVALS_SCHEMA).write.parquet(scratch_dir + "/log/drop=1")
    run = lambda: refresh.refresh_route_stats(spark, two_feeds, scratch_dir + "/log/*/*.parquet", scratch_dir + "/work", groups=16)
    computed, real = [], refresh.FeedSubset

    def counting(spark, folder, feeds):
        computed.extend(r.feed_id for r in feeds.collect())
        if len(computed) == 2:
            raise RuntimeError("stopped midway")
        return real(spark, folder, feeds)

    monkeypatch.setattr(refresh, "FeedSubset", counting)
    with pytest.raises(Exception, match="stopped midway"):
        run()
    stats = jobs.weekday_route_stats(spark, two_feeds)
    assert _sorted(run().read()) == _sorted(stats)
    assert sorted(computed) == sorted([*FEEDS, computed[1]])  # only the interrupted feed came twice
    spark.createDataFrame([line(3, "7", "north", "20240201")], FEED_ARRIVALS_SCHEMA).write.parquet(scratch_dir + "/log/drop=2")
    assert _sorted(run().read()) == _sorted(stats.where("feed_id = '7'"))
    assert len(computed) == 3


def test_a_list_is_checked_in_feeds_without_weekday_service(spark, two_feeds, tmp_path):
    folder = str(tmp_path)
    for table in RAW_SCHEMAS:
        frame = spark.read.parquet(f"{two_feeds}/{table}.parquet")
        frame.where("feed_id = '7'" if table != "routes" else "true").write.parquet(f"{folder}/{table}.parquet")
    found = jobs.route_list_coverage(spark, folder, ["A", "none"]).where("feed_id = '007'")
    assert _sorted(found) == [("007", "A", "listed_without_data", 1), ("007", "none", "listed_without_data", 2)]


def test_quarantined_stop_times_are_written(spark, two_feeds, scratch_dir):
    returned = jobs.quarantine_stop_times(spark, two_feeds, scratch_dir + "/side")
    assert returned.count() > 0 and _sorted(returned) == _sorted(spark.read.parquet(scratch_dir + "/side"))


def test_report_files_keep_padding_quotes_and_order(spark, two_feeds, tmp_path):
    folder = str(tmp_path / "tables")
    name = F.when(F.col("route_short_name") == "A", F.lit(' A "x", ')).otherwise(F.col("route_short_name"))
    for table in RAW_SCHEMAS:
        frame = spark.read.parquet(f"{two_feeds}/{table}.parquet")
        (frame.withColumn("route_short_name", name) if table == "routes" else frame).write.parquet(f"{folder}/{table}.parquet")
    out = str(tmp_path / "routes")
    found = jobs.write_route_report(spark, folder, out, route_list=["2", "1", ' A "x", ']).where("feed_id = '007'")
    records = [r.record for r in found.orderBy("record_no").collect()]
    assert [r.record_no for r in found.orderBy("record_no").collect()] == [1, 2, 3]
    assert records[0].startswith('"Route","EM Median Headways (Min)","AM Median Headways (Min)"') and len(records) == 3
    assert records[1].startswith('"1",') and records[2].startswith('" A ""x"", ",NA,')
    assert len([f for f in os.listdir(out + "/feed_id=007") if f.startswith("part-")]) == 1
    stops = [r.record for r in jobs.write_stop_report(spark, folder, str(tmp_path / "stops")).where("feed_id = '7'").collect()]
    assert sum(r.startswith('"Route","Direction","Stop ID",') for r in stops) == 1
    assert len(stops) == 1 + jobs.weekday_stop_report(spark, folder).where("feed_id = '7'").count()


def test_landing_and_maps_write_few_files_per_feed(spark, two_feeds, tmp_path):
    ingest.ingest_feed_tables(spark, FeedTables(spark, two_feeds), str(tmp_path / "landed"))
    jobs.write_map_layers(spark, two_feeds, str(tmp_path / "maps"))
    for root in ("landed/checked", "maps"):
        for folder, _, files in os.walk(tmp_path / root):
            assert sum(f.startswith("part-") for f in files) <= 2, folder


def test_clocks_words_and_missing_tables(spark, tmp_path):
    clocks = spark.createDataFrame([("0000000007:05:00",), ("7:05:00",), ("99999999999999999999:00:00",), ("7:5:00",)], "t string")
    assert [r[0] for r in clocks.select(service_seconds("t")).collect()] == [25500, 25500, None, None]
    words = spark.createDataFrame([("school on",), ("éon",), ("on2",), ("(on)",)], "s string")
    assert [r[0] for r in words.select(status_passes(F.col("s"), "word")).collect()] == [True, False, False, True]
    assert read_if_there(spark, str(tmp_path / "nothing"), "a long") is None
    (tmp_path / "broken.parquet").write_text("not a table, made up for the test")
    with pytest.raises(Exception, match="broken"):
        read_if_there(spark, str(tmp_path / "broken.parquet"), "a long").collect()
