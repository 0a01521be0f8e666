"""Land raw feed tables as typed, validated tables, and resume a landing cut off midway.

Layout under the landing root::

    checked/<table>/attempt=<id>/feed_id=<feed>/kept=<bool>/part-*.parquet   every row read
    counts/attempt=<id>/part-*.parquet                                       rows read / kept / quarantined
    ledger/part-*.parquet                                                    (feed_id, attempt) finished

Each table is read, validated and written in one pass. A kept row carries its typed columns; a
quarantined row carries its raw values (in ``raw``) and the first ``reason`` that excludes it.
The ``kept`` partition splits the two, so the typed table and the quarantine each read only
their own files.

A feed is visible only through the ledger: readers keep the rows of each feed's newest finished
attempt. Landing a feed again writes a new attempt and a new ledger line, which replaces the
feed's partition for every reader; a landing stopped halfway leaves an attempt no ledger line
names, which no reader sees. Nothing is ever deleted or overwritten, so a stop at any point is
safe and a restart simply lands the unfinished feeds again.

Columns are bound by name, never by position, and cast with ``try_cast`` so a bad value becomes a
quarantine reason instead of a failed job. Ids stay text exactly as given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.clock import gtfs_date, strict_seconds
from cadence.sources.tables import RAW_SCHEMAS, TIMETABLE_TABLES, FeedTables, read_if_there

# Columns that must be present for a row to be usable, per table.
REQUIRED = {
    "agency": (),
    "calendar": ("service_id",),
    "calendar_dates": ("service_id", "date", "exception_type"),
    "routes": ("route_id",),
    "trips": ("trip_id", "route_id", "service_id"),
    "stop_times": ("trip_id", "stop_id", "stop_sequence"),
    "stops": ("stop_id",),
    "shapes": ("shape_id", "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"),
}
DATE_COLUMNS = {"calendar": ("start_date", "end_date"), "calendar_dates": ("date",)}
CLOCK_COLUMNS = {"stop_times": ("arrival_time", "departure_time")}

# Tables with a few rows for each feed: writing them is opening a file for each feed, which all tasks share.
FEW_ROWS_A_FEED = ("agency", "calendar", "calendar_dates", "routes")

COUNT_COLUMNS = ("feed_id", "table_name", "rows_read", "rows_kept", "rows_quarantined")
COUNT_SCHEMA = ("feed_id string, table_name string, rows_read long, rows_kept long, rows_quarantined long, "
                "attempt string")
LEDGER_SCHEMA = "feed_id string, attempt string, finished_at timestamp"

def _bound(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns by name, cast to the raw schema; absent columns are null."""
    present = set(df.columns)
    cols = []
    for f in RAW_SCHEMAS[table].fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.try_cast(f.dataType).alias(f.name) if f.name in present
                    else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def validate(df: DataFrame, table: str) -> DataFrame:
    """Bound rows with ``_reason``: null for a usable row, else the first problem found."""
    bound = _bound(df, table)
    checks = []
    for c in REQUIRED[table]:
        checks.append((F.col(c).isNull(), f"missing_{c}"))
    for c in DATE_COLUMNS.get(table, ()):
        checks.append((F.col(c).isNotNull() & gtfs_date(c).isNull(), f"bad_date_{c}"))
    if table == "calendar_dates":
        checks.append((F.col("exception_type").isNotNull()
                       & ~F.col("exception_type").isin(1, 2), "bad_exception_type"))
    for c in CLOCK_COLUMNS.get(table, ()):
        checks.append((F.col(c).isNotNull() & strict_seconds(c).isNull(), f"bad_clock_{c}"))
    reason = None
    for cond, name in checks:
        reason = F.when(cond, name) if reason is None else reason.when(cond, name)
    reason = F.lit(None).cast("string") if reason is None else reason
    return bound.withColumn("_reason", reason)


def _typed_columns(table: str) -> list:
    cols = []
    for f in RAW_SCHEMAS[table].fields:
        if f.name in DATE_COLUMNS.get(table, ()):
            cols.append(gtfs_date(f.name).alias(f.name))
        elif f.name in CLOCK_COLUMNS.get(table, ()):
            cols.append(strict_seconds(f.name).alias(f.name.replace("_time", "_seconds")))
        else:
            cols.append(F.col(f.name))
    return cols


def typed_names(table: str) -> list[str]:
    """Column names of the typed table: clocks become ``*_seconds``."""
    return [f.name.replace("_time", "_seconds") if f.name in CLOCK_COLUMNS.get(table, ())
            else f.name for f in RAW_SCHEMAS[table].fields]


def checked(validated: DataFrame, table: str) -> DataFrame:
    """Every validated row once: typed columns, ``raw`` values when quarantined, ``reason``, ``kept``.

    Typed values of a quarantined row are left null and its raw values kept in ``raw``; a kept
    row has a null ``raw``. ``feed_id`` stays a top-level column for partitioning.
    """
    bad = F.col("_reason").isNotNull()
    raw_fields = [f.name for f in RAW_SCHEMAS[table].fields if f.name != "feed_id"]
    typed_cols = [F.when(~bad, c).alias(n) if n != "feed_id" else F.col("feed_id")
                  for c, n in zip(_typed_columns(table), typed_names(table))]
    return validated.select(*typed_cols,
                            F.when(bad, F.struct(*raw_fields)).alias("raw"),
                            F.col("_reason").alias("reason"),
                            (~bad).alias("kept"))


class Landing:
    """A landing root: where typed tables, quarantine, counts and the ledger live."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _checked_schema(self, table: str) -> T.StructType:
        """Columns of a table's checked rows as written, with the partition values as text and boolean."""
        empty = self.spark.createDataFrame([], RAW_SCHEMAS[table])
        return T.StructType([*checked(validate(empty, table), table).schema.fields,
                             T.StructField("attempt", T.StringType())])

    def ledger(self) -> DataFrame | None:
        """(feed_id, attempt) of each finished feed's newest attempt."""
        log = read_if_there(self.spark, self.root + "/ledger", LEDGER_SCHEMA)
        if log is None:
            return None
        newest = log.groupBy("feed_id").agg(F.max(F.struct("finished_at", "attempt"))
                                            .alias("_n"))
        return newest.select("feed_id", F.col("_n.attempt").alias("attempt"))

    def finished(self, df: DataFrame | None) -> DataFrame | None:
        led = self.ledger()
        if df is None or led is None:
            return None
        return df.join(led, ["feed_id", "attempt"], "left_semi").drop("attempt")

    def _checked(self, table: str) -> DataFrame | None:
        return self.finished(read_if_there(self.spark, f"{self.root}/checked/{table}", self._checked_schema(table)))

    def typed_table(self, table: str) -> DataFrame | None:
        """Kept rows of every finished feed, typed."""
        rows = self._checked(table)
        return None if rows is None else rows.where(F.col("kept")).select(*typed_names(table))

    def quarantine_table(self, table: str) -> DataFrame | None:
        """Quarantined rows of every finished feed: raw values and the reason."""
        rows = self._checked(table)
        return None if rows is None else (rows.where(~F.col("kept"))
                                          .select("feed_id", "raw.*", "reason"))

    def counts(self) -> DataFrame | None:
        got = self.finished(read_if_there(self.spark, self.root + "/counts", COUNT_SCHEMA))
        return None if got is None else got.select(*COUNT_COLUMNS)

    def land(self, raw: FeedTables, feeds: DataFrame | None = None,
             tables=TIMETABLE_TABLES) -> str:
        """Land ``feeds`` (all when None) of every table as one new attempt; returns its id.

        Each table is validated once per write; the counts come from the written files, so they
        describe exactly what landed.
        """
        # A leading letter keeps the id text when folder names are read back as partition values.
        attempt = "a" + uuid.uuid4().hex
        for table in tables:
            src = raw.table(table)
            if feeds is not None:
                src = src.join(feeds, "feed_id", "left_semi")
            rows = checked(validate(src, table), table)
            dealt = (rows.repartition(self.spark.sparkContext.defaultParallelism, "feed_id", "kept")
                     if table in FEW_ROWS_A_FEED else rows.hint("rebalance", "feed_id", "kept"))
            (dealt.write.mode("errorifexists")
             .partitionBy("feed_id", "kept")
             .parquet(f"{self.root}/checked/{table}/attempt={attempt}"))
        counts = None
        for table in tables:
            both = (self._per_feed(table, attempt)
                    .select("feed_id", F.lit(table).alias("table_name"), "rows_kept",
                            "rows_quarantined"))
            counts = both if counts is None else counts.unionByName(both)
        counts = counts.select("feed_id", "table_name",
                               (F.col("rows_kept") + F.col("rows_quarantined")).alias("rows_read"),
                               "rows_kept", "rows_quarantined")
        counts.write.mode("errorifexists").parquet(f"{self.root}/counts/attempt={attempt}")
        landed = (self.spark.read.parquet(f"{self.root}/counts/attempt={attempt}")
                  .select("feed_id").distinct())
        if feeds is not None:
            landed = landed.unionByName(feeds.select("feed_id")).distinct()
        (landed.withColumn("attempt", F.lit(attempt))
         .withColumn("finished_at", F.current_timestamp())
         .write.mode("append").parquet(self.root + "/ledger"))
        return attempt

    def _per_feed(self, table: str, attempt: str) -> DataFrame:
        """(feed_id, rows_kept, rows_quarantined) of one attempt's written files."""
        rows = self.spark.read.schema(self._checked_schema(table)).parquet(
            f"{self.root}/checked/{table}/attempt={attempt}")
        return (rows.groupBy("feed_id")
                .agg(F.count(F.when(F.col("kept"), 1)).alias("rows_kept"),
                     F.count(F.when(~F.col("kept"), 1)).alias("rows_quarantined")))


def ingest_feed_tables(spark: SparkSession, raw: FeedTables, root: str) -> DataFrame:
    """Land every feed of ``raw`` under ``root``; returns rows read, kept and quarantined."""
    landing = Landing(spark, root)
    landing.land(raw)
    return landing.counts()


def first_deliveries(arrivals: DataFrame) -> DataFrame:
    """(feed_id, first_received_at) of every delivered feed."""
    return arrivals.groupBy("feed_id").agg(F.min("received_at").alias("first_received_at"))


def delivery_batches(firsts: DataFrame, batches: int) -> DataFrame:
    """(feed_id, first_received_at, batch): feeds cut into ``batches`` runs of first delivery.

    Batch bounds are quantiles of the first-delivery time, taken with a distributed sketch, so
    only ``batches - 1`` bounds ever reach the driver however many feeds there are. Batch 0
    holds the earliest deliveries.
    """
    epoch = F.unix_micros("first_received_at").cast("double")
    cuts = [i / batches for i in range(1, batches)]
    bounds = sorted(set(firsts.select(epoch.alias("_t")).approxQuantile("_t", cuts, 0.001)))
    batch = F.lit(0)
    for b in bounds:
        batch = batch + F.when(epoch > b, 1).otherwise(0)
    return firsts.withColumn("batch", batch)


def resume_ingest(spark: SparkSession, raw: FeedTables, root: str, batches: int = 4,
                  max_batches: int | None = None) -> DataFrame | None:
    """Land delivered feeds in order of first delivery, skipping feeds already finished.

    Feeds are cut into ``batches`` runs of first-delivery time; each run is one landing attempt,
    recorded in the ledger when done, so the job can be stopped at any point and started again
    with the same ``root``. The loop runs a fixed number of times whatever the feed count, and
    every run is a distributed landing of all its feeds. ``max_batches`` stops after that many
    attempts in this run (the rest wait for the next run).
    """
    landing = Landing(spark, root)
    firsts = first_deliveries(raw.feed_arrivals)
    planned = delivery_batches(firsts, batches).cache()
    done = 0
    for b in range(batches):
        if max_batches is not None and done >= max_batches:
            break
        todo = planned.where(F.col("batch") == b).select("feed_id")
        led = landing.ledger()
        if led is not None:
            todo = todo.join(led.select("feed_id"), "feed_id", "left_anti")
        todo = todo.cache()
        if todo.isEmpty():
            todo.unpersist()
            continue
        landing.land(raw, todo)
        todo.unpersist()
        done += 1
    planned.unpersist()
    counts = landing.counts()
    if counts is None:
        return None
    return counts.join(firsts.select("feed_id"), "feed_id", "left_semi")
