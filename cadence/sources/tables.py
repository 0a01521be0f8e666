"""Raw timetable tables of many feeds, one Parquet table per GTFS file.

Every table carries ``feed_id`` first; all other values are the agencies' text as landed. A
``FeedTables`` is a lazy handle: a table is read only when a job asks for it, and Spark prunes the
columns and pushes filters down to the scan, so naming a table costs nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()

# Raw schemas: the columns each job may use, as landed. Ids and clocks stay text.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "agency": T.StructType([T.StructField(n, S) for n in (
        "feed_id", "agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang")]),
    "calendar": T.StructType(
        [T.StructField(n, S) for n in ("feed_id", "service_id", "operating_days",
                                       "events_and_status")]
        + [T.StructField(n, I) for n in ("monday", "tuesday", "wednesday", "thursday", "friday",
                                         "saturday", "sunday")]
        + [T.StructField("start_date", S), T.StructField("end_date", S)]),
    "calendar_dates": T.StructType([T.StructField("feed_id", S), T.StructField("service_id", S),
                                    T.StructField("date", S), T.StructField("exception_type", I)]),
    "routes": T.StructType([T.StructField("feed_id", S), T.StructField("route_id", S),
                            T.StructField("agency_id", S), T.StructField("route_short_name", S),
                            T.StructField("route_long_name", S), T.StructField("route_type", I)]),
    "trips": T.StructType([T.StructField("feed_id", S), T.StructField("trip_id", S),
                           T.StructField("route_id", S), T.StructField("service_id", S),
                           T.StructField("direction_id", I), T.StructField("shape_id", S),
                           T.StructField("trip_headsign", S), T.StructField("block_id", S)]),
    "stop_times": T.StructType([T.StructField("feed_id", S), T.StructField("trip_id", S),
                                T.StructField("arrival_time", S),
                                T.StructField("departure_time", S),
                                T.StructField("stop_id", S), T.StructField("stop_sequence", I)]),
    "stops": T.StructType([T.StructField("feed_id", S), T.StructField("stop_id", S),
                           T.StructField("stop_code", S), T.StructField("stop_name", S),
                           T.StructField("stop_lat", D), T.StructField("stop_lon", D),
                           T.StructField("location_type", I),
                           T.StructField("parent_station", S)]),
    "shapes": T.StructType([T.StructField("feed_id", S), T.StructField("shape_id", S),
                            T.StructField("shape_pt_sequence", I),
                            T.StructField("shape_pt_lat", D), T.StructField("shape_pt_lon", D)]),
}

TIMETABLE_TABLES = tuple(RAW_SCHEMAS)

FEED_ARRIVALS_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("feed_id", S),
    T.StructField("agency_slug", S), T.StructField("feed_version", S),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("archive_sha256", S), T.StructField("archive_bytes", T.LongType()),
    T.StructField("source_uri", S),
])


SHAPE_STOPS_SCHEMA = T.StructType([T.StructField("feed_id", S), T.StructField("shape_id", S),
                                   T.StructField("stop_id", S), T.StructField("shape_pt_sequence", I)])

SCHEMAS = RAW_SCHEMAS | {"feed_arrivals": FEED_ARRIVALS_SCHEMA, "shape_stops": SHAPE_STOPS_SCHEMA}


def conform(df: DataFrame, name: str) -> DataFrame:
    """The table's known columns by name; a column the file lacks is a typed null.

    Optional GTFS columns (such as the agency's ``operating_days`` and ``events_and_status``)
    may be absent from a feed's files. Present columns pass unchanged, so the projection costs
    nothing and the scan still reads only the columns a job uses.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    if all(f.name in present for f in schema.fields):
        return df
    cols = [F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return df.select(*cols, *[c for c in df.columns if c not in {f.name for f in schema.fields}])


def table_path(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name + ".parquet"


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Rows under ``path`` in the given schema; None if nothing was ever written there.

    The schema keeps partition values as they are: without it, folders ``feed_id=007`` and ``feed_id=7``
    would both be read as the number 7. Any other failure to read is an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass
class FeedTables:
    """Lazy access to the timetable tables under ``root`` (``<root>/<table>.parquet``)."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = conform(self.spark.read.parquet(table_path(self.root, name)),
                                        name)
        return self._cache[name]

    def table_or_empty(self, name: str) -> DataFrame:
        """The table, or one without rows if the folder doesn't hold it."""
        try:
            return self.table(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMAS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def feed_tables(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(spark, root)


class FeedSubset(FeedTables):
    """The same tables restricted to the feeds of ``feeds`` (a one-column DataFrame).

    The restriction is a semi join on ``feed_id``; on tables partitioned by feed it becomes
    partition pruning, so recomputing a few feeds reads only their files. The list of feeds is
    short beside any table, so it goes to every task and no table moves to be restricted.
    """

    def __init__(self, spark: SparkSession, root: str, feeds: DataFrame):
        super().__init__(spark, root)
        self._feeds = F.broadcast(feeds.select("feed_id").distinct())

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            full = conform(self.spark.read.parquet(table_path(self.root, name)), name)
            self._cache[name] = (full if name == "feed_arrivals"
                                 else full.join(self._feeds, "feed_id", "left_semi"))
        return self._cache[name]
