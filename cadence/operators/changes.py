"""What changes from one version of an agency's feed to the next: rows of every table, and names of services."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.versions import consecutive_versions, service_date_span
from cadence.sources.tables import SCHEMAS

#: The column by which each table's rows belong together.
ID_OF_TABLE = {"agency": "agency_id", "calendar": "service_id", "calendar_dates": "service_id", "routes": "route_id",
               "trips": "trip_id", "stop_times": "trip_id", "stops": "stop_id", "shapes": "shape_id", "shape_stops": "shape_id"}


def row_digests(table: DataFrame, name: str) -> DataFrame:
    """(feed_id, table_name, id, rows, digest, other): what tells the set of an id's distinct rows from any other set.

    Each distinct row adds two independent 64-bit hashes, so no set of rows is ever gathered in one place. Hashes move
    once, to their id, where repeated ones are dropped and the others added up.
    """
    columns = [f.name for f in SCHEMAS[name].fields if f.name != "feed_id"]
    # A hash passes over nulls, so where they stand is hashed as well.
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    hashed = table.select("feed_id", F.lit(name).alias("table_name"), F.col(ID_OF_TABLE[name]).alias("id"),
                          F.xxhash64(*columns, missing).alias("a"), F.xxhash64(F.lit(name), missing, *columns).alias("b")).repartition("feed_id", "id").distinct()
    total = lambda c: F.sum(F.col(c).cast("decimal(38, 0)"))
    return hashed.groupBy("feed_id", "table_name", "id").agg(
        F.struct(F.count(F.lit(1)).alias("rows"), total("a").alias("a"), total("b").alias("b")).alias("digest"))


def feed_version_changes(tables: dict[str, DataFrame], arrivals: DataFrame) -> DataFrame:
    """One row per table and id whose rows a version added, removed or changed against the version before it.

    Repeated rows and their order change nothing; a null id is an id like others.
    """
    digests = reduce(DataFrame.unionByName, [row_digests(table, name) for name, table in tables.items()])
    pairs = consecutive_versions(arrivals)
    key = ["agency_slug", "feed_id", "previous_feed_id", "table_name", "id"]
    # A version is the new one of one pair and the old one of the next.
    sides = pairs.select("*", F.explode(F.array(F.struct(F.col("feed_id").alias("side"), F.lit(True).alias("is_new")),
                                                F.struct(F.col("previous_feed_id").alias("side"), F.lit(False).alias("is_new")))).alias("_"))
    both = digests.withColumnRenamed("feed_id", "side").join(sides.select(*key[:3], "_.*"), "side")
    of = lambda new: F.max(F.when(F.col("is_new") == new, F.col("digest")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("new") != F.col("old"), "changed")
    return (both.groupBy(*key).agg(of(True).alias("new"), of(False).alias("old"))
            .select(*key, change.alias("change")).where(F.col("change").isNotNull()))


def match_renamed_services(arrivals: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, dates: DataFrame) -> DataFrame:
    """Pair the services of consecutive feed versions by the dates on which they run; their names play no part.

    Only dates that both versions cover count. The overlap of two services is the share of their dates on which both
    run. A pair is kept if neither service overlaps more with any other; services without a pair have a row alone.
    """
    span = service_date_span(calendar, calendar_dates)
    pairs = (consecutive_versions(arrivals).join(span, "feed_id")
             .join(span.select(F.col("feed_id").alias("previous_feed_id"), F.col("first_service_date").alias("_first"),
                               F.col("last_service_date").alias("_last")), "previous_feed_id")
             .select("agency_slug", "feed_id", "previous_feed_id", F.greatest("first_service_date", "_first").alias("_from"),
                     F.least("last_service_date", "_last").alias("_to")))
    version = ["agency_slug", "feed_id", "previous_feed_id"]

    def services(feed: str, name: str) -> DataFrame:
        own = dates.select(F.col("feed_id").alias(feed), F.col("service_id").alias(name), "service_date")
        return pairs.join(own, feed).where(F.col("service_date").between(F.col("_from"), F.col("_to"))).select(*version, name, "service_date")
    old, new = services("previous_feed_id", "old_service_id"), services("feed_id", "new_service_id")
    size = lambda rows, name: rows.groupBy(*version, name).agg(F.count(F.lit(1)).alias(f"_{name}"))
    sizes = size(old, "old_service_id"), size(new, "new_service_id")
    both = F.col("_both")
    overlaps = (old.join(new, [*version, "service_date"]).groupBy(*version, "old_service_id", "new_service_id")
                .agg(F.count(F.lit(1)).alias("_both")).join(sizes[0], [*version, "old_service_id"]).join(sizes[1], [*version, "new_service_id"])
                .withColumn("overlap", both / (F.col("_old_service_id") + F.col("_new_service_id") - both)))
    best = lambda name: F.max("overlap").over(Window.partitionBy(*version, name))
    matched = (overlaps.withColumn("_best_old", best("old_service_id")).withColumn("_best_new", best("new_service_id"))
               .where((F.col("overlap") == F.col("_best_old")) & (F.col("overlap") == F.col("_best_new")))
               .select(*version, "old_service_id", "new_service_id", "overlap"))
    alone = [rows.join(matched, [*version, name], "left_anti").select(*version, *[
        F.col(c) if c == name else F.lit(None).cast("string").alias(c) for c in ("old_service_id", "new_service_id")],
        F.lit(None).cast("double").alias("overlap")) for rows, name in zip(sizes, ("old_service_id", "new_service_id"))]
    return matched.unionByName(alone[0]).unionByName(alone[1])
