"""Stored JSON trip lists: decoding, choosing the current list, writing lists back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.functions.columns import format_hhmm, parse_hhmm, ts_lit
from voltaplan.session import lasting_table
from voltaplan.sources.keyed import KeyedTable

TRIP_SCHEMA = ("struct<day: string, away_start: string, away_end: string, "
               "distance_km: double, trip_kwh: double, supercharge_kwh: double, "
               "max_soc_pct: double>")

TRIP_FIELDS = ["day", "away_start", "away_end", "distance_km", "trip_kwh", "supercharge_kwh",
               "max_soc_pct"]

DECODED_COLUMNS = ["list_id", "vehicle_id", "written_at", "trip_seq", "day", "start_min",
                   "end_min", "distance_km", "trip_kwh", "supercharge_kwh", "max_soc_pct",
                   "error"]


def parsed_trips(body: str = "body") -> Column:
    """The trip array of a stored list, NULL when the body is not a JSON array.

    An element that is no trip object stays as a trip without values.
    """
    elements = F.when(F.col(body).rlike(r"^\s*\["), F.from_json(F.col(body), "array<string>"))
    return F.transform(elements, lambda e: F.from_json(e, TRIP_SCHEMA))


def decode_trip_lists(trip_lists: DataFrame) -> DataFrame:
    """One typed row per trip in list order, or one error row per unreadable list."""
    arr = parsed_trips()
    positions = (F.when(arr.isNull(), F.array(F.lit(-1)))
                 .when(F.size(arr) == 0, F.array().cast("array<int>"))
                 .otherwise(F.sequence(F.lit(0), F.size(arr) - 1)))
    staged = trip_lists.select("list_id", "vehicle_id", "written_at", arr.alias("_arr"),
                               F.explode(positions).alias("_pos"))
    t = F.when(F.col("_pos") >= 0, F.try_element_at(F.col("_arr"), F.col("_pos") + 1))
    bad = F.col("_pos") < 0
    return staged.select(
        "list_id", "vehicle_id", "written_at",
        F.when(~bad, F.col("_pos")).cast("int").alias("trip_seq"),
        t["day"].alias("day"),
        parse_hhmm(t["away_start"]).alias("start_min"),
        parse_hhmm(t["away_end"]).alias("end_min"),
        t["distance_km"].cast("int").alias("distance_km"), t["trip_kwh"].alias("trip_kwh"),
        t["supercharge_kwh"].alias("supercharge_kwh"), t["max_soc_pct"].alias("max_soc_pct"),
        F.when(bad, F.lit("body is not a JSON trip array")).alias("error"))


def current_lists(trip_lists: DataFrame, as_of: datetime) -> DataFrame:
    """Each vehicle's newest list written at or before ``as_of`` (ties: larger list_id).

    ``decodable`` tells whether that list parses; an unreadable newest list means
    the vehicle has no trips, not that an older list is used.
    """
    t = trip_lists.filter(F.col("written_at") <= ts_lit(as_of))
    best = t.groupBy("vehicle_id").agg(
        F.max_by(F.struct("list_id", "written_at", "body"),
                 F.struct("written_at", "list_id")).alias("r"))
    out = best.select("vehicle_id", "r.list_id", "r.written_at", "r.body")
    return out.withColumn("decodable", parsed_trips().isNotNull())


def current_trips(trip_lists: DataFrame, as_of: datetime) -> DataFrame:
    """Decoded trips of each vehicle's current list."""
    lists = current_lists(trip_lists, as_of).filter("decodable").drop("decodable")
    return decode_trip_lists(lists).filter(F.col("error").isNull()).drop("error")


# Lists that this library stores count after landed ones written at the same instant.
STORED_LIST_ID = (1 << 63) - 1


def stored_lists(spark: SparkSession, base: str) -> KeyedTable:
    """The lasting table of trip lists, one per vehicle, that the jobs write."""
    return KeyedTable(spark, lasting_table(spark, base, "trip_lists"), "vehicle_id")


def store_lists(spark: SparkSession, base: str, lists: DataFrame, as_of: datetime) -> DataFrame:
    """Replace the stored list of every vehicle in ``lists`` and return these lists as stored.

    Vehicles that are not in ``lists`` keep theirs.
    """
    table = stored_lists(spark, base)
    table.update(lists.select("vehicle_id", F.lit(STORED_LIST_ID).alias("list_id"),
                              ts_lit(as_of).alias("written_at"), "n_trips", "body"))
    return table.read().join(lists.select("vehicle_id"), "vehicle_id", "left_semi")


def lists_to_plan_with(spark: SparkSession, base: str, landed: DataFrame) -> DataFrame:
    """Landed trip lists together with the stored ones."""
    stored = stored_lists(spark, base).read()
    return landed if stored is None else landed.unionByName(stored.select(*landed.columns))


def encode_trip_list(trips: DataFrame) -> DataFrame:
    """One compact JSON array per vehicle, trips in trip_seq order, NULLs as JSON null."""
    item = F.struct(
        F.col("trip_seq"),
        F.struct(F.col("day"),
                 F.when(F.col("start_min").isNotNull(), format_hhmm("start_min")).alias("away_start"),
                 F.when(F.col("end_min").isNotNull(), format_hhmm("end_min")).alias("away_end"),
                 "distance_km", "trip_kwh", "supercharge_kwh", "max_soc_pct").alias("t"))
    grouped = trips.groupBy("vehicle_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    items = F.transform(F.col("_items"), lambda x: x["t"])
    return grouped.select("vehicle_id", F.size(items).cast("int").alias("n_trips"),
                          F.to_json(items, {"ignoreNullFields": "false"}).alias("body"))
