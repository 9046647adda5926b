"""Weekly trips against the 15-minute timeline: availability, departures, energy, bounds.

A vehicle's trip list is small and already arrives as one row, so the per-slot
questions (is the slot blocked, which ceiling applies, what is debited) are
answered with array functions over that vehicle's own trips, next to its slots.
Departure matching is an equality lookup against a per-timeline table of at most
a few hundred rows. No step pairs trips with trips or slots with trips.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import fraction, minute_of_day, to_local, ts_lit, weekday_lower, \
    floor_slot
from voltaplan.functions.frames import broadcast_if_small
from voltaplan.operators.telemetry import (driving_efficiency, latest_positions,
                                           vehicles_at_home)
from voltaplan.session import prepare
from voltaplan.sources.tables import Tables
from voltaplan.sources.trip_lists import current_lists, current_trips, decode_trip_lists, \
    encode_trip_list, store_lists

# ---------------------------------------------------------------- timelines

def slot_calendar(slot_ts: Column) -> tuple[Column, Column]:
    local = to_local(slot_ts, config.PLANNER_TZ)
    return weekday_lower(local), minute_of_day(local)


def first_slot_lookup(timeline: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., weekday, minute) -> the first slot_idx with that local weekday and minute."""
    k = (keys or []) + ["weekday", "minute"]
    return timeline.groupBy(*k).agg(F.min("slot_idx").alias("first_idx"))


# ---------------------------------------------------------------- trip rows

def match_departures(trips: DataFrame, lookup: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Attach dep_idx and end_idx: first slot whose weekday and minute equal the trip's."""
    k = keys or []
    day = F.lower(F.col("day"))
    dep = lookup.select(*k, F.col("weekday").alias("_wd"), F.col("minute").alias("start_min"),
                        F.col("first_idx").alias("dep_idx"))
    end = lookup.select(*k, F.col("weekday").alias("_wd"), F.col("minute").alias("end_min"),
                        F.col("first_idx").alias("end_idx"))
    t = trips.withColumn("_wd", day)
    t = t.join(broadcast_if_small(dep), k + ["_wd", "start_min"], "left")
    t = t.join(broadcast_if_small(end), k + ["_wd", "end_min"], "left")
    return t.drop("_wd").withColumn("unmatched", F.col("dep_idx").isNull())


def with_previous_return(trips: DataFrame, key: list[str] | None = None) -> DataFrame:
    """prev_end_idx: latest first-return slot of any trip of the vehicle before the departure.

    Returns and departures are put on one ordered axis per vehicle and a running
    maximum over strictly earlier slots gives the answer for every departure at once.
    """
    k = key or ["vehicle_id"]
    ends = trips.filter(F.col("end_idx").isNotNull()).select(
        *k, F.col("end_idx").alias("_idx"), F.lit(True).alias("_is_end"),
        F.lit(None).cast("int").alias("trip_seq"))
    deps = trips.filter(F.col("dep_idx").isNotNull()).select(
        *k, F.col("dep_idx").alias("_idx"), F.lit(False).alias("_is_end"), "trip_seq")
    w = Window.partitionBy(*k).orderBy("_idx").rangeBetween(Window.unboundedPreceding, -1)
    axis = ends.unionByName(deps).withColumn(
        "prev_end_idx", F.coalesce(F.max(F.when(F.col("_is_end"), F.col("_idx"))).over(w),
                                   F.lit(0)))
    prev = axis.filter(~F.col("_is_end")).select(*k, "trip_seq", "prev_end_idx")
    return trips.join(prev, k + ["trip_seq"], "left")


def trip_energy(trips: DataFrame, drives: DataFrame, vehicles: DataFrame) -> DataFrame:
    """need_kwh: the energy tag, else distance x kWh/km, minus free supercharging."""
    eff = driving_efficiency(drives, vehicles).select("vehicle_id", "kwh_per_km")
    t = trips.join(eff, "vehicle_id", "left").withColumn(
        "kwh_per_km", F.coalesce(F.col("kwh_per_km"), F.lit(config.FALLBACK_KWH_PER_KM)))
    need = (F.coalesce(F.col("trip_kwh"), F.col("distance_km") * F.col("kwh_per_km"))
            - F.coalesce(F.col("supercharge_kwh"), F.lit(0.0)))
    return t.withColumn("need_kwh", need)


def dated_trip_slots(trips: DataFrame, as_of: datetime, slots: int = 7 * 96) -> DataFrame:
    """Availability and trip energy of every slot, from trips with real start and end instants.

    Unlike weekly matching, this covers trips overnight, over several days and off the slot grid.
    ``trips`` has ``start_ts``, ``end_ts``, ``need_kwh`` and ``supercharge_kwh``. A trip takes its
    whole energy in the slot where it starts, and none if it started before the first slot.
    """
    origin = F.unix_seconds(floor_slot(ts_lit(as_of)))
    start, end = F.unix_seconds("start_ts") - origin, F.unix_seconds("end_ts") - origin
    departs = F.floor(start / config.SLOT_SECONDS)
    last = F.greatest(F.ceil(end / config.SLOT_SECONDS) - 1, departs)
    low, high = F.greatest(departs, F.lit(0)), F.least(last, F.lit(slots - 1))
    touched = trips.withColumn("_departs", departs).withColumn("_away", end > start).withColumn(
        "slot_idx", F.explode(F.when(low <= high, F.sequence(low, high))))
    leaves = F.col("slot_idx") == F.col("_departs")
    per_slot = touched.withColumn("slot_idx", F.col("slot_idx").cast("int")).groupBy("vehicle_id", "slot_idx").agg(
        F.max(F.col("_away").cast("int")).alias("_blocked"), F.sum(F.when(leaves, F.col("need_kwh"))).alias("trip_kwh"),
        F.sum(F.when(leaves, F.col("supercharge_kwh"))).alias("supercharge_kwh"))
    grid = trips.select("vehicle_id").distinct().withColumn(
        "slot_idx", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    return grid.join(per_slot, ["vehicle_id", "slot_idx"], "left").select(
        "vehicle_id", "slot_idx",
        F.timestamp_seconds(origin + F.col("slot_idx") * config.SLOT_SECONDS).alias("slot_ts"),
        (1 - F.coalesce("_blocked", F.lit(0))).cast("int").alias("available"),
        F.coalesce("trip_kwh", F.lit(0.0)).alias("trip_kwh"),
        F.coalesce("supercharge_kwh", F.lit(0.0)).alias("supercharge_kwh"))


def adjust_for_presence(trips: DataFrame, home: DataFrame, as_of: datetime | Column,
                        key: list[str] | None = None) -> DataFrame:
    """Shift today's trip of a vehicle found at home: start after now or end now, the nearer.

    ``home`` has one row per ``key`` (by default the vehicle) with an ``at_home`` flag.
    """
    k = key or ["vehicle_id"]
    local_now = to_local(floor_slot(ts_lit(as_of)), config.PLANNER_TZ)
    now = minute_of_day(local_now)
    today = weekday_lower(local_now)
    t = trips.join(home.select(*k, "at_home"), k, "left")
    inside = (F.coalesce(F.col("at_home"), F.lit(False)) & (F.lower(F.col("day")) == today)
              & (F.col("start_min") <= now) & (now < F.col("end_min")))
    nearer_start = (now - F.col("start_min")) <= (F.col("end_min") - now)
    return t.select(
        *k, "trip_seq", "day",
        F.when(inside & nearer_start, now + 15).otherwise(F.col("start_min")).cast("int")
        .alias("start_min"),
        F.when(inside & ~nearer_start, now).otherwise(F.col("end_min")).cast("int")
        .alias("end_min"),
        F.coalesce(inside, F.lit(False)).alias("adjusted"),
        *[c for c in trips.columns if c not in (*k, "trip_seq", "day", "start_min", "end_min")])


# ---------------------------------------------------------------- per-vehicle trip arrays

def trip_arrays(trips: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per vehicle with its trips as an array, the shape slot expressions read."""
    k = key or ["vehicle_id"]
    cols = [c for c in ["trip_seq", "day", "start_min", "end_min", "dep_idx", "end_idx",
                        "prev_end_idx", "need_kwh", "supercharge_kwh", "max_soc_pct"]
            if c in trips.columns]
    item = F.struct(*[F.col(c) for c in cols])
    return trips.groupBy(*k).agg(F.collect_list(item).alias("trips"))


def blocked(trips_col: str = "trips") -> Column:
    """True when a trip covers the slot's local weekday and minute (every week)."""
    return F.exists(F.col(trips_col),
                    lambda t: (F.lower(t["day"]) == F.col("weekday"))
                    & (t["start_min"] <= F.col("minute")) & (F.col("minute") < t["end_min"]))


def availability(trips_col: str = "trips") -> Column:
    return F.when(F.coalesce(blocked(trips_col), F.lit(False)), F.lit(0)).otherwise(F.lit(1))


def debit(trips_col: str, field: str, slot: Column | None = None) -> Column:
    """Sum of a trip field over trips departing in this slot (or in ``slot``), 0 if none."""
    here = F.col("slot_idx") if slot is None else slot
    return F.aggregate(
        F.filter(F.col(trips_col), lambda t: t["dep_idx"] == here),
        F.lit(0.0), lambda acc, t: acc + F.coalesce(t[field], F.lit(0.0)))


def first_departure(trips_col: str = "trips", field: str = "need_kwh") -> Column:
    """The first slot in which trips depart that need energy together, NULL if none."""
    needy = F.filter(F.col(trips_col), lambda t: t["dep_idx"].isNotNull()
                     & (debit(trips_col, field, t["dep_idx"]) > 0))
    return F.array_min(F.transform(needy, lambda t: t["dep_idx"]))


def trip_ceiling(trips_col: str = "trips") -> Column:
    """Trip-specific ceiling fraction covering the slot; the largest trip_seq wins."""
    covering = F.filter(F.col(trips_col),
                        lambda t: t["max_soc_pct"].isNotNull() & t["dep_idx"].isNotNull()
                        & (t["prev_end_idx"] <= F.col("slot_idx"))
                        & (F.col("slot_idx") <= t["dep_idx"]))
    best = F.array_max(F.transform(covering, lambda t: F.struct(t["trip_seq"].alias("s"),
                                                                t["max_soc_pct"].alias("p"))))
    return best["p"]


# ---------------------------------------------------------------- vehicle bounds

def soc_bounds_vehicle(vehicles: DataFrame) -> DataFrame:
    return vehicles.select(
        "vehicle_id", "battery_kwh",
        (fraction("soc_min_pct") * F.col("battery_kwh")).alias("soc_min_kwh"),
        (fraction("soc_max_pct") * F.col("battery_kwh")).alias("soc_max_kwh"))


def floor_expr(soc0: Column, soc_min: Column, trip_here: Column, first_trip: Column,
               trip_next: Column) -> Column:
    """Lowest end-of-slot energy: soc0 until the first trip, soc_min after, plus reserves."""
    idx = F.col("slot_idx")
    base = F.when((idx == 0) | first_trip.isNull() | (idx < first_trip), soc0).otherwise(soc_min)
    return F.when(F.coalesce(trip_next, F.lit(0.0)) > 0,
                  F.greatest(base, soc_min + trip_next)).otherwise(base)


# ---------------------------------------------------------------- jobs over landed tables

def run_decode_trip_lists(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return decode_trip_lists(t.trip_lists)


def run_adjust_trips_for_presence(spark: SparkSession, base: str,
                                  as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    home = vehicles_at_home(latest_positions(t.positions, as_of), t.vehicles, t.sites)
    return adjust_for_presence(current_trips(t.trip_lists, as_of), home, as_of).select(
        "vehicle_id", "trip_seq", "day", "start_min", "end_min", "adjusted")


def run_trip_energy(spark: SparkSession, base: str,
                    as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    e = trip_energy(current_trips(t.trip_lists, as_of), t.drives, t.vehicles)
    return e.select("vehicle_id", "trip_seq", "kwh_per_km", "need_kwh", "supercharge_kwh")


def run_calendar_trip_slots(spark: SparkSession, base: str,
                            as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """When the trips in each vehicle's calendars really take it away, over the coming week."""
    from voltaplan.operators.calendars import CalendarPipeline, trip_tags
    t = Tables(prepare(spark), base)
    trips = CalendarPipeline(t.calendars, as_of).merged().select(
        "vehicle_id", "start_ts", "end_ts", *trip_tags(F.col("summary"), F.col("description")))
    trips = trips.filter(F.col("distance_km").isNotNull())
    return dated_trip_slots(trip_energy(trips, t.drives, t.vehicles), as_of)


def run_write_trip_lists(spark: SparkSession, base: str,
                         as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Encode each vehicle's current list back to compact JSON and store it."""
    t = Tables(prepare(spark), base)
    lists = current_lists(t.trip_lists, as_of).filter("decodable").select("vehicle_id")
    enc = encode_trip_list(current_trips(t.trip_lists, as_of))
    out = lists.join(enc, "vehicle_id", "left").select(
        "vehicle_id", F.coalesce(F.col("n_trips"), F.lit(0)).cast("int").alias("n_trips"),
        F.coalesce(F.col("body"), F.lit("[]")).alias("body"))
    return store_lists(spark, base, out, as_of).select("vehicle_id", "n_trips", "body")
