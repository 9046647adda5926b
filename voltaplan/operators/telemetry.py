"""Vehicle telemetry: latest fix, home detection, efficiencies, open sessions.

Per-vehicle "newest row" questions are answered with ``max_by`` aggregations
rather than windows, so Spark aggregates partially before the shuffle and a
vehicle holding a large share of the telemetry never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import distance_m, fraction, in_range_or, ts_lit
from voltaplan.session import prepare
from voltaplan.sources.tables import Tables

POSITION_COLUMNS = ["position_id", "vehicle_id", "ts", "latitude", "longitude", "battery_level"]


# ---------------------------------------------------------------- positions

def latest_positions(positions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Newest fix per vehicle at or before ``as_of``; ties go to the larger position_id."""
    p = positions if as_of is None else positions.filter(F.col("ts") <= ts_lit(as_of))
    cols = [c for c in POSITION_COLUMNS if c != "vehicle_id"]
    best = p.groupBy("vehicle_id").agg(
        F.max_by(F.struct(*cols), F.struct("ts", "position_id")).alias("r"))
    return best.select("vehicle_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def vehicle_homes(vehicles: DataFrame, sites: DataFrame) -> DataFrame:
    """Vehicles with a known home site and the site's position."""
    return (vehicles.select("vehicle_id", "site_id").filter(F.col("site_id").isNotNull())
            .join(sites.select("site_id", "lat", "lon"), "site_id"))


def vehicles_at_home(latest: DataFrame, vehicles: DataFrame, sites: DataFrame,
                     radius_m: float = config.HOME_RADIUS_M) -> DataFrame:
    """For vehicles with a home site and a fix: distance to home and the at-home flag."""
    j = latest.join(vehicle_homes(vehicles, sites), "vehicle_id")
    d = distance_m("latitude", "longitude", "lat", "lon")
    return j.select("vehicle_id", "site_id", "ts", d.alias("distance_m"),
                    (d <= radius_m).alias("at_home"))


def position_home_distance(positions: DataFrame, vehicles: DataFrame, sites: DataFrame,
                           radius_m: float = config.HOME_RADIUS_M) -> DataFrame:
    """Every distinct telemetry point with its distance from home."""
    p = positions.select("position_id", "vehicle_id", "ts", "latitude", "longitude") \
        .dropDuplicates(["position_id"])
    j = p.join(vehicle_homes(vehicles, sites), "vehicle_id")
    d = distance_m("latitude", "longitude", "lat", "lon")
    return j.select("position_id", "vehicle_id", "ts", "site_id", d.alias("distance_m"),
                    (d <= radius_m).alias("at_home"))


# ---------------------------------------------------------------- sessions

SESSION_COLUMNS = ["session_id", "vehicle_id", "start_date", "end_date", "charge_energy_added",
                   "charge_energy_used", "start_battery_level", "end_battery_level",
                   "duration_min"]


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id: a closed version beats an open one, then the latest end.

    The ordering key is total over the row, so the pick is deterministic and the
    same however the input is split into batches.
    """
    cols = [c for c in SESSION_COLUMNS if c in sessions.columns and c != "session_id"]
    key = F.struct(F.col("end_date").isNotNull(), F.col("end_date"),
                   F.coalesce(F.col("charge_energy_added"), F.lit(float("-inf"))),
                   F.coalesce(F.col("charge_energy_used"), F.lit(float("-inf"))),
                   *[F.col(c) for c in cols])
    best = sessions.groupBy("session_id").agg(F.max_by(F.struct(*cols), key).alias("r"))
    return best.select("session_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def charging_efficiency(merged_sessions: DataFrame) -> DataFrame:
    """Stored over drawn energy per vehicle across sessions that added energy (a ratio of sums)."""
    added = F.col("charge_energy_added")
    drawn = F.greatest(added, F.coalesce(F.col("charge_energy_used"), added))
    agg = (merged_sessions.filter(added > config.MIN_SESSION_KWH)
           .groupBy("vehicle_id")
           .agg(F.count(F.lit(1)).alias("sessions"), F.sum(added).alias("added_kwh"),
                F.sum(drawn).alias("drawn_kwh")))
    ratio = F.try_divide(F.col("added_kwh"), F.col("drawn_kwh"))
    lo, hi = config.CHARGE_EFF_RANGE
    return (agg.withColumn("ratio", ratio)
            .withColumn("charge_eff", in_range_or("ratio", lo, hi, config.FALLBACK_CHARGE_EFF)))


def open_sessions(merged_sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Sessions that have started and not ended at ``as_of``."""
    t = ts_lit(as_of)
    return merged_sessions.filter((F.col("start_date") <= t)
                                  & (F.col("end_date").isNull() | (F.col("end_date") > t)))


def open_charging_sessions(vehicles: DataFrame, merged_sessions: DataFrame,
                           as_of: datetime) -> DataFrame:
    """Open session count and charging flag for every vehicle."""
    counts = (open_sessions(merged_sessions, as_of).groupBy("vehicle_id")
              .agg(F.countDistinct("session_id").alias("open_sessions")))
    out = vehicles.select("vehicle_id").join(counts, "vehicle_id", "left")
    n = F.coalesce(F.col("open_sessions"), F.lit(0)).cast("long")
    return out.select("vehicle_id", n.alias("open_sessions"), (n > 0).alias("is_charging"))


# ---------------------------------------------------------------- drives

def qualifying_drives(drives: DataFrame) -> DataFrame:
    """Distinct drives long enough and with a positive rated-range drop."""
    return (drives.dropDuplicates(["drive_id"])
            .filter((F.col("distance") > config.MIN_DRIVE_KM)
                    & F.col("start_rated_range_km").isNotNull()
                    & F.col("end_rated_range_km").isNotNull()
                    & (F.col("start_rated_range_km") > F.col("end_rated_range_km"))))


def recent_drives(drives: DataFrame, n: int = config.RECENT_DRIVES) -> DataFrame:
    """Each vehicle's n newest qualifying drives, rank 1 the newest.

    The rank filter plans as a window group limit, which keeps only the top n per
    vehicle inside every task before the shuffle.
    """
    w = Window.partitionBy("vehicle_id").orderBy(F.col("start_date").desc(),
                                                 F.col("drive_id").desc())
    q = qualifying_drives(drives).withColumn("rank", F.row_number().over(w))
    return q.filter(F.col("rank") <= n).select(
        "vehicle_id", "rank", "drive_id", "start_date", "distance",
        "start_rated_range_km", "end_rated_range_km")


def drives_with_efficiency(drives: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Distinct drives of known vehicles with the vehicle's rated efficiency as stored."""
    d = drives.select("drive_id", "vehicle_id", "start_date", "distance",
                      "start_rated_range_km", "end_rated_range_km").dropDuplicates(["drive_id"])
    return d.join(vehicles.select("vehicle_id", "efficiency"), "vehicle_id").select(
        "drive_id", "vehicle_id", "start_date", "distance", "start_rated_range_km",
        "end_rated_range_km", "efficiency")


def driving_efficiency(drives: DataFrame, vehicles: DataFrame,
                       n: int = config.RECENT_DRIVES) -> DataFrame:
    """Mean kWh/km over each vehicle's n newest qualifying drives, with the fallback."""
    r = recent_drives(drives, n).join(vehicles.select("vehicle_id", "efficiency"), "vehicle_id")
    term = ((F.col("start_rated_range_km") - F.col("end_rated_range_km")) * F.col("efficiency")
            / F.col("distance"))
    agg = r.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("drives"),
                                      F.avg(term).alias("raw_kwh_per_km"))
    lo, hi = config.KWH_PER_KM_RANGE
    return agg.withColumn("kwh_per_km",
                          in_range_or("raw_kwh_per_km", lo, hi, config.FALLBACK_KWH_PER_KM))


# ---------------------------------------------------------------- vehicles

def vehicle_limits(vehicles: DataFrame) -> DataFrame:
    """Charge limits as fractions and the energy bounds per slot and per battery."""
    soc_min, soc_max = fraction("soc_min_pct"), fraction("soc_max_pct")
    min_kwh = (F.col("charger_min_a") * F.col("charger_volt") * F.sqrt(F.col("phases"))
               / 1000.0 * config.SLOT_HOURS)
    return vehicles.select(
        "vehicle_id", soc_min.alias("soc_min"), soc_max.alias("soc_max"),
        (soc_min * F.col("battery_kwh")).alias("soc_min_kwh"),
        (soc_max * F.col("battery_kwh")).alias("soc_max_kwh"),
        min_kwh.alias("min_kwh"), (F.col("charger_kw") * config.SLOT_HOURS).alias("max_kwh"))


def vehicle_snapshot(vehicles: DataFrame, sites: DataFrame, positions: DataFrame,
                     sessions: DataFrame, drives: DataFrame, as_of: datetime,
                     radius_m: float = config.HOME_RADIUS_M) -> DataFrame:
    """Everything the planner needs to know about each vehicle at ``as_of``."""
    t = ts_lit(as_of)
    latest = latest_positions(positions, as_of)
    merged = merge_sessions(sessions.filter(F.col("start_date") <= t))
    ceff = charging_efficiency(merged).select("vehicle_id", "charge_eff")
    charging = (merged.filter(F.col("end_date").isNull() | (F.col("end_date") > t))
                .groupBy("vehicle_id").agg(F.lit(True).alias("is_charging")))
    deff = driving_efficiency(drives.filter(F.col("start_date") <= t), vehicles) \
        .select("vehicle_id", F.col("kwh_per_km").alias("drive_eff"))
    s = sites.select("site_id", "lat", "lon")
    j = (vehicles.select("vehicle_id", "site_id")
         .join(latest, "vehicle_id", "left")
         .join(s, "site_id", "left")
         .join(ceff, "vehicle_id", "left")
         .join(deff, "vehicle_id", "left")
         .join(charging, "vehicle_id", "left"))
    d = distance_m("latitude", "longitude", "lat", "lon")
    return j.select(
        "vehicle_id", "site_id", "ts", "latitude", "longitude", d.alias("distance_m"),
        F.coalesce(d <= radius_m, F.lit(False)).alias("at_home"),
        fraction(F.col("battery_level").cast("double")).alias("soc"),
        F.coalesce(F.col("charge_eff"), F.lit(config.FALLBACK_CHARGE_EFF)).alias("charge_eff"),
        F.coalesce(F.col("drive_eff"), F.lit(config.FALLBACK_KWH_PER_KM)).alias("drive_eff"),
        F.coalesce(F.col("is_charging"), F.lit(False)).alias("is_charging"))


# ---------------------------------------------------------------- jobs over landed tables

def run_latest_positions(spark: SparkSession, base: str,
                         as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    return latest_positions(t.positions, as_of)


def run_vehicles_at_home(spark: SparkSession, base: str,
                         as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    return vehicles_at_home(latest_positions(t.positions, as_of), t.vehicles, t.sites)


def run_position_home_distance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return position_home_distance(t.positions, t.vehicles, t.sites)


def run_charging_efficiency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return charging_efficiency(merge_sessions(t.charging_processes))


def run_open_charging_sessions(spark: SparkSession, base: str,
                               as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    return open_charging_sessions(t.vehicles, merge_sessions(t.charging_processes), as_of)


def run_recent_drives(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return recent_drives(t.drives)


def run_drives_with_efficiency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return drives_with_efficiency(t.drives, t.vehicles)


def run_driving_efficiency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return driving_efficiency(t.drives, t.vehicles)


def run_vehicle_limits(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return vehicle_limits(t.vehicles)


def run_vehicle_snapshot(spark: SparkSession, base: str,
                         as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    return vehicle_snapshot(t.vehicles, t.sites, t.positions, t.charging_processes, t.drives,
                            as_of)


# ---------------------------------------------------------------- the same queries in DuckDB SQL, for tests

AS_OF_SQL = "TIMESTAMPTZ '2024-04-10 10:00:00+00'"

_HAVERSINE = ("2 * 6378168.0 * asin(least(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
              " + cos(radians({lat1})) * cos(radians({lat2}))"
              " * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)), 1.0))")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return _HAVERSINE.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


LATEST_POSITIONS_SQL = f"""
SELECT vehicle_id, position_id, ts, latitude, longitude, battery_level FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, position_id DESC) AS rn
  FROM positions WHERE ts <= {AS_OF_SQL}) WHERE rn = 1
"""

VEHICLES_AT_HOME_SQL = f"""
WITH latest AS ({LATEST_POSITIONS_SQL})
SELECT v.vehicle_id, v.site_id, l.ts,
       {haversine_sql('l.latitude', 'l.longitude', 's.lat', 's.lon')} AS distance_m,
       {haversine_sql('l.latitude', 'l.longitude', 's.lat', 's.lon')} <= 2000 AS at_home
FROM vehicles v JOIN sites s ON s.site_id = v.site_id JOIN latest l ON l.vehicle_id = v.vehicle_id
"""

POSITION_HOME_DISTANCE_SQL = f"""
WITH p AS (SELECT DISTINCT position_id, vehicle_id, ts, latitude, longitude FROM positions)
SELECT p.position_id, p.vehicle_id, p.ts, v.site_id,
       {haversine_sql('p.latitude', 'p.longitude', 's.lat', 's.lon')} AS distance_m,
       {haversine_sql('p.latitude', 'p.longitude', 's.lat', 's.lon')} <= 2000 AS at_home
FROM p JOIN vehicles v ON v.vehicle_id = p.vehicle_id JOIN sites s ON s.site_id = v.site_id
"""

MERGED_SESSIONS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id
      ORDER BY (end_date IS NOT NULL) DESC, end_date DESC NULLS LAST,
               charge_energy_added DESC NULLS LAST, charge_energy_used DESC NULLS LAST) AS rn
  FROM charging_processes) WHERE rn = 1
"""

CHARGING_EFFICIENCY_SQL = f"""
WITH m AS ({MERGED_SESSIONS_SQL}),
a AS (
  SELECT vehicle_id, count(*) AS sessions, sum(charge_energy_added) AS added_kwh,
         sum(greatest(charge_energy_added, coalesce(charge_energy_used, charge_energy_added)))
           AS drawn_kwh
  FROM m WHERE charge_energy_added > 0.01 GROUP BY vehicle_id)
SELECT vehicle_id, sessions, added_kwh, drawn_kwh,
       CASE WHEN drawn_kwh <> 0 THEN added_kwh / drawn_kwh END AS ratio,
       CASE WHEN drawn_kwh <> 0 AND added_kwh / drawn_kwh BETWEEN 0.7 AND 1
            THEN added_kwh / drawn_kwh ELSE 0.95 END AS charge_eff
FROM a
"""

OPEN_CHARGING_SESSIONS_SQL = f"""
WITH m AS ({MERGED_SESSIONS_SQL}),
o AS (SELECT vehicle_id, count(DISTINCT session_id) AS n FROM m
      WHERE start_date <= {AS_OF_SQL} AND (end_date IS NULL OR end_date > {AS_OF_SQL})
      GROUP BY vehicle_id)
SELECT v.vehicle_id, coalesce(o.n, 0) AS open_sessions, coalesce(o.n, 0) > 0 AS is_charging
FROM vehicles v LEFT JOIN o ON o.vehicle_id = v.vehicle_id
"""

RECENT_DRIVES_SQL = """
SELECT vehicle_id, rank, drive_id, start_date, distance, start_rated_range_km, end_rated_range_km
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY vehicle_id
                 ORDER BY start_date DESC, drive_id DESC) AS INTEGER) AS rank
  FROM (SELECT DISTINCT * FROM drives)
  WHERE distance > 10 AND start_rated_range_km IS NOT NULL AND end_rated_range_km IS NOT NULL
    AND start_rated_range_km > end_rated_range_km)
WHERE rank <= 10
"""

DRIVES_WITH_EFFICIENCY_SQL = """
SELECT d.drive_id, d.vehicle_id, d.start_date, d.distance, d.start_rated_range_km,
       d.end_rated_range_km, v.efficiency
FROM (SELECT DISTINCT drive_id, vehicle_id, start_date, distance, start_rated_range_km,
             end_rated_range_km FROM drives) d
JOIN vehicles v ON v.vehicle_id = d.vehicle_id
"""

DRIVING_EFFICIENCY_SQL = f"""
WITH r AS ({RECENT_DRIVES_SQL}),
a AS (
  SELECT r.vehicle_id, count(*) AS drives,
         avg((r.start_rated_range_km - r.end_rated_range_km) * v.efficiency / r.distance)
           AS raw_kwh_per_km
  FROM r JOIN vehicles v ON v.vehicle_id = r.vehicle_id GROUP BY r.vehicle_id)
SELECT vehicle_id, drives, raw_kwh_per_km,
       CASE WHEN raw_kwh_per_km BETWEEN 0 AND 1 THEN raw_kwh_per_km ELSE 0.128 END AS kwh_per_km
FROM a
"""

VEHICLE_LIMITS_SQL = """
SELECT vehicle_id,
       CASE WHEN soc_min_pct > 1 THEN soc_min_pct / 100.0 ELSE soc_min_pct END AS soc_min,
       CASE WHEN soc_max_pct > 1 THEN soc_max_pct / 100.0 ELSE soc_max_pct END AS soc_max,
       CASE WHEN soc_min_pct > 1 THEN soc_min_pct / 100.0 ELSE soc_min_pct END * battery_kwh
         AS soc_min_kwh,
       CASE WHEN soc_max_pct > 1 THEN soc_max_pct / 100.0 ELSE soc_max_pct END * battery_kwh
         AS soc_max_kwh,
       charger_min_a * charger_volt * sqrt(phases) / 1000.0 * 0.25 AS min_kwh,
       charger_kw * 0.25 AS max_kwh
FROM vehicles
"""
