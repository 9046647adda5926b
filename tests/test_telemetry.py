from datetime import datetime, timezone

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from voltaplan.operators import telemetry as tm


def test_latest_positions_matches_sql(spark, base):
    df = tm.run_latest_positions(spark, base)
    cols = ["vehicle_id", "position_id", "ts", "latitude", "longitude", "battery_level"]
    assert_same_rows(df, duck(base), tm.LATEST_POSITIONS_SQL, cols)


def test_vehicles_at_home_matches_sql(spark, base):
    df = tm.run_vehicles_at_home(spark, base)
    assert_same_rows(df, duck(base), tm.VEHICLES_AT_HOME_SQL,
                     ["vehicle_id", "site_id", "ts", "distance_m", "at_home"])


def test_position_home_distance_matches_sql(spark, base):
    df = tm.run_position_home_distance(spark, base)
    assert_same_rows(df, duck(base), tm.POSITION_HOME_DISTANCE_SQL,
                     ["position_id", "vehicle_id", "ts", "site_id", "distance_m", "at_home"])


def test_charging_efficiency_matches_sql(spark, base):
    df = tm.run_charging_efficiency(spark, base)
    assert_same_rows(df, duck(base), tm.CHARGING_EFFICIENCY_SQL,
                     ["vehicle_id", "sessions", "added_kwh", "drawn_kwh", "ratio", "charge_eff"])


def test_open_sessions_matches_sql(spark, base):
    df = tm.run_open_charging_sessions(spark, base)
    assert_same_rows(df, duck(base), tm.OPEN_CHARGING_SESSIONS_SQL,
                     ["vehicle_id", "open_sessions", "is_charging"])


def test_recent_and_driving_efficiency_match_sql(spark, base):
    con = duck(base)
    assert_same_rows(tm.run_recent_drives(spark, base), con, tm.RECENT_DRIVES_SQL,
                     ["vehicle_id", "rank", "drive_id", "start_date", "distance"])
    assert_same_rows(tm.run_driving_efficiency(spark, base), con, tm.DRIVING_EFFICIENCY_SQL,
                     ["vehicle_id", "drives", "raw_kwh_per_km", "kwh_per_km"])
    assert_same_rows(tm.run_drives_with_efficiency(spark, base), con,
                     tm.DRIVES_WITH_EFFICIENCY_SQL, ["drive_id", "vehicle_id", "efficiency"])


def test_vehicle_limits_matches_sql(spark, base):
    assert_same_rows(tm.run_vehicle_limits(spark, base), duck(base), tm.VEHICLE_LIMITS_SQL,
                     ["vehicle_id", "soc_min", "soc_max", "soc_min_kwh", "soc_max_kwh",
                      "min_kwh", "max_kwh"])


def test_home_distance_worked_case(spark):
    # 0.0179 degrees north is 1992.6 m on the planner's sphere, 0.01798 is 2001.5 m.
    df = spark.createDataFrame([(0.0179,), (0.01798,)], "dlat double").select(
        tm.distance_m(F.lit(55.0), F.lit(12.0), F.lit(55.0) + F.col("dlat"), F.lit(12.0))
        .alias("d"))
    d = [r.d for r in df.collect()]
    assert abs(d[0] - 1992.6) < 0.1 and abs(d[1] - 2001.5) < 0.1


def test_merge_sessions_prefers_closed_version(spark):
    rows = [(1, 7, datetime(2024, 1, 1, tzinfo=timezone.utc), None, 1.0, None),
            (1, 7, datetime(2024, 1, 1, tzinfo=timezone.utc),
             datetime(2024, 1, 1, 3, tzinfo=timezone.utc), 9.0, 10.0),
            (2, 7, datetime(2024, 1, 2, tzinfo=timezone.utc), None, 5.0, None)]
    df = spark.createDataFrame(rows, "session_id long, vehicle_id long, start_date timestamp, "
                                     "end_date timestamp, charge_energy_added double, "
                                     "charge_energy_used double")
    m = {r.session_id: r for r in tm.merge_sessions(df).collect()}
    assert m[1].charge_energy_added == 9.0 and m[1].end_date is not None
    assert m[2].end_date is None


def test_charging_efficiency_worked_case(spark):
    # (added, used) of (9, 10), (5, NULL), (6, 5), (0.01, 1) gives 20 / 21.
    rows = [(i, 1, a, u) for i, (a, u) in enumerate([(9.0, 10.0), (5.0, None), (6.0, 5.0),
                                                      (0.01, 1.0)])]
    df = spark.createDataFrame(rows, "session_id long, vehicle_id long, "
                                     "charge_energy_added double, charge_energy_used double")
    r = tm.charging_efficiency(df).collect()[0]
    assert r.sessions == 3 and abs(r.ratio - 20 / 21) < 1e-12
