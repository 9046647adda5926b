"""One made-up vehicle, worked out by hand: its prices, solar energy, trips, slots, plan and reports."""

import json
import tempfile
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from voltaplan.operators import alerts as al
from voltaplan.operators import prices, reports, solar, telemetry, trips
from voltaplan.plans import charging, outbox
from voltaplan.plans.fleet import FleetPlanner
from voltaplan.session import lasting_table, read_if_written
from voltaplan.sources import price_feeds, trip_lists
from voltaplan.sources.tables import SCHEMAS, Tables

NOW = datetime(2024, 4, 10, 10, 0, tzinfo=timezone.utc)  # a Wednesday, 12:00 in Copenhagen


def at(minutes: float) -> datetime:
    return NOW + timedelta(minutes=minutes)


def naive(t: datetime) -> datetime:
    return t.replace(tzinfo=None)


def near(value, digits=6):
    return round(value, digits) if isinstance(value, float) else value


SPOT = {"currency": "DKK", "areas": {"Z": {"values": [
    {"start": "2024-04-10T09:00:00Z", "value": 400}, {"start": "2024-04-10T10:00:00Z", "value": 800},
    {"start": "2024-04-10T11:00:00Z", "value": None}, {"start": "2024-04-10T22:00:00Z", "value": 240}]}}}
OLD_SPOT = {"areas": {"Z": {"values": [{"start": "2024-04-10T10:00:00Z", "value": 1}]}}}
MAP = {"2024-04-10T10:00:00Z": 999, "2024-04-10T11:00:00Z": 70, "2024-04-10T12:00:00Z": 80}
RECORDS = {"region": "Z", "predictions": [{"utctime": "2024-04-10T12:00:00Z", "prediction": 1000},
                                          {"utctime": "2024-04-10T13:00:00Z", "prediction": 720}]}
TRIPS = [{"day": "Wednesday", "away_start": "14:00", "away_end": "14:30", "distance_km": 20},
         {"day": "wednesday", "away_start": "15:00", "away_end": "15:30", "distance_km": 99, "trip_kwh": 10,
          "supercharge_kwh": 4, "max_soc_pct": 0.9},
         {"day": "wednesday", "away_start": "11:00", "away_end": "13:00", "distance_km": 10}]
FINE = {"minutely_15": {"time": ["2024-04-10T12:00", "2024-04-10T12:15"],
                        "global_tilted_irradiance_instant": [400.0, 800.0]}}
COARSE = {"hourly": {"time": ["2024-04-10T12:00", "2024-04-10T13:00"], "global_tilted_irradiance": [1000.0, 600.0]}}


def rows():
    """Vehicle 1 can be planned, vehicle 2 cannot hold enough for its trip, vehicle 3 is away."""
    site = ("Z", "T", "Europe/Copenhagen", 55.0, 12.0, 10.0, 0.2, 0.5, 0.1, 0.2, 0.3, 0.4, 0.1)
    car = (0.15, 40.0, 0.2, 80.0, 8.0, 6.0, 200.0, 1)
    return {
        "sites": [(1, *site)],
        "vehicles": [(v, 1, f"car {v}", "made up", *car) for v in (1, 2, 3)],
        "positions": [(1, 1, at(-300), 50.0, 12.0, 90, None, 1.0, None), (2, 1, at(-30), 55.0, 12.0, 50, None, 1.0, None),
                      (3, 2, at(-30), 55.001, 12.0, 50, None, 1.0, None), (4, 3, at(-30), 56.0, 12.0, 50, None, 1.0, None),
                      (5, 1, at(600), 10.0, 12.0, 10, None, 1.0, None)],
        "charging_processes": [(1, 1, at(-900), at(-800), 9.0, 10.0, 20, 50, 100)],
        "drives": [(1, 1, at(-2000), at(-1900), 20.0, 100.0, 80.0, 100)],
        "tariffs": [("T", date(2024, 1, 1), None, 0, 24, 0.5), ("T", date(2024, 4, 10), None, 14, 16, 0.25)],
        "price_feeds": [(1, "spot", "Z", at(-900), json.dumps(SPOT)), (2, "spot", "Z", at(-1500), json.dumps(OLD_SPOT)),
                        (3, "forecast_map", "Z", at(-60), json.dumps(MAP)),
                        (4, "forecast_records", "Z", at(-60), json.dumps(RECORDS)), (5, "spot", "Z", at(-5), "<html>")],
        "solar_feeds": [(1, 1, "minutely_15", at(-60), json.dumps(FINE)), (2, 1, "hourly", at(-60), json.dumps(COARSE)),
                        (3, 1, "hourly", at(-30), "{}")],
        "inverter_feeds": [(1, 1, NOW, json.dumps({"success": True, "result": {"acpower": 2000.0}}))],
        "calendars": [],
        "trip_lists": [(1, 1, at(-5000), "[]"), (2, 1, at(-500), json.dumps(TRIPS)),
                       (3, 2, at(-500), json.dumps([TRIPS[0] | {"trip_kwh": 30.0}]))],
        "plan_state": [(1, at(-15), 12, 0.6), (2, at(-15), 7, 0.6), (2, at(-30), 0, None)],
    }


@pytest.fixture(scope="module")
def world(spark):
    base = tempfile.mkdtemp(prefix="voltaplan-made-up-")
    for name, data in rows().items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return Tables(spark, base)


@pytest.fixture(scope="module")
def planner(world):
    return FleetPlanner(world, NOW)


# ---------------------------------------------------------------- prices and solar

def test_payloads_decode_to_retail_prices(world):
    def read(source):
        decoded = price_feeds.DECODERS[source](world.price_feeds)
        return {(r.payload_id, r.ts and r.ts.hour, near(r.price), r.error is None) for r in decoded.collect()}
    assert read("spot") == {(1, 9, 50.0, True), (1, 10, 100.0, True), (1, 22, 30.0, True), (2, 10, 0.125, True),
                            (5, None, None, False)}
    assert read("forecast_records") == {(4, 12, 125.0, True), (4, 13, 90.0, True)}


def test_curve_puts_published_prices_before_forecasts(world):
    curve = prices.build_price_curve(world.price_feeds, NOW).collect()
    assert sorted((r.ts.hour, near(r.price), r.source) for r in curve) == [
        (9, 50.0, "spot"), (10, 100.0, "spot"), (11, 70.0, "forecast_map"), (12, 80.0, "forecast_map"),
        (13, 90.0, "forecast_records")]
    # Tomorrow's prices count from 12:45, and then forecasts only after the last of them.
    later = prices.build_price_curve(world.price_feeds, at(45)).collect()
    assert sorted((r.ts.hour, near(r.price)) for r in later) == [(9, 50.0), (10, 100.0), (22, 30.0)]
    only = prices.combine_forecasts(world.price_feeds, NOW, "records").collect()
    assert sorted((r.ts.hour, near(r.price)) for r in only) == [(12, 125.0), (13, 90.0)]


def test_slots_are_numbered_and_priced_with_the_tariff_of_their_local_hour(world):
    home = telemetry.vehicles_at_home(telemetry.latest_positions(world.positions, NOW), world.vehicles, world.sites)
    got = prices.home_slot_prices(home, world.sites, world.price_feeds, world.tariffs, NOW).filter("vehicle_id = 1")
    want = [2.5] * 4 + [2.2] * 4 + [2.05] * 4 + [2.15] * 4
    assert [(r.slot_idx, r.slot_ts, near(r.price_kr)) for r in got.orderBy("slot_idx").collect()] == [
        (i, naive(at(15 * i)), p) for i, p in enumerate(want)]


def test_tariffs_reach_as_far_as_the_curve(spark, world):
    curve = spark.createDataFrame([("Z", NOW, 100.0, "spot"), ("Z", at(14 * 1440), 100.0, "forecast_map")],
                                  "zone string, ts timestamp, price double, source string")
    got = prices.all_in_prices(curve, world.sites, world.tariffs).collect()
    assert [near(r.price_kr) for r in got] == [2.5, 2.5]


def test_solar_energy_prefers_fine_values_and_the_live_reading(world):
    got = solar.build_solar_forecast(world.solar_feeds, world.inverter_feeds, world.sites, NOW).orderBy("slot_ts")
    assert [(r.slot_ts, r.irradiance, near(r.solar_kwh)) for r in got.collect()] == [
        (naive(at(15 * i)), w, kwh) for i, (w, kwh) in enumerate(
            [(400.0, 0.5), (800.0, 0.2), (1000.0, 0.25), (1000.0, 0.25)] + [(600.0, 0.15)] * 4)]
    row = solar.horizon_coverage(world.sites, world.price_feeds, world.solar_feeds, world.inverter_feeds, NOW).first()
    assert (row.n_slots, row.first_date, row.last_date, row.has_irradiance, row.status) == (
        16, date(2024, 4, 10), date(2024, 4, 10), True, "ok")


# ---------------------------------------------------------------- trips and slots

def test_trips_shift_for_presence_and_match_their_slots(planner):
    got = planner.trips().filter("vehicle_id = 1").orderBy("trip_seq").collect()
    assert [(r.start_min, r.end_min, r.adjusted, r.dep_idx, r.end_idx, r.prev_end_idx, near(r.need_kwh))
            for r in got] == [(840, 870, False, 8, 10, 4, 3.0), (900, 930, False, 12, 14, 10, 6.0),
                              (735, 780, True, 1, 4, 0, 1.5)]


def test_trip_energy_uses_the_tag_or_the_distance(world):
    got = trips.trip_energy(trip_lists.current_trips(world.trip_lists, NOW), world.drives, world.vehicles)
    assert {(r.vehicle_id, r.trip_seq, near(r.need_kwh)) for r in got.collect()} == {
        (1, 0, 3.0), (1, 1, 6.0), (1, 2, 1.5), (2, 0, 30.0)}


def test_charging_slots(planner):
    got = planner.charging_slots().filter("vehicle_id = 1").orderBy("slot_idx").collect()
    want = {
        "price": [2.5] * 4 + [2.2] * 4 + [2.05] * 4 + [2.15] * 4,
        "available": [1, 0, 0, 0, 1, 1, 1, 1, 0, 0, 1, 1, 0, 0, 1, 1],
        "solar_cap": [0.5, 0.2, 0.25, 0.25] + [0.15] * 4 + [0.0] * 8,
        "trip_kwh": [0.0, 1.5] + [0.0] * 6 + [3.0] + [0.0] * 3 + [6.0] + [0.0] * 3,
        "supercharge_kwh": [0.0] * 12 + [4.0] + [0.0] * 3,
        "floor_kwh": [20.0] + [8.0] * 6 + [11.0] + [8.0] * 3 + [14.0] + [8.0] * 4,
        "ceiling_kwh": [32.0] * 10 + [36.0] * 3 + [32.0] * 3,
    }
    for column, values in want.items():
        assert [near(r[column]) for r in got] == values, column
    first = got[0]
    assert [near(first[c]) for c in ("soc0", "charge_eff", "min_kwh", "max_kwh", "solar_refund")] == [
        20.0, 0.9, 0.3, 2.0, 0.1]


def test_only_the_given_plans_get_slots(planner):
    every = planner.charging_slots()
    first = every.select("vehicle_id", "as_of").distinct().orderBy("vehicle_id", "as_of").limit(1)
    assert planner.charging_slots(first).count() == every.join(first, ["vehicle_id", "as_of"]).count() > 0
    assert planner.charging_slots(first.limit(0)).isEmpty()


def test_sites_are_dealt_out_before_they_become_slots(spark, planner):
    sites = planner.occupied_sites()
    assert sites.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sites.count() == planner.home().select("site_id", "as_of").distinct().count() > 0


def test_plans_are_checked_without_building_slots(world, monkeypatch):
    monkeypatch.setattr(FleetPlanner, "site_slots", None)
    got = FleetPlanner(world, NOW).prechecks().orderBy("vehicle_id").collect()
    assert [(r.vehicle_id, r.status, r.n_slots) for r in got] == [(1, None, 16), (2, "trip_infeasible", 16)]


def test_forecasts_are_kept_for_coming_slots_only(world):
    _, values = FleetPlanner(world, at(30)).solar()
    got = sorted((r.payload_id, r.slot_ts, r.irradiance) for r in values.collect())
    assert got == [(2, naive(at(m)), 1000.0 if m < 60 else 600.0) for m in range(30, 120, 15)]


def test_a_period_has_the_slots_of_each_of_its_instants(world, planner):
    period = FleetPlanner(world, at(-15), at(30)).charging_slots()
    assert {r.as_of for r in period.select("as_of").distinct().collect()} == {naive(at(m)) for m in (-15, 0, 15)}
    at_now = period.filter(F.col("as_of") == F.lit(NOW))
    one = planner.charging_slots()
    assert at_now.count() == one.count() == 32
    assert at_now.exceptAll(one).count() == 0


def test_a_trip_beyond_the_battery_fails_only_its_own_plan(spark, world, planner):
    assert [(r.vehicle_id, r.trip_seq) for r in planner.infeasible_trips().collect()] == [(2, 0)]
    status = {r.vehicle_id: r.status for r in planner.prechecks().collect()}
    assert status == {1: None, 2: "trip_infeasible"}
    assert {r.vehicle_id for r in charging.run_plan_reports(spark, world.base, NOW).collect()} == {1}


# ---------------------------------------------------------------- the planner's messages and memory

def test_a_planning_run_sends_its_messages_once_and_remembers_its_setpoints(spark, world):
    for _ in range(2):
        out = charging.plan_fleet(spark, world.base, NOW)
    sent = {r.vehicle_id: r for r in read_if_written(spark, lasting_table(spark, world.base, "alert_outbox")).collect()}
    assert (sent[2].kind, len(sent)) == ("plan_failed", 2)
    assert "Wednesday at 14:00" in sent[2].body and "trip_infeasible" in sent[2].body
    amp = out["setpoints"].first().amp
    assert sent[1].kind == ("stopped" if amp == 0 else "changed")
    assert "12 A" in sent[1].body + sent[1].subject  # the setpoint in the state log before
    memory = charging.planner_memory(spark, world.base).read().collect()
    assert [(r.vehicle_id, r.as_of, r.last_amp) for r in memory] == [(1, naive(NOW), amp)]
    # The next run compares with what this one decided.
    before = charging.previous_setpoints(out["setpoints"].withColumn("as_of", F.lit(at(15))), spark.createDataFrame(
        memory))
    assert [r.last_amp for r in before.collect()] == [amp]


def test_stored_trip_lists_replace_only_those_written(spark, world):
    first = spark.createDataFrame([(1, 0, "[]"), (2, 0, "[]")], "vehicle_id long, n_trips int, body string")
    trip_lists.store_lists(spark, world.base, first, at(10))
    second = spark.createDataFrame([(2, 1, json.dumps(TRIPS[:1]))], "vehicle_id long, n_trips int, body string")
    assert [r.n_trips for r in trip_lists.store_lists(spark, world.base, second, at(20)).collect()] == [1]
    stored = trip_lists.stored_lists(spark, world.base).read()
    assert {(r.vehicle_id, r.n_trips) for r in stored.collect()} == {(1, 0), (2, 1)}
    lists = trip_lists.lists_to_plan_with(spark, world.base, world.trip_lists)
    assert [(r.vehicle_id, r.distance_km) for r in trip_lists.current_trips(lists, at(30)).collect()] == [(2, 20)]


def test_every_element_of_a_list_gives_a_row(spark):
    bodies = ["[1, null]", '[{"day": "monday", "away_start": "24:00", "distance_km": 12.5}]', "[]", "null", '[{"day": ']
    lists = spark.createDataFrame([(i, 1, NOW, b) for i, b in enumerate(bodies)], SCHEMAS["trip_lists"])
    got = [(r.list_id, r.trip_seq, r.start_min, r.distance_km, r.error is None)
           for r in trip_lists.decode_trip_lists(lists).collect()]
    assert sorted(got, key=str) == [(0, 0, None, None, True), (0, 1, None, None, True), (1, 0, 1440, 12, True),
                                    (3, None, None, None, False), (4, None, None, None, False)]


def test_missed_charge_needs_a_car_at_home_below_its_target(world):
    got = al.missed_charge_alarm(world.vehicles, world.sites, world.positions, world.charging_processes,
                                 world.plan_state, NOW, "percent").collect()
    assert sorted((r.vehicle_id, r.soc, r.target_soc, r.last_amp) for r in got) == [(1, 0.5, 0.6, 12), (2, 0.5, 0.6, 7)]
    charging_now = world.charging_processes.withColumn("end_date", F.lit(None).cast("timestamp"))
    left = al.missed_charge_alarm(world.vehicles, world.sites, world.positions, charging_now, world.plan_state, NOW,
                                  "percent").collect()
    assert [r.vehicle_id for r in left] == [2]


# ---------------------------------------------------------------- reports

@pytest.fixture(scope="module")
def plan(spark):
    """Three slots around midnight: charging, a trip of 3 kWh, charging at a negative price."""
    constants = (20.0, 0.9, 40.0, 230.0, 3, 0.1)
    slots = [(2.0, 1.0, 0.5, 0.0), (1.5, 0.0, 0.0, 3.0), (-0.4, 0.5, 0.0, 0.0)]
    data = [(1, NOW, i, at(690 + 15 * i), price, grid, sun, trip, 0.0, *constants)
            for i, (price, grid, sun, trip) in enumerate(slots)]
    schedule = spark.createDataFrame(data, (
        "vehicle_id long, as_of timestamp, slot_idx int, slot_ts timestamp, price double, grid_kwh double, "
        "solar_kwh double, trip_kwh double, supercharge_kwh double, soc0 double, charge_eff double, "
        "battery_kwh double, charger_volt double, phases int, solar_refund double"))
    starts = reports.charging_session_starts(schedule).orderBy("slot_idx").collect()
    assert [(r.active, r.session_start, r.session_no) for r in starts] == [
        (True, True, 1), (False, False, None), (True, True, 2)]
    return reports.full_plan(schedule)


def test_plan_rows(plan):
    got = plan.orderBy("slot_idx").collect()
    want = {"weekday": ["wednesday", "wednesday", "thursday"], "hour": [23, 23, 0], "minute": [30, 45, 0],
            "amp": [15, 0, 5], "soc_kwh": [21.35, 18.35, 18.8], "cost_kr": [2.0, 0.0, -0.2],
            "total_to_batt_kwh": [1.35, 0.0, 0.45], "soc_pct_before": [50.0, 53.4, 45.9],
            "soc_pct_after": [53.4, 45.9, 47.0], "effective_price_kr_per_kwh_drawn": [1.333333, None, -0.4],
            "effective_net_cost_kr": [1.95, 0.0, -0.2],
            "effective_price_kr_per_kwh_drawn_with_refusion": [1.3, None, -0.4]}
    for column, values in want.items():
        assert [near(r[column]) for r in got] == values, column


def test_totals_days_setpoint_and_events(plan):
    total = reports.plan_totals(plan).first()
    assert [near(total[c]) for c in ("total_cost", "grid_drawn", "solar_drawn", "total_drawn", "total_stored",
                                     "effective_cost", "cost_per_kwh_drawn", "cost_per_kwh_stored",
                                     "eff_per_kwh_drawn")] == [1.8, 1.5, 0.5, 2.0, 1.8, 1.75, 0.9, 1.0, 0.875]
    days = reports.daily_summary(plan).orderBy("date").collect()
    assert [(r.weekday, near(r.cost), near(r.total_drawn_kwh), r.trip_kwh, r.soc_start, r.soc_end) for r in days] == [
        ("Wednesday", 2.0, 1.5, 3.0, 50.0, 45.9), ("Thursday", -0.2, 0.5, 0.0, 45.9, 47.0)]
    now = reports.current_setpoints(plan).first()
    assert (now.amp, now.grid_charge_kwh, now.solar_charge_kwh, near(now.target_soc)) == (15, 1.0, 0.5, 0.534)
    assert [(r.rank, r.slot_idx, r.amp) for r in reports.next_plan_events(plan, 2).orderBy("rank").collect()] == [
        (1, 0, 15), (2, 1, 0)]


def test_digest_names_the_change_and_the_coming_steps(spark, plan):
    before = spark.createDataFrame([(1, 10)], "vehicle_id long, last_amp int")
    text = outbox.render_digests(plan, before).first()
    assert "15 A, not 10 A" in text.subject
    for part in ("1.00 kWh from the grid", "0.50 kWh from the roof", "50 to 53 %", "Wednesday 23:45, 0 A",
                 "Thursday 00:00, 5 A"):
        assert part in text.body
    assert "begins to charge with 15 A" in outbox.render_digests(plan).first().subject


# ---------------------------------------------------------------- calendars
