"""Looking back at sessions, plans and forecasts, with values worked out by hand."""

import json
import os
import random
from datetime import date, datetime, timedelta, timezone

from conftest import assert_same_rows, data_dir, duck
from voltaplan.operators import history, optimize, trips
from voltaplan.sources.tables import SCHEMAS

NIGHT = datetime(2024, 4, 10, 0, 0, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    return NIGHT + timedelta(hours=hours)


def naive(t: datetime) -> datetime:
    return t.replace(tzinfo=None)


def spot(payload_id, fetched, values):
    """A made-up spot price document; a value of 80 per MWh is 10 ore/kWh with tax."""
    points = [{"start": at(h).isoformat(), "value": v} for h, v in values.items()]
    return (payload_id, "spot", "DK1", fetched, json.dumps({"areas": {"DK1": {"values": points}}}))


def most_joined_rows(df) -> int:
    """The largest number of rows that a join of the query returns."""
    df.collect()
    todo, most = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(node.plan())
        if "Join" in name:
            most = max(most, node.metrics().apply("numOutputRows").value())
        todo += [node.children().apply(i) for i in range(node.children().size())]
    assert most, "no join was found"
    return most


def world(spark):
    """Made-up tables: flat fees of 0.5 kr, a band of 0.1 kr from 3:00 local, prices for three hours."""
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    sites = table("sites", [(1, "DK1", "t", "Europe/Copenhagen", 0.0, 0.0, 0.0, 0.0, 0.0, 0.1, 0.1, 0.1, 0.2, 0.0)])
    car = ("c", "m", 0.15, 60.0, 10.0, 90.0, 11.0, 6.0, 230.0, 3)
    vehicles = table("vehicles", [(7, 1, *car), (8, 99, *car)])
    tariffs = table("tariffs", [("t", date(2024, 1, 1), None, 3, 24, 0.1)])
    feeds = table("price_feeds", [
        spot(1, at(-12), {0: 8000.0, 1: 8000.0}), spot(2, at(-11), {0: 80.0 * 100, 1: 160.0 * 100, 2: -8000.0}),
        (3, "forecast_map", "DK1", at(0), json.dumps({at(-1).isoformat(): 1.0, at(1).isoformat(): 1900.0,
                                                      at(2).isoformat(): -700.0, at(90).isoformat(): 5.0}))])
    sessions = table("charging_processes", [
        (1, 7, at(0.5), at(2), 3.0, 1.0, 10, 50, 90), (2, 7, at(2.5), at(4.5), None, 4.0, 10, 50, 90),
        (3, 7, at(5), at(5), 2.0, None, 10, 50, 0), (4, 8, at(0), at(1), 5.0, 5.0, 10, 50, 60),
        (5, 7, at(1), at(2), None, None, 10, 50, 60), (6, 7, at(1), None, 9.0, 9.0, 10, None, None),
        (7, 7, at(1), at(1), 2.0, None, 10, 50, 0), (1, 7, at(0.5), None, 0.5, 0.5, 10, None, None)])
    found = history.finished_sessions(sessions, vehicles, sites)
    return feeds, found, history.priced_hours(found, history.final_spot_prices(feeds), tariffs)


def test_sessions_cost_what_each_hour_cost(spark):
    _, sessions, hours = world(spark)
    got = {r.session_id: (r.site_id, r.drawn_kwh, r.priced_kwh, r.cost_kr and round(r.cost_kr, 9))
           for r in history.charging_session_costs(sessions, hours).collect()}
    # Prices: 10 + 0.5 kr at 0:00 UTC (2:00 local), 20 + 0.6 kr at 1:00, -10 + 0.6 kr at 2:00.
    assert got == {1: (1, 3.0, 3.0, round(1 * 10.5 + 2 * 20.6, 9)), 2: (1, 4.0, 1.0, -9.4), 3: (1, 2.0, 0.0, 0.0),
                   4: (None, 5.0, 0.0, 0.0), 5: (1, None, None, None), 7: (1, 2.0, 2.0, 41.2)}


def test_plans_meet_the_part_of_sessions_inside_their_span(spark):
    _, _, hours = world(spark)
    spans = {1: (7, -30, 48), 2: (7, 0.75, 1), 3: (7, 1, 0), 4: (9, 0, 5), 5: (7, 1, 1.5), 6: (7, 0, 1), 7: (7, 1, 48),
             8: (7, -30, 0)}
    plans = [(i, v, at(a), at(b), None, 1.0) for i, (v, a, b) in spans.items()]
    rows = history.planned_vs_actual(spark.createDataFrame(plans + plans[:2], SCHEMAS["plan_costs"]), hours).collect()
    got = {r.plan_id: tuple(round(x, 9) for x in (r.actual_kwh, r.priced_kwh, r.actual_cost)) for r in rows}
    assert len(rows) == 8
    # The session without length at 1:00 belongs to spans that start there, not to those that end there.
    assert got[2] == (0.5, 0.5, 5.25)
    assert got[5] == (3.0, 3.0, round(3 * 20.6, 9))
    assert got[3] == got[4] == got[8] == (0.0, 0.0, 0.0)
    assert got[1][0] == 3 + 4 + 2 + 2
    assert all(abs(whole - a - b) < 1e-9 for whole, a, b in zip(got[1], got[6], got[7]))


def test_plans_meet_overlapping_sessions_without_pairing_them(spark):
    # Made-up sessions of one busy vehicle that all overlap, and overlapping plans, within one day.
    rng = random.Random(5)
    hour = history.HOUR
    pieces = []
    for _ in range(400):
        h, a, b = rng.randrange(24), rng.randrange(hour), rng.randrange(hour)
        pieces.append((7, h * hour + min(a, b), h * hour + max(a, b), rng.random(), rng.choice([None, 1.0, -2.0])))
    spans = [sorted(rng.randrange(24 * hour) for _ in range(2)) for _ in range(500)]
    hours = spark.createDataFrame(pieces, "vehicle_id long, piece_from long, piece_to long, kwh double, price_kr double")
    plans = spark.createDataFrame([(i, 7, a, b) for i, (a, b) in enumerate(spans)], "plan_id long, vehicle_id long, "
                                  "a long, b long").selectExpr("plan_id", "vehicle_id", "timestamp_micros(a) AS as_of",
                                  "timestamp_micros(b) AS horizon_end", "0D AS planned_kwh", "0D AS planned_cost")
    found = history.planned_vs_actual(plans, hours)
    assert most_joined_rows(found) <= 2 * len(spans)
    for r in found.collect():
        begin, end = spans[r.plan_id]
        parts = [(kwh * max(min(t, end) - max(f, begin), 0) / (t - f), price) for _, f, t, kwh, price in pieces]
        assert abs(r.actual_kwh - sum(kwh for kwh, _ in parts)) < 1e-9
        assert abs(r.priced_kwh - sum(kwh for kwh, price in parts if price)) < 1e-9
        assert abs(r.actual_cost - sum(kwh * price for kwh, price in parts if price)) < 1e-9


def test_forecast_error_counts_only_hours_ahead_with_a_price(spark):
    rows = history.price_forecast_error(world(spark)[0]).collect()
    assert [tuple(r) for r in rows] == [("DK1", "forecast_map", 0, 2, 100.0, 200.0)]


def test_plan_stability_matches_sql(spark):
    columns = ["vehicle_id", "plans", "steps", "changes", "switches", "mean_change_a", "max_change_a",
               "mean_cost_change"]
    for base in (data_dir(), os.path.join(os.path.dirname(data_dir()), "odd")):
        assert_same_rows(history.run_plan_stability(spark, base), duck(base), history.PLAN_STABILITY_SQL, columns)


def test_unmanaged_charging_stops_when_full_and_resumes_after_a_trip(spark):
    # soc 8 of 10, efficiency 0.5, at most 3 kWh a slot; a trip of 4 kWh leaves in slot 2.
    slots = [(7, NIGHT, i, 2.0, a, c, d, 10.0, 8.0, 0.5, 3.0, 0.25) for i, (a, c, d) in enumerate(
        [(1, 1.0, 0.0), (1, -1.0, 0.0), (0, 9.0, 4.0), (1, None, None)])]
    df = spark.createDataFrame(slots[::-1], "vehicle_id long, as_of timestamp, slot_idx int, price double, "
                               "available int, solar_cap double, trip_kwh double, ceiling_kwh double, soc0 double, "
                               "charge_eff double, max_kwh double, solar_refund double")
    row = optimize.unmanaged_charging(df).first()
    # Draws 3 (one of it solar), 1, 0 and 3 kWh.
    assert (row.drawn_kwh, row.grid_kwh, row.cost_kr, row.end_kwh) == (7.0, 6.0, 11.75, 7.5)


def test_dated_trips_block_their_real_slots(spark):
    # Overnight off the grid, one that began before the first slot, and one without length.
    rows = [(7, at(0.3), at(25.1), 5.0, 1.0), (7, at(-3), at(0.25), 9.0, None), (7, at(30), at(30), 2.0, None),
            (8, at(167.9), at(200), 3.0, None), (9, at(-5), at(-4), 3.0, None)]
    df = spark.createDataFrame(rows, "vehicle_id long, start_ts timestamp, end_ts timestamp, need_kwh double, "
                               "supercharge_kwh double")
    got = {(r.vehicle_id, r.slot_idx): r for r in trips.dated_trip_slots(df, at(0.1)).collect()}
    assert len(got) == 3 * 672
    assert [i for v, i in sorted(got) if v == 7 and not got[v, i].available] == list(range(0, 101))
    assert {k: (r.trip_kwh, r.supercharge_kwh) for k, r in got.items() if r.trip_kwh} == {
        (7, 1): (5.0, 1.0), (7, 120): (2.0, 0.0), (8, 671): (3.0, 0.0)}
    assert got[7, 1].slot_ts == naive(at(0.25)) and [i for v, i in got if v == 8 and not got[v, i].available] == [671]
