"""Decoders of landed payloads and the cost bound on small made-up inputs."""

import numpy as np

from voltaplan.operators import charging_dp as dp
from voltaplan.sources.price_feeds import decode_map_forecast
from voltaplan.sources.trip_lists import decode_trip_lists


def test_map_forecast_drops_only_the_entry_that_is_no_number(spark):
    body = '{"2024-04-10T10:00:00Z": 12.5, "2024-04-10T11:00:00Z": "n/a", "2024-04-10T12:00:00Z": -3}'
    rows = spark.createDataFrame([(1, "forecast_map", "ZN1", None, body)],
                                 "payload_id long, source string, zone string, fetched_at timestamp, body string")
    got = decode_map_forecast(rows).collect()
    assert sorted(r["price"] for r in got) == [-3.0, 12.5]


def test_trip_list_must_be_an_array(spark):
    bodies = ['{"day": "monday", "away_start": "08:00"}', '[{"day": "monday", "away_start": "08:00"}]']
    rows = spark.createDataFrame([(i, 1, None, b) for i, b in enumerate(bodies)],
                                 "list_id long, vehicle_id long, written_at timestamp, body string")
    got = {r["list_id"]: (r["day"], r["error"] is None) for r in decode_trip_lists(rows).collect()}
    assert got == {0: (None, False), 1: ("monday", True)}


def test_cost_bound_where_floor_equals_ceiling():
    one = np.ones(1)
    plan = dp.PlanInput(price=one, available=one, solar_cap=0 * one, trip=0 * one, floor=1.5 * one,
                        ceiling=1.5 * one, soc0=0.0, charge_eff=1.0, min_kwh=0.0, max_kwh=3.0, refund=0.0)
    assert abs(dp.relaxation_bound(plan) - 1.5) < 1e-9
