import itertools
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from voltaplan.operators import charging_dp as dp
from voltaplan.operators import optimize as opt

STEP = 0.25
PENALTY = 0.001


def brute_force(inp: dp.PlanInput, levels):
    """Cheapest schedule over every combination of draw levels (0 = off), or None."""
    best = None
    H = len(inp.price)
    for xs in itertools.product(levels, repeat=H):
        x = np.array(xs, dtype=float)
        on = x > 0
        if np.any(on & ((x < inp.min_kwh - 1e-12) | (x > inp.max_kwh * inp.available + 1e-12))):
            continue
        if np.any(on & (inp.solar_cap < 0)):
            continue
        soc = inp.soc0 + np.cumsum(inp.charge_eff * x - inp.trip)
        if np.any(soc < inp.floor - 1e-9) or np.any(soc > inp.ceiling + 1e-9):
            continue
        cap = np.maximum(inp.solar_cap, 0.0)
        use_solar = (inp.price + inp.refund > 0)
        solar = np.where(use_solar, np.minimum(x, cap), 0.0)
        grid = x - solar
        starts = on & ~np.concatenate([[False], on[:-1]])
        cost = float(np.sum(inp.price * grid - inp.refund * solar) + PENALTY * starts.sum())
        if best is None or cost < best:
            best = cost
    return best


def random_plan(rng, H):
    soc0 = STEP * rng.integers(4, 12)
    trip = np.where(rng.random(H) < 0.3, STEP * rng.integers(1, 8, H), 0.0)
    floor = np.full(H, soc0 - 1.0)
    ceiling = np.full(H, soc0 + STEP * rng.integers(2, 10))
    return dp.PlanInput(
        price=np.round(rng.uniform(-0.3, 2.0, H), 2),
        available=(rng.random(H) < 0.85).astype(float),
        solar_cap=np.where(rng.random(H) < 0.1, -1.0, STEP * rng.integers(0, 3, H)),
        trip=trip, floor=floor, ceiling=ceiling, soc0=soc0, charge_eff=1.0,
        min_kwh=0.5, max_kwh=1.5, refund=float(rng.choice([0.0, 0.1])),
        start_penalty=PENALTY)


def test_a_plan_that_need_not_charge_is_solved_without_a_search(monkeypatch):
    n = 96
    inp = dp.PlanInput(price=np.linspace(0.5, 2.0, n), available=np.ones(n), solar_cap=np.zeros(n), trip=np.zeros(n),
                       floor=np.full(n, 20.0), ceiling=np.full(n, 40.0), soc0=20.0, charge_eff=0.9, min_kwh=0.3,
                       max_kwh=2.0, refund=0.1)
    monkeypatch.setattr(dp, "search", None)
    r = dp.solve(inp)
    assert (r.status, r.objective, r.grid.sum(), r.solar.sum()) == ("optimal", 0.0, 0.0, 0.0)


@pytest.mark.parametrize("seed", range(40))
def test_exact_solver_matches_brute_force_on_grid_instances(seed):
    rng = np.random.default_rng(seed)
    inp = random_plan(rng, H=4)
    levels = [0.0] + list(np.arange(inp.min_kwh, inp.max_kwh + 1e-9, STEP))
    want = brute_force(inp, levels)
    got = dp.solve(inp)
    if want is None:
        assert got.status == "infeasible"
        return
    assert got.status == "optimal"
    assert dp.violations(inp, got.grid, got.solar) <= 1e-6
    assert abs(got.objective - want) <= 1e-6 * max(1.0, abs(want))


@pytest.mark.parametrize("seed", range(10))
def test_exact_solver_never_worse_than_any_grid_schedule(seed):
    # Losses make the optimum leave the grid; the solver must still beat every grid schedule.
    rng = np.random.default_rng(100 + seed)
    inp = random_plan(rng, H=4)
    inp.charge_eff = 0.9
    levels = [0.0] + list(np.arange(inp.min_kwh, inp.max_kwh + 1e-9, STEP / 2))
    want = brute_force(inp, levels)
    got = dp.solve(inp)
    if got.status == "optimal":
        assert dp.violations(inp, got.grid, got.solar) <= 1e-6
        if want is not None:
            assert got.objective <= want + 1e-9
    else:
        assert want is None


def test_minimum_power_makes_cheapest_first_wrong():
    # Need 1.2 kWh; the cheapest slot alone cannot take less than its minimum of 1 kWh.
    inp = dp.PlanInput(price=np.array([0.1, 1.0, 5.0]), available=np.ones(3),
                       solar_cap=np.zeros(3), trip=np.array([0.0, 0.0, 1.2]),
                       floor=np.array([0.0, 0.0, 0.0]), ceiling=np.full(3, 10.0),
                       soc0=0.0, charge_eff=1.0, min_kwh=1.0, max_kwh=2.0, refund=0.0)
    r = dp.solve(inp)
    assert r.status == "optimal"
    assert np.allclose(r.grid, [1.2, 0.0, 0.0])
    assert abs(r.objective - (0.12 + PENALTY)) < 1e-12


def test_relaxation_is_a_lower_bound():
    for seed in range(20):
        inp = random_plan(np.random.default_rng(200 + seed), H=6)
        r = dp.solve(inp)
        lb = dp.relaxation_bound(inp)
        if r.status == "optimal":
            assert lb is not None and lb <= r.objective + 1e-9


def _frame(vehicle_id, price, available, cap, trip, floor, ceiling, soc0):
    n = len(price)
    return pd.DataFrame({
        "vehicle_id": vehicle_id, "as_of": pd.Timestamp("2024-04-10 10:00"),
        "slot_idx": np.arange(n, dtype="int32"), "price": price, "available": available,
        "solar_cap": cap, "trip_kwh": trip, "floor_kwh": floor, "ceiling_kwh": ceiling,
        "soc0": soc0, "charge_eff": 1.0, "min_kwh": 0.5, "max_kwh": 1.5, "solar_refund": None})


def test_fleet_optimiser_on_spark(spark):
    feasible = _frame(1, [0.3, 0.1, 0.2, 0.5], [1, 1, 1, 1], [0.0, 0.0, 0.0, 0.0],
                      [0.0, 0.0, 0.0, 2.0], [5.0, 5.0, 5.0, 4.0], [8.0] * 4, 5.0)
    # Odd plan: a departure needs more than the charger can deliver, so no schedule exists.
    infeasible = _frame(2, [0.3, 0.1], [1, 1], [0.0, 0.0], [0.0, 9.0], [5.0, 5.0],
                        [8.0, 8.0], 5.0)
    # Rows arrive out of order; the result must not depend on it.
    pdf = pd.concat([feasible, infeasible]).sample(frac=1.0, random_state=3)
    slots = spark.createDataFrame(pdf, "vehicle_id long, as_of timestamp, slot_idx int, "
                                       "price double, available int, solar_cap double, "
                                       "trip_kwh double, floor_kwh double, ceiling_kwh double, "
                                       "soc0 double, charge_eff double, min_kwh double, "
                                       "max_kwh double, solar_refund double")
    out = opt.optimize_charging(slots).toPandas().sort_values(["vehicle_id", "slot_idx"])
    one = out[out.vehicle_id == 1]
    assert set(one.status) == {"optimal"}
    assert np.allclose(one.grid_kwh, [0.0, 1.0, 0.0, 0.0])
    two = out[out.vehicle_id == 2]
    assert set(two.status) == {"infeasible"} and two.grid_kwh.isna().all()
    assert len(out) == 6


def test_quick_search_gives_feasible_schedules_and_honest_status():
    for seed in range(20):
        inp = random_plan(np.random.default_rng(300 + seed), H=8)
        exact = dp.solve(inp)
        to_go = dp.cost_to_go(inp)
        if to_go is None:
            assert exact.status == "infeasible"
            continue
        quick = dp.search(inp, to_go, dp.INF, max_pieces=1)
        if quick.grid is not None:
            assert dp.violations(inp, quick.grid, quick.solar) <= 1e-6
            if exact.status == "optimal":
                assert quick.objective >= exact.objective - 1e-9
        if quick.status == "optimal":
            assert abs(quick.objective - exact.objective) <= 1e-9
        if exact.status == "infeasible":
            assert quick.status in ("infeasible", "limit_reached") and quick.grid is None


@pytest.mark.parametrize("seed", range(12))
def test_leaving_out_hopeless_pieces_keeps_the_optimum_of_a_day(seed):
    # Losses and 24 slots give many pieces; the search without any bound is the yardstick.
    inp = random_plan(np.random.default_rng(400 + seed), H=24)
    inp.charge_eff = 0.9
    inp.trip = inp.trip * 0.4
    got = dp.solve(inp)
    to_go = dp.cost_to_go(inp)
    want = None if to_go is None else dp.search(inp, to_go, dp.INF)
    if want is None or want.status == "infeasible":
        assert got.status == "infeasible"
    else:
        assert got.status == want.status == "optimal"
        assert dp.violations(inp, got.grid, got.solar) <= 1e-6
        assert abs(got.objective - want.objective) <= 1e-8


def test_a_week_takes_little_time_and_memory():
    # 672 slots, with hourly prices, a trip a day and made-up solar energy at noon.
    h = np.arange(672)
    rng = np.random.default_rng(7)
    inp = dp.PlanInput(
        price=np.repeat(np.round(rng.uniform(0.2, 2.5, 168), 4), 4), available=((h % 96 < 32) | (h % 96 > 68)).astype(float),
        solar_cap=np.where(abs(h % 96 - 50) < 24, 0.3, 0.0), trip=np.where(h % 96 == 32, 9.0, 0.0),
        floor=np.full(672, 8.0), ceiling=np.full(672, 60.0), soc0=30.0, charge_eff=0.91,
        min_kwh=1.0, max_kwh=2.75, refund=0.6, start_penalty=PENALTY)
    began = time.process_time()
    got = dp.solve(inp)
    assert time.process_time() - began < 0.8
    assert got.status == "optimal" and dp.violations(inp, got.grid, got.solar) <= 1e-6
    tracemalloc.start()
    dp.solve(inp)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
