"""Fleet-wide charging optimisation: one independent plan per (vehicle_id, as_of).

Spark groups the slot rows of each plan (a few hundred rows, one week of 15-minute
slots) and hands each group to the exact dynamic program in ``charging_dp``
through ``applyInPandas``; plans are independent, so the work spreads over every
executor and a plan never depends on row order or on other vehicles. The input
is narrowed to the solver's columns first, because column pruning does not pass
through a Python function.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.frames import spread
from voltaplan.operators import charging_dp as dp

PLAN_KEY = ["vehicle_id", "as_of"]

SOLVER_COLUMNS = ["vehicle_id", "as_of", "slot_idx", "price", "available", "solar_cap",
                  "trip_kwh", "floor_kwh", "ceiling_kwh", "soc0", "charge_eff", "min_kwh",
                  "max_kwh", "solar_refund"]

SCHEDULE_SCHEMA = ("vehicle_id long, as_of timestamp, slot_idx int, grid_kwh double, "
                   "solar_kwh double, status string, objective double, gap double")
CARRY_SCHEMA = ("slot_ts timestamp, price double, trip_kwh double, supercharge_kwh double, "
                "soc0 double, charge_eff double, battery_kwh double, charger_volt double, "
                "phases int, solar_refund double, irradiance double")
CARRIED = ["slot_ts", "price", "trip_kwh", "supercharge_kwh", "soc0", "charge_eff", "battery_kwh",
           "charger_volt", "phases", "solar_refund", "irradiance"]

BOUND_SCHEMA = "vehicle_id long, as_of timestamp, feasible boolean, lower_bound double"


def _ship_by_value() -> None:
    """Send this package's code with the tasks, so executors need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules["voltaplan"])


def plan_input(pdf: pd.DataFrame) -> dp.PlanInput:
    first = pdf.iloc[0]
    return dp.PlanInput(
        price=pdf["price"].to_numpy(float),
        available=pdf["available"].fillna(0).to_numpy(float),
        solar_cap=pdf["solar_cap"].fillna(0.0).to_numpy(float),
        trip=pdf["trip_kwh"].fillna(0.0).to_numpy(float),
        floor=pdf["floor_kwh"].to_numpy(float),
        ceiling=pdf["ceiling_kwh"].to_numpy(float),
        soc0=float(first["soc0"]), charge_eff=float(first["charge_eff"]),
        min_kwh=float(first["min_kwh"]), max_kwh=float(first["max_kwh"]),
        refund=float(0.0 if pd.isna(first["solar_refund"]) else first["solar_refund"]),
        start_penalty=config.START_PENALTY)


def _frame(pdf, grid, solar, status, objective, gap):
    n = len(pdf)
    out = pd.DataFrame({
        "vehicle_id": pdf["vehicle_id"].to_numpy(), "as_of": pdf["as_of"].to_numpy(),
        "slot_idx": pdf["slot_idx"].to_numpy(dtype="int32"),
        "grid_kwh": grid if grid is not None else np.full(n, np.nan),
        "solar_kwh": solar if solar is not None else np.full(n, np.nan),
        "status": status, "objective": objective, "gap": gap})
    if "slot_ts" in pdf.columns:
        for c in CARRIED:
            out[c] = pdf[c].to_numpy()
    return out


def solve_exact(pdf: pd.DataFrame) -> pd.DataFrame:
    """One plan's rows to its optimal schedule (or NULL draws and status infeasible)."""
    pdf = pdf.sort_values("slot_idx", kind="stable").reset_index(drop=True)
    inp = plan_input(pdf)
    r = dp.solve(inp)
    if r.grid is None:
        return _frame(pdf, None, None, r.status, None, None)
    lb = dp.relaxation_bound(inp)
    gap = None if lb is None else max(r.objective - lb, 0.0)
    return _frame(pdf, r.grid, r.solar, r.status, r.objective, gap)


def lower_bound_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("slot_idx", kind="stable").reset_index(drop=True)
    lb = dp.relaxation_bound(plan_input(pdf))
    return pd.DataFrame({"vehicle_id": [pdf["vehicle_id"].iloc[0]], "as_of": [pdf["as_of"].iloc[0]],
                         "feasible": [lb is not None], "lower_bound": [lb]})


def spread_plans(slots: DataFrame) -> DataFrame:
    """Deal the plans out to all executors: a plan's rows are few, but its solve is heavy.

    The grouping that follows reuses this partitioning.
    """
    return spread(slots, *PLAN_KEY)


def optimize_charging(slots: DataFrame, carry: bool = False) -> DataFrame:
    """The cheapest schedule of every plan: grid and solar draw per slot, status, objective and gap.

    ``gap`` is the distance from the objective to ``charging_cost_lower_bound``.

    With ``carry`` the slot inputs the reports read come out next to the draws, so
    the schedule needs no join back to the slots.
    """
    _ship_by_value()
    cols = SOLVER_COLUMNS + ([c for c in CARRIED if c not in SOLVER_COLUMNS] if carry else [])
    schema = SCHEDULE_SCHEMA + (", " + CARRY_SCHEMA if carry else "")
    return spread_plans(slots.select(*cols)).groupBy(*PLAN_KEY).applyInPandas(solve_exact, schema)


def charging_cost_lower_bound(slots: DataFrame) -> DataFrame:
    """Per plan, the cheapest cost of the continuous relaxation, or infeasible."""
    _ship_by_value()
    return spread_plans(slots.select(*SOLVER_COLUMNS)).groupBy(*PLAN_KEY).applyInPandas(
        lower_bound_group, BOUND_SCHEMA)


def unmanaged_charging(slots: DataFrame) -> DataFrame:
    """Per plan, the cost of charging at full power whenever plugged in, until full.

    The baseline for an optimised plan's saving. Solar energy is used first. Minimum power, floor
    and start penalty do not apply, and the battery may fall below empty. A plan has one row per
    slot of its horizon, so its slots fit into one array.
    """
    def charge(state, slot):
        room = F.greatest((slot["ceiling_kwh"] - state["soc"]) / slot["charge_eff"], F.lit(0.0))
        drawn = F.when(slot["available"] == 1, F.least(slot["max_kwh"], room)).otherwise(F.lit(0.0))

        def add(step):
            x, solar = step["x"], F.least(step["x"], step["cap"])
            refund = F.coalesce(slot["solar_refund"], F.lit(0.0))
            left = state["soc"] + slot["charge_eff"] * x - F.coalesce(slot["trip_kwh"], F.lit(0.0))
            return F.struct(left.alias("soc"),
                            (state["drawn"] + x).alias("drawn"), (state["grid"] + x - solar).alias("grid"),
                            (state["cost"] + slot["price"] * (x - solar) - refund * solar).alias("cost"))

        cap = F.greatest(F.coalesce(slot["solar_cap"], F.lit(0.0)), F.lit(0.0))
        return F.transform(F.array(F.struct(drawn.alias("x"), cap.alias("cap"))), add)[0]

    columns = ["slot_idx", "price", "available", "solar_cap", "trip_kwh", "ceiling_kwh", "charge_eff",
               "max_kwh", "solar_refund"]
    plans = slots.groupBy(*PLAN_KEY).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("slots"),
                                         F.first("soc0").alias("soc0"))
    zero = F.lit(0.0)
    start = F.struct(F.col("soc0").alias("soc"), zero.alias("drawn"), zero.alias("grid"), zero.alias("cost"))
    return plans.select(*PLAN_KEY, F.aggregate("slots", start, charge).alias("r")).select(
        *PLAN_KEY, F.col("r.drawn").alias("drawn_kwh"), F.col("r.grid").alias("grid_kwh"),
        F.col("r.cost").alias("cost_kr"), F.col("r.soc").alias("end_kwh"))
