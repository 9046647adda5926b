"""Plan reports: per-slot plan, before/after charge, effective prices, totals, days.

Every report reads a *schedule*: one row per plan and slot with the slot inputs
(price, trip debit, vehicle constants) and the chosen grid and solar draw. It can
come from the optimiser or from any schedule a caller builds. Plans are keyed by
(vehicle_id, as_of); each window below is per plan, so one partitioning by
vehicle serves all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import round_even, safe_ratio, to_local, weekday_lower, \
    weekday_title

PLAN_KEY = ["vehicle_id", "as_of"]

SCHEDULE_COLUMNS = ["vehicle_id", "as_of", "slot_idx", "slot_ts", "price", "grid_kwh",
                    "solar_kwh", "trip_kwh", "supercharge_kwh", "soc0", "charge_eff",
                    "battery_kwh", "charger_volt", "phases", "solar_refund"]

METRIC_COLUMNS = ["vehicle_id", "slot_idx", "slot_ts", "weekday", "hour", "minute",
                  "price_kr_per_kwh", "trip_kwh_at_departure", "sc_kwh", "grid_charge_kwh",
                  "solar_charge_kwh", "total_charge_kwh", "grid_to_batt_kwh",
                  "solar_to_batt_kwh", "total_to_batt_kwh", "amp", "soc_kwh", "cost_kr"]

def plan_window() -> Window:
    return Window.partitionBy(*PLAN_KEY).orderBy("slot_idx")


def _dec_sum(c: str) -> Column:
    """Sum of a value rounded to 4 decimals, exact and independent of row order."""
    return F.sum(F.col(c).cast("decimal(20,4)")).cast("double")


# ---------------------------------------------------------------- per slot

def soc_trajectory(schedule: DataFrame) -> DataFrame:
    """Battery energy at the end of each slot: soc0 plus stored charge minus trip debits."""
    w = plan_window().rowsBetween(Window.unboundedPreceding, 0)
    step = (F.col("charge_eff") * (F.col("grid_kwh") + F.col("solar_kwh")) - F.col("trip_kwh"))
    return schedule.withColumn("soc_kwh", F.col("soc0") + F.sum(step).over(w))


def charging_session_starts(schedule: DataFrame) -> DataFrame:
    """Active slots, the slots that begin a session, and each active slot's session number."""
    w = plan_window()
    active = (F.col("grid_kwh") + F.col("solar_kwh")) > 0
    s = schedule.withColumn("active", active)
    start = F.col("active") & ((F.col("slot_idx") == 0)
                               | ~F.lag("active", 1, False).over(w))
    s = s.withColumn("session_start", start)
    n = F.sum(F.col("session_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return s.withColumn("session_no", F.when(F.col("active"), n).cast("int"))


def amps(kwh: Column, volt: Column, phases: Column) -> Column:
    """Charger current for a slot's drawn energy, as a whole number of amps."""
    return F.rint(kwh / config.SLOT_HOURS * 1000.0 / (F.sqrt(phases) * volt)).cast("int")


def plan_metrics(with_soc: DataFrame) -> DataFrame:
    """The per-slot plan with the published rounding (half to even)."""
    g, s, e = F.col("grid_kwh"), F.col("solar_kwh"), F.col("charge_eff")
    local = to_local("slot_ts", config.PLANNER_TZ)
    return with_soc.select(
        *PLAN_KEY, "slot_idx", "slot_ts", weekday_lower(local).alias("weekday"),
        F.hour(local).alias("hour"), F.minute(local).alias("minute"),
        round_even(F.col("price"), 5).alias("price_kr_per_kwh"),
        round_even(F.col("trip_kwh"), 3).alias("trip_kwh_at_departure"),
        round_even(F.col("supercharge_kwh"), 3).alias("sc_kwh"),
        round_even(g, 4).alias("grid_charge_kwh"), round_even(s, 4).alias("solar_charge_kwh"),
        round_even(g + s, 4).alias("total_charge_kwh"),
        round_even(g * e, 4).alias("grid_to_batt_kwh"), round_even(s * e, 4).alias("solar_to_batt_kwh"),
        round_even(g * e + s * e, 4).alias("total_to_batt_kwh"),
        amps(g + s, F.col("charger_volt"), F.col("phases")).alias("amp"),
        round_even(F.col("soc_kwh"), 3).alias("soc_kwh"),
        round_even(g * F.col("price"), 4).alias("cost_kr"),
        "battery_kwh", "solar_refund")


def soc_before_after(metrics: DataFrame) -> DataFrame:
    """Battery charge before and after each slot, in percent of the battery."""
    charging = (F.col("grid_charge_kwh") + F.col("solar_charge_kwh")) > 0
    before = F.when(charging, F.col("soc_kwh") - F.col("total_to_batt_kwh")) \
        .otherwise(F.col("soc_kwh") + F.col("trip_kwh_at_departure"))
    return metrics.withColumn("soc_kwh_before", before) \
        .withColumn("soc_pct_before", round_even(F.col("soc_kwh_before") / F.col("battery_kwh") * 100, 1)) \
        .withColumn("soc_pct_after", round_even(F.col("soc_kwh") / F.col("battery_kwh") * 100, 1))


def effective_price(metrics: DataFrame) -> DataFrame:
    """Cost per kWh drawn, cost net of the solar refund, and that per kWh drawn."""
    net = F.col("cost_kr") - F.col("solar_charge_kwh") * F.col("solar_refund")
    return metrics.withColumn(
        "effective_price_kr_per_kwh_drawn", safe_ratio("cost_kr", "total_charge_kwh")) \
        .withColumn("effective_net_cost_kr", net) \
        .withColumn("effective_price_kr_per_kwh_drawn_with_refusion",
                    safe_ratio("effective_net_cost_kr", "total_charge_kwh"))


def plan_events(metrics: DataFrame) -> DataFrame:
    """Slots where a trip departs or energy is drawn (rounded values)."""
    return metrics.filter((F.col("trip_kwh_at_departure") > 0) | (F.col("grid_charge_kwh") > 0)
                          | (F.col("solar_charge_kwh") > 0))


def full_plan(schedule: DataFrame) -> DataFrame:
    """Metrics, before/after charge and effective prices in one pass over the schedule."""
    return effective_price(soc_before_after(plan_metrics(soc_trajectory(schedule))))


# ---------------------------------------------------------------- per plan and day

def _cost_columns(cost: str, solar: str, drawn: str, stored: str, names: dict) -> list[Column]:
    eff = F.col(cost) - F.col(solar) * F.col("solar_refund")
    return [eff.alias(names["eff"]),
            safe_ratio(F.col(cost), F.col(drawn)).alias(names["cd"]),
            safe_ratio(F.col(cost), F.col(stored)).alias(names["cs"]),
            safe_ratio(eff, F.col(drawn)).alias(names["ed"]),
            safe_ratio(eff, F.col(stored)).alias(names["es"])]


def plan_totals(metrics: DataFrame) -> DataFrame:
    """Cost and energy per plan, with average and refund-adjusted cost per kWh."""
    agg = metrics.groupBy(*PLAN_KEY).agg(
        _dec_sum("cost_kr").alias("total_cost"), _dec_sum("grid_charge_kwh").alias("grid_drawn"),
        _dec_sum("solar_charge_kwh").alias("solar_drawn"),
        _dec_sum("total_charge_kwh").alias("total_drawn"),
        _dec_sum("grid_to_batt_kwh").alias("grid_stored"),
        _dec_sum("solar_to_batt_kwh").alias("solar_stored"),
        _dec_sum("total_to_batt_kwh").alias("total_stored"),
        F.first("solar_refund").alias("solar_refund"))
    names = {"eff": "effective_cost", "cd": "cost_per_kwh_drawn", "cs": "cost_per_kwh_stored",
             "ed": "eff_per_kwh_drawn", "es": "eff_per_kwh_stored"}
    return agg.select(*PLAN_KEY, "total_cost", "grid_drawn", "solar_drawn", "total_drawn",
                      "grid_stored", "solar_stored", "total_stored",
                      *_cost_columns("total_cost", "solar_drawn", "total_drawn", "total_stored",
                                     names))


def daily_summary(plan: DataFrame) -> DataFrame:
    """Per plan and local day: energy, trips, cost, costs per kWh, charge at start and end."""
    local = to_local("slot_ts", config.PLANNER_TZ)
    p = plan.withColumn("date", F.to_date(local)).withColumn("weekday", weekday_title(local))
    before = F.when(F.col("soc_pct_before").isNotNull(), F.struct("slot_ts", "soc_pct_before"))
    after = F.when(F.col("soc_pct_after").isNotNull(), F.struct("slot_ts", "soc_pct_after"))
    agg = p.groupBy(*PLAN_KEY, "date", "weekday").agg(
        _dec_sum("grid_charge_kwh").alias("grid_drawn_kwh"),
        _dec_sum("solar_charge_kwh").alias("solar_drawn_kwh"),
        _dec_sum("total_charge_kwh").alias("total_drawn_kwh"),
        _dec_sum("grid_to_batt_kwh").alias("grid_stored_kwh"),
        _dec_sum("solar_to_batt_kwh").alias("solar_stored_kwh"),
        _dec_sum("total_to_batt_kwh").alias("total_stored_kwh"),
        F.sum(F.col("trip_kwh_at_departure").cast("decimal(20,3)")).cast("double").alias("trip_kwh"),
        _dec_sum("cost_kr").alias("cost"),
        F.first("solar_refund").alias("solar_refund"),
        F.min(before).alias("_first"), F.max(after).alias("_last"))
    names = {"eff": "effective_cost", "cd": "cost_per_kwh_drawn", "cs": "cost_per_kwh_stored",
             "ed": "eff_cost_per_kwh_drawn", "es": "eff_cost_per_kwh_stored"}
    return agg.select(*PLAN_KEY, "date", "weekday", "grid_drawn_kwh", "solar_drawn_kwh",
                      "total_drawn_kwh", "grid_stored_kwh", "solar_stored_kwh",
                      "total_stored_kwh", "trip_kwh", "cost",
                      *_cost_columns("cost", "solar_drawn_kwh", "total_drawn_kwh",
                                     "total_stored_kwh", names),
                      F.col("_first.soc_pct_before").alias("soc_start"),
                      F.col("_last.soc_pct_after").alias("soc_end"))


def current_setpoints(plan: DataFrame) -> DataFrame:
    """The first slot of each plan: what to set now and the charge target to remember."""
    return plan.filter(F.col("slot_idx") == 0).select(
        "vehicle_id", "as_of", "amp", "grid_charge_kwh", "solar_charge_kwh", "soc_pct_before",
        "soc_pct_after", (F.col("soc_pct_after") / 100.0).alias("target_soc"))


def next_plan_events(plan: DataFrame, n: int = config.NEXT_EVENTS) -> DataFrame:
    """The first n event slots of each plan with the notification table's columns."""
    w = Window.partitionBy(*PLAN_KEY).orderBy("slot_idx")
    e = plan_events(plan).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return e.select("vehicle_id", "as_of", F.col("rank").cast("int").alias("rank"), "slot_idx",
                    "weekday", "hour", "minute", "amp",
                    "effective_price_kr_per_kwh_drawn_with_refusion", "soc_pct_before",
                    "soc_pct_after")


def fleet_grid_load(schedule: DataFrame, vehicles: DataFrame, sites: DataFrame) -> DataFrame:
    """Planned grid draw per price zone and slot; map-side partial sums keep the shuffle tiny."""
    z = vehicles.select("vehicle_id", "site_id").join(sites.select("site_id", "zone"), "site_id")
    j = schedule.join(z.select("vehicle_id", "zone"), "vehicle_id")
    agg = j.groupBy("zone", "slot_ts").agg(
        F.sum("grid_kwh").alias("grid_kwh"),
        F.count(F.when((F.col("grid_kwh") + F.col("solar_kwh")) > 0, True)).alias("vehicles_charging"))
    return agg.withColumn("peak_kw", F.col("grid_kwh") / config.SLOT_HOURS)


def site_grid_load(schedule: DataFrame, vehicles: DataFrame, connections: DataFrame) -> DataFrame:
    """Planned grid draw per site and slot against the site's connection limit.

    A load exactly at the limit is allowed. Without a known limit, ``headroom_kw`` and
    ``over_limit`` are NULL.
    """
    drawing = (F.col("grid_kwh") + F.col("solar_kwh")) > 0
    load = schedule.join(vehicles.select("vehicle_id", "site_id"), "vehicle_id").groupBy("site_id", "slot_ts").agg(
        F.count_if(drawing).alias("vehicles_charging"), F.sum("grid_kwh").alias("grid_kwh"))
    load = load.withColumn("load_kw", F.col("grid_kwh") / config.SLOT_HOURS)
    return load.join(connections.select("site_id", "max_kw"), "site_id", "left") \
        .withColumn("headroom_kw", F.col("max_kw") - F.col("load_kw")) \
        .withColumn("over_limit", F.col("load_kw") > F.col("max_kw"))
