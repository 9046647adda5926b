"""Fleet planning jobs: statuses, the full planning run, failure alerts and the replay of a period."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import format_hhmm
from voltaplan.operators import alerts as al
from voltaplan.operators import optimize as opt
from voltaplan.operators import reports as rp
from voltaplan.operators.telemetry import merge_sessions
from voltaplan.plans.fleet import PLAN_KEY, FleetPlanner
from voltaplan.plans.outbox import render_digests
from voltaplan.session import lasting_table, new_run_dir, prepare
from voltaplan.sources.keyed import KeyedTable
from voltaplan.sources.tables import Tables
from voltaplan.sources.trip_lists import lists_to_plan_with


def plan_statuses(prechecks: DataFrame, solved: DataFrame) -> DataFrame:
    """The status of every plan: why it was not solved, or what the solver found."""
    per_plan = solved.groupBy(*PLAN_KEY).agg(F.first("status").alias("_solved"),
                                             F.first("objective").alias("objective"))
    j = prechecks.join(per_plan, PLAN_KEY, "left")
    return j.select(*PLAN_KEY, F.coalesce("status", "_solved").alias("status"), "n_slots", "objective",
                    "stuck_trip")


# ---------------------------------------------------------------- the planner's memory and messages

def planner_memory(spark: SparkSession, base: str) -> KeyedTable:
    """The setpoint that the planner last decided for each vehicle."""
    return KeyedTable(spark, lasting_table(spark, base, "planner_state"), "vehicle_id")


def previous_setpoints(setpoints: DataFrame, memory: DataFrame) -> DataFrame:
    """The amps set before each plan: by the vehicle's plan before it, or as remembered (else 0)."""
    before = Window.partitionBy("vehicle_id").orderBy("as_of")
    known = memory.select("vehicle_id", F.col("last_amp").alias("_remembered"))
    return setpoints.select(*PLAN_KEY, "amp").join(known, "vehicle_id", "left").select(
        *PLAN_KEY, F.coalesce(F.lag("amp").over(before), "_remembered", F.lit(0)).alias("last_amp"))


def plan_messages(plan: DataFrame, previous: DataFrame) -> DataFrame:
    """Outbox messages of changed setpoints and of the 21:00 digest, outside quiet hours.

    Each tells the setpoint, the change against ``previous`` and the plan's next events.
    """
    texts = render_digests(plan, previous)
    j = texts.join(previous, PLAN_KEY)
    m = al.local_slot_minute(F.col("as_of"))
    kind = F.coalesce(al.change_kind(F.col("amp"), F.col("last_amp")),
                      F.when(m == config.DIGEST_MINUTE, F.lit("digest")))
    awake = ~m.between(config.QUIET_FROM_MINUTE, config.QUIET_TO_MINUTE)
    return j.withColumn("kind", kind).filter(F.col("kind").isNotNull() & awake).select(*al.OUTBOX_COLUMNS)


REASONS = {"invalid_input": "its battery charge is unknown",
           "no_prices": "there are no electricity prices for its zone",
           "no_irradiance": "there is no solar forecast for its site",
           "trip_infeasible": "the battery cannot hold enough for a trip",
           "infeasible": "no schedule meets its limits and trips"}


def failure_alerts(status: DataFrame) -> DataFrame:
    """One outbox message per plan that failed, with the ``reason``."""
    why = F.coalesce(*[F.when(F.col("status") == name, F.lit(text)) for name, text in REASONS.items()],
                     F.col("status"))
    trip = F.when(F.col("status") == "trip_infeasible",
                  F.format_string(" It leaves on %s at %s.", F.initcap("stuck_trip.day"),
                                  format_hhmm("stuck_trip.start_min")))
    subject = F.format_string("Vehicle %d has no charging plan (%s)", "vehicle_id", "status")
    body = F.concat(F.format_string("Vehicle %d could not be planned, because %s (%s).", F.col("vehicle_id"), why,
                                    F.col("status")), F.coalesce(trip, F.lit("")))
    return status.filter(F.col("status") != "optimal").select(
        *PLAN_KEY, F.lit("plan_failed").alias("kind"), F.col("status").alias("reason"),
        subject.alias("subject"), body.alias("body"))


# ---------------------------------------------------------------- planning

def plan_fleet(spark: SparkSession, base: str, first: datetime, last: datetime | None = None) -> dict[str, DataFrame]:
    """Plan every vehicle at home at every instant of the period, and act on the results.

    Status, plan, totals, days and setpoints are written as tables of this run. Messages go to
    the alert outbox, and each vehicle's last setpoint to the planner's memory, which the next
    run compares with. Vehicles without a plan keep what was remembered. Running an instant
    again sends nothing twice.
    """
    t = Tables(spark, base)
    folder = new_run_dir(spark, "fleet_plan")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    fp = FleetPlanner(t, first, last, lists_to_plan_with(spark, base, t.trip_lists))
    solved = keep(opt.optimize_charging(fp.solvable_slots(), carry=True), "schedule")
    out = {"status": keep(plan_statuses(fp.prechecks(), solved), "status")}
    out["plan"] = keep(rp.full_plan(solved.filter(F.col("status") == "optimal")), "plan")
    out["totals"] = keep(rp.plan_totals(out["plan"]), "totals")
    out["daily"] = keep(rp.daily_summary(out["plan"]), "daily")
    out["setpoints"] = keep(rp.current_setpoints(out["plan"]), "setpoints")

    memory = planner_memory(spark, base)
    known = t.plan_state.select(*al.STATE_COLUMNS)
    if memory.read() is not None:
        known = known.unionByName(memory.read().select(*al.STATE_COLUMNS))
    previous = previous_setpoints(out["setpoints"], al.latest_plan_state(known, first, strictly_before=True))
    messages = plan_messages(out["plan"], previous).unionByName(
        failure_alerts(out["status"]).select(*al.OUTBOX_COLUMNS))
    out["alerts"] = keep(messages, "alerts")
    al.send_alerts(spark, base, out["alerts"])
    memory.update(out["setpoints"].select(*PLAN_KEY, F.col("amp").alias("last_amp"), "target_soc"), al.newest_state)
    return out


# ---------------------------------------------------------------- jobs over landed tables

def run_build_charging_slots(spark: SparkSession, base: str,
                             as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    return FleetPlanner(Tables(prepare(spark), base), as_of).charging_slots()


def run_optimize_charging(spark: SparkSession, base: str,
                          as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    slots = FleetPlanner(Tables(prepare(spark), base), as_of).charging_slots()
    return opt.optimize_charging(slots).select("vehicle_id", "as_of", "slot_idx", "grid_kwh",
                                               "solar_kwh", "status")


def run_optimize_charging_bounded(spark: SparkSession, base: str,
                                  as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Schedules with their objective and its gap to the continuous lower bound.

    The optimiser bounds its own work by what can still beat a quickly found schedule, so
    these schedules are optimal as well.
    """
    return opt.optimize_charging(FleetPlanner(Tables(prepare(spark), base), as_of).charging_slots())


def run_charging_cost_lower_bound(spark: SparkSession, base: str,
                                  as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    slots = FleetPlanner(Tables(prepare(spark), base), as_of).charging_slots()
    return opt.charging_cost_lower_bound(slots)


def run_unmanaged_charging_cost(spark: SparkSession, base: str,
                                as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """What each vehicle at home would pay if it simply charged whenever it is plugged in."""
    return opt.unmanaged_charging(FleetPlanner(Tables(prepare(spark), base), as_of).charging_slots())


def run_plan_status(spark: SparkSession, base: str,
                    as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    fp = FleetPlanner(Tables(prepare(spark), base), as_of)
    return plan_statuses(fp.prechecks(), opt.optimize_charging(fp.solvable_slots())).drop("stuck_trip")


def run_plan_failure_alerts(spark: SparkSession, base: str,
                            as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Tell the owner of every vehicle at home without a plan why there is none."""
    fp = FleetPlanner(Tables(prepare(spark), base), as_of)
    path = new_run_dir(spark, "plan_failures")
    alerts = failure_alerts(plan_statuses(fp.prechecks(), opt.optimize_charging(fp.solvable_slots())))
    alerts.write.parquet(path)
    alerts = spark.read.schema(alerts.schema).parquet(path)
    al.send_alerts(spark, base, alerts.select(*al.OUTBOX_COLUMNS))
    return alerts


def run_plan_fleet_charging(spark: SparkSession, base: str,
                            as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The full planning run; returns each planned vehicle's status, setpoint and cost."""
    out = plan_fleet(prepare(spark), base, as_of)
    sp = out["setpoints"].select("vehicle_id", "amp", "target_soc")
    tot = out["totals"].select("vehicle_id", "total_cost", "total_drawn", "total_stored")
    return out["status"].drop("stuck_trip").join(sp, "vehicle_id", "left").join(tot, "vehicle_id", "left")


def run_plan_reports(spark: SparkSession, base: str,
                     as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The optimised per-slot plan of every planned vehicle (totals and days are derived)."""
    fp = FleetPlanner(Tables(prepare(spark), base), as_of)
    solved = opt.optimize_charging(fp.solvable_slots(), carry=True)
    return rp.full_plan(solved.filter(F.col("status") == "optimal"))


def run_daily_summary_of_plans(spark: SparkSession, base: str,
                               as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Daily energy and cost of the optimised plan of every vehicle at home."""
    return rp.daily_summary(run_plan_reports(spark, base, as_of))


def run_backfill_plans(spark: SparkSession, base: str, first: datetime = config.DEFAULT_AS_OF,
                       last: datetime | None = None) -> DataFrame:
    """Replay the planner at every 15-minute instant from ``first`` until ``last`` (an hour later).

    All plans of the period are built and solved in one pass. Returns each plan's first slot,
    the only one that is acted on, with the energy and cost that the vehicle really drew then.
    """
    t = Tables(prepare(spark), base)
    fp = FleetPlanner(t, first, last or first + timedelta(hours=1))
    solved = opt.optimize_charging(fp.solvable_slots(), carry=True)
    path = new_run_dir(spark, "backfill_plans")
    rp.full_plan(solved.filter(F.col("status") == "optimal")).filter(F.col("slot_idx") == 0).select(
        *PLAN_KEY, "slot_ts", F.col("total_charge_kwh").alias("planned_kwh"),
        F.col("cost_kr").alias("planned_cost_kr"), "price_kr_per_kwh").write.parquet(path)
    acted = spark.read.parquet(path)
    actual = actual_slot_energy(t.charging_processes, acted.select("vehicle_id", "slot_ts"))
    return acted.join(actual, ["vehicle_id", "slot_ts"], "left").withColumn(
        "actual_kwh", F.coalesce("actual_kwh", F.lit(0.0))).withColumn(
        "actual_cost_kr", F.col("actual_kwh") * F.col("price_kr_per_kwh"))


def actual_slot_energy(sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """Energy the closed sessions drew in each (vehicle, slot), spread evenly over each session."""
    m = merge_sessions(sessions).filter(F.col("end_date").isNotNull()
                                        & (F.col("end_date") > F.col("start_date")))
    drawn = F.greatest(F.col("charge_energy_added"),
                       F.coalesce(F.col("charge_energy_used"), F.col("charge_energy_added")))
    m = m.withColumn("_rate", drawn / (F.unix_seconds("end_date") - F.unix_seconds("start_date")))
    k = slots.withColumn("_day", F.to_date("slot_ts"))
    spans = m.select("vehicle_id", "start_date", "end_date", "_rate", F.explode(F.sequence(
        F.to_date("start_date"), F.to_date("end_date"))).alias("_day"))
    j = k.join(spans, ["vehicle_id", "_day"])
    s0, s1 = F.unix_seconds("slot_ts"), F.unix_seconds("slot_ts") + config.SLOT_SECONDS
    overlap = F.least(s1, F.unix_seconds("end_date")) - F.greatest(s0, F.unix_seconds("start_date"))
    j = j.filter(overlap > 0)
    return j.groupBy("vehicle_id", "slot_ts").agg(F.sum(overlap * F.col("_rate")).alias("actual_kwh"))
