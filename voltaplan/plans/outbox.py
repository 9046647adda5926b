"""Setpoints to the state log, rendered notification digests and the alert outbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import floor_slot, to_local
from voltaplan.operators import alerts as al
from voltaplan.operators import reports as rp
from voltaplan.session import prepare
from voltaplan.sources.tables import Tables

STATE_LOG = "plan_state_log"


def append_state_log(spark: SparkSession, setpoints: DataFrame, path: str) -> DataFrame:
    """Append (vehicle_id, as_of, amp, target_soc) once per (vehicle, as_of)."""
    rows = setpoints.select("vehicle_id", "as_of", F.col("amp").alias("last_amp"), "target_soc")
    return al.append_idempotent(spark, rows, path, ["vehicle_id", "as_of"])


def _num(x: Column, fmt: str) -> Column:
    """Formatted number, or a dash for NULL."""
    return F.when(x.isNull(), F.lit("-")).otherwise(F.format_string(fmt, x))


def render_digests(plan: DataFrame, prior_state: DataFrame | None = None,
                   n: int = config.NEXT_EVENTS) -> DataFrame:
    """Per plan: a message on what the vehicle does now, and a list of what it does next.

    ``prior_state`` holds the ``last_amp`` set before, per vehicle or per plan.
    """
    cur = rp.current_setpoints(plan)
    if prior_state is not None:
        key = [c for c in ("vehicle_id", "as_of") if c in prior_state.columns]
        cur = cur.join(prior_state.select(*key, F.col("last_amp").alias("_prev")), key, "left")
    else:
        cur = cur.withColumn("_prev", F.lit(None).cast("int"))
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    reason = al.describe_change(al.change_kind(F.col("amp"), prev), F.col("amp"), prev)
    battery = F.concat(_num(F.col("soc_pct_before"), "%.0f"), F.lit(" to "),
                       _num(F.col("soc_pct_after"), "%.0f"), F.lit(" %"))
    step = F.concat(
        F.format_string("- %s %02d:%02d, %d A, battery ", F.initcap("weekday"), F.col("hour"),
                        F.col("minute"), F.col("amp")), battery, F.lit(", "),
        _num(F.col("effective_price_kr_per_kwh_drawn_with_refusion"), "%.2f"), F.lit(" kr/kWh"))
    steps = rp.next_plan_events(plan, n).groupBy("vehicle_id", "as_of").agg(
        F.array_sort(F.collect_list(F.struct("rank", step.alias("step")))).alias("_steps"))
    j = cur.join(steps, ["vehicle_id", "as_of"], "left")
    listed = F.when(F.col("_steps").isNull(), F.lit("Nothing else is planned.")).otherwise(
        F.concat(F.lit("Coming up:\n"), F.array_join(F.col("_steps.step"), "\n")))
    when = F.date_format(to_local(floor_slot(F.col("as_of")), config.PLANNER_TZ), "EEEE d MMMM, HH:mm")
    now = F.concat(F.lit("This quarter of an hour takes "), _num(F.col("grid_charge_kwh"), "%.2f"),
                   F.lit(" kWh from the grid and "), _num(F.col("solar_charge_kwh"), "%.2f"),
                   F.lit(" kWh from the roof; the battery goes from "), battery, F.lit("."))
    return j.select("vehicle_id", "as_of", reason.alias("reason"), "amp",
                    F.format_string("Vehicle %d %s", F.col("vehicle_id"), reason).alias("subject"),
                    F.concat_ws("\n\n", when, now, listed).alias("body"))


# ---------------------------------------------------------------- jobs over landed tables

def alert_outbox_rows(t: Tables) -> DataFrame:
    notes = al.notify_plan_changes(t.plan_state)
    missed = al.missed_charge_windows(t.positions, t.vehicles, t.sites, t.charging_processes,
                                      t.plan_state)
    return al.outbox_rows(notes.select("vehicle_id", "as_of", "kind", "amp", "previous_amp").unionByName(
        al.missed_notifications(missed)))


def run_write_alert_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Notifications and missed-charge alerts, appended once each to the outbox table."""
    t = Tables(prepare(spark), base)
    rows = alert_outbox_rows(t)
    sent = al.send_alerts(spark, base, rows)
    return sent.join(rows.select(*al.ALERT_KEY), al.ALERT_KEY, "left_semi").select(*al.OUTBOX_COLUMNS)


def run_missed_charge_windows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return al.missed_charge_windows(t.positions, t.vehicles, t.sites, t.charging_processes,
                                    t.plan_state)
