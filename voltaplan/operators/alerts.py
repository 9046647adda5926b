"""Planner state, setpoint-change notifications, missed-charge alarms and the outbox.

The state log can hold a very large share of its rows for one vehicle, so the
replay that needs "the previous row" never windows over a whole vehicle: rows
are windowed per vehicle and UTC day (at most 96 plans a day), and each day's
first row takes its predecessor from the vehicle's previous day's last row,
found through a per-day aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import distance_m, floor_slot, fraction, minute_of_day, to_local, \
    ts_lit
from voltaplan.operators.telemetry import latest_positions, merge_sessions, open_sessions
from voltaplan.session import ensure_checkpoint_dir, lasting_table, prepare, read_if_written
from voltaplan.sources.keyed import KeyedTable, newest_rows
from voltaplan.sources.tables import Tables

OUTBOX_COLUMNS = ["vehicle_id", "as_of", "kind", "subject", "body"]


# ---------------------------------------------------------------- state

def state_order() -> Column:
    return F.struct("as_of", "last_amp", F.coalesce(F.col("target_soc"), F.lit(0.0)))


def latest_plan_state(plan_state: DataFrame, as_of: datetime | None = None,
                      strictly_before: bool = False) -> DataFrame:
    """Each vehicle's newest state row (ties: larger amps, then larger target)."""
    s = plan_state
    if as_of is not None:
        t = ts_lit(as_of)
        s = s.filter(F.col("as_of") < t if strictly_before else F.col("as_of") <= t)
    best = s.groupBy("vehicle_id").agg(
        F.max_by(F.struct("as_of", "last_amp", "target_soc"), state_order()).alias("r"))
    return best.select("vehicle_id", F.col("r.as_of").alias("state_as_of"),
                       F.col("r.last_amp").alias("last_amp"),
                       F.coalesce(F.col("r.target_soc"), F.lit(0.0)).alias("target_soc"))


STATE_COLUMNS = ["vehicle_id", "as_of", "last_amp", "target_soc"]
newest_state = newest_rows("vehicle_id", "as_of", "last_amp", "target_soc")


# ---------------------------------------------------------------- change replay

def distinct_plans(plan_state: DataFrame) -> DataFrame:
    """One state row per (vehicle, as_of), keeping the larger amps."""
    return plan_state.groupBy("vehicle_id", "as_of").agg(F.max("last_amp").alias("last_amp"))


def with_previous_amp(rows: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """previous_amp per vehicle in as_of order; for the first row ``last_amp`` of ``before``, or 0.

    Windows are bounded to one vehicle-day; the carry across days comes from a
    small per-day table, so one busy vehicle never sits in a single task.
    """
    r = rows.withColumn("_day", F.to_date("as_of"))
    daily = r.groupBy("vehicle_id", "_day").agg(
        F.max_by("last_amp", "as_of").alias("_day_last"))
    wd = Window.partitionBy("vehicle_id").orderBy("_day")
    carry = daily.select("vehicle_id", "_day", F.lag("_day_last").over(wd).alias("_carry"))
    if before is not None:
        carry = carry.join(before.select("vehicle_id", F.col("last_amp").alias("_before")), "vehicle_id", "left") \
            .withColumn("_carry", F.coalesce("_carry", "_before")).drop("_before")
    carry = carry.fillna(0, ["_carry"])
    w = Window.partitionBy("vehicle_id", "_day").orderBy("as_of")
    out = r.join(carry, ["vehicle_id", "_day"])
    return out.withColumn("previous_amp",
                          F.coalesce(F.lag("last_amp").over(w), F.col("_carry")).cast("int")) \
        .drop("_day", "_carry")


def change_kind(amp: Column, previous: Column) -> Column:
    return (F.when((previous == 0) & (amp > 0), F.lit("started"))
            .when((previous > 0) & (amp == 0), F.lit("stopped"))
            .when((previous > 0) & (amp > 0) & (amp != previous), F.lit("changed")))


def local_slot_minute(ts: Column) -> Column:
    return minute_of_day(to_local(floor_slot(ts), config.PLANNER_TZ))


def notify_plan_changes(plan_state: DataFrame) -> DataFrame:
    """Notifications the planner would send: started, stopped, changed or the 21:00 digest."""
    r = with_previous_amp(distinct_plans(plan_state))
    m = local_slot_minute(F.col("as_of"))
    kind = F.coalesce(change_kind(F.col("last_amp"), F.col("previous_amp")),
                      F.when(m == config.DIGEST_MINUTE, F.lit("digest")))
    quiet = (m >= config.QUIET_FROM_MINUTE) & (m <= config.QUIET_TO_MINUTE)
    out = r.withColumn("kind", kind).filter(F.col("kind").isNotNull() & ~quiet)
    return out.select("vehicle_id", "as_of", "kind", F.col("last_amp").alias("amp"),
                      "previous_amp")


def setpoint_changes(plan_state: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Started, stopped and changed events with no quiet hours.

    ``before`` holds the state (``as_of``, ``last_amp``) of each vehicle that earlier rows led to;
    rows that are not after it are ignored.
    """
    plans = distinct_plans(plan_state)
    if before is not None:
        done = before.select("vehicle_id", F.col("as_of").alias("_done"))
        plans = plans.join(done, "vehicle_id", "left") \
            .filter(F.col("_done").isNull() | (F.col("as_of") > F.col("_done"))).drop("_done")
    r = with_previous_amp(plans, before)
    kind = change_kind(F.col("last_amp"), F.col("previous_amp"))
    return r.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "vehicle_id", "as_of", "kind", F.col("last_amp").alias("amp"), "previous_amp")


# ---------------------------------------------------------------- missed charge

def missed_charge_rule(home: Column, charging: Column, last_amp: Column, soc: Column,
                       target: Column, rounding: str = "unit") -> Column:
    """Home, idle, the last plan asked for current, and charge below target.

    ``unit`` compares values rounded half-even to whole numbers, as the planner
    stores them (fractions, so it fires only when soc <= 0.5 < target);
    ``percent`` compares whole percents.
    """
    scale = 100.0 if rounding == "percent" else 1.0
    below = F.rint(soc * scale) < F.rint(target * scale)
    return home & ~charging & (last_amp > 0) & soc.isNotNull() & below


def missed_charge_alarm(vehicles: DataFrame, sites: DataFrame, positions: DataFrame,
                        sessions: DataFrame, plan_state: DataFrame, as_of: datetime,
                        rounding: str = "unit") -> DataFrame:
    """Vehicles that are home, not charging and below the target the last plan set."""
    latest = latest_positions(positions, as_of)
    homes = vehicles.select("vehicle_id", "site_id").join(sites.select("site_id", "lat", "lon"),
                                                          "site_id")
    charging = open_sessions(merge_sessions(sessions), as_of).select("vehicle_id").distinct() \
        .withColumn("_charging", F.lit(True))
    state = latest_plan_state(plan_state, as_of)
    j = (latest.join(homes, "vehicle_id").join(charging, "vehicle_id", "left")
         .join(state, "vehicle_id", "left"))
    soc = fraction(F.col("battery_level").cast("double"))
    home = distance_m("latitude", "longitude", "lat", "lon") <= config.HOME_RADIUS_M
    last_amp = F.coalesce(F.col("last_amp"), F.lit(0))
    target = F.coalesce(F.col("target_soc"), F.lit(0.0))
    fires = missed_charge_rule(home, F.coalesce(F.col("_charging"), F.lit(False)), last_amp,
                               soc, target, rounding)
    return j.filter(fires).select("vehicle_id", soc.alias("soc"), target.alias("target_soc"),
                                  last_amp.cast("int").alias("last_amp"),
                                  F.lit("missed_charge").alias("kind"))


# ---------------------------------------------------------------- outbox

ALERT_KEY = ["vehicle_id", "as_of", "kind"]


def describe_change(kind: Column, amp: Column, previous: Column) -> Column:
    """What an alert of this kind says about its vehicle, as the rest of a sentence."""
    return (F.when(kind == "started", F.format_string("begins to charge with %d A", amp))
            .when(kind == "stopped", F.format_string("no longer charges (%d A before)", previous))
            .when(kind == "changed", F.format_string("now charges with %d A, not %d A", amp, previous))
            .when(kind == "digest", F.format_string("has a setpoint of %d A this evening", amp))
            .when(kind == "missed_charge", F.lit("is at home and should charge, but draws no power"))
            .when(kind == "plan_failed", F.lit("has no charging plan"))
            .otherwise(F.lit("keeps its setpoint")))


def alert_text(kind: Column, vehicle_id: Column, amp: Column, previous: Column,
               as_of: Column) -> tuple[Column, Column]:
    """Subject and body of an outbox message."""
    local = F.date_format(to_local(floor_slot(as_of), config.PLANNER_TZ), "EEEE d MMMM, HH:mm")
    subject = F.format_string("[%s] vehicle %d", kind, vehicle_id)
    body = F.format_string("%s: vehicle %d %s (%s).", local, vehicle_id,
                           describe_change(kind, amp, previous), kind)
    return subject, body


def missed_notifications(missed: DataFrame) -> DataFrame:
    """Missed charges with the columns of a plan-change notification."""
    return missed.select("vehicle_id", "as_of", F.lit("missed_charge").alias("kind"),
                         F.col("last_amp").alias("amp"), F.lit(None).cast("int").alias("previous_amp"))


def outbox_rows(notifications: DataFrame) -> DataFrame:
    """Notifications as outbox messages."""
    u = notifications.select("vehicle_id", "as_of", "kind", "amp", "previous_amp")
    subject, body = alert_text(F.col("kind"), F.col("vehicle_id"), F.col("amp"),
                               F.col("previous_amp"), F.col("as_of"))
    return u.select("vehicle_id", "as_of", "kind", subject.alias("subject"), body.alias("body"))


def append_idempotent(spark: SparkSession, rows: DataFrame, path: str,
                      key: list[str]) -> DataFrame:
    """Append rows whose key is not in the table yet; rerunning appends nothing twice.

    The table is partitioned by the UTC day of ``as_of``, and only the days of ``rows`` are read.
    """
    ensure_checkpoint_dir(spark)
    fresh = rows.dropDuplicates(key).withColumn("day", F.to_date("as_of")).checkpoint()
    existing = read_if_written(spark, path)
    if existing is not None:
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        fresh = fresh.join(existing.filter(F.col("day").isin(days)).select(*key), key, "left_anti")
    fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(fresh.schema).parquet(path).drop("day")


def send_alerts(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Append outbox messages to the one outbox of the landed folder ``base``, each once for all runs."""
    return append_idempotent(spark, rows, lasting_table(spark, base, "alert_outbox"), ALERT_KEY)


# ---------------------------------------------------------------- jobs over landed tables

def run_latest_plan_state(spark: SparkSession, base: str,
                          as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Bring the lasting table of each vehicle's newest logged state up to ``as_of``."""
    t = Tables(prepare(spark), base)
    table = KeyedTable(spark, lasting_table(spark, base, "plan_state"), "vehicle_id")
    table.update(t.plan_state.filter(F.col("as_of") <= ts_lit(as_of)).select(*STATE_COLUMNS), newest_state)
    state = table.read()
    return latest_plan_state(t.plan_state.limit(0) if state is None else state)


def run_notify_plan_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    notes = notify_plan_changes(t.plan_state)
    send_alerts(spark, base, outbox_rows(notes))
    return notes


def run_missed_charge_alarm(spark: SparkSession, base: str,
                            as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    missed = missed_charge_alarm(t.vehicles, t.sites, t.positions, t.charging_processes,
                                 t.plan_state, as_of)
    alerts = missed_notifications(missed.withColumn("as_of", ts_lit(as_of)))
    send_alerts(spark, base, outbox_rows(alerts))
    return missed


# ---------------------------------------------------------------- the same queries in DuckDB SQL, for tests

LATEST_PLAN_STATE_SQL = """
SELECT vehicle_id, as_of AS state_as_of, last_amp, coalesce(target_soc, 0.0) AS target_soc
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
        ORDER BY as_of DESC, last_amp DESC, coalesce(target_soc, 0.0) DESC) AS rn
      FROM plan_state WHERE as_of <= TIMESTAMPTZ '2024-04-10 10:00:00+00') WHERE rn = 1
"""

NOTIFY_PLAN_CHANGES_SQL = """
WITH d AS (SELECT vehicle_id, as_of, max(last_amp) AS last_amp FROM plan_state
           GROUP BY vehicle_id, as_of),
p AS (SELECT *, coalesce(lag(last_amp) OVER (PARTITION BY vehicle_id ORDER BY as_of), 0)
                AS previous_amp,
             hour(timezone('Europe/Copenhagen', to_timestamp(floor(epoch(as_of) / 900) * 900))) * 60
             + minute(timezone('Europe/Copenhagen', to_timestamp(floor(epoch(as_of) / 900) * 900)))
               AS m
      FROM d),
k AS (SELECT *, CASE WHEN previous_amp = 0 AND last_amp > 0 THEN 'started'
                     WHEN previous_amp > 0 AND last_amp = 0 THEN 'stopped'
                     WHEN previous_amp > 0 AND last_amp > 0 AND last_amp <> previous_amp
                       THEN 'changed'
                     WHEN m = 1260 THEN 'digest' END AS kind FROM p)
SELECT vehicle_id, as_of, kind, last_amp AS amp, CAST(previous_amp AS INTEGER) AS previous_amp
FROM k WHERE kind IS NOT NULL AND NOT (m >= 0 AND m <= 405)
"""


# ---------------------------------------------------------------- missed charge per window

def window_latest(positions: DataFrame) -> DataFrame:
    """Per vehicle and 15-minute window [w, w + 15 min): the window's newest distinct fix."""
    p = positions.select("position_id", "vehicle_id", "ts", "latitude", "longitude",
                         "battery_level").dropDuplicates(["position_id"])
    p = p.withColumn("w", floor_slot("ts"))
    best = p.groupBy("vehicle_id", "w").agg(F.max_by(
        F.struct("position_id", "ts", "latitude", "longitude", "battery_level"),
        F.struct("ts", "position_id")).alias("r"))
    return best.select("vehicle_id", "w", "r.*")


def best_state_rows(plan_state: DataFrame) -> DataFrame:
    """One state per (vehicle, as_of): larger amps, then larger target (NULL target as 0)."""
    s = plan_state.withColumn("target_soc", F.coalesce(F.col("target_soc"), F.lit(0.0)))
    return s.groupBy("vehicle_id", "as_of").agg(
        F.max_by(F.struct("last_amp", "target_soc"), F.struct("last_amp", "target_soc")).alias("st"))


def state_as_of(keys: DataFrame, plan_state: DataFrame, at: str = "w") -> DataFrame:
    """For each (vehicle_id, ``at``) row: the newest state with as_of <= at.

    Work is bucketed by UTC day: inside a vehicle-day at most a day of windows and
    states are ordered; the state carried into a day comes from a per-day table.
    """
    s = best_state_rows(plan_state).withColumn("_day", F.to_date("as_of"))
    k = keys.select("vehicle_id", F.col(at).alias("_t")).distinct().withColumn("_day", F.to_date("_t"))
    last_of_day = s.groupBy("vehicle_id", "_day").agg(F.max_by("st", "as_of").alias("_last"))
    days = k.select("vehicle_id", "_day").distinct().join(last_of_day, ["vehicle_id", "_day"], "full")
    wd = Window.partitionBy("vehicle_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select("vehicle_id", "_day", F.last("_last", ignorenulls=True).over(wd).alias("_carry"))
    inday = k.select("vehicle_id", "_day", "_t", F.lit(1).alias("_kind"),
                     F.lit(None).cast(s.schema["st"].dataType).alias("st")) \
        .unionByName(s.select("vehicle_id", "_day", F.col("as_of").alias("_t"),
                              F.lit(0).alias("_kind"), "st"))
    w = Window.partitionBy("vehicle_id", "_day").orderBy("_t", "_kind") \
        .rowsBetween(Window.unboundedPreceding, 0)
    inday = inday.withColumn("_cur", F.last("st", ignorenulls=True).over(w)).filter("_kind = 1")
    out = inday.join(carry, ["vehicle_id", "_day"], "left")
    st = F.coalesce(F.col("_cur"), F.col("_carry"))
    return out.select("vehicle_id", F.col("_t").alias(at),
                      F.coalesce(st["last_amp"], F.lit(0)).cast("int").alias("last_amp"),
                      F.coalesce(st["target_soc"], F.lit(0.0)).alias("target_soc"))


def charging_at(keys: DataFrame, sessions: DataFrame, at: str = "as_of") -> DataFrame:
    """The (vehicle_id, ``at``) rows at which some merged session is open.

    Open-ended sessions reduce to one earliest start per vehicle; closed ones are
    bucketed by the days they span and matched within the same vehicle-day.
    """
    m = merge_sessions(sessions).filter(F.col("start_date").isNotNull())
    open_from = m.filter(F.col("end_date").isNull()).groupBy("vehicle_id") \
        .agg(F.min("start_date").alias("_open_from"))
    closed = m.filter(F.col("end_date").isNotNull() & (F.col("end_date") > F.col("start_date")))
    spans = closed.select("vehicle_id", "start_date", "end_date", F.explode(F.sequence(
        F.to_date("start_date"), F.to_date("end_date"))).alias("_day"))
    k = keys.select("vehicle_id", at).distinct().withColumn("_day", F.to_date(at))
    by_closed = k.join(spans, [k.vehicle_id == spans.vehicle_id, k._day == spans._day,
                               spans.start_date <= k[at], spans.end_date > k[at]], "left_semi")
    by_open = k.join(open_from, "vehicle_id").filter(F.col("_open_from") <= F.col(at)) \
        .select("vehicle_id", at, "_day")
    return by_closed.unionByName(by_open).select("vehicle_id", at).distinct()


def missed_charge_windows(positions: DataFrame, vehicles: DataFrame, sites: DataFrame,
                          sessions: DataFrame, plan_state: DataFrame,
                          rounding: str = "unit") -> DataFrame:
    """The missed-charge rule for every vehicle and 15-minute window holding its telemetry."""
    wl = window_latest(positions).withColumn(
        "as_of", F.timestamp_seconds(F.unix_seconds("w") + config.SLOT_SECONDS))
    return evaluate_missed_charge(wl, vehicles, sites, sessions, plan_state, rounding)


def evaluate_missed_charge(wl: DataFrame, vehicles: DataFrame, sites: DataFrame,
                           sessions: DataFrame, plan_state: DataFrame,
                           rounding: str = "unit") -> DataFrame:
    homes = vehicles.select("vehicle_id", "site_id").join(sites.select("site_id", "lat", "lon"),
                                                          "site_id")
    state = state_as_of(wl.select("vehicle_id", "w"), plan_state, "w")
    charging = charging_at(wl.select("vehicle_id", "as_of"), sessions, "as_of") \
        .withColumn("_charging", F.lit(True))
    j = (wl.join(homes, "vehicle_id").join(state, ["vehicle_id", "w"], "left")
         .join(charging, ["vehicle_id", "as_of"], "left"))
    soc = fraction(F.col("battery_level").cast("double"))
    home = distance_m("latitude", "longitude", "lat", "lon") <= config.HOME_RADIUS_M
    last_amp = F.coalesce(F.col("last_amp"), F.lit(0))
    target = F.coalesce(F.col("target_soc"), F.lit(0.0))
    fires = missed_charge_rule(home, F.coalesce(F.col("_charging"), F.lit(False)), last_amp,
                               soc, target, rounding)
    return j.filter(fires).select("vehicle_id", "as_of", soc.alias("soc"),
                                  target.alias("target_soc"), last_amp.cast("int").alias("last_amp"))
