"""Structured Streaming jobs: latest positions, setpoint changes, missed charges, replanning.

Each job keeps its results, its state and its checkpoint in one lasting folder per input folder,
so the next run goes on where the last one stopped. A micro-batch may be repeated after a
failure. Its results are therefore keyed: repeating it writes the same rows again or none.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import floor_slot
from voltaplan.operators import alerts as al
from voltaplan.plans.charging import PLAN_KEY, plan_fleet
from voltaplan.session import lasting_table, prepare, read_if_written
from voltaplan.sources.keyed import KeyedTable, newest_rows
from voltaplan.sources.tables import Tables

POSITION_FIELDS = ["position_id", "ts", "latitude", "longitude", "battery_level"]


def _start(rows: DataFrame, sink, out: str):
    """Hand every micro-batch of what has landed to ``sink``, with the checkpoint below ``out``."""
    return (rows.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(sink)
            .trigger(availableNow=True).start())


def _append(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def current_view(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The newest batch's row per key of an append-only log."""
    log = spark.read.parquet(path).dropDuplicates(key + ["batch_id"])
    best = log.groupBy(*key).agg(F.max("batch_id").alias("_b"))
    return log.join(best, key).filter(F.col("batch_id") == F.col("_b")).drop("_b", "batch_id")


# ---------------------------------------------------------------- latest positions

def positions_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/positions", "vehicle_id")


def start_latest_positions(positions: DataFrame, out: str):
    """Keep each vehicle's newest fix (greatest ts, then position_id) in a table keyed by vehicle."""
    table = positions_table(positions.sparkSession, out)
    newest = newest_rows("vehicle_id", "ts", "position_id")

    def sink(df: DataFrame, _batch_id: int) -> None:
        table.update(newest(df.select("vehicle_id", *POSITION_FIELDS)), newest)
    return _start(positions, sink, out)


def run_latest_positions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's newest fix, from the lasting table and the positions landed since the last run."""
    t = Tables(prepare(spark), base)
    out = lasting_table(spark, base, "latest_positions_stream")
    start_latest_positions(t.stream("positions"), out).awaitTermination()
    rows = positions_table(spark, out).read()
    return t.positions.limit(0).select("vehicle_id", *POSITION_FIELDS) if rows is None else rows


# ---------------------------------------------------------------- setpoint changes

def start_setpoint_changes(plan_state: DataFrame, out: str, send=None):
    """Append started, stopped and changed events to a table; ``send`` gets those of each micro-batch.

    The last amps of every vehicle are kept as state. Within a micro-batch a vehicle's log is
    read day by day, so one busy vehicle spreads over many tasks. Events are written before the
    state: a repeated micro-batch starts from the same state and finds its events written.
    """
    spark = plan_state.sparkSession
    state = KeyedTable(spark, f"{out}/state", "vehicle_id")

    def sink(df: DataFrame, _batch_id: int) -> None:
        changes = al.setpoint_changes(df, state.read())
        al.append_idempotent(spark, changes, f"{out}/events", PLAN_KEY)
        if send:
            send(changes)
        state.update(al.newest_state(df.select(*al.STATE_COLUMNS)), al.newest_state)
    return _start(plan_state, sink, out)


def setpoint_events(spark: SparkSession, out: str) -> DataFrame:
    """All events written so far."""
    schema = "vehicle_id long, as_of timestamp, kind string, amp int, previous_amp int"
    events = read_if_written(spark, f"{out}/events")
    return spark.createDataFrame([], schema) if events is None else events.drop("day")


def run_setpoint_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    """Follow the state log from where the last run stopped; returns all events so far."""
    t = Tables(prepare(spark), base)
    out = lasting_table(spark, base, "setpoint_changes_stream")
    start_setpoint_changes(t.stream("plan_state"), out,
                           lambda rows: al.send_alerts(spark, base, al.outbox_rows(rows))).awaitTermination()
    return setpoint_events(spark, out)


# ---------------------------------------------------------------- missed charge

def start_missed_charge(spark: SparkSession, positions: DataFrame, t: Tables, out: str):
    """Re-evaluate the rule for every window a micro-batch touches, and send its alerts.

    The window table (newest fix per vehicle and window) is an append-only log
    partitioned by the window's day; a batch reads only the days it touches
    (the semi-join on the day lets Spark prune the other partitions), merges its
    rows into the windows it touches and writes the verdict of each touched
    window, firing or not, so late rows revise earlier verdicts.
    """
    windows_path, verdicts_path = f"{out}/windows", f"{out}/verdicts"

    def sink(df: DataFrame, batch_id: int) -> None:
        new = al.window_latest(df).withColumn("w_day", F.to_date("w"))
        keys = new.select("w_day", "vehicle_id", "w").distinct()
        old = read_if_written(spark, windows_path)
        both = new if old is None else new.unionByName(
            old.drop("batch_id").join(keys, ["w_day", "vehicle_id", "w"], "left_semi"))
        merged = both.groupBy("w_day", "vehicle_id", "w").agg(F.max_by(
            F.struct(*POSITION_FIELDS), F.struct("ts", "position_id")).alias("r")) \
            .select("w_day", "vehicle_id", "w", "r.*")
        merged.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
            .partitionBy("w_day").parquet(windows_path)
        merged = spark.read.parquet(windows_path).filter(F.col("batch_id") == batch_id) \
            .drop("batch_id", "w_day").dropDuplicates(["vehicle_id", "w"])
        wl = merged.withColumn("as_of", F.timestamp_seconds(F.unix_seconds("w")
                                                             + config.SLOT_SECONDS))
        fired = al.evaluate_missed_charge(wl, t.vehicles, t.sites, t.charging_processes,
                                          t.plan_state).withColumn("fires", F.lit(True))
        verdict = wl.select("vehicle_id", "as_of").join(fired, ["vehicle_id", "as_of"], "left") \
            .withColumn("fires", F.coalesce("fires", F.lit(False)))
        _append(verdict, verdicts_path, batch_id)
        fired = spark.read.parquet(verdicts_path).filter((F.col("batch_id") == batch_id) & F.col("fires"))
        al.send_alerts(spark, t.base, al.outbox_rows(al.missed_notifications(fired)))
    return _start(positions, sink, out)


def missed_charge_table(spark: SparkSession, out: str) -> DataFrame:
    v = current_view(spark, f"{out}/verdicts", ["vehicle_id", "as_of"])
    return v.filter("fires").select("vehicle_id", "as_of", "soc", "target_soc", "last_amp")


def run_missed_charge_stream(spark: SparkSession, base: str) -> DataFrame:
    """Check the telemetry landed since the last run; returns all windows that fire so far."""
    t = Tables(prepare(spark), base)
    out = lasting_table(spark, base, "missed_charge_stream")
    start_missed_charge(spark, t.stream("positions"), t, out).awaitTermination()
    return missed_charge_table(spark, out)


# ---------------------------------------------------------------- replanning

def start_replanning(spark: SparkSession, positions: DataFrame, base: str, out: str,
                     catch_up: timedelta | None = timedelta(hours=1)):
    """Plan the fleet at every 15-minute instant that a micro-batch of telemetry reaches.

    All instants of a micro-batch are planned in one pass. After a long stop, instants more than
    ``catch_up`` before the newest are left out, because a setpoint of the past cannot be acted
    on any more; None plans them all.
    """
    def sink(df: DataFrame, _batch_id: int) -> None:
        edge = F.unix_seconds(floor_slot("ts"))
        first, last = df.agg(F.min(edge), F.max(edge)).first()
        if last is None:
            return
        last = datetime.fromtimestamp(last, timezone.utc) + timedelta(seconds=config.SLOT_SECONDS)
        first = datetime.fromtimestamp(first, timezone.utc)
        if catch_up is not None:
            first = max(first, last - catch_up)
        done = plan_fleet(spark, base, first, last)["status"].drop("stuck_trip")
        al.append_idempotent(spark, done, f"{out}/status", PLAN_KEY)
    return _start(positions, sink, out)


def run_replan_stream(spark: SparkSession, base: str) -> DataFrame:
    """Replan for the telemetry landed since the last run; returns the status of all plans so far."""
    t = Tables(prepare(spark), base)
    out = lasting_table(spark, base, "replan_stream")
    start_replanning(spark, t.stream("positions"), base, out).awaitTermination()
    schema = "vehicle_id long, as_of timestamp, status string, n_slots long, objective double"
    plans = read_if_written(spark, f"{out}/status")
    return spark.createDataFrame([], schema) if plans is None else plans.drop("day")
