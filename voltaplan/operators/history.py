"""Looking back: what charging really cost, and how plans and price forecasts turned out.

Sessions are cut at full hours, because prices change there. A plan is compared with them by the
vehicle's meter readings at its begin and end. These are running sums by vehicle and hour, so a busy
vehicle's rows spread over its hours, and plans that overlap do not read the same sessions again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan.functions.columns import ts_lit
from voltaplan.functions.frames import broadcast_if_small
from voltaplan.operators.prices import flat_adders, tariffs_for, with_tariff_rate
from voltaplan.operators.telemetry import merge_sessions
from voltaplan.session import prepare
from voltaplan.sources import price_feeds as pf
from voltaplan.sources.tables import Tables

PERIOD = (datetime(2024, 3, 4, tzinfo=timezone.utc), datetime(2024, 4, 29, tzinfo=timezone.utc))

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR

SITE_PRICE_COLUMNS = ["site_id", "zone", "tz", "tariff_id", "system_tariff", "transmission_tariff",
                      "energy_tax", "supplier_fee"]


def final_spot_prices(price_feeds: DataFrame) -> DataFrame:
    """The last published spot price of every zone and hour (``zone``, ``ts``, ``price``)."""
    return (pf.decode_spot_prices(price_feeds).filter(F.col("error").isNull()).groupBy("zone", "ts")
            .agg(F.max_by("price", F.struct("fetched_at", "payload_id")).alias("price")))


# ---------------------------------------------------------------- real cost of sessions

def finished_sessions(sessions: DataFrame, vehicles: DataFrame, sites: DataFrame) -> DataFrame:
    """Finished sessions with the energy they drew and the tariff columns of their vehicle's site.

    The site's columns are NULL where the vehicle or its site is unknown.
    """
    homes = vehicles.select("vehicle_id", "site_id").join(sites.select(*SITE_PRICE_COLUMNS), "site_id")
    drawn = F.greatest("charge_energy_added", "charge_energy_used")  # ignores a NULL
    return (merge_sessions(sessions).filter(F.col("end_date").isNotNull())
            .select("session_id", "vehicle_id", "start_date", "end_date", drawn.alias("drawn_kwh"))
            .join(homes, "vehicle_id", "left"))


def priced_hours(sessions: DataFrame, spot: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Cut sessions at full hours: one row per piece with its energy and all-in price.

    Adds ``piece_from`` and ``piece_to`` (microseconds since 1970), ``kwh`` and ``price_kr``, which
    is NULL in hours without a spot price. A session without length draws all at its start.
    """
    start, end = F.unix_micros("start_date"), F.unix_micros("end_date")
    last = F.greatest(end - 1, start)
    hours = F.sequence(F.floor(start / HOUR), F.floor(last / HOUR))
    x = sessions.withColumn("_hour", F.explode(hours))
    low, high = F.greatest(start, F.col("_hour") * HOUR), F.least(end, (F.col("_hour") + 1) * HOUR)
    share = F.when(end > start, (high - low) / (end - start)).otherwise(F.lit(1.0))
    x = x.select("*", F.timestamp_micros(F.col("_hour") * HOUR).alias("ts"), low.alias("piece_from"),
                 F.greatest(low, high).alias("piece_to"), (F.col("drawn_kwh") * share).alias("kwh"))
    x = x.join(broadcast_if_small(spot), ["zone", "ts"], "left")
    x = with_tariff_rate(x, tariffs_for(spot, tariffs))
    return x.withColumn("price_kr", F.col("price") / 100.0 + flat_adders() + F.col("rate")).drop("_hour")


def charging_session_costs(sessions: DataFrame, hours: DataFrame) -> DataFrame:
    """Energy in priced hours and its cost for every finished session (see :func:`priced_hours`)."""
    known = F.col("price_kr").isNotNull()
    sums = hours.groupBy("session_id").agg(
        F.sum(F.when(known, F.col("kwh"))).alias("priced_kwh"),
        F.sum(F.col("kwh") * F.col("price_kr")).alias("cost_kr"))

    def or_zero(name: str) -> Column:
        return F.when(F.col("drawn_kwh").isNotNull(), F.coalesce(name, F.lit(0.0))).alias(name)

    return sessions.join(sums, "session_id", "left").select(
        "session_id", "vehicle_id", "site_id", "start_date", "end_date", "drawn_kwh",
        or_zero("priced_kwh"), or_zero("cost_kr"))


def drawn_until(instants: DataFrame, hours: DataFrame) -> DataFrame:
    """Meter readings: what each vehicle's sessions drew before each of ``instants``.

    ``instants`` has distinct rows of ``vehicle_id`` and ``at`` (microseconds since 1970). ``kwh``,
    ``priced_kwh`` and ``cost`` are structs of the energy or cost ``drawn`` so far and of how many
    pieces have ``begun`` and ``ended``. Running sums within each hour, and over a vehicle's hours,
    take one pass each, however many sessions and instants fall together.
    """
    start, end = F.col("piece_from"), F.col("piece_to")
    hour = F.floor(start / HOUR)
    known = F.when(F.col("price_kr").isNotNull(), F.col("kwh"))
    values = {"kwh": F.col("kwh"), "priced_kwh": known, "cost": F.col("kwh") * F.col("price_kr")}
    counts = [f"{part}_{name}" for name in values for part in ("begun", "ended")]
    sums = [f"{part}_{name}" for name in values for part in ("whole", "rate", "base")]
    pieces = hours.filter(F.col("kwh").isNotNull()).select(
        "vehicle_id", hour.alias("hour"), (start - hour * HOUR).alias("_from"), (end - start).alias("_length"),
        *(value.alias(name) for name, value in values.items()))

    def change(sign: int) -> list[Column]:
        """What a piece's begin (1) or end (-1) adds: a rate while it runs, its whole value after."""
        out = [F.col("_from") if sign > 0 else F.col("_from") + F.greatest(F.col("_length") - 1, F.lit(0))]
        for name in values:
            value, there = F.coalesce(name, F.lit(0.0)), F.col(name).isNotNull().cast("long")
            rate = F.when(F.col("_length") > 0, sign * value / F.col("_length")).otherwise(F.lit(0.0))
            parts = {"begun": there if sign > 0 else F.lit(0), "ended": there if sign < 0 else F.lit(0),
                     "whole": value if sign < 0 else F.lit(0.0), "rate": rate, "base": rate * F.col("_from")}
            out += [part.alias(f"{key}_{name}") for key, part in parts.items()]
        return [out[0].cast("long").alias("_at"), *out[1:]]

    asked = F.floor(F.col("at") / HOUR)
    marks = instants.select("vehicle_id", asked.alias("hour"), (F.col("at") - asked * HOUR).alias("_at"), "at")
    rows = pieces.select("vehicle_id", "hour", *change(1)).unionByName(
        pieces.select("vehicle_id", "hour", *change(-1))).unionByName(marks, allowMissingColumns=True)

    by_hour = rows.groupBy("vehicle_id", "hour").agg(
        *(F.sum(c).alias(c) for c in [*counts, *(f"whole_{name}" for name in values)]))
    before = Window.partitionBy("vehicle_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_hour.select("vehicle_id", "hour", *(
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"past_{c}") for c in by_hour.columns[2:]))
    within = Window.partitionBy("vehicle_id", "hour").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    read = rows.select("vehicle_id", "hour", "at", "_at", *(
        F.coalesce(F.sum(c).over(within), F.lit(0)).alias(c) for c in [*counts, *sums])).filter(F.col("at").isNotNull())

    def reading(name: str) -> Column:
        running = F.when(F.col(f"begun_{name}") > F.col(f"ended_{name}"),
                         F.col("_at") * F.col(f"rate_{name}") - F.col(f"base_{name}")).otherwise(F.lit(0.0))
        return F.struct((F.col(f"past_whole_{name}") + F.col(f"whole_{name}") + running).alias("drawn"),
                        *((F.col(f"past_{part}_{name}") + F.col(f"{part}_{name}")).alias(part)
                          for part in ("begun", "ended"))).alias(name)

    return read.join(earlier, ["vehicle_id", "hour"]).select("vehicle_id", "at", *map(reading, values))


def planned_vs_actual(plans: DataFrame, hours: DataFrame) -> DataFrame:
    """What each plan expected beside what the vehicle's sessions drew and cost within its span.

    That is the difference of two meter readings (see :func:`drawn_until`). A session partly inside
    the span counts for that part. Copies of a plan count once.
    """
    plans = plans.dropDuplicates(["plan_id"]).withColumn("_begin", F.unix_micros("as_of")) \
        .withColumn("_end", F.unix_micros("horizon_end"))
    instants = plans.filter("_end > _begin").select("vehicle_id", F.explode(F.array("_begin", "_end")).alias("at"))
    readings = drawn_until(instants.distinct(), hours)

    def between(name: str) -> Column:
        first, last = F.col(f"_first.{name}"), F.col(f"_last.{name}")
        # Nothing lies inside when all pieces that had begun by the end had ended by the begin.
        some = (F.col("_end") > F.col("_begin")) & (last["begun"] > first["ended"])
        return F.when(some, last["drawn"] - first["drawn"]).otherwise(F.lit(0.0))

    for instant, name in (("_begin", "_first"), ("_end", "_last")):
        reading = readings.select("vehicle_id", F.col("at").alias(instant),
                                  F.struct("kwh", "priced_kwh", "cost").alias(name))
        plans = plans.join(reading, ["vehicle_id", instant], "left")
    return plans.select("plan_id", "vehicle_id", "as_of", "horizon_end", "planned_kwh", "planned_cost",
                        between("kwh").alias("actual_kwh"), between("priced_kwh").alias("priced_kwh"),
                        between("cost").alias("actual_cost"))


# ---------------------------------------------------------------- forecasts and plans over time

def price_forecast_error(price_feeds: DataFrame) -> DataFrame:
    """Mean and mean absolute error of every price forecast, by zone, source and days ahead."""
    columns = ["zone", "source", "fetched_at", "ts", "price", "error"]
    forecasts = pf.decode_map_forecast(price_feeds).select(*columns).unionByName(
        pf.decode_record_forecast(price_feeds).select(*columns)).filter(
        F.col("error").isNull() & (F.col("ts") >= F.col("fetched_at")))
    actual = final_spot_prices(price_feeds).withColumnRenamed("price", "actual")
    ahead = F.floor((F.unix_micros("ts") - F.unix_micros("fetched_at")) / DAY).cast("int")
    miss = F.col("price") - F.col("actual")
    return (forecasts.join(broadcast_if_small(actual), ["zone", "ts"])
            .groupBy("zone", "source", ahead.alias("days_ahead"))
            .agg(F.count(F.lit(1)).alias("hours"), F.avg(miss).alias("mean_error"),
                 F.avg(F.abs(miss)).alias("mean_abs_error")))


def with_plan_before(plans: DataFrame, columns: list[str]) -> DataFrame:
    """Add the struct ``before``: ``columns`` of the vehicle's previous plan, NULL for its first.

    Windows cover one vehicle-day; the last plan of each day is handed on to the next one, so a
    vehicle with very many plans is not ordered in one task.
    """
    p = plans.withColumn("_held", F.struct(*columns)).withColumn("_day", F.to_date("as_of"))
    carried = p.groupBy("vehicle_id", "_day").agg(F.max_by("_held", "as_of").alias("_last")).select(
        "vehicle_id", "_day", F.lag("_last").over(Window.partitionBy("vehicle_id").orderBy("_day")).alias("_carry"))
    within = F.lag("_held").over(Window.partitionBy("vehicle_id", "_day").orderBy("as_of"))
    return p.join(carried, ["vehicle_id", "_day"]).withColumn("before", F.coalesce(within, F.col("_carry"))) \
        .drop("_held", "_day", "_carry")


def plan_stability(plan_state: DataFrame, plan_costs: DataFrame, first: datetime,
                   last_exclusive: datetime) -> DataFrame:
    """How much the setpoint and the expected cost change from one plan of a vehicle to its next."""
    def of_period(rows: DataFrame) -> DataFrame:
        return rows.filter((F.col("as_of") >= ts_lit(first)) & (F.col("as_of") < ts_lit(last_exclusive)))

    key = ["vehicle_id", "as_of"]
    costs = of_period(plan_costs).groupBy(*key).agg(
        F.max_by(F.struct("planned_cost"), "plan_id").alias("r")).select(*key, "r.planned_cost")
    plans = of_period(plan_state).groupBy(*key).agg(F.max("last_amp").alias("last_amp")).join(costs, key, "left")
    steps = with_plan_before(plans, ["last_amp", "planned_cost"])
    amp, before = F.col("last_amp"), F.col("before.last_amp")
    return steps.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("plans"), F.count("before").alias("steps"),
        F.count_if(amp != before).alias("changes"), F.count_if((amp == 0) != (before == 0)).alias("switches"),
        F.avg(F.abs(amp - before)).alias("mean_change_a"), F.max(F.abs(amp - before)).alias("max_change_a"),
        F.avg(F.abs(F.col("planned_cost") - F.col("before.planned_cost"))).alias("mean_cost_change"))


# ---------------------------------------------------------------- jobs over landed tables

def _sessions_and_hours(t: Tables) -> tuple[DataFrame, DataFrame]:
    sessions = finished_sessions(t.charging_processes, t.vehicles, t.sites)
    return sessions, priced_hours(sessions, final_spot_prices(t.price_feeds), t.tariffs)


def run_charging_session_costs(spark: SparkSession, base: str) -> DataFrame:
    """What every finished charging session really cost, hour by hour at its site's prices."""
    return charging_session_costs(*_sessions_and_hours(Tables(prepare(spark), base)))


def run_planned_vs_actual_charging(spark: SparkSession, base: str, until: datetime = PERIOD[1]) -> DataFrame:
    """Every plan whose span ended by ``until``, beside what the vehicle then really drew and paid."""
    t = Tables(prepare(spark), base)
    return planned_vs_actual(t.plan_costs.filter(F.col("horizon_end") <= ts_lit(until)), _sessions_and_hours(t)[1])


def run_price_forecast_error(spark: SparkSession, base: str) -> DataFrame:
    """How far each forecast source missed the later spot prices."""
    return price_forecast_error(Tables(prepare(spark), base).price_feeds)


def run_plan_stability(spark: SparkSession, base: str, first: datetime = PERIOD[0],
                       last_exclusive: datetime = PERIOD[1]) -> DataFrame:
    """How restless each vehicle's plans were over a period."""
    t = Tables(prepare(spark), base)
    return plan_stability(t.plan_state, t.plan_costs, first, last_exclusive)


# ---------------------------------------------------------------- the same query in DuckDB SQL, for tests

PLAN_STABILITY_SQL = """
WITH s AS (
  SELECT vehicle_id, as_of, max(last_amp) AS amp FROM plan_state
  WHERE as_of >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND as_of < TIMESTAMPTZ '2024-04-29 00:00:00+00'
  GROUP BY ALL),
c AS (
  SELECT vehicle_id, as_of, planned_cost FROM plan_costs
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, as_of ORDER BY plan_id DESC) = 1),
p AS (
  SELECT s.*, c.planned_cost AS cost, lag(amp) OVER w AS amp0, lag(c.planned_cost) OVER w AS cost0
  FROM s LEFT JOIN c ON c.vehicle_id = s.vehicle_id AND c.as_of = s.as_of
  WINDOW w AS (PARTITION BY s.vehicle_id ORDER BY s.as_of))
SELECT vehicle_id, count(*) AS plans, count(amp0) AS steps,
       count(*) FILTER (WHERE amp <> amp0) AS changes,
       count(*) FILTER (WHERE (amp = 0) <> (amp0 = 0)) AS switches,
       avg(abs(amp - amp0)) AS mean_change_a, max(abs(amp - amp0)) AS max_change_a,
       avg(abs(cost - cost0)) AS mean_cost_change
FROM p GROUP BY vehicle_id
"""
