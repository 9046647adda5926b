"""Price curves per zone, distribution tariffs and all-in slot prices per site.

Price feeds and tariffs are fixed in size (zones and tariff bands do not grow
with the fleet), so the per-zone curve, the per-zone slot list and the resolved
tariff calendar are broadcast. Everything that grows - sites and vehicles -
streams past them without a shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import floor_slot, minute_of_day, to_local, ts_lit
from voltaplan.functions.frames import broadcast_if_small
from voltaplan.session import prepare
from voltaplan.sources import price_feeds as pf
from voltaplan.sources.tables import Tables

FORECAST_MODES = ("combined", "map", "records")


# ---------------------------------------------------------------- payload choice

def good_rows(decoded: DataFrame, as_of: datetime) -> DataFrame:
    """Decoded price rows of payloads fetched at or before ``as_of``."""
    return decoded.filter(F.col("error").isNull() & (F.col("fetched_at") <= ts_lit(as_of)))


def newest_payload_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest payload per key (ties: larger payload_id)."""
    order = F.struct("fetched_at", "payload_id")
    pick = rows.groupBy(*keys).agg(F.max(order).alias("_pick"))
    return (rows.join(broadcast_if_small(pick), keys)
            .filter(order == F.col("_pick")).drop("_pick"))


def forecast_rows(price_feeds: DataFrame, as_of: datetime, source: str) -> DataFrame:
    decoded = pf.DECODERS[source](price_feeds)
    return newest_payload_rows(good_rows(decoded, as_of), ["zone"]) \
        .select("zone", "ts", "price", "source")


def append_after(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of ``first`` plus rows of ``second`` strictly after first's last ts per zone."""
    last = first.groupBy("zone").agg(F.max("ts").alias("_last"))
    tail = (second.join(broadcast_if_small(last), "zone", "left")
            .filter(F.col("_last").isNull() | (F.col("ts") > F.col("_last"))).drop("_last"))
    return first.unionByName(tail)


def combine_forecasts(price_feeds: DataFrame, as_of: datetime, mode: str = "combined") -> DataFrame:
    """Forecast series per zone: the primary map forecast, the record forecast, or both."""
    if mode not in FORECAST_MODES:
        raise ValueError(f"unknown forecast mode {mode!r}; use one of {FORECAST_MODES}")
    primary = forecast_rows(price_feeds, as_of, "forecast_map")
    secondary = forecast_rows(price_feeds, as_of, "forecast_records")
    if mode == "map":
        return primary
    if mode == "records":
        return secondary
    return append_after(primary, secondary)


def published_spot(price_feeds: DataFrame, as_of: datetime) -> DataFrame:
    """Spot actuals at ``as_of``: today, and tomorrow once published (12:45 local)."""
    t = ts_lit(as_of)
    local_now = to_local(t, config.PLANNER_TZ)
    today = F.to_date(local_now)
    tomorrow_published = minute_of_day(local_now) >= config.SPOT_PUBLISH_MINUTE
    rows = good_rows(pf.decode_spot_prices(price_feeds), as_of) \
        .withColumn("_date", F.to_date(to_local("ts", config.PLANNER_TZ)))
    rows = rows.filter((F.col("_date") == today)
                       | (tomorrow_published & (F.col("_date") == F.date_add(today, 1))))
    return newest_payload_rows(rows, ["zone", "_date"]).select("zone", "ts", "price", "source")


def build_price_curve(price_feeds: DataFrame, as_of: datetime, mode: str = "combined") -> DataFrame:
    """Hourly curve per zone: actuals first, forecasts after, clipped to the horizon."""
    spot = published_spot(price_feeds, as_of)
    forecast = combine_forecasts(price_feeds, as_of, mode)
    zones = spot.select("zone").distinct()
    curve = append_after(spot, forecast.join(broadcast_if_small(zones), "zone", "left_semi"))
    bound = F.timestamp_seconds(F.unix_seconds(floor_slot(ts_lit(as_of)))
                                - config.PRICE_LOOKBACK_HOURS * 3600)
    return curve.filter(F.col("ts") >= bound).select("zone", "ts", "price", "source")


# ---------------------------------------------------------------- tariffs

def resolve_tariffs(tariffs: DataFrame, first_date: datetime, last_date: datetime) -> DataFrame:
    """One rate per (tariff_id, local date, local hour) over a bounded date range.

    Bands are half-open in hours and in validity; the band with the latest
    valid_from wins where several match. The result has at most
    tariff ids x days x 24 rows, independent of the data size.
    """
    lo = F.lit(first_date.date())
    hi = F.lit(last_date.date())
    start = F.greatest(F.col("valid_from"), lo)
    stop = F.least(F.coalesce(F.date_sub(F.col("valid_to"), 1), hi), hi)
    expanded = (tariffs.filter(start <= stop)
                .select("tariff_id", "valid_from", "hour_from", "rate",
                        F.explode(F.sequence(start, stop)).alias("local_date"),
                        F.col("hour_from").alias("_hf"), F.col("hour_to").alias("_ht"))
                .filter(F.col("_ht") > F.col("_hf"))
                .select("tariff_id", "valid_from", "hour_from", "rate", "local_date",
                        F.explode(F.sequence(F.col("_hf"), F.col("_ht") - 1)).alias("local_hour")))
    return (expanded.groupBy("tariff_id", "local_date", "local_hour")
            .agg(F.max_by("rate", F.struct("valid_from", "hour_from")).alias("rate")))


def with_tariff_rate(df: DataFrame, resolved: DataFrame, ts: str = "ts", tz: str = "tz",
                     tariff_id: str = "tariff_id") -> DataFrame:
    """Attach local date, local hour and the distribution rate (0 when no band matches)."""
    local = to_local(ts, F.col(tz))
    with_local = df.withColumn("local_date", F.to_date(local)).withColumn("local_hour",
                                                                        F.hour(local))
    r = resolved.withColumnRenamed("tariff_id", tariff_id)
    out = with_local.join(broadcast_if_small(r), [tariff_id, "local_date", "local_hour"], "left")
    return out.withColumn("rate", F.coalesce(F.col("rate"), F.lit(0.0)))


def flat_adders(prefix: str = "") -> Column:
    return (F.col(prefix + "system_tariff") + F.col(prefix + "transmission_tariff")
            + F.col(prefix + "energy_tax") + F.col(prefix + "supplier_fee"))


def hourly_instants(first: datetime, last_exclusive: datetime) -> Column:
    """Array of hourly instants in [first, last_exclusive)."""
    return F.sequence(ts_lit(first), ts_lit(last_exclusive - timedelta(hours=1)),
                      F.expr("INTERVAL 1 HOUR"))


def apply_tariffs(sites: DataFrame, tariffs: DataFrame, first: datetime,
                  last_exclusive: datetime) -> DataFrame:
    """Each site's distribution rate for every hour of [first, last_exclusive)."""
    resolved = resolve_tariffs(tariffs, first - timedelta(days=1), last_exclusive + timedelta(days=1))
    hours = sites.select("site_id", "tz", "tariff_id",
                         F.explode(hourly_instants(first, last_exclusive)).alias("ts"))
    return with_tariff_rate(hours, resolved).select(
        "site_id", "ts", "local_date", "local_hour", "rate")


def tariffs_for(prices: DataFrame, tariffs: DataFrame, ts: str = "ts") -> DataFrame:
    """The resolved tariffs of every local date that the hours of ``prices`` can fall on."""
    first, last = prices.agg(F.min(ts), F.max(ts)).first()
    if first is None:
        return resolve_tariffs(tariffs.limit(0), datetime.min, datetime.min)
    return resolve_tariffs(tariffs, first - timedelta(days=2), last + timedelta(days=2))


def all_in_prices(curve: DataFrame, sites: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Price per kWh each site pays per curve hour: spot / 100 + flat adders + tariff."""
    resolved = tariffs_for(curve, tariffs)
    s = sites.select("site_id", "zone", "tz", "tariff_id", "system_tariff",
                     "transmission_tariff", "energy_tax", "supplier_fee")
    j = s.join(broadcast_if_small(curve.select("zone", "ts", "price", "source")), "zone")
    j = with_tariff_rate(j, resolved)
    return j.select("site_id", "ts",
                    (F.col("price") / 100.0 + flat_adders() + F.col("rate")).alias("price_kr"),
                    "source")


# ---------------------------------------------------------------- slots

def zone_slots(curve: DataFrame, as_of: datetime | Column, keys: tuple[str, ...] = ("zone",)) -> DataFrame:
    """The zone's remaining 15-minute slots, each hour repeated four times, numbered from 0.

    Numbering is per zone (a handful of rows per zone), so every vehicle of a zone
    gets its slot_idx by a broadcast join rather than a window over the fleet.
    """
    quarters = curve.select(*keys, F.col("ts").alias("hour_ts"), "price",
                            F.explode(F.array(*[F.lit(q) for q in (0, 15, 30, 45)])).alias("q"))
    slots = quarters.withColumn(
        "slot_ts", F.timestamp_seconds(F.unix_seconds("hour_ts") + F.col("q") * 60))
    slots = slots.filter(F.col("slot_ts") >= floor_slot(ts_lit(as_of)))
    w = Window.partitionBy(*keys).orderBy("slot_ts")
    return slots.withColumn("slot_idx", (F.row_number().over(w) - 1).cast("int")) \
        .select(*keys, "slot_idx", "slot_ts", "hour_ts", "price")


def site_slot_prices(slots: DataFrame, sites: DataFrame, tariffs: DataFrame,
                     key: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """All-in slot prices for rows carrying site attributes (``sites``-shaped rows).

    ``key`` columns of the input are carried through, with ``extra`` ones.
    """
    resolved = tariffs_for(slots, tariffs, "hour_ts")
    keep = (key or ["site_id"]) + (extra or [])
    j = sites.join(broadcast_if_small(slots), "zone")
    j = with_tariff_rate(j, resolved, ts="hour_ts")
    price_kr = F.col("price") / 100.0 + flat_adders() + F.col("rate")
    return j.select(*keep, "slot_idx", "slot_ts", price_kr.alias("price_kr"))


def home_slot_prices(at_home: DataFrame, sites: DataFrame, price_feeds: DataFrame,
                     tariffs: DataFrame, as_of: datetime) -> DataFrame:
    """All-in price of every remaining slot for each vehicle at home."""
    curve = build_price_curve(price_feeds, as_of)
    slots = zone_slots(curve, as_of)
    homes = at_home.filter("at_home").select("vehicle_id", "site_id").join(
        sites.select("site_id", "zone", "tz", "tariff_id", "system_tariff",
                     "transmission_tariff", "energy_tax", "supplier_fee"), "site_id")
    return site_slot_prices(slots, homes, tariffs, key=["vehicle_id"])


# ---------------------------------------------------------------- jobs over landed tables

def _decoded_job(source: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        t = Tables(prepare(spark), base)
        return pf.decoded(pf.DECODERS[source](t.price_feeds))
    return job


run_decode_spot_prices = _decoded_job("spot")
run_decode_map_forecast = _decoded_job("forecast_map")
run_decode_record_forecast = _decoded_job("forecast_records")


def run_combine_forecasts(spark: SparkSession, base: str,
                          as_of: datetime = config.DEFAULT_AS_OF,
                          mode: str = "combined") -> DataFrame:
    t = Tables(prepare(spark), base)
    return combine_forecasts(t.price_feeds, as_of, mode)


def run_build_price_curve(spark: SparkSession, base: str,
                          as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    return build_price_curve(t.price_feeds, as_of)


DATA_SPAN = (datetime(2024, 3, 4, tzinfo=config.DEFAULT_AS_OF.tzinfo),
             datetime(2024, 4, 29, tzinfo=config.DEFAULT_AS_OF.tzinfo))


def run_apply_tariffs(spark: SparkSession, base: str,
                      first: datetime = DATA_SPAN[0],
                      last_exclusive: datetime = DATA_SPAN[1]) -> DataFrame:
    t = Tables(prepare(spark), base)
    return apply_tariffs(t.sites, t.tariffs, first, last_exclusive)


def run_all_in_prices(spark: SparkSession, base: str,
                      as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    return all_in_prices(build_price_curve(t.price_feeds, as_of), t.sites, t.tariffs)


def run_home_slot_prices(spark: SparkSession, base: str,
                         as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    from voltaplan.operators.telemetry import latest_positions, vehicles_at_home
    t = Tables(prepare(spark), base)
    home = vehicles_at_home(latest_positions(t.positions, as_of), t.vehicles, t.sites)
    return home_slot_prices(home, t.sites, t.price_feeds, t.tariffs, as_of)


# ---------------------------------------------------------------- the same queries in DuckDB SQL, for tests

APPLY_TARIFFS_SQL = """
WITH h AS (
  SELECT s.site_id, s.tz, s.tariff_id, g.ts
  FROM sites s, (SELECT unnest(range(TIMESTAMPTZ '2024-03-04 00:00:00+00',
                                     TIMESTAMPTZ '2024-04-29 00:00:00+00',
                                     INTERVAL 1 HOUR)) AS ts) g),
l AS (SELECT *, CAST(timezone(tz, ts) AS DATE) AS local_date,
             CAST(hour(timezone(tz, ts)) AS INTEGER) AS local_hour FROM h),
m AS (
  SELECT l.site_id, l.ts, l.local_date, l.local_hour, t.rate,
         row_number() OVER (PARTITION BY l.site_id, l.ts
                            ORDER BY t.valid_from DESC NULLS LAST, t.hour_from DESC) AS rn
  FROM l LEFT JOIN tariffs t ON t.tariff_id = l.tariff_id AND t.valid_from <= l.local_date
       AND (t.valid_to IS NULL OR l.local_date < t.valid_to)
       AND t.hour_from <= l.local_hour AND l.local_hour < t.hour_to)
SELECT site_id, ts, local_date, local_hour, coalesce(rate, 0.0) AS rate FROM m WHERE rn = 1
"""
