"""Expected solar energy per site and slot, and per-site horizon checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import floor_slot, to_local, ts_lit
from voltaplan.functions.frames import broadcast_if_small
from voltaplan.operators.prices import build_price_curve, zone_slots
from voltaplan.session import prepare
from voltaplan.sources.solar_feeds import decode_inverter, decode_irradiance, \
    newest_usable_payloads
from voltaplan.sources.tables import Tables


def newest_irradiance(decoded: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of the newest usable payload per site and resolution fetched by ``as_of``."""
    good = decoded.filter(F.col("error").isNull() & (F.col("fetched_at") <= ts_lit(as_of)))
    order = F.struct("fetched_at", "payload_id")
    pick = good.groupBy("site_id", "resolution").agg(F.max(order).alias("_pick"))
    return good.join(pick, ["site_id", "resolution"]).filter(order == F.col("_pick")) \
        .drop("_pick")


def irradiance_slots(decoded: DataFrame, as_of: datetime) -> DataFrame:
    """Per site and slot: the 15-minute value where present, else the hourly one."""
    rows = newest_irradiance(decoded, as_of)
    is_h = F.col("resolution") == "hourly"
    offsets = F.when(is_h, F.array(*[F.lit(m) for m in (0, 15, 30, 45)])).otherwise(F.array(F.lit(0)))
    up = rows.select("site_id", "resolution", "irradiance", "ts",
                     F.explode(offsets).alias("_m"))
    up = up.select("site_id", "resolution", "irradiance",
                   F.timestamp_seconds(F.unix_seconds("ts") + F.col("_m") * 60).alias("slot_ts"))
    up = up.filter(F.col("slot_ts") >= floor_slot(ts_lit(as_of)))
    agg = up.groupBy("site_id", "slot_ts").agg(
        F.max(F.when(~is_h, F.col("irradiance"))).alias("_q"),
        F.max(F.when(is_h, F.col("irradiance"))).alias("_h"))
    return agg.select("site_id", "slot_ts", F.coalesce("_q", "_h").alias("irradiance"))


def current_inverter_energy(inverter_feeds: DataFrame, as_of: datetime) -> DataFrame:
    """Newest good reading per site inside the slot that holds ``as_of``."""
    t = ts_lit(as_of)
    r = decode_inverter(inverter_feeds).filter(
        F.col("error").isNull() & (F.col("slot_ts") == floor_slot(t)) & (F.col("fetched_at") <= t))
    return r.groupBy("site_id").agg(
        F.max_by("energy_kwh", F.struct("fetched_at", "reading_id")).alias("inverter_kwh")) \
        .withColumn("slot_ts", floor_slot(t))


def solar_yield(irradiance, sites_prefix: str = "") -> F.Column:
    """kWh per 15-minute slot from W/m2 with the site's panel area and efficiencies."""
    p = sites_prefix
    return (F.col(irradiance) / 1000.0 * F.col(p + "panel_area") * F.col(p + "panel_eff")
            * F.col(p + "solar_eff") * config.SLOT_HOURS)


def build_solar_forecast(solar_feeds: DataFrame, inverter_feeds: DataFrame, sites: DataFrame,
                         as_of: datetime) -> DataFrame:
    """Expected solar energy per site and slot, the live reading overriding the current slot."""
    newest = newest_usable_payloads(solar_feeds, ts_lit(as_of))
    slots = irradiance_slots(decode_irradiance(newest, sites), as_of)
    panels = sites.select("site_id", "panel_area", "panel_eff", "solar_eff")
    j = slots.join(panels, "site_id", "left")
    kwh = F.coalesce(solar_yield("irradiance"), F.lit(0.0))
    j = j.join(current_inverter_energy(inverter_feeds, as_of), ["site_id", "slot_ts"], "left")
    return j.select("site_id", "slot_ts", "irradiance",
                    F.coalesce(F.col("inverter_kwh"), kwh).alias("solar_kwh"))


def horizon_coverage(sites: DataFrame, price_feeds: DataFrame, solar_feeds: DataFrame,
                     inverter_feeds: DataFrame, as_of: datetime) -> DataFrame:
    """Per site: slot count, local date span, whether irradiance matched, and a status."""
    slots = zone_slots(build_price_curve(price_feeds, as_of), as_of)
    s = sites.select("site_id", "zone", "tz")
    site_slots = s.join(broadcast_if_small(slots.select("zone", "slot_ts")), "zone")
    solar = build_solar_forecast(solar_feeds, inverter_feeds, sites, as_of) \
        .filter(F.col("irradiance").isNotNull()).select("site_id", "slot_ts",
                                                        F.lit(True).alias("_irr"))
    j = site_slots.join(solar, ["site_id", "slot_ts"], "left")
    agg = j.groupBy("site_id", "tz").agg(
        F.count(F.lit(1)).alias("n_slots"), F.min("slot_ts").alias("_first"),
        F.max("slot_ts").alias("_last"),
        F.coalesce(F.max("_irr"), F.lit(False)).alias("has_irradiance"))
    out = s.join(agg.drop("tz"), "site_id", "left")
    n = F.coalesce(F.col("n_slots"), F.lit(0)).cast("long")
    has = F.coalesce(F.col("has_irradiance"), F.lit(False))
    return out.select(
        "site_id", n.alias("n_slots"),
        F.to_date(to_local("_first", F.col("tz"))).alias("first_date"),
        F.to_date(to_local("_last", F.col("tz"))).alias("last_date"),
        has.alias("has_irradiance"),
        F.when(n == 0, "no_prices").when(~has, "no_irradiance").otherwise("ok").alias("status"))


# ---------------------------------------------------------------- jobs over landed tables

def run_decode_irradiance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return decode_irradiance(t.solar_feeds, t.sites)


def run_decode_inverter(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    return decode_inverter(t.inverter_feeds)


def run_build_solar_forecast(spark: SparkSession, base: str,
                             as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    return build_solar_forecast(t.solar_feeds, t.inverter_feeds, t.sites, as_of)


def run_horizon_coverage(spark: SparkSession, base: str,
                         as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(prepare(spark), base)
    return horizon_coverage(t.sites, t.price_feeds, t.solar_feeds, t.inverter_feeds, as_of)


DECODE_INVERTER_SQL = """
WITH p AS (
  SELECT reading_id, site_id, fetched_at, body,
         try_cast(json_extract(try(CAST(body AS JSON)), '$.success') AS BOOLEAN) AS ok,
         json_type(try(CAST(body AS JSON)), '$.result.acpower') AS ty,
         try_cast(json_extract(try(CAST(body AS JSON)), '$.result.acpower') AS DOUBLE) AS w
  FROM inverter_feeds)
SELECT reading_id, site_id, fetched_at,
       to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS slot_ts,
       CASE WHEN ok AND ty IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN w END AS acpower,
       CASE WHEN ok AND ty IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN w / 1000.0 * 0.25 END
         AS energy_kwh
FROM p
"""
