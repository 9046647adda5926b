"""Decoders for landed irradiance forecasts and live inverter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import exists_locally, floor_slot, local_to_instant

IRRADIANCE_SCHEMA = ("struct<minutely_15: struct<time: array<string>, "
                     "global_tilted_irradiance_instant: array<double>>, "
                     "hourly: struct<time: array<string>, global_tilted_irradiance: array<double>>>")
INVERTER_SCHEMA = "struct<success: boolean, result: struct<acpower: double>>"

IRRADIANCE_COLUMNS = ["payload_id", "site_id", "resolution", "fetched_at", "ts", "irradiance",
                      "error"]


def _arrays(parsed):
    is_q = F.col("resolution") == "minutely_15"
    times = F.when(is_q, parsed["minutely_15"]["time"]).otherwise(parsed["hourly"]["time"])
    values = F.when(is_q, parsed["minutely_15"]["global_tilted_irradiance_instant"]) \
        .otherwise(parsed["hourly"]["global_tilted_irradiance"])
    return times, values


def usable_payloads(solar_feeds: DataFrame) -> DataFrame:
    """The payloads that decode: equal, non-empty time and value arrays and a readable time.

    The check is made per payload, before any array is expanded, so a lookup of the newest
    forecast does not expand the history of landed forecasts.
    """
    parsed = solar_feeds.withColumn("_j", F.from_json("body", IRRADIANCE_SCHEMA))
    times, values = _arrays(F.col("_j"))
    usable = F.coalesce((F.size(times) > 0) & (F.size(times) == F.size(values))
                        & F.exists(times, lambda t: F.try_to_timestamp(t).isNotNull()),
                        F.lit(False))
    return parsed.filter(usable).drop("_j")


def payloads_reaching(solar_feeds: DataFrame, instant) -> DataFrame:
    """The payloads that can have values at or after ``instant``, whatever the time zone of their site.

    Times are local, at most 14 hours off UTC, so a day's margin keeps every payload that counts.
    """
    times, _ = _arrays(F.from_json("body", IRRADIANCE_SCHEMA))
    earliest = instant - F.expr("INTERVAL 1 DAY")
    return solar_feeds.filter(F.exists(times, lambda t: F.try_to_timestamp(t) >= earliest))


def newest_usable_payloads(solar_feeds: DataFrame, as_of_col) -> DataFrame:
    """The newest payload per site and resolution fetched by ``as_of`` that can decode."""
    order = F.struct("fetched_at", "payload_id")
    good = usable_payloads(solar_feeds.filter(F.col("fetched_at") <= as_of_col))
    pick = good.groupBy("site_id", "resolution").agg(F.max(order).alias("_pick"))
    return good.join(pick, ["site_id", "resolution"]).filter(order == F.col("_pick")).drop("_pick")


def decode_irradiance(solar_feeds: DataFrame, sites: DataFrame) -> DataFrame:
    """Irradiance payloads to UTC-stamped W/m2 values per site and resolution.

    Naive local times are read in the site's zone; times skipped by a daylight
    saving change are dropped and ambiguous ones take the earlier offset.
    """
    j = solar_feeds.join(sites.select("site_id", "tz"), "site_id", "left") \
        .withColumn("_j", F.from_json("body", IRRADIANCE_SCHEMA))  # parsed once per payload
    tz = F.coalesce(F.col("tz"), F.lit(config.PLANNER_TZ))
    times, values = _arrays(F.col("_j"))
    good = F.coalesce((F.size(times) > 0) & (F.size(times) == F.size(values)), F.lit(False))
    error = (F.when(times.isNull() | values.isNull(), F.lit("missing time or value array"))
             .when(F.size(times) == 0, F.lit("empty arrays"))
             .otherwise(F.lit("time and value arrays differ in length")))
    staged = j.select("payload_id", "site_id", "resolution", "fetched_at", tz.alias("_tz"),
                      F.when(~good, error).alias("error"),
                      F.explode_outer(F.when(good, F.arrays_zip(times.alias("t"),
                                                                 values.alias("v")))).alias("_p"))
    local = F.try_to_timestamp(F.col("_p.t"))
    out = staged.select("payload_id", "site_id", "resolution", "fetched_at", "error",
                        local.alias("_local"), "_tz", F.col("_p.v").alias("irradiance"))
    keep = F.col("error").isNotNull() | (F.col("_local").isNotNull()
                                         & exists_locally("_local", F.col("_tz")))
    return out.filter(keep).select(
        "payload_id", "site_id", "resolution", "fetched_at",
        F.when(F.col("error").isNull(), local_to_instant("_local", F.col("_tz"))).alias("ts"),
        "irradiance", "error")


def decode_inverter(inverter_feeds: DataFrame) -> DataFrame:
    """Inverter readings to AC power in W and the energy it implies per 15-minute slot."""
    parsed = F.from_json("body", INVERTER_SCHEMA)
    acpower = parsed["result"]["acpower"]
    good = F.coalesce((parsed["success"] == F.lit(True)) & acpower.isNotNull(), F.lit(False))
    error = (F.when(F.col("body").isNull() | (F.trim(F.col("body")) == ""), F.lit("empty body"))
             .when(parsed.isNull() | parsed["success"].isNull(), F.lit("unreadable reading"))
             .when(parsed["success"] != F.lit(True), F.lit("inverter reported failure"))
             .otherwise(F.lit("no numeric acpower")))
    return inverter_feeds.select(
        "reading_id", "site_id", "fetched_at", floor_slot("fetched_at").alias("slot_ts"),
        F.when(good, acpower).alias("acpower"),
        F.when(good, acpower / 1000.0 * config.SLOT_HOURS).alias("energy_kwh"),
        F.when(~good, error).alias("error"))
