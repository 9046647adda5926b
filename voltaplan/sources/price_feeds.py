"""Decoders for landed electricity price payloads.

Each decoder turns a table of payloads ``(payload_id, source, zone, fetched_at,
body)`` into one row per price point, or one error row for a payload that
yields nothing, so a bad fetch never fails the job and stays visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaplan.functions.columns import retail_ore

SPOT_SCHEMA = ("struct<areas: map<string, struct<values: array<struct<start: string, "
               "value: double>>>>>")
RECORDS_SCHEMA = "struct<predictions: array<struct<utctime: string, prediction: double>>>"

DECODED_COLUMNS = ["payload_id", "zone", "fetched_at", "ts", "price", "error"]


def _explode_or_error(payloads: DataFrame, points: Column, error: Column) -> DataFrame:
    """One row per point of a non-empty array, else one row carrying the error text."""
    good = F.coalesce(F.size(points) > 0, F.lit(False))
    exploded = payloads.select(
        "payload_id", "zone", "fetched_at", "source", good.alias("_good"),
        F.when(~good, error).alias("error"),
        F.explode_outer(F.when(good, points)).alias("_p"))
    return exploded.select(
        "payload_id", "zone", "fetched_at",
        F.col("_p.ts").alias("ts"), F.col("_p.price").alias("price"), "error", "source")


def decode_spot_prices(price_feeds: DataFrame) -> DataFrame:
    """Spot payloads to hourly retail prices in ore/kWh for the payload's own zone."""
    p = price_feeds.filter(F.col("source") == "spot") \
        .withColumn("_j", F.from_json("body", SPOT_SCHEMA))  # parsed once per payload
    parsed = F.col("_j")
    values = F.try_element_at(parsed["areas"], F.col("zone"))["values"]
    points = F.filter(
        F.transform(values, lambda v: F.struct(F.try_to_timestamp(v["start"]).alias("ts"),
                                               retail_ore(v["value"]).alias("price"))),
        lambda x: x["ts"].isNotNull() & x["price"].isNotNull())
    error = (F.when(parsed["areas"].isNull(), F.lit("body is not a spot price document"))
             .when(values.isNull(), F.concat(F.lit("no values for zone "), F.col("zone")))
             .otherwise(F.lit("no usable price values")))
    return _explode_or_error(p.select("payload_id", "zone", "fetched_at", "source",
                                      points.alias("_pts"), error.alias("_err")),
                             F.col("_pts"), F.col("_err"))


def decode_map_forecast(price_feeds: DataFrame) -> DataFrame:
    """Timestamp-to-price forecasts; prices are already ore/kWh and are not converted."""
    p = price_feeds.filter(F.col("source") == "forecast_map") \
        .withColumn("_j", F.from_json("body", "map<string,string>"))  # parsed once per payload
    m = F.col("_j")
    points = F.filter(
        F.transform(F.map_entries(m), lambda e: F.struct(F.try_to_timestamp(e["key"]).alias("ts"),
                                                         e["value"].try_cast("double").alias("price"))),
        lambda x: x["ts"].isNotNull() & x["price"].isNotNull() & ~F.isnan(x["price"]))
    error = (F.when(m.isNull(), F.lit("body is not a JSON object of prices"))
             .otherwise(F.lit("no timestamped numeric prices")))
    return _explode_or_error(p.select("payload_id", "zone", "fetched_at", "source",
                                      points.alias("_pts"), error.alias("_err")),
                             F.col("_pts"), F.col("_err"))


def decode_record_forecast(price_feeds: DataFrame) -> DataFrame:
    """Prediction-record forecasts per MWh to retail ore/kWh."""
    p = price_feeds.filter(F.col("source") == "forecast_records") \
        .withColumn("_j", F.from_json("body", RECORDS_SCHEMA))  # parsed once per payload
    preds = F.col("_j")["predictions"]
    points = F.filter(
        F.transform(preds, lambda r: F.struct(F.try_to_timestamp(r["utctime"]).alias("ts"),
                                              retail_ore(r["prediction"]).alias("price"))),
        lambda x: x["ts"].isNotNull() & x["price"].isNotNull())
    error = (F.when(preds.isNull(), F.lit("no predictions array"))
             .otherwise(F.lit("no usable predictions")))
    return _explode_or_error(p.select("payload_id", "zone", "fetched_at", "source",
                                      points.alias("_pts"), error.alias("_err")),
                             F.col("_pts"), F.col("_err"))


def decoded(df: DataFrame) -> DataFrame:
    """The published decoder columns."""
    return df.select(*DECODED_COLUMNS)


DECODERS = {
    "spot": decode_spot_prices,
    "forecast_map": decode_map_forecast,
    "forecast_records": decode_record_forecast,
}
