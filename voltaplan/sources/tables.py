"""Declared schemas of the landed input tables and a reader for them.

Every input is read with its declared schema, so a drifting file fails loudly
instead of being silently re-inferred, and Parquet column pruning and filter
pushdown apply from the first operator on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, I, TS, DT = (T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(),
                      T.TimestampType(), T.DateType())


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sites": _schema(
        ("site_id", L), ("zone", S), ("tariff_id", S), ("tz", S), ("lat", D), ("lon", D),
        ("panel_area", D), ("panel_eff", D), ("solar_eff", D), ("system_tariff", D),
        ("transmission_tariff", D), ("energy_tax", D), ("supplier_fee", D), ("solar_refund", D)),
    "vehicles": _schema(
        ("vehicle_id", L), ("site_id", L), ("name", S), ("model", S), ("efficiency", D),
        ("battery_kwh", D), ("soc_min_pct", D), ("soc_max_pct", D), ("charger_kw", D),
        ("charger_min_a", D), ("charger_volt", D), ("phases", I)),
    "positions": _schema(
        ("position_id", L), ("vehicle_id", L), ("ts", TS), ("latitude", D), ("longitude", D),
        ("battery_level", I), ("speed", I), ("odometer", D), ("outside_temp", D)),
    "charging_processes": _schema(
        ("session_id", L), ("vehicle_id", L), ("start_date", TS), ("end_date", TS),
        ("charge_energy_added", D), ("charge_energy_used", D), ("start_battery_level", I),
        ("end_battery_level", I), ("duration_min", I)),
    "drives": _schema(
        ("drive_id", L), ("vehicle_id", L), ("start_date", TS), ("end_date", TS),
        ("distance", D), ("start_rated_range_km", D), ("end_rated_range_km", D),
        ("duration_min", I)),
    "tariffs": _schema(
        ("tariff_id", S), ("valid_from", DT), ("valid_to", DT), ("hour_from", I),
        ("hour_to", I), ("rate", D)),
    "price_feeds": _schema(
        ("payload_id", L), ("source", S), ("zone", S), ("fetched_at", TS), ("body", S)),
    "solar_feeds": _schema(
        ("payload_id", L), ("site_id", L), ("resolution", S), ("fetched_at", TS), ("body", S)),
    "inverter_feeds": _schema(
        ("reading_id", L), ("site_id", L), ("fetched_at", TS), ("body", S)),
    "calendars": _schema(
        ("calendar_id", L), ("vehicle_id", L), ("feed_seq", I), ("fetched_at", TS), ("body", S)),
    "trip_lists": _schema(
        ("list_id", L), ("vehicle_id", L), ("written_at", TS), ("body", S)),
    "plan_state": _schema(
        ("vehicle_id", L), ("as_of", TS), ("last_amp", I), ("target_soc", D)),
    "plan_costs": _schema(
        ("plan_id", L), ("vehicle_id", L), ("as_of", TS), ("horizon_end", TS), ("planned_kwh", D),
        ("planned_cost", D)),
    "site_connections": _schema(("site_id", L), ("max_kw", D)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the landed tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read one table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_path(table_path(self.base, name)))


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file pattern."""
    if os.path.isfile(path):
        head, tail = path[:-1], path[-1]
        return f"{head}[{tail}]"
    return path
