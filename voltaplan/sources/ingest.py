"""Ingestion of landed telemetry into clean, deduplicated tables.

Every step is idempotent: rows are keyed by their id and only ids not yet in the
target table are appended, so a rerun, a replayed micro-batch or a restart from
a checkpoint neither duplicates nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.functions.frames import broadcast_if_small
from voltaplan.operators.telemetry import merge_sessions
from voltaplan.session import lasting_table, new_run_dir, prepare, read_if_written
from voltaplan.sources.keyed import KeyedTable
from voltaplan.sources.tables import SCHEMAS, Tables, stream_path, table_path

POSITION_COLUMNS = [f.name for f in SCHEMAS["positions"].fields]
DRIVE_COLUMNS = [f.name for f in SCHEMAS["drives"].fields]


def quarantine_reason() -> F.Column:
    """Why a fix is impossible, or NULL for a valid one (a NULL battery level is valid)."""
    lat, lon, bat = F.col("latitude"), F.col("longitude"), F.col("battery_level")
    return (F.when((lat == 0) & (lon == 0), F.lit("null island (0, 0)"))
            .when(~lat.between(-90, 90), F.lit("latitude out of range"))
            .when(~lon.between(-180, 180), F.lit("longitude out of range"))
            .when(bat.isNotNull() & ~bat.between(0, 100), F.lit("battery level out of range")))


def split_positions(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct fixes split into the clean table rows and the quarantined rows."""
    p = positions.dropDuplicates(["position_id"]).withColumn("_reason", quarantine_reason())
    clean = p.filter(F.col("_reason").isNull()).drop("_reason") \
        .withColumn("day", F.to_date("ts"))
    bad = p.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, bad


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str,
               partition_by: str | None = None) -> None:
    """Append rows whose key is not in the table at ``path`` yet."""
    existing = read_if_written(spark, path)
    if existing is not None:
        if partition_by:
            days = rows.select(partition_by).distinct()
            existing = existing.join(broadcast_if_small(days), partition_by, "left_semi")
        rows = rows.join(existing.select(key), key, "left_anti")
    w = rows.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def ingest_position_batch(spark: SparkSession, batch: DataFrame, clean_path: str,
                          quarantine_path: str) -> None:
    clean, bad = split_positions(batch)
    append_new(spark, clean, clean_path, "position_id", partition_by="day")
    append_new(spark, bad, quarantine_path, "position_id")


def ingest_positions_stream(spark: SparkSession, source_dir: str, clean_path: str,
                            quarantine_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None):
    """Ingest a directory of landed position files as a stream; resumable from checkpoint."""
    reader = spark.readStream.schema(SCHEMAS["positions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, _id: ingest_position_batch(spark, df, clean_path,
                                                                quarantine_path))
            .trigger(availableNow=True).start())


def ingest_drives(drives: DataFrame) -> DataFrame:
    d = drives.dropDuplicates(["drive_id"])
    drop = F.col("start_rated_range_km") - F.col("end_rated_range_km")
    return d.select(*DRIVE_COLUMNS, drop.alias("range_drop_km"),
                    F.to_date("start_date").alias("day"))


# ---------------------------------------------------------------- jobs over landed tables

def run_ingest_positions(spark: SparkSession, base: str) -> DataFrame:
    """Stream positions landed since the last run into the lasting clean table, partitioned by day."""
    prepare(spark)
    run = lasting_table(spark, base, "positions_ingest")
    q = ingest_positions_stream(spark, stream_path(table_path(base, "positions")),
                                f"{run}/clean", f"{run}/quarantine", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/clean").select(*POSITION_COLUMNS, "day")


def run_ingest_drives(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(prepare(spark), base)
    path = new_run_dir(spark, "drives")
    ingest_drives(t.drives).write.partitionBy("day").parquet(path)
    return spark.read.parquet(path).select(*DRIVE_COLUMNS, "range_drop_km", "day")


def run_ingest_charging_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Merge the landed sessions into the lasting sessions table; a closed version replaces an open one."""
    t = Tables(prepare(spark), base)
    table = KeyedTable(spark, lasting_table(spark, base, "sessions"), "session_id")
    table.update(t.charging_processes, merge_sessions)
    sessions = table.read()
    return (t.charging_processes.limit(0) if sessions is None else sessions) \
        .withColumn("is_open", F.col("end_date").isNull())
