"""Lasting tables with one row per key, updated in one step."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from voltaplan.session import read_if_written

BUCKETS = 32


class KeyedTable:
    """A table of one row per key that a later run of a job goes on with.

    Rows lie in hash buckets, each a folder of its own. An update writes new folders for the
    buckets that it touches and then appends one row to the list of versions, which names the
    folder of every bucket. That single append makes the new rows visible: a run that is stopped
    before it changes nothing, and readers never see half an update. One job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def _newest(self) -> tuple[int, dict[int, str]]:
        versions = read_if_written(self.spark, f"{self.path}/versions")
        row = None if versions is None else versions.orderBy(F.desc("version")).first()
        return (0, {}) if row is None else (row["version"], dict(row["folders"]))

    def read(self) -> DataFrame | None:
        """The rows as of the last complete update, or None before the first."""
        folders = self._newest()[1]
        return self.spark.read.parquet(*folders.values()) if folders else None

    def _write(self, rows: DataFrame, path: str) -> None:
        bucket = F.pmod(F.xxhash64(self.key), F.lit(BUCKETS)).cast("int")
        rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)

    def update(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Put ``rows``, at most one per key, in the place of earlier rows with their keys.

        With ``combine``, ``rows`` may repeat keys: it gets the earlier and the new rows together
        and returns the one row to keep of each key.
        """
        new = f"{self.path}/data/{uuid.uuid4().hex}"
        self._write(rows, f"{new}/landed")
        with_bucket = StructType([*rows.schema.fields, StructField("bucket", IntegerType())])
        landed = self.spark.read.schema(with_bucket).parquet(f"{new}/landed")
        touched = [r["bucket"] for r in landed.select("bucket").distinct().collect()]
        if not touched:
            return
        version, folders = self._newest()
        old = [folders[b] for b in touched if b in folders]
        kept = landed.drop("bucket")
        if old:
            before = self.spark.read.schema(rows.schema).parquet(*old)
            if combine is None:
                before = before.join(kept.select(self.key), self.key, "left_anti")
            kept = kept.unionByName(before.select(*kept.columns))
        if combine is not None:
            kept = combine(kept)
        self._write(kept, f"{new}/merged")
        folders |= {b: f"{new}/merged/bucket={b}" for b in touched}
        self.spark.createDataFrame([(version + 1, folders)], "version long, folders map<int,string>") \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/versions")


def newest_rows(key: str, *order: str) -> Callable[[DataFrame], DataFrame]:
    """Keeps the row with the greatest ``order`` columns of each key; a null is smallest."""
    def combine(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != key]
        best = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("newest"))
        return best.select(*(F.col(c) if c == key else F.col(f"newest.{c}") for c in rows.columns))
    return combine
