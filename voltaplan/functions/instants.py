"""Planning instants as a column: what was known of a table at each 15-minute instant of a period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import col

_STEP = config.SLOT_SECONDS * 1_000_000


class Instants:
    """The instants ``first``, ``first`` + 15 minutes and so on before ``last``; by default only ``first``.

    A lookup at every instant costs one pass over a table, whatever the number of instants.
    Each row counts from the first instant at or after its own time, older rows from ``first``.
    So a key has at most one remembered row per instant, however many rows it has in the table.
    """

    def __init__(self, first: datetime, last: datetime | None = None):
        self.first = first
        seconds = (last - first).total_seconds() if last else 0
        self.count = max(1, int(-(-seconds // config.SLOT_SECONDS)))
        self._start = int(first.timestamp()) * 1_000_000 + first.microsecond

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row per instant, column ``as_of``."""
        return spark.range(self.count).select(self.at(F.col("id")).alias("as_of"))

    def at(self, number: Column) -> Column:
        """The instant with this number."""
        return F.timestamp_micros(F.lit(self._start) + number.cast("long") * _STEP)

    def seen_from(self, ts) -> Column:
        """Number of the first instant at which a row with this time is known."""
        steps = F.ceil((F.unix_micros(col(ts)) - self._start) / _STEP)
        return F.greatest(steps, F.lit(0)).cast("int")

    def known(self, rows: DataFrame, ts) -> DataFrame:
        """The rows known at some instant, with that instant's number in ``seen_from``."""
        return rows.withColumn("seen_from", self.seen_from(ts)).filter(F.col("seen_from") < self.count)

    def newest(self, rows: DataFrame, by: list[str], ts, order: Column, columns: list[str]) -> DataFrame:
        """At every instant the newest known row per key: ``by``, ``as_of`` and ``columns``."""
        best = self.known(rows, ts).groupBy(*by, "seen_from").agg(F.max_by(F.struct(*columns), order).alias("held"))
        return self.hold(best, by)

    def hold(self, changes: DataFrame, by: list[str]) -> DataFrame:
        """Repeat each key's struct ``held`` at every instant from ``seen_from`` until the next change."""
        if self.count == 1:
            until = F.lit(0)
        else:
            after = F.lead("seen_from").over(Window.partitionBy(*by).orderBy("seen_from"))
            until = F.coalesce(after, F.lit(self.count)) - 1
        spread = changes.withColumn("until", until) \
            .select(*by, "held", F.explode(F.sequence("seen_from", "until")).alias("number"))
        return spread.select(*by, self.at(F.col("number")).alias("as_of"), "held.*")
