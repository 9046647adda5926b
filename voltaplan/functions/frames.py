"""DataFrame-level helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast (a few tens of MB at most).
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that the side has at most ``max_rows`` rows.

    The sides passed here are small by construction (price zones x horizon slots,
    tariff bands, weekday-minute lookups), but nothing in the data caps them, so
    the size is checked: the check reads at most ``max_rows + 1`` rows, and a side
    above the bound is left to Spark's own join selection (a shuffle join, or a
    broadcast chosen by adaptive execution from runtime statistics).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash ``df`` on ``keys`` into a fixed number of partitions, enough to keep every executor busy.

    For rows that are few but grow or cost much in the next step: adaptive execution goes by
    the bytes shuffled, and would leave that step to very few tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, df.sparkSession.sparkContext.defaultParallelism), *keys)
