"""Connected components of a link table, with every step written to shared storage until the next is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaplan.session import StepTables


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (long columns ``a`` and ``b``).

    Returns ``node`` and ``component``; the smallest id of a component is left out. Each
    round points every id at the smallest id among its neighbours, alternately over larger
    and smaller neighbours, so long chains halve and a hub never gathers its neighbours in
    one task: neighbours are only reduced to their minimum.
    """
    tables = StepTables(links.sparkSession, "components")
    edges = tables.keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .filter("u <> v").distinct(), "links")
    last, before = "links", None
    for step in range(100):
        # Larger neighbours of v move to the smallest neighbour of v (v has it as well).
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        # Smaller neighbours of u move to the smallest of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.when(F.col("v") == F.col("m"), F.col("u"))
                                                .otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
                 .filter("u <> v").distinct())
        edges = tables.keep(small, f"step-{step}")
        tables.drop(last)
        last = f"step-{step}"
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
    raise RuntimeError("components did not settle")
