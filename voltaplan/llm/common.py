"""Reading tables and session settings shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaplan.session import prepare
from voltaplan.sources.tables import table_path

# Rows and bytes handed to Python at once, so a batch of long texts stays small in memory.
ARROW_ROWS = 1000
ARROW_BYTES = 8 << 20


def prepare_text(spark: SparkSession) -> SparkSession:
    """Session settings of every text job: UTC, adaptive execution, small Arrow batches.

    The jobs write each step before the next reads it, so shuffle files can go when a step ends.
    """
    prepare(spark)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))
    return spark


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return prepare_text(spark).read.parquet(table_path(base, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first variant of it that no column of ``df`` already has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def id_bucket(doc_id, modulus: int):
    """Fixed split of documents: crc32 of the id's decimal text modulo ``modulus`` (null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % modulus, F.lit(0))


# Most rows of ids and hashes (24 bytes each) that are sent to every task.
MOST_SENT_KEYS = 1_000_000


def without(docs: DataFrame, dropped: DataFrame, keys: dict) -> DataFrame:
    """Rows of ``docs`` whose keys are not in ``dropped``, with a null equal to a null.

    ``keys`` maps each column of ``dropped``, all integers, to the expression that it equals in
    ``docs``. The dropped keys go to every task only if they are few; otherwise both sides are shuffled.
    """
    names = {c: free_name(docs, f"dropped_{c}") for c in keys}
    dropped = dropped.select(*(F.col(c).alias(n) for c, n in names.items())).distinct()
    if dropped.count() <= MOST_SENT_KEYS:
        dropped = F.broadcast(dropped)
    same = [value.eqNullSafe(F.col(names[c])) for c, value in keys.items()]
    condition = same[0]
    for one in same[1:]:
        condition = condition & one
    return docs.join(dropped, condition, "left_anti")
