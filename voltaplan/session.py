"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on: UTC keys and adaptive execution."""
    for key, value in _RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "voltaplan", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in _RECOMMENDED.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder of its own.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="voltaplan-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared working folder if it is not set yet."""
    root = work_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder under the working root for one run of a job."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


class StepTables:
    """Tables that one run of a job writes between its steps, in a new folder of its own."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder = spark, new_run_dir(spark, job)
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and read it back."""
        df.write.parquet(f"{self._folder}/{name}")
        self._written.add(name)
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def drop(self, *names: str) -> None:
        """Free the disk of tables of this run that no later step reads."""
        for name in names:
            self._written.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def lasting_table(spark: SparkSession, source: str, name: str) -> str:
    """Path of a table that later applications go on with, kept apart for each input folder ``source``.

    It lies below the setting ``spark.voltaplan.tables``, or else ``spark.checkpoint.dir``. A
    session with neither has no lasting place, and the table goes to its working folder.
    """
    root = spark.conf.get("spark.voltaplan.tables", None) or spark.conf.get("spark.checkpoint.dir", None)
    own = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{(root or work_root(spark)).rstrip('/')}/voltaplan-tables/{own}/{name}"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
