"""Shared working folders and input tables.

Jobs that must cut lineage or stage files write under the folder the cluster
names in `spark.checkpoint.dir` (a shared file system such as HDFS or an
object store), never under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared working folder.

    This is `spark.checkpoint.dir` as configured on the session. Where no
    checkpoint folder is configured, a folder inside the table warehouse
    (`spark.sql.warehouse.dir`, shared storage by definition) is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_tavola_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark)}/tavola-{purpose}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Queries run in this block delete their shuffle files when they end, not when their DataFrame is garbage."""
    old = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, old)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and continue from there.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write `df` once to a new shared folder; return the table read back, and the folder.

    The caller hands the folder to `remove_stored` when nothing reads it any more. What was
    shuffled on the way is deleted at once, so a job of many steps holds one step's on disk.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def remove_stored(spark: SparkSession, *folders: str) -> None:
    """Delete folders that `stored` made in this run."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def database_at_fresh_location(spark: SparkSession, name: str) -> str:
    """Create database `name` if absent, placed in a new folder under the shared working folder."""
    location = fresh_folder(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named database for one job run, in the shared working folder."""
    return database_at_fresh_location(spark, f"tavola_{purpose}_{uuid.uuid4().hex[:10]}")
