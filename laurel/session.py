"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings for a local session; on a cluster these come from the cluster's own configuration.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "laurel") -> SparkSession:
    """A local session for running the jobs on one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in LOCAL_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where managed tables live (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from the session.

    A cluster names it in spark.checkpoint.dir. On a local master, where there is one machine, a
    session without it gets a folder under its warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = configured or os.path.join(_strip_scheme(warehouse_dir(spark)), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run's intermediate output."""
    path = os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    return path


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, the folders that `scratch_path` named inside it.

    For steps whose results are all written elsewhere by then. Other folders are never touched.
    """
    paths: list[str] = []
    token = _passing.set(paths)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def materialize(df, purpose: str):
    """Writes `df` as parquet to a new folder under the checkpoint folder and reads it back.

    Used where a plan reads the same intermediate result twice: the second read costs a scan of the written
    files instead of recomputing the lineage, and a lost executor does not send the job back to the source.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df):
    """Spreads a small input over all cores before CPU-heavy per-row work.

    An input read as fewer partitions than the session's default parallelism (one small file is one task)
    is repartitioned round-robin to that parallelism; a large input, already split into many partitions,
    is returned unchanged, so no extra exchange is added where the data is big.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
