"""Session-level helpers: settings, durable scratch space and guarded broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Independent steps whose Spark jobs run at the same time.
STEPS_AT_ONCE = 4

# SQL settings the jobs rely on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the adaptive-execution settings the jobs are written for."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The folder must be reachable by every executor (HDFS, S3, a shared mount).
    It is read from the session; jobs never fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/shoplens/{name}-{uuid.uuid4().hex[:12]}"


def store_root(spark: SparkSession) -> str:
    """Root folder for stored reports and tables, the same in every session.

    ``spark.shoplens.store`` wins when set; otherwise it is a ``shoplens-store``
    folder in ``spark.checkpoint.dir``, beside the folders that Spark makes there
    for each session.
    """
    configured = spark.conf.get("spark.shoplens.store", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark).rsplit('/', 1)[0]}/shoplens-store"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing a reliable checkpoint.

    Used where a result is read several times (for example counted, sampled and
    then ranked) so that it is computed once and survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared scratch folder, and read back.

    As safe against lost executors as a checkpoint, but smaller, and later steps
    read only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(step: Callable, names: Iterable[str]) -> dict:
    """``step(name)`` for each name, a few at a time, so that one step's short stages
    don't leave the executors idle."""
    names = list(names)
    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        return dict(zip(names, pool.map(step, names)))
