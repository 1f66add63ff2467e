"""Helpers for materializing intermediate results and controlling parallelism.

Lineage is only truncated by writing to the directory set in ``spark.checkpoint.dir``. It outlives
the executors, so losing an executor never loses a result that later stages depend on.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import spark_partition_id

# Settings for a session dedicated to this library. None of them affects results.
SESSION_SETTINGS = {
    # Jobs run many short stages, which should reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up this application's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory for intermediate results, shared by all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if not checkpoint_dir:
            checkpoint_dir = tempfile.mkdtemp(prefix="termloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the scratch directory so it can be reused."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_layout(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but keep partitioning and sort order known to downstream plans."""
    with setting(frame.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(frame)


def materialize_with_metrics(
    frame: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute global aggregates in the same pass."""
    observation = Observation()
    metric_columns = [column.alias(name) for name, column in aggregates.items()]
    materialized_df = materialize_fn(frame.observe(observation, *metric_columns))
    return materialized_df, observation.get


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for column pruning and accurate size statistics."""
    return _write_table(frame, new_scratch_path(frame.sparkSession, "table"))


def materialize_bucketed_by_task(frame: DataFrame, task_col: str) -> DataFrame:
    """Materialize ``frame`` bucketed by each row's partition ID, which is added as ``task_col``.

    The result is partitioned like ``partition_by(..., task_col)`` without a shuffle, so other data
    can be co-partitioned with it. Bucketing requires a catalog table; the catalog entry is dropped
    immediately, and the data files remain in the scratch directory.
    """
    spark = frame.sparkSession
    name = f"termloom_{uuid.uuid4().hex}"
    writer = frame.withColumn(name, spark_partition_id()).write.bucketBy(
        shuffle_partition_count(spark), name
    )
    writer.saveAsTable(name, "parquet", path=new_scratch_path(spark, "table"))
    try:
        # A union preserves a projected table's partitioning only if the column is aliased.
        return spark.table(name).withColumnRenamed(name, task_col)
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_as_table`, but delete the table's directory when the block exits."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    try:
        yield _write_table(frame, path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_table(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the actions run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a session setting such as ``128MB`` into a number of bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block, without truncating its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def partition_by(frame: DataFrame, *key: str) -> DataFrame:
    """Hash-partition ``frame`` before a step that expands the data or is CPU-intensive.

    The partition count is fixed, since AQE would coalesce partitions based on their current size.
    """
    return frame.repartition(shuffle_partition_count(frame.sparkSession), *key)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def has_few_splits(scan_df: DataFrame) -> bool:
    """Return whether a scan has no more partitions than the cluster has cores."""
    return (
        scan_df.rdd.getNumPartitions()
        <= scan_df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_few_splits(scan_df: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits to saturate the cluster.

    A gzip file or a Parquet row group is read by a single task, which would then do all the
    parsing as well. Inputs with more splits than cores are returned without a shuffle.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.repartition(n_cores, *key) if has_few_splits(scan_df) else scan_df
