"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Each process writes all of its scratch data under its own unique directory.
_RUN_FOLDER = f"footfall-{uuid.uuid4().hex}"


def _get_configured_root(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _get_shared_root(spark: SparkSession) -> str:
    if configured_root := _get_configured_root(spark):
        return configured_root
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def _get_scratch_path(spark: SparkSession, name: str) -> str:
    return f"{_get_shared_root(spark).rstrip('/')}/{_RUN_FOLDER}/{name}"


def _delete_scratch_path(spark: SparkSession, name: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        _get_scratch_path(spark, name)
    )
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under `spark.checkpoint.dir`."""
    return _get_scratch_path(spark, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def interim_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary scratch path and delete it recursively on exit."""
    name = f"interim-{uuid.uuid4().hex}"
    try:
        yield _get_scratch_path(spark, name)
    finally:
        _delete_scratch_path(spark, name)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory, invalidating any DataFrames that read from it."""
    if _get_configured_root(spark):
        _delete_scratch_path(spark, "")


def write_with_metrics(
    df: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write a new Parquet table and return it as a DataFrame, with metrics from the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    (df.observe(observation, *metric_exprs) if metric_exprs else df).write.parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df, observation.get if metric_exprs else {}


def materialize(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to scratch storage.

    Unlike a checkpoint, a written table has accurate size statistics, which Spark uses to choose
    join strategies.
    """
    return materialize_with_metrics(df)[0]


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    return write_with_metrics(df, new_scratch_path(df.sparkSession, "step"), **metrics)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized_df, metrics["rows"]


class IterationState:
    """State of an iterative job. Only the latest iteration is retained in scratch storage."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"iterates-{uuid.uuid4().hex}"
        self._written = 0

    def advance(self, state: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize the next state with its global aggregates, then delete the previous state."""
        path = _get_scratch_path(self._spark, f"{self._name}/{self._written}")
        result = write_with_metrics(state, path, **metrics)
        if self._written:
            _delete_scratch_path(self._spark, f"{self._name}/{self._written - 1}")
        self._written += 1
        return result
