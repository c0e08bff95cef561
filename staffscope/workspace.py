"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from staffscope.session import settings
from staffscope.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, shuffle files stay on executor disks until the JVM garbage-collects the finished plan.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return (
        f"{(root or tempfile.gettempdir()).rstrip('/')}/staffscope-{sc.applicationId}"
    )


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory, for jobs with no configured output directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write tables materialized in this context to a new scratch directory, which is deleted on exit.

    Shuffle files are cleaned up as each job finishes. Yields a function that materializes a result in the enclosing
    scope, so that it remains available after exit.
    """
    outer_dir = _scratch_folder.get()
    scratch_dir = new_folder_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        with settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda result_df: _store(result_df, outer_dir)
    finally:
        _scratch_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write `df` to the shared directory and read it back, truncating its lineage and avoiding recomputation.

    Unlike `DataFrame.checkpoint`, Parquet supports column pruning and gives the join planner accurate size statistics.
    """
    return _store(df, _scratch_folder.get(), compression)


def _store(df: DataFrame, parent: str | None, compression: str = "zstd") -> DataFrame:
    path = f"{parent or get_shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute global aggregate metrics in the same pass.

    The metrics are collected in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], DataFrame], /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_with_metrics`, but with a custom `write` function.

    `write` must read every row exactly once, must not shuffle, and must return the data it wrote.
    """
    observation = Observation()
    written_df = write(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return written_df, observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist `df` for the duration of the context. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
