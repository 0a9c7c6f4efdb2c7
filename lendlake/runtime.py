"""Shared scratch space, checkpointing and concurrent Spark jobs."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendlake.folders import Folder

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_TASKS = 8

# Session tuning for these jobs; it does not affect results. A backfill generates more classes
# than Spark's default codegen cache holds, and capturing the Python call site of each column
# takes several JVM calls.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    Uses the session's ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage."
            )
        folder = _temporary(spark, tempfile.gettempdir()).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir``, or a new folder on shared storage, deleted on application exit."""
    return (
        _temporary(spark, get_shared_folder(spark)).path
        if output_dir is None
        else output_dir
    )


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` to temporary Parquet files that are deleted on exit, even on error."""
    spark = df.sparkSession
    folder = _temporary(spark, get_shared_folder(spark))
    try:
        df.write.parquet(f"{folder.path}/table")
        yield spark.read.schema(df.schema).parquet(f"{folder.path}/table")
    finally:
        folder.remove_temporary()


def _temporary(spark: SparkSession, parent: str) -> Folder:
    folder = Folder(spark, f"{parent}/lendlake-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Run garbage collection so that Spark deletes the shuffle files of unreferenced DataFrames.

    Spark detects them only during garbage collection, which submitting jobs alone rarely triggers.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as that action ends.

    Peak disk usage for a chain of materialized steps is then that of its largest step, not the sum.
    A DataFrame that will be computed more than once should be built after the block.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(
    spark: SparkSession, func: Callable[..., T], items: Iterable
) -> list[T]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs overlap.

    The threads inherit the caller's job group and tags. The first failure is raised after all of
    them have finished.
    """
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_CONCURRENT_TASKS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
