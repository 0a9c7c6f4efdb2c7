"""Helpers for building small test DataFrames and inspecting Spark plans and I/O."""

from __future__ import annotations

import gzip
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.feeds import Feed
from lendlake.sources.literals import create_literal_table


def feed_rows(spark: SparkSession, feed: Feed, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the feed's raw schema. Omitted columns are null."""
    return create_literal_table(
        spark, [map(row.get, feed.columns) for row in rows], feed.raw_schema
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    dtype: str = "string",
) -> list:
    """Return the result of ``column_fn`` for each value, in order. The shuffle forces codegen."""
    df = create_literal_table(
        spark, enumerate(values), f"n int, value {dtype}"
    ).repartition(1)
    return [
        result
        for _, result in sorted(df.select("n", column_fn(F.col("value"))).collect())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, it shows the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each file's relative path to its modification time, to detect files a job changed."""
    files = [path for path in Path(folder).rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def find_changed_folders(before: dict[str, int], after: dict[str, int]) -> set[str]:
    return {
        str(Path(path).parent) for path, _ in set(before.items()) ^ set(after.items())
    }


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Like :func:`get_file_mtimes`, but exclude metadata and checksum files."""
    files = get_file_mtimes(folder).items()
    return {
        path: mtime
        for path, mtime in files
        if path.endswith((".csv", ".csv.gz", ".parquet"))
    }


def unpacked(path: Path) -> bytes:
    """Read a file's bytes, decompressing gzip so that text searches also cover compressed CSV."""
    return (
        gzip.decompress(path.read_bytes())
        if path.suffix == ".gz"
        else path.read_bytes()
    )


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total Parquet and CSV bytes read so far by all tasks in this local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalInputBytes()
