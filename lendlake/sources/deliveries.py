"""Ingest feed files as they arrive, handling any file size, column order and malformed lines.

Spark's streaming CSV source reads each file in a single task in multiline mode, and a stray quote
corrupts the lines after it. This module therefore streams only the paths of new files and reads
each batch like any other CSV input: split into blocks and validated record by record.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.rows import union_all
from lendlake.runtime import run_concurrently
from lendlake.sources.csv_files import (
    MalformedLinesError,
    CsvFiles,
    cast_feed_to_strings,
    is_parquet,
)
from lendlake.sources.csv_records import BROKEN
from lendlake.sources.feeds import SNAPSHOT_DATE, Feed
from lendlake.sources.literals import create_literal_table

log = logging.getLogger(__name__)

# Maximum files per micro-batch, which bounds the paths collected when processing a backlog.
FILES_PER_BATCH = 256

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


@dataclass(frozen=True)
class ParsedBatch:
    """A batch's ``rows`` as strings, plus the ``file`` and ``line`` of any malformed lines."""

    rows: DataFrame
    broken_lines: DataFrame | None


def stream_file_paths(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each new file. Files must appear atomically and remain in place."""
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    return reader.load(path, maxFilesPerTrigger=files_per_batch).select("path")


def read_file_batch(
    spark: SparkSession, feed: Feed, files: Sequence[str]
) -> ParsedBatch:
    """Read CSV and Parquet ``files`` by column name, with one scan per column layout.

    Missing declared columns are null, and extra columns are kept. A CSV file whose header is
    malformed or lacks ``snapshot_date`` cannot be ingested, so all its lines count as malformed.
    """
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    paths_by_layout = defaultdict(list)
    parsed_dfs = []
    malformed_dfs = []
    for path, layout in zip(
        paths, run_concurrently(spark, partial(_read_column_layout, spark), paths)
    ):
        paths_by_layout[layout].append(path)

    for layout, group in paths_by_layout.items():
        if layout is None:
            log.warning("%s: %d files have no usable header", feed.name, len(group))
            lines = spark.read.text(group).filter("value != ''")
            malformed_dfs.append(
                lines.selectExpr("_metadata.file_path AS file", "value AS line")
            )
        elif is_parquet(group[0]):
            parsed_dfs.append(spark.read.parquet(*group))
        else:
            scan = CsvFiles(spark, group)
            parsed_dfs.append(scan.rows())
            if count := scan.verdicts.count(BROKEN):
                log.warning("%s: %d lines are broken", feed.name, count)
                malformed_dfs.append(scan.broken_lines())

    empty_df = create_literal_table(spark, [], feed.raw_schema)
    rows = union_all([empty_df, *(cast_feed_to_strings(df, feed) for df in parsed_dfs)])
    return ParsedBatch(rows, union_all(malformed_dfs) if malformed_dfs else None)


def _read_column_layout(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """Return the key that groups files into one scan, or ``None`` if the header is unusable."""
    if is_parquet(path):
        return (spark.read.parquet(path).schema.json(),)
    try:
        scan = CsvFiles(spark, path)
    except MalformedLinesError:
        return None
    return (
        (scan.line_end, *scan.names)
        if SNAPSHOT_DATE in map(str.lower, scan.names)
        else None
    )
