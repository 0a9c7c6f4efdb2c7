"""Ingest a feed's files into bronze and track record counts for reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.parsing import parse_date
from lendlake.operators.joins import is_small
from lendlake.operators.rows import union_all
from lendlake.operators.tallies import RowCounter
from lendlake.plans.datamart import Datamart
from lendlake.runtime import run_concurrently
from lendlake.sources.csv_files import (
    CsvFiles,
    Location,
    cast_feed_to_strings,
    is_parquet,
    to_paths,
)
from lendlake.sources.csv_records import BROKEN, ENCLOSED, RECORD
from lendlake.sources.feeds import SNAPSHOT_DATE, UPLOAD_BATCH, Feed
from lendlake.sources.literals import create_literal_table
from lendlake.sources.snapshots import in_months

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionStats:
    """Counts of a feed's records by outcome: read, ingested, out of range and malformed."""

    read: int
    landed: int
    outside_months: int
    broken: int


def ingest_files(
    mart: Datamart,
    feed: Feed,
    location: Location,
    months: Sequence[date],
    run_id: str | None = None,
) -> tuple[dict[date, int], IngestionStats]:
    """Overwrite ``months`` of a feed's bronze table. Return row counts per month and ingestion stats.

    Records are parsed and counted in a single pass. New months are written optimistically, and the
    same pass detects irregular lines: a file is only read again if it has any, to pick up the
    remaining records. Existing months are not overwritten until that check has run.

    Only a small feed is shuffled into one file per month. For a larger feed, each task writes one
    file for each month in its input.

    Malformed lines are quarantined, replacing any earlier entries for the same files.
    """
    spark = mart.spark
    bronze = mart.bronze(feed)
    paths = to_paths(location)
    parquet_dfs = [spark.read.parquet(path) for path in paths if is_parquet(path)]
    csv_sources = [CsvFiles(spark, path) for path in paths if not is_parquet(path)]
    counters: list[RowCounter] = []

    def build_bronze_df(dfs: Sequence[DataFrame]) -> DataFrame:
        raw_df = union_all(cast_feed_to_strings(df, feed) for df in dfs)
        dated_df = raw_df.withColumn(SNAPSHOT_DATE, parse_date(F.col(SNAPSHOT_DATE)))
        counters.append(
            RowCounter(dated_df, records=F.lit(True), landed=in_months(months))
        )
        return counters[-1].rows.filter(in_months(months))

    def get_sources_with(line_status: str) -> list[CsvFiles]:
        return [source for source in csv_sources if source.verdicts.count(line_status)]

    def quarantine_malformed_lines() -> None:
        malformed_dfs = [source.broken_lines() for source in get_sources_with(BROKEN)]
        file_names = [name for source in csv_sources for name in source.files]
        mart.set_aside(
            feed, union_all(malformed_dfs) if malformed_dfs else None, file_names
        )

    def try_optimistic_write() -> dict[date, int] | None:
        bronze_df = build_bronze_df(
            [*parquet_dfs, *(source.plain_rows() for source in csv_sources)]
        )
        checks = [
            partial(getattr, source, "verdicts")
            for source in csv_sources
            if source.begins_irregular
        ]
        jobs = [
            partial(bronze.draft, bronze_df, months, rebalance=is_small(bronze_df)),
            *checks,
        ]
        row_counts, *_ = run_concurrently(spark, lambda job: job(), jobs)
        if get_sources_with(ENCLOSED):
            counters.clear()
            return None
        if extra_dfs := [source.other_rows() for source in get_sources_with(RECORD)]:
            aligned_df = union_all(
                [
                    create_literal_table(spark, [], bronze_df.schema),
                    build_bronze_df(extra_dfs),
                ]
            )
            appended_counts = bronze.draft(aligned_df, months, mode="append")
            row_counts = {
                month: row_counts[month] + appended_counts[month]
                for month in row_counts
            }
        quarantine_malformed_lines()
        bronze.finish(row_counts, bronze_df.schema, run_id)
        return row_counts

    if not months:
        return {}, IngestionStats(0, 0, 0, 0)
    bronze.recover()
    row_counts = (
        None if any(bronze.snapshots(months).values()) else try_optimistic_write()
    )
    if row_counts is None:
        quarantine_malformed_lines()
        bronze_df = build_bronze_df(
            [*parquet_dfs, *(source.rows() for source in csv_sources)]
        )
        row_counts = replace_bronze(mart, feed, bronze_df, months, run_id)

    if malformed := sum(source.verdicts.count(BROKEN) for source in csv_sources):
        log.warning(
            "%s: %d broken lines are in %s/broken_lines",
            feed.name,
            malformed,
            mart.root,
        )
    metrics = [counter.counts() for counter in counters]
    parsed, ingested = (
        sum(counts[name] for counts in metrics) for name in ("records", "landed")
    )
    return row_counts, IngestionStats(
        parsed + malformed, ingested, parsed - ingested, malformed
    )


def replace_bronze(
    mart: Datamart,
    feed: Feed,
    df: DataFrame,
    months: Sequence[date],
    run_id: str | None = None,
) -> dict[date, int]:
    """Overwrite ``months`` of a feed's bronze table with ``df``, preserving rows from upload batches."""
    bronze = mart.bronze(feed)
    uploaded_df = bronze.marked_rows(UPLOAD_BATCH, months)
    if uploaded_df is None:
        return bronze.replace(df, months, run_id=run_id, rebalance=is_small(df))
    return bronze.rewrite(
        union_all([df, uploaded_df]), months, run_id, rebalance=is_small(df)
    )


def append_to_bronze(
    mart: Datamart,
    feed: Feed,
    df: DataFrame,
    months: Sequence[date],
    batch_id: str,
    *,
    rebalance: bool = True,
) -> dict[date, int]:
    """Append ``df`` to a feed's bronze table. Idempotent per ``batch_id``.

    Rows are tagged with the batch ID so that they are preserved when their months are re-ingested.
    """
    tagged_df = df.withColumn(UPLOAD_BATCH, F.lit(batch_id))
    return mart.bronze(feed).append(tagged_df, months, batch_id, rebalance=rebalance)
