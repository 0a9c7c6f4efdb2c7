"""The monthly close of a live datamart."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.months import as_month_start, shift_month
from lendlake.plans.backfill import StepResult, build_bronze_and_silver
from lendlake.plans.corrections import merge_into_silver, refresh_gold
from lendlake.plans.datamart import Datamart
from lendlake.runtime import run_concurrently
from lendlake.sources.csv_files import Location
from lendlake.sources.feeds import ALL_FEEDS, Feed


def close_month(
    mart: Datamart,
    locations: Mapping[str, Location],
    late_dfs: Mapping[Feed, DataFrame],
    month: date | str,
) -> list[StepResult]:
    """Ingest ``month`` from the four feeds, merge eligible late records and refresh gold.

    A late record is eligible if it arrived before the start of the next month and belongs to a
    stored month no later than ``month``. Gold is rebuilt for the new month and any months that
    changed in silver, using the store's current label definition. The close is idempotent and safe
    to rerun after an interruption.
    """
    month = as_month_start(month)
    cutoff = F.lit(shift_month(month, 1)).cast("timestamp_ntz")

    def process_feed(feed: Feed) -> list[StepResult]:
        steps = build_bronze_and_silver(mart, feed, locations[feed.name], [month])
        if feed in late_dfs:
            stored_months = [m for m in mart.silver(feed).snapshots() if m <= month]
            merge_into_silver(
                mart,
                feed,
                late_dfs[feed].filter(F.col("received_at") < cutoff),
                stored_months,
            )
        return steps

    steps_per_feed = run_concurrently(mart.spark, process_feed, ALL_FEEDS)
    return [
        step for feed_steps in steps_per_feed for step in feed_steps
    ] + refresh_gold(mart, [month])
