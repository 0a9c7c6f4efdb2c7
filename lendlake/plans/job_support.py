"""Shared helpers for jobs that read a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from lendlake.months import month_starts
from lendlake.plans.backfill import feature_backfill, label_backfill, update_silver
from lendlake.plans.datamart import Datamart
from lendlake.plans.layers import Layers
from lendlake.runtime import resolve_output_folder, run_concurrently
from lendlake.sources.feeds import FEATURE_FEEDS, LOANS, Feed


def init_job(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Layers, Datamart]:
    """Return a job's input layers, excluding erased customers, and its output datamart."""
    mart = Datamart(spark, resolve_output_folder(spark, output_dir))
    return Layers(spark, data_dir, mart.without_erased), mart


def fill_missing_silver(layers: Layers, mart: Datamart, feeds: Sequence[Feed]) -> None:
    """Build missing silver months directly from the input tables, bypassing bronze.

    Existing months may contain corrections, so they are only updated from their own bronze data.
    """

    def fill_feed(feed: Feed) -> None:
        silver_store = mart.silver(feed)
        silver_store.recover()
        snapshots = silver_store.snapshots(layers.months)
        if missing_months := [
            month for month in layers.months if not snapshots.get(month)
        ]:
            silver_store.replace(layers.whole_silver(feed), missing_months)
        update_silver(mart, feed, layers.months)

    run_concurrently(mart.spark, fill_feed, feeds)


def ensure_backfilled(layers: Layers, mart: Datamart, end: date | None = None) -> None:
    """Backfill features and labels from the start of the period, unless already complete."""
    start, end = layers.period.start, end or layers.period.end
    feature_locations = {feed.name: layers.location(feed) for feed in FEATURE_FEEDS}
    backfill_inputs = {
        feature_backfill: feature_locations,
        label_backfill: layers.location(LOANS),
    }
    stores = {feature_backfill: mart.feature_store, label_backfill: mart.label_store}

    def run_if_incomplete(backfill) -> None:
        snapshots = stores[backfill].snapshots()
        if not all(snapshots.get(month) for month in month_starts(start, end)):
            backfill(
                mart.spark,
                backfill_inputs[backfill],
                mart.root,
                start,
                end,
                run_id="first-load",
            )

    run_concurrently(mart.spark, run_if_incomplete, backfill_inputs)
