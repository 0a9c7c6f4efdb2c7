"""Backfill the datamart layers over a range of months.

Cleaning is row-level and the month is a join key, so processing a whole range is equivalent to
processing each month separately. Each feed is therefore scanned once, regardless of the number of
months. Downstream of bronze, ``months_per_job`` sets the number of months per Spark job (all by
default). A job commits its months together, so an interruption loses at most one batch per table.

The ``build`` functions overwrite the given months. The ``update`` functions detect stale months and
process them incrementally if their inputs have only been appended to.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.months import as_month_start, month_starts
from lendlake.operators.joins import anti_join, is_small
from lendlake.operators.versions import upsert
from lendlake.plans.bronze import bronze_ingest
from lendlake.plans.datamart import (
    FEATURE_STORE,
    LABEL_STORE,
    NEXT_LABEL_STORE,
    Datamart,
    LabelDefinition,
)
from lendlake.plans.feature_joins import (
    JOINED_FEEDS,
    compute_feature_changes,
    join_bucketed_features,
    store_hot_customers,
)
from lendlake.plans.freshness import MONTHLY_SOURCES, Lineage, bronze_name, silver_name
from lendlake.plans.gold import LABEL_STORE_SCHEMA, gold_feature_store, gold_label_store
from lendlake.plans.landing import IngestionStats, ingest_files, replace_bronze
from lendlake.plans.silver import to_silver
from lendlake.runtime import run_concurrently
from lendlake.sources.csv_files import Location
from lendlake.sources.feeds import (
    ALL_FEEDS,
    CLICKSTREAM,
    FEATURE_FEEDS,
    LOANS,
    UPLOAD_BATCH,
    Feed,
)
from lendlake.sources.snapshots import (
    Increment,
    InputVersions,
    SnapshotMetadata,
    SnapshotStore,
)

log = logging.getLogger(__name__)

LAYERS = ("silver", "features", "labels")

# Rebuild a feature store month instead of patching it once it has this many patches, or they would
# exceed this share of its rows. This bounds read overhead, at a few times the cost of the patches.
MAX_PATCHES = 64
MAX_PATCHED_SHARE = 0.25

# Up to this many feature rows are rebalanced after the join (an extra shuffle) to avoid small files.
REBALANCED_ROWS = 500_000

# Increments that a store has not yet processed, keyed by source store and month.
AdditionsBySource = Mapping[str, Mapping[date, Sequence[Increment]]]


@dataclass(frozen=True)
class StepResult:
    """The result of writing one table, with input and output row counts per month."""

    layer: str
    table: str
    loaded: dict[date, int]
    saved: dict[date, int]
    broken_lines: int = 0

    @property
    def months(self) -> list[date]:
        return sorted(self.saved)


@dataclass(frozen=True)
class BackfillReport:
    """A run's step results, and the final row count and schema of the whole gold store."""

    steps: list[StepResult]
    row_count: int
    schema: StructType


def ingest_feed(
    mart: Datamart,
    feed: Feed,
    raw_df: DataFrame,
    months: Sequence[date],
    run_id: str | None = None,
) -> StepResult:
    """Overwrite ``months`` of a feed's bronze store with its raw rows for those months.

    Erased customers are excluded. Rows uploaded separately from the feed are preserved.
    """
    output_counts = replace_bronze(
        mart, feed, bronze_ingest(raw_df, months), months, run_id
    )
    return _log_step(StepResult("bronze", feed.name, output_counts, output_counts))


def land(
    mart: Datamart, feed: Feed, location: Location, start: date | str, end: date | str
) -> IngestionStats:
    """Ingest a feed's months from ``start`` through ``end`` and return stats covering every line."""
    return ingest_files(mart, feed, location, month_starts(start, end))[1]


def build_silver(
    mart: Datamart,
    feed: Feed,
    months: Sequence[date],
    run_id: str | None = None,
    months_per_job: int | None = None,
) -> StepResult:
    """Rebuild ``months`` of a feed's silver store from bronze. Only bucketing requires a shuffle.

    Corrections previously merged into those months are not in bronze, so they are reapplied.
    """
    bronze = mart.bronze(feed)
    silver = mart.silver(feed)
    bronze.recover()

    def write_batch(batch: list[date]) -> dict[date, int]:
        inputs = Lineage(mart, batch).inputs(silver_name(feed), batch)
        silver_df = to_silver(feed, bronze.read(batch).drop(UPLOAD_BATCH))
        corrections_df = silver.marked_rows("record_id", batch)
        if corrections_df is None:
            output_counts = silver.replace(
                silver_df, batch, run_id=run_id, inputs=inputs, rebalance=False
            )
        else:
            output_counts = silver.rewrite(
                upsert(silver_df, corrections_df, feed.key),
                batch,
                run_id,
                inputs=inputs,
            )
        store_hot_customers(mart, feed, batch)
        return output_counts

    return _write_in_batches(
        "silver", feed.name, bronze, months, write_batch, months_per_job
    )


def build_features(
    mart: Datamart,
    months: Sequence[date],
    run_id: str | None = None,
    months_per_job: int | None = None,
) -> StepResult:
    """Rebuild ``months`` of the feature store from the same months of the three silver stores.

    Raises if any of the silver stores is stale for those months.
    """
    silver_stores = [mart.silver(feed) for feed in JOINED_FEEDS]
    lineage = Lineage(mart, months)
    for source in MONTHLY_SOURCES[FEATURE_STORE]:
        lineage.require_fresh(source)

    def write_batch(batch: list[date]) -> dict[date, int]:
        options = {"run_id": run_id, "inputs": lineage.inputs(FEATURE_STORE, batch)}
        if (features_df := join_bucketed_features(mart, batch)) is not None:
            return mart.feature_store.replace(
                features_df, batch, rebalance=False, **options
            )
        features_df = gold_feature_store(
            *[store.read(batch) for store in silver_stores]
        )
        should_rebalance = (
            sum(silver_stores[0].row_counts(batch).values()) <= REBALANCED_ROWS
        )
        return mart.feature_store.replace(
            features_df, batch, rebalance=should_rebalance, **options
        )

    return _write_in_batches(
        "gold", "feature_store", silver_stores[0], months, write_batch, months_per_job
    )


def build_labels(
    mart: Datamart,
    months: Sequence[date],
    dpd: int | None = None,
    mob: int | None = None,
    run_id: str | None = None,
    months_per_job: int | None = None,
) -> StepResult:
    """Rebuild ``months`` of the label store from the silver loan store. Raises if silver is stale.

    ``dpd`` and ``mob`` default to the store's current label definition. Other values replace that
    definition, which requires ``months`` to cover all existing labels. The migration has two phases.
    First, the new labels are written to a staging store while readers still see the old ones; this
    phase is resumable. Then the definition is recorded and a single job publishes the staged labels.
    If that job is interrupted, the old months are rejected until a refresh completes the migration.
    """
    silver = mart.silver(LOANS)
    definition = _resolve_label_definition(mart, months, dpd, mob)
    lineage = Lineage(mart, months)
    label_store = mart.label_store
    lineage.require_fresh(silver_name(LOANS))
    inputs = lineage.inputs(LABEL_STORE, months, definition)

    def write_labels(
        store: SnapshotStore, pending_months: Sequence[date]
    ) -> StepResult:
        def write_batch(batch: list[date]) -> dict[date, int]:
            labels_df = gold_label_store(silver.read(batch), *definition)
            return store.replace(labels_df, batch, run_id=run_id, inputs=inputs)

        return _write_in_batches(
            "gold",
            store.root.rpartition("/")[2],
            silver,
            pending_months,
            write_batch,
            months_per_job,
        )

    if definition == label_store.definition() or not label_store.snapshots():
        label_store.define(definition)
        return write_labels(label_store, months)
    staging_store = mart.store(NEXT_LABEL_STORE, LABEL_STORE_SCHEMA)
    write_labels(staging_store, lineage.unstaged(months, definition))
    label_store.define(definition)
    staged_df = staging_store.read(months)
    output_counts = label_store.replace(
        staged_df, months, run_id=run_id, inputs=inputs, rebalance=False
    )
    return _log_step(
        StepResult("gold", "label_store", silver.row_counts(months), output_counts)
    )


def update_silver(
    mart: Datamart, feed: Feed, months: Sequence[date] | None = None
) -> list[StepResult]:
    """Refresh the stale months of a feed's silver store, optionally limited to ``months``."""
    bronze = mart.bronze(feed)
    silver = mart.silver(feed)

    def apply_increments(
        increments: AdditionsBySource, inputs: InputVersions
    ) -> dict[date, int]:
        appended_df = bronze.added(increments[bronze_name(feed)])
        silver_df = to_silver(feed, appended_df.drop(UPLOAD_BATCH))
        if (corrections_df := silver.marked_rows("record_id", inputs)) is not None:
            silver_df = anti_join(silver_df, corrections_df, feed.key)
        return silver.append(
            silver_df, list(inputs), inputs=inputs, rebalance=is_small(appended_df)
        )

    def rebuild(pending_months: list[date]) -> StepResult:
        # Raises for an incomplete month that has no bronze data to rebuild from.
        silver.row_counts(set(pending_months) - set(bronze.snapshots(pending_months)))
        return build_silver(mart, feed, pending_months)

    bronze.recover()
    return _update_stale_months(
        mart, silver_name(feed), months, apply_increments, rebuild
    )


def update_features(
    mart: Datamart, months: Sequence[date] | None = None
) -> list[StepResult]:
    """Refresh the stale months of the upstream silver stores, then of the feature store."""
    silver_steps = run_concurrently(
        mart.spark, lambda feed: update_silver(mart, feed, months), JOINED_FEEDS
    )

    def apply_increments(
        increments: AdditionsBySource, inputs: InputVersions
    ) -> dict[date, int]:
        silver_dfs = {feed: mart.silver(feed).read(inputs) for feed in JOINED_FEEDS}
        appended_dfs = {
            feed: mart.silver(feed).added(increments[silver_name(feed)])
            for feed in JOINED_FEEDS
        }
        return mart.feature_store.patch(
            *compute_feature_changes(silver_dfs, appended_dfs), inputs
        )

    def can_patch(metadata: SnapshotMetadata, new_row_count: int) -> bool:
        patched_row_count = new_row_count + sum(
            patch.rows for patch in metadata.additions
        )
        return (
            len(metadata.additions) < MAX_PATCHES
            and patched_row_count <= MAX_PATCHED_SHARE * metadata.rows
        )

    gold_steps = _update_stale_months(
        mart,
        FEATURE_STORE,
        months,
        apply_increments,
        lambda pending: build_features(mart, pending),
        can_patch,
    )
    return list(chain(*silver_steps, gold_steps))


def update_labels(
    mart: Datamart, months: Sequence[date] | None = None
) -> list[StepResult]:
    """Refresh stale months of silver loans, then of the label store using its current definition."""
    silver_steps = update_silver(mart, LOANS, months)

    def apply_increments(
        increments: AdditionsBySource, inputs: InputVersions
    ) -> dict[date, int]:
        loans_df = mart.silver(LOANS).added(increments[silver_name(LOANS)])
        labels_df = gold_label_store(loans_df, *mart.label_definition())
        return mart.label_store.append(labels_df, list(inputs), inputs=inputs)

    return silver_steps + _update_stale_months(
        mart,
        LABEL_STORE,
        months,
        apply_increments,
        lambda pending: build_labels(mart, pending),
    )


def rebuild_feature_month(
    spark: SparkSession, output_dir: str, snapshot_date: date | str
) -> StepResult:
    """Rebuild one month of the feature store from the silver stores, for the monthly run."""
    return build_features(Datamart(spark, output_dir), [as_month_start(snapshot_date)])


def rebuild_layer(
    mart: Datamart,
    layer: str,
    start: date | str,
    end: date | str,
    *,
    dpd: int | None = None,
    mob: int | None = None,
    months_per_job: int | None = None,
) -> list[StepResult]:
    """Rebuild one of ``LAYERS`` for the months in the range that exist in its upstream layer."""

    def get_available_months(source: SnapshotStore) -> list[date]:
        return list(source.snapshots(month_starts(start, end)))

    def rebuild_silver(feed: Feed) -> StepResult:
        return build_silver(
            mart, feed, get_available_months(mart.bronze(feed)), None, months_per_job
        )

    if layer == "silver":
        return run_concurrently(mart.spark, rebuild_silver, ALL_FEEDS)
    if layer == "features":
        return [
            build_features(
                mart,
                get_available_months(mart.silver(CLICKSTREAM)),
                None,
                months_per_job,
            )
        ]
    if layer == "labels":
        return [
            build_labels(
                mart,
                get_available_months(mart.silver(LOANS)),
                dpd,
                mob,
                None,
                months_per_job,
            )
        ]
    raise ValueError(f"The layer must be one of {', '.join(LAYERS)}, not {layer}.")


def feature_backfill(
    spark: SparkSession,
    locations: Mapping[str, Location],
    output_dir: str,
    start: date | str,
    end: date | str,
    *,
    run_id: str | None = None,
    months_per_job: int | None = None,
) -> BackfillReport:
    """Build bronze, silver and the feature store for the months from ``start`` through ``end``.

    ``locations`` maps ``attributes``, ``financials`` and ``clickstream`` to their files. Months
    outside the range are not modified. With a ``run_id``, an interrupted run can be resumed with
    the same arguments, and processes only the tables and months that it has not completed.
    """
    mart = Datamart(spark, output_dir)
    months = month_starts(start, end)

    def process_feed(feed: Feed) -> list[StepResult]:
        return build_bronze_and_silver(
            mart, feed, locations[feed.name], months, run_id, months_per_job
        )

    steps = list(chain(*run_concurrently(spark, process_feed, FEATURE_FEEDS)))
    if pending_months := _get_pending_months(mart.feature_store, months, run_id, steps):
        steps.append(build_features(mart, pending_months, run_id, months_per_job))
    return _build_report(mart.feature_store, steps)


def label_backfill(
    spark: SparkSession,
    location: Location,
    output_dir: str,
    start: date | str,
    end: date | str,
    *,
    dpd: int | None = None,
    mob: int | None = None,
    run_id: str | None = None,
    months_per_job: int | None = None,
) -> BackfillReport:
    """Build bronze and silver loans and the label store. Resumable like :func:`feature_backfill`."""
    mart = Datamart(spark, output_dir)
    months = month_starts(start, end)
    definition = _resolve_label_definition(mart, months, dpd, mob)
    steps = build_bronze_and_silver(
        mart, LOANS, location, months, run_id, months_per_job
    )
    definition_changed = definition != mart.label_definition()
    if pending_months := (
        months
        if definition_changed
        else _get_pending_months(mart.label_store, months, run_id, steps)
    ):
        steps.append(
            build_labels(mart, pending_months, *definition, run_id, months_per_job)
        )
    return _build_report(mart.label_store, steps)


def build_bronze_and_silver(
    mart: Datamart,
    feed: Feed,
    location: Location,
    months: Sequence[date],
    run_id: str | None = None,
    months_per_job: int | None = None,
) -> list[StepResult]:
    """Ingest one feed into bronze and build its silver store."""
    steps = []
    if pending_months := _get_pending_months(mart.bronze(feed), months, run_id, steps):
        output_counts, stats = ingest_files(
            mart, feed, location, pending_months, run_id
        )
        steps.append(
            _log_step(
                StepResult(
                    "bronze", feed.name, output_counts, output_counts, stats.broken
                )
            )
        )
    if pending_months := _get_pending_months(mart.silver(feed), months, run_id, steps):
        steps.append(build_silver(mart, feed, pending_months, run_id, months_per_job))
    return steps


def _resolve_label_definition(
    mart: Datamart, months: Sequence[date], dpd: int | None, mob: int | None
) -> LabelDefinition:
    current = mart.label_definition()
    requested = LabelDefinition(
        current.dpd if dpd is None else dpd, current.mob if mob is None else mob
    )
    if requested != current:
        snapshots = mart.label_store.snapshots().items()
        if uncovered_months := [
            str(m)
            for m, metadata in snapshots
            if metadata and metadata.rows and m not in months
        ]:
            raise ValueError(
                f"{', '.join(uncovered_months)} would keep the labels of {current}."
            )
    return requested


def _update_stale_months(
    mart: Datamart,
    store_name: str,
    months: Sequence[date] | None,
    apply_increments: Callable[[AdditionsBySource, InputVersions], dict[date, int]],
    rebuild: Callable[[list[date]], StepResult],
    can_apply_increments: Callable[
        [SnapshotMetadata, int], bool
    ] = lambda metadata, new_row_count: True,
) -> list[StepResult]:
    """Update stale months with append-only changes incrementally if allowed; rebuild the rest."""
    mart.named(store_name).recover()
    lineage, steps = Lineage(mart, months), []
    increments_by_month = {
        month: lineage.growth(store_name, month)
        for month in lineage.stale_months(store_name)
    }
    new_row_counts = {
        m: sum(inc.rows for inc in chain(*by_source.values()))
        for m, by_source in increments_by_month.items()
        if by_source
    }
    if incremental_counts := {
        m: n
        for m, n in new_row_counts.items()
        if can_apply_increments(lineage.notes(store_name)[m], n)
    }:
        increments = {
            source: {
                m: increments_by_month[m].get(source, ()) for m in incremental_counts
            }
            for source in MONTHLY_SOURCES[store_name]
        }
        output_counts = apply_increments(
            increments, lineage.inputs(store_name, incremental_counts)
        )
        steps.append(
            _log_step(
                StepResult(*store_name.split("/"), incremental_counts, output_counts)
            )
        )
    if months_to_rebuild := [
        month for month in increments_by_month if month not in incremental_counts
    ]:
        steps.append(rebuild(months_to_rebuild))
    return steps


def _get_pending_months(
    store: SnapshotStore,
    months: Sequence[date],
    run_id: str | None,
    upstream: Sequence[StepResult],
) -> list[date]:
    """Return the months this run has not completed in ``store`` or has just rewritten upstream."""
    return sorted(
        {*store.pending(months, run_id), *(m for step in upstream for m in step.months)}
    )


def _write_in_batches(
    layer: str,
    table: str,
    source: SnapshotStore,
    months: Sequence[date],
    write_batch: Callable[[list[date]], dict[date, int]],
    months_per_job: int | None,
) -> StepResult:
    """Call ``write_batch`` on the months in chronological order, ``months_per_job`` at a time."""
    if months_per_job is not None and months_per_job < 1:
        raise ValueError("A job must have at least one month.")
    input_counts = dict.fromkeys(months, 0) | source.row_counts(months)
    months = sorted(input_counts)
    batch_size = months_per_job or max(len(input_counts), 1)
    output_counts = {}
    for offset in range(0, len(months), batch_size):
        output_counts |= write_batch(months[offset : offset + batch_size])
    return _log_step(StepResult(layer, table, input_counts, output_counts))


def _log_step(step: StepResult) -> StepResult:
    log.info(
        "%s %s: %d months, %d rows loaded, %d rows saved",
        step.layer,
        step.table,
        len(step.saved),
        sum(step.loaded.values()),
        sum(step.saved.values()),
    )
    return step


def _build_report(gold: SnapshotStore, steps: list[StepResult]) -> BackfillReport:
    """Report on completed months only, so another run's incomplete month does not fail this run."""
    completed = {
        month: snapshot for month, snapshot in gold.snapshots().items() if snapshot
    }
    report = BackfillReport(
        steps,
        sum(snapshot.rows for snapshot in completed.values()),
        gold.read(completed).schema,
    )
    log.info(
        "%s holds %d rows: %s",
        gold.root,
        report.row_count,
        report.schema.simpleString(),
    )
    return report
