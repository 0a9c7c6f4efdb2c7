"""Apply late-arriving records to the datamart layers, updating only the affected months.

Records are either added to the feed, by reprocessing their months or appending a separate delivery,
or upserted as new versions that replace the silver rows with the same key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.months import REPORTING_MONTHS
from lendlake.operators.joins import skew_join
from lendlake.operators.rows import union_all
from lendlake.operators.versions import deduplicate_by_key, upsert_in_place
from lendlake.plans.backfill import (
    StepResult,
    ingest_feed,
    update_features,
    update_labels,
    update_silver,
)
from lendlake.plans.bronze import bronze_ingest
from lendlake.plans.datamart import LABEL_STORE, Datamart
from lendlake.plans.freshness import Lineage, silver_name
from lendlake.plans.gold import gold_label_store
from lendlake.plans.landing import append_to_bronze
from lendlake.plans.silver import to_silver
from lendlake.runtime import materialize, run_concurrently
from lendlake.sources.feeds import ARRIVAL_COLUMNS, LOAN_MONTH_KEY, LOANS, Feed
from lendlake.sources.snapshots import collect_months


def as_feed_rows(late_df: DataFrame) -> DataFrame:
    """Deduplicate late records and drop their arrival metadata to match the feed schema."""
    return late_df.distinct().drop(*ARRIVAL_COLUMNS)


def rerun_late_months(
    mart: Datamart,
    feed: Feed,
    raw_df: DataFrame,
    late_df: DataFrame,
    months: Sequence[date] = REPORTING_MONTHS,
) -> list[StepResult]:
    """Reprocess months with late rows from bronze to gold, using the feed plus those rows.

    Late rows do not replace existing rows. Bronze is overwritten rather than appended to, so
    rerunning does not duplicate them.
    """
    affected_months = collect_months(bronze_ingest(late_df, months))
    if not affected_months:
        return []
    update_gold = update_labels if feed == LOANS else update_features
    bronze_step = ingest_feed(
        mart, feed, union_all([raw_df, as_feed_rows(late_df)]), affected_months
    )
    return [bronze_step, *update_gold(mart, affected_months)]


def add_late_rows(
    mart: Datamart,
    feed: Feed,
    late_df: DataFrame,
    delivery_id: str,
    months: Sequence[date] = REPORTING_MONTHS,
) -> dict[date, int]:
    """Append late rows to bronze, once per ``delivery_id``. The next refresh propagates them."""
    return append_to_bronze(
        mart, feed, bronze_ingest(as_feed_rows(late_df), months), months, delivery_id
    )


def replace_deliveries(
    mart: Datamart, feed: Feed, delivery_df: DataFrame, months: Sequence[date]
) -> dict[date, int]:
    """Overwrite ``months`` in silver with an ingested delivery, emptying months it has no rows for.

    The delivery overrides the current bronze data until bronze changes.
    """
    inputs = Lineage(mart, months).inputs(silver_name(feed), months)
    return mart.silver(feed).replace(
        to_silver(feed, delivery_df), months, inputs=inputs
    )


def merge_corrections(
    mart: Datamart,
    feed: Feed,
    late_df: DataFrame,
    months: Sequence[date] = REPORTING_MONTHS,
) -> list[date]:
    """Merge late records into silver, refresh gold and return the months that changed."""
    affected_months = merge_into_silver(mart, feed, late_df, months)
    refresh_gold(mart)
    return affected_months


def merge_into_silver(
    mart: Datamart,
    feed: Feed,
    late_df: DataFrame,
    months: Sequence[date] = REPORTING_MONTHS,
) -> list[date]:
    """Upsert the most recent valid late record for each key into silver.

    Invalid records and records with null keys are ignored. Merged records keep their arrival
    metadata and are compared with incoming records in later merges, so merges are idempotent and
    order-independent. Only months with new updates are rewritten. Returns those months, which are
    now stale in gold.
    """
    store = mart.silver(feed)
    bronze_df = mart.without_erased(bronze_ingest(late_df, months))
    candidates_df = to_silver(feed, bronze_df).dropna(subset=list(feed.key))
    candidates_df = candidates_df.withColumn("_stored", F.lit(False))
    if (prior_corrections_df := store.marked_rows("record_id", months)) is not None:
        candidates_df = union_all(
            [candidates_df, prior_corrections_df.withColumn("_stored", F.lit(True))]
        )
    latest_df = deduplicate_by_key(
        candidates_df, feed.key, [*ARRIVAL_COLUMNS, "_stored"]
    )
    latest_df = materialize(latest_df.filter("NOT _stored").drop("_stored"))
    affected_months = collect_months(latest_df)
    store.rewrite(
        upsert_in_place(store.read(affected_months), latest_df, feed.key),
        affected_months,
        rebalance=False,
    )
    return affected_months


def refresh_gold(mart: Datamart, new_months: Sequence[date] = ()) -> list[StepResult]:
    """Refresh existing gold months and ``new_months`` that are stale from this or an earlier run."""
    stores = {update_features: mart.feature_store, update_labels: mart.label_store}
    months = {
        update_fn: [*store.snapshots(), *new_months]
        for update_fn, store in stores.items()
    }
    steps_per_store = run_concurrently(
        mart.spark, lambda update_fn: update_fn(mart, months[update_fn]), months
    )
    return [step for store_steps in steps_per_store for step in store_steps]


def merge_loan_corrections(
    mart: Datamart, late_df: DataFrame, months: Sequence[date] = REPORTING_MONTHS
) -> list[date]:
    """Merge late loan records and relabel the affected months, keeping an audit trail.

    A label derived from a late record carries its ``record_id``, and ``previous_label`` holds the
    highest label for its key before that record was merged. The label definition is unchanged.
    """
    mart.label_store.recover()
    merged_months = merge_into_silver(mart, LOANS, late_df, months)
    labelled_months = list(mart.label_store.snapshots())
    affected_months = sorted(
        {*merged_months, *Lineage(mart, labelled_months).stale_months(LABEL_STORE)}
    )
    if not affected_months:
        return []
    update_silver(mart, LOANS, affected_months)
    inputs = Lineage(mart, affected_months).inputs(LABEL_STORE, affected_months)
    loans_df = with_correction_columns(mart.silver(LOANS).read(affected_months))
    labels_df = gold_label_store(
        loans_df, *mart.label_definition(), carry=["record_id"]
    )
    old_labels_df = (
        with_correction_columns(mart.label_store.read(affected_months))
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            F.max("label").alias("old_label"),
            F.max("record_id").alias("old_record_id"),
            F.max("previous_label").alias("old_previous_label"),
        )
    )
    record_id = F.col("record_id")
    when_already_merged = F.when(
        record_id == F.col("old_record_id"), F.col("old_previous_label")
    )
    previous_label = when_already_merged.when(record_id.isNotNull(), F.col("old_label"))
    relabelled_df = skew_join(labels_df, old_labels_df, LOAN_MONTH_KEY, "left").select(
        *labels_df.columns, previous_label.alias("previous_label")
    )
    mart.label_store.rewrite(relabelled_df, affected_months, inputs=inputs)
    return affected_months


def with_correction_columns(df: DataFrame) -> DataFrame:
    """Add ``record_id`` and ``previous_label`` as null columns if no merge has added them yet."""
    null_cols = {
        "record_id": F.lit(None).cast("bigint"),
        "previous_label": F.lit(None).cast("int"),
    }
    return df.withColumns(
        {name: null_cols[name] for name in null_cols if name not in df.columns}
    )
