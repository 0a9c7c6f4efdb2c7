"""Datamart jobs that process a directory of input tables for the session's reporting period.

Jobs that persist data write under ``output_dir`` and return the result read back from storage.
If it is omitted, they use a temporary directory that lasts as long as the Spark application.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.months import month_starts, shift_month
from lendlake.operators.ranking import get_first_n_rows
from lendlake.operators.rows import union_all
from lendlake.plans import accounting, backfill, closing, corrections, gold
from lendlake.plans.accounting import ROW_COUNT_SQL, FINANCIALS_COUNT_SQL
from lendlake.plans.bronze import bronze_ingest, build_ingestion_audit
from lendlake.plans.datamart import Datamart
from lendlake.plans.freshness import quarantine_name
from lendlake.plans.job_support import ensure_backfilled, init_job, fill_missing_silver
from lendlake.plans.landing import IngestionStats, ingest_files
from lendlake.plans.layers import Layers
from lendlake.plans.quarantine import rejected_rows
from lendlake.plans.refresh import store_derived
from lendlake.plans.silver import CLEANING_SPECS
from lendlake.runtime import materialize, run_concurrently
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_ID,
    FEATURE_FEEDS,
    FINANCIALS,
    LOANS,
    SNAPSHOT_DATE,
    Feed,
)

PREVIEW_ROWS = 20
BUCKET_ROWS = 2_000_000


def feature_store_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the feature store from the three feature feeds via bronze and silver."""
    layers, mart = init_job(spark, data_dir, output_dir)
    _backfill_features(layers, mart)
    return mart.feature_store.read()


def bucketed_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature store from silver bucketed by customer, avoiding a shuffle in the join.

    An unbucketed datamart gets buckets sized for about ``BUCKET_ROWS`` clickstream rows per month.
    """
    layers, mart = init_job(spark, data_dir, output_dir)
    if not mart.buckets():
        rows_per_month = layers.raw(CLICKSTREAM).count() // max(len(layers.months), 1)
        mart.use_buckets(2 + rows_per_month // BUCKET_ROWS)
    _backfill_features(layers, mart)
    return mart.feature_store.read()


def label_store_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the label store from the loan feed and return row counts per layer and month."""
    layers, mart = init_job(spark, data_dir, output_dir)
    location = layers.location(LOANS)
    backfill.label_backfill(
        spark, location, mart.root, layers.period.start, layers.period.end
    )
    return accounting.count_label_store_rows(mart, layers.months)


def bronze_feature_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the three raw feature feeds into bronze and return an audit per feed and month."""
    layers, mart = init_job(spark, data_dir, output_dir)
    ingestion_stats = run_concurrently(
        spark, lambda feed: _ingest_to_bronze(layers, mart, feed), FEATURE_FEEDS
    )
    return build_ingestion_audit(
        {
            feed.name: stats.read - stats.broken
            for feed, stats in zip(FEATURE_FEEDS, ingestion_stats)
        },
        {feed.name: mart.bronze(feed).read() for feed in FEATURE_FEEDS},
        layers.months,
    )


def bronze_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw loan feed into bronze as one snapshot per month."""
    layers, mart = init_job(spark, data_dir, output_dir)
    _ingest_to_bronze(layers, mart, LOANS)
    return mart.bronze(LOANS).read()


def silver_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build customer profiles with normalized IDs, ages from 18 to 99, and PII removed."""
    return _build_and_read_silver(*init_job(spark, data_dir, output_dir), ATTRIBUTES)


def silver_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build typed, validated customer financials with two payment-behaviour flags."""
    return _build_and_read_silver(*init_job(spark, data_dir, output_dir), FINANCIALS)


def silver_clickstream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build silver clickstream from all ingested rows, with normalized IDs and integer features."""
    return _build_and_read_silver(*init_job(spark, data_dir, output_dir), CLICKSTREAM)


def silver_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build typed loan observations with months on book, installments in arrears and days past due."""
    return _build_and_read_silver(*init_job(spark, data_dir, output_dir), LOANS)


def financials_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the financials rows that fail silver validation, with every rule each violated."""
    layers, mart = init_job(spark, data_dir, output_dir)
    rejected_df = rejected_rows(FINANCIALS, layers.bronze(FINANCIALS))
    return store_derived(layers, mart, quarantine_name(FINANCIALS), rejected_df)


def gold_feature_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_date: date | str = date(2024, 6, 1),
) -> DataFrame:
    """Populate the three silver tables, then rebuild one month of the feature store from them."""
    layers, mart = init_job(spark, data_dir, output_dir)
    fill_missing_silver(layers, mart, FEATURE_FEEDS)
    backfill.rebuild_feature_month(spark, mart.root, snapshot_date)
    return mart.feature_store.read([snapshot_date])


def gold_label_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dpd: int | None = None,
    mob: int | None = None,
) -> DataFrame:
    """Label each loan by whether it is ``dpd`` or more days past due at ``mob`` months on book.

    Both default to the store's current definition, which is 30 and 6 for a new store.
    """
    layers, mart = init_job(spark, data_dir, output_dir)
    fill_missing_silver(layers, mart, [LOANS])
    backfill.build_labels(mart, layers.months, dpd, mob)
    return mart.label_store.read()


def label_store_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 labels in a deterministic order, independent of storage layout."""
    labels_df = gold.gold_label_store(Layers(spark, data_dir).silver(LOANS))
    return get_first_n_rows(
        labels_df, PREVIEW_ROWS, [SNAPSHOT_DATE, "loan_id", CUSTOMER_ID, "label"]
    )


def stage_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly input and output rows for the feature backfill's bronze, silver and gold stages."""
    layers = Layers(spark, data_dir)
    return accounting.audit_stage_counts(
        {feed: layers.raw(feed) for feed in FEATURE_FEEDS}, layers.months
    )


def backfill_month_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in each backfill request with the number of feed rows to process."""
    layers = Layers(spark, data_dir)
    raw_dfs = {feed: layers.raw(feed) for feed in FEATURE_FEEDS}
    return accounting.build_month_plan(layers.backfill_requests(), raw_dfs)


def store_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the six silver and gold stores, and report the size, schema and nulls of each."""
    layers, mart = init_job(spark, data_dir, output_dir)
    fill_missing_silver(layers, mart, ALL_FEEDS)
    gold_steps = (backfill.build_features, backfill.build_labels)
    run_concurrently(spark, lambda build: build(mart, layers.months), gold_steps)
    return accounting.describe_stores(
        {name: store.read() for name, store in mart.refined().items()}
    )


def late_rows_rerun(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill, rerun only months with late-arriving financials, and compare counts before and after."""
    layers, mart = init_job(spark, data_dir, output_dir)
    _backfill_features(layers, mart)

    def build_count_specs(suffix: str) -> list[accounting.CountSpec]:
        gold_counts = {
            f"gold_{suffix}": ROW_COUNT_SQL,
            f"matched_{suffix}": FINANCIALS_COUNT_SQL,
        }
        return [
            (mart.silver(FINANCIALS).read(), {f"silver_{suffix}": ROW_COUNT_SQL}),
            (mart.feature_store.read(), gold_counts),
        ]

    late_df = layers.late(FINANCIALS)
    added_df = bronze_ingest(corrections.as_feed_rows(late_df), layers.months)
    count_specs = [
        (added_df, {"late_rows": ROW_COUNT_SQL}),
        *build_count_specs("before"),
    ]
    before_df = materialize(
        accounting.count_by_month(spark, layers.months, count_specs)
    )
    corrections.rerun_late_months(
        mart, FINANCIALS, layers.raw(FINANCIALS), late_df, layers.months
    )
    after_df = accounting.count_by_month(
        spark, layers.months, build_count_specs("after")
    )
    return before_df.join(after_df, SNAPSHOT_DATE).select(
        SNAPSHOT_DATE,
        "late_rows",
        (F.col("late_rows") > 0).alias("rerun"),
        "silver_before",
        "silver_after",
        "gold_before",
        "gold_after",
        "matched_before",
        "matched_after",
    )


def snapshot_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redelivered: Sequence[date] = (date(2024, 6, 1),),
    withdrawn: Sequence[date] = (date(2024, 7, 1),),
) -> DataFrame:
    """Overwrite selected monthly partitions of silver financials, leaving the rest unchanged.

    Afterwards, ``redelivered`` months contain only their late rows and ``withdrawn`` months are empty.
    """
    layers, mart = init_job(spark, data_dir, output_dir)
    fill_missing_silver(layers, mart, [FINANCIALS])
    delivery_df = bronze_ingest(
        corrections.as_feed_rows(layers.late(FINANCIALS)), redelivered
    )
    corrections.replace_deliveries(
        mart, FINANCIALS, delivery_df, [*redelivered, *withdrawn]
    )
    return mart.silver(FINANCIALS).read()


def financials_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late corrections into silver financials; ``record_id`` marks the upserted rows."""
    layers, mart = init_job(spark, data_dir, output_dir)
    fill_missing_silver(layers, mart, [FINANCIALS])
    late_df = layers.late(FINANCIALS)
    corrections.merge_corrections(mart, FINANCIALS, late_df, layers.months)
    merged_df = corrections.with_correction_columns(mart.silver(FINANCIALS).read())
    return merged_df.select(*CLEANING_SPECS[FINANCIALS].types, "record_id")


def label_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving loan records and return the label store with corrected labels flagged."""
    layers, mart = init_job(spark, data_dir, output_dir)
    fill_missing_silver(layers, mart, [LOANS])
    backfill.build_labels(
        mart, sorted(set(layers.months) - set(mart.label_store.snapshots()))
    )
    corrections.merge_loan_corrections(mart, layers.late(LOANS), months=layers.months)
    return corrections.with_correction_columns(mart.label_store.read()).select(
        "loan_id",
        CUSTOMER_ID,
        SNAPSHOT_DATE,
        "label",
        "dpd_threshold",
        "mob",
        F.col("record_id").isNotNull().alias("corrected"),
        "previous_label",
    )


def datamart_month_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all but the last two months, close those two, and report row counts after each."""
    layers, mart = init_job(spark, data_dir, output_dir)
    ensure_backfilled(layers, mart, shift_month(layers.period.end, -2))
    locations = {feed.name: layers.location(feed) for feed in ALL_FEEDS}
    late_dfs = {feed: layers.late(feed) for feed in (FINANCIALS, LOANS)}
    report_dfs = []
    for month in layers.months[-2:]:
        closing.close_month(mart, locations, late_dfs, month)
        counts_df = accounting.count_corrected_rows(
            mart, month_starts(layers.period.start, month)
        )
        report_dfs.append(
            materialize(counts_df.select(F.lit(month).alias("close_month"), "*"))
        )
    return union_all(report_dfs)


def _backfill_features(layers: Layers, mart: Datamart) -> None:
    locations = {feed.name: layers.location(feed) for feed in FEATURE_FEEDS}
    period = layers.period
    backfill.feature_backfill(
        mart.spark, locations, mart.root, period.start, period.end
    )


def _ingest_to_bronze(layers: Layers, mart: Datamart, feed: Feed) -> IngestionStats:
    return ingest_files(mart, feed, layers.location(feed), layers.months)[1]


def _build_and_read_silver(layers: Layers, mart: Datamart, feed: Feed) -> DataFrame:
    _ingest_to_bronze(layers, mart, feed)
    backfill.build_silver(mart, feed, layers.months)
    return mart.silver(feed).read()
