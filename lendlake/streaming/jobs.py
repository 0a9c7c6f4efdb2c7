"""Streaming jobs that read from a folder of input tables.

Each job processes the available files, stops, and returns its output read back from storage.
Rerunning with the same ``output_dir`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.accounting import count_datamart_rows
from lendlake.plans.job_support import ensure_backfilled, init_job, fill_missing_silver
from lendlake.runtime import resolve_output_folder
from lendlake.sources.csv_files import is_parquet
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    Feed,
)
from lendlake.sources.tables import InputTables
from lendlake.streaming.base import Stream
from lendlake.streaming.intake import CsvIngestion
from lendlake.streaming.layers import (
    FeatureEnrichment,
    FeedMedallionStream,
    FinancialsValidation,
    UploadLanding,
    UploadMedallionStream,
)
from lendlake.streaming.merging import LatestFinancialsUpsert, LabelFinancialsJoin
from lendlake.streaming.monitors import (
    BadRateMonitor,
    LateArrivalMonitor,
    LoanStatusMonitor,
)


def stream_file_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated CSV uploads into bronze and return counts per feed and month."""
    stream = UploadLanding(spark, _folder(spark, output_dir, "file_landing"))
    stream.catch_up(_get_streaming_inputs(spark, data_dir).uploads())
    return stream.summary()


def stream_uploads_to_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploads through to gold in a backfilled datamart and return its monthly row counts."""
    layers, mart = init_job(spark, data_dir, output_dir)
    ensure_backfilled(layers, mart)
    stream = UploadMedallionStream(
        spark, _folder(spark, mart.root, "uploads_to_gold"), mart
    )
    stream.catch_up(_get_streaming_inputs(spark, data_dir).uploads())
    return count_datamart_rows(mart, layers.months)


def stream_feeds_to_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new files from all four feeds through to gold and return monthly row counts per store.

    Run this instead of the backfills: rows already ingested by a backfill would be duplicated.
    """
    stream = FeedMedallionStream(spark, _folder(spark, output_dir, "feeds_to_gold"))
    stream.catch_up(*map(_get_streaming_inputs(spark, data_dir).files, ALL_FEEDS))
    return count_datamart_rows(stream.mart, stream.months)


def stream_silver_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate financials, route them to silver or quarantine, and count both per month."""
    stream = FinancialsValidation(
        spark, _folder(spark, output_dir, "silver_financials")
    )
    stream.catch_up(_read_raw_stream(stream, data_dir, FINANCIALS))
    return stream.summary()


def stream_gold_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate silver financials and attributes, then enrich the incoming clickstream with them."""
    layers, mart = init_job(spark, data_dir, output_dir)
    fill_missing_silver(layers, mart, [FINANCIALS, ATTRIBUTES])
    stream = FeatureEnrichment(spark, _folder(spark, mart.root, "gold_features"), mart)
    stream.catch_up(_read_raw_stream(stream, data_dir, CLICKSTREAM))
    return stream.gold.read()


def stream_financials_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest financials from late, duplicate and out-of-order records."""
    stream = LatestFinancialsUpsert(
        spark, _folder(spark, output_dir, "current_finances")
    )
    stream.catch_up(_get_streaming_inputs(spark, data_dir).late(FINANCIALS))
    return stream.current().drop("received_at")


def stream_label_feature_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each loan label to the financials reported in the loan's origination month."""
    stream = LabelFinancialsJoin(spark, _folder(spark, output_dir, "label_pairs"))
    stream.catch_up(
        _read_raw_stream(stream, data_dir, LOANS),
        _read_raw_stream(stream, data_dir, FINANCIALS),
    )
    return stream.pairs.read()


def stream_bad_rate_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally compute the bad rate by vintage and month on book."""
    monitor = BadRateMonitor(spark, _folder(spark, output_dir, "bad_rate_curve"))
    monitor.catch_up(_read_raw_stream(monitor, data_dir, LOANS))
    return monitor.current()


def stream_loan_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each loan's current and worst delinquency and its current delinquency streak."""
    monitor = LoanStatusMonitor(spark, _folder(spark, output_dir, "loan_status"))
    monitor.catch_up(_read_raw_stream(monitor, data_dir, LOANS))
    return monitor.current()


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report late record counts and lag per feed and week, to identify months to reprocess."""
    inputs = _get_streaming_inputs(spark, data_dir)
    monitor = LateArrivalMonitor(spark, _folder(spark, output_dir, "late_arrivals"))
    monitor.catch_up(inputs.late(FINANCIALS), inputs.late(LOANS))
    return monitor.current()


def _read_raw_stream(stream: Stream, data_dir: str, feed: Feed) -> DataFrame:
    """Return a feed's raw stream, first ingesting any new CSV files under the stream's folder."""
    inputs = _get_streaming_inputs(stream.spark, data_dir)
    if is_parquet(inputs.location(feed)):
        return inputs.raw(feed)
    ingestion = CsvIngestion(
        stream.spark, f"{stream.folder}/intake/{feed.name}", feed, stream.mart
    )
    ingestion.catch_up(inputs.files(feed))
    return ingestion.records.stream()


def _get_streaming_inputs(spark: SparkSession, data_dir: str) -> InputTables:
    return InputTables(spark, data_dir, streaming=True)


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/streams/{name}"
