"""Jobs that process the CSV files uploaded by branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.months import Period
from lendlake.plans.bronze import bronze_ingest
from lendlake.plans.datamart import Datamart
from lendlake.plans.silver import to_silver
from lendlake.profiling.validity import summarise_upload_validity
from lendlake.runtime import resolve_output_folder
from lendlake.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_MONTH_KEY,
    WEB_FEATURES,
    Feed,
)
from lendlake.sources.tables import InputTables
from lendlake.uploads.column_types import infer_upload_types
from lendlake.uploads.parsing import broken_lines, check_uploads, scan_uploads

# Some branches already send this feature, but its data type has not been agreed.
UNTYPED_FEATURE = "fe_21"


def csv_file_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded attribute files into one string table and quarantine malformed lines."""
    uploads = _read_feed_uploads(spark, data_dir, ATTRIBUTES)
    mart = Datamart(spark, resolve_output_folder(spark, output_dir))
    mart.publish("broken_lines/uploads", broken_lines(uploads).hint("rebalance"))
    return scan_uploads(uploads, ATTRIBUTES.columns).drop("header")


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload for header mismatches, invalid lines and resubmission before ingestion."""
    return check_uploads(InputTables(spark, data_dir).uploads())


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and value range of every column, independently for each upload."""
    return infer_upload_types(InputTables(spark, data_dir).uploads())


def csv_attribute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid ages and SSNs, and null cells, in each uploaded attributes file."""
    return summarise_upload_validity(_read_feed_uploads(spark, data_dir, ATTRIBUTES))


def clickstream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clickstream uploads with differing schemas and count each file's missing features."""
    lines = scan_uploads(
        _read_feed_uploads(spark, data_dir, CLICKSTREAM),
        [*CLICKSTREAM.columns, UNTYPED_FEATURE],
    )
    missing_count = F.array_size(F.array_except(F.lit(list(WEB_FEATURES)), "header"))
    return to_silver(CLICKSTREAM, bronze_ingest(lines, Period.of(spark).months)).select(
        "file_id",
        "line_no",
        *CUSTOMER_MONTH_KEY,
        *WEB_FEATURES,
        UNTYPED_FEATURE,
        missing_count.alias("absent_features"),
    )


def _read_feed_uploads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return InputTables(spark, data_dir).uploads().filter(F.col("feed") == feed.name)
