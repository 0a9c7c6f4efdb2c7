"""Bronze layer: a feed's rows for the requested months, with raw string values preserved."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.parsing import parse_date
from lendlake.operators.rows import filter_without_pushdown, quoted, union_tagged
from lendlake.sources.feeds import SNAPSHOT_DATE
from lendlake.sources.snapshots import in_months, build_month_spine


def bronze_ingest(raw_df: DataFrame, months: Iterable[date]) -> DataFrame:
    """Parse ``snapshot_date`` and keep the rows whose date exactly matches one of ``months``.

    Rows with a mid-month or unparseable date are dropped. Dates are not truncated to the month.
    """
    return filter_without_pushdown(
        raw_df.withColumn(SNAPSHOT_DATE, parse_date(F.col(SNAPSHOT_DATE))),
        in_months(months),
    )


def count_feed_rows(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count all rows per ``feed`` as ``feed_rows``, regardless of date. An empty feed gets zero."""
    count_dfs = {
        name: df.agg(F.count("*").alias("feed_rows")) for name, df in raw_dfs.items()
    }
    return union_tagged(count_dfs, "feed")


def build_ingestion_audit(
    feed_row_counts: Mapping[str, int],
    bronze_dfs: Mapping[str, DataFrame],
    months: Sequence[date],
) -> DataFrame:
    """Return the feed size and the ingested row, null and character counts per feed and month.

    The null and character counts act as rough checksums for text altered by the CSV round trip.
    """
    audit_dfs = {}
    for name, bronze_df in bronze_dfs.items():
        string_cols = [
            quoted(column) for column in bronze_df.columns if column != SNAPSHOT_DATE
        ]
        null_count_sql = " + ".join(
            f"CAST({column} IS NULL AS bigint)" for column in string_cols
        )
        char_count_sql = " + ".join(
            f"coalesce(length({column}), 0L)" for column in string_cols
        )
        metrics_df = bronze_df.selectExpr(
            SNAPSHOT_DATE, "1L", null_count_sql, char_count_sql
        )
        spine_df = build_month_spine(bronze_df.sparkSession, months).selectExpr(
            SNAPSHOT_DATE, "0L", "0L", "0L"
        )
        padded_df = metrics_df.union(spine_df).toDF(
            SNAPSHOT_DATE, "row", "nulls", "chars"
        )
        audit_dfs[name] = padded_df.withColumn(
            "feed_rows", F.lit(feed_row_counts[name]).cast("long")
        )

    return (
        union_tagged(audit_dfs, "feed")
        .groupBy("feed", SNAPSHOT_DATE, "feed_rows")
        .agg(
            F.sum("row").alias("landed_rows"),
            F.sum("nulls").alias("null_cells"),
            F.sum("chars").alias("text_chars"),
        )
    )
