"""Erase customers from every datamart table and prevent later runs from reingesting them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.folders import Folder
from lendlake.operators.bitmaps import KeyBitmap
from lendlake.operators.joins import skew_join
from lendlake.plans.datamart import STREAMS, Datamart
from lendlake.plans.silver import repaired_id
from lendlake.runtime import run_concurrently
from lendlake.sources.feeds import ALL_FEEDS, CUSTOMER_ID, SNAPSHOT_DATE
from lendlake.sources.literals import create_literal_table
from lendlake.sources.snapshots import SnapshotStore
from lendlake.streaming.sealing import destroy_outdated_secret
from lendlake.streaming.sinks import AppendTable, discover_tables

ERASURE_REPORT_SCHEMA = (
    f"store string, {SNAPSHOT_DATE} date, erased_rows bigint, erased_customers bigint"
)


def erase_customers(mart: Datamart, requests_df: DataFrame) -> DataFrame:
    """Delete each ``customer_id`` in ``requests_df`` and return counts per store and month.

    IDs are normalized before comparison, including in bronze. They are recorded first, so later
    writes exclude them and any subsequent erasure completes an interrupted one. Only the months,
    published tables and stream batches containing an erased customer are rewritten. Versions are
    preserved, so an erasure makes nothing stale. Malformed lines containing an erased ID are
    redacted, and the secret for keyed streaming state is destroyed. All streams must be stopped.
    """
    mart.record_erased(
        requests_df.select(
            repaired_id(F.col(CUSTOMER_ID).cast("string")).alias(CUSTOMER_ID)
        )
    )
    spark, erased_df = mart.spark, mart.erased()
    erased_bitmap = KeyBitmap(erased_df, [CUSTOMER_ID])

    def find_rows_to_erase(df: DataFrame) -> DataFrame:
        if CUSTOMER_ID not in df.columns:
            return df.exceptAll(mart.without_erased(df))
        normalized_df = df.withColumn(CUSTOMER_ID, repaired_id(F.col(CUSTOMER_ID)))
        return skew_join(
            erased_bitmap.maybe_wanted(normalized_df), erased_df, [CUSTOMER_ID]
        )

    def erase_from_store(store: SnapshotStore) -> list[tuple[str, date, int, int]]:
        store.forget_uncommitted()
        df = store.read()
        if CUSTOMER_ID not in df.columns:
            return []
        by_month = find_rows_to_erase(df).groupBy(SNAPSHOT_DATE)
        monthly_counts = by_month.agg(
            F.count("*"), F.count_distinct(CUSTOMER_ID)
        ).collect()
        months = [row[SNAPSHOT_DATE] for row in monthly_counts]
        store.rewrite(store.read(months), months, same_version=True, rebalance=False)
        return [
            (store.root.removeprefix(f"{mart.root}/"), *row) for row in monthly_counts
        ]

    def erase_from_stream(table: AppendTable) -> None:
        if {CUSTOMER_ID, "line"} & set(table.columns):
            table.rewrite_holding(find_rows_to_erase)

    counts = run_concurrently(spark, erase_from_store, mart.monthly_stores())
    for name, published_df in mart.published().items():
        if not find_rows_to_erase(published_df).isEmpty():
            mart.publish(name, published_df, mart.origin(name))
    for feed in ALL_FEEDS:
        malformed_df = mart.broken_lines(feed)
        if (
            not malformed_df.isEmpty()
            and not find_rows_to_erase(malformed_df).isEmpty()
        ):
            mart.set_aside(feed, malformed_df)

    streams_path = f"{mart.root}/{STREAMS}"
    for name in Folder(spark, streams_path).names():
        destroy_outdated_secret(
            Folder(spark, f"{streams_path}/{name}"), mart.erasures()
        )
    run_concurrently(
        spark,
        erase_from_stream,
        discover_tables(spark, streams_path, mart.without_erased),
    )
    return create_literal_table(
        spark, [row for rows in counts for row in rows], ERASURE_REPORT_SCHEMA
    )
