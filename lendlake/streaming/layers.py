"""Streams that incrementally load the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.bitmaps import KeyBitmap
from lendlake.operators.joins import is_small
from lendlake.operators.rows import union_all, union_tagged
from lendlake.plans.accounting import ROW_COUNT_SQL, count_by_month
from lendlake.plans.bronze import bronze_ingest
from lendlake.plans.corrections import refresh_gold
from lendlake.plans.datamart import Datamart
from lendlake.plans.gold import FEATURE_STORE_SCHEMA, gold_feature_store
from lendlake.plans.landing import append_to_bronze
from lendlake.plans.quarantine import quarantine_schema, rejected_rows
from lendlake.plans.silver import CLEANING_SPECS, to_silver
from lendlake.runtime import run_concurrently
from lendlake.sources.deliveries import read_file_batch
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_ID,
    CUSTOMER_MONTH_KEY,
    FINANCIALS,
    SNAPSHOT_DATE,
    Feed,
)
from lendlake.sources.snapshots import collect_months
from lendlake.streaming.base import Stream, cached
from lendlake.uploads.parsing import broken_lines, fingerprint, scan_uploads


def _deduplicate_files(uploads_df: DataFrame) -> DataFrame:
    """Filter to known feeds and deduplicate files by fingerprint. State holds one hash per file."""
    known_feeds_df = uploads_df.filter(
        F.col("feed").isin([feed.name for feed in ALL_FEEDS])
    )
    files_df = known_feeds_df.withColumn("fingerprint", F.unhex(fingerprint()))
    return files_df.select("fingerprint", "file_id", "feed", "content").dropDuplicates(
        ["fingerprint"]
    )


class UploadLanding(Stream):
    """Ingests uploaded CSV files into bronze, ignoring duplicate uploads.

    Each row retains its source file ID and line number.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        lineage_schema = "file_id bigint, line_no int"
        self.broken = self.table(
            "broken_lines", f"feed string, {lineage_schema}, line string"
        )
        self.bronze = {
            feed: self.monthly_table(
                f"bronze/{feed.name}", f"{lineage_schema}, {feed.bronze_schema}", "csv"
            )
            for feed in ALL_FEEDS
        }

    def prepare(self, uploads_df: DataFrame) -> DataFrame:
        return _deduplicate_files(uploads_df)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as files_df:
            outputs = {self.broken: broken_lines(files_df)}
            for feed, bronze_table in self.bronze.items():
                parsed_df = scan_uploads(
                    files_df.filter(F.col("feed") == feed.name), feed.columns
                )
                outputs[bronze_table] = bronze_ingest(parsed_df, self.months)
            self.append_all(outputs, batch_id)

    def summary(self) -> DataFrame:
        """Count files, rows and distinct raw customer IDs in bronze per feed and month."""
        bronze_by_feed = {
            feed.name: bronze_table.read().select(SNAPSHOT_DATE, "file_id", CUSTOMER_ID)
            for feed, bronze_table in self.bronze.items()
        }
        return (
            union_tagged(bronze_by_feed, "feed")
            .groupBy("feed", SNAPSHOT_DATE)
            .agg(
                F.count_distinct("file_id").alias("files"),
                F.count("*").alias("landed_rows"),
                F.count_distinct(CUSTOMER_ID).alias("customers"),
            )
        )


class MedallionStream(Stream):
    """Loads incoming files into the bronze, silver and gold stores shared with the batch jobs.

    Each batch is appended to bronze under a unique name, making replays idempotent. Silver and the
    labels are then updated from the new bronze rows, and the feature store joins only changed keys.
    """

    def refine(
        self, batch_id: int, read_feed: Callable[[Feed], DataFrame | None]
    ) -> None:
        def ingest_feed(feed: Feed) -> None:
            if (raw_df := read_feed(feed)) is not None:
                bronze_df = bronze_ingest(raw_df, self.months)
                name = self.delivery(batch_id)
                bronze_df = self.arranged(bronze_df)
                rebalance = self.groups_by_month(raw_df)
                append_to_bronze(
                    self.mart, feed, bronze_df, self.months, name, rebalance=rebalance
                )

        run_concurrently(self.spark, ingest_feed, ALL_FEEDS)
        snapshots = [
            self.mart.bronze(feed).snapshots(self.months) for feed in ALL_FEEDS
        ]
        appended_months = {
            month
            for by_month in snapshots
            for month, meta in by_month.items()
            if meta and meta.additions
        }
        refresh_gold(self.mart, sorted(appended_months))

    def arranged(self, landed: DataFrame) -> DataFrame:
        """Return ``landed`` partitioned for the bronze write; unchanged by default."""
        return landed

    def groups_by_month(self, rows: DataFrame) -> bool:
        """Return whether to rebalance ``rows``, trading a shuffle for fewer small bronze files."""
        return True

    def delivery(self, batch_id: int) -> str:
        return f"{self.folder.rpartition('/')[2]}-{batch_id}"


class UploadMedallionStream(MedallionStream):
    """Loads small CSV files delivered as table rows, ignoring duplicate uploads."""

    def prepare(self, uploads_df: DataFrame) -> DataFrame:
        return _deduplicate_files(uploads_df)

    def arranged(self, landed: DataFrame) -> DataFrame:
        """Range-partition the rows, as stateful streams disable AQE and ignore rebalance hints.

        Otherwise every task would write a file for every month. Range partitioning limits each
        task to a few months while still spreading a large month across many tasks.
        """
        num_partitions = self.spark.sparkContext.defaultParallelism
        return landed.repartitionByRange(
            num_partitions, SNAPSHOT_DATE, F.xxhash64(*landed.columns)
        )

    def groups_by_month(self, rows: DataFrame) -> bool:
        return False

    def write(self, batch: DataFrame, batch_id: int) -> None:
        def read_feed(feed: Feed) -> DataFrame:
            files_df = batch.filter(F.col("feed") == feed.name)
            name = F.lit(self.delivery(batch_id))
            self.mart.set_aside(feed, broken_lines(files_df).withColumn("file", name))
            return scan_uploads(files_df, feed.columns).select(*feed.columns)

        with cached(batch):
            self.refine(batch_id, read_feed)


class FeedMedallionStream(MedallionStream):
    """Loads files of any size from the feed folders, reading each file in parallel."""

    def prepare(self, *file_streams: DataFrame) -> DataFrame:
        return union_all(file_streams).select("feed", "path")

    def groups_by_month(self, rows: DataFrame) -> bool:
        return is_small(rows)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        new_files = batch.collect()

        def read_feed(feed: Feed) -> DataFrame | None:
            if not (
                paths := [
                    path for feed_name, path in new_files if feed_name == feed.name
                ]
            ):
                return None
            file_batch = read_file_batch(self.spark, feed, paths)
            self.mart.set_aside(feed, file_batch.broken_lines)
            return file_batch.rows

        self.refine(batch_id, read_feed)


class FinancialsValidation(Stream):
    """Routes each incoming financials row to either silver or quarantine."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.silver = self.monthly_table("silver", CLEANING_SPECS[FINANCIALS].schema)
        self.quarantine = self.monthly_table(
            "quarantine", quarantine_schema(FINANCIALS)
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return bronze_ingest(raw_df, self.months)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write both outputs. Rescanning the files for each is cheaper than caching raw text."""
        outputs = {
            self.silver: to_silver(FINANCIALS, batch),
            self.quarantine: rejected_rows(FINANCIALS, batch),
        }
        self.append_all(outputs, batch_id)

    def summary(self) -> DataFrame:
        """Count silver rows, quarantined rows and flagged silver rows for each month with data."""
        silver_aggs = {
            "silver_rows": ROW_COUNT_SQL,
            "late_payers": "sum(frequent_late_payer)",
            "min_payers": "sum(is_min_payment_only)",
        }
        agg_specs = [
            (self.silver.read(), silver_aggs),
            (self.quarantine.read(), {"quarantined_rows": ROW_COUNT_SQL}),
        ]
        return count_by_month(self.spark, [], agg_specs).select(
            SNAPSHOT_DATE,
            "silver_rows",
            "quarantined_rows",
            "late_payers",
            "min_payers",
        )


class FeatureEnrichment(Stream):
    """Enriches clickstream rows with same-month financials and attributes and appends them to gold.

    Exact duplicates are dropped as redeliveries, using a hash of each row in the state store.
    Stateful batches run without AQE, so new rows are written first, then read back and joined to
    the silver stores in ``mart``, which are prefiltered on the batch's join keys.
    """

    def __init__(self, spark: SparkSession, folder: str, mart: Datamart) -> None:
        super().__init__(spark, folder, mart)
        self.silver = self.table("silver", CLEANING_SPECS[CLICKSTREAM].schema)
        self.gold = self.monthly_table("gold", FEATURE_STORE_SCHEMA)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        digest = F.unhex(F.sha2(F.to_json(F.struct(*CLICKSTREAM.columns)), 256))
        df = self.cleaned(CLICKSTREAM, raw_df).select(
            *CLICKSTREAM.columns, digest.alias("digest")
        )
        return df.dropDuplicates(["digest"])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.keep(self.silver, batch, batch_id)
        clicks_df = self.silver.batches([batch_id]).select(*CLICKSTREAM.columns)
        months = collect_months(clicks_df)
        key_bitmap = KeyBitmap(clicks_df, CUSTOMER_MONTH_KEY)
        lookup_dfs = [
            self.mart.silver(feed).read(months) for feed in (FINANCIALS, ATTRIBUTES)
        ]
        self.gold.append(
            gold_feature_store(clicks_df, *map(key_bitmap.maybe_wanted, lookup_dfs)),
            batch_id,
        )
