"""Read access to the bronze, silver and gold layers, whether stored or computed on demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.months import Period
from lendlake.operators.rows import Filter, union_all
from lendlake.plans.bronze import bronze_ingest
from lendlake.plans.datamart import FEATURE_STORE, Datamart
from lendlake.plans.freshness import Lineage, silver_name
from lendlake.plans.gold import FEATURE_STORE_SCHEMA, gold_feature_store
from lendlake.plans.silver import CLEANING_SPECS, to_silver
from lendlake.sources.csv_files import read_feed
from lendlake.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    UPLOAD_BATCH,
    Feed,
)
from lendlake.sources.tables import InputTables
from lendlake.streaming.sinks import AppendTable

# Output paths of the streams that maintain their own tables, relative to the datamart root.
STREAMED_SILVER = {FINANCIALS: "streams/silver_financials/silver"}
STREAMED_FEATURES = "streams/gold_features/gold"


class Layers(InputTables):
    """Bronze, silver and gold tables for the session's reporting period.

    If ``folder`` contains input tables, the layers are lazy views of the rows that a backfill would
    write. If it is a datamart root, the stored tables are read instead, so that reports do not have
    to clean the feeds again. In that case, months written only by a stream are included, and stale
    months raise an error. The ``admit`` filter is applied to input table rows on ingestion.
    """

    def __init__(
        self, spark: SparkSession, folder: str, admit: Filter = lambda df: df
    ) -> None:
        super().__init__(spark, folder)
        self._admit = admit
        self.period = Period.of(spark)
        self.months = self.period.months
        has_feeds = any(name.startswith("raw_") for name in self._names)
        is_datamart = not has_feeds and not {"bronze", "silver", "streams"}.isdisjoint(
            self._names
        )
        self.stored = Datamart(spark, folder) if is_datamart else None

    def bronze(self, feed: Feed) -> DataFrame:
        if self.stored:
            return self.stored.bronze(feed).read(self.months).drop(UPLOAD_BATCH)
        return self._admit(bronze_ingest(self.raw(feed), self.months))

    def silver(self, feed: Feed) -> DataFrame:
        if self.stored:
            stream_path = STREAMED_SILVER.get(feed)
            return self._read(
                silver_name(feed), stream_path, CLEANING_SPECS[feed].schema
            )
        return to_silver(feed, self.bronze(feed))

    def whole_silver(self, feed: Feed) -> DataFrame:
        """Like :meth:`silver`, but use the feed's actual columns, matching what a backfill writes."""
        if self.stored:
            return self.silver(feed)
        raw_df = read_feed(self.spark, feed, self.location(feed))
        return to_silver(feed, bronze_ingest(raw_df, self.months))

    def feature_store(self) -> DataFrame:
        if self.stored:
            return self._read(FEATURE_STORE, STREAMED_FEATURES, FEATURE_STORE_SCHEMA)
        return gold_feature_store(
            *map(self.silver, (CLICKSTREAM, FINANCIALS, ATTRIBUTES))
        )

    def _read(self, name: str, stream_path: str | None, schema: str) -> DataFrame:
        lineage = Lineage(self.stored, self.months)
        dfs = [self.stored.store(name, schema).read(self.months)]
        stream_only_months = set()
        if stream_path and "streams" in self._names:
            table = AppendTable(
                self.spark, f"{self.stored.root}/{stream_path}", schema, by_month=True
            )
            stream_only_months = set(self.months) & set(table.months()) - set(
                lineage.notes(name)
            )
            dfs.append(table.read(stream_only_months))
        lineage.require_fresh(name, excused=stream_only_months)
        return union_all(dfs)
