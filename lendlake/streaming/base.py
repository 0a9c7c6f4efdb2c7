"""Base class for streaming jobs: output folder, checkpointing and micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlake.months import Period
from lendlake.plans.bronze import bronze_ingest
from lendlake.plans.datamart import STREAMS, Datamart
from lendlake.plans.silver import to_silver
from lendlake.runtime import run_concurrently
from lendlake.sources.feeds import Feed
from lendlake.streaming.sinks import AppendTable

# Keep state in RocksDB on local disk instead of the heap, and upload only a changelog per batch.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = Lock()


class Stream(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``.

    After a failure, Spark may replay a micro-batch with the same rows and batch ID, so every
    :meth:`write` implementation must be idempotent.

    Customers erased from ``mart`` are never written. ``mart`` defaults to the datamart whose
    ``streams`` directory contains ``folder``.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, mart: Datamart | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.mart = mart or Datamart(spark, self.folder.rsplit(f"/{STREAMS}/", 1)[0])
        self.months = Period.of(spark).months

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the raw sources."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Trigger every ``interval`` (e.g. ``"5 minutes"``), or run until caught up if it is omitted.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint, first_batch_id = self.open_checkpoint()
        writer = (
            self.prepare(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/{checkpoint}")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch, batch_id: self.write(batch, first_batch_id + batch_id)
            )
        )
        with _START_LOCK, _apply_default_settings(self.spark, STATE_STORE_DEFAULTS):
            return writer.start()

    def open_checkpoint(self) -> tuple[str, int]:
        """Return the checkpoint name and the ID under which its first batch is written."""
        return "_checkpoint", 0

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(*sources).awaitTermination()

    def cleaned(self, feed: Feed, raw_df: DataFrame) -> DataFrame:
        """Return a feed's silver rows for the reporting period, using the batch jobs' logic."""
        return self.admitted(to_silver(feed, bronze_ingest(raw_df, self.months)))

    def admitted(self, df: DataFrame) -> DataFrame:
        return self.mart.without_erased(df, read_once=True)

    def table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/{name}", schema, admit=self.admitted
        )

    def monthly_table(
        self, name: str, schema: str, fmt: str = "parquet"
    ) -> AppendTable:
        root = f"{self.folder}/{name}"
        return AppendTable(
            self.spark, root, schema, by_month=True, fmt=fmt, admit=self.admitted
        )

    def keep(self, table: AppendTable, batch: DataFrame, batch_id: int) -> None:
        """Append a stateful stream's micro-batch without rebalancing it."""
        if table.has(batch_id):
            # State is updated only when the batch is evaluated, so run it even if it is committed.
            batch.write.format("noop").mode("append").save()
        else:
            table.append(batch, batch_id, rebalance=False)

    def append_all(
        self, outputs: Mapping[AppendTable, DataFrame], batch_id: int
    ) -> None:
        """Append to several tables concurrently, skipping any that already committed the batch."""
        run_concurrently(
            self.spark, lambda table: table.append(outputs[table], batch_id), outputs
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for multiple writes. Lost partitions are recomputed from the source files."""
    batch.persist()
    try:
        batch.count()  # State updates require full evaluation, even if no write needs the rows.
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set, so a starting query inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
