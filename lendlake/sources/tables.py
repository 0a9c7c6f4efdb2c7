"""Readers for the input tables: raw feeds, late records, uploads and backfill requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.folders import Folder
from lendlake.sources.csv_files import read_feed
from lendlake.sources.deliveries import stream_file_paths
from lendlake.sources.feeds import Feed

UPLOADS_SCHEMA = "file_id bigint, feed string, file_name string, received_at timestamp_ntz, content string"
REQUESTS_SCHEMA = "request_id bigint, start_date string, end_date string"

# Streams process a backlog in micro-batches of this size, so a restart repeats at most one batch.
BATCH_BYTES_SETTING = "spark.lendlake.batchBytes"
BATCH_BYTES = 16 * 2**30


def get_batch_size_options(spark: SparkSession) -> dict[str, str]:
    """Return the reader options that limit a Parquet stream to the session's batch size."""
    return {"maxBytesPerTrigger": spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))}


class InputTables:
    """Reads ``<folder>/<table>.parquet``, a file or a directory, with a declared schema.

    A raw feed may instead be a CSV with a header, named ``raw_<feed>.csv``. With ``streaming``,
    every Parquet table is read as a file stream that picks up new files at its path.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, streaming: bool = False
    ) -> None:
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._names = Folder(spark, self._folder).names()
        self._streaming = streaming

    def location(self, feed: Feed) -> str:
        return f"{self._folder}/{self._file_name(feed)}"

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's declared columns, filling missing columns with null."""
        name = self._file_name(feed)
        if name.endswith(".parquet"):
            return self._parquet(name, feed.raw_schema)
        if self._streaming:
            raise ValueError(f"{name} is CSV: stream its files through a CsvIntake.")
        rows = read_feed(self.spark, feed, self.location(feed))
        return rows.selectExpr(
            *[
                c if c in rows.columns else f"CAST(NULL AS string) AS {c}"
                for c in feed.columns
            ]
        )

    def files(self, feed: Feed) -> DataFrame:
        """Stream the ``feed`` and ``path`` of each file in a raw feed."""
        files = stream_file_paths(self.spark, self._glob(self._file_name(feed)))
        return files.selectExpr(f"'{feed.name}' AS feed", "path")

    def late(self, feed: Feed) -> DataFrame:
        """Read records that arrived after their month was processed. May contain duplicates."""
        return self._parquet(f"late_{feed.name}.parquet", feed.late_schema)

    def uploads(self) -> DataFrame:
        """Read the CSV files uploaded by branches, one whole file per row."""
        return self._parquet("feed_files.parquet", UPLOADS_SCHEMA)

    def backfill_requests(self) -> DataFrame:
        return self._parquet("backfill_requests.parquet", REQUESTS_SCHEMA)

    def _file_name(self, feed: Feed) -> str:
        csv_name = f"raw_{feed.name}.csv"
        return csv_name if csv_name in self._names else f"raw_{feed.name}.parquet"

    def _parquet(self, name: str, schema: str) -> DataFrame:
        if self._streaming:
            reader = self.spark.readStream.schema(schema).options(
                **get_batch_size_options(self.spark)
            )
            return reader.parquet(self._glob(name))
        return self.spark.read.schema(schema).parquet(f"{self._folder}/{name}")

    def _glob(self, name: str) -> str:
        """Return a glob for ``name``, as file streams accept plain paths only for directories."""
        return f"{self._folder}/{{{name}}}"
