"""Ingestion stage for streams on a CSV feed: parse incoming files into records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.datamart import Datamart
from lendlake.sources.deliveries import read_file_batch
from lendlake.sources.feeds import Feed
from lendlake.streaming.base import Stream
from lendlake.streaming.sinks import IntermediateTable


class CsvIngestion(Stream):
    """Parses each new file once, in parallel, into ``records`` for downstream streams.

    Malformed lines are written to ``broken`` without affecting other records.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feed: Feed, mart: Datamart | None = None
    ) -> None:
        super().__init__(spark, folder, mart)
        self._feed = feed
        self.records = IntermediateTable(
            spark, f"{self.folder}/records", feed.raw_schema, self.admitted
        )
        self.broken = self.table("broken_lines", "file string, line string")

    def prepare(self, files_df: DataFrame) -> DataFrame:
        return files_df.select("path")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        file_batch = read_file_batch(
            self.spark, self._feed, [path for path, in batch.collect()]
        )
        outputs = {self.records: file_batch.rows}
        if file_batch.broken_lines is not None:
            outputs[self.broken] = file_batch.broken_lines
        self.append_all(outputs, batch_id)
