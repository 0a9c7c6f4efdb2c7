"""A snapshot store that buckets monthly partitions by customer id to avoid shuffles in joins."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from json import loads
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.operators.rows import Filter, quoted
from lendlake.sources.feeds import CUSTOMER_ID, SNAPSHOT_DATE
from lendlake.sources.snapshots import SnapshotMetadata, SnapshotStore


class BucketedStore(SnapshotStore):
    """A store that uses Spark's native bucket layout and remains readable as plain Parquet.

    A bucket skewed by one customer is split across several tasks and files. Appended rows are
    not bucketed until their partition is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        buckets: int,
        admit: Filter,
    ) -> None:
        super().__init__(spark, root, schema, admit=admit)
        self.buckets = buckets

    def is_bucketed(self, metadata: SnapshotMetadata | None) -> bool:
        return (
            bool(metadata)
            and metadata.buckets == self.buckets
            and not metadata.additions
        )

    def by_bucket(self, month: date, metadata: SnapshotMetadata) -> DataFrame:
        """Read a month as a bucketed scan with one task per bucket, omitting the date column.

        The partition must satisfy :meth:`is_bucketed`.
        """
        if not metadata.rows:
            return self.read([month]).drop(SNAPSHOT_DATE)
        schema = StructType.fromJson(loads(metadata.schema))
        with self._declared(self.path(month), schema, by_month=False) as table_name:
            return self.spark.table(table_name)

    def _arranged(
        self, df: DataFrame, months: Sequence[date], rebalance: bool
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            "_bucket", F.pmod(F.hash(CUSTOMER_ID), F.lit(self.buckets))
        )
        return bucketed_df.hint("rebalance", SNAPSHOT_DATE, "_bucket").drop("_bucket")

    def _save(self, df: DataFrame, mode: str, path: str | None) -> None:
        if path:
            super()._save(df, mode, path)
            return
        columns = [quoted(name) for name in df.columns if name != SNAPSHOT_DATE]
        with self._declared(self.root, df.schema, by_month=True) as table_name:
            df.selectExpr(*columns, SNAPSHOT_DATE).write.insertInto(
                table_name, mode == "overwrite"
            )

    @contextmanager
    def _declared(self, path: str, schema: StructType, by_month: bool) -> Iterator[str]:
        """Register an external table for the duration of the block and yield its name.

        Bucketing requires a catalog table. Dropping an external table leaves its files in place.
        """
        table_name = f"lendlake_{uuid4().hex}"
        fields = [field for field in schema if field.name != SNAPSHOT_DATE]
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
        )
        location = (
            self._folder.qualified(path).replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({columns}) USING parquet"
            " OPTIONS (partitionOverwriteMode 'dynamic')"
            + f" PARTITIONED BY ({SNAPSHOT_DATE} date)" * by_month
            + f" CLUSTERED BY ({CUSTOMER_ID}) SORTED BY ({CUSTOMER_ID}) INTO {self.buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
