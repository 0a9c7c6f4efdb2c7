"""Storage locations and metadata for the datamart's tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property
from hashlib import md5
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendlake.folders import Folder
from lendlake.months import Period, as_date
from lendlake.operators.joins import anti_join, skew_join
from lendlake.operators.rows import quoted, union_all
from lendlake.plans.gold import (
    BAD_DPD,
    FEATURE_STORE_SCHEMA,
    LABEL_MOB,
    LABEL_STORE_SCHEMA,
)
from lendlake.plans.quarantine import quarantine_schema
from lendlake.plans.silver import CLEANING_SPECS, repaired_id
from lendlake.runtime import materialize
from lendlake.sources.buckets import BucketedStore
from lendlake.sources.feeds import ALL_FEEDS, CUSTOMER_ID, SNAPSHOT_DATE, Feed
from lendlake.sources.literals import create_literal_table
from lendlake.sources.patches import PatchedStore
from lendlake.sources.snapshots import SnapshotMetadata, SnapshotStore

FEATURE_STORE = "gold/feature_store"
LABEL_STORE = "gold/label_store"
NEXT_LABEL_STORE = "gold/next_label_store"
STREAMS = "streams"
ERASED_CUSTOMERS = "erased_customers"

# Key in a label snapshot's inputs that records the label definition used to build it.
DEFINITION = "definition"

_DEFINITION_FILE = "_DEFINITION"
_LAYOUT_FILE = "_LAYOUT"
_ORIGIN_FILE = "_ORIGIN"
_EDITION = "edition"
_CURRENT_EDITION = f"{_EDITION}=current"


class StaleTableError(RuntimeError):
    """Raised when stored months are out of date with respect to their inputs."""

    def __init__(self, root: str, months: Iterable[date]) -> None:
        super().__init__(
            f"{root} is stale in {', '.join(map(str, months))}; refresh the datamart."
        )


class LabelDefinition(NamedTuple):
    dpd: int = BAD_DPD
    mob: int = LABEL_MOB

    def __str__(self) -> str:
        return f"{self.dpd} days past due at month {self.mob}"


class LabelStore(SnapshotStore):
    """Store for a single label definition. Reads reject months built with a different one."""

    def definition(self) -> LabelDefinition:
        return LabelDefinition(**self._folder.read_note(_DEFINITION_FILE) or {})

    def define(self, definition: LabelDefinition) -> None:
        if definition != self.definition():
            self._folder.write_note(_DEFINITION_FILE, definition._asdict())

    def _finished(
        self, months: Iterable[date | str] | None
    ) -> dict[date, SnapshotMetadata]:
        snapshots = super()._finished(months)
        current = str(self.definition())
        stale_months = [
            m
            for m, meta in snapshots.items()
            if meta.rows and meta.inputs.get(DEFINITION, current) != current
        ]
        if stale_months:
            raise StaleTableError(self.root, stale_months)
        return snapshots


class Datamart:
    """Provides access to the stores under a root directory.

    Only bronze and the malformed-line tables contain names and social security numbers. Every store
    and table exposed by this class filters out erased customers on write.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._folder = Folder(spark, self.root)

    def bronze(self, feed: Feed) -> SnapshotStore:
        return self.store(f"bronze/{feed.name}", feed.bronze_schema)

    def silver(self, feed: Feed) -> SnapshotStore:
        return self.store(f"silver/{feed.name}", CLEANING_SPECS[feed].schema)

    def quarantine(self, feed: Feed) -> SnapshotStore:
        return self.store(f"quarantine/{feed.name}", quarantine_schema(feed))

    def frequent_customers(self, feed: Feed) -> SnapshotStore:
        """Return the store of hot customer keys per silver month, used with a bucketed layout."""
        schema = f"{CUSTOMER_ID} string, {SNAPSHOT_DATE} date, count bigint"
        return self.store(f"summaries/frequent_in_{feed.name}", schema)

    @cached_property
    def feature_store(self) -> PatchedStore:
        return self.store(FEATURE_STORE, FEATURE_STORE_SCHEMA)

    @cached_property
    def label_store(self) -> LabelStore:
        root = f"{self.root}/{LABEL_STORE}"
        return LabelStore(
            self.spark, root, LABEL_STORE_SCHEMA, admit=self.without_erased
        )

    def refined(self) -> dict[str, SnapshotStore]:
        """Return the silver and gold stores, keyed by name."""
        return {
            **{f"silver_{feed.name}": self.silver(feed) for feed in ALL_FEEDS},
            "gold_feature_store": self.feature_store,
            "gold_label_store": self.label_store,
        }

    def monthly_stores(self) -> list[SnapshotStore]:
        """List the month-partitioned tables in every layer, regardless of which job wrote them."""
        return [
            self.named(name)
            for layer in ("bronze", "quarantine", "silver", "gold", "summaries")
            for name in (f"{layer}/{table}" for table in self._folder.names(layer))
            if not self._folder.exists(f"{name}/{_CURRENT_EDITION}")
        ]

    def named(self, name: str) -> SnapshotStore:
        """Open a store by relative path with a minimal schema, to inspect its monthly partitions."""
        return self.store(name, f"{SNAPSHOT_DATE} date")

    def store(self, name: str, schema: str) -> SnapshotStore:
        store_args = (self.spark, f"{self.root}/{name}", schema)
        write_filter = self.without_erased
        if name == FEATURE_STORE:
            return PatchedStore(*store_args, admit=write_filter)
        if name.startswith("silver/") and (num_buckets := self.buckets()):
            return BucketedStore(*store_args, num_buckets, write_filter)
        return SnapshotStore(
            *store_args,
            "csv" if name.startswith("bronze/") else "parquet",
            write_filter,
        )

    def has(self, name: str) -> bool:
        return self._folder.exists(name)

    def name_of(self, path: str) -> str:
        """Return ``path`` relative to the root, or its fully qualified URI if outside the root."""
        qualified_path = Folder(self.spark, path).qualified(path)
        return qualified_path.removeprefix(f"{self._folder.qualified(self.root)}/")

    def path_of(self, name: str) -> str:
        """Resolve a name to its path; the inverse of :meth:`name_of`."""
        return name if ":/" in name else f"{self.root}/{name}"

    def buckets(self) -> int:
        """Return the number of customer buckets per silver month, or 0 if bucketing is disabled."""
        return (self._folder.read_note(_LAYOUT_FILE) or {}).get("buckets", 0)

    def use_buckets(self, num_buckets: int) -> None:
        """Set the bucket count for future writes. Existing months still join, but need a shuffle."""
        if num_buckets < 0:
            raise ValueError("The number of buckets cannot be negative.")
        self._folder.write_note(_LAYOUT_FILE, {"buckets": num_buckets})

    def publish(
        self, name: str, df: DataFrame, lineage: dict | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table that is not partitioned by month, and read it back.

        The table is a single partition, which Spark stages and commits only once it is complete.
        ``lineage`` is recorded afterwards, and a table without it is never considered fresh.
        """
        path = f"{self.root}/{name}"
        observation = Observation()
        observed_df = self.without_erased(df).observe(
            observation, F.count("*").alias("rows")
        )
        self._replace_partitions(
            observed_df.withColumn(_EDITION, F.lit("current")), path, _EDITION
        )
        if not observation.get["rows"]:
            empty_df = create_literal_table(self.spark, [], df.schema)
            empty_df.write.mode("overwrite").parquet(f"{path}/{_CURRENT_EDITION}")
        if lineage:
            self._folder.write_note(
                f"{name}/{_CURRENT_EDITION}/{_ORIGIN_FILE}", lineage
            )
        return self.spark.read.schema(df.schema).parquet(f"{path}/{_CURRENT_EDITION}")

    def table(self, name: str) -> DataFrame:
        """Read a published table without checking its freshness."""
        return self.spark.read.parquet(f"{self.root}/{name}/{_CURRENT_EDITION}")

    def published(self) -> dict[str, DataFrame]:
        """Return the gold and malformed-line tables written by :meth:`publish`, keyed by name."""
        names = [
            f"{layer}/{table}"
            for layer in ("gold", "broken_lines")
            for table in self._folder.names(layer)
        ]
        return {
            name: self.table(name)
            for name in names
            if self.has(f"{name}/{_CURRENT_EDITION}")
        }

    def origin(self, name: str) -> dict | None:
        """Return a published table's lineage metadata, if recorded."""
        return self._folder.read_note(f"{name}/{_CURRENT_EDITION}/{_ORIGIN_FILE}")

    def period_of(self, name: str) -> Sequence[date]:
        """Return the months a published table covers, defaulting to the session's period."""
        months = (self.origin(name) or {}).get("months")
        return (
            Period.of(self.spark).months
            if months is None
            else list(map(as_date, months))
        )

    def label_definition(self) -> LabelDefinition:
        """Return the label store's definition, or the default if none has been recorded."""
        return self.label_store.definition()

    def set_aside(
        self, feed: Feed, malformed_df: DataFrame | None, files: Sequence[str] = ()
    ) -> None:
        """Save each malformed ``line`` for repair, replacing earlier lines from the same ``file``.

        Entries are cleared for any of ``files`` that no longer have malformed lines.
        """
        name, dfs = f"broken_lines/{feed.name}", []
        if malformed_df is not None:
            redacted_df = self.without_erased(malformed_df.select("file", "line"))
            dfs.append(
                redacted_df.withColumn(
                    "delivery", F.md5(F.regexp_replace("file", ":/+", ":/"))
                )
            )
        partitions = set(self._folder.names(name))
        if deliveries_to_clear := [
            (x,)
            for x in map(_get_delivery_name, files)
            if f"delivery={x}" in partitions
        ]:
            dfs.append(
                create_literal_table(self.spark, deliveries_to_clear, "delivery string")
            )
        if dfs:
            df = union_all(
                [create_literal_table(self.spark, [], "file string, line string"), *dfs]
            )
            rebalanced_df = df.hint("rebalance", "delivery")
            self._replace_partitions(rebalanced_df, f"{self.root}/{name}", "delivery")

    def broken_lines(self, feed: Feed) -> DataFrame:
        malformed_df = self._table(
            f"broken_lines/{feed.name}", "file string, line string"
        )
        return malformed_df.select("file", "line").filter("file IS NOT NULL")

    def erased(self) -> DataFrame:
        """Return the distinct normalized IDs of all erased customers."""
        return self._table(ERASED_CUSTOMERS, f"{CUSTOMER_ID} string")

    def erasures(self) -> int:
        """Return a version number that increases whenever customers are added to the erasure list."""
        return len(self._folder.names(ERASED_CUSTOMERS))

    def record_erased(self, ids_df: DataFrame) -> None:
        new_ids_df = materialize(ids_df.dropna().subtract(self.erased()))
        if not new_ids_df.isEmpty():
            new_ids_df.write.mode("append").parquet(f"{self.root}/{ERASED_CUSTOMERS}")

    def without_erased(self, df: DataFrame, *, read_once: bool = False) -> DataFrame:
        """Filter erased customers out of a raw or cleaned DataFrame.

        In a malformed-line table, any ``line`` containing an erased ID is set to null. Single-pass
        inputs (``read_once``), such as streams, are shuffled if the erasure list is large.
        """
        if not {CUSTOMER_ID, "line"} & set(df.columns) or not self._folder.exists(
            ERASED_CUSTOMERS
        ):
            return df
        erased_df = self.erased().toDF("_id")
        columns = list(map(quoted, df.columns))
        if CUSTOMER_ID not in df.columns:
            fields_df = df.withColumn(
                "cell", F.explode(F.array_distinct(F.split("line", '[,"]')))
            )
            ids_df = fields_df.select("line", repaired_id(F.col("cell")).alias("_id"))
            matched_df = (
                skew_join(ids_df, erased_df, ["_id"])
                .groupBy("line")
                .agg(F.min("_id").alias("_id"))
            )
            flagged_df = skew_join(df, matched_df, ["line"], "left")
            return flagged_df.withColumn(
                "line", F.expr("IF(_id IS NULL, line, NULL)")
            ).drop("_id")
        normalized_df = df.withColumn("_id", repaired_id(F.col(CUSTOMER_ID)))
        if read_once:
            return normalized_df.join(erased_df, "_id", "left_anti").selectExpr(
                *columns
            )
        return anti_join(normalized_df, erased_df, ["_id"]).selectExpr(*columns)

    def _table(self, name: str, schema: str) -> DataFrame:
        if not self._folder.exists(name):
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    @staticmethod
    def _replace_partitions(df: DataFrame, path: str, partition_column: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_column).parquet(path)


def _get_delivery_name(file: str) -> str:
    """Hash a file URI, normalizing the slashes after the scheme since listings and scans differ."""
    scheme, _, path = file.partition(":")
    return md5(f"{scheme}:/{path.lstrip('/')}".encode()).hexdigest()
