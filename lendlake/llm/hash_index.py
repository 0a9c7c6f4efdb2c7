"""Exact deduplication using an extendible hash index on shared storage.

The directory maps the prefix of a text's hash key to a bucket, as in Fagin et al., "Extendible
Hashing" (1979). Each bucket is a key range processed by a single task, which resolves collisions
by chaining, compares texts byte for byte and writes the bucket's file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.folders import Folder
from lendlake.llm.batches import (
    column,
    as_id_column,
    map_arrow,
    map_rows,
    get_bytes_per_task,
)
from lendlake.operators.joins import skew_join
from lendlake.runtime import materialize, resolve_output_folder

KEY_BITS = 62

# The directory has at most 2 ** MAX_DEPTH slots. Buckets at that depth grow; tasks stream them.
MAX_DEPTH = 20
_ENTRY_OVERHEAD_BYTES = 64
_CHAIN_ENTRY_SCHEMA = "key long, text binary, keep_id long, group_size long"


@dataclass(frozen=True)
class BucketDirectory:
    """Hash directory where ``slots[p]`` is the bucket for keys with ``depth``-bit prefix ``p``."""

    depth: int
    slots: np.ndarray

    @classmethod
    def grown(cls, bytes_per_prefix: np.ndarray, capacity: int) -> BucketDirectory:
        """Build a directory from byte counts per longest prefix, splitting buckets over capacity.

        A bucket with a single slot is already at the global depth, so the directory doubles before
        the split. A bucket whose keys all share one longest prefix cannot be split.
        """
        slots = np.zeros(1, np.int32)
        while True:
            bytes_by_slot = bytes_per_prefix.reshape(len(slots), -1)
            needs_split = np.bincount(slots, bytes_by_slot.sum(axis=1)) > capacity
            needs_split &= np.bincount(slots, (bytes_by_slot > 0).sum(axis=1)) > 1
            if not needs_split.any():
                return cls(len(slots).bit_length() - 1, slots)
            if (np.bincount(slots)[needs_split] == 1).any():
                slots = slots.repeat(2)
            widths = np.bincount(slots)
            starts = np.cumsum(widths) - widths
            is_boundary = np.zeros(len(slots), np.int32)
            is_boundary[
                np.concatenate([starts[1:], (starts + widths // 2)[needs_split]])
            ] = 1
            slots = is_boundary.cumsum(dtype=np.int32)

    @property
    def buckets(self) -> int:
        return int(self.slots[-1]) + 1


def exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int | None = None,
    key_bits: int = KEY_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Byte-identical texts are duplicates, and the largest id in each group is kept. The index is
    written to ``index_dir``, which must not exist: one Parquet file per bucket, with distinct texts
    sorted by key, plus the directory in ``_directory.json``. ``bucket_bytes`` is the bucket capacity
    and defaults to a task's input size. Reducing ``key_bits`` only lengthens the collision chains.

    Null texts are treated as empty. Rows with the same id and text all count toward ``group_size``
    and are kept or dropped together. Non-null ids take precedence over null ids. Other columns are
    ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    texts_df = docs.select(
        as_id_column(id_column).alias("doc_id"), text.cast("binary").alias("text")
    )
    texts_df = texts_df.withColumn("key", _hash_key("text", key_bits))
    doc_hashes_df = materialize(
        texts_df.select(
            "doc_id", "key", _sha256("text"), F.octet_length("text").alias("bytes")
        )
    )

    directory = _directory(doc_hashes_df, bucket_bytes or get_bytes_per_task(spark))
    index_path = (
        f"{resolve_output_folder(spark)}/index" if index_dir is None else index_dir
    )
    index_df = _partition_by_bucket(texts_df, directory).withColumn(
        "text_sha256", _sha256("text")
    )
    index_df.write.option("compression", "zstd").parquet(index_path)
    metadata = {
        "key_bits": key_bits,
        "depth": directory.depth,
        "slots": directory.slots.tolist(),
    }
    Folder(spark, index_path).write_note("_directory.json", metadata)

    # Bucket tasks already compared the bytes; the digest only selects a row's entry in its chain.
    groups_df = spark.read.schema(index_df.schema).parquet(index_path).drop("text")
    return skew_join(doc_hashes_df, groups_df, ["key", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _hash_key(column_name: str, key_bits: int) -> Column:
    return F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(column_name), 64 - key_bits),
        KEY_BITS - key_bits,
    )


def _sha256(column_name: str) -> Column:
    return F.sha2(column_name, 256).alias("text_sha256")


def _directory(doc_hashes_df: DataFrame, capacity: int) -> BucketDirectory:
    """Build the bucket directory, sized by distinct keys because duplicates are not stored.

    Only one byte count per key prefix is collected to the driver.
    """
    key_sizes_df = doc_hashes_df.groupBy("key").agg(
        (F.max("bytes") + _ENTRY_OVERHEAD_BYTES).alias("bytes")
    )
    estimated_buckets = (key_sizes_df.agg(F.sum("bytes")).first()[0] or 0) // capacity
    depth = min(MAX_DEPTH, estimated_buckets.bit_length() + 4)
    prefix_totals = (
        key_sizes_df.groupBy(F.shiftright("key", KEY_BITS - depth))
        .agg(F.sum("bytes"))
        .toArrow()
    )
    bytes_per_prefix = np.zeros(2**depth)
    bytes_per_prefix[prefix_totals[0].to_numpy()] = prefix_totals[1].to_numpy()
    return BucketDirectory.grown(bytes_per_prefix, capacity)


def _partition_by_bucket(texts_df: DataFrame, directory: BucketDirectory) -> DataFrame:
    """Deduplicate texts into one partition per bucket, aggregating batches before the shuffle."""
    broadcast_slots = texts_df.sparkSession.sparkContext.broadcast(directory.slots)
    shift = KEY_BITS - directory.depth

    def aggregate_and_assign_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(["key", "text"], use_threads=False)
            totals = groups.aggregate([("doc_id", "max"), ([], "count_all")])
            totals = totals.rename_columns(["key", "text", "keep_id", "group_size"])
            bucket_ids = broadcast_slots.value[totals["key"].to_numpy() >> shift]
            yield from totals.append_column("bucket", pa.array(bucket_ids)).to_batches()

    bucketed_df = map_arrow(
        texts_df, aggregate_and_assign_buckets, f"{_CHAIN_ENTRY_SCHEMA}, bucket int"
    )
    partitioned_df = bucketed_df.repartitionById(
        directory.buckets, "bucket"
    ).sortWithinPartitions("key")
    return map_rows(
        partitioned_df.drop("bucket"), _build_hash_chains, _CHAIN_ENTRY_SCHEMA
    )


def _build_hash_chains(entries: Iterator[tuple]) -> Iterator[tuple]:
    """Merge each key's entries into a collision chain with one entry per distinct text."""
    for key, key_entries in groupby(entries, itemgetter(0)):
        chain: list[list] = []
        for _, text, keep_id, group_size in key_entries:
            entry = next((entry for entry in chain if entry[0] == text), None)
            if entry is None:
                chain.append([text, keep_id, group_size])
            else:
                entry[1] = max({entry[1], keep_id} - {None}, default=None)
                entry[2] += group_size
        for entry in chain:
            yield key, *entry
