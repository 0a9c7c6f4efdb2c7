"""Shuffle many small records as parcels: one packed row per sender, target block and label."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.llm.batches import to_flat_bytes, from_flat_bytes

PARCEL_SCHEMA = "block long, label string, records binary"


@dataclass(frozen=True)
class BlockPartitioner:
    """Hash-partitions ids into ``count`` blocks. ``labels`` maps each label to its record dtype."""

    count: int
    labels: Mapping[str, np.dtype]

    def of(self, ids: np.ndarray) -> np.ndarray:
        hashes = ids * 0x3F58476D1CE4E5B9
        return ((hashes ^ hashes >> 31) * 0x14D049BB133111EB >> 32) % self.count

    def send(
        self, label: str, records: np.ndarray, block_ids: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Pack records into one parcel per target block; ``block_ids`` defaults to hashing ``id``."""
        block_ids = self.of(records["id"]) if block_ids is None else block_ids
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        starts = np.flatnonzero(np.diff(block_ids[order], prepend=-1))
        offsets = np.append(starts, len(block_ids)) * records.itemsize
        payloads = from_flat_bytes(
            records.take(order).view(np.uint8), offsets, pa.binary()
        )
        labels = pa.repeat(label, len(starts))
        return pa.record_batch(
            {"block": block_ids[order[starts]], "label": labels, "records": payloads}
        )

    def deliver(
        self,
        parcels: DataFrame,
        process_block: Callable[[dict[str, np.ndarray]], Iterable[pa.RecordBatch]],
        schema: str = PARCEL_SCHEMA,
    ) -> DataFrame:
        """Call ``process_block`` once per non-empty block, passing its records keyed by label."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def deserialize_by_label(table: pa.Table) -> Iterator[tuple[str, np.ndarray]]:
            for label, dtype in self.labels.items():
                payloads = (
                    table["records"]
                    .filter(pc.equal(table["label"], label))
                    .combine_chunks()
                )
                yield label, (
                    to_flat_bytes(payloads)[0].view(dtype)
                    if len(payloads)
                    else np.empty(0, dtype)
                )

        def apply_to_group(table):
            return pa.Table.from_batches(
                process_block(dict(deserialize_by_label(table))), arrow_schema
            )

        return parcels.groupBy("block").applyInArrow(apply_to_group, schema)
