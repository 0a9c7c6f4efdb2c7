"""A merge-on-read store that upserts customer rows without rewriting their monthly partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.bitmaps import KeyBitmap
from lendlake.operators.joins import anti_join, skew_join
from lendlake.operators.rows import union_all
from lendlake.sources.feeds import CUSTOMER_MONTH_KEY, SNAPSHOT_DATE
from lendlake.sources.snapshots import STAGING_DIR, InputVersions, SnapshotStore

_PATCHES_DIR = "_patches"
_NUMBER, _REPLACES = "_patch", "_replaces"


class PatchedStore(SnapshotStore):
    """A snapshot store whose increments are patches that can replace earlier rows by key.

    Patches are stored in a hidden directory within their partition. External readers therefore see
    the partition as of its last full write, and never both a row and its replacement.
    :meth:`compact` makes the patches visible to them.
    """

    def patch(
        self, rows: DataFrame, replaced_keys: DataFrame, inputs: InputVersions
    ) -> dict[date, int]:
        """Upsert ``rows`` into the months in ``inputs`` and return the count written per month.

        ``replaced_keys`` contains distinct customer-month keys. ``rows`` must include every row
        for each of these keys, as they supersede the stored rows.
        """
        months = list(inputs)
        keys = list(CUSTOMER_MONTH_KEY)
        stored_keys = KeyBitmap(replaced_keys, keys).maybe_wanted(
            self.read(months).select(keys)
        )
        superseded_counts = (
            skew_join(stored_keys, replaced_keys, keys, "left_semi")
            .groupBy(SNAPSHOT_DATE)
            .count()
        )
        patch_counts = [
            (month, len(metadata.additions))
            for month, metadata in self._finished(months).items()
        ]
        patch_number = F.create_map(*[F.lit(x) for pair in patch_counts for x in pair])[
            F.col(SNAPSHOT_DATE)
        ]
        flagged = skew_join(
            rows, replaced_keys.withColumn(_REPLACES, F.lit(True)), keys, "left"
        )
        numbered = flagged.withColumn(_NUMBER, patch_number)
        return self._add(
            numbered, months, None, inputs, dict(superseded_counts.collect())
        )

    def _move_in(self, partition_dir: str, version: str) -> None:
        if self._folder.exists(f"{STAGING_DIR}/{partition_dir}"):
            self._folder.move(
                f"{STAGING_DIR}/{partition_dir}",
                f"{partition_dir}/{_PATCHES_DIR}/{version}",
            )

    def _scan_added(
        self, schema: str, month_versions: Sequence[tuple[date, str]]
    ) -> DataFrame:
        return self._scan(
            schema,
            [
                f"{self.path(m)}/{_PATCHES_DIR}/{version}"
                for m, version in month_versions
            ],
        )

    def _with_added(self, rows: DataFrame, added_rows: DataFrame) -> DataFrame:
        replacements = added_rows.filter(_REPLACES)
        latest_patches = replacements.groupBy(*CUSTOMER_MONTH_KEY).agg(
            F.max(_NUMBER).alias("_last")
        )
        is_superseded = F.col(_NUMBER) < F.col("_last")
        current = skew_join(
            added_rows, latest_patches, CUSTOMER_MONTH_KEY, "left_anti", is_superseded
        )
        unchanged = anti_join(rows, replacements, CUSTOMER_MONTH_KEY)
        return union_all([unchanged, current.drop(_NUMBER, _REPLACES)])
