"""Reduce shuffle volume by prefiltering rows with a small bitmap of hashed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.runtime import materialize

# Maximum size of the broadcast bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**18


class KeyBitmap:
    """A single-hash Bloom filter on the keys of ``df``. More keys only add false positives."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], n_words: int = BITMAP_WORDS
    ) -> None:
        bit_index = F.pmod(F.xxhash64(*keys), F.lit(64 * n_words))
        self._word = F.shiftright(bit_index, 6)
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        by_word = df.groupBy(self._word.alias("_bitmap_word"))
        self._bitmap = materialize(
            by_word.agg(F.bit_or(self._bit).alias("_bitmap_bits"))
        )

    def maybe_wanted(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the bitmap, including false positives."""
        return self._where(df, self._is_set())

    def never_wanted(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely absent, the complement of ``maybe_wanted``."""
        return self._where(df, ~self._is_set())

    def marked(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column that flags the rows ``maybe_wanted`` would keep."""
        return (
            self._joined(df)
            .withColumn(flag_column, self._is_set())
            .drop(*self._bitmap.columns)
        )

    def _is_set(self) -> Column:
        return F.coalesce(F.col("_bitmap_bits"), F.lit(0)).bitwiseAND(self._bit) != 0

    def _where(self, df: DataFrame, condition: Column) -> DataFrame:
        return self._joined(df).filter(condition).drop(*self._bitmap.columns)

    def _joined(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self._bitmap), self._word == F.col("_bitmap_word"), "left"
        )


def null_safe_anti_join(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join with null-safe equality, shuffling only the rows that might match."""
    bitmap = KeyBitmap(exclusions, keys)
    excluded_keys = exclusions.select(
        *[F.col(key).alias(f"_unwanted_{key}") for key in keys]
    ).distinct()
    condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(f"_unwanted_{key}")) for key in keys]
    )
    false_positives = bitmap.maybe_wanted(df).join(
        excluded_keys, condition, "left_anti"
    )
    return bitmap.never_wanted(df).unionByName(false_positives)
