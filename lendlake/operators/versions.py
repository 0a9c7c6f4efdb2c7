"""Deduplicate row versions by key and upsert them into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import anti_join, skew_join
from lendlake.operators.rows import quoted, union_all


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key, with nulls sorting lowest.

    The remaining columns break ties, so the result is deterministic. An aggregate is used instead
    of a window so that each task shuffles only one candidate per key, even for skewed keys.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    max_row = F.expr(f"max(struct({', '.join(map(quoted, [*order_by, *other_cols]))}))")
    return (
        df.groupBy(*keys)
        .agg(max_row.alias("_winner"))
        .selectExpr(
            *[
                name if name in keys else f"_winner.{quoted(name)}"
                for name in df.columns
            ]
        )
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` on ``keys``. ``updates`` must have one row per key."""
    return union_all(
        [skew_join(target, updates.select(*keys), keys, "left_anti"), updates]
    )


def upsert_in_place(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`upsert`, without shuffling unchanged rows. ``updates`` must have no null keys."""
    return union_all([anti_join(target, updates, keys), updates])
