"""Point-in-time and latest-record lookups across monthly history tables.

Each history becomes a struct column of the same name, holding a full record with its timestamp
first. Timestamp ties go to the greatest record, comparing columns in order with nulls lowest.
The histories are unioned rather than joined, so they share their shuffles, and partial aggregation
reduces hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.joins import skew_join
from lendlake.operators.rows import quoted, union_all


def get_latest_records(
    histories: Mapping[str, DataFrame], key: str, time_column: str
) -> DataFrame:
    """Return one row per non-null ``key`` with the latest record from each history."""
    return (
        _union_histories(histories, key, time_column)
        .groupBy(key)
        .agg(*[F.max(n).alias(n) for n in histories])
    )


def build_timeline(
    histories: Mapping[str, DataFrame], key: str, time_column: str
) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals, forward-filling each history's latest record.

    The window processes only one row per key and snapshot.
    """
    changes = (
        _union_histories(histories, key, time_column)
        .groupBy(key, "valid_from")
        .agg(*[F.max(name).alias(name) for name in histories])
    )
    key_window = Window.partitionBy(key).orderBy("valid_from")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return changes.select(
        key,
        "valid_from",
        F.lead("valid_from").over(key_window).alias("valid_to"),
        *[
            F.last(name, ignorenulls=True).over(running_window).alias(name)
            for name in histories
        ],
    )


def as_of_join(
    spine: DataFrame, timeline: DataFrame, key: str, as_of_column: str
) -> DataFrame:
    """Join each ``spine`` row to its key's :func:`build_timeline` interval at ``as_of_column``.

    Intervals do not overlap, so the join never fans out, and no later data is used.
    """
    in_interval = F.expr(
        f"valid_from <= {as_of_column} AND (valid_to IS NULL OR {as_of_column} < valid_to)"
    )
    return skew_join(spine, timeline, [key], "left", in_interval).drop(
        "valid_from", "valid_to"
    )


def _union_histories(
    histories: Mapping[str, DataFrame], key: str, time_column: str
) -> DataFrame:
    parts = []
    for name, history in histories.items():
        values = [
            quoted(column)
            for column in history.columns
            if column not in (key, time_column)
        ]
        record_sql = f"struct({', '.join([time_column, *values])}) AS {name}"
        keyed = history.filter(F.col(key).isNotNull())
        parts.append(keyed.selectExpr(key, f"{time_column} AS valid_from", record_sql))
    return union_all(parts)
