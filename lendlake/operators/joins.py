"""Skew-aware joins that let adaptive query execution (AQE) split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.bitmaps import KeyBitmap, null_safe_anti_join
from lendlake.operators.rows import quoted, union_all
from lendlake.runtime import materialize

# A key that fans out to more rows than this is salted into tiles of at most this many rows.
TILE_ROWS = 1_000_000

# A key with at most this many rows is never considered hot, regardless of table size.
HOT_KEY_MIN_ROWS = 10_000

# Minimum number of unmatched spine rows that justifies a bitmap to bypass the shuffle.
BYPASSED_ROWS = 500_000

# Maximum size of the bypass bitmap, which uses one 64-bit word per four side-table keys.
MAX_BYPASS_WORDS = 2**20

_ROUTE = "_route"


class _JoinKeyStats(NamedTuple):
    """Join key statistics used to choose a join strategy."""

    crowded: DataFrame | None
    others_are_hot: bool
    spine_rows: int
    unmatched_rows: int
    side_keys: int


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` and an optional ``extra_condition``, keeping only the left keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream depends on their partitioning. That excludes two common cases: an aggregated side,
    and a chain of joins on one key. Adding a hash of the keys to the condition gives this join its
    own pair of shuffles and a cheap leading sort column. A small side is still broadcast when
    Spark finds it below the broadcast threshold.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Join key {key} is {left_types[key]} and {right_types[key]}."
            )

    key_hash = F.xxhash64(*keys)
    aliases = {key: f"_right{key}" for key in (_ROUTE, *keys)}
    condition = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in aliases.items())
    )
    return (
        left.withColumn(_ROUTE, key_hash)
        .join(
            right.withColumn(_ROUTE, key_hash).withColumnsRenamed(aliases),
            condition if extra_condition is None else condition & extra_condition,
            how,
        )
        .drop(_ROUTE, *aliases.values())
    )


def anti_join(rows: DataFrame, exclusions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``exclusions``, which must have no null keys.

    Spark broadcasts ``exclusions`` if it is known to be small. Otherwise a bitmap prefilters the
    join, so both paths avoid shuffling the retained rows.
    """
    exclusions = exclusions.select(*keys)
    if is_small(exclusions):
        return rows.join(exclusions, list(keys), "left_anti").selectExpr(
            *map(quoted, rows.columns)
        )
    return null_safe_anti_join(rows, exclusions, keys)


def is_small(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def spine_left_join(
    spine: DataFrame,
    sides: Mapping[str, DataFrame],
    keys: Sequence[str],
    *,
    skewed: bool = True,
) -> DataFrame:
    """Left-join ``spine`` to each side table on ``keys``.

    Null keys never match, and duplicate keys produce one row per combination. The result has the
    keys, then the spine's columns, then each side's; conflicting names are prefixed with the side's
    name. Narrow sides are joined first to keep later shuffles small.

    Spark splits hot keys by input size and only on the left, so it cannot detect fan-out from
    duplicates on several sides. Keys are therefore counted first, and high-fan-out keys are salted.
    Pass ``skewed=False`` to skip the count and join the tables directly. If no key is hot, all
    joins share one partitioning and each row is shuffled at most once. If most rows of a large
    spine are unmatched, a bitmap lets them bypass the shuffle and its sort.
    """
    columns = [*keys, *[name for name in spine.columns if name not in keys]]
    renamed_sides = []
    for side_name, side in sides.items():
        used_names = {name.lower() for name in columns if name not in keys}
        side = side.withColumnsRenamed(
            {
                name: f"{side_name}_{name}"
                for name in side.columns
                if name.lower() in used_names
            }
        )
        columns += [name for name in side.columns if name not in keys]
        renamed_sides.append(side)

    def join_skewed(tables: Sequence[DataFrame]) -> DataFrame:
        return reduce(lambda left, right: skew_join(left, right, keys, "left"), tables)

    def join_copartitioned(tables: Sequence[DataFrame]) -> DataFrame:
        return reduce(lambda left, right: _grouped_left_join(left, right, keys), tables)

    tables = [spine, *sorted(renamed_sides, key=lambda df: len(df.columns))]
    if not skewed:
        joined = reduce(
            lambda left, right: left.join(right, list(keys), "left"), tables
        )
        return joined.selectExpr(*map(quoted, columns))
    stats, unsalted, parts = _crowded_keys(tables, keys), tables, []
    if (bitmap := _build_bypass_bitmap(tables, keys, stats)) is not None:
        unsalted = [bitmap.maybe_wanted(spine), *tables[1:]]
        side_fields = [
            field
            for side in renamed_sides
            for field in side.schema
            if field.name not in keys
        ]
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in side_fields
        ]
        parts.append(bitmap.never_wanted(spine).select("*", *null_columns))
    if stats.crowded is not None:
        unsalted = [
            null_safe_anti_join(table, stats.crowded, keys) for table in unsalted
        ]
        parts.append(_tiled_join(tables, stats.crowded, keys))
    join = join_skewed if stats.others_are_hot else join_copartitioned
    return union_all(
        part.selectExpr(*map(quoted, columns)) for part in (join(unsalted), *parts)
    )


def _build_bypass_bitmap(
    tables: Sequence[DataFrame], keys: Sequence[str], stats: _JoinKeyStats
) -> KeyBitmap | None:
    """Build a bitmap of side-table keys if the unmatched rows justify a second scan of the spine.

    Skipped if all sides can be broadcast, or if key types differ and would hash differently.
    """
    spine, *sides = tables
    if stats.unmatched_rows < max(BYPASSED_ROWS, stats.spine_rows / 2):
        return None
    side_keys = [side.select(*keys) for side in sides]
    if all(map(is_small, sides)) or any(
        x.dtypes != spine.select(*keys).dtypes for x in side_keys
    ):
        return None
    return KeyBitmap(
        union_all(side_keys), keys, min(stats.side_keys // 4 + 1, MAX_BYPASS_WORDS)
    )


def _grouped_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join so that each task's output is clustered by the last join key.

    Spark sorts by an eight-byte prefix of the first key and compares full rows on ties, which are
    common for IDs with a shared prefix. A sort key built from the key hashes rarely ties, and is
    computed after the shuffle. With the month as the last key, a task writes one file at a time.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        return left.join(right, list(keys), "left")

    def build_sort_key(*names: str) -> str:
        group_hash = f"bigint(hash({names[-1]}))"
        key_hash = f"xxhash64({', '.join(names)})"
        return f"(shiftleft({group_hash}, 32) | shiftrightunsigned({key_hash}, 32))"

    aliases = {key: f"_right{key}" for key in keys}
    pairs = [
        (build_sort_key(*keys), build_sort_key(*aliases.values())),
        *aliases.items(),
    ]
    condition = F.expr(
        " AND ".join(f"{left_key} = {right_key}" for left_key, right_key in pairs)
    )
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def _crowded_keys(tables: Sequence[DataFrame], keys: Sequence[str]) -> _JoinKeyStats:
    """Find keys that fan out beyond ``TILE_ROWS``, with their ``_rows``, and summarize the rest."""
    counts = _count_rows_per_key(tables, keys)
    unsalted_rows = F.expr("IF(_crowded, 0, _joined)")
    side_rows = " + ".join(["0", *[f"_rows[{n}]" for n in range(1, len(tables))]])
    max_key_rows, total_rows, has_fanout_keys, *sizes = counts.agg(
        F.max(unsalted_rows),
        F.sum(unsalted_rows),
        F.max("_crowded"),
        F.expr("sum(_rows[0])"),
        F.expr(f"sum(IF({side_rows} = 0, _rows[0], 0))"),
        F.expr(f"count_if({side_rows} > 0)"),
    ).first()
    fanout_keys = (
        materialize(counts.filter("_crowded").select(*keys, "_rows"))
        if has_fanout_keys
        else None
    )
    has_other_hot_keys = _is_hot_key(
        counts.sparkSession, max_key_rows or 0, total_rows or 0
    )
    return _JoinKeyStats(
        fanout_keys, has_other_hot_keys, *(size or 0 for size in sizes)
    )


def _count_rows_per_key(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count each key's input ``_rows`` and ``_joined`` rows; ``_crowded`` flags high fan-out."""
    inputs = [tables[0], *(side.dropna(subset=list(keys)) for side in tables[1:])]
    tagged = union_all(
        df.select(*keys, F.lit(n).alias("_table")) for n, df in enumerate(inputs)
    )
    counts = F.array(*[F.count_if(F.col("_table") == n) for n in range(len(tables))])
    fanout = " * ".join(
        ["1D", *[f"greatest(_rows[{n}], 1)" for n in range(1, len(tables))]]
    )
    key_counts = tagged.groupBy(*keys).agg(counts.alias("_rows"))
    return key_counts.selectExpr(
        "*",
        f"_rows[0] * {fanout} AS _joined",
        f"{fanout} > 1 AND _rows[0] * {fanout} > {TILE_ROWS} AS _crowded",
    )


def _is_hot_key(spark: SparkSession, key_rows: float, all_rows: float) -> bool:
    """Return whether a key has enough rows for AQE to treat its partition as skewed."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skew_factor = float(
        spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor")
    )
    return key_rows > max((skew_factor - 1) * all_rows / n_partitions, HOT_KEY_MIN_ROWS)


def _tiled_join(
    tables: Sequence[DataFrame], fanout_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Salt the high-fan-out keys in each table and join each salt combination (tile) separately."""
    bitmap = KeyBitmap(fanout_keys, keys)
    salt_columns = [f"_block_{n}" for n in range(len(tables))]
    n_partitions = int(
        fanout_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = F.expr(f"pow({TILE_ROWS}, 1 / size(filter(_rows, n -> n > 1)))")

    def salt_table(index: int) -> DataFrame:
        # Salt by row ID to spread duplicate rows, and materialize to keep the IDs stable.
        rows = skew_join(bitmap.maybe_wanted(tables[index]), fanout_keys, keys)
        rows = materialize(
            rows.withColumn(f"_number_{index}", F.monotonically_increasing_id())
        )
        for n, salt_column in enumerate(salt_columns):
            n_salts = F.greatest(F.ceil(F.col("_rows")[n] / rows_per_salt), F.lit(1))
            salt = F.pmod(F.xxhash64(f"_number_{index}"), n_salts)
            all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
            rows = rows.withColumn(salt_column, salt if n == index else all_salts)
        return (rows.drop("_rows") if index else rows).repartition(
            n_partitions, *keys, *salt_columns
        )

    joined = salt_table(0)
    for n in range(1, len(tables)):
        # An empty salt bucket does not mean that the key is unmatched.
        joined = joined.join(salt_table(n), [*keys, *salt_columns], "left")
        joined = joined.filter(f"_number_{n} IS NOT NULL OR _rows[{n}] = 0")
    return joined
