"""Tests for the operators against brute-force results, with data spread over many partitions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.operators import components, history, joins, moments, ranking, versions
from lendlake.operators.bitmaps import KeyBitmap, null_safe_anti_join
from lendlake.sources.literals import create_literal_table
from tests.comparing import assert_same_rows
from tests.tables import get_physical_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def hot(spark, settings):
    """Yield 60,000 rows, a third with key 0, with AQE thresholds lowered to detect the skew."""
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(skew_conf):
        yield spark.range(0, 60_000, numPartitions=16).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS text"
        )


def test_each_chained_join_splits_skewed_partitions(spark, hot):
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id + 1 AS a")
    aggregated_df = lookup_df.groupBy("key").agg(F.max("a").alias("b"))
    joined_df = joins.spine_left_join(
        hot, {"a": lookup_df, "b": aggregated_df}, ["key"]
    )
    totals_df = joined_df.agg(
        F.count("text"), F.count("a"), F.count("b"), F.max(F.length("text"))
    )
    assert totals_df.collect() == [(60_000, 40_000, 40_000, 64)]
    assert get_physical_plan(totals_df).count("SortMergeJoin(skew=true)") == 2


def test_tables_without_skew_are_shuffled_once_each(spark):
    spine_df = spark.range(3000).selectExpr("nullif(id % 2000, 7) AS key", "id AS own")
    a = spark.range(1000).selectExpr("nullif(id % 900, 7) AS key", "id AS a")
    b = spark.range(500, 1500).selectExpr("id AS key", "id AS b")
    joined_df = joins.spine_left_join(spine_df, {"a": a, "b": b}, ["key"])
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 3
    expected_df = spine_df.join(a, "key", "left").join(b, "key", "left")
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_joined_rows_are_clustered_by_month_within_partitions(spark):
    key_exprs = [
        "nullif(concat('CUS_', id DIV 6), 'CUS_7') AS customer",
        "id % 6 AS month",
    ]
    spine_df = spark.range(3000).selectExpr(*key_exprs)
    a, b = (
        spark.range(0, 3000, n).selectExpr(*key_exprs, f"id AS by_{n}") for n in (5, 7)
    )
    joined_df = joins.spine_left_join(spine_df, {"a": a, "b": b}, ["customer", "month"])
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 3
    partition_months = joined_df.select(F.spark_partition_id(), "month").collect()
    assert len(list(groupby(partition_months))) == len(set(partition_months)) > 6
    expected_df = spine_df.join(a, spine_df.columns, "left").join(
        b, spine_df.columns, "left"
    )
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_skewed_key_does_not_add_shuffle_for_other_keys(spark, many_tasks):
    spine_df = spark.range(1200).selectExpr("IF(id < 1100, 0, id) AS key")
    a = spine_df.selectExpr("key", "key AS a")
    b = spark.range(1150).selectExpr("id AS key", "id AS b")
    joined_df = joins.spine_left_join(spine_df, {"a": a, "b": b}, ["key"])
    outer_joins = [
        line
        for line in get_physical_plan(joined_df).splitlines()
        if "LeftOuter" in line
    ]
    assert outer_joins and not any("_route" in line for line in outer_joins)
    assert joined_df.agg(F.count("a"), F.count("b")).first() == (
        1100**2 + 100,
        1100**2 + 50,
    )


def test_key_skewed_on_both_sides_is_split_across_partitions(spark):
    spine_df = spark.range(5100).selectExpr(
        "IF(id < 5000, 0, nullif(id, 5099)) AS key", "1 AS same"
    )
    skewed_df = spark.range(5050).selectExpr(
        "IF(id < 5000, 0, id) AS key", "id % 7 AS value"
    )
    single_row_df = spark.range(1).selectExpr("id AS key", "3 AS other")
    joined_df = joins.spine_left_join(
        spine_df, {"side": skewed_df, "once": single_row_df}, ["key"]
    )
    stats = (
        joined_df.groupBy(F.spark_partition_id(), "key", "value", "other")
        .count()
        .collect()
    )
    partition_sizes, row_counts = Counter(), Counter()
    for partition_id, *values, count in stats:
        partition_sizes[partition_id] += count
        row_counts[tuple(values)] += count
    assert max(partition_sizes.values()) < 25_000_000 / 3
    assert row_counts == {
        **{(0, value, 3): 5000 * len(range(value, 5000, 7)) for value in range(7)},
        **{(key, key % 7, None): 1 for key in range(5000, 5050)},
        **{(key, None, None): 1 for key in [*range(5050, 5099), None]},
    }


def test_key_skewed_on_right_side_is_split_across_partitions(spark):
    spine_df = create_literal_table(spark, [(0,), (0,), (1,), (None,)], "key bigint")
    skewed_df = spark.range(600_000).selectExpr("0L AS key", "id AS value")
    other_df = spark.range(1, 2).selectExpr("id AS key", "id AS other")
    joined_df = joins.spine_left_join(
        spine_df, {"side": skewed_df, "unmatched": other_df}, ["key"]
    )
    stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("value"))
        .collect()
    )
    assert (
        sum(size for _, size, _ in stats)
        == 1_200_002
        > 4 * max(size for _, size, _ in stats)
    )
    assert sum(total or 0 for *_, total in stats) == 600_000 * 599_999


@pytest.mark.parametrize("words", [1, 2**18])
def test_bitmap_splits_rows_without_false_negatives(spark, words):
    df = spark.range(2000).selectExpr("nullif(id, 7) AS key")
    keys_df = df.filter("key IS NULL OR key % 100 = 0")
    bitmap = KeyBitmap(keys_df, ["key"], words)
    candidates = bitmap.maybe_wanted(df).collect()
    assert set(keys_df.collect()) <= set(candidates) and len(candidates) < (
        1000 if words == 1 else 25
    )
    assert_same_rows(candidates + bitmap.never_wanted(df).collect(), df.collect())
    assert_same_rows(
        null_safe_anti_join(df, keys_df, ["key"]).collect(),
        df.subtract(keys_df).collect(),
    )


def test_upsert_splits_skewed_key_in_target_table(spark, hot):
    updates_df = create_literal_table(
        spark, [(1, "changed"), (-1, "added")], "key bigint, text string"
    )
    merged_df = versions.upsert(hot, updates_df, ["key"]).hint("rebalance")
    assert_same_rows(
        merged_df.collect(), hot.filter("key != 1").union(updates_df).collect()
    )
    assert "SortMergeJoin(skew=true)" in get_physical_plan(merged_df)


def test_skew_join_matches_positive_and_negative_zero(spark):
    left_df, right_df = (
        create_literal_table(spark, [(zero,)], "key double") for zero in (0.0, -0.0)
    )
    assert (
        joins.skew_join(
            left_df.repartition(1), right_df.repartition(1), ["key"]
        ).count()
        == 1
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        joins.skew_join(
            spark.range(3), spark.range(3).selectExpr("CAST(id AS int) AS id"), ["id"]
        )


def test_as_of_join_selects_whole_records_without_lookahead(spark):
    rng = random.Random(1)

    def make_row(*values):
        return (
            rng.choice([None, "a", "b", "c"]),
            date(2023, 1, 1) + timedelta(rng.randrange(12)),
            *values,
        )

    spine = [make_row() for _ in range(80)]
    records = [
        make_row(rng.choice([None, 1, 2]), rng.choice([None, "x", "y"]))
        for _ in range(30)
    ]
    histories = {
        "seen": create_literal_table(
            spark, records, "key string, day date, n int, text string"
        )
    }

    def get_latest(key, as_of):
        matches = [
            r[1:] for r in records if key is not None and r[0] == key and r[1] <= as_of
        ]
        return max(
            matches,
            key=lambda r: (r[0], r[1] or 0, r[2] or ""),
            default=(None, None, None),
        )

    timeline = history.build_timeline(histories, "key", "day")
    joined_df = history.as_of_join(
        create_literal_table(spark, spine, "key string, at date"), timeline, "key", "at"
    )
    assert_same_rows(
        joined_df.select("key", "at", "seen.*").collect(),
        [(*r, *get_latest(*r)) for r in spine],
    )
    latest = (
        history.get_latest_records(histories, "key", "day")
        .select("key", "seen.*")
        .collect()
    )
    assert_same_rows(latest, [(key, *get_latest(key, date.max)) for key in "abc"])


def test_upsert_replaces_all_rows_of_a_key_and_keeps_null_keys(spark):
    schema = "key string, version int, text string"
    target_df = create_literal_table(
        spark, [("a", 0, "x"), ("a", 0, "y"), ("b", 0, "z"), (None, 0, "n")], schema
    )
    updates_df = create_literal_table(
        spark,
        [("a", 1, "old"), ("a", 2, None), ("a", None, "zz"), ("c", 1, "new")],
        schema,
    )
    merged_df = versions.upsert(
        target_df,
        versions.deduplicate_by_key(updates_df, ["key"], ["version"]),
        ["key"],
    )
    assert_same_rows(
        merged_df.collect(),
        [("a", 2, None), ("b", 0, "z"), ("c", 1, "new"), (None, 0, "n")],
    )


def make_skewed_values() -> dict[str, list[float]]:
    rng = random.Random(2)
    return {
        "spread": [rng.gauss(0, 1e3) for _ in range(900)],
        "one hot value": [7.0] * 300 + [float(rng.randrange(200)) for _ in range(601)],
        "four": [1.0, 2.0, 3.0, 4.0],
        "single": [-2.5],
    }


@pytest.fixture
def counts(spark):
    rows = [
        (group, value)
        for group, values in make_skewed_values().items()
        for value in [*values, None]
    ]
    return ranking.compute_histogram(
        create_literal_table(spark, rows, "name string, value double"), ["name"]
    )


def test_running_totals_accumulate_across_range_partitions(counts):
    expected = []
    for name, values in make_skewed_values().items():
        pairs = sorted(Counter(values).items(), reverse=True)
        totals = accumulate(count for _, count in pairs)
        expected += [
            (name, value, total, len(values))
            for (value, _), total in zip(pairs, totals)
        ]
    result_df = ranking.with_running_totals(
        counts, ["name"], [F.desc("value")], ["frequency"]
    )
    assert_same_rows(
        result_df.select(
            "name", "value", "frequency_upto", "frequency_total"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    "operator, method",
    [
        (ranking.step_quantiles, "inverted_cdf"),
        (ranking.interpolated_quantiles, "linear"),
    ],
)
def test_quantiles_are_exact(counts, operator, method):
    probabilities = {f"q{k}": Fraction(k, 8) for k in range(1, 9)}
    expected = [
        (
            name,
            *np.quantile(
                values, [float(p) for p in probabilities.values()], method=method
            ).tolist(),
        )
        for name, values in make_skewed_values().items()
    ]
    assert_same_rows(operator(counts, ["name"], probabilities).collect(), expected)


def test_first_n_rows_are_ordered_with_nulls_last(spark):
    df = create_literal_table(
        spark, [("b",), (None,), ("a",), ("a",), ("B",)], "name string"
    ).repartition(3)
    assert ranking.get_first_n_rows(df, 3, ["name"]).collect() == [
        (1, "B"),
        (2, "a"),
        (3, "a"),
    ]
    assert ranking.get_first_n_rows(df, 9, ["name"]).collect()[-1] == (5, None)


def test_connected_components_of_long_chains_stars_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 40)
    rng = random.Random(4)
    nodes = [f"n{number}" for number in rng.sample(range(10**6), 1000)]
    chain = nodes[:600]
    star = nodes[600:950]
    cycle = nodes[950:998]
    pair = ["\uffff", "\U0001f600"]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [
        tuple(pair),
        *rng.sample(edges, 100),
        (nodes[-1], nodes[-1]),
        (None, nodes[-2]),
    ]
    result_df = components.connected_components(
        create_literal_table(spark, edges, "a string, b string")
    )
    expected = [
        (node, min(group), len(group))
        for group in (chain, star, cycle, pair)
        for node in group
    ]
    assert_same_rows(result_df.select("node", "component", "size").collect(), expected)


def test_pairwise_moments_are_stable_with_offsets_outliers_and_constants(
    spark, settings
):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(400, 6))
    values[:, 1] += 1e6 + values[:, 0]
    values[:, 2] = 0.1
    values[rng.random(values.shape) < 0.2] = np.nan
    values[0, :4] = [np.nan, np.nan, np.nan, 1e30]
    values[:, 4] = np.where(np.isnan(values[:, 0]), values[:, 4], 0.7)
    values[:, 5] = np.nan
    rows = [[None if np.isnan(value) else value for value in row] for row in values]
    df = create_literal_table(
        spark, rows, ", ".join(f"c{n} double" for n in range(6))
    ).repartition(5)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        moments_by_pair = {
            (row.a, row.b): row
            for row in moments.compute_pairwise_moments(df, df.columns).collect()
        }

    assert set(moments_by_pair) == {(a, b) for b in range(5) for a in range(b + 1)}
    for (a, b), row in moments_by_pair.items():
        pair = values[:, [a, b]][~np.isnan(values[:, [a, b]]).any(axis=1)]
        x, y = (pair - pair[0] - (pair - pair[0]).mean(axis=0)).T
        assert row.rows == len(pair)
        assert (row.mean_a, row.mean_b) == pytest.approx(pair.mean(axis=0), rel=1e-9)
        assert (row.squares_a, row.squares_b, row.products) == pytest.approx(
            (x @ x, y @ y, x @ y), rel=1e-7, abs=0
        )
