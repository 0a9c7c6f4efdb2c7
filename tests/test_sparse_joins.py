"""Tests that unmatched spine rows bypass the shuffle and still appear in the join result."""

from __future__ import annotations

import pytest

from lendlake.features.jobs import feature_correlations
from lendlake.operators import joins
from lendlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS
from tests import made_up, marts
from tests.comparing import assert_same_rows


@pytest.fixture
def shuffled(monkeypatch, many_tasks):
    """Record each shuffle join's left row count, with the bypass enabled even for small tables."""
    original_join = joins._grouped_left_join
    row_counts = []

    def join_spy(left_df, *args):
        row_counts.append(left_df.count())
        return original_join(left_df, *args)

    monkeypatch.setattr(joins, "BYPASSED_ROWS", 1, raising=False)
    monkeypatch.setattr(joins, "_grouped_left_join", join_spy)
    return row_counts


@pytest.mark.parametrize("tile_rows", [joins.TILE_ROWS, 3], ids=["ordinary", "crowded"])
def test_unmatched_rows_bypass_shuffle(spark, shuffled, monkeypatch, tile_rows):
    monkeypatch.setattr(joins, "TILE_ROWS", tile_rows)
    spine_df = spark.range(3000).selectExpr("id AS own", "nullif(id % 2000, 7) AS key")
    a = spark.range(120).selectExpr(
        "nullif(id % 100, 7) AS key", "string(id) AS `a.text`"
    )
    b = spark.range(50, 150).selectExpr("id AS key", "array(id) AS b")
    joined_df = joins.spine_left_join(spine_df, {"a": a, "b": b}, ["key"])
    expected_df = spine_df.join(a, "key", "left").join(b, "key", "left")
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(map(str, joined_df.collect())) == sorted(
        map(str, expected_df.collect())
    )
    assert 0 < max(shuffled) < 750


def test_sparse_join_matches_keys_of_different_types(spark, shuffled):
    spine_df = spark.range(1000).selectExpr("id AS key")
    right_df = spark.range(50).selectExpr("int(id) AS key", "id AS value")
    joined_df = joins.spine_left_join(spine_df, {"side": right_df}, ["key"])
    assert_same_rows(
        joined_df.collect(), spine_df.join(right_df, "key", "left").collect()
    )


def test_correlations_include_rows_that_bypass_shuffle(spark, shuffled, tmp_path):
    # The customer records are synthetic.
    feeds = {
        "raw_clickstream": [
            marts.row(CLICKSTREAM, n, fe_2=str(-n)) for n in range(1, 201)
        ],
        "raw_attributes": [
            marts.row(ATTRIBUTES, n, age=str(20 + n)) for n in range(1, 21)
        ],
        "raw_financials": [marts.row(FINANCIALS, n) for n in range(11, 31)],
    }
    rows = feature_correlations(spark, made_up.write_tables(tmp_path, feeds)).collect()
    pairs = {
        (row.feature_a, row.feature_b): (row.pair_rows, row.correlation) for row in rows
    }
    assert pairs["fe_1", "fe_2"] == (200, pytest.approx(-1))
    assert pairs["age", "fe_1"] == (20, pytest.approx(1))
    assert pairs["age", "annual_income"] == (10, None)
    assert 30 <= max(shuffled) < 100
