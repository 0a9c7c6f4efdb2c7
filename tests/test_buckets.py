"""Tests for silver tables bucketed by customer. All data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lendlake.operators import joins
from lendlake.plans import backfill
from lendlake.plans.bronze import bronze_ingest
from lendlake.plans.datamart import Datamart
from lendlake.plans.feature_joins import join_bucketed_features
from lendlake.plans.landing import append_to_bronze
from lendlake.runtime import run_concurrently
from lendlake.sources.feeds import CLICKSTREAM, FEATURE_FEEDS, FINANCIALS
from tests import made_up
from tests.marts import (
    FEB,
    JAN,
    MONTHS,
    assert_consistent_with_bronze,
    feeds,
    row,
    stop,
)
from tests.tables import feed_rows, get_physical_plan


@pytest.fixture
def bucketed(spark, tmp_path):
    def build_mart(extra_clicks: list[dict], extra_financials: list[dict]) -> Datamart:
        tables = feeds(range(1, 50))
        mart = Datamart(spark, tmp_path / "a mart")
        tables["raw_clickstream"] += extra_clicks
        tables["raw_financials"] += extra_financials
        input_dir = made_up.write_tables(tmp_path / "in", tables)
        mart.use_buckets(4)
        paths = {feed: f"{input_dir}/raw_{feed.name}.parquet" for feed in FEATURE_FEEDS}
        run_concurrently(
            spark,
            lambda feed: backfill.build_bronze_and_silver(
                mart, feed, paths[feed], MONTHS
            ),
            paths,
        )
        return mart

    return build_mart


def test_unskewed_join_avoids_shuffle_and_hot_key_detection(
    spark, bucketed, monkeypatch
):
    mart = bucketed(
        [row(CLICKSTREAM, x) for x in (1, 1, None, 99)], [row(FINANCIALS, 1)] * 3
    )
    with monkeypatch.context() as patch:
        patch.setattr(joins, "_crowded_keys", stop)
        plan = get_physical_plan(join_bucketed_features(mart, MONTHS))
        backfill.build_features(mart, MONTHS)
    assert "SortMergeJoin" in plan and "Exchange" not in plan

    batch_df = bronze_ingest(
        feed_rows(spark, FINANCIALS, [row(FINANCIALS, 99)]), MONTHS
    )
    append_to_bronze(mart, FINANCIALS, batch_df, MONTHS, "more")
    backfill.update_silver(mart, FINANCIALS)
    assert join_bucketed_features(mart, MONTHS) is None
    assert mart.silver(FINANCIALS).compact() == [JAN]
    assert "Exchange" not in get_physical_plan(join_bucketed_features(mart, MONTHS))
    backfill.build_features(mart, [JAN])
    assert_consistent_with_bronze(mart)


def test_hot_keys_are_joined_separately_with_same_result(bucketed):
    hot_key_rows = [row(CLICKSTREAM, 7)] * 300 + [row(CLICKSTREAM, None, FEB)] * 200
    mart = bucketed(
        hot_key_rows, [row(FINANCIALS, 7), *[row(FINANCIALS, 8, FEB)] * 150]
    )
    hot_key_counts = mart.frequent_customers(CLICKSTREAM).read().collect()
    assert set(hot_key_counts) == {("CUS_7", JAN, 301), (None, FEB, 200)}
    assert (
        len(
            re.findall(
                "Bucketed: true",
                get_physical_plan(join_bucketed_features(mart, MONTHS)),
            )
        )
        == 6
    )
    backfill.build_features(mart, MONTHS)
    assert_consistent_with_bronze(mart)


def test_hot_key_on_both_sides_is_spread_across_partitions(bucketed, many_tasks):
    mart = bucketed([row(CLICKSTREAM, 700)] * 5000, [row(FINANCIALS, 700)] * 5000)
    counts_df = (
        join_bucketed_features(mart, [JAN]).groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for _, size in counts_df.collect()]
    assert sum(sizes) == 5000 * 5000 + 49 and max(sizes) < sum(sizes) / 3
