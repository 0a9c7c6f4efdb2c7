"""Tests for the physical plan properties that keep jobs efficient at scale."""

from __future__ import annotations

import re

import pytest

from lendlake.catalog import discover_jobs
from lendlake.credit import jobs as credit
from lendlake.features.jobs import load_training_table
from lendlake.plans.layers import Layers
from lendlake.sources.feeds import ALL_FEEDS
from tests.tables import get_physical_plan

LAZY_JOBS = [
    "bad_rate_by_segment",
    "cast_loss_report",
    "clickstream_schema_drift",
    "clickstream_trailing_means",
    "delinquency_spells",
    "duplicate_key_report",
    "financial_rule_failures",
    "gold_join_coverage",
    "label_definition_grid",
    "loan_arrears_reconciliation",
    "loan_panel_integrity",
    "portfolio_at_risk",
    "roll_rates",
    "stage_row_audit",
    "vintage_curves",
]


@pytest.fixture
def layers(spark, small_dir):
    return Layers(spark, small_dir)


@pytest.mark.parametrize("feed", ALL_FEEDS, ids=lambda feed: feed.name)
def test_silver_uses_single_codegen_stage_within_jit_limit(layers, capsys, feed):
    silver_df = layers.silver(feed)
    assert "Exchange" not in get_physical_plan(silver_df)
    silver_df.explain("codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(max_method_size) < 8000


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_jobs_avoid_python_udfs_and_nested_loop_joins(spark, small_dir, name):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop",
        get_physical_plan(discover_jobs()[name](spark, small_dir)),
    )


def test_gold_broadcasts_only_fixed_size_bitmap(layers, many_tasks):
    assert "Broadcast" not in get_physical_plan(layers.feature_store())
    joins = re.findall(
        r"Broadcast\w*Join.*", get_physical_plan(load_training_table(layers))
    )
    assert all("_bitmap_word" in join for join in joins)


def test_roll_rates_prunes_unused_columns(spark, small_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(credit.roll_rates(spark, small_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [
        "loan_id",
        "due_amt",
        "overdue_amt",
        "snapshot_date",
    ]


def test_top_overdue_customers_applies_limit_before_final_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_physical_plan(credit.top_overdue_customers(spark, small_dir)),
    )
