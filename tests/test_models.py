"""Tests for the models against NumPy reference implementations and on held-out data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendlake.duckdb_sql import build_statement
from lendlake.models import behaviour, jobs, scorecard, search, unusual
from lendlake.months import month_starts
from lendlake.plans.gold import NUMERIC_FEATURES
from lendlake.plans.layers import Layers
from lendlake.sources.feeds import ATTRIBUTES, FINANCIALS, WEB_FEATURES
from lendlake.sources.literals import create_literal_table
from lendlake.sources.snapshots import SnapshotStore
from tests.comparing import run_sql

FEATURES = list(NUMERIC_FEATURES)


def query_to_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    relation = run_sql(data_dir, build_statement(query_name))
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def auc(scores, labels) -> float:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def fit_newton_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    design = np.c_[np.ones(len(labels)), features]
    ridge = np.diag([0] + [penalty] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * (p * (1 - p))) @ design / len(labels) + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (p - labels) / len(labels) + ridge @ weights
        )
    return weights


def best_k_means_cost(points: np.ndarray, k: int = 5, n_init: int = 150) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            sq_dists = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.r_[
                centres, points[[rng.choice(len(points), p=sq_dists / sq_dists.sum())]]
            ]
        for _ in range(30):
            sq_dists = ((points[:, None] - centres) ** 2).sum(axis=2)
            centres = np.array(
                [
                    points[sq_dists.argmin(axis=1) == n].mean(axis=0)
                    for n in set(sq_dists.argmin(axis=1))
                ]
            )
        costs.append(sq_dists.min(axis=1).sum())
    return min(costs)


def activity(spark, points: list[list]):
    schema = ", ".join(
        ["customer_id string", *[f"{name} int" for name in WEB_FEATURES]]
    )
    return create_literal_table(
        spark, [(f"c{n}", *point) for n, point in enumerate(points)], schema
    )


def test_single_class_has_no_scorecard_but_default_model_still_scores(spark):
    train_df = create_literal_table(
        spark, [(0, 1.0), (0, None), (0, 3.0)], "label int, x double"
    )
    assert scorecard.fit_scorecard(train_df, ["x"]) is None
    assert train_df.select(
        scorecard.fit_default_model(train_df, ["x"]).probability()
    ).first()[0] == pytest.approx(0.125)


def test_default_model_is_independent_of_partitioning(spark):
    train_df = spark.range(20_000).selectExpr(
        "CAST(hash(id) % 1000 AS double) AS x",
        "CAST(hash(id) % 1000 + hash(-id) % 900 > 0 AS int) AS label",
    )
    first, second = (
        scorecard.fit_default_model(train_df.repartition(n), ["x"]).terms[0]
        for n in (1, 7)
    )
    assert (first[0].low, first[0].high) == (second[0].low, second[0].high)
    assert first[1] == pytest.approx(second[1], abs=1e-9)


def test_walk_forward_folds_train_only_on_matured_labels(spark):
    loans = [
        (month.replace(day=9), label)
        for month in month_starts("2023-01-01", "2023-10-01")
        for label in (0, 1)
    ]
    folds = search.build_walk_forward_folds(
        create_literal_table(spark, loans, "loan_start_date date, label int"), 3, 2
    )
    assert folds == [
        search.Fold((date(2023, 1, 1),), (date(2023, 7, 1), date(2023, 8, 1))),
        search.Fold(
            tuple(month_starts("2023-01-01", "2023-03-01")),
            (date(2023, 9, 1), date(2023, 10, 1)),
        ),
    ]


def test_model_search_beats_baseline_after_snapshot_write(spark, medium_dir, tmp_path):
    snapshot_df = create_literal_table(
        spark, [(1, date(2023, 1, 1))], "n int, snapshot_date date"
    )
    SnapshotStore(spark, tmp_path, "n int").replace(snapshot_df, [date(2023, 1, 1)])
    report = jobs.default_model_search(spark, medium_dir).orderBy("position").collect()
    (baseline,) = [row for row in report if row.feature_set == "rate_only"]
    assert [row.chosen for row in report] == [True] + [False] * (
        len(search.CANDIDATES) - 1
    )
    assert {row.folds for row in report} == {3}
    assert (
        report[0].mean_auc
        == max(row.mean_auc for row in report)
        > baseline.mean_auc
        > 0.6
    )


@pytest.mark.parametrize("distinct, used", [(1, 1), (3, 3), (5, 5), (6, 5)])
def test_all_segments_are_used_when_there_are_enough_distinct_points(
    spark, distinct, used
):
    points = (
        [[0] * 20] * 200
        + [[10**n] * 20 for n in range(1, distinct)]
        + [[None] + [1] * 19]
    )
    members = behaviour.segment_customers(activity(spark, points)).members.collect()
    assert len(members) == len(points) - 1
    assert {row.segment for row in members} == set(range(used))


@pytest.mark.parametrize(
    "points", [[[1] * 20], [[7] * 20] * 3, [[1] * 20, [None] + [2] * 19]]
)
def test_pca_returns_no_components_for_zero_variance(spark, points):
    assert behaviour.compute_principal_components(activity(spark, points)).count() == 0


def test_salary_inconsistent_with_income_is_flagged_as_anomaly(spark, medium_dir):
    """Inject synthetic salaries that are plausible alone but a fifth of what income implies."""
    layers = Layers(spark, medium_dir)
    is_injected = (F.abs(F.hash("customer_id")) % 40 == 0) & F.col(
        "annual_income"
    ).between(50_000, 200_000)
    financials_df = layers.silver(FINANCIALS).withColumn(
        "planted", F.coalesce(is_injected, F.lit(False))
    )
    salary = F.col("monthly_inhand_salary")
    financials_df = financials_df.withColumn(
        "monthly_inhand_salary", F.when(is_injected, salary / 5).otherwise(salary)
    )
    labels_df = (
        financials_df.dropna(subset="customer_id")
        .groupBy("customer_id", "snapshot_date")
        .agg(F.max("planted").alias("planted"))
    )
    scores_pdf = unusual.score_profile_anomalies(
        financials_df, layers.silver(ATTRIBUTES)
    ).toPandas()
    pdf = labels_df.toPandas().merge(scores_pdf, validate="1:1")

    assert len(pdf) == len(scores_pdf) == labels_df.count()
    assert pdf.score.notna().all()
    assert auc(pdf.score, pdf.planted.astype(int)) > 0.98
    assert (
        pdf[pdf.planted].is_unusual.mean()
        > 0.9
        > 0.03
        > pdf[~pdf.planted].is_unusual.mean()
    )
    assert (
        pdf[pdf.planted]
        .column_name.isin(["annual_income", "monthly_inhand_salary"])
        .mean()
        > 0.9
    )


@pytest.mark.parametrize(
    "name",
    [
        "default_scores",
        "default_model_search",
        "clickstream_segments",
        "clickstream_components",
        "unusual_profile_scores",
    ],
)
def test_edge_case_rows_produce_finite_values(spark, odd_dir, name):
    rows = getattr(jobs, name)(spark, odd_dir).collect()
    assert all(
        np.isfinite(value) for row in rows for value in row if isinstance(value, float)
    )


def test_empty_input_produces_no_model(spark, empty_dir):
    for job in (
        jobs.default_scorecard_fit,
        jobs.default_scores,
        jobs.clickstream_segments,
        jobs.clickstream_components,
        jobs.unusual_profile_scores,
    ):
        assert job(spark, empty_dir).collect() == []
    assert not any(
        row.chosen for row in jobs.default_model_search(spark, empty_dir).collect()
    )
