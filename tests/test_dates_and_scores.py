"""Tests for date format inference and score reason codes, using hand-computed synthetic cases."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from lendlake.cli import main
from lendlake.features.jobs import latest_customer_features
from lendlake.models.jobs import customer_risk_scoring
from lendlake.models.scaling import FeatureScaler
from lendlake.models.scorecard import Scorecard
from lendlake.models.scoring import score_with_reasons
from lendlake.plans.datamart import Datamart
from lendlake.plans.freshness import SCORECARD, SCORES_TABLE
from lendlake.profiling.dates import infer_date_formats, parse_date_columns
from lendlake.sources.literals import create_literal_table
from tests.comparing import assert_same_rows
from tests.made_up import write_csv


def test_infers_best_matching_date_format_per_column(spark):
    columns = {
        "day first": ["01/02/2024", "13/2/2024 10:00", "02/30/2024", None],
        "either": ["01/02/2024", "03/04/2024T08", "", "junk"],
        "packed": ["20240229", "2024229", "00000101", "2024-02-30"],
        "a.dotted": ["1.2.0001", "29.02.2023", "٠١.٠٢.٢٠٢٤", "1.2.2024x"],
        "none": ["12", "x", " 2024-01-01", "2024-01-01\n"],
    }
    schema = ", ".join(f"`{name}` string" for name in columns)
    df = create_literal_table(spark, zip(*columns.values()), schema)
    actual = infer_date_formats(
        {"t": df, "empty": df.select("none").limit(0)}
    ).collect()
    expected = [
        (
            "t",
            "day first",
            "dd/MM/yyyy",
            False,
            date(2024, 2, 1),
            date(2024, 2, 13),
            2,
            2,
        ),
        ("t", "either", "MM/dd/yyyy", True, date(2024, 1, 2), date(2024, 3, 4), 2, 2),
        ("t", "packed", "yyyyMMdd", False, date(2024, 2, 29), date(2024, 2, 29), 1, 3),
        ("t", "a.dotted", "dd.MM.yyyy", False, date(1, 2, 1), date(1, 2, 1), 1, 3),
        ("t", "none", None, False, None, None, 0, 4),
        ("empty", "none", None, False, None, None, 0, 0),
    ]
    assert_same_rows(actual, expected)
    parsed = (
        parse_date_columns(df, ["day first", "none"])
        .select("day first", "none")
        .collect()
    )
    assert parsed == [
        (date(2024, 2, 1), None),
        (date(2024, 2, 13), None),
        *[(None, None)] * 2,
    ]


def test_profile_and_audit_commands_infer_date_format(spark, tmp_path, capsys):
    rows = [{"age": "30", "Snapshot_Date": day} for day in ("01/02/2023", "25/12/2023")]
    main(["profile", write_csv(tmp_path / "a.csv", rows)])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|dd/MM/yyyy|false|2023-02-01|2023-12-25|2|0|" in stdout
    main(["audit", f"{tmp_path}/a.csv"])
    assert "|2|2|0|NULL|NULL|0|" in capsys.readouterr().out.replace(" ", "")


def test_reason_codes_are_largest_positive_contributions(spark):
    scalers = [FeatureScaler(name, mean=1.0, std=2.0) for name in "dcba"]
    scalers.append(FeatureScaler("flat", mean=1.0, std=0.0))
    scorecard = Scorecard(-1.0, tuple(zip(scalers, [1.0, 1.0, 2.0, -1.0, 5.0])))
    rows = [("x", 3, 3, 3, -7, 9), ("y", 1, None, 3, 5, None), ("z", -1e38, 1, 1, 1, 1)]
    schema = "customer_id string, d double, c double, b double, a double, flat double"
    expected = [
        ("x", 7.0, 1 / (1 + math.exp(-7)), "a", "b", "c", 0),
        ("y", -1.0, 1 / (1 + math.e), "b", None, None, 2),
        ("z", -5e37, 0.0, None, None, None, 0),
    ]
    assert_same_rows(
        score_with_reasons(
            create_literal_table(spark, rows, schema), scorecard
        ).collect(),
        expected,
    )


def test_scores_all_customers_with_saved_weights(spark, small_dir, empty_dir, tmp_path):
    scores_df = customer_risk_scoring(spark, small_dir, str(tmp_path))
    scorecard = Scorecard.load(spark, f"{tmp_path}/{SCORECARD}")
    features_pdf = (
        latest_customer_features(spark, small_dir).toPandas().set_index("customer_id")
    )
    contributions = [
        w * ((features_pdf[x.name].astype(float) - x.mean) / x.std)
        for x, w in scorecard.terms
    ]
    scores_pdf = scores_df.toPandas().set_index("customer_id").loc[features_pdf.index]
    assert len(scorecard.terms) == 39 and scores_df.count() == len(features_pdf)
    assert np.array(scores_pdf.log_odds) == pytest.approx(
        scorecard.intercept + np.nansum(contributions, 0)
    )
    assert (
        Datamart(spark, tmp_path).origin(SCORES_TABLE)["scorecard"].endswith(SCORECARD)
    )

    empty_scores_df = customer_risk_scoring(spark, empty_dir)
    assert (
        empty_scores_df.dtypes == scores_df.dtypes and empty_scores_df.collect() == []
    )
