"""Apply a scorecard to customers (with reason codes) and to loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.models.scorecard import Scorecard
from lendlake.operators.rows import quoted
from lendlake.sources.feeds import CUSTOMER_ID

MAX_REASONS = 3


def score_with_reasons(features_df: DataFrame, model: Scorecard) -> DataFrame:
    """Score each customer and list the features with the largest positive contributions.

    Ties are broken by feature name, ascending. Missing features are mean-imputed and never
    reported as reasons. Requires no shuffle.
    """
    terms = sorted(model.terms, key=lambda term: term[0].name)
    contributions = ", ".join(
        f"{weight!r}D * {scaler.standardised}" for scaler, weight in terms
    )
    null_flags = [f"int({quoted(scaler.name)} IS NULL)" for scaler, _ in terms]
    scored_df = features_df.selectExpr(
        CUSTOMER_ID,
        f"explode(array(CAST(array({contributions}) AS array<double>))) AS shares",
        f"{' + '.join(['0', *null_flags])} AS missing_features",
    )
    feature_names = F.lit([scaler.name for scaler, _ in terms]).cast("array<string>")
    positive_contributions = F.zip_with(
        "shares",
        feature_names,
        lambda x, name: F.when(x > 0, F.struct(-x, name.alias("name"))),
    )
    return scored_df.withColumns(
        {
            "log_odds": F.aggregate(
                "shares", F.lit(model.intercept), lambda acc, x: acc + x
            ),
            "reasons": F.sort_array(F.array_compact(positive_contributions))["name"],
        }
    ).selectExpr(
        CUSTOMER_ID,
        "log_odds",
        "1 / (1 + exp(-log_odds)) AS default_probability",
        *[f"get(reasons, {n}) AS reason_{n + 1}" for n in range(MAX_REASONS)],
        "missing_features",
    )


def score_out_of_time_loans(
    loans_df: DataFrame, model: Scorecard, cutoff: date
) -> DataFrame:
    """Return the probability of default for labelled loans that started on or after ``cutoff``."""
    probability = model.probability().alias("default_probability")
    out_of_time_df = loans_df.filter(F.col("loan_start_date") >= cutoff)
    return out_of_time_df.select("loan_id", CUSTOMER_ID, "label", probability)
