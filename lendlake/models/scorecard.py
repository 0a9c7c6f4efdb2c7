"""An interpretable logistic default model, stored as a table of weights and applied in SQL."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.folders import Folder
from lendlake.models.scaling import (
    FeatureScaler,
    build_feature_vector,
    fit_scalers,
    compute_quantile_bounds,
)
from lendlake.plans.freshness import MODEL_METADATA_FILE
from lendlake.sources.literals import create_literal_table

INTERCEPT = "intercept"
SCORECARD_SCHEMA = (
    "term string, low double, high double, mean double, std double, weight double"
)

# L2 regularisation: the objective is mean log loss + REG_PARAM / 2 * sum of squared weights.
REG_PARAM = 0.01

# The default model clips this fraction from each tail of a feature, since implausible counts can
# pass validation. It also shrinks the weights as if PRIOR_LOANS extra loans had shown no effect.
CLIP_TAIL_FRACTION = 0.025
PRIOR_LOANS = 50


@dataclass(frozen=True)
class Scorecard:
    """Log odds of default: the intercept plus a weighted sum of the standardised features."""

    intercept: float
    terms: tuple[tuple[FeatureScaler, float], ...] = ()

    def probability(self) -> Column:
        """Return the probability of default. Never null, as missing features are mean-imputed."""
        contributions = [
            f"{weight!r}D * {scaler.standardised}" for scaler, weight in self.terms
        ]
        return 1 / (
            1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *contributions])))
        )

    def save(self, spark: SparkSession, path: str, lineage: dict | None = None) -> None:
        """Write the weights as a table, with their digest and training data lineage as metadata."""
        terms = [(FeatureScaler(INTERCEPT), self.intercept), *self.terms]
        rows = [(*astuple(scaler), weight) for scaler, weight in terms]
        weights_df = create_literal_table(spark, rows, SCORECARD_SCHEMA)
        weights_df.coalesce(1).write.mode("overwrite").parquet(path)
        metadata = {
            "sha256": sha256(repr(rows).encode()).hexdigest(),
            "fitted_on": lineage,
        }
        Folder(spark, path).write_note(MODEL_METADATA_FILE, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        rows = {row.term: row for row in read_scorecard_table(spark, path).collect()}
        intercept = rows.pop(INTERCEPT).weight
        return cls(
            intercept,
            tuple((FeatureScaler(*row[:-1]), row.weight) for row in rows.values()),
        )


def read_scorecard_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved scorecard: one row per feature and one for the intercept."""
    return spark.read.schema(SCORECARD_SCHEMA).parquet(path)


def count_classes(labelled_df: DataFrame) -> tuple[int, int]:
    """Return the counts of good and bad loans."""
    return tuple(
        labelled_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def fit_scorecard(training_df: DataFrame, features: Sequence[str]) -> Scorecard | None:
    """Fit a regularised scorecard on unclipped features; return ``None`` if a class is missing."""
    if not all(count_classes(training_df)):
        return None
    return _fit_logistic_regression(
        training_df, fit_scalers(training_df, features), REG_PARAM
    )


def fit_default_model(training_df: DataFrame, features: Sequence[str]) -> Scorecard:
    """Fit a scorecard for new loans that is robust to outliers and small training sets.

    If either class is missing, return an intercept-only model that predicts the smoothed bad rate.
    """
    num_good, num_bad = count_classes(training_df)
    if not (num_good and num_bad):
        return Scorecard(math.log((num_bad + 0.5) / (num_good + 0.5)))
    scalers = fit_scalers(
        training_df,
        features,
        compute_quantile_bounds(training_df, features, CLIP_TAIL_FRACTION),
    )
    return _fit_logistic_regression(
        training_df, scalers, REG_PARAM + PRIOR_LOANS / (num_good + num_bad)
    )


def _fit_logistic_regression(
    training_df: DataFrame, scalers: Sequence[FeatureScaler], reg_param: float
) -> Scorecard:
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=500
    )
    model = estimator.fit(
        training_df.select(build_feature_vector(scalers).alias("features"), "label")
    )
    return Scorecard(
        model.intercept, tuple(zip(scalers, model.coefficients.toArray().tolist()))
    )
