"""Score customer financial profiles for multivariate anomalies.

Normal profiles are modelled as a multivariate Gaussian on a log scale. A row's score is its
Mahalanobis distance normalized for the number of non-null values. It is near 1 for a typical row,
and high if individually common values are inconsistent with each other, such as a salary that does
not match the income or a credit history longer than the age allows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.features.point_in_time import with_known
from lendlake.models.scaling import FeatureScaler, compute_quantile_bounds, signed_log
from lendlake.operators.moments import compute_pairwise_moments
from lendlake.operators.versions import deduplicate_by_key
from lendlake.plans.silver import CLEANING_SPECS
from lendlake.runtime import materialize
from lendlake.sources.feeds import (
    ATTRIBUTES,
    CUSTOMER_ID,
    CUSTOMER_MONTH_KEY,
    FINANCIALS,
    SNAPSHOT_DATE,
)

# Pickle the model by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_COLUMNS = (
    *[
        field.name
        for field in CLEANING_SPECS[FINANCIALS].fields
        if field.dtype in ("int", "float")
    ],
    "age",
)

# Log values are clipped at FENCE times the width of their central 80% range beyond that range, so
# one extreme count weighs about as much as one inconsistency and does not distort the fit.
CENTRAL_TAIL, FENCE = 0.1, 1.5

# Rows scoring above this threshold are excluded from the second fit and flagged in the result.
ANOMALY_THRESHOLD = 2.0

# Keeps the covariance matrix invertible when columns are constant or perfectly collinear.
RIDGE = 1e-4


@dataclass(frozen=True)
class GaussianModel:
    """A multivariate Gaussian defined by its mean and precision (inverse covariance) matrix."""

    columns: tuple[str, ...]
    mean: np.ndarray
    precision: np.ndarray

    def verdict(self) -> Column:
        """Return a struct column with each row's anomaly ``score`` and its explanation.

        ``worst`` is the index of the most anomalous column, and ``expected`` its conditional mean.
        """

        @F.pandas_udf("score double, worst bigint, expected double")
        def score_batch(batch: pd.DataFrame) -> pd.DataFrame:
            return self._judge(batch.to_numpy(dtype=float, na_value=np.nan))

        return score_batch(F.struct(*self.columns))

    def _judge(self, values: np.ndarray) -> pd.DataFrame:
        deviations = self._fill_in(values - self.mean)
        weighted_deviations = deviations @ self.precision
        precision_diag = np.diag(self.precision)
        squared_distance = np.maximum((weighted_deviations * deviations).sum(axis=1), 0)
        observed_counts = np.maximum((~np.isnan(values)).sum(axis=1), 1)
        worst_index = (np.abs(weighted_deviations) / np.sqrt(precision_diag)).argmax(
            axis=1
        )
        expected = self.mean + deviations - weighted_deviations / precision_diag
        return pd.DataFrame(
            {
                "score": np.sqrt(squared_distance / observed_counts),
                "worst": worst_index,
                "expected": expected[np.arange(len(values)), worst_index],
            }
        )

    def _fill_in(self, deviations: np.ndarray) -> np.ndarray:
        """Impute missing values in place with their conditional means, which add no distance."""
        is_missing = np.isnan(deviations)
        patterns = is_missing @ (1 << np.arange(len(self.columns)))
        for pattern in np.unique(patterns[patterns > 0]):
            rows = np.flatnonzero(patterns == pattern)
            missing = is_missing[rows[0]]
            rhs = (
                self.precision[np.ix_(missing, ~missing)]
                @ deviations[np.ix_(rows, ~missing)].T
            )
            predicted = -np.linalg.solve(self.precision[np.ix_(missing, missing)], rhs)
            deviations[np.ix_(rows, missing)] = predicted.T
        return deviations


def score_profile_anomalies(financials: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the anomaly ``score`` and most anomalous value for each customer and month.

    Uses the latest age as of the snapshot date. Duplicate customer-months keep the highest score.
    """
    identified = financials.where(F.col(CUSTOMER_ID).isNotNull())
    profiles = with_known(identified, {ATTRIBUTES: attributes}, SNAPSHOT_DATE)
    profiles, feature_names = _with_log_features(
        materialize(profiles.select(*CUSTOMER_MONTH_KEY, *PROFILE_COLUMNS))
    )
    log_columns = [f"log_{name}" for name in feature_names]
    initial_model = _fit_gaussian(profiles, log_columns)
    model = _fit_gaussian(
        profiles.where(initial_model.verdict()["score"] <= ANOMALY_THRESHOLD),
        log_columns,
    )

    worst_index = F.col("verdict.worst")
    scored = profiles.withColumn("verdict", model.verdict()).select(
        *CUSTOMER_MONTH_KEY,
        "verdict.score",
        (F.col("verdict.score") > ANOMALY_THRESHOLD).alias("is_unusual"),
        F.lit(feature_names)[worst_index].alias("column_name"),
        F.array(*[F.col(name).cast("double") for name in feature_names])[
            worst_index
        ].alias("value"),
        F.expr(
            "signum(verdict.expected) * expm1(abs(verdict.expected)) AS expected_value"
        ),
    )
    return deduplicate_by_key(scored, CUSTOMER_MONTH_KEY, ["score"])


def _with_log_features(profiles: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add a clipped ``log_<name>`` per profile column, and list the columns that have values."""
    log_features = {f"log_{name}": signed_log(F.col(name)) for name in PROFILE_COLUMNS}
    profiles = profiles.withColumns(log_features)
    bounds = compute_quantile_bounds(profiles, list(log_features), CENTRAL_TAIL)
    clipped = {
        name: F.expr(
            FeatureScaler(
                name, low - FENCE * (high - low), high + FENCE * (high - low)
            ).clipped
        )
        for name, (low, high) in bounds.items()
        if high > low
    }
    feature_names = [name for name in PROFILE_COLUMNS if f"log_{name}" in bounds]
    return profiles.withColumns(clipped), feature_names or list(PROFILE_COLUMNS)


def _fit_gaussian(profiles: DataFrame, columns: Sequence[str]) -> GaussianModel:
    """Fit a multivariate Gaussian from pairwise-complete observations.

    Pairwise correlations may not be positive semidefinite, so negative eigenvalues are set to zero.
    The ridge penalty starts at about 1 for an empty column and decays smoothly with its row count.
    """
    n_cols = len(columns)
    counts = np.zeros(n_cols)
    mean = np.zeros(n_cols)
    stddev = np.zeros(n_cols)
    correlation = np.eye(n_cols)
    for pair in compute_pairwise_moments(profiles, columns).collect():
        if pair.a == pair.b:
            counts[pair.a], mean[pair.a] = pair.rows, pair.mean_a
            stddev[pair.a] = np.sqrt(max(pair.squares_a, 0) / max(pair.rows - 1, 1))
        elif min(pair.squares_a, pair.squares_b) > 0:
            pearson_r = pair.products / np.sqrt(pair.squares_a * pair.squares_b)
            correlation[pair.a, pair.b] = correlation[pair.b, pair.a] = pearson_r
    eigvals, eigvecs = np.linalg.eigh(correlation)
    covariance = (
        (eigvecs * np.maximum(eigvals, 0)) @ eigvecs.T * np.outer(stddev, stddev)
    )
    ridge = RIDGE + (n_cols / (n_cols + counts)) ** 2
    return GaussianModel(
        tuple(columns), mean, np.linalg.inv(covariance + np.diag(ridge))
    )
