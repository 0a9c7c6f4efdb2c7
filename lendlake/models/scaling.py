"""Standardise features using statistics computed from the training data only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.rows import cells, quoted

Bounds = Mapping[str, tuple[float, float]]

# Each bin is about one percent wide.
BINS_PER_LOG_UNIT = 100


@dataclass(frozen=True)
class FeatureScaler:
    """A feature's optional clipping bounds, and its mean and standard deviation after clipping."""

    name: str
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    std: float | None = None

    @property
    def clipped(self) -> str:
        """SQL expression that clips the value to its bounds, preserving nulls."""
        value = f"CAST({quoted(self.name)} AS double)"
        if self.low is None:
            return value
        return f"IF({value} IS NULL, NULL, least(greatest({value}, {self.low!r}D), {self.high!r}D))"

    @property
    def standardised(self) -> str:
        """SQL expression for the z-score; 0 for nulls and zero-variance features."""
        if not self.std:
            return "0D"
        return f"coalesce(({self.clipped} - {self.mean!r}D) / {self.std!r}D, 0D)"


def signed_log(value: Column) -> Column:
    """Apply a monotonic log transform that is also defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value.cast("double")))


def compute_quantile_bounds(
    df: DataFrame, features: Sequence[str], tail_fraction: float
) -> Bounds:
    """Approximate the bounds that clip ``tail_fraction`` from each end, omitting all-null features.

    Uses a log-scale histogram with fewer than 20,000 bins. Unlike a quantile sketch, this gives
    the same bounds regardless of partitioning.
    """
    bin_index = F.floor(signed_log(F.col("value")) * BINS_PER_LOG_UNIT)
    feature_window = Window.partitionBy("column_name")
    cdf = F.sum("rows").over(feature_window.orderBy("step")) / F.sum("rows").over(
        feature_window
    )
    bounds_df = (
        cells(df, features, dtype="double")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", bin_index.alias("step"))
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("reached", cdf)
        .groupBy("column_name")
        .agg(
            F.min(F.when(F.col("reached") >= tail_fraction, F.col("low"))),
            F.min(F.when(F.col("reached") >= 1 - tail_fraction, F.col("high"))),
        )
    )
    return {name: (low, high) for name, low, high in bounds_df.collect()}


def fit_scalers(
    df: DataFrame, features: Sequence[str], bounds: Bounds | None = None
) -> list[FeatureScaler]:
    """Fit each feature's mean and population stddev on non-null values clipped to ``bounds``."""
    scalers = [FeatureScaler(name, *(bounds or {}).get(name, ())) for name in features]
    clipped_df = df.selectExpr(
        *[f"{scaler.clipped} AS {quoted(scaler.name)}" for scaler in scalers]
    )
    moments_df = (
        cells(clipped_df, dtype="double")
        .groupBy("column_name")
        .agg(F.avg("value"), F.stddev_pop("value"))
    )
    stats = {
        name: {"mean": mean, "std": std} for name, mean, std in moments_df.collect()
    }
    return [replace(scaler, **stats.get(scaler.name, {})) for scaler in scalers]


def build_feature_vector(scalers: Sequence[FeatureScaler]) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(scaler.standardised for scaler in scalers)})")
    )
