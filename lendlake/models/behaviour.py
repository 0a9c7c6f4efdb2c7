"""Customer segmentation and principal component analysis of the opaque web-activity features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendlake.operators.moments import compute_covariance_matrix
from lendlake.runtime import materialize, run_concurrently
from lendlake.sources.feeds import CUSTOMER_ID, WEB_FEATURES
from lendlake.sources.literals import create_literal_table

Point = Sequence[float]

CENTRES_SCHEMA = "segment int, customers bigint, " + ", ".join(
    f"{n} double" for n in WEB_FEATURES
)
COMPONENTS_SCHEMA = "component int, feature string, loading double, variance double, variance_share double"


@dataclass(frozen=True)
class Segmentation:
    """Cluster centres, and each customer's ``segment`` and ``distance`` to its centre."""

    members: DataFrame
    centres: DataFrame


def compute_customer_means(clickstream_df: DataFrame) -> DataFrame:
    """Average each feature per customer, dropping customers with an all-null feature."""
    means = [F.expr(f"avg({name}) AS {name}") for name in WEB_FEATURES]
    return clickstream_df.groupBy(CUSTOMER_ID).agg(*means).dropna()


def segment_customers(
    clickstream_df: DataFrame, num_segments: int = 5, restarts: int = 6
) -> Segmentation:
    """Cluster customers with k-means, keeping the best of several restarts.

    Empty clusters are reseeded with the point farthest from its nearest centre, as long as that
    distance is positive. The reported centres are the exact means of the members.
    """
    points_df = materialize(compute_customer_means(clickstream_df))
    clusters = _summarise_segments(
        points_df, _fit_best_centres(points_df, num_segments, restarts)
    )
    while (
        0 < len(clusters) < num_segments and max(row.widest_gap for row in clusters) > 0
    ):
        seeds = [row.seed for row in clusters]
        farthest_point = (
            _assign_segments(points_df, seeds)
            .orderBy(F.desc("gap"), CUSTOMER_ID)
            .first()
        )
        clusters = _summarise_segments(
            points_df, [*seeds, [farthest_point[name] for name in WEB_FEATURES]]
        )

    squared_distance = F.get(
        _squared_distances([row.centre for row in clusters]), "segment"
    )
    members_df = _assign_segments(points_df, [row.seed for row in clusters]).select(
        CUSTOMER_ID, "segment", F.sqrt(squared_distance).alias("distance")
    )
    centres = [
        (segment, row.customers, *row.centre) for segment, row in enumerate(clusters)
    ]
    return Segmentation(
        members_df,
        create_literal_table(points_df.sparkSession, centres, CENTRES_SCHEMA),
    )


def compute_principal_components(
    df: DataFrame, features: Sequence[str] = WEB_FEATURES, num_components: int = 3
) -> DataFrame:
    """Run PCA on centred, unscaled features, using only rows with no missing values.

    The covariance matrix is computed in one distributed pass; only that small matrix is decomposed
    on the driver. Each component is signed so that its largest-magnitude loading is positive.
    """
    _, _, covariance = compute_covariance_matrix(df, features)
    total_variance, rows = np.trace(covariance), []
    if total_variance > 0:
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for component in range(1, num_components + 1):
            variance, eigenvector = (
                max(eigenvalues[-component], 0.0),
                eigenvectors[:, -component],
            )
            loadings = eigenvector * np.sign(max(eigenvector, key=abs))
            rows += [
                (component, feature, loading, variance, variance / total_variance)
                for feature, loading in zip(features, loadings)
            ]
    return create_literal_table(df.sparkSession, rows, COMPONENTS_SCHEMA)


def _fit_best_centres(
    points_df: DataFrame, num_segments: int, restarts: int
) -> list[Point]:
    """Return the centres of the lowest-cost k-means run. Runs are concurrent and share a cache."""
    vectors_df = points_df.select(
        array_to_vector(F.array(*WEB_FEATURES)).alias("features")
    ).persist()

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(vectors_df)

    try:
        if vectors_df.count() == 0:
            return []
        models = run_concurrently(points_df.sparkSession, fit, range(restarts))
    finally:
        vectors_df.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _squared_distances(centres: Sequence[Point]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(WEB_FEATURES, centre)
        )
        for centre in centres
    ]
    return F.expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")


def _assign_segments(points_df: DataFrame, seeds: Sequence[Point]) -> DataFrame:
    """Add the index of the nearest seed as ``segment``, and its squared distance as ``gap``."""
    return (
        points_df.withColumn("gaps", _squared_distances(seeds))
        .withColumn("gap", F.array_min("gaps"))
        .withColumn("segment", (F.array_position("gaps", F.col("gap")) - 1).cast("int"))
    )


def _summarise_segments(points_df: DataFrame, seeds: Sequence[Point]) -> list[Row]:
    """Return one summary row per non-empty segment, in seed order."""
    means = ", ".join(f"avg({name})" for name in WEB_FEATURES)
    summary_df = (
        _assign_segments(points_df, seeds)
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.expr(f"array({means}) AS centre"),
            F.max("gap").alias("widest_gap"),
        )
    )
    return [
        Row(seed=seeds[row.segment], **row.asDict())
        for row in sorted(summary_df.collect())
    ]
