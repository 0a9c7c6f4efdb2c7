"""Compare default models by walk-forward validation: train on past loans, test on later ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.credit.panel import vintage
from lendlake.features.strength import compute_auc_and_ks
from lendlake.models.scaling import (
    build_feature_vector,
    fit_scalers,
    compute_quantile_bounds,
)
from lendlake.models.scorecard import CLIP_TAIL_FRACTION
from lendlake.months import shift_month
from lendlake.operators.rows import union_all
from lendlake.plans.gold import LABEL_MOB, NUMERIC_FEATURES
from lendlake.runtime import materialize, resolve_output_folder, run_concurrently
from lendlake.sources.feeds import WEB_FEATURES
from lendlake.sources.literals import create_literal_table

FEATURE_SETS = {
    "rate_only": ("interest_rate",),
    "profile": tuple(name for name in NUMERIC_FEATURES if name not in WEB_FEATURES),
    "profile_and_web": NUMERIC_FEATURES,
}

MODEL_FAMILIES = {
    "logistic": partial(LogisticRegression, standardization=False, tol=1e-4),
    "random_forest": partial(
        RandomForestClassifier, numTrees=30, minInstancesPerNode=10, seed=1
    ),
}


@dataclass(frozen=True)
class Candidate:
    """A model family, feature set and hyperparameters to evaluate."""

    family: str
    feature_set: str
    settings: Mapping[str, float]

    def fit(self, training_df: DataFrame) -> Model:
        """Fit the model. The input needs ``label`` and a vector column named after the feature set."""
        return MODEL_FAMILIES[self.family](
            featuresCol=self.feature_set, **self.settings
        ).fit(training_df)


# The first candidate is the baseline: it uses only the interest rate the lender has already set.
CANDIDATES = (
    Candidate("logistic", "rate_only", {"regParam": 0.01}),
    Candidate("logistic", "profile", {"regParam": 0.1}),
    Candidate("logistic", "profile_and_web", {"regParam": 0.01}),
    Candidate("logistic", "profile_and_web", {"regParam": 0.1}),
    Candidate("random_forest", "profile", {"maxDepth": 5}),
    Candidate("random_forest", "profile_and_web", {"maxDepth": 3}),
    Candidate("random_forest", "profile_and_web", {"maxDepth": 5}),
)


@dataclass(frozen=True)
class Fold:
    """The loan start months used for training, and the later months used for validation."""

    training: tuple[date, ...]
    validation: tuple[date, ...]


def build_walk_forward_folds(
    labelled: DataFrame, num_folds: int, months_per_fold: int
) -> list[Fold]:
    """Split the latest start months into consecutive folds, each trained on earlier months.

    A label takes ``LABEL_MOB`` months to mature, so training loans must predate the validation
    period by at least that long. Folds without both classes in their training months are dropped.
    """
    vintage_rows = labelled.groupBy(vintage()).agg(F.collect_set("label")).collect()
    labels_by_month = dict(sorted(map(tuple, vintage_rows)))
    months, folds = list(labels_by_month), []
    for end in range(len(months), 0, -months_per_fold)[:num_folds]:
        validation_months = months[max(end - months_per_fold, 0) : end]
        training_months = [
            month
            for month in months
            if shift_month(month, LABEL_MOB) <= validation_months[0]
        ]
        if (
            len(
                {label for month in training_months for label in labels_by_month[month]}
            )
            == 2
        ):
            folds.insert(0, Fold(tuple(training_months), tuple(validation_months)))
    return folds


def compare_models(
    labelled: DataFrame,
    candidates: Sequence[Candidate] = CANDIDATES,
    num_folds: int = 3,
    months_per_fold: int = 2,
) -> DataFrame:
    """Return out-of-time metrics per candidate, marking the highest mean AUC as ``chosen``.

    If no fold can be built, the metrics are null and no candidate is chosen.
    """
    labelled = _copy_to_new_session(
        labelled.select("loan_start_date", "label", *NUMERIC_FEATURES)
    )
    spark = labelled.sparkSession
    folds = build_walk_forward_folds(labelled, num_folds, months_per_fold)
    fold_scores = run_concurrently(
        spark, partial(_evaluate_fold, labelled, candidates), folds
    )
    empty_df = create_literal_table(
        spark, [], "fold date, candidate int, label int, score double"
    )
    scores_df = materialize(union_all([empty_df, *fold_scores]))

    likelihood = F.when(F.col("label") == 1, F.col("score")).otherwise(
        1 - F.col("score")
    )
    losses_df = scores_df.groupBy("candidate").agg(
        F.avg(-F.log(F.greatest(likelihood, F.lit(1e-15)))).alias("log_loss"),
        F.avg(F.col("score") - F.col("label")).alias("calibration_gap"),
    )
    ranking_metrics_df = (
        compute_auc_and_ks(scores_df, ["candidate", "fold"], "score")
        .groupBy("candidate")
        .agg(
            F.count("auc").cast("int").alias("folds"),
            F.sum("loans").alias("validation_loans"),
            F.avg("auc").alias("mean_auc"),
            F.min("auc").alias("worst_auc"),
            F.avg("ks").alias("mean_ks"),
        )
    )
    candidates_df = create_literal_table(
        spark,
        [
            (
                index,
                c.family,
                c.feature_set,
                ", ".join(f"{k}={v}" for k, v in c.settings.items()),
            )
            for index, c in enumerate(candidates)
        ],
        "candidate int, family string, feature_set string, settings string",
    )
    rank_window = Window.orderBy(
        F.desc("mean_auc"), F.asc_nulls_last("log_loss"), "candidate"
    )
    return (
        candidates_df.join(ranking_metrics_df, "candidate", "left")
        .join(losses_df, "candidate", "left")
        .fillna(0, ["folds", "validation_loans"])
        .withColumn("position", F.row_number().over(rank_window))
        .withColumn("chosen", (F.col("position") == 1) & F.col("log_loss").isNotNull())
        .drop("candidate")
    )


def _copy_to_new_session(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back in a new session with the same config.

    A fitted MLlib classifier serialises its session to the executors. In Spark 4.1 that fails once
    the session has observed a metric, which happens on every write to a snapshot store.
    """
    spark = df.sparkSession
    path = f"{resolve_output_folder(spark)}/labelled"
    df.write.parquet(path)
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session.read.schema(df.schema).parquet(path)


def _evaluate_fold(
    labelled: DataFrame, candidates: Sequence[Candidate], fold: Fold
) -> DataFrame:
    """Fit the scalers and candidates on the fold's training set, then score its validation set."""
    training_df = labelled.filter(vintage().isin(*fold.training))
    bounds = compute_quantile_bounds(training_df, NUMERIC_FEATURES, CLIP_TAIL_FRACTION)
    scalers = {
        scaler.name: scaler
        for scaler in fit_scalers(training_df, NUMERIC_FEATURES, bounds)
    }
    vector_cols = [
        build_feature_vector(
            [scalers[feature] for feature in FEATURE_SETS[name]]
        ).alias(name)
        for name in sorted({candidate.feature_set for candidate in candidates})
    ]
    vectors_df = training_df.select("label", *vector_cols).persist()
    try:
        models = run_concurrently(
            vectors_df.sparkSession, lambda c: c.fit(vectors_df), candidates
        )
    finally:
        vectors_df.unpersist()

    scored_df = labelled.filter(vintage().isin(*fold.validation)).select(
        "label", *vector_cols
    )
    output_cols = [f"probability_{index}" for index in range(len(models))]
    for model, output_col in zip(models, output_cols):
        model.setRawPredictionCol("").setPredictionCol("").setProbabilityCol(output_col)
        scored_df = model.transform(scored_df)
    scores = F.array(
        *[vector_to_array(F.col(output_col))[1] for output_col in output_cols]
    )
    return scored_df.select(
        F.lit(fold.validation[0]).alias("fold"),
        "label",
        F.posexplode(scores).alias("candidate", "score"),
    )
