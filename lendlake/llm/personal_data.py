"""Detect personal data (PII) with weak supervision, without any labelled text.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
vote patterns, and expectation-maximisation (EM) over those counts estimates each labeler's
accuracy (Dawid and Skene, 1979). The resulting probabilities are used as soft labels to train a
logistic span classifier (Ratner et al., "Data Programming", 2016). The classifier also uses word
shapes and neighbouring words, so it can learn cues that no labeler covers.

The texts are read once. Only their candidate spans are stored, counted and scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.folders import Folder
from lendlake.llm.batches import as_id_column, map_rows, as_utf8_column
from lendlake.llm.span_labelers import (
    BASE_KINDS,
    FEATURE_CELLS,
    KINDS,
    LABELERS,
    find_candidate_spans,
    extract_features,
    build_mention,
)
from lendlake.runtime import materialize

SPANS_PER_KIND = 20_000

# Priors on labeler accuracy and on the share of a voted kind's candidates that are personal, with
# PRIOR_SPANS as the pseudo-count. Accuracy is clipped so that no labeler is worse than chance.
PRIOR_SPANS = 20
PRIOR_ACCURACY = 0.8
PRIOR_SHARE = 0.3
ACCURACY_RANGE = (0.55, 0.99)

EM_STEPS = 200
TRAINING_STEPS = 150
L2_PENALTY = 2.0

_MODEL_FILE = "span_model.json"
_MODEL_SIGNATURE = [
    [labeler.__name__ for labeler in LABELERS],
    list(KINDS),
    FEATURE_CELLS,
]
_CANDIDATES_TYPE = "array<struct<start long, kind int, end long, votes array<int>, features array<int>>>"


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's ``accuracy`` when it votes, and each kind's ``share`` of personal spans."""

    accuracy: np.ndarray
    share: np.ndarray

    def probability(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each span is personal (1.0 for base spans)."""
        log_odds = _logit(self.share)[kinds] + votes @ _logit(self.accuracy)
        return np.where(kinds < len(BASE_KINDS), 1.0, _sigmoid(log_odds))


@dataclass(frozen=True)
class SpanModel:
    """The label model and the classifier ``weights``, indexed by hashed feature."""

    labels: LabelModel
    weights: np.ndarray

    @property
    def reliabilities(self) -> dict[str, float]:
        return {
            labeler.__name__: float(p)
            for labeler, p in zip(LABELERS, self.labels.accuracy)
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model for reuse. It holds only numeric parameters, never corpus text."""
        arrays = {**vars(self.labels), "weights": self.weights}
        params = {name: values.tolist() for name, values in arrays.items()}
        Folder(spark, folder).write_note(
            _MODEL_FILE, {"layout": _MODEL_SIGNATURE, **params}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SpanModel:
        """Load a saved model, rejecting weights that were fitted for other labelers or kinds."""
        saved = Folder(spark, folder).read_note(_MODEL_FILE) or {}
        if saved.get("layout") != _MODEL_SIGNATURE:
            raise ValueError(
                f"{folder} holds no span model of these labelers and kinds."
            )
        label_model = LabelModel(np.array(saved["accuracy"]), np.array(saved["share"]))
        return cls(label_model, np.array(saved["weights"]))


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: float = 0.5,
    spans_per_kind: int = SPANS_PER_KIND,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, with kind, start, end and probability.

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then in
    ``KINDS`` order. Valid e-mail and IP addresses, card numbers and international phone numbers are
    always included and may overlap; other candidates must score above ``min_probability``. If no
    ``model`` is given, one is fitted on ``docs`` with :func:`fit_span_model`.

    A null or empty text has no spans, and run time is linear in text length. Each input row
    produces one output row, even with a null or duplicate id. Empty input gives empty output, and
    other columns are ignored.
    """
    candidates = label_candidates(docs, id_column, text_column)
    if model is None:
        candidates = materialize(candidates)
        model = fit_span_model(candidates, spans_per_kind)
    weights = F.from_json(F.lit(str(model.weights.tolist())), "array<double>")

    def score_span(span: Column) -> Column:
        logit = F.aggregate(
            span["features"], F.lit(0.0), lambda acc, i: acc + F.get(weights, i)
        )
        probability = F.when(span["kind"] < len(BASE_KINDS), 1.0).otherwise(
            1 / (1 + F.exp(-logit))
        )
        return F.struct(
            F.get(F.lit(list(KINDS)), span["kind"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            probability.alias("probability"),
        )

    def is_personal(span: Column) -> Column:
        return span["kind"].isin(*BASE_KINDS) | (span["probability"] > min_probability)

    spans = F.filter(F.transform("candidates", score_span), is_personal)
    return candidates.select("doc_id", spans.alias("spans"))


def redact(
    docs: DataFrame,
    model: SpanModel,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``text``, with each span replaced by a placeholder such as ``[EMAIL]``.

    Spans are the same as in :func:`find_personal_data`. Overlapping spans share the first span's
    placeholder, and a null text becomes an empty string. No shuffle is required.
    """

    def redact_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            pieces, cursor = [], 0
            for start, kind, end, _, features in _apply_labelers(text):
                probability = _sigmoid(model.weights[features].sum())
                if kind < len(BASE_KINDS) or probability > min_probability:
                    pieces += [text[cursor:start], f"[{KINDS[kind].upper()}]"] * (
                        start >= cursor
                    )
                    cursor = max(cursor, end)
            yield doc_id, "".join([*pieces, text[cursor:]])

    return map_rows(
        _texts(docs, id_column, text_column), redact_rows, "doc_id long, text string"
    )


def summarize_spans(detections: DataFrame) -> DataFrame:
    """Summarize ``find_personal_data`` rows: base span counts and digest, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(serialize_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def label_candidates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``, with their votes and hashed features."""
    return map_rows(
        _texts(docs, id_column, text_column),
        lambda rows: ((doc_id, list(_apply_labelers(text))) for doc_id, text in rows),
        f"doc_id long, candidates {_CANDIDATES_TYPE}",
    )


def fit_span_model(
    candidates: DataFrame, spans_per_kind: int = SPANS_PER_KIND
) -> SpanModel:
    """Fit the label model and the classifier on the output of ``label_candidates``.

    Labeler accuracies are estimated from all candidates, collecting at most ``3 ** len(LABELERS)``
    vote patterns per kind to the driver. The classifier is trained on at most ``spans_per_kind``
    distinct candidates of each kind, sampled by hash.
    """
    spans = candidates.select(F.inline("candidates"))
    patterns = sorted(spans.groupBy("kind", "votes").count().collect())
    kinds, votes = _extract_kinds_and_votes(patterns)
    counts = np.array([row["count"] for row in patterns])
    label_model = fit_label_model(kinds, votes, counts)

    # Downsample each kind first, so its window partition holds only about spans_per_kind rows.
    kind_count = F.get(
        F.lit(np.bincount(kinds, counts, len(KINDS)).tolist()), "kind"
    ).cast("long")
    voted = spans.filter(F.col("kind") >= len(BASE_KINDS)).select(
        "kind", "votes", "features"
    )
    voted = voted.filter(F.pmod(F.xxhash64("features"), kind_count) < spans_per_kind)
    rank = F.row_number().over(
        Window.partitionBy("kind").orderBy(F.xxhash64("features"))
    )
    sample = (
        voted.distinct()
        .withColumn("draw", rank)
        .filter(F.col("draw") <= spans_per_kind)
    )
    sample = sorted(sample.collect())
    targets = label_model.probability(*_extract_kinds_and_votes(sample))

    # Also train on each span without its vote features, or the classifier would just copy them.
    with_votes = [row.features for row in sample]
    without_votes = [row.features[np.count_nonzero(row.votes) :] for row in sample]
    return SpanModel(
        label_model,
        _train_classifier(with_votes + without_votes, np.tile(targets, 2), label_model),
    )


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the label model by EM over the patterns in ``votes``, weighted by ``counts``."""
    model = LabelModel(
        np.full(votes.shape[1], PRIOR_ACCURACY), np.full(len(KINDS), PRIOR_SHARE)
    )
    n_votes = counts @ (votes != 0) + PRIOR_SPANS
    n_spans = np.bincount(kinds, counts, len(KINDS)) + PRIOR_SPANS
    for _ in range(EM_STEPS):
        n_personal = counts * model.probability(kinds, votes)
        n_correct = n_personal @ (votes > 0) + (counts - n_personal) @ (votes < 0)
        model = LabelModel(
            np.clip(
                (n_correct + PRIOR_SPANS * PRIOR_ACCURACY) / n_votes, *ACCURACY_RANGE
            ),
            (np.bincount(kinds, n_personal, len(KINDS)) + PRIOR_SPANS * PRIOR_SHARE)
            / n_spans,
        )
    return model


def _train_classifier(
    features: list[list[int]], targets: np.ndarray, label_model: LabelModel
) -> np.ndarray:
    """Fit logistic regression on soft labels, shrinking vote weights towards the label model's."""
    sizes = np.array([len(row) for row in features], np.int64)
    rows = np.arange(len(features)).repeat(sizes)
    cols = np.array([col for row in features for col in row], np.int64)
    prior = np.zeros(FEATURE_CELLS)
    prior[: 2 * len(LABELERS)] = np.outer(_logit(label_model.accuracy), [-1, 1]).ravel()

    # Nesterov accelerated gradient descent; a curvature bound sets each weight's step size.
    curvature = np.bincount(cols, sizes[rows], FEATURE_CELLS) / 4 + L2_PENALTY
    weights = lookahead = prior
    for step in range(TRAINING_STEPS):
        errors = _sigmoid(np.bincount(rows, lookahead[cols], len(features))) - targets
        gradient = np.bincount(cols, errors[rows], FEATURE_CELLS) + L2_PENALTY * (
            lookahead - prior
        )
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        as_id_column(id_column).alias("doc_id"),
        as_utf8_column(text_column).alias("text"),
    )


def _apply_labelers(text: str) -> Iterator[tuple]:
    for span in find_candidate_spans(text):
        mention = build_mention(text, span)
        votes = [labeler(mention) for labeler in LABELERS]
        yield *span, votes, extract_features(mention, votes)


def _extract_kinds_and_votes(rows: list) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([row.votes for row in rows], np.int64).reshape(-1, len(LABELERS))
    return np.array([row.kind for row in rows], np.int64), votes


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
