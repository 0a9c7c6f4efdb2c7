"""Language identification that combines text, markup and host signals.

A language's posterior is the product of three terms: the likelihood of the text's letter trigrams,
the likelihood of the language declared in the markup, and a prior. The prior is smoothed
hierarchically, from the corpus through the top-level domain (suffix) and the domain to the host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    column,
    to_flat_bytes,
    map_arrow,
    slice_batches,
    as_utf8_column,
)
from lendlake.operators.joins import skew_join
from lendlake.runtime import materialize

UNKNOWN_LANGUAGE = "und"
TRIGRAM_BITS = 16
MAX_LANGUAGES = 256

# Fraction of a text's trigrams that may come from other languages, such as names and quotations.
FOREIGN_SHARE = 0.2

# Each letter appears in three trigrams, so weights are divided by this to avoid triple counting.
TRIGRAM_OVERLAP = 3

# Dominant language per country-code TLD, and its weight relative to the corpus distribution.
SUFFIX_WEIGHT = 4.0
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_HTML_LANG_PATTERN = r"""(?is)<html\b[^>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})\b"""
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_SAMPLING_STEPS = 64
_PRIOR_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios against an unknown language, per language and hashed trigram."""

    languages: tuple[str, ...]
    weights: np.ndarray


def extract_host(address: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(address, _HOST_PATTERN, 1)), F.lit(""))


def extract_declared_language(markup: Column) -> Column:
    """Extract the primary language subtag from ``<html lang>``, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(markup, _HTML_LANG_PATTERN, 1)), F.lit(""))


def fit_trigrams(
    labelled_docs: DataFrame,
    rows_per_language: int = 5000,
    label_column: str = "lang",
    text_column: str = "text",
) -> TrigramModel:
    """Fit a model on at most ``rows_per_language`` distinct texts per label, sampled by hash.

    Rows missing a label or text are ignored. If no rows remain, the model has no languages.
    """
    training_df = labelled_docs.select(
        F.lower(column(label_column).cast("string")).alias("label"),
        as_utf8_column(text_column).alias("text"),
    ).filter(~F.col("label").isin("", UNKNOWN_LANGUAGE) & (F.col("text") != ""))
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    training_df = training_df.withColumns(
        {"draw": text_hash, "level": F.floor(_SAMPLING_STEPS * F.log1p(text_hash))}
    )
    thresholds = _compute_sampling_thresholds(training_df, rows_per_language)
    languages = tuple(thresholds)
    num_buckets = 2**TRIGRAM_BITS
    if not languages:
        return TrigramModel((), np.zeros((0, num_buckets), np.float32))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * num_buckets, np.int64)
        for batch in slice_batches(batches, "text"):
            trigrams, offsets = _hash_trigrams(batch["text"])
            language_indices = batch["language"].to_numpy().repeat(np.diff(offsets))
            np.add.at(counts, language_indices * num_buckets + trigrams, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    language_index = F.array_position(F.lit(list(languages)), F.col("label")) - 1
    sample = training_df.filter(
        F.col("level")
        <= F.get(F.lit(list(thresholds.values())), language_index.cast("int"))
    )
    sample = sample.distinct().select(language_index.alias("language"), "text")
    sparse_counts = (
        map_arrow(sample, count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), num_buckets))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    weights = (
        np.log((1 - FOREIGN_SHARE) * frequencies * num_buckets + FOREIGN_SHARE)
        / TRIGRAM_OVERLAP
    )
    return TrigramModel(languages, weights.astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    keys: list[str],
    text_column: str = "text",
    address_column: str | None = None,
    declared_column: str | None = None,
    min_probability: float = 0.5,
    markup_reliability: float = 0.9,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Return each row's ``keys``, most likely ``language``, ``probability`` and ``accepted`` flag.

    ``text_language`` is the prediction from the text alone. Each level of the prior sums the
    text-only posteriors of its other rows (leave-one-out) and adds the parent level's prior,
    weighted as ``prior_strength`` rows. A level equal to its parent, as with a hostname without
    dots, is not counted twice. ``markup_reliability`` is the probability that a declared language
    is correct.

    The language is "und" if the text has no letters or fits no known language better than chance.
    A row is accepted if it has a known language with at least ``min_probability``; a model with no
    languages accepts every row with letters. Null addresses, null declarations and declared
    languages missing from the model are ignored. Ties are broken alphabetically by language.
    Duplicate rows all count, long texts are not truncated, other columns are ignored, and empty
    input produces empty output.
    """
    classes = [*model.languages, UNKNOWN_LANGUAGE]
    null_string = F.lit(None).cast("string")
    input_df = docs.select(
        F.struct(*map(column, keys)).alias("row"),
        extract_host(column(address_column) if address_column else null_string).alias(
            "host"
        ),
        F.lower(column(declared_column) if declared_column else null_string).alias(
            "declared"
        ),
        as_utf8_column(text_column).alias("text"),
    )
    scored = materialize(_compute_text_posteriors(input_df, model))
    scored = scored.withColumns(
        {
            "suffix": F.substring_index("host", ".", -1),
            "domain": F.substring_index("host", ".", -2),
        }
    )

    def build_class_weights(
        language: Column, match_weight: float, mismatch_weight: float
    ) -> Column:
        return F.transform(
            F.lit(classes),
            lambda x: F.when(x == language, match_weight).otherwise(mismatch_weight),
        )

    # Host totals are small relative to the input, so combine the levels there and join back once.
    votes = scored.filter("has_letters").select(
        *_PRIOR_LEVELS, F.col("text_posterior").alias("votes")
    )
    host_totals = materialize(
        _sum_arrays_by_key(votes, "votes", list(_PRIOR_LEVELS), len(classes))
    )
    corpus_totals = _sum_arrays_by_key(host_totals, "votes", [], len(classes)).first()[
        "votes"
    ]
    totals = host_totals.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        parent_level = _sum_arrays_by_key(host_totals, "votes", [level], len(classes))
        totals = skew_join(
            totals, parent_level.withColumnRenamed("votes", f"{level}_votes"), [level]
        )
    enriched = skew_join(scored, totals.drop("suffix", "domain"), ["host"], "left")

    text_posterior = F.col("text_posterior")
    prior = _normalize(
        F.transform(
            F.zip_with(F.lit(corpus_totals), text_posterior, _subtract_own_votes),
            lambda n: n + 1,
        )
    )
    suffix_lookup = F.create_map(
        *[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair]
    )
    suffix_weights = build_class_weights(
        F.try_element_at(suffix_lookup, "suffix"), SUFFIX_WEIGHT, 0.0
    )
    prior = _normalize(
        F.zip_with(prior, suffix_weights, lambda prob, weight: prob + weight)
    )
    for parent_level, level in zip(
        (null_string, *map(F.col, _PRIOR_LEVELS)), _PRIOR_LEVELS
    ):
        differs_from_parent = ~parent_level.eqNullSafe(F.col(level))
        other_votes = F.when(
            differs_from_parent,
            F.zip_with(f"{level}_votes", text_posterior, _subtract_own_votes),
        )
        prior = _normalize(
            F.zip_with(
                prior,
                F.coalesce(other_votes, F.array()),
                _make_smoother(prior_strength),
            )
        )

    mismatch_prob = (1 - markup_reliability) / max(len(classes) - 1, 1)
    markup_likelihood = build_class_weights(
        F.col("declared"), markup_reliability, mismatch_prob
    )
    posterior = _normalize(
        F.zip_with(
            F.zip_with(prior, markup_likelihood, _product), text_posterior, _product
        )
    )
    enriched = enriched.withColumn("posterior", F.explode(F.array(posterior)))

    def predict_language(posterior_column: str) -> Column:
        best_position = F.array_position(
            posterior_column, F.array_max(posterior_column)
        ).cast("int")
        return F.when(
            F.col("has_letters"), F.element_at(F.lit(classes), best_position)
        ).otherwise(UNKNOWN_LANGUAGE)

    probability = F.when(F.col("has_letters"), F.array_max("posterior")).otherwise(1.0)
    is_confident = (predict_language("posterior") != UNKNOWN_LANGUAGE) & (
        probability >= min_probability
    )
    return enriched.select(
        "row.*",
        predict_language("posterior").alias("language"),
        F.round(probability, 9).alias("probability"),
        (is_confident if model.languages else F.col("has_letters")).alias("accepted"),
        predict_language("text_posterior").alias("text_language"),
    )


def _compute_sampling_thresholds(df: DataFrame, max_texts: int) -> dict[str, int]:
    """Return each label's highest hash level with a cumulative count of at most ``max_texts``."""
    histogram = (
        df.select("label", "level", "draw").distinct().groupBy("label", "level").count()
    )
    max_bins = (
        MAX_LANGUAGES * _SAMPLING_STEPS * 44
    )  # The natural log of a 63-bit hash is below 44.
    cumulative_counts, thresholds = Counter(), {}
    for label, level, count in sorted(histogram.take(max_bins + 1)):
        cumulative_counts[label] += count
        if cumulative_counts[label] <= max_texts:
            thresholds[label] = level
    if len(cumulative_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")
    return thresholds


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the byte trigrams centred on each letter, and each text's offset into them.

    ASCII letters are lowercased, and all other ASCII characters are treated as word boundaries.
    """
    data, offsets = to_flat_bytes(texts)
    byte_lookup = np.arange(256, dtype=np.uint8)
    byte_lookup[:128] = [
        ord(c.lower()) if c.isalpha() else 0 for c in map(chr, range(128))
    ]
    padded = np.insert(byte_lookup[data], offsets, 0)
    positions = np.flatnonzero(padded)
    first, second, third = (
        padded[positions + step].astype(np.uint32) for step in (-1, 0, 1)
    )
    hashes = (first << 16 | second << 8 | third) * np.uint32(0x9E3779B1)
    return hashes >> (32 - TRIGRAM_BITS), np.searchsorted(
        positions, offsets + np.arange(len(offsets))
    )


def _compute_text_posteriors(df: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace ``text`` with its posterior under a uniform prior, with the unknown language last."""
    weights = df.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            trigrams, offsets = _hash_trigrams(batch["text"])
            has_letters = np.diff(offsets) > 0
            scores = np.zeros((len(batch), len(weights.value) + 1))
            for language_index, trigram_weights in enumerate(
                weights.value if has_letters.any() else ()
            ):
                sums = np.add.reduceat(
                    trigram_weights[trigrams],
                    offsets[:-1][has_letters],
                    dtype=np.float64,
                )
                scores[has_letters, language_index] = sums
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            posteriors = pa.array(list(odds / odds.sum(axis=1, keepdims=True)))
            batch = batch.drop_columns("text").append_column(
                "has_letters", pa.array(has_letters)
            )
            yield batch.append_column("text_posterior", posteriors)

    schema_df = df.drop("text").withColumns(
        {
            "has_letters": F.lit(None).cast("boolean"),
            "text_posterior": F.lit(None).cast("array<double>"),
        }
    )
    return map_arrow(df, score_batches, schema_df.schema)


def _sum_arrays_by_key(
    df: DataFrame, array_column: str, keys: list[str], length: int
) -> DataFrame:
    sums = [
        F.coalesce(F.sum(F.col(array_column)[index]), F.lit(0.0))
        for index in range(length)
    ]
    return df.groupBy(*keys).agg(F.array(*sums).alias(array_column))


def _make_smoother(strength: float):
    return lambda prior, votes: strength * prior + F.coalesce(votes, F.lit(0.0))


def _subtract_own_votes(votes: Column, own: Column) -> Column:
    return F.greatest(votes - own, F.lit(0.0))


def _product(first: Column, second: Column) -> Column:
    return first * second


def _normalize(values: Column) -> Column:
    """Scale ``values`` to sum to one. The outer transform ensures they are evaluated only once."""

    def divide_by_sum(array: Column) -> Column:
        total = F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x)
        return F.transform(array, lambda x: x / total)

    return F.transform(F.array(values), divide_by_sum)[0]
