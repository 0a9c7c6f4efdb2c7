"""Detect periodic runs (consecutive repeats) in text using a dictionary of basic factors.

The dictionary (Karp, Miller and Rosenberg, 1972) ranks every factor (n-gram) of 1, 2, 4, ... words
by prefix doubling: each length is ranked from pairs of ranks of the previous length. Occurrences of
a factor within a window of twice its length form an arithmetic progression, so the distance to its
next occurrence is a candidate period. By the periodicity lemma this is the smallest period and is
shared by all factors in a run, so adjacent candidates merge into the full run. Each period is only
taken from the first factor length that reaches it, so no run is reported twice.

Ranks are exact, not hashes. Factors that occur only once are pruned, since no longer factor that
contains them can repeat; on ordinary prose the search ends after two or three lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import as_id_column, map_arrow, slice_batches, as_utf8_column

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start long, length long, period long>>,"
    " collapsed string"
)


def find_periodic_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` (sorted by start, period) and ``collapsed`` per row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run spans at least
    ``min_words`` words and ``min_repeats`` times its smallest period, and cannot be extended in
    either direction. Runs may overlap and nest. ``collapsed`` drops every word that falls after the
    first period of any run, and joins the remaining words with single spaces.

    Null or blank text has no words or runs. Each input row produces one output row, even with a
    null or duplicate id; empty input returns no rows, and other columns are ignored. A text of n
    words needs O(n) memory and at most log n sorts. No shuffle is required.
    """
    if min_repeats < 3:
        raise ValueError(
            "Factors of a power-of-two length find runs of three periods or more."
        )

    def detect_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words, offsets = _words(batch["text"])
            doc_idx = np.arange(len(batch)).repeat(np.diff(offsets))
            symbols = (
                doc_idx * len(words) + words.dictionary_encode().indices.to_numpy()
            )
            start, length, period = find_maximal_runs(symbols, min_words, min_repeats)

            coverage_delta = np.zeros(len(words) + 1, np.int32)
            np.add.at(coverage_delta, start + period, 1)
            np.add.at(coverage_delta, start + length, -1)
            retained_idx = np.flatnonzero(coverage_delta.cumsum()[:-1] == 0)
            collapsed = pa.ListArray.from_arrays(
                retained_idx.searchsorted(offsets), words.take(retained_idx)
            )

            fields = [start - offsets[doc_idx[start]], length, period]
            runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "runs": pa.ListArray.from_arrays(start.searchsorted(offsets), runs),
                    "collapsed": pc.binary_join(collapsed, " "),
                }
            )

    texts = docs.select(
        as_id_column(id_column).alias("doc_id"),
        as_utf8_column(text_column).alias("text"),
    )
    return map_arrow(texts, detect_runs, _RESULT_SCHEMA)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize ``find_periodic_runs`` output: run count, most repeated run and two digests.

    Ties are broken by smaller start, then period. The four run columns are null if there is no run.
    """

    def select_most_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", *[run[name] for name in _RUN_FIELDS]), F.lit("\n")
        )

    return runs_df.withColumn(
        "top", F.aggregate("runs", F.get("runs", 0), select_most_repeated)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_maximal_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the start, length and smallest period of each run, sorted by start and period."""
    run_arrays = [np.empty((3, 0), np.int64)]
    for size, positions, next_positions in _iter_basic_factors(symbols):
        distances = next_positions - positions
        candidate_idx = np.flatnonzero((distances <= size) & (2 * distances > size))
        candidate_idx = candidate_idx[np.argsort(positions[candidate_idx])]
        positions = positions[candidate_idx]
        distances = distances[candidate_idx]
        start_idx = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | (np.diff(distances, prepend=0) != 0)
        )
        period = distances[start_idx]
        length = np.diff(start_idx, append=len(positions)) - 1 + period + size
        runs = np.array([positions[start_idx], length, period])
        run_arrays.append(
            runs[:, length >= np.maximum(min_length, min_repeats * period)]
        )
    runs = np.concatenate(run_arrays, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_basic_factors(
    symbols: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each power-of-two size with its repeated factors' positions and next occurrences."""
    n_symbols = len(symbols)
    size = 1
    positions = np.arange(n_symbols)
    keys = symbols
    while len(positions):
        order = np.argsort(keys, kind="stable")
        sorted_positions = positions[order]
        equals_next = np.diff(keys[order]) == 0
        yield size, sorted_positions[:-1][equals_next], sorted_positions[1:][
            equals_next
        ]

        equals_previous = np.append(False, equals_next)
        is_repeated = equals_previous | np.append(equals_next, False)
        ranks = np.zeros(n_symbols + size, np.int64)
        ranks[sorted_positions[is_repeated]] = np.cumsum(~equals_previous)[is_repeated]
        positions = positions[(ranks[positions] > 0) & (ranks[positions + size] > 0)]
        keys = ranks[positions] * (n_symbols + 1) + ranks[positions + size]
        size *= 2


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty_idx = np.flatnonzero(pc.binary_length(word_lists.values).to_numpy())
    words = (
        word_lists.values
        if len(non_empty_idx) == len(word_lists.values)
        else word_lists.values.take(non_empty_idx)
    )
    return words, non_empty_idx.searchsorted(word_lists.offsets.to_numpy())
