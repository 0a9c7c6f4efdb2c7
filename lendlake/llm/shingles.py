"""Build the word shingles of each text as 63-bit keys, sorted with the rarest shingles first."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from lendlake.llm.batches import map_batches, map_rows, slice_batches

# Counting words in a fixed number of hash buckets bounds the data collected and broadcast.
WORD_HASH_BUCKETS = 2**20
_BUCKET_BLOCKS = 256
_HASH_BITS = 56


def compute_word_log_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the log word frequency of each hash bucket in column ``text``, scaled to 0-127."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(WORD_HASH_BUCKETS, np.int64)
        for batch in slice_batches(batches, "text"):
            np.add.at(
                counts,
                (_words(batch["text"])[0] % WORD_HASH_BUCKETS).astype(np.int64),
                1,
            )
        blocks = enumerate(counts.astype(np.float32).reshape(_BUCKET_BLOCKS, -1))
        return (
            (block, buckets.tobytes()) for block, buckets in blocks if buckets.any()
        )

    def merge_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, parts in groupby(rows, itemgetter(0)):
            total = sum(
                np.frombuffer(part, np.float32).astype(float) for _, part in parts
            )
            yield block, total.tobytes()

    schema = "block int, counts binary"
    partial_counts = map_batches(texts.select("text"), count_words, schema)
    counts = np.zeros((_BUCKET_BLOCKS, WORD_HASH_BUCKETS // _BUCKET_BLOCKS))
    counts_by_block = partial_counts.repartition("block").sortWithinPartitions("block")
    for row in map_rows(counts_by_block, merge_counts, schema).collect():
        counts[row.block] = np.frombuffer(row.counts)
    log_counts = np.log1p(counts.ravel())
    return (127 * log_counts / max(log_counts.max(), 1)).astype(np.uint8)


def build_shingle_sets(
    texts: pa.Array, size: int, log_frequencies: np.ndarray
) -> list[np.ndarray]:
    """Return each text's distinct shingles. A text shorter than ``size`` words is one shingle.

    Each key is the mean log frequency of the shingle's words, followed by 56 bits of their hash.
    """
    word_hashes, offsets = _words(texts)
    lengths = np.diff(offsets)
    word_hashes = np.insert(word_hashes, offsets[1:].repeat(size), 0)
    word_log_freqs = log_frequencies[word_hashes % WORD_HASH_BUCKETS]

    n_windows = len(word_hashes) - size + 1
    hashes = np.zeros(n_windows, np.uint64)
    log_freq_sums = np.zeros(n_windows, np.uint64)
    for step in range(size):
        hashes = (hashes ^ word_hashes[step : step + n_windows]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes ^= hashes >> 29
        log_freq_sums += word_log_freqs[step : step + n_windows]
    keys = (log_freq_sums // size << _HASH_BITS | hashes >> (64 - _HASH_BITS)).view(
        np.int64
    )

    starts = offsets[:-1] + size * np.arange(len(lengths))
    ends = starts + np.maximum(lengths - size + 1, lengths > 0)
    return [_distinct(keys[start:end]) for start, end in zip(starts, ends)]


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word, and each text's offsets into the hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.values.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    empty = np.flatnonzero(pc.binary_length(tokens.values).to_numpy() == 0)
    offsets = tokens.offsets.to_numpy()
    return np.delete(
        hashes[words.indices.to_numpy()], empty
    ), offsets - empty.searchsorted(offsets)
