"""Distributed BPE encoding and decoding for texts of any length.

Long texts are split recursively at the midpoint, regardless of token boundaries. The leaf chunks
are encoded in parallel and merged up the tree. Splitting changes nearby tokens, so each merge
re-encodes a window around the boundary, doubling it until it matches the tokens on both sides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    column,
    as_id_column,
    map_arrow,
    map_rows,
    slice_batches,
    as_utf8_column,
)
from lendlake.llm.tokenizing import (
    TOKEN_DTYPE,
    Encoder,
    load_tokenizer,
    broadcast_tokenizer,
)

# Texts that span multiple leaves are shuffled twice, so smaller leaves greatly increase shuffling.
LEAF_BYTES = 2**16
INITIAL_WINDOW_CHARS = 128

# Consecutive tokens that must match between the window and a half to accept a splice point.
MIN_MATCHING_TOKENS = 16


class EncodedText(NamedTuple):
    text: str
    ids: np.ndarray


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    leaf_bytes: int = LEAF_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, returning ``doc_id`` and ``token_ids``.

    ``token_ids`` matches the tokenizers library's output without special tokens, truncation or
    padding, packed as binary little-endian uint32 values. Texts of at most ``leaf_bytes`` are
    encoded without a shuffle. Null or empty text produces no tokens. There is exactly one output
    row per input row, including null IDs and duplicate rows. Other columns are ignored.
    """
    if leaf_bytes < 8:
        raise ValueError("A leaf must hold at least two characters of four bytes.")
    tokenizer_bc = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    texts_df = docs_df.select(
        as_id_column(id_column).alias("doc_id"),
        as_utf8_column(text_column).alias("text"),
    )
    is_leaf = F.octet_length("text") <= leaf_bytes

    def split_into_leaves(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, digest, text in rows:
            for position, leaf in enumerate(split_text_recursively(text, leaf_bytes)):
                yield doc_id, digest, position, leaf

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or load_tokenizer(tokenizer_bc.value)
            for row_index in range(len(batch)):
                doc_id, leaves, num_copies = (
                    values[row_index].as_py() for values in batch.columns
                )
                parts = [
                    EncodedText(
                        leaf["text"], np.frombuffer(leaf["token_ids"], TOKEN_DTYPE)
                    )
                    for leaf in leaves
                ]
                ids = merge_encodings(parts, tokenizer).ids.tobytes()
                encoded = {"doc_id": pa.array([doc_id], pa.int64()), "token_ids": [ids]}
                yield from [pa.record_batch(encoded)] * num_copies

    long_texts_df = texts_df.filter(~is_leaf).select(
        "doc_id", F.sha2("text", 256), "text"
    )
    leaves_df = map_rows(
        long_texts_df,
        split_into_leaves,
        "doc_id long, digest string, leaf int, text string",
    )
    grouped_leaves_df = (
        _with_token_ids(
            leaves_df.repartition("doc_id", "digest", "leaf"),
            tokenizer_bc,
            keep_text=True,
        )
        .groupBy("doc_id", "digest")
        .agg(
            F.array_sort(F.collect_set(F.struct("leaf", "text", "token_ids"))).alias(
                "leaves"
            ),
            F.count_if(F.col("leaf") == 0).alias("copies"),
        )
        .drop("digest")
    )
    short_docs_df = _with_token_ids(
        texts_df.filter(is_leaf), tokenizer_bc, keep_text=False
    )
    return short_docs_df.unionByName(
        map_arrow(grouped_leaves_df, merge_leaves, short_docs_df.schema)
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs, including special tokens, into a ``decoded`` column.

    Null or empty IDs decode to an empty string. An existing ``decoded`` column is replaced.
    """
    tokenizer_bc = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in slice_batches(batches, ids_column):
            tokenizer = tokenizer or load_tokenizer(tokenizer_bc.value)
            sequences = (
                np.frombuffer(x or b"", TOKEN_DTYPE).tolist()
                for x in batch[ids_column].to_pylist()
            )
            texts = [
                tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
            ]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    encoded_df = encoded_df.drop("decoded").withColumn(
        ids_column, column(ids_column).cast("binary")
    )
    schema_df = encoded_df.withColumn("decoded", F.lit(None).cast("string"))
    return map_arrow(encoded_df, decode, schema_df.schema)


def split_text_recursively(text: str, leaf_bytes: int) -> list[str]:
    if len(text.encode()) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    return split_text_recursively(text[:middle], leaf_bytes) + split_text_recursively(
        text[middle:], leaf_bytes
    )


def merge_encodings(parts: list[EncodedText], tokenizer) -> EncodedText:
    """Merge the encodings of adjacent parts into the encoding of their concatenated text."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    left = merge_encodings(parts[:middle], tokenizer)
    right = merge_encodings(parts[middle:], tokenizer)

    def encode(text: str) -> np.ndarray:
        return np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )

    width = INITIAL_WINDOW_CHARS
    while True:
        left_context = left.text[-width:]
        right_context = right.text[:width]
        window_ids = encode(left_context + right_context)
        left_splice = _find_splice_point(
            left, left_context, encode(left_context), window_ids, step=1
        )
        right_splice = _find_splice_point(
            right, right_context, encode(right_context), window_ids, step=-1
        )
        if (
            left_splice
            and right_splice
            and left_splice[1] + right_splice[1] <= len(window_ids)
        ):
            middle_ids = window_ids[left_splice[1] : len(window_ids) - right_splice[1]]
            ids = [
                left.ids[: left_splice[0]],
                middle_ids,
                right.ids[len(right.ids) - right_splice[0] :],
            ]
            return EncodedText(left.text + right.text, np.concatenate(ids))
        width *= 2


def _find_splice_point(
    half: EncodedText,
    context: str,
    context_ids: np.ndarray,
    window_ids: np.ndarray,
    step: int,
) -> tuple[int, int] | None:
    """Return the token counts to keep from ``half`` and skip in the window, or ``None`` if unsafe.

    ``context`` is the part of ``half`` inside the window. Encoded alone, it shares a prefix with
    the window and a suffix with ``half``. Where these overlap, all three encodings align at the
    same text position. Use ``step=-1`` to scan in reverse for the right half.
    """
    if len(context) == len(half.text):
        return 0, 0
    if all(map(unicodedata.combining, context)):
        return None  # Unicode normalization can reorder a run of combining marks of any length.
    ids = half.ids[::step]
    context_ids = context_ids[::step]
    window_ids = window_ids[::step]
    prefix_length = _common_prefix_length(context_ids, window_ids)
    suffix_length = _common_prefix_length(context_ids[::-1], ids[::-1])
    if prefix_length + suffix_length - len(context_ids) < MIN_MATCHING_TOKENS:
        return None
    return len(ids) - len(context_ids) + prefix_length, prefix_length


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())


def _with_token_ids(
    texts_df: DataFrame, tokenizer_bc: Broadcast, keep_text: bool
) -> DataFrame:
    passthrough_columns = [
        name for name in texts_df.columns if keep_text or name != "text"
    ]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or Encoder(tokenizer_bc.value)
            yield batch.select(passthrough_columns).append_column(
                "token_ids", encoder.encode(batch["text"])
            )

    schema_df = texts_df.select(
        *passthrough_columns, F.lit(None).cast("binary").alias("token_ids")
    )
    return map_arrow(texts_df, encode, schema_df.schema)
