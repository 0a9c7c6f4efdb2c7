"""Cached BPE encoding with the tokenizers library: each distinct word is encoded once per task."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lendlake.llm.batches import to_flat_bytes, from_flat_bytes

# Token ids are stored as binary values of little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1_000_000

# Pre-tokenizer pattern for lowercased vocabularies with end-of-word markers. Only matches are kept.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_LATIN_LEAD_BYTE = 0xC3


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the vocabulary-sized tokenizer JSON, since executors may not have the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, much faster.

    Texts are split where the pre-tokenizer is guaranteed to split them, and each distinct segment
    is encoded once and cached. Texts are encoded whole if the tokenizer's splitting rules are not
    recognised, or if they contain a special token string. With ``special_tokens=False``, such
    strings are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_tokens: bool = True) -> None:
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.tokenizer.encode_special_tokens = not special_tokens
        self._family = _family(self.tokenizer)
        self._added = [
            t.content for t in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a binary array of ``TOKEN_DTYPE`` values."""
        data, offsets = to_flat_bytes(texts)
        split_mask = np.append(
            (
                _find_safe_split_points(data)
                if self._family
                else np.zeros(len(data), bool)
            ),
            True,
        )
        for token in self._added:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_numpy():
                split_mask[offsets[row] : offsets[row + 1]] = False
        split_mask[offsets] = True
        boundaries = np.flatnonzero(split_mask)

        segments = from_flat_bytes(data, boundaries, pa.string()).dictionary_encode()
        ids, id_offsets = to_flat_bytes(
            self._recall(segments.dictionary).take(segments.indices)
        )
        return from_flat_bytes(
            ids, id_offsets[np.searchsorted(boundaries, offsets)], pa.binary()
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct ``words``, encoding and caching any cache misses."""
        if (
            len(self._words) > WORD_CACHE_SIZE
            or self._words.nbytes > 32 * WORD_CACHE_SIZE
        ):
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        fast_path = pc.match_substring_regex(
            words.take(misses), _LATIN_WORD_PATTERN
        ).to_numpy(False)
        fast_path &= self._family is not None
        for indices, encode in (
            (misses[fast_path], self._by_model),
            (misses[~fast_path], self._by_library),
        ):
            if len(indices):
                cache_indices[indices] = len(self._words) + np.arange(len(indices))
                self._words = pa.concat_arrays([self._words, words.take(indices)])
                self._ids = pa.concat_arrays(
                    [self._ids, encode(words.take(indices).to_pylist())]
                )
        return self._ids.take(cache_indices)

    def _by_library(self, texts: list[str]) -> pa.Array:
        encode = self.tokenizer.encode
        return _pack_token_ids(
            [encode(text, add_special_tokens=False).ids for text in texts]
        )

    def _by_model(self, words: list[str]) -> pa.Array:
        """Encode letter-only words directly, skipping the pre-tokenizer that dominates run time."""
        joined = "!".join(words)
        if self._family == "words":
            joined = joined.replace(" ", "").lower()
        byte_words = (
            joined.encode()
            .decode("latin-1")
            .translate(_build_byte_alphabet())
            .split("!")
        )
        tokenize = self.tokenizer.model.tokenize
        return _pack_token_ids(
            [[token.id for token in tokenize(word)] for word in byte_words]
        )


def _pack_token_ids(ids: list[list[int]]) -> pa.Array:
    id_lists = pa.array(ids, pa.list_(pa.uint32()))
    values = id_lists.values.to_numpy().astype(TOKEN_DTYPE)
    return from_flat_bytes(
        values, id_lists.offsets.to_numpy() * TOKEN_DTYPE.itemsize, pa.binary()
    )


def _build_byte_alphabet() -> dict[int, int]:
    """Map unprintable bytes to code points starting at U+0100, as byte-level vocabularies do."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {byte: 0x100 + i for i, byte in enumerate(unprintable)}


def _family(tokenizer: Tokenizer) -> str | None:
    """Detect the pre-tokenization scheme: "bytes", "words", or ``None`` if unrecognised."""
    normalizer, pre_tokenizer = (
        json.loads(step.__getstate__()) if step else {}
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    )
    *earlier_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return None
    if last_step["use_regex"]:
        return None if earlier_steps or normalizer else "bytes"
    word_split = {"type": "Split", "pattern": {"Regex": _WORD_PATTERN}}
    is_word_split = earlier_steps == [
        {**word_split, "behavior": "Removed", "invert": True}
    ]
    return (
        "words"
        if is_word_split and normalizer.get("normalizers") == _WORD_NORMALIZERS
        else None
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 bytes where both families start a new segment, regardless of wider context."""
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    prev2 = padded[:-3]
    prev = padded[1:-2]
    next_byte = padded[3:]

    def is_letter(byte: np.ndarray) -> np.ndarray:
        return (byte | 0x20) - np.uint8(ord("a")) < 26

    def is_visible(byte: np.ndarray) -> np.ndarray:
        return byte - np.uint8(0x21) < 0x5E

    # All non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    next_not_space = (next_byte >= _LATIN_LEAD_BYTE) & (next_byte - np.uint8(0xE1) > 2)
    word_starts = (data == ord(" ")) & (is_visible(next_byte) | next_not_space)
    after_letter = is_letter(prev) | (
        (prev2 == _LATIN_LEAD_BYTE) & ((prev | 0x20) != 0xB7)
    )
    word_ends = after_letter & (
        (data == ord(".")) | (data == ord(",")) | (data == ord("\n"))
    )
    line_starts = (prev == ord("\n")) & is_visible(prev2)
    return (
        word_starts
        | word_ends
        | (line_starts & (is_letter(data) | (data == _LATIN_LEAD_BYTE)))
    )
