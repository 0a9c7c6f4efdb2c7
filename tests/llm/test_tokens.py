"""Tests for encoding, packing and token files, using the tokenizers library as the reference."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlake.llm import bpe, jobs
from lendlake.llm.packing import (
    OpenWindows,
    Piece,
    pack_documents,
    build_training_sequences,
)
from lendlake.llm.token_files import read_document_lengths, write_token_files
from lendlake.llm.tokenizing import TOKEN_DTYPE, Encoder

# Synthetic fragments that cover edge cases in pre-tokenizer patterns and normalization.
FRAGMENTS = [
    *" \n\t\r.,'!×÷éÉßÿµΣςİ0179aAsz  　\u0085̴̣́\x00\x1c中😀",
    *["  ", "\n\n", "'s", "'ll", "the", " The", "<|endoftext|>", "<|", "한", "하"],
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def encoder(path: str) -> Encoder:
    return Encoder(Path(path).read_text())


def encode_reference(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_DTYPE).tolist()


@pytest.fixture(params=["byte_tokenizer", "word_tokenizer"], scope="module")
def tokenizer(request) -> str:
    return request.getfixturevalue(request.param)


@settings(max_examples=400, deadline=None)
@given(batch=st.lists(texts | st.text(), min_size=1, max_size=6))
def test_encoder_matches_reference_token_ids(tokenizer, batch):
    encoded = encoder(tokenizer).encode(pa.array(["skipped", *batch]).slice(1))
    assert list(map(unpacked, encoded.to_pylist())) == [
        encode_reference(tokenizer, text) for text in batch
    ]


def test_unknown_pre_tokenizer_falls_back_to_library(byte_tokenizer):
    config_json = (
        Path(byte_tokenizer)
        .read_text()
        .replace('"use_regex": true', '"use_regex": false')
    )
    config_json = config_json.replace('"use_regex":true', '"use_regex":false')
    (ids,) = Encoder(config_json).encode(pa.array(["it's a.\n\nb c"])).to_pylist()
    assert unpacked(ids) == Tokenizer.from_str(config_json).encode("it's a.\n\nb c").ids


def encode_in_chunks(path: str, text: str, leaf_bytes: int) -> list[int]:
    chunks = bpe.split_text_recursively(text, leaf_bytes)
    leaves = [
        bpe.EncodedText(chunk, np.array(encode_reference(path, chunk), TOKEN_DTYPE))
        for chunk in chunks
    ]
    return bpe.merge_encodings(leaves, library(path)).ids.tolist()


@settings(max_examples=150, deadline=None)
@given(runs=st.lists(st.tuples(texts, st.sampled_from([1, 1, 3, 40])), max_size=12))
def test_chunked_encoding_matches_full_encoding(tokenizer, runs):
    text = "".join(run * repeats for run, repeats in runs)
    assert encode_in_chunks(tokenizer, text, 300) == encode_reference(tokenizer, text)


@pytest.mark.parametrize(
    "text",
    [
        "a" * 5001,
        "x" + "ab" * 3000,
        "one" + " " * 3000 + "two",
        "'" * 2999 + "s",
        "a" + "̴" * 1500 + "́",
        "".join(random.Random(1).choices("ACGT", k=20_000)),
        "word <|endoftext|>" * 301,
    ],
    ids=["one letter", "periodic", "spaces", "quotes", "marks", "unsplit", "special"],
)
def test_boundary_window_expands_until_encodings_match(tokenizer, text):
    assert encode_in_chunks(tokenizer, text, 700) == encode_reference(tokenizer, text)


def test_encodes_and_decodes_full_documents(documents, prose, tokenizer):
    long_text = prose(3000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Héllo  <|endoftext|>"),
        *[(4, long_text)] * 2,
        (None, long_text),
    ]
    encoded = bpe.encode_documents(documents(rows), tokenizer, leaf_bytes=1000)
    result = bpe.decode_documents(
        encoded.selectExpr("*", "1 AS decoded"), tokenizer
    ).collect()
    expected = [(doc_id, encode_reference(tokenizer, text)) for doc_id, text in rows]
    assert sorted(
        ((r.doc_id, unpacked(r.token_ids)) for r in result), key=str
    ) == sorted(expected, key=str)
    for row in result:
        assert row.decoded == library(tokenizer).decode(unpacked(row.token_ids), False)


def test_round_trip_job_hashes_match_reference(spark, small_dir, word_tokenizer):
    docs = dict(
        jobs.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = jobs.bpe_round_trip(spark, small_dir).collect()
    assert len(result) == len(docs)
    for row in result:
        ids = encode_reference(word_tokenizer, docs[row.doc_id])
        decoded = library(word_tokenizer).decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(np.array(ids, TOKEN_DTYPE).tobytes()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


@given(lengths=st.lists(st.integers(1, 11), max_size=60))
def test_piece_placement_minimizes_sum_of_squares(lengths):
    open_windows = OpenWindows(12)
    for length in lengths:

        def sum_of_squares(level: int) -> int:
            counts = open_windows.levels.copy()
            counts[level] -= 1
            counts[level + length] += 1
            return (counts[1:12] ** 2).sum()

        min_cost = min(
            sum_of_squares(i)
            for i in range(13 - length)
            if i == 0 or open_windows.levels[i]
        )
        open_windows.place(Piece(0, 0, length, length, bytes(4 * length)))
        assert (open_windows.levels**2).sum() == min_cost


def sequence_fills(pieces, window: int) -> list[int]:
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= window
    return sorted(token_counts.values())


@pytest.mark.parametrize("options", [{}, {"top_up": False}, {"max_open_windows": 2}])
def test_packs_every_token_exactly_once(documents, prose, byte_tokenizer, options):
    rows = [(n, prose(n % 37)) for n in range(200)] + [
        (-1, None),
        (None, "x"),
        (-2, prose(5000)),
    ]
    pieces = pack_documents(
        documents(rows), byte_tokenizer, window=64, **options
    ).collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: row.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpacked(piece.token_ids)
    assert tokens_by_doc == {
        doc_id: [*encode_reference(byte_tokenizer, text), 0] for doc_id, text in rows
    }
    sequence_lengths = sequence_fills(pieces, 64)
    if not options:
        assert sequence_lengths[3] == 64
    if options == {"top_up": False}:
        assert all(piece.start % 64 == 0 for piece in pieces)
        assert sum(sequence_lengths) > 0.93 * 64 * len(sequence_lengths)


def test_pads_sequences_and_preserves_duplicate_rows(documents, byte_tokenizer):
    pieces = pack_documents(
        documents([(1, "a b"), (1, "a b")], 1), byte_tokenizer, window=8
    )
    (sequence,) = build_training_sequences(pieces, window=8, padding_id=9).collect()
    assert unpacked(sequence.token_ids) == [
        *encode_reference(byte_tokenizer, "a b"),
        0,
    ] * 2 + [9, 9]
    assert [tuple(piece) for piece in sequence.pieces] == [(0, 1, 3), (3, 1, 3)]


def test_packing_job_checksums_each_piece(spark, small_dir, byte_tokenizer):
    docs = (
        jobs.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids = {
        doc_id: np.array([*encode_reference(byte_tokenizer, text), 0], TOKEN_DTYPE)
        for doc_id, text in docs
    }
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    assert sum(sequence_fills(pieces, 1024)) == sum(map(len, ids.values()))
    for row in pieces:
        assert row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )


@pytest.mark.parametrize("block_tokens", [1, 4, 1000])
def test_reads_document_lengths_across_block_boundaries(spark, tmp_path, block_tokens):
    # The first ID's high byte and the second's low byte form a misaligned separator (7).
    files = {
        "a b%.bin": [0x0700, 0x0100, 7, 7, *[5] * 9, 7, 3],
        "c.bin": [7],
        "empty.bin": [],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, "<u2").tobytes() + b"\x07"[: len(ids) % 2]
        )
    result = read_document_lengths(
        spark, str(tmp_path), 7, block_tokens=block_tokens
    ).collect()
    assert sorted((row.file[-5:], *row[1:]) for row in result) == [
        ("%.bin", 0, 0, 2, True),
        ("%.bin", 1, 3, 0, True),
        ("%.bin", 2, 4, 9, True),
        ("%.bin", 3, 14, 1, False),
        ("c.bin", 0, 0, 0, True),
    ]


@pytest.mark.parametrize("token_bytes", [2, 4])
def test_token_file_round_trip_preserves_document_lengths(
    spark, documents, prose, byte_tokenizer, tmp_path, token_bytes
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a <|endoftext|> b"),
        (4, prose(9000)),
        *[(None, "same")] * 2,
    ]
    output_dir = str(tmp_path / "tokens")
    reference_tokenizer = Tokenizer.from_file(byte_tokenizer)
    reference_tokenizer.encode_special_tokens = True
    write_token_files(documents(rows), output_dir, byte_tokenizer, 50256, token_bytes)
    result = read_document_lengths(
        spark, output_dir, 50256, token_bytes, block_tokens=500
    ).collect()
    assert sorted(row.n_tokens for row in result) == sorted(
        len(reference_tokenizer.encode(text or "").ids) for _, text in rows
    )


def test_empty_input_returns_no_rows(spark, documents, byte_tokenizer, tmp_path):
    empty_docs = documents([])
    write_token_files(empty_docs, str(tmp_path / "tokens"), byte_tokenizer, 50256)
    assert read_document_lengths(spark, str(tmp_path / "tokens"), 50256).count() == 0
    assert pack_documents(empty_docs, byte_tokenizer).count() == 0
    encoded = bpe.encode_documents(empty_docs, byte_tokenizer)
    assert bpe.decode_documents(encoded, byte_tokenizer).count() == 0
