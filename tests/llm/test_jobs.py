"""Test the chat and token jobs on sample tables against plain Python and the tokenizers library."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from tokenizers import Tokenizer

from lendlake.llm import jobs


def test_formatted_conversations_round_trip(spark, small_dir):
    full_texts = defaultdict(str)
    loss_texts = defaultdict(str)
    for row in (
        jobs.read_corpus_table(spark, small_dir, "conversations")
        .orderBy("turn")
        .collect()
    ):
        full_texts[row.conv_id] += f"{row.role}\n{row.text}\n"
        loss_texts[row.conv_id] += row.text * (row.role == "assistant")
    actual = jobs.formatted_conversations(spark, small_dir).collect()
    assert {row.conv_id: [row.turns_sha256, row.loss_sha256] for row in actual} == {
        conv_id: [
            sha256(texts[conv_id].encode()).hexdigest()
            for texts in (full_texts, loss_texts)
        ]
        for conv_id in full_texts
    }


def test_token_counts_match_tokenizer(spark, small_dir, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    texts = [
        row.text
        for row in jobs.read_corpus_table(spark, small_dir, "documents").collect()
    ]
    actual = jobs.token_file_lengths(spark, small_dir).orderBy("file", "document")
    assert [row.n_tokens for row in actual.collect()] == [
        len(tokenizer.encode(x)) for x in texts
    ]
