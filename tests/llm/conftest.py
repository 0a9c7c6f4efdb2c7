from __future__ import annotations

import os
import random

import pytest

from lendlake.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from lendlake.llm.tokenizing import get_tokenizer_path


def _tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return get_tokenizer_path(name)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return _tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return _tokenizer(WORD_TOKENIZER)


@pytest.fixture
def prose():
    """Return a function that generates seeded random text with a given word count."""
    rng = random.Random(7)

    def generate_text(count: int, letters: str = "abcdefghilmnoprstu") -> str:
        return " ".join(
            "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)
        )

    return generate_text


@pytest.fixture
def documents(spark):
    """Return a factory for (doc_id, text) DataFrames with extra columns to test name collisions."""

    def create_documents(rows, partitions: int = 3):
        df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
            partitions
        )
        colliding = (
            "row key lines chunk cut region digest token_ids `a.b` _bitmap_word".split()
        )
        return df.selectExpr("*", *[f"'x' AS {name}" for name in colliding])

    return create_documents
