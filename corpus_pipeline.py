"""Corpus preprocessing pipeline from raw documents to packed training sequences.

Each stage reads the previous stage's output from Parquet in the shared folder. All but the last
return the ``documents`` columns: doc_id, text, lang, source and n_chars. Extra columns are
dropped, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.jaccard_join import drop_near_duplicates
from lendlake.llm.jobs import (
    BYTE_TOKENIZER,
    read_corpus_table,
    fit_and_identify_languages,
)
from lendlake.llm.line_chunks import remove_repeated_chunks
from lendlake.llm.packing import pack_documents
from lendlake.llm.tokenizing import get_tokenizer_path
from lendlake.operators.bitmaps import KeyBitmap, null_safe_anti_join
from lendlake.runtime import materialize, resolve_output_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an unknown or low-confidence language, including null and empty texts.

    Rows are keyed by id, text and source, so duplicates are kept or dropped together. A null id,
    label or source does not cause a row to be rejected.
    """
    join_keys = ["doc_id", "content_hash"]
    docs = docs.select(
        *DOCUMENT_COLUMNS, F.xxhash64("text", "source").alias("content_hash")
    )
    rejected = materialize(
        fit_and_identify_languages(docs, join_keys)
        .filter("NOT accepted")
        .select(join_keys)
    )
    return null_safe_anti_join(docs, rejected, join_keys).select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that occur in an earlier document, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Unmodified documents pass through, even if null.
    """
    cleaned = remove_repeated_chunks(docs.select(DOCUMENT_COLUMNS))
    is_modified = F.col("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    filtered = cleaned.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each cluster's lowest id.

    Line deduplication removes the lines that near-duplicates would match on, so modified documents
    are also matched on their original text when ``sf_dir`` is given. Rows with no words or a null
    id never match and are kept. Rows that share an id are kept or dropped together.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    pre_dedup_docs = None
    if sf_dir:
        originals = read_corpus_table(spark, sf_dir, "documents").select(
            "doc_id", "text"
        )
        new_hashes, old_hashes = (
            df.selectExpr("doc_id", "xxhash64(text) AS hash")
            for df in (docs, originals)
        )
        modified_ids = materialize(
            new_hashes.join(old_hashes, ["doc_id", "hash"], "left_anti").select(
                "doc_id"
            )
        )
        candidates = KeyBitmap(modified_ids, ["doc_id"]).maybe_wanted(originals)
        pre_dedup_docs = materialize(
            candidates.join(modified_ids, "doc_id", "left_semi")
        )
    return drop_near_duplicates(
        docs, also_as=pre_dedup_docs, shingle_words=5, min_percent=80
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack rows into segments of 1,024-token sequences; null text yields a separator."""
    return pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER), window=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Stage outputs are retained until the application ends."""
    output_dir = resolve_output_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
