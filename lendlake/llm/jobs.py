"""Jobs that run each operator on a directory of corpus tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding). Jobs return
digests instead of large outputs so that runs can be compared; the underlying operators return the
full texts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import bpe, chat, language, neighbour_graph, token_files
from lendlake.llm.batches import column
from lendlake.llm.hash_index import exact_duplicates
from lendlake.llm.jaccard_join import cluster_near_duplicates
from lendlake.llm.line_chunks import remove_repeated_chunks
from lendlake.llm.main_text import extract_main_text
from lendlake.llm.packing import pack_documents
from lendlake.llm.periodic_runs import find_periodic_runs, summarize_runs
from lendlake.llm.personal_data import find_personal_data, summarize_spans
from lendlake.llm.tokenizing import TOKEN_DTYPE, get_tokenizer_path
from lendlake.llm.turn_repair import repair_conversations, with_digests
from lendlake.runtime import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 50256

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?</\1>|<[^<>]*>|&\w+;"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, get_tokenizer_path(BYTE_TOKENIZER), window=1024).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation and return digests of the parsed output."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return compute_chat_digests(
        turns.withColumn("record", chat.to_json_record("role", "text"))
    )


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format records in any supported schema by ``conv_id`` and ``turn``, then parse them back."""
    turns = chat.normalize_turns(records, order_column="turn")
    return chat.parse_formatted_conversations(chat.format_conversations(turns))


def token_file_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export documents to flat token files and read back each document's token count."""
    output_dir = f"{resolve_output_folder(spark)}/tokens"
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), END_OF_TEXT
    )
    lengths = token_files.read_document_lengths(spark, output_dir, END_OF_TEXT)
    return lengths.withColumn("file", F.regexp_extract("file", r"/(part-\d+)[^/]*$", 1))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    graph = neighbour_graph.build_graph(embeddings)
    return neighbour_graph.search(graph, embeddings.filter("vec_id % 20 = 0"), k=20)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated line chunks and return each document's text and removed line count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_chunks(docs.select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text and markup, using its source as the host."""
    return fit_and_identify_languages(
        read_corpus_table(spark, data_dir, "documents"), ["doc_id"]
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, declared language, top-level domain and host."""
    model = language.fit_trigrams(read_corpus_table(spark, data_dir, "documents"))
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        "url",
        language.extract_declared_language(column("html")).alias("declared"),
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
    )
    return language.identify_languages(
        pages,
        model,
        ["page_id", "declared"],
        address_column="url",
        declared_column="declared",
    )


def fit_and_identify_languages(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Fit a model on a bounded, labelled sample of ``docs`` and identify each row's language."""
    declared_language = language.extract_declared_language(
        column("text").cast("string")
    )
    input_df = docs.select(*keys, "text", "source", declared_language.alias("declared"))
    return language.identify_languages(
        input_df,
        language.fit_trigrams(docs),
        keys,
        address_column="source",
        declared_column="declared",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=4, min_percent=85)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    encoded = bpe.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return bpe.decode_documents(encoded, tokenizer_path).select(
        "doc_id",
        (F.octet_length("token_ids") / TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, counting characters removed as host template or by markup."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "repeated_chars",
        "marked_chars",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the number of documents with identical text."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's errors, minimum-cost repair edits and a digest of the result."""
    return with_digests(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's periodic runs of at least 24 words and three repetitions."""
    return summarize_runs(
        find_periodic_runs(read_corpus_table(spark, data_dir, "documents"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII spans, detected by a model fitted on the same documents."""
    return summarize_spans(
        find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    )
