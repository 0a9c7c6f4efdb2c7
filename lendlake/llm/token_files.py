"""Write flat token files without an index, and read the length of every document in them.

A file contains only little-endian token ids, with a separator id after each document. Tasks scan
blocks of the file for separators, and a prefix scan over one summary row per block gives the start
offset of each block's first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.batches import (
    to_flat_bytes,
    from_flat_bytes,
    map_arrow,
    map_rows,
    slice_batches,
    as_utf8_column,
)
from lendlake.llm.tokenizing import TOKEN_DTYPE, Encoder, broadcast_tokenizer
from lendlake.runtime import materialize

BLOCK_TOKENS = 2**22


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    separator_id: int,
    token_bytes: int = 2,
    text_column: str = "text",
) -> None:
    """Write one flat token file per partition to ``folder``, which must not already exist.

    Special token strings are encoded as ordinary text, so they cannot end a document. A null or
    empty text writes only the separator. The job fails if an id does not fit in ``token_bytes`` or
    equals the separator. Rows are not deduplicated, other columns are ignored, and empty input
    writes no documents.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    storage_dtype = np.dtype(f"<u{token_bytes}")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or Encoder(
                tokenizer_broadcast.value, special_tokens=False
            )
            data, offsets = to_flat_bytes(encoder.encode(batch["text"]))
            ids = data.view(TOKEN_DTYPE)
            if (ids == separator_id).any() or ids.max(initial=0) > np.iinfo(
                storage_dtype
            ).max:
                raise ValueError(
                    f"An id is the separator or does not fit {token_bytes} bytes."
                )
            offsets = offsets // TOKEN_DTYPE.itemsize * token_bytes
            packed_ids = from_flat_bytes(
                ids.astype(storage_dtype), offsets, pa.binary()
            )
            yield pa.record_batch({"ids": packed_ids})

    # The text format writes each value's bytes unchanged, followed by the line separator.
    separator = np.array([separator_id], storage_dtype).tobytes().decode("latin-1")
    encoded = map_arrow(
        docs.select(as_utf8_column(text_column).alias("text")),
        encode_batches,
        "ids binary",
    )
    writer = encoded.select(F.col("ids").cast("string")).write.option(
        "encoding", "ISO-8859-1"
    )
    writer.text(folder, compression="none", lineSep=separator)


def read_document_lengths(
    spark: SparkSession,
    path: str,
    separator_id: int,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the files at ``path``, which Arrow must also be able to read.

    ``document`` is the zero-based index within ``file``, ``start`` is the offset of the first
    token, and ``n_tokens`` excludes the separator. Two consecutive separators delimit an empty
    document. Tokens after a file's last separator form a document with ``terminated`` set to false.
    A document may span any number of blocks. Empty files produce no rows, and trailing bytes that
    do not form a whole token are ignored.
    """
    storage_dtype = np.dtype(f"<u{token_bytes}")

    def find_document_ends(blocks: Iterator[tuple]) -> Iterator[tuple]:
        for file, file_tokens, block_start in blocks:
            block_end = min(block_start + block_tokens, file_tokens)
            fs, fs_path = FileSystem.from_uri(_to_arrow_uri(file))
            with fs.open_input_file(fs_path) as f:
                data = f.read_at(
                    (block_end - block_start) * token_bytes, block_start * token_bytes
                )
            tokens = np.frombuffer(data, storage_dtype)
            doc_ends = block_start + np.flatnonzero(tokens == separator_id)
            if block_end == file_tokens and tokens[-1] != separator_id:
                doc_ends = np.append(doc_ends, block_end)
            yield file, block_start, file_tokens, doc_ends

    files = spark.read.format("binaryFile").load(path)
    file_sizes = files.select(
        "path", F.floor(F.col("length") / token_bytes).alias("file_tokens")
    )
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = file_sizes.filter("file_tokens > 0").withColumn(
        "first", F.explode(block_starts)
    )
    # Each row represents megabytes of input, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scanned_blocks = materialize(
        map_rows(
            blocks.repartition(n_partitions, "path", "first"),
            find_document_ends,
            "file string, first long, file_tokens long, ends array<long>",
        )
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned_blocks.select(
        "file",
        "first",
        F.size("ends").alias("count"),
        F.array_max("ends").alias("last"),
    ).select(
        "file",
        "first",
        F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last").over(preceding_window), F.lit(-1)).alias("last_end"),
    )
    doc_start = F.coalesce(F.get("ends", F.col("index") - 1), F.col("last_end")) + 1
    return (
        scanned_blocks.join(block_offsets, ["file", "first"])
        .select("*", F.posexplode("ends").alias("index", "end"))
        .select(
            "file",
            (F.col("documents_before") + F.col("index")).alias("document"),
            doc_start.alias("start"),
            (F.col("end") - doc_start).alias("n_tokens"),
            (F.col("end") < F.col("file_tokens")).alias("terminated"),
        )
    )


def _to_arrow_uri(hadoop_path: str) -> str:
    """Convert a Hadoop path to a URI that Arrow accepts."""
    return quote(hadoop_path.replace("s3a://", "s3://", 1), safe=":/@")
