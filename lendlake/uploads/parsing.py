"""Parse CSV files uploaded by branches, stored as one whole file per row.

Every file has its own header, so Spark's CSV reader, which takes one schema per scan, cannot be
used. Files are split into lines and fields with built-in expressions, in the task that reads them.

A line ends at LF or CRLF, even inside quotes, so an unbalanced quote corrupts one line and not the
rest of the file. A field must either contain no quotes or be fully quoted, with inner quotes
doubled; otherwise the line is malformed. The first non-empty line is the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import ascii_lower, empty_to_null
from lendlake.operators.joins import skew_join
from lendlake.operators.rows import filter_without_pushdown
from lendlake.runtime import materialize
from lendlake.sources.csv_lines import is_malformed, split_fields
from lendlake.sources.feeds import ALL_FEEDS

BYTE_ORDER_MARK = "\ufeff"


def fingerprint() -> Column:
    """Return a hash of the feed, file name and content, used to detect duplicate uploads."""
    column_hashes = [F.sha2(name, 256) for name in ("feed", "file_name", "content")]
    return F.sha2(F.concat_ws(":", *column_hashes), 256)


def scan_uploads(uploads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse well-formed data lines into ``file_id``, ``line_no``, ``header`` and ``columns``.

    Each column is read as a string from the first header field with its name, ignoring ASCII case.
    It is null if the file lacks it, the line is too short or the field is empty.
    """
    column_indices = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    files = _with_header(uploads).withColumn("places", column_indices)
    lines = _explode_lines(files, F.when(F.col("header").isNotNull(), F.col("lines")))
    data_rows = lines.filter(F.col("line_no") > F.col("header_no"))
    return filter_without_pushdown(data_rows, F.col("fields").isNotNull()).select(
        "file_id",
        "line_no",
        "header",
        *[
            empty_to_null(F.expr(f"get(fields, places[{index}])")).alias(name)
            for index, name in enumerate(columns)
        ],
    )


def data_lines(uploads: DataFrame) -> DataFrame:
    """Return each line's ``fields`` (null if malformed) for files with a parseable ``header``.

    The header line is included with ``is_data`` false, so every such file has at least one row.
    """
    files = _with_header(uploads)
    lines = _explode_lines(files, F.when(F.col("header").isNotNull(), F.col("lines")))
    return lines.selectExpr(
        "file_id", "header", "fields", "line_no > header_no AS is_data"
    )


def broken_lines(uploads: DataFrame) -> DataFrame:
    """Return malformed lines, including headers, with their file and line number."""
    files_with_quotes = uploads.filter(F.col("content").contains('"'))
    return (
        _explode_lines(files_with_quotes, _lines())
        .filter(is_malformed(F.col("line")))
        .select("feed", "file_id", "line_no", "line")
    )


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per file: invalid line counts, header mismatches and the file it duplicates.

    The counts are null for a file without a parseable header.
    """
    expected = F.lit([]).cast("array<string>")
    for feed in ALL_FEEDS:
        expected = F.when(
            F.col("feed") == feed.name, F.lit(list(feed.columns))
        ).otherwise(expected)
    field_counts = F.transform(
        F.expr("slice(array_remove(lines, ''), 2, size(lines))"),
        lambda line: F.array_size(split_fields(line)),
    )
    files = _with_header(uploads.withColumn("fingerprint", fingerprint())).withColumns(
        {
            "expected": expected,
            "widths": F.when(F.col("header").isNotNull(), field_counts),
        }
    )
    file_stats = materialize(
        files.selectExpr(
            "fingerprint",
            "file_id",
            "feed",
            "header IS NOT NULL AS readable",
            "array_size(widths) AS data_lines",
            "array_size(filter(widths, width -> width IS NULL)) AS broken_lines",
            "array_size(filter(widths, width -> width < size(header))) AS short_lines",
            "array_size(filter(widths, width -> width > size(header))) AS long_lines",
            "array_size(array_except(expected, header)) AS missing_columns",
            "array_size(filter(header, h -> NOT array_contains(expected, h))) AS unknown_columns",
        )
    )
    originals = file_stats.groupBy("fingerprint").agg(
        F.min("file_id").alias("original")
    )
    return (
        skew_join(file_stats, originals, ["fingerprint"])
        .withColumn("resend_of", F.nullif("original", "file_id"))
        .drop("fingerprint", "original")
    )


def _lines() -> Column:
    content = F.col("content")
    has_bom = content.startswith(BYTE_ORDER_MARK)
    text = F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def _with_header(uploads: DataFrame) -> DataFrame:
    """Add ``lines``, the lower-case ``header`` (null if missing or malformed) and ``header_no``."""
    return (
        uploads.withColumn("lines", _lines())
        .withColumn("header_line", F.expr("get(array_remove(lines, ''), 0)"))
        .withColumns(
            {
                "header": split_fields(ascii_lower(F.col("header_line"))),
                "header_no": F.array_position("lines", F.col("header_line")),
            }
        )
    )


def _explode_lines(files: DataFrame, lines: Column) -> DataFrame:
    """Return one row per non-empty line, with its ``line_no`` and ``fields``."""
    return (
        files.select("*", F.posexplode(lines).alias("index", "line"))
        .filter(F.col("line") != "")
        .withColumns(
            {"line_no": F.col("index") + 1, "fields": split_fields(F.col("line"))}
        )
    )
