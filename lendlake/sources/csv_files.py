"""Read headered CSV by column name, and write it so that every value round-trips unchanged."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.cell_types import (
    compatible_type_mask,
    narrowest_type,
    cast_text,
)
from lendlake.operators.bitmaps import KeyBitmap
from lendlake.operators.rows import cells, filter_without_pushdown, quoted, union_all
from lendlake.operators.tallies import RowCounter
from lendlake.sources.csv_lines import (
    field_count,
    is_malformed,
    split_fields,
    split_record,
)
from lendlake.sources.csv_records import (
    BROKEN,
    ENCLOSED,
    RECORD,
    WRONG_HEADER,
    ClassifiedLines,
    classify_lines,
)
from lendlake.sources.feeds import Feed
from lendlake.sources.literals import create_literal_table

# Receives the malformed lines as a DataFrame with ``file`` and ``line`` columns.
QuarantineHandler = Callable[[DataFrame], None]
Location = str | os.PathLike | Sequence[str | os.PathLike]

# RFC 4180: quotes are doubled, backslashes are literal, and whitespace is preserved. If unset,
# charToEscapeQuoteEscaping defaults to NUL, which the parser then drops from quoted values.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for files that this library writes and reads. An explicit lineSep stops the parser from
# normalising carriage returns inside a value.
STORED_CSV_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
}

_HEAD_LINES = 8192


class MalformedLinesError(ValueError):
    """Raised for an invalid CSV header, or for a stray quote when no quarantine handler is set."""


class CsvFiles:
    """A splittable reader for a CSV file, or a folder or list of files with the same header.

    Lines end with LF or CRLF and empty ones are skipped. A quoted value may span lines, whereas a
    stray quote invalidates only its own line; :mod:`lendlake.sources.csv_records` distinguishes the
    two. Short rows are padded with nulls and long rows are truncated. Empty fields are null. Empty
    or duplicate column names are suffixed with their position.
    """

    def __init__(self, spark: SparkSession, path: str | list[str]) -> None:
        self.spark = spark
        self._lines, self._header, self.line_end = _read_lines_and_header(spark, path)
        name_counts = Counter(name.lower() for name in self._header)
        self.names = [
            (
                name
                if name and name_counts[name.lower()] == 1
                else f"{name or '_c'}{position}"
            )
            for position, name in enumerate(self._header)
        ]
        self.files = self._lines.inputFiles()
        self._tally: RowCounter | None = None

    def plain_rows(self) -> DataFrame:
        """Return the well-formed single-line records, for use in one action before any validation.

        That action also counts irregular lines. If there are none, the files are not rescanned.
        """
        lines_df = self._lines.withColumn("fields", split_fields(F.col("line")))
        self._tally = RowCounter(lines_df, **self._signs(F.array_size("fields")))
        return self._plain(self._tally.rows)

    def other_rows(self) -> DataFrame:
        """Return multiline records and records whose field count differs from the header's."""
        records_df = self.verdicts.of(RECORD)
        return self._cells(
            records_df.select(split_record(F.col("text")).alias("fields"))
        )

    def rows(self) -> DataFrame:
        """Return all records with string columns."""
        lines_df = self._lines.select("line", "is_header")
        if self.verdicts.count(ENCLOSED):
            enclosed_df = self.verdicts.of(ENCLOSED).selectExpr(
                "text AS line", "false AS is_header"
            )
            bitmap = KeyBitmap(enclosed_df, ["line"])
            lines_df = bitmap.never_wanted(lines_df).union(
                bitmap.maybe_wanted(lines_df).exceptAll(enclosed_df)
            )
        single_line_df = self._plain(
            lines_df.withColumn("fields", split_fields(F.col("line")))
        )
        return (
            single_line_df.union(self.other_rows())
            if self.verdicts.count(RECORD)
            else single_line_df
        )

    def broken_lines(self) -> DataFrame:
        """Return the ``file`` and ``line`` of each malformed line that belongs to no record."""
        return self.verdicts.of(BROKEN).withColumnRenamed("text", "line")

    @cached_property
    def begins_irregular(self) -> bool:
        """Whether any of the first lines is malformed, so ``verdicts`` needs a separate pass."""
        head_df = self._lines.select(is_malformed(F.col("line"))).limit(_HEAD_LINES)
        return any(malformed for malformed, in head_df.collect())

    @cached_property
    def verdicts(self) -> ClassifiedLines:
        """The line classifications. Raises on a header mismatch to avoid misaligned columns."""
        if not self._header or (not self.begins_irregular and self._are_plain()):
            empty_df = create_literal_table(
                self.spark, [], "file string, verdict string, text string"
            )
            return ClassifiedLines(empty_df, {})
        classified = classify_lines(self._lines, len(self._header))
        if classified.count(WRONG_HEADER):
            file = classified.of(WRONG_HEADER).first().file
            raise MalformedLinesError(
                f"In {file}, the header does not conform to {self._header}."
            )
        return classified

    def _are_plain(self) -> bool:
        """Return whether the files hold only one header each and regular single-line records."""
        if self._tally:
            counts = self._tally.counts()
        else:
            checks = self._signs(field_count(F.col("line"))).items()
            counts = self._lines.agg(
                *[F.count_if(check).alias(name) for name, check in checks]
            ).first()
        return not counts["irregular"] and counts["headers"] == len(self.files)

    def _signs(self, num_fields: Column) -> dict[str, Column]:
        is_irregular = (F.col("line") != "") & ~num_fields.eqNullSafe(len(self._header))
        return {"irregular": is_irregular, "headers": F.col("is_header")}

    def _plain(self, lines_df: DataFrame) -> DataFrame:
        predicate = (
            f"array_size(fields) = {len(self._header)} AND line != '' AND NOT is_header"
        )
        return self._cells(filter_without_pushdown(lines_df, F.expr(predicate)))

    def _cells(self, records_df: DataFrame) -> DataFrame:
        names = enumerate(map(quoted, self.names))
        return records_df.selectExpr(
            *[f"nullif(get(fields, {i}), '') AS {name}" for i, name in names]
        )


def scan_csv(
    spark: SparkSession,
    path: str,
    *,
    infer: bool = False,
    set_aside: QuarantineHandler | None = None,
) -> DataFrame:
    """Read records with :class:`CsvFiles` after validating quotes and headers in parallel.

    Malformed lines are quarantined via ``set_aside``; without it, they raise an error. Columns are
    strings unless ``infer`` is set. Schema inference takes another pass and ignores malformed lines.
    """
    reader = CsvFiles(spark, path)
    if reader.verdicts.count(BROKEN):
        if not set_aside:
            file = reader.broken_lines().first().file
            raise MalformedLinesError(
                f"{file} has a stray quote; land it to see the lines."
            )
        set_aside(reader.broken_lines())
    return with_inferred_types(reader.rows()) if infer else reader.rows()


@dataclass(frozen=True)
class CsvImport:
    """The result of a CSV import: the stored ``records`` and ``broken_lines``, and their counts."""

    records: DataFrame
    broken_lines: DataFrame
    n_records: int
    n_broken: int


def import_csv(
    spark: SparkSession,
    path: str,
    output_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> CsvImport:
    """Import headered CSV into two new Parquet tables in ``output_dir``.

    One holds the records after ``transform`` is applied, and the other holds the malformed lines.
    """
    reader = CsvFiles(spark, path)
    observation = Observation()
    tables = {
        "records": transform(reader.rows()).observe(
            observation, F.count("*").alias("rows")
        ),
        "broken_lines": reader.broken_lines(),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}")
        tables[name] = spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
    return CsvImport(
        *tables.values(), observation.get["rows"], reader.verdicts.count(BROKEN)
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest of ``cell_types.TYPES`` that fits all its values."""
    if not (string_cols := [name for name, dtype in df.dtypes if dtype == "string"]):
        return df
    inferred_type = narrowest_type(F.bit_and(compatible_type_mask(F.col("value"))))
    types = cells(df, string_cols).groupBy("column_name").agg(inferred_type).collect()
    return df.withColumns(
        {name: cast_text(F.col(quoted(name)), dtype) for name, dtype in types}
    )


def export_csv(df: DataFrame, path: str) -> str:
    """Write a table as a new folder of headered CSV files, and return its path."""
    df.write.options(**STORED_CSV_OPTIONS).csv(path)
    return path


def read_feed(
    spark: SparkSession,
    feed: Feed,
    location: Location,
    *,
    set_aside: QuarantineHandler | None = None,
) -> DataFrame:
    """Read a feed as string columns from one or more locations, whose schemas may differ.

    A location is headered CSV, or Parquet if its name ends in ``.parquet``. Known columns are
    matched case-insensitively in any order; unknown ones are kept and missing ones are not added.
    """
    dfs = [
        (
            spark.read.parquet(path)
            if is_parquet(path)
            else scan_csv(spark, path, set_aside=set_aside)
        )
        for path in to_paths(location)
    ]
    return union_all(cast_feed_to_strings(df, feed) for df in dfs)


def to_paths(location: Location) -> list[str]:
    paths = [location] if isinstance(location, (str, os.PathLike)) else location
    return list(map(os.fspath, paths))


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def cast_feed_to_strings(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast every column to string and lowercase the names of those that the feed declares."""
    if not df.columns:
        return create_literal_table(df.sparkSession, [], feed.raw_schema)
    aliases = {
        name: name.lower() if name.lower() in feed.columns else name
        for name in df.columns
    }
    return df.selectExpr(
        *[
            f"CAST({quoted(old)} AS string) AS {quoted(new)}"
            for old, new in aliases.items()
        ]
    )


def _read_lines_and_header(
    spark: SparkSession, path: str | list[str], line_sep: str = "\n"
) -> tuple[DataFrame, list[str], str]:
    """Return the lines for :func:`classify_lines`, any header fields, and the line separator."""
    lines_df = spark.read.text(path, lineSep=line_sep).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS raw",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
    fields = split_fields(F.col("line"))
    first_row = (
        lines_df.filter("block = 0 AND line != ''")
        .select("file", "line", fields)
        .first()
    )
    file, line, header = first_row or (None, "", [])
    if "\r" in line:
        return _read_lines_and_header(spark, path, "\r")
    if header is None:
        raise MalformedLinesError(f"The header of {file} has a stray quote.")

    # A cheap two-character prefix check rules out nearly all non-header lines.
    unquoted_header = ",".join(header)
    prefixes = [
        F.lower(F.lit(text[:2]))
        for text in (unquoted_header, f'"{unquoted_header}', '""', ',"')
    ]
    matches_header = F.lower(F.array_join(fields, "\n")) == F.lower(
        F.lit("\n".join(header))
    )
    is_header = F.lower(F.substring("line", 1, 2)).isin(
        *prefixes
    ) & matches_header.eqNullSafe(True)
    return lines_df.withColumn("is_header", is_header), header, line_sep
