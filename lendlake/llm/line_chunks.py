"""Deduplicate repeated line spans across a corpus using content-defined chunking.

Each line is hashed once, and a rolling hash is computed over the line hashes, in a window that
expands over short lines until it reaches a minimum character count. A chunk starts wherever that
hash is a multiple of ``spacing``. These boundaries depend only on the window's content, so a
passage is split the same way regardless of its position. Chunks with duplicate hashes are compared
byte for byte, and confirmed duplicates are removed in full.

The edges of a passage, and passages shorter than a chunk, share their chunks with other text. To
cover them, matches are extended window by window into the remaining chunks, also by comparing bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import column, as_id_column
from lendlake.operators.bitmaps import KeyBitmap
from lendlake.operators.joins import skew_join
from lendlake.runtime import materialize

SPACING = 4

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_POSITION_COLUMNS = ["first_line", "n_lines"]


def build_line_chunks(
    docs: DataFrame,
    window: int = 2,
    min_chars: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
    spacing: int = SPACING,
) -> DataFrame:
    """Return one row per ``chunk``, with 0-based ``first_line``, ``n_lines``, hash and ``windows``.

    Lines are split on line feeds. A window is the shortest span that starts or ends at a given line
    and has at least ``window`` lines and ``min_chars`` characters. A chunk contains ``spacing``
    windows on average and extends to the end of its last window.
    """
    text = column(text_column).cast("string")
    lines_df = docs.select(
        as_id_column(id_column).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        _evaluate_once(F.split(text, "\n")).alias("lines"),
    )

    def update_hash(acc: Column, line_hash: Column) -> Column:
        rotated = F.shiftleft(acc, 7).bitwiseOR(F.shiftrightunsigned(acc, 57))
        return rotated.bitwiseXOR(line_hash)

    def build_span(first_line: Column, n_lines: Column) -> Column:
        hashes = F.slice("hashes", first_line + 1, n_lines)
        chunk_hash = F.aggregate(hashes, F.lit(1).cast("long"), update_hash).alias(
            "chunk_hash"
        )
        return F.struct(
            first_line.alias("first_line"), n_lines.alias("n_lines"), chunk_hash
        )

    def build_forward_window(n_lines: Column, line_idx: Column) -> Column:
        return F.when(n_lines.isNotNull(), build_span(line_idx, n_lines))

    def build_backward_window(n_lines: Column, line_idx: Column) -> Column:
        first_line = line_idx - n_lines + 1
        return F.when(
            F.get("ahead", first_line) != n_lines, build_span(first_line, n_lines)
        )

    def mark_boundary(span: Column, idx: Column) -> Column:
        # Repetitive text may never hash to a multiple of spacing, so also cap the chunk size.
        return F.when(
            (span["chunk_hash"] % spacing == 0) | (idx % (256 * spacing) == 0), idx
        )

    def build_chunk(start: Column, idx: Column) -> Column:
        end = F.coalesce(F.get("boundaries", idx + 1), F.size("runs"))
        windows = F.slice("runs", start + 1, end - start)
        first_line = F.get("runs", start)["first_line"]
        end_line = F.array_max(
            F.transform(windows, lambda span: span["first_line"] + span["n_lines"])
        )
        return build_span(first_line, end_line - first_line).withField(
            "windows", windows
        )

    backward_counts = _min_chunk_line_counts("sizes", -1, window, min_chars)
    spans = F.concat(
        F.transform("ahead", build_forward_window),
        F.transform(backward_counts, build_backward_window),
    )
    derived_columns = {
        "sizes": F.transform("lines", lambda line: F.length(line) + 1),
        "hashes": F.transform("lines", lambda line: F.xxhash64(line)),
        "ahead": _min_chunk_line_counts("sizes", 1, window, min_chars),
        "runs": F.sort_array(F.array_compact(spans)),
        "boundaries": F.array_compact(F.transform("runs", mark_boundary)),
        "chunks": F.transform("boundaries", build_chunk),
    }
    for name, expr in derived_columns.items():
        lines_df = lines_df.withColumn(name, _evaluate_once(expr))
    chunks_df = lines_df.select("*", F.inline("chunks"))
    return chunks_df.select(
        *_DOCUMENT_KEYS,
        *_POSITION_COLUMNS,
        "chunk_hash",
        "windows",
        _join_lines(F.lit(0)),
    )


def find_repeated_chunks(chunks_df: DataFrame) -> DataFrame:
    """Return the duplicate chunks, plus the duplicate windows within the remaining chunks.

    A span is a duplicate if the same bytes occur at an earlier, non-overlapping position, ordered
    by document id and then by line. ``whole`` is true for chunks and false for windows. Only hashes
    are counted across the full corpus; bytes are fetched for hashes that occur more than once.
    """
    chunks_df = chunks_df.filter(F.col("doc_id").isNotNull())
    chunk_span = F.array(F.struct(*_POSITION_COLUMNS, "chunk_hash"))
    hashes_df = chunks_df.select(F.inline(F.array_union(chunk_span, "windows")))
    duplicate_hashes = KeyBitmap(
        hashes_df.groupBy("chunk_hash").count().filter("count > 1"), ["chunk_hash"]
    )
    candidates_df = materialize(
        duplicate_hashes.maybe_wanted(
            _expand_partial_chunks(duplicate_hashes.marked(chunks_df, "whole"))
        )
    )

    flagged_df = materialize(_flag_duplicate_chunks(candidates_df.filter("whole")))
    remaining_df = flagged_df.filter("NOT repeats").withColumn("whole", F.lit(False))
    windows_df = duplicate_hashes.maybe_wanted(
        _expand_partial_chunks(remaining_df)
    ).union(candidates_df.filter("NOT whole"))
    return (
        flagged_df.union(_flag_duplicate_chunks(windows_df))
        .filter("repeats")
        .select(*_DOCUMENT_KEYS, *_POSITION_COLUMNS, "whole")
    )


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    min_chars: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate line spans in ``docs``, keeping the first occurrence, and add ``removed_lines``.

    A line is removed if and only if it belongs to a span of at least ``window`` lines and
    ``min_chars`` characters that has an earlier, non-overlapping occurrence. Empty lines count.
    A single line repeated in a different context is therefore kept, and a copy of an earlier
    document becomes empty unless it is too short to form such a span.

    Rows with a null text or id pass through unchanged. Rows with the same id and text are treated
    as one document and get the same result. Other columns are preserved, but an existing
    ``removed_lines`` column is replaced. Long texts are not truncated, and empty input produces
    empty output.
    """
    duplicates_df = find_repeated_chunks(
        build_line_chunks(docs, window, min_chars, id_column, text_column)
    )
    line_indices = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    removed_indices = F.array_distinct(F.flatten(F.collect_set(line_indices))).alias(
        "cut"
    )
    removals_df = materialize(
        duplicates_df.groupBy(*_DOCUMENT_KEYS).agg(removed_indices)
    )

    column_names = [name for name in docs.columns if name.lower() != "removed_lines"]
    text = column(text_column).cast("string")
    keyed_df = docs.select(
        as_id_column(id_column).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.struct(*map(column, column_names)).alias("row"),
    )
    affected_ids = KeyBitmap(removals_df, ["doc_id"])
    joined_df = skew_join(
        affected_ids.maybe_wanted(keyed_df), removals_df, _DOCUMENT_KEYS, "left"
    ).unionByName(affected_ids.never_wanted(keyed_df), allowMissingColumns=True)

    original_text = F.col("row")[text_column].cast("string")
    joined_df = joined_df.withColumn(
        "lines",
        _evaluate_once(F.when(F.col("cut").isNotNull(), F.split(original_text, "\n"))),
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda idx: F.get("lines", idx)), "\n"
    )
    output_columns = {name: F.col("row")[name] for name in column_names} | {
        text_column: F.coalesce(deduped_text, original_text)
    }
    return joined_df.select(
        *[expr.alias(name) for name, expr in output_columns.items()],
        F.coalesce(F.array_size("cut"), F.lit(0)).alias("removed_lines"),
    )


def _join_lines(offset: Column) -> Column:
    lines = F.slice("lines", F.col("first_line") - offset + 1, "n_lines")
    return F.array_join(lines, "\n").alias("chunk")


def _expand_partial_chunks(chunks_df: DataFrame) -> DataFrame:
    """Keep chunks flagged as ``whole`` intact and explode the others into their windows."""
    spans = F.when(F.col("whole"), F.array(F.struct(*_POSITION_COLUMNS, "chunk_hash")))
    return (
        chunks_df.withColumn("lines", _evaluate_once(F.split("chunk", "\n")))
        .select(
            *_DOCUMENT_KEYS,
            "whole",
            "lines",
            F.when(F.col("whole"), F.col("windows")).alias("windows"),
            F.col("first_line").alias("offset"),
            F.inline(spans.otherwise(F.col("windows"))),
        )
        .select(
            *_DOCUMENT_KEYS,
            *_POSITION_COLUMNS,
            "whole",
            "chunk_hash",
            "windows",
            _join_lines(F.col("offset")),
        )
    )


def _flag_duplicate_chunks(chunks_df: DataFrame) -> DataFrame:
    """Set ``repeats`` on exact duplicates of an earlier chunk and null out their ``chunk`` text."""
    position = F.struct("doc_id", "first_line", "text_hash")
    first_seen_df = chunks_df.groupBy("chunk_hash", "chunk").agg(
        F.min(position).alias("first")
    )
    is_same_document = "doc_id = first.doc_id AND text_hash = first.text_hash"
    is_duplicate = F.expr(
        f"NOT ({is_same_document} AND first_line < first.first_line + n_lines)"
    )
    flagged_df = skew_join(
        chunks_df, first_seen_df, ["chunk_hash", "chunk"]
    ).withColumn("repeats", is_duplicate)
    return flagged_df.withColumn("chunk", F.expr("IF(repeats, NULL, chunk)")).drop(
        "first"
    )


def _min_chunk_line_counts(
    sizes_column: str, step: int, window: int, min_chars: int
) -> Column:
    """Return the minimum line count needed to form a chunk from each line, in direction ``step``.

    The count is null if the text ends first. Each line size includes a line feed, but a chunk has
    one fewer line feed than lines, so the total size must exceed ``min_chars``.
    """

    def build_state(n_lines: Column, size: Column) -> Column:
        return F.struct(n_lines.alias("n_lines"), size.alias("size"))

    def count_lines_from(size: Column, line_idx: Column) -> Column:
        def extend_span(acc: Column, _: Column) -> Column:
            next_size = F.get(sizes_column, line_idx + step * acc["n_lines"])
            extended = build_state(acc["n_lines"] + 1, acc["size"] + next_size)
            return F.when(acc["size"] <= min_chars, extended).otherwise(acc)

        def get_line_count(acc: Column) -> Column:
            return F.when(acc["size"] > min_chars, acc["n_lines"])

        size = sum(
            (F.get(sizes_column, line_idx + step * n) for n in range(1, window)), size
        )
        iterations = F.array_repeat(F.lit(0), min_chars)
        line_count = F.aggregate(
            iterations, build_state(F.lit(window), size), extend_span, get_line_count
        )
        return F.when(size > min_chars, window).when(size.isNotNull(), line_count)

    return F.transform(sizes_column, count_lines_from)


def _evaluate_once(expr: Column) -> Column:
    """Prevent Spark from inlining ``expr`` into a lambda and recomputing it for every element."""
    return F.explode(F.array(expr))
