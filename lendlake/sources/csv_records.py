"""Reassemble CSV records from lines read in parallel, and detect malformed lines.

Most lines are "plain": standalone records with the same field count as the header. They are parsed
without a shuffle; only the remaining lines are numbered and shuffled. A multiline record runs from
one line with an odd quote count to the next, so each such span (the ``stretch`` column) is
validated independently:

1. Its concatenated lines must form a valid record with the same field count as the header.
2. It is still rejected if its first or last line is a record with one stray quote and most of its
   lines look like records. This prevents two stray quotes from merging the records between them.
3. A line cannot both end one record and start another. The earlier record takes precedence.

Any remaining line with invalid quoting is marked as malformed without affecting other lines. No
step processes a whole file in one task: lines are numbered per block, and spans are aggregated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.bitmaps import KeyBitmap
from lendlake.operators.joins import skew_join
from lendlake.operators.rows import union_all
from lendlake.operators.tallies import RowCounter
from lendlake.runtime import materialize
from lendlake.sources.csv_lines import (
    field_count,
    has_odd_quotes,
    is_malformed,
    is_record_with_stray_quote,
)

# Larger spans are treated as malformed, which bounds the size of a record assembled in one task.
MAX_RECORD_LINES = 2**20
MAX_RECORD_BYTES = 2**26

# In a two-column file, any line with one comma looks like a record, so require at least this many
# record-like lines before rejecting a span.
MIN_NARROW_FILE_EVIDENCE = 4

# Line classifications. ENCLOSED is a plain line that is actually part of a multiline value.
_LINE_CLASSES = ("header", "wrong_header", "record", "broken", "enclosed", "unsure")
HEADER, WRONG_HEADER, RECORD, BROKEN, ENCLOSED, UNSURE = _LINE_CLASSES

_BLOCK = ["file", "block"]
_STRETCH = ["file", "stretch"]


@dataclass(frozen=True)
class ClassifiedLines:
    """The ``file``, ``verdict`` and ``text`` of all but plain records, with counts per verdict."""

    table: DataFrame
    counts: dict[str, int]

    def of(self, line_class: str) -> DataFrame:
        return self.table.filter(F.col("verdict") == line_class).select("file", "text")

    def count(self, line_class: str) -> int:
        return self.counts.get(line_class, 0)


def classify_lines(lines: DataFrame, num_fields: int) -> ClassifiedLines:
    """Classify the non-plain lines of files whose header has ``num_fields`` fields.

    ``lines`` must come directly from a scan. Its columns are ``line`` (without the trailing
    carriage return), ``raw`` (with it), ``file``, ``block`` and ``is_header`` (whether the text
    matches the header).
    """
    is_plain = (
        ~F.col("is_header")
        & (F.col("line") != "")
        & (field_count(F.col("line")) == num_fields)
    )
    lines = lines.withColumn("plain", is_plain.eqNullSafe(True))
    classified = _materialize_with_counts(
        _classify_numbered_lines(_add_line_numbers(lines, "NOT plain"), num_fields)
    )
    if not classified.count(UNSURE):
        return classified

    # A multiline value may contain plain lines the first pass skipped. Reprocess those files fully.
    ambiguous_files = materialize(classified.of(UNSURE).select("file").distinct())
    file_bitmap = KeyBitmap(ambiguous_files, ["file"])
    reclassified = _classify_numbered_lines(
        _add_line_numbers(lines, "true", file_bitmap), num_fields
    )
    return _materialize_with_counts(
        file_bitmap.never_wanted(classified.table).unionByName(reclassified)
    )


def _materialize_with_counts(df: DataFrame) -> ClassifiedLines:
    counter = RowCounter(
        df, **{name: F.col("verdict") == name for name in _LINE_CLASSES}
    )
    return ClassifiedLines(materialize(counter.rows), counter.counts())


def _add_line_numbers(
    lines: DataFrame, predicate: str, file_bitmap: KeyBitmap | None = None
) -> DataFrame:
    """Return the lines matching ``predicate``, with ``line_no`` and ``odd_lines`` added.

    ``odd_lines`` is the inclusive running count of lines with an odd quote count. Non-matching
    lines are only counted, in the same pass, as one row per block with a null ``line``.
    """
    lines = lines.withColumn("place", F.monotonically_increasing_id())
    lines = file_bitmap.maybe_wanted(lines) if file_bitmap else lines
    selected_line = F.expr(
        f"IF({predicate}, struct(raw, line, plain, is_header, place AS at), NULL) AS kept"
    )
    line_groups = lines.groupBy(*_BLOCK, selected_line).agg(
        F.expr("count(*) AS n"), F.expr("min(place) AS place")
    )
    is_odd = has_odd_quotes(F.col("kept.line")).eqNullSafe(True).alias("odd")
    line_groups = materialize(
        line_groups.select(*_BLOCK, "n", "place", "kept.*", is_odd)
    )

    block_stats = line_groups.groupBy(*_BLOCK).agg(
        F.expr("sum(n) AS n"),
        F.expr("count_if(odd) AS n_odd"),
        F.expr("min(place) AS start"),
        F.expr("min(IF(line <=> '', NULL, place)) AS filled"),
    )
    window = "OVER (PARTITION BY file ORDER BY block)"
    offsets = block_stats.selectExpr(
        *_BLOCK,
        f"sum(n) {window} - n - start AS shift",
        f"sum(n_odd) {window} - n_odd AS odd_before",
        f"IF(count(filled) {window} = 1, filled, NULL) AS head",
    )

    # A block's offset row has a null ``place``, so it sorts before the block's lines.
    window = "OVER (PARTITION BY file, block ORDER BY place)"
    numbered = union_all([line_groups, offsets]).selectExpr(
        *["file", "raw", "line", "plain", "is_header", "odd"],
        f"place + first(shift) {window} AS line_no",
        f"first(odd_before) {window} + count_if(odd) {window} AS odd_lines",
        f"place <=> first(head) {window} AS heads_file",
    )
    return materialize(numbered.filter("line_no IS NOT NULL"))


def _classify_numbered_lines(numbered: DataFrame, num_fields: int) -> DataFrame:
    candidates = _find_candidate_spans(numbered, num_fields)
    counter = RowCounter(_count_line_claims(candidates), contested=F.col("claims") > 1)
    assignments = materialize(counter.rows)
    if counter.counts()["contested"]:
        assignments = _count_line_claims(
            _resolve_overlapping_spans(materialize(candidates), num_fields)
        )

    line_class = (
        F.when(
            F.col("heads_file"),
            F.when(F.col("is_header"), HEADER).otherwise(WRONG_HEADER),
        )
        .when(F.isnotnull("record"), F.when(F.col("plain"), ENCLOSED))
        .when(is_malformed(F.col("line")), BROKEN)
        .when(F.expr("line != '' AND NOT plain"), RECORD)
    )
    lines = skew_join(numbered, assignments, ["file", "odd_lines", "odd"], "left")

    # A line is classified individually, as part of a multiline record, or both if it is enclosed.
    record_exprs = (
        f"IF(unseen > 0, '{UNSURE}', '{RECORD}'), IF(odd_lines > record, line, raw)"
    )
    fragments = lines.withColumn("own", line_class).selectExpr(
        "file",
        "line_no",
        f"stack(2, line_no, own, line, -record, {record_exprs}) AS (whole, verdict, text)",
    )
    text = F.array_join(
        F.expr("sort_array(collect_list(struct(line_no, text))).text"), "\n"
    )
    grouped = fragments.dropna(subset=["whole", "verdict"]).groupBy(
        "file", "whole", "verdict"
    )
    return grouped.agg(text.alias("text")).drop("whole")


def _find_candidate_spans(numbered: DataFrame, num_fields: int) -> DataFrame:
    """Return the spans that pass rules 1 and 2, with their skipped line count in ``unseen``.

    Each line belongs to its containing span. A line with an odd quote count is a boundary and
    belongs to both adjacent spans.
    """
    span_ids = (
        "explode(IF(odd, array(odd_lines - 1, odd_lines), array(odd_lines))) AS stretch"
    )
    span_lines = numbered.selectExpr("*", span_ids).filter(
        "line IS NOT NULL AND stretch > 0"
    )
    is_start = "odd AND stretch = odd_lines"
    is_end = "stretch < odd_lines"
    balanced_line = F.expr(
        f"""concat(IF({is_start}, '', '"'), line, IF({is_end}, '', '"'))"""
    )
    has_stray_quote = F.col("odd") & is_record_with_stray_quote(
        F.col("line"), num_fields
    )
    line_stats = span_lines.withColumns(
        {"commas": field_count(balanced_line) - 1, "stray": has_stray_quote}
    )
    skipped_count = "max(line_no) - min(line_no) + 1 - count(*)"
    spans = line_stats.groupBy(*_STRETCH).agg(
        F.expr(f"any({is_end}) AND every(commas IS NOT NULL) AS sound"),
        F.expr("sum(commas) + 1 AS fields"),
        F.expr("sum(octet_length(raw) + 1) AS bytes"),
        F.expr(f"{skipped_count} AS unseen"),
        F.expr(f"{skipped_count} + count(*) AS lines"),
        F.expr(f"{skipped_count} + count_if(line != '') AS filled"),
        F.expr(f"{skipped_count} + count_if(plain OR stray) AS alike"),
        F.expr(f"any({is_start} AND stray) AS opens_astray"),
        F.expr(f"any({is_end} AND stray) AS closes_astray"),
    )
    return spans.filter(
        f"sound AND bytes <= {MAX_RECORD_BYTES} AND lines <= {MAX_RECORD_LINES}"
        f" AND (fields = {num_fields} OR (fields < {num_fields} AND unseen > 0))"
    ).filter(~_is_malformed_span("alike", num_fields))


def _is_malformed_span(record_like_count: str, num_fields: int) -> Column:
    has_evidence = (
        "true"
        if num_fields > 2
        else f"{num_fields} = 2 AND {record_like_count} >= {MIN_NARROW_FILE_EVIDENCE}"
    )
    return F.expr(
        f"(opens_astray OR closes_astray) AND 2 * ({record_like_count}) > filled AND {has_evidence}"
    )


def _count_line_claims(records: DataFrame) -> DataFrame:
    """Map inner, first and last lines to their ``record``, counting matches in ``claims``."""
    line_keys = (
        "stack(3, stretch, false, stretch, true, stretch + 1, true) AS (odd_lines, odd)"
    )
    return (
        records.selectExpr("file", "stretch", "unseen", line_keys)
        .groupBy("file", "odd_lines", "odd")
        .agg(
            *map(
                F.expr, ("min(stretch) record", "max(unseen) unseen", "count(*) claims")
            )
        )
    )


def _resolve_overlapping_spans(candidates: DataFrame, num_fields: int) -> DataFrame:
    """Resolve the rare case where adjacent spans share a boundary line."""
    # A last line that starts another record also counts as record-like.
    with_successor = candidates.filter(f"fields = {num_fields}").selectExpr(
        "file", "stretch - 1 AS stretch"
    )
    is_ambiguous = F.expr("opens_astray AND NOT closes_astray") & _is_malformed_span(
        "alike + 1", num_fields
    )
    valid = candidates.filter(~is_ambiguous).union(
        candidates.filter(is_ambiguous).join(with_successor, _STRETCH, "anti")
    )

    # Drop every second span in a chain of overlapping spans.
    with_predecessor = valid.join(
        valid.selectExpr("file", "stretch + 1 AS stretch"), _STRETCH, "semi"
    )
    chain_id = (
        "stretch - row_number() OVER (PARTITION BY file ORDER BY stretch) AS chain"
    )
    position = "row_number() OVER (PARTITION BY file, chain ORDER BY stretch) AS place"
    rejected = (
        with_predecessor.selectExpr(*_STRETCH, chain_id)
        .selectExpr("*", position)
        .filter("place % 2 = 1")
    )
    return valid.join(rejected, _STRETCH, "anti")
