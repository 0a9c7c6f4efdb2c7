"""Turn chat records of many layouts into one training format with a loss mask.

A record's fingerprint is a hash of its nested field paths. It selects one of the declared layouts,
which says where the roles and texts are; supporting another data set takes one more ``Layout``.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lendlake.llm.batches import (
    column,
    as_id_column,
    map_arrow,
    map_rows,
    as_utf8_column,
)

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 4096

_TURN = re.compile(f"{OPEN}(.*?){SAYS}(.*?){CLOSE}\n", re.DOTALL)
_FINGERPRINT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class TurnSpec:
    """Where turns are found. Paths are dotted, and ``[]`` after a name means each of its items.

    There is a turn for each value at ``each``, or one for the record. Its role is ``role``, or the
    value at ``role_path``. Its text is the non-empty values at ``texts``, joined by blank lines.
    An ``optional`` turn is left out if it has no text.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_path: str | None = None
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class ChatLayout:
    """Fits records that have all the ``required`` paths; ``roles`` renames their roles."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_TURN = TurnSpec(("system", "system_prompt"), "system", optional=True)


def _build_prompt_response_layout(
    name: str, asked: tuple[str, ...], answered: str
) -> ChatLayout:
    turns = (_SYSTEM_TURN, TurnSpec(asked, "user"), TurnSpec((answered,), "assistant"))
    return ChatLayout(name, (asked[0], answered), turns)


# The layouts of common public data sets. The first that fits is used.
LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN,
            TurnSpec(
                ("content", "content[].text"), role_path="role", each="messages[]"
            ),
        ),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from",),
        (_SYSTEM_TURN, TurnSpec(("value",), role_path="from", each="conversations[]")),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    ChatLayout(
        "contents",
        ("contents[].role",),
        (TurnSpec(("parts[].text",), role_path="role", each="contents[]"),),
        {"model": "assistant"},
    ),
    _build_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    _build_prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _build_prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _build_prompt_response_layout("prompt_response", ("prompt",), "response"),
    _build_prompt_response_layout("question_answer", ("question", "context"), "answer"),
    ChatLayout(
        "single_turn", ("role", "text"), (TurnSpec(("text",), role_path="role"),)
    ),
)


def to_json_record(*names: str) -> Column:
    """Columns, nested or not, as the JSON that ``canonical_turns`` reads. Null fields stay."""
    return F.to_json(F.struct(*map(column, names)), {"ignoreNullFields": "false"})


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    id_column: str = "conv_id",
    record_column: str = "record",
    order_column: str | None = None,
) -> DataFrame:
    """Per JSON record: ``conv_id``, ``position``, ``fingerprint``, ``layout`` and its ``turns``.

    A conversation may be spread over many records, which ``order_column`` puts in order. A record
    that is null, is no JSON or fits no layout keeps its row, with a null layout and no turns, so
    that grouping by fingerprint shows what is still to be mapped. Null roles and texts are empty.
    Repeated records repeat their turns, and other columns are ignored.
    """

    def convert(rows: Iterator[tuple]) -> Iterator[tuple]:
        chosen: dict[str, ChatLayout | None] = {}
        for conv_id, position, text in rows:
            try:
                record = json.loads(text)
                paths = field_paths(record)
            except (ValueError, RecursionError):
                record, paths = None, set()
            key = fingerprint(paths)
            if key not in chosen:
                if len(chosen) >= _FINGERPRINT_CACHE_SIZE:
                    chosen.clear()
                chosen[key] = next(
                    (x for x in layouts if paths.issuperset(x.required)), None
                )
            layout = chosen[key]
            turns = list(_extract_turns(record, layout)) if layout else []
            yield conv_id, position, key, layout and layout.name, turns

    position = as_id_column(order_column) if order_column else F.lit(0).cast("long")
    return map_rows(
        records.select(
            as_id_column(id_column).alias("conv_id"),
            position.alias("position"),
            as_utf8_column(record_column).alias("record"),
        ),
        convert,
        "conv_id long, position long, fingerprint string, layout string,"
        " turns array<struct<role: string, text: string>>",
    )


def format_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """From ``canonical_turns``: the ``formatted`` text and the ``loss_spans`` of each conversation.

    A turn is written ``<turn>role<says>text</turn>`` and a line feed. Within roles and texts, a
    backslash is doubled and one is put after the ``<`` of a control string, so no text can forge a
    turn. A span gives, in code points, the ``start`` and ``end`` of an assistant's text.

    A conversation gets a row per ``part`` of ``turns_per_part`` positions. Where positions repeat,
    a part goes on in a further ``piece`` after that many records, so no row holds more. In order
    of part and piece the rows add up to the conversation; a row ``is_whole`` if it is part 0 and
    there is no other. Records without a position come last, and records at the same position are
    ordered by role and text. Records with a null id form one conversation. One whose records fit
    no layout has no turns and gives no row, and no rows give no rows. A long text is kept whole.
    """
    position = F.coalesce("position", F.lit(2**63 - 1))
    part = F.floor(position / turns_per_part).alias("part")
    records = turns.where(F.size("turns") > 0)
    records = records.select("conv_id", part, position.alias("position"), "turns")

    in_order = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("position"), "turns"
    )
    entire = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(in_order)
    alone = F.every((F.col("part") == 0) & F.col("position").isNotNull()).over(entire)
    parts = (
        _with_multipart_markers(records)
        .withColumns(
            {
                "place": place,
                "is_whole": alone & (F.count("*").over(entire) <= turns_per_part),
            }
        )
        .where(F.col("position").isNotNull())
        .withColumn("piece", F.floor((F.col("place") - 1) / turns_per_part))
        .groupBy("conv_id", "part", "piece", "is_whole")
        .agg(F.sort_array(F.collect_list(F.struct("place", "turns"))).alias("records"))
        .withColumn("turns", F.flatten("records.turns"))
    )

    def rendered(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), _escape(turn.role), F.lit(SAYS))
        text = _escape(turn.text)
        trained = turn.role == TRAINED_ROLE
        return F.struct(
            head.alias("head"), text.alias("text"), trained.alias("trained")
        )

    def advance(state: Column, turn: Column) -> Column:
        start = state.at + F.length(turn["head"])
        end = start + F.length(turn.text)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(turn.trained, F.array_append(state.spans, span)).otherwise(
            state.spans
        )
        return F.struct((end + len(CLOSE) + 1).alias("at"), spans.alias("spans"))

    parts = parts.withColumn("turns", F.transform("turns", rendered))
    texts = F.transform(
        "turns", lambda x: F.concat(x["head"], x.text, F.lit(f"{CLOSE}\n"))
    )
    nothing = F.struct(F.lit(0), F.array()).cast(
        "struct<at: long, spans: array<struct<start: long, end: long>>>"
    )
    return parts.select(
        "conv_id",
        "part",
        "piece",
        F.array_join(texts, "").alias("formatted"),
        F.aggregate("turns", nothing, advance).spans.alias("loss_spans"),
        "is_whole",
    )


def parse_formatted_conversations(formatted: DataFrame) -> DataFrame:
    """Parse ``format_conversations`` output again, into counts and digests per conversation.

    ``turns_sha256`` covers each role and text, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the mask. A whole conversation is read where it
    lies; only those in several parts are shuffled, and their parts stream through in order.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                formatted_chars += len(text)
                for role, said in parse_turns(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in spans:
                    trained = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(trained)
                    loss.update(trained.encode())
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    def read(parts: DataFrame) -> DataFrame:
        return map_rows(
            parts.select("conv_id", "formatted", "loss_spans"),
            digests,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
            " formatted_chars long",
        )

    long = formatted.where("NOT is_whole").repartition("conv_id")
    in_order = long.sortWithinPartitions("conv_id", "part", "piece")
    return read(formatted.where("is_whole")).union(read(in_order))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def field_paths(value: Any, path: str = "") -> set[str]:
    """The path of every field at any depth; values, order and array lengths play no part."""
    if isinstance(value, list):
        return set().union(*(field_paths(item, f"{path}[]") for item in value))
    if not isinstance(value, dict):
        return set()
    inner = {f"{path}.{name}" if path else name: item for name, item in value.items()}
    return set(inner).union(*(field_paths(item, name) for name, item in inner.items()))


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=16
    ).hexdigest()


def _with_multipart_markers(records: DataFrame) -> DataFrame:
    """Tell part 0 of a conversation that it has others, by a row per batch without a position."""
    declared = records.schema.toNullable()
    layout = to_arrow_schema(declared)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.unique(
                batch["conv_id"].filter(pc.not_equal(batch["part"], 0))
            ).to_pylist()
            yield batch.cast(layout)
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": x, "part": 0} for x in ids], layout
            )

    return map_arrow(records, add, declared)


def _extract_turns(record: Any, layout: ChatLayout) -> Iterator[tuple[str, str]]:
    for turn in layout.turns:
        for item in _get_path_values(record, turn.each) if turn.each else [record]:
            text = "\n\n".join(
                text for path in turn.texts for text in _texts(item, path)
            )
            role = (
                "".join(_texts(item, turn.role_path)) if turn.role_path else turn.role
            )
            if text or not turn.optional:
                yield layout.roles.get(role, role), text


def _get_path_values(value: Any, path: str) -> list:
    def step(found: list, name: str) -> list:
        found = [x.get(name.removesuffix("[]")) for x in found if isinstance(x, dict)]
        return (
            [y for x in found if isinstance(x, list) for y in x]
            if "[]" in name
            else found
        )

    return reduce(step, path.split("."), [value])


def _texts(value: Any, path: str) -> list[str]:
    """Numbers are spelled out, and half a surrogate pair, which JSON allows, becomes "?"."""
    plain = [
        x
        for x in _get_path_values(value, path)
        if isinstance(x, str | int | float) and x != ""
    ]
    return [str(x).encode(errors="replace").decode() for x in plain]


def _escape(text: Column) -> Column:
    controls = "|".join(control[1:] for control in (OPEN, SAYS, CLOSE))
    return F.regexp_replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), f"<(?={controls})", r"<\\"
    )
