"""Repair conversations into an optional system turn and user-assistant pairs at minimum cost.

The optimal edits depend only on a conversation's signature: one letter per turn, encoding its role
and fault. The distinct signatures of the corpus are reversed and sorted, forming an automaton whose
nodes are their distinct suffixes. The remaining cost and optimal edit path are computed once per
node and grammar state, and shared by every conversation with that suffix.

The sort carries digests instead of full texts, so each text is shuffled only once. It uses range
partitioning, and edits are planned in bounded chunks, so a long conversation spans many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import inf
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.batches import as_id_column, map_rows, as_utf8_column
from lendlake.operators.joins import skew_join
from lendlake.operators.rows import union_all
from lendlake.runtime import materialize

TURNS_PER_CHUNK = 4096

# State transitions for the grammar (s?(ua)+)?, keyed by role initial. DONE is the terminal state.
START, INSTRUCTED, ASKED, ANSWERED, DONE = range(5)
TRANSITIONS = (
    {"s": INSTRUCTED, "u": ASKED},
    {"u": ASKED},
    {"a": ANSWERED},
    {"u": ASKED},
)
ACCEPTING_STATES = (START, ANSWERED)

# A signature encodes each turn as its role initial (o for other roles), uppercased if truncated.
_UNUSABLE = "x"
_FAULTS = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = (*_FAULTS, "illegal", "cost")


class EditCosts(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    keep_truncated: int = 5


@dataclass(frozen=True)
class RepairResult:
    """``turns`` holds the repaired conversations, with ``position`` as the sort key. ``report`` has
    one row per conversation: ``gaps``, fault counts, edit ``cost`` and the ``audit`` trail.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame,
    expected: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    part_turns: int = TURNS_PER_CHUNK,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> RepairResult:
    """Apply the cheapest Keep/Rerole/Delete/Insert sequence, breaking ties alphabetically.

    Each turn gets the first matching fault: ``blank`` if it is only ASCII whitespace, ``duplicate``
    if an earlier turn has the same role and text, or ``truncated`` unless it ends in one of
    ``.!?``. The first two are always deleted. ``illegal`` counts invalid role transitions between
    adjacent turns, and ``gaps`` counts missing turn numbers. Inserted turns have no text or number.

    Turns are ordered by number (nulls first), then by role, the text's first 16 characters and its
    digest. Null roles and texts are treated as empty, and rows with a null id as one conversation.
    An id in ``expected`` with no turns is reported with zeros. Texts have no length limit, other
    columns are ignored, and empty input gives empty output. ``part_turns`` sets the chunk size and
    does not affect the result.
    """
    turns_df = turns.select(
        as_id_column(id_column).alias("conv_id"),
        as_id_column(order_column).alias("turn"),
        as_utf8_column(role_column).alias("role"),
        as_utf8_column(text_column).alias("text"),
    )
    hash_input = F.concat(F.to_json(F.struct("conv_id", "role")), "text")
    turns_df = turns_df.withColumn(
        "digest", F.unhex(F.substring(F.sha2(hash_input, 256), 1, 32))
    )
    planned_df = _plan_chunk_edits(
        materialize(_split_into_chunks(_flag_turn_faults(turns_df), part_turns)), costs
    )
    expected_dfs = (
        []
        if expected is None
        else [expected.select(as_id_column(id_column).alias("conv_id"))]
    )
    return RepairResult(
        _apply_edits(turns_df, planned_df),
        _build_report(union_all([planned_df, *expected_dfs])),
    )


def with_digests(repair: RepairResult) -> DataFrame:
    """Return the report with ``repaired_sha256``, a hash of the turns as ``role:text`` lines.

    Hashing is sequential, so each conversation's turns are streamed through a single task.
    """

    def hash_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, role, text) in enumerate(turns):
                digest.update(b"\n" * bool(index) + f"{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    sorted_df = repair.turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    digests_df = map_rows(
        sorted_df.select("conv_id", "role", "text"),
        hash_conversations,
        "id long, sha string",
    )
    return repair.report.join(digests_df, F.expr("conv_id <=> id"), "left").select(
        *repair.report.columns,
        F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


class _EditPath(NamedTuple):
    """Linked list of optimal edits from a node and state. ``rest`` is shared with the next node."""

    cost: float
    action: str = ""
    role: str = ""
    rest: _EditPath | None = None


class SuffixAutomaton:
    """Finds optimal edits for reversed signatures. With sorted input, each node is solved once.

    A node holds the best ``_EditPath`` per state. Only the latest signature's path is cached.
    """

    def __init__(self, leave: int, costs: EditCosts) -> None:
        self._costs, self._read, self.nodes = costs, "", 1
        goal_states = ACCEPTING_STATES if leave == DONE else (leave,)
        root = [_EditPath(0 if state in goal_states else inf) for state in range(DONE)]
        self._path = [self._with_inserts(root) if leave == DONE else root]

    def solve(self, reversed_signature: str) -> list[_EditPath]:
        prefix_len = len(commonprefix([self._read, reversed_signature]))
        del self._path[prefix_len + 1 :]
        for symbol in reversed_signature[prefix_len:]:
            node = [self._best(symbol, state, self._path[-1]) for state in range(DONE)]
            self._path.append(self._with_inserts(node))
        self._read, self.nodes = (
            reversed_signature,
            self.nodes + len(reversed_signature) - prefix_len,
        )
        return self._path[-1]

    def _best(self, symbol: str, state: int, next_node: list[_EditPath]) -> _EditPath:
        costs = self._costs
        options = [
            _EditPath(costs.delete + next_node[state].cost, "D", "-", next_node[state])
        ]
        for role, target in TRANSITIONS[state].items() if symbol != _UNUSABLE else ():
            cost = costs.keep_truncated * symbol.isupper() + next_node[target].cost
            if role == symbol.lower():
                options.append(_EditPath(cost, "K", role, next_node[target]))
            elif role != "s":
                options.append(
                    _EditPath(cost + costs.rerole, "R", role, next_node[target])
                )
        return min(options, key=itemgetter(0, 1))

    def _with_inserts(self, node: list[_EditPath]) -> list[_EditPath]:
        # Relax ASKED first: every other state leads to it, and a cycle never lowers the cost.
        for state in (ASKED, ANSWERED, INSTRUCTED, START):
            role = "a" if state == ASKED else "u"
            rest = node[TRANSITIONS[state][role]]
            insert_path = _EditPath(self._costs.insert + rest.cost, "I", role, rest)
            node[state] = min(node[state], insert_path, key=itemgetter(0, 1))
        return node


def _flag_turn_faults(turns_df: DataFrame) -> DataFrame:
    """Drop each turn's full text, and add its ``fault`` and a unique ``row`` id as a tiebreaker."""
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    metadata_df = turns_df.select(
        "conv_id",
        "turn",
        "role",
        F.substring("text", 1, 16).alias("opening"),
        "digest",
        F.monotonically_increasing_id().alias("row"),
        last_char.alias("last"),
    )
    metadata_df = materialize(metadata_df)
    sort_key = F.struct("turn", "row")
    counts_df = metadata_df.groupBy("digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("row") != F.col("first.row"), "duplicate")
        .when(~F.col("last").isin(*".!?"), "truncated")
    )
    return skew_join(
        metadata_df, counts_df.filter("n > 1"), ["digest"], "left"
    ).withColumn("fault", fault)


def _split_into_chunks(flagged_df: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into chunks. ``part`` is the global position of a chunk's first turn."""
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*"sua"), initial).otherwise("o")
    is_truncated = F.col("fault") == "truncated"
    symbol = F.when(F.isnull("fault"), initial).when(is_truncated, F.upper(initial))
    sorted_df = flagged_df.orderBy(
        "conv_id", "turn", "role", "opening", "digest", "row"
    ).withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "initial": initial,
            "symbol": symbol.otherwise(_UNUSABLE),
        }
    )
    chunk_turns = F.sort_array(
        F.collect_list(F.struct("place", "initial", "symbol", "turn", "digest"))
    )
    chunks_df = sorted_df.groupBy("conv_id", F.expr(f"place DIV {part_turns}")).agg(
        F.min("place").alias("part"),
        chunk_turns.alias("members"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in _FAULTS],
    )
    return chunks_df.select(
        "conv_id",
        "part",
        *_FAULTS,
        F.array_join("members.initial", "").alias("initials"),
        F.reverse(F.array_join("members.symbol", "")).alias("backwards"),
        F.col("members.turn").alias("turns"),
        F.col("members.digest").alias("digests"),
    )


def _plan_chunk_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each chunk's ``cost``, ``audit`` and new ``roles`` from the optimal edit path."""
    chunk_window = Window.partitionBy("conv_id").orderBy("part")
    boundaries_df = parts.select(
        "part",
        F.lag(F.right("initials", F.lit(1))).over(chunk_window).alias("initial_before"),
        F.lag(F.element_at("turns", -1)).over(chunk_window).alias("turn_before"),
        F.lead("part").over(chunk_window).isNotNull().alias("goes_on"),
    )
    boundaries_df = materialize(
        boundaries_df.filter("goes_on OR initial_before IS NOT NULL")
    )
    parts = skew_join(parts, boundaries_df, ["part"], "left")

    # Every chunk except the last may end in any state.
    exit_states = F.when(F.col("goes_on"), F.lit(list(range(DONE)))).otherwise(
        F.lit([DONE])
    )
    chunk_exits_df = parts.withColumn("leave", F.explode(exit_states))
    signatures_df = (
        chunk_exits_df.select("leave", "backwards")
        .distinct()
        .orderBy("leave", "backwards")
    )
    plan_schema = (
        "leave int, backwards string, enter int, cost long, audit string, roles string"
    )
    plans_df = materialize(
        map_rows(
            signatures_df, lambda rows: _solve_signatures(rows, costs), plan_schema
        )
    )

    sorted_options = F.sort_array(
        F.collect_list(F.struct("audit", F.array("enter", "leave", "cost")))
    )
    options_df = skew_join(
        chunk_exits_df.filter("goes_on IS NOT NULL"), plans_df, ["leave", "backwards"]
    )
    options_df = options_df.groupBy("conv_id", "part").agg(
        sorted_options["col2"].alias("options")
    )
    options_df = options_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("part")
    )
    states_df = map_rows(
        options_df, _resolve_boundary_states, "part long, enter int, leave int"
    )
    resolved_df = skew_join(parts, states_df, ["part"], "left").fillna(
        {"enter": START, "leave": DONE}
    )
    return materialize(
        skew_join(resolved_df, plans_df, ["leave", "backwards", "enter"])
    )


def _solve_signatures(signatures: Iterable[tuple], costs: EditCosts) -> Iterator[tuple]:
    for exit_state, group in groupby(signatures, itemgetter(0)):
        automaton = SuffixAutomaton(exit_state, costs)
        for _, reversed_signature in group:
            for entry_state, edits in enumerate(automaton.solve(reversed_signature)):
                if edits.cost < inf:
                    yield exit_state, reversed_signature, entry_state, edits.cost, *_serialize_edits(
                        edits
                    )


def _serialize_edits(edits: _EditPath | None) -> tuple[str, str]:
    actions, roles = [], []
    while edits:
        actions.append(edits.action)
        roles.append(edits.role)
        edits = edits.rest
    return "".join(actions), "".join(roles)


def _resolve_boundary_states(parts: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each chunk's entry and exit state. Expects chunks reversed, options sorted by audit."""
    for _, group in groupby(parts, itemgetter(0)):
        best, choices = {DONE: (0, DONE)}, []
        for _, chunk_id, options in group:
            successors, best = best, {}
            for entry_state, exit_state, cost in options:
                if (
                    exit_state in successors
                    and cost + successors[exit_state][0]
                    < best.get(entry_state, (inf,))[0]
                ):
                    best[entry_state] = cost + successors[exit_state][0], exit_state
            choices.append((chunk_id, best))
        state = START
        for chunk_id, best in reversed(choices):
            yield chunk_id, state, best[state][1]
            state = best[state][1]


def _apply_edits(turns_df: DataFrame, planned_df: DataFrame) -> DataFrame:
    def expand_edits(parts: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, chunk_id, audit, roles, turns, digests in parts:
            chunk_turns = zip(turns, digests)
            for offset, (action, role) in enumerate(zip(audit, roles)):
                turn, digest = (None, None) if action == "I" else next(chunk_turns)
                if action != "D":
                    # Each turn adds at most two inserts, so chunk position ranges never overlap.
                    yield conv_id, 3 * chunk_id + offset, turn, action, role, digest

    edits_df = map_rows(
        planned_df.select("conv_id", "part", "audit", "roles", "turns", "digests"),
        expand_edits,
        "conv_id long, position long, turn long, action string, initial string, digest binary",
    )
    # Inserted turns have no digest, so give each one a unique grouping key.
    insert_key = F.when(F.isnull("digest"), F.struct("conv_id", "position")).alias(
        "alone"
    )
    edit = F.struct("conv_id", "position", "turn", "action", "initial").alias("edit")
    content = F.struct("role", "text").alias("said")
    combined_df = union_all(
        [
            edits_df.select("digest", insert_key, edit),
            turns_df.select("digest", content),
        ]
    )
    merged_df = combined_df.groupBy("digest", "alone").agg(
        F.any_value("edit", True).alias("edit"), F.any_value("said", True).alias("said")
    )
    return (
        merged_df.filter("edit IS NOT NULL")
        .select("edit.*", "said.*")
        .selectExpr(
            "conv_id",
            "position",
            "turn",
            "action",
            "IF(action = 'K', role, IF(initial = 'u', 'user', 'assistant')) AS role",
            "coalesce(text, '') AS text",
        )
    )


def _build_report(planned_df: DataFrame) -> DataFrame:
    def sum_or_zero(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    initials = F.concat_ws("", "initial_before", "initials")
    pair_count = F.greatest(F.length(initials) - 1, F.lit(0))
    turn_numbers = F.array_except(F.array_compact("turns"), F.array("turn_before"))
    span = (
        F.max(F.array_max("turns")).cast("decimal(20,0)")
        - F.min(F.array_min("turns"))
        + 1
    )
    gaps = F.coalesce(
        span - sum_or_zero(F.array_size(turn_numbers)), F.lit(0)
    ).try_cast("long")
    audits = F.sort_array(
        F.collect_list(F.when(F.isnotnull("part"), F.struct("part", "audit")))
    )
    return (
        planned_df.withColumn(
            "illegal", pair_count - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
        )
        .groupBy("conv_id")
        .agg(
            gaps.alias("gaps"),
            *[sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS],
            F.array_join(audits["audit"], "").alias("audit"),
        )
    )
