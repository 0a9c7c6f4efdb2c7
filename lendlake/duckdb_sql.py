"""Independent DuckDB reference queries that the tests compare job results against.

Each package stores its queries in its ``sql`` directory, one file per result. Queries read the input
tables as views. A file may declare dependencies in a ``-- uses:`` line and use the macros below.
"""

from __future__ import annotations

import re
from pathlib import Path

_NUMBER_PATTERN = (
    r"'[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*'"
)
_INTEGER_PATTERN = r"'[[:space:]]*[+-]?[0-9]+(\.[0-9]*)?[[:space:]]*'"
_DATE_PATTERN = "'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"

# In each macro, @ is the placeholder for the argument.
SQL_MACROS = {
    "read_number": (
        f"CASE WHEN regexp_full_match(@, {_NUMBER_PATTERN}) AND abs(try_cast(@ AS DOUBLE)) < 1e38"
        " THEN try_cast(@ AS DOUBLE) END"
    ),
    "read_integer": (
        f"CASE WHEN regexp_full_match(@, {_INTEGER_PATTERN})"
        " THEN try_cast(regexp_extract(@, '[+-]?[0-9]+') AS INTEGER) END"
    ),
    "read_cents": (
        f"CASE WHEN regexp_full_match(@, {_NUMBER_PATTERN}) THEN try_cast(@ AS DECIMAL(14, 2)) END"
    ),
    "read_date": (
        "CASE WHEN NOT starts_with(@, '0000')"
        f" THEN try_cast(regexp_extract(@, {_DATE_PATTERN}) AS DATE) END"
    ),
    "repair_id": "CASE WHEN starts_with(@, 'CUS_') THEN @ ELSE 'CUS_' || nullif(@, '') END",
    "is_reported": "coalesce(day(@) = 1 AND year(@) IN (2023, 2024), false)",
}

_MACRO_CALL_PATTERN = re.compile(
    rf"\b({'|'.join(SQL_MACROS)})\(((?:[^()]|\([^()]*\))*)\)"
)
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return bool(_files(name))


def build_statement(name: str) -> str:
    """Build a self-contained ``SELECT`` for query ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _files(name: str) -> list[Path]:
    return list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Add query ``name`` to ``ctes`` after recursively adding its dependencies."""
    if name in ctes:
        return
    (path,) = _files(name)
    sql = path.read_text(encoding="utf-8")
    for line in _USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes[name] = _MACRO_CALL_PATTERN.sub(_expand_macro, sql)


def _expand_macro(call: re.Match) -> str:
    macro_name, argument = call.groups()
    return f"({SQL_MACROS[macro_name].replace('@', argument)})"
