from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F

from lendlake.functions import arithmetic, flags, parsing, text
from lendlake.months import month_starts
from tests.made_up import DIRTY_DATES, DIRTY_NUMBERS
from tests.tables import evaluate

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
INTEGER = re.compile(r"\s*([+-]?\d+)(\.\d*)?\s*", re.ASCII)
DATE_PATTERN = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})", re.ASCII)

SHORT_TEXTS = [
    "".join(chars) for size in range(5) for chars in product("15.-+e d", repeat=size)
]
LONG_NUMBERS = [
    "9" * 37,
    "1" + "0" * 37,
    "1" + "0" * 38,
    "0" * 50 + "7",
    "0." + "3" * 60,
    "0e99",
]

STRICT_AND_LEGACY_SETTINGS = [
    {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
    },
    {"spark.sql.ansi.enabled": "false", "spark.sql.legacy.timeParserPolicy": "LEGACY"},
]


def plain_number(value):
    if value is None or not NUMBER_PATTERN.fullmatch(value):
        return None
    return float(value) if abs(float(value)) < 1e38 else None


def plain_integer(value):
    match = INTEGER.fullmatch(value or "")
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def plain_cents(value):
    if plain_number(value) is None or abs(plain_number(value)) > 1e13:
        return None
    rounded = Decimal(value.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**12 else None


def plain_date(value):
    try:
        return date(*map(int, DATE_PATTERN.match(value).groups()))
    except (AttributeError, TypeError, ValueError):
        return None


@pytest.mark.parametrize(
    "session_settings", STRICT_AND_LEGACY_SETTINGS, ids=["strict", "legacy"]
)
@pytest.mark.parametrize(
    "function, plain",
    [
        (parsing.lenient_float, plain_number),
        (parsing.lenient_int, plain_integer),
        (lambda value: parsing.parse_decimal_lenient(value, 14, 2), plain_cents),
        (parsing.parse_date, plain_date),
    ],
    ids=["float", "int", "decimal", "date"],
)
def test_parsers_match_python_reference(
    spark, settings, session_settings, function, plain
):
    values = [*DIRTY_NUMBERS, *DIRTY_DATES, *SHORT_TEXTS, *LONG_NUMBERS]
    with settings(session_settings):
        results = evaluate(spark, function, values)
    assert dict(zip(values, results)) == {value: plain(value) for value in values}


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.from_regex(r"[12]\d\d\d-\d\d?-\d\d?.?", fullmatch=True), max_size=60
    )
)
def test_parse_date_matches_python_reference_on_generated_strings(spark, values):
    assert evaluate(spark, parsing.parse_date, values) == [
        plain_date(value) for value in values
    ]


def test_parse_decimal_handles_extreme_exponents_without_slow_rescaling(spark):
    values = ["1e-999999999", "-0e999999999", "1e999999999", "1.005e0"]
    results = evaluate(
        spark, lambda value: parsing.parse_decimal_lenient(value, 14, 2), values
    )
    assert results == [Decimal("0.00"), Decimal("0.00"), None, Decimal("1.01")]


def test_coerce_date_requires_full_format_match(spark):
    values = [
        "2024/01/05",
        "05/01/2024",
        "5/1/2024",
        "30/02/2024",
        "2024/01/05\n",
        "2024.01.05",
        None,
    ]
    results = evaluate(
        spark,
        lambda value: parsing.coerce_date(value, ["yyyy/MM/dd", "dd/MM/yyyy"]),
        values,
    )
    assert results == [date(2024, 1, 5), date(2024, 1, 5), None, None, None, None, None]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            lambda value: text.ensure_prefix(value, "CUS_"),
            {
                "CUS_7": "CUS_7",
                "7": "CUS_7",
                "cus_7": "CUS_cus_7",
                " CUS_7": "CUS_ CUS_7",
                None: None,
            },
        ),
        (
            lambda value: text.strip_chars(value, "_ "),
            {"2_5": "25", "__1 0__": "10", "_": "", None: None},
        ),
        (
            lambda value: text.truncate_at(value, "_"),
            {"2_5": "2", "_25": "", "34": "34", None: None},
        ),
        (
            lambda value: text.default_if_null(value, "0"),
            {None: "0", "": "0", "NA": "NA"},
        ),
        (
            lambda value: text.replace_sentinel(value, {"?": "Unknown", "-": "None"}),
            {"?": "Unknown", "-": "None", "x?": "x?", None: None},
        ),
        (text.ascii_lower, {"FE_1": "fe_1", "\u212aÉ": "\u212aÉ"}),
        (
            parsing.leading_int,
            {"12 Years 11 Months": 12, "7": 7, " 7 Years": None, "7Years": None},
        ),
        (
            lambda value: flags.equals_flag(value, "Yes"),
            {"Yes": 1, "yes": 0, "Yes ": 0, None: 0},
        ),
        (
            lambda value: flags.pattern_flag(value, r"\d\d|x"),
            {
                "12": True,
                "x": True,
                "12\n": False,
                "123": False,
                "ax": False,
                None: None,
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    "function, expected",
    [
        (lambda value: flags.threshold_flag(value, 6, inclusive=False), [0, 0, 1, 0]),
        (lambda value: flags.threshold_flag(value, 6, inclusive=True), [0, 1, 1, 0]),
        (lambda value: flags.range_flag(value, 5, 6), [True, True, False, False]),
        (lambda value: arithmetic.ratio(F.lit(1), value - 6), [-1.0, None, 2.0, None]),
    ],
)
def test_numeric_functions_at_boundary_values(spark, function, expected):
    assert evaluate(spark, function, [5.0, 6.0, 6.5, None], "double") == expected


def test_pack_texts_avoids_delimiter_collisions(spark):
    pairs = [
        list(pair)
        for pair in product(["", "|", "\\", "\\|", "|\\", "a", "a|"], repeat=2)
    ]
    packed = evaluate(
        spark,
        lambda pair: text.pack_texts([pair[0], pair[1]]),
        [*pairs, [None, ""]],
        "array<string>",
    )
    assert len(set(packed[:-1])) == len(pairs)
    assert packed[-1] == packed[0]


@pytest.mark.parametrize(
    "start, end, expected",
    [
        (
            "2023-11-15",
            "2024-01-01",
            [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1)],
        ),
        ("2024-02-20", "2024-02-10", [date(2024, 2, 1)]),
        ("2024-03-01", "2024-01-01", []),
    ],
)
def test_month_ranges(spark, start, end, expected):
    assert month_starts(start, end) == expected
    sequence = evaluate(
        spark,
        lambda day: arithmetic.month_sequence(
            day.cast("date"), F.lit(end).cast("date")
        ),
        [start],
    )
    assert sequence == [expected or None]
