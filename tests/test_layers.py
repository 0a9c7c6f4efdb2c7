"""Tests for the bronze, silver and gold transformations, using hand-written synthetic rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from lendlake.credit.curves import bad_rate_curve
from lendlake.months import REPORTING_MONTHS
from lendlake.plans.bronze import bronze_ingest
from lendlake.plans.gold import (
    FEATURE_STORE_SCHEMA,
    gold_feature_store,
    gold_label_store,
)
from lendlake.plans.quarantine import rejected_rows
from lendlake.plans.silver import to_silver
from lendlake.sources.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from lendlake.sources.literals import create_literal_table
from tests.made_up import VALID_FINANCIALS
from tests.tables import feed_rows

JANUARY = {"customer_id": "CUS_01", "snapshot_date": "2023-01-01"}
DROPPED = "dropped"


def silver(spark, feed, rows):
    return to_silver(
        feed, bronze_ingest(feed_rows(spark, feed, rows), REPORTING_MONTHS)
    )


def cleaned(spark, feed, base_row, column, values, select_expr):
    """Clean each value in ``column`` of a valid row; return ``select_expr`` or DROPPED for each."""
    rows = [
        base_row | {"customer_id": f"CUS_{n}", column: value}
        for n, value in enumerate(values)
    ]
    by_customer = dict(
        silver(spark, feed, rows).selectExpr("customer_id", select_expr).collect()
    )
    return [by_customer.get(row["customer_id"], DROPPED) for row in rows]


def test_bronze_filters_to_month_starts_and_preserves_raw_values(spark):
    days = [
        "2023-01-01",
        "2023-1-1 09:00",
        "2023-01-15",
        "2023-02-01",
        "01/01/2023",
        None,
    ]
    raw_df = feed_rows(
        spark, LOANS, [{"due_amt": " 007 ", "snapshot_date": day} for day in days]
    )
    actual = (
        bronze_ingest(raw_df, [date(2023, 1, 1)])
        .select("due_amt", "snapshot_date")
        .collect()
    )
    assert actual == [(" 007 ", date(2023, 1, 1))] * 2


def test_silver_parses_and_validates_age(spark):
    cases = {"18": 18, "99": 99, "34_": 34, "2_5": 25, "_25": 25, "99.5": 99}
    cases |= dict.fromkeys(["17", "100", "-5", "abc", "_", "2e1", None], DROPPED)
    assert cleaned(spark, ATTRIBUTES, JANUARY, "age", cases, "age") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "column, cases",
    [
        (
            "annual_income",
            {"1200.5_": 1200.5, "-1": -1.0, "abc": None, "19114.12": 19114.119140625},
        ),
        (
            "interest_rate",
            {
                "0": DROPPED,
                "1": 1.0,
                "100": 100.0,
                "100.0000001": DROPPED,
                "5_": DROPPED,
            },
        ),
        (
            "credit_utilization_ratio",
            {"-1": DROPPED, "0": 0.0, "100": 100.0, "101": DROPPED},
        ),
        ("changed_credit_limit", {"0.25": 0.25, "0": DROPPED, "_": DROPPED}),
        (
            "num_credit_card",
            {"0": 0, "3.9": 3, "1e2": 100, "-0.5": DROPPED, "3e9": None, None: DROPPED},
        ),
        ("credit_history_age", {"12 Years 11 Months": 12, None: 0, "": 0, "NA": None}),
        ("amount_invested_monthly", {"__250__": 250.0, None: 0.0, "_": None}),
        ("payment_behaviour", {"!@9#%8": "Unknown", "x!@9#%8": "x!@9#%8", "": None}),
    ],
)
def test_silver_parses_and_validates_financial_columns(spark, column, cases):
    assert cleaned(spark, FINANCIALS, VALID_FINANCIALS, column, cases, column) == list(
        cases.values()
    )


def test_late_payer_flag_uses_value_before_truncation(spark):
    select_expr = "array(num_of_delayed_payment, frequent_late_payer)"
    results = cleaned(
        spark,
        FINANCIALS,
        VALID_FINANCIALS,
        "num_of_delayed_payment",
        ["6", "7_", "6.5"],
        select_expr,
    )
    assert results == [[6, 0], [7, 1], [6, 1]]


def test_quarantine_preserves_raw_values_and_lists_all_failed_rules(spark):
    invalid = VALID_FINANCIALS | {
        "customer_id": "01",
        "num_of_loan": "-1_",
        "interest_rate": "",
    }
    bronze_df = bronze_ingest(
        feed_rows(spark, FINANCIALS, [VALID_FINANCIALS, invalid]), REPORTING_MONTHS
    )
    columns = [
        "customer_id",
        "num_of_loan",
        "interest_rate",
        "failed_rules",
        "failed_count",
    ]
    assert rejected_rows(FINANCIALS, bronze_df).select(columns).collect() == [
        ("CUS_01", "-1_", None, "interest_rate,num_of_loan", 2)
    ]


def test_clickstream_skips_missing_features_and_preserves_unknown_columns(spark):
    raw_df = feed_rows(spark, CLICKSTREAM, [JANUARY | {"fe_1": "-4.9", "fe_2": "12_"}])
    bronze_df = bronze_ingest(
        raw_df.drop("fe_7").withColumn("fe_21", F.lit("007")), REPORTING_MONTHS
    )
    row = to_silver(CLICKSTREAM, bronze_df).first().asDict()
    assert "fe_7" not in row
    assert (row["fe_1"], row["fe_2"], row["fe_21"]) == (-4, None, "007")


def test_attributes_keep_only_allowlisted_columns(spark):
    raw_df = feed_rows(spark, ATTRIBUTES, [JANUARY | {"age": "30"}]).withColumn(
        "passport", F.lit("X1")
    )
    columns = to_silver(ATTRIBUTES, bronze_ingest(raw_df, REPORTING_MONTHS)).columns
    assert columns == ["customer_id", "age", "occupation", "snapshot_date"]


@pytest.mark.parametrize(
    "month, due, overdue, arrears, dpd",
    [
        ("2023-07-01", "100", "0", 0, 0),
        ("2023-07-01", "100", "100", 1, 30),
        ("2023-07-01", "100", "100.01", 2, 61),
        ("2023-03-01", "100", "100", 1, 28),
        ("2023-07-01", "0.10", "0.30", 3, 91),
        ("2023-07-01", "100", "0.004", 0, 0),
        ("2023-07-01", "0", "50", 0, 0),
        ("2023-07-01", "0.01", "999999999999.99", 1200, 36525),
    ],
)
def test_arrears_and_days_past_due(spark, month, due, overdue, arrears, dpd):
    row = {
        "loan_start_date": "2023-01-31",
        "snapshot_date": month,
        "due_amt": due,
        "overdue_amt": overdue,
    }
    result = silver(spark, LOANS, [row]).first()
    assert (result.mob, result.arrears, result.dpd) == (
        int(month[5:7]) - 1,
        arrears,
        dpd,
    )


def test_gold_keeps_all_clickstream_rows_without_imputation(spark):
    def make_row(customer_id, **overrides):
        return JANUARY | {"customer_id": customer_id, **overrides}

    visits = [
        make_row(customer_id)
        for customer_id in ("twice", "rejected", "last_month", None)
    ]
    financials = [
        VALID_FINANCIALS | make_row("twice"),
        VALID_FINANCIALS | make_row("CUS_twice"),
        VALID_FINANCIALS | make_row("rejected", interest_rate="0"),
        VALID_FINANCIALS | make_row("last_month", snapshot_date="2023-02-01"),
        VALID_FINANCIALS | make_row(None),
        VALID_FINANCIALS | make_row("no_visit"),
    ]
    gold_df = gold_feature_store(
        silver(spark, CLICKSTREAM, visits),
        silver(spark, FINANCIALS, financials),
        silver(spark, ATTRIBUTES, [make_row("rejected", age="40")]),
    )
    assert (
        gold_df.dtypes == create_literal_table(spark, [], FEATURE_STORE_SCHEMA).dtypes
    )
    assert sorted(
        map(
            tuple, gold_df.select("customer_id", "frequent_late_payer", "age").collect()
        ),
        key=str,
    ) == [
        ("CUS_last_month", None, None),
        ("CUS_rejected", None, 40),
        ("CUS_twice", 0, None),
        ("CUS_twice", 0, None),
        (None, None, None),
    ]


def test_labels_and_bad_rate_curve_use_inclusive_dpd_threshold(spark):
    old_start = date(2023, 12, 31)
    new_start = date(2024, 1, 1)
    rows = [
        (7, 0, old_start),
        (6, 30, old_start),
        (6, 29, old_start),
        (6, None, old_start),
        (6, 60, old_start),
        (5, 90, new_start),
        (-1, 0, old_start),
    ]
    loans_df = create_literal_table(
        spark, rows, "mob int, dpd int, loan_start_date date"
    ).withColumns(
        {name: F.lit("x") for name in ("loan_id", "customer_id", "snapshot_date")}
    )
    assert [row.label for row in gold_label_store(loans_df).collect()] == [1, 0, 0, 1]
    assert gold_label_store(loans_df, dpd=90, mob=5).select(
        "label", "dpd_threshold"
    ).collect() == [(1, 90)]
    assert bad_rate_curve(loans_df).collect() == [
        (-1, 1, 0, 0.0),
        (6, 4, 2, 0.5),
        (7, 1, 0, 0.0),
    ]
