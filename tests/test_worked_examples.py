"""Test the quality, credit and feature reports against hand-computed results on synthetic rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from lendlake.catalog import discover_jobs
from lendlake.months import shift_month
from tests import made_up
from tests.comparing import assert_same_rows

JAN, FEB, MAR, APR, MAY, JUN, JUL, _, SEP = (
    date(2023, month, 1) for month in range(1, 10)
)


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str = "true"


def loan(
    loan_id, start_date: date, arrears: dict[int, int], customer="1", **cells
) -> list[dict]:
    """Build a loan's monthly snapshot rows.

    `arrears` maps months on book to the number of overdue installments of 100 each.
    """
    return [
        {
            "loan_id": loan_id,
            "customer_id": customer,
            "loan_start_date": str(start_date),
            "installment_num": str(mob),
            "due_amt": "100",
            "overdue_amt": str(100 * overdue_installments),
            "balance": "1000",
            "snapshot_date": str(shift_month(start_date, mob)),
        }
        | cells
        for mob, overdue_installments in arrears.items()
    ]


def row(customer, month=JAN, **cells) -> dict:
    string_values = {
        name: None if value is None else str(value) for name, value in cells.items()
    }
    return {
        "customer_id": customer,
        "snapshot_date": month and str(month),
        **string_values,
    }


def finances(customer, month=JAN, **cells) -> dict:
    return made_up.VALID_FINANCIALS | row(customer, month, **cells)


# One overdue installment is 31 days past due in February, but only 28 in March.
PANEL = {
    "raw_loans": loan("A", JAN, {0: 0, 1: 1, 2: 1, 3: 0}, "2") * 2
    + loan("B", JAN, {0: 0, 1: 0, 3: 2, 4: 5})
    + loan("C", JAN, {0: 0, 1: 0})
    + loan("D", JAN, {0: 0, 1: 1, 3: 1})
    + loan(None, JAN, {0: 0, 1: 3})
}
COMPLETED = {
    "raw_loans": loan("E", JAN, {3: 2, 10: 1}) * 2
    + loan("F", MAY, {3: 2, 10: 1})
    + loan("G", date(2024, 1, 1), {3: 2, 10: 1})
    + loan("H", JAN, {10: 1}, loan_start_date=None)
    + loan("I", JAN, {3: 2, 9: 1})
    + loan("K", JAN, {3: 0, 10: 0}, balance="NA")
}
JOINED = {
    "raw_clickstream": [row(customer) for customer in ("1", "CUS_1", "2", "3", None)],
    "raw_financials": [
        *map(finances, ("1", "1", "4", None)),
        finances("2", interest_rate=0),
    ],
}
LABELLED = {
    "raw_loans": loan("L1", date(2023, 3, 15), {6: 1})
    + loan("L1", date(2023, 3, 15), {6: 0})
    + loan("L2", MAR, {6: 0}, "2")
    + loan("L3", MAR, {6: 0}, None)
    + loan("L4", MAR, {5: 2, 6: 0}, "3")
    + loan("L5", MAR, {5: 2, 7: 2}),
    "raw_financials": [
        finances("1", JAN, annual_income=10),
        finances("1", MAR, annual_income=20),
        finances("1", MAR, annual_income=30, interest_rate=20, outstanding_debt=None),
        finances("1", APR, annual_income=40),
        finances("2", FEB, annual_income=10, interest_rate=20),
        finances("3", JAN, annual_income=10, interest_rate=10),
    ],
    "raw_attributes": [row("1", age=30, occupation="Clerk")],
    "raw_clickstream": [
        *[row("1", FEB, fe_1=value) for value in (1, 2, None)],
        row("1", MAY, fe_1=9),
        row("2", SEP, fe_1=4),
        row(None, fe_1=7),
    ],
}

EXAMPLES = {
    "roll_rates": Example(
        PANEL,
        "*",
        [
            (FEB, 0, 0, 2, 0.5),
            (FEB, 0, 1, 2, 0.5),
            (MAR, 1, 1, 1, 1.0),
            (APR, 1, 0, 1, 1.0),
        ]
        + [(MAY, 2, 4, 1, 1.0)],
    ),
    "vintage_curves": Example(
        PANEL,
        "mob loans bad_loans ever_bad_loans ever_bad_rate",
        [(0, 4, 0, 0, 0.0), (1, 4, 2, 2, 0.5), (2, 1, 0, 1, 1.0), (3, 3, 2, 3, 1.0)]
        + [(4, 1, 1, 1, 1.0)],
    ),
    "delinquency_spells": Example(
        PANEL,
        "*",
        [("A", FEB, MAR, 2, 31, 1, True), ("B", APR, MAY, 2, 151, 1, False)]
        + [("D", FEB, FEB, 1, 31, 1, False), ("D", APR, APR, 1, 31, 2, False)],
    ),
    "delinquency_survival": Example(PANEL, "*", [(1, 4, 2, 1, 0.5), (3, 1, 1, 0, 0.0)]),
    "portfolio_at_risk": Example(
        PANEL,
        "*",
        [
            (MAR, "1-29", 1, 1000.0, 100.0, 1.0),
            (APR, "current", 1, 1000.0, 0.0, 0.333333),
            (APR, "30-59", 2, 2000.0, 300.0, 0.666667),
            (MAY, "90+", 1, 1000.0, 500.0, 1.0),
        ],
        "snapshot_date > '2023-02-01'",
    ),
    "top_overdue_customers": Example(
        PANEL,
        "*",
        [
            (FEB, 1, "CUS_1", 100.0, 1, 31),
            (FEB, 2, "CUS_2", 100.0, 1, 31),
            (MAR, 1, "CUS_2", 100.0, 1, 28),
            (APR, 1, "CUS_1", 300.0, 2, 59),
            (MAY, 1, "CUS_1", 500.0, 1, 151),
        ],
    ),
    "final_installment_loans": Example(
        COMPLETED,
        "loan_id dpd balance dpd_flag",
        [
            ("E", 31, 1000.0, 1),
            ("E", 31, 1000.0, 1),
            ("F", 29, 1000.0, 0),
            ("K", 0, None, 0),
        ],
    ),
    "label_definition_grid": Example(
        COMPLETED,
        "*",
        [
            (30, 3, 1, 1, 0, 1, 0.5, 1.0),
            (60, 3, 0, 1, 1, 1, 0.0, 0.0),
            (90, 3, 0, 0, 1, 2, None, 0.0),
            *[(dpd, 9, 0, 0, 0, 0, None, None) for dpd in (30, 60, 90)],
        ],
        "mob IN (3, 9)",
    ),
    # A loan transitions from state 0 to 0 or 1, and from 1 to 0 or 4, with equal probability.
    "default_projection": Example(
        {
            "raw_loans": loan("P", JAN, {0: 0, 1: 1, 2: 4})
            + loan("Q", JAN, {0: 0, 1: 0})
            + loan("R", JAN, {1: 1, 2: 0})
            + loan("S", date(2024, 4, 1), {8: 0})
            + loan("T", date(2024, 3, 1), {9: 1})
            + loan("U", date(2024, 2, 1), {10: 6})
            + loan("V", date(2024, 4, 1), {8: 2})
            + loan("repaid", date(2024, 4, 1), {8: 0}, balance="0")
            + loan("overrun", date(2024, 1, 1), {11: 1})
        },
        "loan_id state months_left default_probability balance_at_risk",
        [("S", 0, 2, 0.25, 250.0), ("T", 1, 1, 0.5, 500.0), ("U", 4, 0, 1.0, 1000.0)]
        + [("V", 2, 2, 0.0, 0.0)],
    ),
    "loan_panel_integrity": Example(
        {
            "raw_loans": PANEL["raw_loans"]
            + loan("Z", JAN, {1: 0}, None, installment_num="2")
        },
        "*",
        [("A", JAN, APR, 0, 4, 0, 1, 1), ("B", JAN, MAY, 1, 0, 0, 1, 1)]
        + [("D", JAN, APR, 1, 0, 0, 1, 1), ("Z", FEB, FEB, 0, 0, 1, 1, 0)],
    ),
    "loan_arrears_reconciliation": Example(
        {
            "raw_loans": [
                row(
                    "1",
                    month,
                    loan_id="A",
                    due_amt=100,
                    paid_amt=paid,
                    overdue_amt=overdue,
                )
                for month, paid, overdue in [
                    (JAN, 0, 0),
                    (FEB, 40, 60),
                    (FEB, 40, 60.01),
                ]
                + [(MAR, 500, 5), (APR, None, 7), (JUN, 0, 9), (JUL, 9, 100)]
            ]
        },
        "*",
        [("A", FEB, 60.0, 60.01, 0.01), ("A", MAR, 0.0, 5.0, 5.0)],
    ),
    "label_coverage": Example(
        {
            "raw_loans": loan("A", JAN, {1: 1, 6: 0})
            + loan("B", JAN, {1: 0}, loan_start_date="soon")
            + loan("C", date(2022, 6, 1), {7: 0})
            + loan("D", JAN, {2: 0}, balance="0")
            + loan("E", date(2024, 7, 1), {5: 0})
            + loan("F", JAN, {5: 1, 7: 0})
        },
        "status loans ever_delinquent",
        [("labelled", 1, 1), ("no_start_date", 1, 0), ("matured_before_period", 1, 0)]
        + [("repaid_early", 1, 0), ("not_matured", 1, 0), ("month_missing", 1, 1)],
    ),
    "dropped_snapshot_dates": Example(
        {
            "raw_clickstream": [
                row("1", text)
                for text in [
                    None,
                    "",
                    "2023-02-30",
                    "15/02/2023",
                    "2025-01-01",
                    "2023-1-1",
                ]
                + ["2023-02-15"] * 2
            ]
        },
        "date_text parsed_date reason row_count",
        [
            ("", None, "missing", 2),
            ("2023-02-30", None, "unreadable", 1),
            ("15/02/2023", date(2023, 2, 15), "other_layout", 1),
            ("2023-02-15", date(2023, 2, 15), "mid_month", 2),
            ("2025-01-01", date(2025, 1, 1), "out_of_range", 1),
        ],
    ),
    "financial_rule_failures": Example(
        {
            "raw_financials": [
                finances("1", interest_rate=100),
                finances("1", interest_rate=0),
                finances("1", interest_rate="x", monthly_balance=-1),
            ]
        },
        "rule_name checked_rows null_failures range_failures sole_failures",
        [("interest_rate", 3, 1, 1, 1), ("monthly_balance", 3, 0, 1, 0)]
        + [("num_of_loan", 3, 0, 0, 0)],
        "rule_name IN ('interest_rate', 'monthly_balance', 'num_of_loan')",
    ),
    "cast_loss_report": Example(
        {
            "raw_clickstream": [
                row("1", fe_1=text) for text in ("1.5", "", "b", "a", 10**11)
            ],
            "raw_financials": [
                finances("1", amount_invested_monthly=None),
                finances("1", amount_invested_monthly="x", interest_rate=0),
            ],
        },
        "column_name kept_rows missing_cells lost_cells example_text",
        [("fe_1", 5, 1, 3, "100000000000"), ("amount_invested_monthly", 1, 1, 0, None)],
        "column_name IN ('fe_1', 'amount_invested_monthly')",
    ),
    "duplicate_key_report": Example(
        {
            "raw_attributes": [
                row("1", ssn=""),
                row("CUS_1"),
                row("CUS_1", age=5),
                row("1", FEB),
            ]
            + [row(None), row("")]
        },
        "*",
        [("attributes", "CUS_1", JAN, 3, 2, 2)],
    ),
    "gold_join_coverage": Example(
        JOINED,
        "*",
        [("financials", JAN, 5, 2, 1, 2, 2, 2), ("attributes", JAN, 5, 0, 0, 5, 0, 0)]
        + [(side, FEB, 0, 0, 0, 0, 0, 0) for side in ("financials", "attributes")],
        "snapshot_date < '2023-03-01'",
    ),
    "feed_customer_overlap": Example(
        JOINED,
        "in_financials in_clickstream customers share",
        [(True, True, 1, 0.25), (False, True, 2, 0.5), (True, False, 1, 0.25)],
    ),
    # Q1 is 20 and Q3 is 22, so the outlier bounds are 14 and 28.
    "financial_outliers": Example(
        {
            "raw_financials": [
                finances(None, num_credit_card=cards)
                for cards in (0, 20, 20, 21, 21, 22, 28, 29)
            ]
        },
        "column_name value q1 q3 side",
        [("num_credit_card", 0.0, 20.0, 22.0, "low")]
        + [("num_credit_card", 29.0, 20.0, 22.0, "high")],
    ),
    "identity_clusters": Example(
        {
            "raw_attributes": [
                row(customer, None, ssn=f"000-00-000{ssn_suffix}")
                for customer, ssn_suffix in zip(
                    "cbbadefg", [1, 1, 2, 2, 0, 0, "3 ", "3 "]
                )
            ]
        },
        "*",
        [(f"CUS_{name}", "CUS_a", 3) for name in "abc"]
        + [(f"CUS_{name}", f"CUS_{name}", 1) for name in "defg"],
    ),
    "labelled_features": Example(
        LABELLED,
        "loan_id label financials_date annual_income outstanding_debt occupation fe_1",
        [
            ("L1", 1, MAR, 30.0, None, "Clerk", 1.5),
            ("L2", 0, FEB, 10.0, 800.75, None, None),
            ("L3", 0, None, None, None, None, None),
            ("L4", 0, JAN, 10.0, 800.75, None, None),
        ],
    ),
    "features_carried_forward": Example(
        LABELLED,
        "fe_1 financials_date annual_income attributes_date",
        [(value, JAN, 10.0, JAN) for value in (1, 2, None)]
        + [(9, APR, 40.0, JAN), (4, FEB, 10.0, None), (7, None, None, None)],
    ),
    "latest_customer_features": Example(
        LABELLED,
        "customer_id financials_date annual_income age clickstream_date fe_1",
        [("CUS_1", APR, 40.0, 30, MAY, 9.0), ("CUS_2", FEB, 10.0, None, SEP, 4.0)]
        + [("CUS_3", JAN, 10.0, None, None, None)],
    ),
    "bad_rate_by_segment": Example(
        LABELLED,
        "rolled_up occupation loans bad_loans bad_rate",
        [(3, "Clerk", 1, 1, 1.0), (3, None, 3, 0, 0.0), (7, None, 4, 1, 0.25)],
        "rolled_up IN (3, 7)",
    ),
    # The bad loan outranks one good loan and ties with the other.
    "risk_ranking_backtest": Example(LABELLED, "*", [(MAR, 3, 1, 0.75, 0.5)]),
    "feature_staleness": Example(
        LABELLED,
        "months_old loans share bad_rate",
        [(0, 1, 0.25, 1.0), (1, 1, 0.25, 0.0), (2, 1, 0.25, 0.0), (None, 1, 0.25, 0.0)],
        "source = 'financials'",
    ),
    # The three bins have bad-loan shares of 0.2, 0.6 and 0.2, and good-loan shares of 1/3 each.
    "feature_information_value": Example(
        LABELLED,
        "*",
        [("interest_rate", 3, 1, 0.292963), ("fe_2", 1, 4, 0.0)],
        "feature IN ('interest_rate', 'fe_2')",
    ),
    # In February, four bin shares change by a factor of three, so PSI = 4 ln(3) / 7.5.
    "feature_drift": Example(
        {
            "raw_clickstream": [row("1", fe_1=1), row("1", JUN, fe_1=2)]
            + [row("1", "2024-01-01", fe_1=value, fe_2=1) for value in (1, 2)]
            + [row("1", "2024-02-01", fe_1=value) for value in (3, None)]
        },
        "*",
        [("fe_1", date(2024, 1, 1), 2, 0.0), ("fe_1", date(2024, 2, 1), 2, 0.585927)],
    ),
    "feature_correlations": Example(
        {
            "raw_clickstream": [
                row("1", fe_1=a, fe_10=b, fe_2=c, fe_3=7)
                for a, b, c in [(1, 3, 1), (2, 2, 3), (3, 1, 2), (None, 5, None)]
            ]
        },
        "*",
        [
            ("fe_1", "fe_10", 3, -1.0),
            ("fe_1", "fe_2", 3, 0.5),
            ("fe_10", "fe_2", 3, -0.5),
        ]
        + [
            ("fe_1", "fe_3", 3, None),
            ("fe_10", "fe_3", 4, None),
            ("fe_2", "fe_3", 3, None),
        ],
        "pair_rows > 0",
    ),
    "clickstream_trailing_means": Example(
        {
            "raw_clickstream": [
                row("1", fe_1=1),
                row("1", fe_1=2),
                row("1", JUN, fe_1=6),
            ]
            + [row("1", JUL), row(None, fe_1=9)]
        },
        "snapshot_date window_rows months_seen fe_1_mean fe_2_mean",
        [(JAN, 2, 1, 1.5, None), (JUN, 3, 2, 3.0, None), (JUL, 2, 2, 6.0, None)],
    ),
    "occupation_history": Example(
        {
            "raw_attributes": [
                row("1", month, age=30, occupation=name)
                for month, name in zip(
                    [JAN, MAR, APR, APR, MAY, JUN], [*"aaab", None, "a"]
                )
            ]
        },
        "valid_from valid_to occupation version months_observed",
        [(JAN, APR, "a", 1, 2), (APR, JUN, "b", 2, 1), (JUN, None, "a", 3, 1)],
    ),
    "affordability_ratios": Example(
        {
            "raw_financials": [
                finances(
                    "1",
                    outstanding_debt=debt,
                    annual_income=x,
                    monthly_inhand_salary=10 * x,
                )
                for debt, x in [(1, 4), (2, 8), (3, 4), (1, 0)]
            ]
        },
        "debt_to_income emi_to_salary debt_percentile",
        [
            (0.25, 3.0, 0.666667),
            (0.25, 1.5, 0.666667),
            (0.75, 3.0, 1.0),
            (None, None, None),
        ],
    ),
    "loan_type_summary": Example(
        {
            "raw_financials": [
                finances("1", type_of_loan=" Auto,AUTO,, home"),
                finances(
                    "1",
                    type_of_loan="auto",
                    num_of_delayed_payment=7,
                    interest_rate=7.5,
                ),
                finances("2", type_of_loan=None),
            ]
        },
        "*",
        [(JAN, "auto", 2, 1, 0.5, 10.0), (JAN, "home", 1, 1, 0.0, 12.5)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each uses only one core."""
    jobs = discover_jobs()
    base_dir = tmp_path_factory.mktemp("examples")
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if _is_example(item)
    ]

    def run_example(name: str) -> list[list]:
        example = EXAMPLES[name]
        result = jobs[name](
            spark, made_up.write_tables(base_dir / name, example.tables)
        )
        rows = result.filter(example.where).select(example.columns.split()).collect()
        return [list(map(_round_numeric, values)) for values in rows]

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_example, name) for name in names}


def _round_numeric(value):
    return round(float(value), 6) if isinstance(value, float | Decimal) else value


def _is_example(item) -> bool:
    return item.originalname == "test_a_report_gives_the_worked_result"


@pytest.mark.parametrize("name", EXAMPLES)
def test_a_report_gives_the_worked_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
