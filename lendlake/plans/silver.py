"""Silver layer: column types, cleaning and validation rules for each feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.arithmetic import months_apart
from lendlake.functions.flags import equals_flag, threshold_flag
from lendlake.functions.parsing import (
    leading_int,
    parse_decimal_lenient,
    lenient_float,
    lenient_int,
    parse_date,
)
from lendlake.functions.text import (
    default_if_null,
    empty_to_null,
    ensure_prefix,
    replace_sentinel,
    strip_chars,
)
from lendlake.plans.cleaning import (
    CleaningSpec,
    DerivedColumn,
    Field,
    above,
    at_least,
    within,
)
from lendlake.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_ID,
    FINANCIALS,
    LOANS,
    SNAPSHOT_DATE,
    WEB_FEATURES,
    Feed,
)

# Constants defined by the source feeds and the lending policy.
CUSTOMER_PREFIX = "CUS_"
YOUNGEST_AGE, OLDEST_AGE = 18, 99
BEHAVIOUR_SENTINELS = {"!@9#%8": "Unknown"}
LATE_PAYMENT_THRESHOLD = 6
MAX_ARREARS = 1200

MONEY_TYPE = "decimal(14,2)"


def repaired_id(text: Column) -> Column:
    """Normalize a customer ID by adding the prefix, which some source systems omit."""
    return ensure_prefix(empty_to_null(text), CUSTOMER_PREFIX)


def _parse_number(text: Column) -> Column:
    return lenient_float(strip_chars(text, "_"))


def _parse_age(text: Column) -> Column:
    return lenient_int(strip_chars(text, "_"))


def _parse_credit_history_years(text: Column) -> Column:
    return leading_int(default_if_null(text, "0"))


def _parse_amount_invested(text: Column) -> Column:
    return _parse_number(default_if_null(text, "0"))


def _clean_payment_behaviour(text: Column) -> Column:
    return replace_sentinel(empty_to_null(text), BEHAVIOUR_SENTINELS)


def _parse_money(text: Column) -> Column:
    return parse_decimal_lenient(text, 14, 2)


def _pays_minimum_only() -> Column:
    return equals_flag(F.col("payment_of_min_amount"), "Yes")


def _is_frequent_late_payer() -> Column:
    return threshold_flag(
        F.col("num_of_delayed_payment"), LATE_PAYMENT_THRESHOLD, inclusive=False
    )


def _months_on_book() -> Column:
    return months_apart(SNAPSHOT_DATE, "loan_start_date")


def _installments_in_arrears() -> Column:
    """Return the number of overdue installments, rounded up. Uses whole cents to keep the result exact."""
    installments = F.expr("(overdue_amt + due_amt - 0.01BD) DIV due_amt")
    is_overdue = (F.col("overdue_amt") > 0) & (F.col("due_amt") > 0)
    return F.when(
        is_overdue, F.least(installments, F.lit(MAX_ARREARS)).cast("int")
    ).otherwise(0)


def _days_past_due() -> Column:
    """Return the number of days since the oldest unpaid installment was due."""
    return F.datediff(SNAPSHOT_DATE, F.add_months(SNAPSHOT_DATE, -F.col("arrears")))


_CUSTOMER_FIELD = Field(CUSTOMER_ID, read=repaired_id)
_SNAPSHOT_FIELD = Field(SNAPSHOT_DATE, "date", read=lambda snapshot_date: snapshot_date)

CLEANING_SPECS: dict[Feed, CleaningSpec] = {
    ATTRIBUTES: CleaningSpec(
        fields=(
            _CUSTOMER_FIELD,
            Field("age", "int", _parse_age, within(YOUNGEST_AGE, OLDEST_AGE)),
            Field("occupation"),
            _SNAPSHOT_FIELD,
        ),
        closed=True,
    ),
    FINANCIALS: CleaningSpec(
        fields=(
            _CUSTOMER_FIELD,
            Field("annual_income", "float", _parse_number),
            Field("monthly_inhand_salary", "float", lenient_float, at_least(0)),
            Field("num_bank_accounts", "int", lenient_float, at_least(0)),
            Field("num_credit_card", "int", lenient_float, at_least(0)),
            Field("interest_rate", "float", lenient_float, within(1, 100)),
            Field("num_of_loan", "float", _parse_number, at_least(0)),
            Field("type_of_loan"),
            Field("delay_from_due_date", "int", lenient_float, at_least(0)),
            Field("num_of_delayed_payment", "int", _parse_number, at_least(0)),
            Field("changed_credit_limit", "float", _parse_number, above(0)),
            Field("num_credit_inquiries", "float", lenient_float, at_least(0)),
            Field("credit_mix"),
            Field("outstanding_debt", "float", _parse_number),
            Field("credit_utilization_ratio", "float", lenient_float, within(0, 100)),
            Field("credit_history_age", "int", _parse_credit_history_years),
            Field("payment_of_min_amount"),
            Field("total_emi_per_month", "float", lenient_float),
            Field("amount_invested_monthly", "float", _parse_amount_invested),
            Field("payment_behaviour", read=_clean_payment_behaviour),
            Field("monthly_balance", "float", _parse_number, at_least(0)),
            _SNAPSHOT_FIELD,
        ),
        derived=(
            DerivedColumn("is_min_payment_only", "int", _pays_minimum_only),
            DerivedColumn("frequent_late_payer", "int", _is_frequent_late_payer),
        ),
    ),
    CLICKSTREAM: CleaningSpec(
        fields=(
            _CUSTOMER_FIELD,
            *[Field(name, "int", lenient_int) for name in WEB_FEATURES],
            _SNAPSHOT_FIELD,
        )
    ),
    LOANS: CleaningSpec(
        fields=(
            Field("loan_id"),
            _CUSTOMER_FIELD,
            Field("loan_start_date", "date", parse_date),
            Field("installment_num", "int", lenient_int),
            Field("due_amt", MONEY_TYPE, _parse_money),
            Field("paid_amt", MONEY_TYPE, _parse_money),
            Field("overdue_amt", MONEY_TYPE, _parse_money),
            Field("balance", MONEY_TYPE, _parse_money),
            _SNAPSHOT_FIELD,
        ),
        derived=(
            DerivedColumn("mob", "int", _months_on_book),
            DerivedColumn("arrears", "int", _installments_in_arrears),
            DerivedColumn("dpd", "int", _days_past_due),
        ),
    ),
}


def to_silver(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Clean and validate a batch or streaming bronze DataFrame without a shuffle."""
    return CLEANING_SPECS[feed].apply(bronze_df)


def get_feature_columns(feed: Feed) -> list[str]:
    """Return a silver table's declared columns, excluding the customer ID and snapshot date."""
    return [
        name
        for name in CLEANING_SPECS[feed].types
        if name not in (CUSTOMER_ID, SNAPSHOT_DATE)
    ]
