"""Consistency checks on the monthly loan history from which labels are derived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.credit.panel import (
    is_consecutive_month,
    drop_null_loan_ids,
    loan_history_window,
    deduplicate_loan_months,
    vintage,
)
from lendlake.functions.arithmetic import months_apart
from lendlake.months import DEFAULT_PERIOD, Period
from lendlake.plans.gold import LABEL_MOB, delinquent
from lendlake.sources.feeds import CUSTOMER_ID, LOAN_MONTH_KEY, SNAPSHOT_DATE


def find_panel_errors(loans_df: DataFrame) -> DataFrame:
    """Find loans with an inconsistent monthly history.

    Checks for missing or duplicate months, off-schedule installments, and loans that do not have
    exactly one start date and one customer.
    """
    expected_months = months_apart("last_month", "first_month") + 1
    return (
        drop_null_loan_ids(loans_df)
        .groupBy("loan_id")
        .agg(
            F.min(SNAPSHOT_DATE).alias("first_month"),
            F.max(SNAPSHOT_DATE).alias("last_month"),
            F.count("*").alias("rows"),
            F.count_if(F.col("installment_num") != F.col("mob")).alias(
                "off_schedule_rows"
            ),
            F.count_distinct(SNAPSHOT_DATE).alias("months"),
            F.count_distinct("loan_start_date").cast("int").alias("start_dates"),
            F.count_distinct(CUSTOMER_ID).cast("int").alias("customers"),
        )
        .select(
            "loan_id",
            "first_month",
            "last_month",
            (expected_months - F.col("months")).cast("int").alias("missing_months"),
            (F.col("rows") - F.col("months")).alias("surplus_rows"),
            "off_schedule_rows",
            "start_dates",
            "customers",
        )
        .filter(
            "missing_months > 0 OR surplus_rows > 0 OR off_schedule_rows > 0"
            " OR start_dates != 1 OR customers != 1"
        )
    )


def find_arrears_mismatches(loans_df: DataFrame) -> DataFrame:
    """Find loan months whose overdue amount differs from ``max(previous overdue + due - paid, 0)``.

    A month is checked only if the previous month is present and all four amounts are non-null.
    """
    previous_overdue = F.when(
        is_consecutive_month(), F.lag("overdue_amt").over(loan_history_window())
    )
    owed = previous_overdue + F.col("due_amt") - F.col("paid_amt")
    expected = F.greatest("owed", F.lit(0))
    return (
        deduplicate_loan_months(loans_df, ["overdue_amt", "due_amt", "paid_amt"])
        .withColumn("owed", owed)
        .filter(F.col("owed").isNotNull())
        .select(
            *LOAN_MONTH_KEY,
            expected.cast("decimal(18,2)").alias("expected_overdue"),
            F.col("overdue_amt").cast("decimal(18,2)").alias("reported_overdue"),
            (F.col("overdue_amt") - expected).cast("decimal(18,2)").alias("difference"),
        )
        .filter(F.col("difference") != 0)
    )


def label_coverage(
    loans_df: DataFrame, period: Period = DEFAULT_PERIOD, mob: int = LABEL_MOB
) -> DataFrame:
    """Count labelled loans per vintage (start month), and unlabelled loans by reason.

    ``ever_delinquent`` shows whether the excluded loans differ from the training population. A
    loan with conflicting start dates is assigned to the latest vintage.
    """
    label_month = F.add_months("vintage", mob)
    status = (
        F.when(F.col("labelled"), "labelled")
        .when(F.col("vintage").isNull(), "no_start_date")
        .when(label_month < period.start, "matured_before_period")
        .when(F.col("repaid"), "repaid_early")
        .when(label_month > period.end, "not_matured")
        .otherwise("month_missing")
    )
    return (
        drop_null_loan_ids(loans_df)
        .groupBy("loan_id")
        .agg(
            F.max(vintage()).alias("vintage"),
            F.bool_or(F.col("mob") == mob).alias("labelled"),
            F.bool_or((F.col("mob") < mob) & (F.col("balance") == 0)).alias("repaid"),
            F.max(delinquent()).alias("delinquent"),
        )
        .groupBy("vintage", status.alias("status"))
        .agg(F.count("*").alias("loans"), F.sum("delinquent").alias("ever_delinquent"))
    )
