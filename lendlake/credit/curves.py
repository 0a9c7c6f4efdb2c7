"""Delinquency curves by month on book, and evaluation of candidate label definitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.credit.panel import (
    LOAN_TERM_MONTHS,
    drop_null_loan_ids,
    filter_started_before,
    vintage,
)
from lendlake.functions.arithmetic import ratio
from lendlake.months import COMPLETED_BEFORE, FIRST_MONTH
from lendlake.plans.gold import BAD_DPD, delinquent
from lendlake.sources.feeds import CUSTOMER_ID, SNAPSHOT_DATE
from lendlake.sources.literals import create_literal_table


def compute_bad_rates(
    loans: DataFrame, group_cols: Sequence[Column | str], dpd: int = BAD_DPD
) -> DataFrame:
    """Compute each group's bad rate over rows with a non-null mob, in batch or streaming mode."""
    return (
        loans.filter(F.col("mob").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("observations"),
            F.sum(delinquent(dpd)).alias("bad_observations"),
        )
        .withColumn("bad_rate", ratio("bad_observations", "observations"))
    )


def bad_rate_curve(
    loans: DataFrame, cutoff: date | str = COMPLETED_BEFORE, dpd: int = BAD_DPD
) -> DataFrame:
    """Compute the bad rate by month on book, ascending, for loans originated before ``cutoff``.

    The rate is not cumulative: a loan that cures counts as good again.
    """
    return compute_bad_rates(
        filter_started_before(loans, cutoff), ["mob"], dpd
    ).orderBy("mob")


def get_final_installments(
    loans: DataFrame,
    cutoff: date | str = COMPLETED_BEFORE,
    dpd: int = BAD_DPD,
    term: int = LOAN_TERM_MONTHS,
) -> DataFrame:
    """Return the final-installment rows of completed loans, with a delinquency flag."""
    id_cols = ["loan_id", CUSTOMER_ID, "loan_start_date", SNAPSHOT_DATE]
    return (
        filter_started_before(loans, cutoff)
        .filter(F.col("installment_num") == term)
        .select(*id_cols, "mob", "dpd", "overdue_amt", "balance")
        .withColumn("dpd_flag", delinquent(dpd))
    )


def vintage_curves(loans: DataFrame, dpd: int = BAD_DPD) -> DataFrame:
    """Compute loan counts, bad rates and ever-bad rates by vintage and month on book."""
    loan_months = (
        drop_null_loan_ids(loans)
        .filter(F.col("mob") >= 0)
        .groupBy("loan_id", vintage(), "mob")
        .agg(F.max(delinquent(dpd)).alias("bad"))
    )
    cumulative_window = Window.partitionBy("loan_id", "vintage").orderBy("mob")
    return (
        loan_months.withColumn("ever_bad", F.max("bad").over(cumulative_window))
        .groupBy("vintage", "mob")
        .agg(
            F.count("*").alias("loans"),
            F.sum("bad").alias("bad_loans"),
            F.sum("ever_bad").alias("ever_bad_loans"),
        )
        .withColumn("bad_rate", ratio("bad_loans", "loans"))
        .withColumn("ever_bad_rate", ratio("ever_bad_loans", "loans"))
    )


def compute_survival_curve(
    loans: DataFrame, start_date: date | str = FIRST_MONTH, dpd: int = BAD_DPD
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for first delinquency, by month on book.

    A loan that was never delinquent is censored at its last observation. Loans originated before
    ``start_date`` are excluded because their first months were not observed. The final,
    unpartitioned windows process only one row per month on book.
    """
    durations = (
        drop_null_loan_ids(loans)
        .filter(
            (F.col("loan_start_date") >= F.lit(start_date).cast("date"))
            & (F.col("mob") >= 0)
        )
        .groupBy("loan_id")
        .agg(
            F.min(F.when(delinquent(dpd) == 1, F.col("mob"))).alias("event"),
            F.max("mob").alias("last_seen"),
        )
    )
    at_risk = F.sum("loans").over(Window.orderBy(F.desc("mob")))
    survival = F.product(1 - ratio("events", "at_risk")).over(Window.orderBy("mob"))
    return (
        durations.groupBy(F.coalesce("event", "last_seen").alias("mob"))
        .agg(F.count("*").alias("loans"), F.count("event").alias("events"))
        .select(
            "mob",
            at_risk.alias("at_risk"),
            "events",
            F.expr("loans - events AS censored"),
        )
        .withColumn("survival", survival)
    )


def label_definition_grid(
    loans: DataFrame,
    thresholds: Sequence[int] = (30, 60, 90),
    mobs: Sequence[int] = range(1, LOAN_TERM_MONTHS),
    cutoff: date | str = COMPLETED_BEFORE,
) -> DataFrame:
    """Evaluate each candidate label (DPD threshold, month on book) against final loan outcomes.

    Each completed loan is aggregated to one row with its maximum days past due at every candidate
    month, so the whole grid needs only one shuffle of the panel.
    """
    max_dpd_entries = ", ".join(
        f"{mob}, max(IF(mob = {mob}, dpd, NULL))" for mob in mobs
    )
    final_bad_flag = F.max(
        F.when(F.col("installment_num") == LOAN_TERM_MONTHS, delinquent())
    )
    outcomes = (
        drop_null_loan_ids(filter_started_before(loans, cutoff))
        .groupBy("loan_id")
        .agg(
            final_bad_flag.alias("ends_bad"), F.expr(f"map({max_dpd_entries}) AS worst")
        )
        .filter(F.col("ends_bad").isNotNull())
        .select("ends_bad", F.explode("worst").alias("mob", "dpd"))
        .groupBy("mob", "dpd", "ends_bad")
        .count()
    )
    confusion_conditions = {
        "true_positives": "dpd >= dpd_threshold AND ends_bad = 1",
        "false_positives": "dpd >= dpd_threshold AND ends_bad = 0",
        "false_negatives": "dpd < dpd_threshold AND ends_bad = 1",
        "true_negatives": "dpd < dpd_threshold AND ends_bad = 0",
    }
    candidates = [(threshold, mob) for threshold in thresholds for mob in mobs]
    true_positives = F.col("true_positives")
    return (
        create_literal_table(
            loans.sparkSession, candidates, "dpd_threshold int, mob int"
        )
        .join(outcomes, "mob", "left")
        .groupBy("dpd_threshold", "mob")
        .agg(
            *[
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in confusion_conditions.items()
            ]
        )
        .withColumn(
            "precision",
            ratio(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "recall", ratio(true_positives, true_positives + F.col("false_negatives"))
        )
    )
