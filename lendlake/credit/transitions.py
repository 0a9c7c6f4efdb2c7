"""Delinquency state transitions: roll rates, default projections and delinquency spells."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.credit.panel import (
    LOAN_TERM_MONTHS,
    is_consecutive_month,
    loan_history_window,
    aggregate_monthly_max,
)
from lendlake.functions.arithmetic import ratio
from lendlake.months import LAST_MONTH
from lendlake.sources.feeds import SNAPSHOT_DATE

# A loan's state is its number of installments in arrears, capped at this value, which means default.
DEFAULT_STATE = 4


def count_transitions(loans: DataFrame) -> DataFrame:
    """Count the loans making each state transition in each pair of consecutive months."""
    previous_state = F.when(
        is_consecutive_month(), F.lag("to_state").over(loan_history_window())
    )
    return (
        aggregate_monthly_max(loans, ["arrears"])
        .withColumn("to_state", _delinquency_state())
        .withColumn("from_state", previous_state)
        .filter(F.col("from_state").isNotNull())
        .groupBy(SNAPSHOT_DATE, "from_state", "to_state")
        .agg(F.count("*").alias("loans"))
    )


def roll_rates(loans: DataFrame) -> DataFrame:
    """Compute the monthly share of loans in each ``from_state`` that move to each ``to_state``."""
    from_state_total = F.sum("loans").over(
        Window.partitionBy(SNAPSHOT_DATE, "from_state")
    )
    return count_transitions(loans).withColumn(
        "roll_rate", ratio("loans", from_state_total)
    )


def compute_transition_matrix(loans: DataFrame) -> np.ndarray:
    """Pool roll rates over all months. The default state and states with no data are absorbing."""
    counts = np.zeros((DEFAULT_STATE + 1, DEFAULT_STATE + 1))
    pooled = count_transitions(loans).groupBy("from_state", "to_state").sum("loans")
    for from_state, to_state, loan_count in pooled.collect():
        counts[from_state, to_state] = loan_count
    counts[DEFAULT_STATE] = 0
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def default_projection(
    loans: DataFrame, as_of: date | str = LAST_MONTH, term: int = LOAN_TERM_MONTHS
) -> DataFrame:
    """Project the probability of default by maturity for each loan open in month ``as_of``.

    The probability depends only on state and remaining term, so it is looked up in a literal array.
    """
    matrix = compute_transition_matrix(loans)
    default_probs = [
        np.linalg.matrix_power(matrix, steps)[:, DEFAULT_STATE]
        for steps in range(term + 1)
    ]
    prob_lookup = F.array(
        *[F.lit(state_probs.tolist()) for state_probs in default_probs]
    )
    snapshot = loans.filter(F.col(SNAPSHOT_DATE) == F.lit(as_of).cast("date"))
    return (
        aggregate_monthly_max(snapshot, ["arrears", "mob", "balance"])
        .filter((F.col("balance") > 0) & F.col("mob").between(0, term))
        .withColumns(
            {"state": _delinquency_state(), "months_left": term - F.col("mob")}
        )
        .select("loan_id", "state", "months_left", "balance")
        .withColumn(
            "default_probability", prob_lookup[F.col("months_left")][F.col("state")]
        )
        .withColumn("balance_at_risk", F.col("balance") * F.col("default_probability"))
    )


def delinquency_spells(loans: DataFrame) -> DataFrame:
    """Return each loan's spells of consecutive months in arrears. A missing month ends a spell.

    A spell is ``cured`` if the loan is observed the following month, which implies it is current.
    """
    in_arrears = F.col("arrears") > 0
    continues_spell = is_consecutive_month() & F.lag(in_arrears).over(
        loan_history_window()
    )
    is_spell_start = in_arrears & ~F.coalesce(continues_spell, F.lit(False))
    has_next_month = F.lead(SNAPSHOT_DATE).over(loan_history_window()) == F.add_months(
        SNAPSHOT_DATE, 1
    )
    return (
        aggregate_monthly_max(loans, ["arrears", "dpd"])
        .withColumns({"starts": is_spell_start, "seen_next": has_next_month})
        .filter(in_arrears)
        .withColumn(
            "spell_no", F.count_if("starts").over(loan_history_window()).cast("int")
        )
        .groupBy("loan_id", "spell_no")
        .agg(
            F.min(SNAPSHOT_DATE).alias("first_month"),
            F.max(SNAPSHOT_DATE).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.max("dpd").alias("peak_dpd"),
            (F.count_if("seen_next") == F.count("*")).alias("cured"),
        )
        .select(
            "loan_id",
            "first_month",
            "last_month",
            "months",
            "peak_dpd",
            "spell_no",
            "cured",
        )
    )


def _delinquency_state() -> Column:
    return F.least("arrears", F.lit(DEFAULT_STATE))
