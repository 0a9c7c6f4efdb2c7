"""Credit-risk jobs that run on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.credit import curves, exposure, transitions
from lendlake.months import Period
from lendlake.plans.gold import BAD_DPD
from lendlake.plans.job_support import init_job, fill_missing_silver
from lendlake.plans.layers import Layers
from lendlake.sources.feeds import LOANS


def bad_rate_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date | str | None = None,
    dpd: int = BAD_DPD,
) -> DataFrame:
    """Compute the bad rate of completed loans by month on book, from all silver loan partitions.

    A datamart input is read-only. For raw input tables, missing silver months are backfilled first.
    """
    layers, mart = init_job(spark, data_dir, output_dir)
    if not layers.stored:
        fill_missing_silver(layers, mart, [LOANS])
    loans = (layers.stored or mart).silver(LOANS).read()
    return curves.bad_rate_curve(loans, cutoff or layers.period.cutoff, dpd)


def final_installment_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final-installment rows of completed loans, with a delinquency flag."""
    return curves.get_final_installments(
        _read_loans(spark, data_dir), Period.of(spark).cutoff
    )


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current and ever-delinquent rates by vintage and month on book to compare cohorts."""
    return curves.vintage_curves(_read_loans(spark, data_dir))


def delinquency_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of staying under 30 DPD by month on book, including open loans."""
    return curves.compute_survival_curve(
        _read_loans(spark, data_dir), Period.of(spark).start
    )


def label_definition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of 27 candidate label definitions against final outcomes."""
    return curves.label_definition_grid(
        _read_loans(spark, data_dir), cutoff=Period.of(spark).cutoff
    )


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between delinquency states."""
    return transitions.roll_rates(_read_loans(spark, data_dir))


def default_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each open loan's probability of default (four installments behind) from roll rates."""
    return transitions.default_projection(
        _read_loans(spark, data_dir), Period.of(spark).end
    )


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's spells of consecutive months in arrears, and whether each was cured."""
    return transitions.delinquency_spells(_read_loans(spark, data_dir))


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly ageing report: loans, balances and overdue amounts by days past due."""
    return exposure.portfolio_at_risk(_read_loans(spark, data_dir))


def top_overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly collections list: the top 100 customers by overdue amount."""
    return exposure.top_overdue_customers(_read_loans(spark, data_dir))


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).silver(LOANS)
