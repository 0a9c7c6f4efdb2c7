"""Monthly credit exposure: the ageing report and the collections list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.credit.panel import drop_null_loan_ids, deduplicate_loan_months
from lendlake.functions.arithmetic import ratio
from lendlake.sources.feeds import CUSTOMER_ID, CUSTOMER_MONTH_KEY, SNAPSHOT_DATE

# Ageing bands and their inclusive upper bounds in days past due.
DPD_BANDS = {"current": 0, "1-29": 29, "30-59": 59, "60-89": 89}
LAST_BAND = "90+"


def dpd_band() -> Column:
    bands = [
        F.when(F.col("dpd") <= max_dpd, band) for band, max_dpd in DPD_BANDS.items()
    ]
    return F.coalesce(*bands, F.lit(LAST_BAND)).alias("dpd_band")


def portfolio_at_risk(loans: DataFrame) -> DataFrame:
    """Aggregate exposure by month and DPD band, using the most delinquent row per loan-month."""
    month_balance = F.sum("total_balance").over(Window.partitionBy(SNAPSHOT_DATE))
    return (
        deduplicate_loan_months(loans, ["dpd", "balance", "overdue_amt"])
        .groupBy(SNAPSHOT_DATE, dpd_band())
        .agg(
            F.count("*").alias("loans"),
            F.coalesce(F.sum("balance"), F.lit(0)).alias("total_balance"),
            F.coalesce(F.sum("overdue_amt"), F.lit(0)).alias("total_overdue"),
        )
        .withColumn("balance_share", ratio("total_balance", month_balance))
    )


def top_overdue_customers(loans: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each month's ``top_n`` customers by total overdue amount across their loans.

    For ``top_n`` up to 1,000, Spark keeps only that many rows per month in each task, so the final
    shuffle moves only those candidates rather than every customer.
    """
    overdue_loans = drop_null_loan_ids(loans).filter(
        F.col(CUSTOMER_ID).isNotNull() & (F.col("overdue_amt") > 0)
    )
    rank_window = Window.partitionBy(SNAPSHOT_DATE).orderBy(
        F.desc("total_overdue"), CUSTOMER_ID
    )
    return (
        overdue_loans.groupBy(*CUSTOMER_MONTH_KEY, "loan_id")
        .agg(F.max("overdue_amt").alias("overdue_amt"), F.max("dpd").alias("dpd"))
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(
            F.sum("overdue_amt").alias("total_overdue"),
            F.count("*").alias("overdue_loans"),
            F.max("dpd").alias("worst_dpd"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            SNAPSHOT_DATE,
            "position",
            CUSTOMER_ID,
            "total_overdue",
            "overdue_loans",
            "worst_dpd",
        )
    )
