"""Definitions of the four monthly feeds. Every column arrives as a string and may be missing."""

from __future__ import annotations

from dataclasses import dataclass

CUSTOMER_ID = "customer_id"
SNAPSHOT_DATE = "snapshot_date"
CUSTOMER_MONTH_KEY = (CUSTOMER_ID, SNAPSHOT_DATE)
LOAN_MONTH_KEY = ("loan_id", SNAPSHOT_DATE)

# Ordering columns for records that arrive after their month was processed; the latest record wins.
ARRIVAL_COLUMNS = ("received_at", "record_id")

# Bronze column with the micro-batch that ingested a row; null for rows from the original feed.
UPLOAD_BATCH = "upload_batch"

WEB_FEATURES = tuple(f"fe_{number}" for number in range(1, 21))


@dataclass(frozen=True)
class Feed:
    """A feed's name and expected columns, in their default order."""

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> tuple[str, ...]:
        """The key columns that match a late record to the rows it corrects."""
        return LOAN_MONTH_KEY if "loan_id" in self.columns else CUSTOMER_MONTH_KEY

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def bronze_schema(self) -> str:
        return self.raw_schema.replace(
            f"{SNAPSHOT_DATE} string", f"{SNAPSHOT_DATE} date"
        )

    @property
    def late_schema(self) -> str:
        return f"record_id bigint, received_at timestamp_ntz, {self.raw_schema}"


ATTRIBUTES = Feed(
    "attributes", (CUSTOMER_ID, "full_name", "age", "ssn", "occupation", SNAPSHOT_DATE)
)

FINANCIALS = Feed(
    "financials",
    (
        CUSTOMER_ID,
        "annual_income",
        "monthly_inhand_salary",
        "num_bank_accounts",
        "num_credit_card",
        "interest_rate",
        "num_of_loan",
        "type_of_loan",
        "delay_from_due_date",
        "num_of_delayed_payment",
        "changed_credit_limit",
        "num_credit_inquiries",
        "credit_mix",
        "outstanding_debt",
        "credit_utilization_ratio",
        "credit_history_age",
        "payment_of_min_amount",
        "total_emi_per_month",
        "amount_invested_monthly",
        "payment_behaviour",
        "monthly_balance",
        SNAPSHOT_DATE,
    ),
)

CLICKSTREAM = Feed("clickstream", (CUSTOMER_ID, *WEB_FEATURES, SNAPSHOT_DATE))

LOANS = Feed(
    "loans",
    (
        "loan_id",
        CUSTOMER_ID,
        "loan_start_date",
        "installment_num",
        "due_amt",
        "paid_amt",
        "overdue_amt",
        "balance",
        SNAPSHOT_DATE,
    ),
)

FEATURE_FEEDS = (ATTRIBUTES, FINANCIALS, CLICKSTREAM)
ALL_FEEDS = (*FEATURE_FEEDS, LOANS)
