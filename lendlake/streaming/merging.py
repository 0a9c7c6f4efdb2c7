"""Stateful upserts and stream-stream joins across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.versions import deduplicate_by_key
from lendlake.plans.gold import gold_label_store
from lendlake.plans.silver import CLEANING_SPECS
from lendlake.sources.feeds import (
    ARRIVAL_COLUMNS,
    CUSTOMER_ID,
    FINANCIALS,
    LOANS,
    SNAPSHOT_DATE,
)
from lendlake.streaming.monitors import Monitor
from lendlake.streaming.sealing import SealedStream
from lendlake.streaming.sinks import AppendTable

FINANCIAL_METRIC_TYPES = {
    "annual_income": "float",
    "interest_rate": "float",
    "outstanding_debt": "float",
    "frequent_late_payer": "int",
}
_FINANCIAL_METRICS_SCHEMA = ", ".join(map(" ".join, FINANCIAL_METRIC_TYPES.items()))
_LABEL_SCHEMA = f"loan_id string, {CUSTOMER_ID} string, label_date date, label int, financials_date date"


class LatestFinancialsUpsert(Monitor, SealedStream):
    """Upserts each customer's latest valid record, ordered by month and then by arrival.

    A correction for an older month never overwrites a newer month, regardless of arrival order.
    State holds one row per customer, so a batch reads and writes only the customers it contains.
    """

    schema = f"{CLEANING_SPECS[FINANCIALS].schema}, record_id bigint, received_at timestamp_ntz"
    keys = (CUSTOMER_ID,)

    def prepare(self, late_df: DataFrame) -> DataFrame:
        valid_df = self.cleaned(FINANCIALS, late_df).filter(
            F.col(CUSTOMER_ID).isNotNull()
        )
        encrypted_df = valid_df.select(
            self.pseudonym(CUSTOMER_ID).alias("key"),
            F.col(SNAPSHOT_DATE).alias("month"),
            *ARRIVAL_COLUMNS,
            self.sealed(*CLEANING_SPECS[FINANCIALS].types).alias("finances"),
        )
        return deduplicate_by_key(encrypted_df, ["key"], ["month", *ARRIVAL_COLUMNS])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        super().write(
            self.unsealed(batch, finances=CLEANING_SPECS[FINANCIALS].schema), batch_id
        )

    def start_over(self) -> AppendTable:
        return self.changes


class LabelFinancialsJoin(SealedStream):
    """Joins each matured label to its origination month's financials, in either arrival order.

    Both sides are buffered in the state store, where a batch looks up only its own join keys. Spark
    cannot split a skewed key there, so labels are salted into ``num_salts`` buckets and financials
    are replicated to each. Changing ``num_salts`` requires a new checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str, num_salts: int = 8) -> None:
        super().__init__(spark, folder)
        self._salts = num_salts
        self.pairs = self.table(
            "pairs", f"{_LABEL_SCHEMA}, {_FINANCIAL_METRICS_SCHEMA}"
        )

    def prepare(self, loans_df: DataFrame, financials_df: DataFrame) -> DataFrame:
        join_key = self.pseudonym(CUSTOMER_ID, "financials_date").alias("key")
        labels_df = gold_label_store(
            self.cleaned(LOANS, loans_df), carry=["loan_start_date", "balance"]
        )
        labels_df = labels_df.withColumns(
            {
                "label_date": F.col(SNAPSHOT_DATE),
                "financials_date": F.trunc("loan_start_date", "month"),
            }
        )
        labels_df = labels_df.select(
            join_key,
            F.pmod(F.hash(*labels_df.columns), F.lit(self._salts)).alias("salt"),
            self.sealed(*self.pairs.columns[: -len(FINANCIAL_METRIC_TYPES)]).alias(
                "loan"
            ),
        )
        metrics_df = self.cleaned(FINANCIALS, financials_df)
        metrics_df = metrics_df.withColumnRenamed(SNAPSHOT_DATE, "financials_date")
        metrics_df = metrics_df.select(
            join_key, self.sealed(*FINANCIAL_METRIC_TYPES).alias("figures")
        )
        replicated_df = metrics_df.withColumn(
            "salt", F.explode(F.lit(list(range(self._salts))))
        )
        return labels_df.join(replicated_df, ["key", "salt"])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        decrypted_df = self.unsealed(
            batch, loan=_LABEL_SCHEMA, figures=_FINANCIAL_METRICS_SCHEMA
        )
        self.keep(self.pairs, decrypted_df, batch_id)

    def start_over(self) -> AppendTable:
        self.pairs.start_over()
        return self.pairs
