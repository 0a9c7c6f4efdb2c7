"""Incrementally maintained metrics. Each micro-batch emits the rows it updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.credit.curves import compute_bad_rates
from lendlake.credit.panel import drop_null_loan_ids, vintage
from lendlake.functions.arithmetic import months_apart
from lendlake.functions.parsing import parse_date
from lendlake.operators.rows import union_all, union_tagged
from lendlake.plans.gold import BAD_DPD
from lendlake.sources.feeds import CUSTOMER_ID, FINANCIALS, LOANS, SNAPSHOT_DATE
from lendlake.streaming.base import Stream, cached
from lendlake.streaming.sealing import SealedStream
from lendlake.streaming.sinks import AppendTable, ChangeLog


class Monitor(Stream):
    """A stream that writes a changelog for the table defined by ``schema`` and ``keys``."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        root = f"{self.folder}/changes"
        self.changes = ChangeLog(
            spark, root, self.schema, self.keys, admit=self.admitted
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.keep(self.changes, batch, batch_id)
        self.changes.fold_if_due()

    def current(self) -> DataFrame:
        return self.changes.current()


class BadRateMonitor(Monitor):
    """Tracks each vintage's bad-rate curve. State is two counts per vintage and month on book."""

    schema = "vintage date, mob int, observations bigint, bad_observations bigint, bad_rate double"
    keys = ("vintage", "mob")

    def prepare(self, loans_df: DataFrame) -> DataFrame:
        return compute_bad_rates(self.cleaned(LOANS, loans_df), [vintage(), "mob"])


class LoanStatusMonitor(Monitor, SealedStream):
    """Tracks each loan's current and worst delinquency and current streak, in any arrival order.

    State holds the maximum days past due (DPD) for each month of the reporting period, so its size
    per loan is fixed and a late row that fills a gap can still extend a streak. The checkpoint is
    therefore tied to one period: choose one that extends far enough into the future. The changelog
    also stores a customer ID for each loan so that erasures can locate its rows.
    """

    schema = (
        "loan_id string, latest_month date, current_dpd int, worst_dpd int, first_bad_month date,"
        f" months_seen int, streak int, {CUSTOMER_ID} string"
    )
    keys = ("loan_id",)

    def prepare(self, loans_df: DataFrame) -> DataFrame:
        first_month = F.lit(self.months[0])
        monthly_dpd_sql = ", ".join(
            f"max(IF({SNAPSHOT_DATE} = DATE'{m}', dpd, NULL))" for m in self.months
        )
        dpd_history = F.slice("dpds", 1, months_apart("latest_month", first_month) + 1)
        bad_month_offsets = F.transform(
            "dpds", lambda dpd, offset: F.when(dpd >= BAD_DPD, offset)
        )
        encrypted_ids = F.struct(
            F.isnotnull(CUSTOMER_ID), self.sealed("loan_id", CUSTOMER_ID).alias("loan")
        )
        return (
            drop_null_loan_ids(self.cleaned(LOANS, loans_df))
            .withColumns({"key": self.pseudonym("loan_id"), "named": encrypted_ids})
            .groupBy("key")
            .agg(
                F.max("named").alias("named"),
                F.max(SNAPSHOT_DATE).alias("latest_month"),
                F.expr(f"array({monthly_dpd_sql}) AS dpds"),
            )
            .withColumn("dpds", dpd_history)
            .select(
                "named.loan",
                "latest_month",
                F.element_at("dpds", -1).alias("current_dpd"),
                F.array_max("dpds").alias("worst_dpd"),
                F.add_months(first_month, F.array_min(bad_month_offsets)).alias(
                    "first_bad_month"
                ),
                F.size(F.array_compact("dpds")).alias("months_seen"),
                F.expr(
                    "aggregate(dpds, 0, (run, dpd) -> IF(dpd > 0, run + 1, 0)) AS streak"
                ),
            )
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        super().write(
            self.unsealed(batch, loan=f"loan_id string, {CUSTOMER_ID} string"), batch_id
        )

    def start_over(self) -> AppendTable:
        return self.changes

    def current(self) -> DataFrame:
        return super().current().drop(CUSTOMER_ID)


class LateArrivalMonitor(Monitor):
    """Tracks the weekly count and lag of late-arriving records.

    Duplicates of a record fall in the same week, so each batch is deduplicated only against the
    stored records for the weeks it covers. Metrics for those weeks are then recomputed and emitted.
    """

    output_mode = "append"
    schema = (
        "feed string, week_start date, records bigint, undated_records bigint,"
        " oldest_snapshot date, max_lag_days int"
    )
    keys = ("feed", "week_start")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        record_schema = f"feed string, week_start date, record_id bigint, {SNAPSHOT_DATE} date, lag_days int"
        self.records = self.table("records", record_schema)

    def prepare(
        self, late_financials_df: DataFrame, late_loans_df: DataFrame
    ) -> DataFrame:
        feeds = {FINANCIALS.name: late_financials_df, LOANS.name: late_loans_df}
        received_date = F.col("received_at").cast("date")
        snapshot_date = parse_date(F.col(SNAPSHOT_DATE))
        return union_tagged(feeds, "feed").select(
            "feed",
            F.date_sub(received_date, F.weekday(received_date)).alias("week_start"),
            "record_id",
            snapshot_date.alias(SNAPSHOT_DATE),
            F.datediff(received_date, snapshot_date).alias("lag_days"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as incoming_df:
            weeks = [
                row.week_start
                for row in incoming_df.select("week_start").distinct().collect()
            ]
            existing_df = self.records.read(before=batch_id).filter(
                F.col("week_start").isin(weeks)
            )
            new_df = incoming_df.join(existing_df, ["feed", "record_id"], "left_anti")
            metrics_df = (
                union_all([existing_df, new_df])
                .groupBy(*self.keys)
                .agg(
                    F.count("*").alias("records"),
                    F.count_if(F.col(SNAPSHOT_DATE).isNull()).alias("undated_records"),
                    F.min(SNAPSHOT_DATE).alias("oldest_snapshot"),
                    F.max("lag_days").alias("max_lag_days"),
                )
            )
            self.append_all({self.records: new_df, self.changes: metrics_df}, batch_id)
        self.changes.fold_if_due()
