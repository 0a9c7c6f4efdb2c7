"""Row count audits for the datamart: backfill dry runs and current store contents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.arithmetic import month_sequence
from lendlake.functions.parsing import parse_date
from lendlake.operators.rows import quoted, union_all, union_tagged
from lendlake.plans.bronze import bronze_ingest, count_feed_rows
from lendlake.plans.datamart import Datamart
from lendlake.plans.silver import CLEANING_SPECS, repaired_id
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_ID,
    CUSTOMER_MONTH_KEY,
    FEATURE_FEEDS,
    FINANCIALS,
    LOANS,
    SNAPSHOT_DATE,
    Feed,
)
from lendlake.sources.snapshots import build_month_spine

ROW_COUNT_SQL = "count(*)"
FINANCIALS_COUNT_SQL = "count(frequent_late_payer)"
LABEL_AGGREGATES = {"label_rows": ROW_COUNT_SQL, "bad_labels": "count_if(label = 1)"}

CountSpec = tuple[DataFrame, Mapping[str, str]]


def count_by_month(
    spark: SparkSession, months: Sequence[date], count_specs: Sequence[CountSpec]
) -> DataFrame:
    """Return one row per month with a column per named SQL aggregate, filling gaps with zero."""
    monthly_dfs = [
        df.groupBy(SNAPSHOT_DATE).agg(
            *[F.expr(sql).alias(name) for name, sql in aggs.items()]
        )
        for df, aggs in count_specs
    ]
    count_cols = [name for _, aggs in count_specs for name in aggs]
    return (
        union_all([build_month_spine(spark, months), *monthly_dfs])
        .groupBy(SNAPSHOT_DATE)
        .agg(*[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols])
    )


def count_feature_store_rows(mart: Datamart, months: Sequence[date]) -> DataFrame:
    """Count rows per month by scanning the feature store and its three silver sources."""
    gold_aggs = {
        "gold_rows": ROW_COUNT_SQL,
        "gold_customers": f"count(DISTINCT {CUSTOMER_ID})",
        "gold_with_financials": FINANCIALS_COUNT_SQL,
    }
    count_specs = [
        (mart.silver(ATTRIBUTES).read(months), {"attribute_rows": ROW_COUNT_SQL}),
        (mart.silver(FINANCIALS).read(months), {"financial_rows": ROW_COUNT_SQL}),
        (mart.silver(CLICKSTREAM).read(months), {"clickstream_rows": ROW_COUNT_SQL}),
        (mart.feature_store.read(months), gold_aggs),
    ]
    return count_by_month(mart.spark, months, count_specs)


def count_datamart_rows(mart: Datamart, months: Sequence[date]) -> DataFrame:
    """Count rows per month by scanning the four silver stores and the two gold stores."""
    count_cols = ("attribute_rows", "financial_rows", "clickstream_rows", "loan_rows")
    silver_specs = [
        (mart.silver(feed).read(months), {name: ROW_COUNT_SQL})
        for feed, name in zip(ALL_FEEDS, count_cols)
    ]
    gold_aggs = {
        "gold_rows": ROW_COUNT_SQL,
        "gold_with_financials": FINANCIALS_COUNT_SQL,
        "gold_with_attributes": "count(age)",
    }
    gold_specs = [
        (mart.feature_store.read(months), gold_aggs),
        (mart.label_store.read(months), LABEL_AGGREGATES),
    ]
    return count_by_month(mart.spark, months, silver_specs + gold_specs)


def count_corrected_rows(mart: Datamart, months: Sequence[date]) -> DataFrame:
    """Count total and corrected rows per month in the stores affected by late records."""

    def build_silver_spec(feed: Feed, total_col: str, corrected_col: str) -> CountSpec:
        silver_df = mart.silver(feed).read(months)
        corrected_sql = "count(record_id)" if "record_id" in silver_df.columns else "0L"
        return silver_df, {total_col: ROW_COUNT_SQL, corrected_col: corrected_sql}

    gold_aggs = {
        "gold_rows": ROW_COUNT_SQL,
        "gold_with_financials": FINANCIALS_COUNT_SQL,
        "gold_delay_days": "sum(delay_from_due_date)",
    }
    count_specs = [
        build_silver_spec(FINANCIALS, "financial_rows", "corrected_financials"),
        build_silver_spec(LOANS, "loan_rows", "corrected_loans"),
        (mart.feature_store.read(months), gold_aggs),
        (mart.label_store.read(months), LABEL_AGGREGATES),
    ]
    return count_by_month(mart.spark, months, count_specs)


def count_label_store_rows(mart: Datamart, months: Sequence[date]) -> DataFrame:
    """Count rows per month by scanning the bronze and silver loan stores and the label store."""
    label_aggs = {
        "label_rows": ROW_COUNT_SQL,
        "labelled_loans": "count(DISTINCT loan_id)",
        "bad_labels": "count_if(label = 1)",
    }
    count_specs = [
        (mart.bronze(LOANS).read(months), {"bronze_rows": ROW_COUNT_SQL}),
        (mart.silver(LOANS).read(months), {"silver_rows": ROW_COUNT_SQL}),
        (mart.label_store.read(months), label_aggs),
    ]
    return count_by_month(mart.spark, months, count_specs)


def count_feed_rows_by_key(
    raw_dfs: Mapping[Feed, DataFrame], months: Sequence[date]
) -> DataFrame:
    """Count ingested (``<feed>_landed``) and valid (``<feed>_kept``) rows per customer and month.

    These counts give the cardinality of the gold join without running it. Wide rows are never
    shuffled, and hot keys are partially aggregated before the shuffle.
    """
    validity_df = union_all(
        bronze_ingest(df, months).select(
            repaired_id(F.col(CUSTOMER_ID)).alias(CUSTOMER_ID),
            SNAPSHOT_DATE,
            CLEANING_SPECS[feed].accepts.alias(feed.name),
        )
        for feed, df in raw_dfs.items()
    )
    count_exprs = []
    for feed in raw_dfs:
        count_exprs.append(F.count(feed.name).alias(f"{feed.name}_landed"))
        count_exprs.append(F.count_if(feed.name).alias(f"{feed.name}_kept"))
    return validity_df.groupBy(*CUSTOMER_MONTH_KEY).agg(*count_exprs)


def audit_stage_counts(
    raw_dfs: Mapping[Feed, DataFrame], months: Sequence[date]
) -> DataFrame:
    """Return monthly input and output row counts for each feature backfill step, including zeros.

    A bronze step's input count is the size of the whole feed, regardless of the month ingested.
    """
    key_counts_df = count_feed_rows_by_key(raw_dfs, months)
    fanout_sql = "greatest(financials_kept, 1) * greatest(attributes_kept, 1)"
    aggs = {
        name: f"sum({name})"
        for name in key_counts_df.columns
        if name not in CUSTOMER_MONTH_KEY
    }
    aggs["gold_rows"] = (
        f"sum(clickstream_kept * IF({CUSTOMER_ID} IS NULL, 1, {fanout_sql}))"
    )

    steps = [("gold", "feature_store", "clickstream_kept", "gold_rows")]
    for name in (feed.name for feed in raw_dfs):
        steps.append(("bronze", name, "NULL", f"{name}_landed"))
        steps.append(("silver", name, f"{name}_landed", f"{name}_kept"))
    stack_args = ", ".join("'{}', '{}', {}, {}".format(*step) for step in steps)
    feed_counts_df = count_feed_rows({feed.name: df for feed, df in raw_dfs.items()})
    return (
        count_by_month(key_counts_df.sparkSession, months, [(key_counts_df, aggs)])
        .selectExpr(
            SNAPSHOT_DATE,
            f"stack({len(steps)}, {stack_args}) AS (layer, feed, rows_in, rows_out)",
        )
        .join(feed_counts_df, "feed", "left")
        .selectExpr(
            "layer",
            "feed AS table_name",
            SNAPSHOT_DATE,
            "coalesce(rows_in, feed_rows) AS rows_in",
            "rows_out",
        )
    )


def build_month_plan(
    requests_df: DataFrame, raw_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Expand each requested date range into month starts, with each feed's row count per month.

    A request with an unparseable bound or a reversed range produces no rows.
    """
    count_cols = dict(
        zip(FEATURE_FEEDS, ("attribute_rows", "financial_rows", "clickstream_rows"))
    )
    parsed_date = parse_date(F.col(SNAPSHOT_DATE)).alias(SNAPSHOT_DATE)
    dates_df = union_tagged(
        {count_cols[feed]: df.select(parsed_date) for feed, df in raw_dfs.items()},
        "tally",
    )
    counts_df = dates_df.groupBy(SNAPSHOT_DATE).agg(
        *[
            F.count_if(F.col("tally") == name).alias(name)
            for name in count_cols.values()
        ]
    )
    months = month_sequence(
        parse_date(F.col("start_date")), parse_date(F.col("end_date"))
    )
    return (
        requests_df.select(
            "request_id", F.posexplode(months).alias("offset", SNAPSHOT_DATE)
        )
        .join(counts_df, SNAPSHOT_DATE, "left")
        .select(
            "request_id",
            SNAPSHOT_DATE,
            (F.col("offset") + 1).alias("month_no"),
            *count_cols.values(),
        )
        .fillna(0, list(count_cols.values()))
    )


def describe_stores(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type and null count, with its store's row, column and month counts."""
    summaries = {}
    for store, df in stores.items():
        non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
        monthly_df = df.groupBy(SNAPSHOT_DATE).agg(
            F.count("*").alias("month_rows"),
            F.expr(f"array({non_null_counts_sql}) AS filled"),
        )
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.expr(f"'{dtype}' AS data_type"),
                F.expr(f"coalesce(sum(month_rows - filled[{index}]), 0) AS null_count"),
            )
            for index, (name, dtype) in enumerate(df.dtypes)
        ]
        summaries[store] = monthly_df.agg(
            F.expr("coalesce(sum(month_rows), 0) AS row_count"),
            F.lit(len(column_stats)).alias("column_count"),
            F.count(SNAPSHOT_DATE).cast("int").alias("month_count"),
            F.array(*column_stats).alias("columns"),
        )
    shape_cols = ["row_count", "column_count", "month_count"]
    return (
        union_tagged(summaries, "store")
        .select("*", F.inline("columns"))
        .select("store", "column_name", "data_type", *shape_cols, "null_count")
    )
