"""Reports on rows and values lost between the raw feeds and the gold layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.parsing import coerce_date, parse_date
from lendlake.operators.rows import filter_without_pushdown, union_tagged
from lendlake.plans.accounting import count_feed_rows_by_key, count_by_month
from lendlake.plans.silver import CLEANING_SPECS
from lendlake.sources.feeds import (
    ATTRIBUTES,
    CUSTOMER_ID,
    FINANCIALS,
    SNAPSHOT_DATE,
    Feed,
)
from lendlake.sources.snapshots import in_months

# Date formats that some source systems use instead of yyyy-MM-dd.
FALLBACK_DATE_FORMATS = ("yyyy/MM/dd", "dd/MM/yyyy")


def find_dropped_dates(
    raw_dfs: Mapping[str, DataFrame], months: Sequence[date]
) -> DataFrame:
    """List raw ``snapshot_date`` values that bronze drops, with the reason and a best-effort parse.

    Rows are aggregated first, so each distinct string is parsed once.
    """
    dates_df = union_tagged(
        {
            feed: df.selectExpr(f"coalesce({SNAPSHOT_DATE}, '') AS date_text")
            for feed, df in raw_dfs.items()
        },
        "feed",
    )
    date_text = F.col("date_text")
    strict_date = F.col(SNAPSHOT_DATE)
    parsed_date = F.col("parsed_date")
    reason = (
        F.when(date_text == "", "missing")
        .when(parsed_date.isNull(), "unreadable")
        .when(strict_date.isNull(), "other_layout")
        .when(F.dayofmonth(strict_date) != 1, "mid_month")
        .otherwise("out_of_range")
    )
    counts_df = dates_df.groupBy("feed", "date_text").agg(
        F.count("*").alias("row_count")
    )
    return (
        counts_df.withColumn(SNAPSHOT_DATE, parse_date(date_text))
        .filter(strict_date.isNull() | ~in_months(months))
        .withColumn(
            "parsed_date",
            F.coalesce(strict_date, coerce_date(date_text, FALLBACK_DATE_FORMATS)),
        )
        .select("feed", "date_text", "parsed_date", reason.alias("reason"), "row_count")
    )


def count_rule_failures(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Count null failures, range failures and rows failing no other rule, per month and rule.

    Rows are pre-aggregated by their combination of rule results, which has low cardinality.
    """
    rules = CLEANING_SPECS[feed].verdicts
    result_counts_df = (
        bronze_df.select(
            SNAPSHOT_DATE, *[rule.alias(name) for name, rule in rules.items()]
        )
        .groupBy(SNAPSHOT_DATE, *rules)
        .count()
        .withColumn("faults", F.expr(" + ".join(f"IF({name}, 0, 1)" for name in rules)))
    )

    def count_rows_where(condition: str, alias: str) -> Column:
        return F.expr(f"sum(IF({condition}, count, 0)) AS {alias}")

    return (
        result_counts_df.unpivot(
            [SNAPSHOT_DATE, "count", "faults"], list(rules), "rule_name", "holds"
        )
        .groupBy(SNAPSHOT_DATE, "rule_name")
        .agg(
            F.sum("count").alias("checked_rows"),
            count_rows_where("holds IS NULL", "null_failures"),
            count_rows_where("holds IS FALSE", "range_failures"),
            count_rows_where("holds IS NOT TRUE AND faults = 1", "sole_failures"),
        )
    )


def count_cast_failures(bronze_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count non-empty values in valid rows that cast to null, per numeric column and month.

    Columns with a validation rule are excluded, since a failed cast there rejects the whole row.
    """
    counts_by_feed = {}
    for feed, df in bronze_dfs.items():
        spec = CLEANING_SPECS[feed]
        numeric_fields = [
            field for field in spec.fields if field.dtype not in ("string", "date")
        ]
        names = [field.name for field in numeric_fields if not field.rule]
        valid_df = filter_without_pushdown(
            df.withColumn("accepted", spec.accepts), F.col("accepted")
        )
        # Null if the cast succeeded, the raw string if it failed, or "" if the value was missing.
        failures_df = valid_df.select(
            SNAPSHOT_DATE,
            *[
                F.when(F.expr(f"{name} IS NULL OR {name} = ''"), "")
                .when(spec.values[name].isNull(), F.col(name))
                .alias(name)
                for name in names
            ],
        )
        unpivoted_df = failures_df.unpivot(SNAPSHOT_DATE, names, "column_name", "text")
        counts_by_feed[feed.name] = unpivoted_df.groupBy(
            "column_name", SNAPSHOT_DATE, "text"
        ).count()

    return (
        union_tagged(counts_by_feed, "feed")
        .groupBy("feed", "column_name", SNAPSHOT_DATE)
        .agg(
            F.sum("count").alias("kept_rows"),
            F.expr("sum(IF(text = '', count, 0)) AS missing_cells"),
            F.expr("sum(IF(text != '', count, 0)) AS lost_cells"),
            F.expr("min(nullif(text, '')) AS example_text"),
        )
    )


def compute_join_coverage(
    raw_dfs: Mapping[Feed, DataFrame], months: Sequence[date]
) -> DataFrame:
    """Count matched and unmatched clickstream rows per month and side of the gold join.

    A row is ``rejected`` if its match was ingested but failed validation, and ``absent`` if it had
    no match at all. ``extra_rows`` is the fan-out from duplicate keys; ``unused_rows`` counts that
    side's rows with no clickstream match.
    """
    key_counts_df = count_feed_rows_by_key(raw_dfs, months)
    has_id = f"{CUSTOMER_ID} IS NOT NULL"
    spine = "clickstream_kept"
    agg_exprs, stack_rows = {}, []
    for side in (FINANCIALS.name, ATTRIBUTES.name):
        valid, ingested = f"{side}_kept", f"{side}_landed"
        metrics = {
            "spine_rows": spine,
            "matched_rows": f"IF({has_id} AND {valid} > 0, {spine}, 0)",
            "rejected_rows": f"IF({has_id} AND {valid} = 0 AND {ingested} > 0, {spine}, 0)",
            "absent_rows": f"IF({has_id} AND {ingested} > 0, 0, {spine})",
            "extra_rows": f"IF({has_id} AND {valid} > 0, {spine} * ({valid} - 1), 0)",
            "unused_rows": f"IF({has_id} AND {spine} > 0, 0, {valid})",
        }
        agg_exprs |= {
            f"{side}_{name}": f"sum({expr})" for name, expr in metrics.items()
        }
        stack_rows.append(
            ", ".join(
                [f"'{side}'", SNAPSHOT_DATE, *[f"{side}_{name}" for name in metrics]]
            )
        )
    columns = ", ".join(["side", SNAPSHOT_DATE, *metrics])
    return count_by_month(
        key_counts_df.sparkSession, months, [(key_counts_df, agg_exprs)]
    ).selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})")
