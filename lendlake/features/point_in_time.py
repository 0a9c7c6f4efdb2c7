"""Point-in-time feature joins that never leak future data into a row.

All columns from a source come from the same source row; nulls in that row are not filled from
older rows. The clickstream can have many rows per customer-month, so it is averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.credit.panel import drop_null_loan_ids
from lendlake.operators.bitmaps import KeyBitmap
from lendlake.operators.history import as_of_join, get_latest_records, build_timeline
from lendlake.operators.joins import skew_join
from lendlake.operators.rows import union_all
from lendlake.operators.versions import deduplicate_by_key
from lendlake.plans.gold import BAD_DPD, LABEL_MOB, delinquent
from lendlake.plans.silver import get_feature_columns
from lendlake.runtime import materialize
from lendlake.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_ID,
    CUSTOMER_MONTH_KEY,
    FINANCIALS,
    SNAPSHOT_DATE,
    WEB_FEATURES,
    Feed,
)


def build_loan_labels(
    loans: DataFrame, dpd: int = BAD_DPD, mob: int = LABEL_MOB
) -> DataFrame:
    """Build one label per loan observed at ``mob``, deduplicating by highest days past due."""
    order_by = ["dpd", "loan_start_date", CUSTOMER_ID]
    observed_df = (
        drop_null_loan_ids(loans)
        .filter(F.col("mob") == mob)
        .select("loan_id", *order_by)
    )
    return deduplicate_by_key(observed_df, ["loan_id"], order_by).select(
        "loan_id", CUSTOMER_ID, "loan_start_date", delinquent(dpd).alias("label")
    )


def with_known(
    spine: DataFrame, silver: Mapping[Feed, DataFrame], at: str
) -> DataFrame:
    """Join each feed's latest row on or before ``at``, adding ``<feed>_date``, then its features.

    All feeds share one timeline, so the spine is shuffled only once.
    """
    timeline_df = build_timeline(
        _select_feature_histories(silver), CUSTOMER_ID, SNAPSHOT_DATE
    )
    return as_of_join(spine, timeline_df, CUSTOMER_ID, at).selectExpr(
        *spine.columns, *_flatten_feature_columns(silver)
    )


def labelled_features(
    loans: DataFrame,
    financials: DataFrame,
    attributes: DataFrame,
    clickstream: DataFrame,
) -> DataFrame:
    """Build the training table: each loan's label with its features as of loan start.

    Only a few months are needed per customer. Scanning each feed's two key columns identifies
    them, so most rows from other months are filtered out before the shuffle.
    """
    labels_df = build_loan_labels(loans)
    feature_dfs = {FINANCIALS: financials, ATTRIBUTES: attributes}
    start_month = F.trunc("loan_start_date", "month").alias("start_month")
    cutoff_columns = dict.fromkeys(feature_dfs, "loan_start_date") | {
        CLICKSTREAM: "start_month"
    }
    spine = labels_df.select(CUSTOMER_ID, "loan_start_date", start_month).distinct()
    dates_df = _get_as_of_dates(
        spine, feature_dfs | {CLICKSTREAM: clickstream}, cutoff_columns
    )

    def get_required_keys(feed: Feed) -> DataFrame:
        return dates_df.select(
            CUSTOMER_ID, "start_month", F.col(feed.name).alias(SNAPSHOT_DATE)
        )

    activity_df = _compute_clickstream_means(
        clickstream, get_required_keys(CLICKSTREAM).distinct()
    )
    activity_df = activity_df.withColumnRenamed(SNAPSHOT_DATE, "clickstream_date")
    filtered_dfs = {
        feed: KeyBitmap(get_required_keys(feed), CUSTOMER_MONTH_KEY).maybe_wanted(
            feature_dfs[feed]
        )
        for feed in feature_dfs
    }
    joined_df = with_known(labels_df, filtered_dfs, "loan_start_date")
    return skew_join(
        joined_df.select("*", start_month),
        activity_df,
        [CUSTOMER_ID, "start_month"],
        "left",
    ).drop("start_month")


def features_carried_forward(
    clickstream: DataFrame, financials: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return each clickstream row once, with financials and attributes as of its month."""
    silver = {FINANCIALS: financials, ATTRIBUTES: attributes}
    return with_known(clickstream, silver, SNAPSHOT_DATE).selectExpr(
        *CUSTOMER_MONTH_KEY,
        *WEB_FEATURES,
        *[name for feed in silver for name in get_feature_columns(feed)],
        *[f"{feed.name}_date" for feed in silver],
    )


def latest_features(
    financials: DataFrame, attributes: DataFrame, clickstream: DataFrame
) -> DataFrame:
    """Return the latest feature row for each customer present in any of the three tables."""
    latest_months_df = clickstream.groupBy(CUSTOMER_ID).agg(
        F.max(SNAPSHOT_DATE).alias(SNAPSHOT_DATE)
    )
    silver = {
        FINANCIALS: financials,
        ATTRIBUTES: attributes,
        CLICKSTREAM: _compute_clickstream_means(clickstream, latest_months_df),
    }
    return get_latest_records(
        _select_feature_histories(silver), CUSTOMER_ID, SNAPSHOT_DATE
    ).selectExpr(CUSTOMER_ID, *_flatten_feature_columns(silver))


def _get_as_of_dates(
    spine: DataFrame,
    silver: Mapping[Feed, DataFrame],
    cutoff_columns: Mapping[Feed, str],
) -> DataFrame:
    """Add a column named after each feed with the customer's last date on or before its cutoff."""
    feed_names = [feed.name for feed in silver]
    feed_dates_df = union_all(
        silver[feed].selectExpr(CUSTOMER_ID, f"{SNAPSHOT_DATE} AS {feed.name}")
        for feed in silver
    )
    customer_dates_df = feed_dates_df.groupBy(CUSTOMER_ID).agg(
        *[F.collect_set(name).alias(name) for name in feed_names]
    )
    as_of_dates = {
        feed.name: F.expr(f"array_max(filter({feed.name}, month -> month <= {cutoff}))")
        for feed, cutoff in cutoff_columns.items()
    }
    return materialize(
        spine.join(customer_dates_df, CUSTOMER_ID).withColumns(as_of_dates)
    )


def _compute_clickstream_means(clickstream: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Average features per customer-month in ``keys_df``, prefiltering to reduce the shuffle."""
    keys_df = materialize(keys_df)
    filtered_df = KeyBitmap(keys_df, CUSTOMER_MONTH_KEY).maybe_wanted(clickstream)
    joined_df = skew_join(
        filtered_df.select(*CUSTOMER_MONTH_KEY, *WEB_FEATURES),
        keys_df,
        CUSTOMER_MONTH_KEY,
    )
    return joined_df.groupBy(*keys_df.columns).agg(
        *[F.expr(f"avg({name}) AS {name}") for name in WEB_FEATURES]
    )


def _select_feature_histories(silver: Mapping[Feed, DataFrame]) -> dict[str, DataFrame]:
    return {
        feed.name: df.selectExpr(*CUSTOMER_MONTH_KEY, *get_feature_columns(feed))
        for feed, df in silver.items()
    }


def _flatten_feature_columns(feeds: Iterable[Feed]) -> list[str]:
    columns = []
    for feed in feeds:
        columns.append(f"{feed.name}.{SNAPSHOT_DATE} AS {feed.name}_date")
        columns += [f"{feed.name}.{name}" for name in get_feature_columns(feed)]
    return columns
