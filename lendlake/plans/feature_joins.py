"""Incremental and bucketed join strategies for ``gold_feature_store``, based on store metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.bitmaps import KeyBitmap
from lendlake.operators.joins import TILE_ROWS, skew_join
from lendlake.operators.rows import quoted, union_all
from lendlake.plans.datamart import Datamart
from lendlake.plans.freshness import Lineage, silver_name
from lendlake.plans.gold import gold_feature_store
from lendlake.runtime import materialize
from lendlake.sources.feeds import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_ID,
    CUSTOMER_MONTH_KEY,
    FINANCIALS,
    SNAPSHOT_DATE,
    Feed,
)

JOINED_FEEDS = (CLICKSTREAM, FINANCIALS, ATTRIBUTES)

# A customer with more rows per feed and month is a hot key. Other keys yield at most one join tile.
MAX_UNSKEWED_ROWS = round(TILE_ROWS ** (1 / len(JOINED_FEEDS)))

# Maximum number of hot customer-month keys to broadcast.
MAX_HOT_KEYS = 200_000

# Maximum number of customer IDs to push down to a scan. Sorted buckets let it skip whole pages.
NAMED_IN_SCANS = 256


def compute_feature_changes(
    silver_dfs: Mapping[Feed, DataFrame], added_dfs: Mapping[Feed, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the feature rows produced by ``added_dfs`` and the keys whose rows they replace.

    ``silver_dfs`` must include the added rows. A new clickstream row only appends feature rows,
    however many its customer already has. A new attributes or financials row affects every row of
    its customer-month, so those are rejoined. No other keys are shuffled or joined.
    """
    keys = list(CUSTOMER_MONTH_KEY)
    right_keys_df = union_all(
        added_dfs[feed].select(keys) for feed in (FINANCIALS, ATTRIBUTES)
    )
    replaced_keys_df = materialize(right_keys_df.dropna().distinct())
    affected_keys_df = replaced_keys_df.union(added_dfs[CLICKSTREAM].select(keys))
    dfs = map(silver_dfs.get, JOINED_FEEDS)
    customer_ids = [
        x
        for x, in affected_keys_df.select(CUSTOMER_ID)
        .dropna()
        .distinct()
        .take(NAMED_IN_SCANS + 1)
    ]
    if len(customer_ids) <= NAMED_IN_SCANS:
        clickstream_df, *right_dfs = [
            df.filter(F.col(CUSTOMER_ID).isin(customer_ids)) for df in dfs
        ]
    else:
        clickstream_df, *right_dfs = map(
            KeyBitmap(affected_keys_df, keys).maybe_wanted, dfs
        )
    spine_dfs = [
        skew_join(clickstream_df, replaced_keys_df, keys, "left_semi"),
        skew_join(added_dfs[CLICKSTREAM], replaced_keys_df, keys, "left_anti"),
    ]
    return (
        gold_feature_store(*map(materialize, [union_all(spine_dfs), *right_dfs])),
        replaced_keys_df,
    )


def store_hot_customers(mart: Datamart, feed: Feed, months: Sequence[date]) -> None:
    """Store the hot customer keys of bucketed silver months whose counts are missing or stale."""
    if not mart.buckets() or feed not in JOINED_FEEDS:
        return
    silver_store = mart.silver(feed)
    hot_key_store = mart.frequent_customers(feed)
    recorded_inputs = {
        month: meta.inputs
        for month, meta in hot_key_store.snapshots(months).items()
        if meta
    }
    inputs = {
        month: {silver_name(feed): meta.version}
        for month, meta in silver_store.snapshots(months).items()
        if silver_store.is_bucketed(meta)
    }
    if stale_months := [
        month for month in inputs if recorded_inputs.get(month) != inputs[month]
    ]:
        counts_df = silver_store.read(stale_months).groupBy(*CUSTOMER_MONTH_KEY).count()
        hot_key_store.replace(
            counts_df.filter(F.col("count") > MAX_UNSKEWED_ROWS),
            stale_months,
            inputs=inputs,
        )


def join_bucketed_features(mart: Datamart, months: Sequence[date]) -> DataFrame | None:
    """Build the feature rows for ``months`` with a bucketed join.

    Unskewed keys are joined without a shuffle or a counting pass. Hot keys, detected when silver
    was written, use the skew join. Return ``None`` if silver is not bucketed or there are too many
    hot keys to broadcast.
    """
    stores = {feed: mart.silver(feed) for feed in JOINED_FEEDS}
    lineage = Lineage(mart, months)
    if not mart.buckets():
        return None
    snapshots = {feed: lineage.notes(silver_name(feed)) for feed in stores}
    if not all(
        store.is_bucketed(snapshots[feed].get(m))
        for feed, store in stores.items()
        for m in months
    ):
        return None
    for feed in stores:
        store_hot_customers(mart, feed, months)
    hot_key_stores = [mart.frequent_customers(feed) for feed in stores]
    num_hot_keys = sum(
        count for store in hot_key_stores for count in store.row_counts(months).values()
    )
    if num_hot_keys > MAX_HOT_KEYS:
        return None
    hot_keys_df = union_all(store.read(months) for store in hot_key_stores)
    sorted_keys_df = hot_keys_df.dropna().orderBy(F.desc("count"))
    top_keys = sorted_keys_df.take(NAMED_IN_SCANS) if num_hot_keys else []
    hot_keys_df = F.broadcast(
        hot_keys_df.selectExpr(f"{CUSTOMER_ID} AS _id", f"{SNAPSHOT_DATE} AS _month")
    )

    def read_unskewed_rows(feed: Feed, month: date) -> DataFrame:
        df = stores[feed].by_bucket(month, snapshots[feed][month])
        for hot_id in {
            row[CUSTOMER_ID] for row in top_keys if row[SNAPSHOT_DATE] == month
        }:
            df = df.filter(~F.col(CUSTOMER_ID).eqNullSafe(hot_id))
        is_hot_key = F.expr(f"{CUSTOMER_ID} <=> _id AND _month = DATE'{month}'")
        return df.join(hot_keys_df, is_hot_key, "left_anti") if num_hot_keys else df

    def join_month(month: date) -> DataFrame:
        dfs = [read_unskewed_rows(feed, month).hint("merge") for feed in stores]
        joined_df = gold_feature_store(*dfs, keys=[CUSTOMER_ID], skewed=False)
        feature_columns = map(quoted, joined_df.columns[1:])
        return joined_df.selectExpr(
            CUSTOMER_ID, f"DATE'{month}' AS {SNAPSHOT_DATE}", *feature_columns
        )

    feature_dfs = list(map(join_month, months))
    if num_hot_keys:
        is_hot_key = F.expr(f"{CUSTOMER_ID} <=> _id AND {SNAPSHOT_DATE} = _month")
        skewed_dfs = [
            store.read(months).join(hot_keys_df, is_hot_key, "left_semi")
            for store in stores.values()
        ]
        feature_dfs.append(gold_feature_store(*skewed_dfs))
    return union_all(feature_dfs)
