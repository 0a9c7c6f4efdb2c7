"""Rebuild only the stale partitions and tables of a stored datamart, from silver through to scores."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.features.derived import occupation_history
from lendlake.features.point_in_time import (
    features_carried_forward,
    labelled_features,
    latest_features,
)
from lendlake.models.scorecard import Scorecard
from lendlake.models.scoring import score_with_reasons, score_out_of_time_loans
from lendlake.months import Period
from lendlake.operators.rows import quoted, union_all
from lendlake.plans.backfill import (
    StepResult,
    update_features,
    update_labels,
    update_silver,
)
from lendlake.plans.datamart import Datamart
from lendlake.plans.freshness import (
    FORWARD_FILLED_STORE,
    DEFAULT_MODEL,
    LOAN_SCORES_TABLE,
    MONTHLY_SOURCES,
    OCCUPATION_TABLE,
    PUBLISHED_FEEDS,
    SCORES_TABLE,
    SERVING_TABLE,
    TRAINING_TABLE,
    Lineage,
    quarantine_name,
)
from lendlake.plans.layers import Layers
from lendlake.plans.quarantine import rejected_rows
from lendlake.runtime import materialize, run_concurrently
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ARRIVAL_COLUMNS,
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    SNAPSHOT_DATE,
)
from lendlake.sources.literals import create_literal_table

log = logging.getLogger(__name__)

# The function that builds each published table from the silver tables of its ``PUBLISHED_FEEDS``.
TABLE_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    TRAINING_TABLE: labelled_features,
    SERVING_TABLE: latest_features,
    OCCUPATION_TABLE: occupation_history,
}

# Maps each score table to the published table that a saved model is applied to.
SCORING_SOURCES = {SCORES_TABLE: SERVING_TABLE, LOAN_SCORES_TABLE: TRAINING_TABLE}

# Provenance columns, which are excluded when comparing row content.
_AUDIT_COLUMNS = (*ARRIVAL_COLUMNS, "previous_label")


def refresh(mart: Datamart) -> list[StepResult]:
    """Update all stale data from its stored inputs, leaving fresh data untouched.

    A month whose inputs have only been appended to is updated incrementally. Merged corrections,
    the label definition and the models are preserved: scores are recomputed with the model that
    produced them. If a refresh is interrupted, the next one picks up the remaining work.
    """
    spark = mart.spark
    gold_updates = (update_features, update_labels)
    results = run_concurrently(spark, lambda feed: update_silver(mart, feed), ALL_FEEDS)
    results += run_concurrently(spark, lambda update: update(mart), gold_updates)
    stale = Lineage(mart).stale_tables()
    run_concurrently(
        spark, lambda name: _republish(mart, name), TABLE_BUILDERS.keys() & stale
    )
    run_concurrently(
        spark, lambda name: _rescore(mart, name), SCORING_SOURCES.keys() & stale
    )
    return [
        step for steps in (*results, _update_optional_stores(mart)) for step in steps
    ]


def refresh_with_report(mart: Datamart, months: Sequence[date]) -> DataFrame:
    """Run a refresh and report the changes to each store's ``months`` and to each published table.

    ``new_rows`` counts rows with no identical row before the refresh. Only stale data is compared,
    by row hash; row counts for the other months come from their snapshot metadata.
    """
    stale = Lineage(mart).everything_stale()
    tables = [name for name in TABLE_BUILDERS if mart.has(name)]

    def hash_stale_rows(before_flag: int) -> list[DataFrame]:
        hash_dfs, published = [], mart.published()
        for name, stale_months in stale.items():
            if name in MONTHLY_SOURCES:
                store = mart.named(name)
                df = store.read(
                    month
                    for month, snapshot in store.snapshots(stale_months).items()
                    if snapshot
                )
                hash_dfs.append(_hash_rows(name, df, SNAPSHOT_DATE, before_flag))
            elif name in published:
                hash_dfs.append(
                    _hash_rows(name, published[name], "CAST(NULL AS date)", before_flag)
                )
        return hash_dfs

    def build_spine_row(name: str, month: date | None, row_count: int) -> tuple:
        is_stale = month in stale.get(name, ())
        return name, month, is_stale, *[0 if is_stale else row_count] * 2

    snapshots = {name: mart.named(name).snapshots(months) for name in MONTHLY_SOURCES}
    spine = [
        build_spine_row(n, m, s[m].rows if s.get(m) else 0)
        for n, s in snapshots.items()
        for m in months
    ]
    spine += [
        build_spine_row(name, None, 0 if name in stale else mart.table(name).count())
        for name in tables
    ]
    schema = (
        f"name string, {SNAPSHOT_DATE} date, stale boolean, before long, after long"
    )
    spine_df = create_literal_table(mart.spark, spine, schema).selectExpr(
        "*", "binary(NULL) AS digest"
    )
    before_df = materialize(union_all([spine_df, *hash_stale_rows(1)]))
    refresh(mart)

    aggs = [
        F.max("stale").alias("stale"),
        *[F.sum(name).alias(name) for name in ("before", "after")],
    ]
    by_hash_df = (
        union_all([before_df, *hash_stale_rows(0)])
        .groupBy("name", SNAPSHOT_DATE, "digest")
        .agg(*aggs)
    )
    new_row_count = F.expr("sum(IF(before = 0, after, 0)) AS new")
    report_df = by_hash_df.groupBy("name", SNAPSHOT_DATE).agg(*aggs, new_row_count)
    return report_df.filter("stale IS NOT NULL").selectExpr(
        f"IF({SNAPSHOT_DATE} IS NULL, substring_index(name, '/', -1), replace(name, '/', '_')) AS store",
        SNAPSHOT_DATE,
        "stale",
        "before AS rows_before",
        "after AS rows_after",
        "new AS new_rows",
    )


def get_silver_origin(layers: Layers, mart: Datamart, name: str) -> dict:
    """Return lineage metadata for a table built from ``layers``; empty unless they read from ``mart``."""
    return (
        Lineage(mart).origin(name, layers.months)
        if _reads_from_datamart(layers, mart)
        else {}
    )


def publish_derived(layers: Layers, mart: Datamart, name: str) -> DataFrame:
    """Publish a table in ``TABLE_BUILDERS``. It is fresh only if built from the datamart's own silver."""
    origin = get_silver_origin(layers, mart, name)
    return mart.publish(name, _build_derived_table(layers, name), origin)


def publish_scores(
    layers: Layers,
    mart: Datamart,
    name: str,
    model_path: str,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Publish a score table in ``SCORING_SOURCES`` using a saved model, and record the model used.

    No model is trained, and customer scoring reads neither loans nor labels. Pass ``source_df`` if
    the table to score is already available.
    """
    source_df = (
        read_or_build_table(layers, SCORING_SOURCES[name])
        if source_df is None
        else source_df
    )
    return _score_and_publish(
        mart,
        name,
        source_df,
        model_path,
        layers.period,
        get_silver_origin(layers, mart, name),
    )


def store_derived(
    layers: Layers, mart: Datamart, name: str, df: DataFrame
) -> DataFrame:
    """Overwrite the period's months of an optional store; fresh only if ``layers`` reads from ``mart``."""
    inputs = (
        Lineage(mart).inputs(name, layers.months)
        if _reads_from_datamart(layers, mart)
        else None
    )
    store = mart.store(name, df.schema.toDDL())
    store.replace(df, layers.months, inputs=inputs)
    return store.read()


def read_or_build_table(layers: Layers, name: str) -> DataFrame:
    """Read a table in ``TABLE_BUILDERS`` from the datamart if fresh, otherwise build it from silver."""
    if layers.stored and Lineage(layers.stored).is_fresh(name, layers.months):
        return layers.stored.table(name)
    return _build_derived_table(layers, name)


def _reads_from_datamart(layers: Layers, mart: Datamart) -> bool:
    return bool(layers.stored) and layers.stored.root == mart.root


def _update_optional_stores(mart: Datamart) -> list[StepResult]:
    lineage, results = Lineage(mart), []

    def forward_fill_features(stale_months: list[date]) -> DataFrame:
        history_months = [
            month
            for month in lineage.notes(FORWARD_FILLED_STORE)
            if month <= stale_months[-1]
        ]
        history_dfs = [
            mart.silver(feed).read(history_months) for feed in (FINANCIALS, ATTRIBUTES)
        ]
        return features_carried_forward(
            mart.silver(CLICKSTREAM).read(stale_months), *history_dfs
        )

    quarantines = {quarantine_name(feed): feed for feed in ALL_FEEDS}
    for name in (*quarantines, FORWARD_FILLED_STORE):
        if stale_months := lineage.stale_months(name):
            if feed := quarantines.get(name):
                df = rejected_rows(feed, mart.bronze(feed).read(stale_months))
            else:
                df = forward_fill_features(stale_months)
            inputs = lineage.inputs(name, lineage.notes(name))
            row_counts = mart.named(name).replace(df, stale_months, inputs=inputs)
            results.append(StepResult(*name.split("/"), row_counts, row_counts))
    return results


def _build_derived_table(layers: Layers, name: str) -> DataFrame:
    return TABLE_BUILDERS[name](*map(layers.silver, PUBLISHED_FEEDS[name]))


def _republish(mart: Datamart, name: str) -> None:
    months = mart.period_of(name)
    origin = Lineage(mart).origin(name, months)
    mart.publish(name, _build_from_stored_silver(mart, name, months), origin)


def _build_from_stored_silver(
    mart: Datamart, name: str, months: Sequence[date]
) -> DataFrame:
    return TABLE_BUILDERS[name](
        *[mart.silver(feed).read(months) for feed in PUBLISHED_FEEDS[name]]
    )


def _rescore(mart: Datamart, name: str) -> None:
    lineage = Lineage(mart)
    months = mart.period_of(name)
    source_table = SCORING_SOURCES[name]
    model_path = (
        mart.path_of(DEFAULT_MODEL)
        if name == LOAN_SCORES_TABLE
        else lineage.model_of(name)
    )
    if not model_path:
        log.warning(
            "%s stays stale: its scoring run stopped before it noted its model", name
        )
        return
    is_fresh = lineage.is_fresh(source_table, months)
    df = (
        mart.table(source_table)
        if is_fresh
        else _build_from_stored_silver(mart, source_table, months)
    )
    _score_and_publish(
        mart,
        name,
        df,
        model_path,
        Period(months[0], months[-1]),
        lineage.origin(name, months),
    )


def _score_and_publish(
    mart: Datamart,
    name: str,
    df: DataFrame,
    model_path: str,
    period: Period,
    origin: dict,
) -> DataFrame:
    origin = origin | Lineage(mart).model_origin(model_path)
    scorecard = Scorecard.load(mart.spark, model_path)
    if name == SCORES_TABLE:
        return mart.publish(name, score_with_reasons(df, scorecard), origin)
    return mart.publish(
        name, score_out_of_time_loans(df, scorecard, period.cutoff), origin
    )


def _hash_rows(
    name: str, df: DataFrame, month_expr: str, before_flag: int
) -> DataFrame:
    hash_columns = ", ".join(
        quoted(column) for column in sorted(set(df.columns) - set(_AUDIT_COLUMNS))
    )
    return df.selectExpr(
        f"'{name}' AS name",
        f"{month_expr} AS {SNAPSHOT_DATE}",
        f"{before_flag}L AS before",
        f"{1 - before_flag}L AS after",
        f"unhex(sha2(to_json(struct({hash_columns})), 256)) AS digest",
    )
