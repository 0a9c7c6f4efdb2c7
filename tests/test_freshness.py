"""Tests for detecting, rejecting and refreshing stale datamart tables, using synthetic data."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest

from lendlake.cli import main
from lendlake.features.jobs import (
    features_carried_forward,
    labelled_features,
    latest_customer_features,
    load_training_table,
)
from lendlake.folders import Folder
from lendlake.models.jobs import default_scores
from lendlake.models.scaling import FeatureScaler
from lendlake.models.scorecard import Scorecard
from lendlake.months import END_SETTING
from lendlake.plans import backfill, corrections
from lendlake.plans.datamart import (
    FEATURE_STORE,
    LABEL_STORE,
    Datamart,
    StaleTableError,
)
from lendlake.plans.freshness import (
    FORWARD_FILLED_STORE,
    DEFAULT_MODEL,
    LOAN_SCORES_TABLE,
    SCORECARD,
    SCORES_TABLE,
    SERVING_TABLE,
    TRAINING_TABLE,
    Lineage,
)
from lendlake.plans.job_support import ensure_backfilled
from lendlake.plans.jobs import financials_quarantine
from lendlake.plans.layers import Layers
from lendlake.plans.refresh import publish_scores, refresh
from lendlake.sources.feeds import CLICKSTREAM, FINANCIALS, LOANS, Feed
from lendlake.sources.literals import create_literal_table
from lendlake.sources.snapshots import SnapshotStore
from tests import made_up
from tests.marts import (
    FEB,
    JAN,
    MONTHS,
    Stopped,
    assert_consistent_with_bronze,
    feeds,
    row,
    stop,
)
from tests.tables import (
    find_changed_folders,
    get_data_file_mtimes,
    feed_rows,
    get_file_mtimes,
)


@pytest.fixture
def mart(spark, settings, tmp_path, tmp_path_factory):
    """Yield a copy of an up-to-date, ten-customer datamart with training and serving tables."""
    template_dir = tmp_path_factory.getbasetemp() / "fresh_mart"
    with settings({END_SETTING: str(FEB)}):
        if not template_dir.exists():
            input_dir = made_up.write_tables(tmp_path / "in", feeds(range(1, 11)))
            ensure_backfilled(Layers(spark, input_dir), Datamart(spark, template_dir))
            for publish in (labelled_features, latest_customer_features):
                publish(spark, str(template_dir), str(template_dir))
        yield Datamart(spark, shutil.copytree(template_dir, tmp_path / "mart"))


def late(spark, feed: Feed, *rows: dict):
    late_rows = [
        (n, datetime(2023, 3, 1), *map(x.get, feed.columns)) for n, x in enumerate(rows)
    ]
    return create_literal_table(spark, late_rows, feed.late_schema)


def get_label_definitions(mart: Datamart) -> set:
    return {
        (label.dpd_threshold, label.mob) for label in mart.label_store.read().collect()
    }


def test_ingestion_invalidates_downstream_tables_until_refresh(spark, mart, capsys):
    assert not Lineage(mart).everything_stale()
    backfill.ingest_feed(
        mart, FINANCIALS, feed_rows(spark, FINANCIALS, [row(FINANCIALS, 1)]), [JAN]
    )
    before = get_file_mtimes(mart.root)
    assert Lineage(mart).everything_stale() == {
        "silver/financials": [JAN],
        FEATURE_STORE: [JAN],
        TRAINING_TABLE: [None],
        SERVING_TABLE: [None],
    }
    main(["status", f"--output={mart.root}"])
    assert f"{FEATURE_STORE} {JAN}\n{TRAINING_TABLE}\n" in capsys.readouterr().out
    layers = Layers(spark, mart.root)
    for operation in (
        layers.feature_store,
        lambda: load_training_table(layers),
        lambda: backfill.build_features(mart, [JAN]),
    ):
        with pytest.raises(StaleTableError, match=str(JAN)):
            operation()
    assert get_file_mtimes(mart.root) == before

    before = get_data_file_mtimes(mart.root)
    main(["refresh", f"--output={mart.root}"])
    assert find_changed_folders(before, get_data_file_mtimes(mart.root)) == {
        *[
            f"{store}/snapshot_date={JAN}"
            for store in ("silver/financials", FEATURE_STORE)
        ],
        *[f"{table}/edition=current" for table in (TRAINING_TABLE, SERVING_TABLE)],
    }
    assert mart.table(SERVING_TABLE).count() == 10 and refresh(mart) == []
    assert not Lineage(mart).everything_stale()
    assert_consistent_with_bronze(mart)


def test_late_rows_propagate_to_quarantine_and_forward_filled_features(spark, mart):
    for job in (financials_quarantine, features_carried_forward):
        job(spark, mart.root, mart.root)
    assert not Lineage(mart).everything_stale()
    late_df = late(
        spark, FINANCIALS, row(FINANCIALS, 1, interest_rate="0"), row(FINANCIALS, 77)
    )
    corrections.add_late_rows(mart, FINANCIALS, late_df, "finances", MONTHS)
    stale = Lineage(mart).everything_stale()
    assert (stale["quarantine/financials"], stale[FORWARD_FILLED_STORE]) == (
        [JAN],
        [JAN, FEB],
    )

    clickstream_df = late(spark, CLICKSTREAM, row(CLICKSTREAM, 77, FEB))
    corrections.add_late_rows(mart, CLICKSTREAM, clickstream_df, "visit", MONTHS)
    refresh(mart)
    assert not Lineage(mart).everything_stale()
    assert mart.quarantine(FINANCIALS).read().first().failed_rules == "interest_rate"
    assert (
        mart.named(FORWARD_FILLED_STORE)
        .read([FEB])
        .filter("fe_1 = 77")
        .first()
        .interest_rate
        == 12.5
    )


def test_load_training_table_bypasses_stale_table_after_merge(spark, mart):
    assert corrections.merge_corrections(
        mart, LOANS, late(spark, LOANS, row(LOANS, 77))
    ) == [JAN]
    assert Lineage(mart).everything_stale() == {TRAINING_TABLE: [None]}
    assert mart.table(TRAINING_TABLE).count() == 10
    assert load_training_table(Layers(spark, mart.root)).count() == 11


def test_refresh_is_resumable_and_corrections_override_appended_rows(
    spark, mart, monkeypatch
):
    corrections_df = late(spark, FINANCIALS, row(FINANCIALS, 1, interest_rate="9"))
    corrections.merge_into_silver(mart, FINANCIALS, corrections_df)
    late_df = late(
        spark, FINANCIALS, *[row(FINANCIALS, n, interest_rate="7") for n in (1, 2)]
    )
    for _ in range(2):
        corrections.add_late_rows(mart, FINANCIALS, late_df, "march", MONTHS)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SnapshotStore, "finish", stop)
        refresh(mart)
    assert Lineage(mart).everything_stale().keys() == {
        FEATURE_STORE,
        TRAINING_TABLE,
        SERVING_TABLE,
    }
    assert [(step.table, step.months) for step in refresh(mart)] == [
        ("feature_store", [JAN])
    ]
    rates_df = (
        mart.feature_store.read([JAN])
        .filter("fe_1 < 3")
        .select("fe_1", "interest_rate")
    )
    assert sorted(rates_df.collect()) == [(1, 9), (2, 7), (2, 12.5)]


def test_interrupted_relabel_never_exposes_mixed_definitions(mart, monkeypatch):
    original_draft = SnapshotStore.draft
    write_attempts = []

    def relabel(fail_at: str) -> None:
        def stage_or_fail(store, df, months, **options):
            write_attempts.append(f"{store.root.rpartition('/')[2]} {months[0]}")
            return (
                stop()
                if write_attempts[-1] == fail_at
                else original_draft(store, df, months, **options)
            )

        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(SnapshotStore, "draft", stage_or_fail)
            backfill.build_labels(mart, MONTHS, dpd=60, mob=7, months_per_job=1)

    relabel(fail_at=f"next_label_store {FEB}")
    assert get_label_definitions(mart) == {mart.label_definition()} == {(30, 6)}
    assert not Lineage(mart).everything_stale()

    relabel(fail_at=f"label_store {JAN}")
    assert write_attempts.count(f"next_label_store {JAN}") == 1
    assert Lineage(mart).everything_stale() == {LABEL_STORE: [JAN, FEB]}
    with pytest.raises(StaleTableError):
        get_label_definitions(mart)
    refresh(mart)
    assert get_label_definitions(mart) == {mart.label_definition()} == {(60, 7)}


def test_cli_appends_compacts_and_scores_rows(spark, mart, tmp_path, capsys):
    late(spark, CLICKSTREAM, row(CLICKSTREAM, 77)).write.parquet(f"{tmp_path}/late")
    Scorecard(0.0, ((FeatureScaler("fe_1", mean=50.0, std=1.0), 1.0),)).save(
        spark, f"{tmp_path}/card"
    )
    for command in (
        ["add", "clickstream", f"{tmp_path}/late", "--delivery=one"],
        ["refresh"],
        ["compact"],
        ["score", f"--scorecard={tmp_path}/card"],
        ["status"],
    ):
        main([*command, f"--output={mart.root}"])
    stdout = capsys.readouterr().out
    assert (
        stdout.startswith("1 rows added") and stdout.count(": 1 months compacted") == 3
    )
    assert stdout.endswith("11 customers scored\n0 tables are stale\n")
    assert (
        mart.table(SCORES_TABLE).filter("reason_1 = 'fe_1'").first().customer_id
        == "CUS_77"
    )


def test_scores_track_feature_and_model_changes_including_in_copied_mart(
    spark, mart, tmp_path
):
    def save_model(target_mart: Datamart, weight: float) -> None:
        term = FeatureScaler("fe_1", mean=0.0, std=1.0), weight
        Scorecard(0.0, (term,)).save(spark, target_mart.path_of(SCORECARD))

    def get_log_odds(target_mart: Datamart) -> list[float]:
        return sorted(
            score.log_odds for score in target_mart.table(SCORES_TABLE).collect()
        )

    save_model(mart, 1.0)
    publish_scores(
        Layers(spark, mart.root), mart, SCORES_TABLE, mart.path_of(SCORECARD)
    )
    save_model(mart, 1.0)
    assert not Lineage(mart).everything_stale()

    clickstream_df = late(spark, CLICKSTREAM, row(CLICKSTREAM, 11))
    corrections.add_late_rows(mart, CLICKSTREAM, clickstream_df, "visit", MONTHS)
    assert SCORES_TABLE in Lineage(mart).stale_tables()
    refresh(mart)
    assert get_log_odds(mart) == list(range(1, 12))

    mart_copy = Datamart(spark, shutil.copytree(mart.root, tmp_path / "copy"))
    save_model(mart_copy, 2.0)
    assert Lineage(mart_copy).everything_stale() == {SCORES_TABLE: [None]}
    before = get_data_file_mtimes(mart_copy.root)
    refresh(mart_copy)
    assert find_changed_folders(before, get_data_file_mtimes(mart_copy.root)) == {
        f"{SCORES_TABLE}/edition=current"
    }
    assert get_log_odds(mart_copy) == list(range(2, 24, 2))
    assert (
        not Lineage(mart_copy).everything_stale()
        and not Lineage(mart).everything_stale()
    )


def test_refresh_scores_new_loans_without_retraining_outdated_model(
    spark, mart, capsys
):
    assert default_scores(spark, mart.root, mart.root).count() == 10
    assert not Lineage(mart).everything_stale() and not Lineage(mart).outdated_models()
    model_mtimes = get_file_mtimes(mart.path_of(DEFAULT_MODEL))

    corrections.merge_corrections(mart, LOANS, late(spark, LOANS, row(LOANS, 77)))
    assert Lineage(mart).stale_tables() == [TRAINING_TABLE, LOAN_SCORES_TABLE]
    refresh(mart)
    assert mart.table(LOAN_SCORES_TABLE).count() == 11
    assert get_file_mtimes(mart.path_of(DEFAULT_MODEL)) == model_mtimes
    main(["status", f"--output={mart.root}"])
    stdout = capsys.readouterr().out
    assert stdout.startswith(f"{DEFAULT_MODEL} was fitted")
    assert stdout.endswith("0 tables are stale\n")


def test_table_without_lineage_metadata_is_stale(spark, mart, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "write_note", stop)
        mart.publish(
            SERVING_TABLE, mart.table(SERVING_TABLE), mart.origin(SERVING_TABLE)
        )
    assert Lineage(mart).stale_tables() == [SERVING_TABLE]
