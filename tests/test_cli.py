"""Tests for the CLI on small synthetic inputs."""

from __future__ import annotations

from datetime import date

import pytest

from lendlake.catalog import discover_jobs
from lendlake.cli import main
from lendlake.credit.jobs import bad_rate_curve, roll_rates
from lendlake.months import END_SETTING, START_SETTING
from lendlake.plans.datamart import Datamart
from tests.comparing import assert_matches_sql
from tests.made_up import VALID_FINANCIALS, write_csv

KEY = {"Customer_ID": "01", "snapshot_date": "2023-01-01"}


def test_feature_backfill_then_single_month_rebuild(spark, tmp_path, capsys):
    rows = {
        "attributes": {"Age": "30", **KEY},
        "financials": VALID_FINANCIALS,
        "clickstream": {"fe_1": "5", **KEY},
    }
    feed_args = [
        f"--{name}={write_csv(tmp_path / f'{name}.csv', [row] * 2)}"
        for name, row in rows.items()
    ]
    main(["features", *feed_args, f"--output={tmp_path}/mart", "--end=2023-02-01"])
    assert capsys.readouterr().out.startswith("8 rows\nroot\n |-- customer_id: string")
    main(["month", "2023-01-01", f"--output={tmp_path}/mart"])
    assert capsys.readouterr().out == "8 rows in 2023-01-01\n"


def test_labels_builds_label_store(spark, odd_dir, tmp_path):
    main(["labels", f"--loans={odd_dir}/raw_loans.parquet", f"--output={tmp_path}"])
    assert_matches_sql(
        Datamart(spark, tmp_path).label_store.read(), odd_dir, "gold_label_store"
    )


def test_land_reconciles_line_counts(tmp_path, capsys):
    path = tmp_path / "loans.csv"
    path.write_text(
        'loan_id,snapshot_date\n"LN1,2023-01-01\nLN2,2023-01-01\nLN3,2023-01-15\n'
    )
    main(["land", "loans", str(path), f"--output={tmp_path}/mart", "--end=2023-01-01"])
    assert capsys.readouterr().out == "3 read, 1 landed, 1 outside months, 1 broken\n"


def test_audit_uses_input_file_columns(spark, tmp_path, capsys):
    # Synthetic customers with no SSN column.
    rows = [{"Name": "NA", "AGE": "34_"}, {"Name": "Made Up", "AGE": "_25"}]
    main(
        [
            "audit",
            write_csv(tmp_path / "people.csv", rows),
            f"--save={tmp_path}/flagged",
        ]
    )
    assert "|2|1|1|NULL|NULL|2|" in capsys.readouterr().out.replace(" ", "")
    flagged_df = spark.read.parquet(f"{tmp_path}/flagged")
    assert flagged_df.columns == ["Name", "AGE", "is_age_valid", "is_ssn_valid"]


def test_profile_prints_column_statistics(spark, tmp_path, capsys):
    main(
        [
            "profile",
            write_csv(
                tmp_path / "visits.csv", [{"fe_1": "5", **KEY}, {"fe_1": "8", **KEY}]
            ),
        ]
    )
    output = capsys.readouterr().out
    assert all(text in output for text in ("visits", "integer", "6.5", "first_date"))


def test_run_saves_result_without_overwriting(spark, odd_dir, tmp_path):
    args = ["run", "roll_rates", f"--data={odd_dir}", f"--save={tmp_path}/rates"]
    main(args)
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/rates"), odd_dir, "roll_rates")
    with pytest.raises(Exception, match="already exists"):
        main(args)
    with pytest.raises(SystemExit, match="stores no tables"):
        main([*args, f"--output={tmp_path}"])


def test_run_saves_result_as_csv(spark, odd_dir, tmp_path):
    main(["run", "bad_rate_curve", f"--data={odd_dir}", f"--save={tmp_path}/curve.csv"])
    schema = bad_rate_curve(spark, odd_dir).schema
    curve_df = spark.read.csv(f"{tmp_path}/curve.csv", schema, header=True)
    assert_matches_sql(curve_df, odd_dir, "bad_rate_curve")


def test_report_supports_stored_datamart_and_custom_date_range(
    spark, odd_dir, settings, tmp_path
):
    main(
        ["labels", f"--loans={odd_dir}/raw_loans.parquet", f"--output={tmp_path}/mart"]
    )
    assert_matches_sql(roll_rates(spark, f"{tmp_path}/mart"), odd_dir, "roll_rates")

    with settings({START_SETTING: "2023-01-01", END_SETTING: "2024-12-01"}):
        period_args = ["--start=2022-11-20", "--end=2023-01-01"]
        main(
            [
                "run",
                "roll_rates",
                f"--data={odd_dir}",
                *period_args,
                f"--save={tmp_path}/rates",
            ]
        )
    months = {
        row.snapshot_date for row in spark.read.parquet(f"{tmp_path}/rates").collect()
    }
    assert months == {date(2022, 12, 1), date(2023, 1, 1)}


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())
