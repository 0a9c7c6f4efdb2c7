"""Command-line interface. Run locally with ``python -m lendlake`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from lendlake.catalog import discover_jobs
from lendlake.months import (
    END_SETTING,
    FIRST_MONTH,
    LAST_MONTH,
    START_SETTING,
    as_date,
    month_starts,
)
from lendlake.plans import backfill, closing, corrections, erasure, refresh
from lendlake.plans.datamart import Datamart
from lendlake.plans.freshness import SCORECARD, SCORES_TABLE, Lineage
from lendlake.plans.layers import Layers
from lendlake.profiling import columns, dates, validity
from lendlake.runtime import SESSION_SETTINGS
from lendlake.sources.csv_files import (
    export_csv,
    scan_csv,
    import_csv,
    is_parquet,
    with_inferred_types,
)
from lendlake.sources.feeds import (
    ALL_FEEDS,
    FEATURE_FEEDS,
    FINANCIALS,
    LOANS,
    SNAPSHOT_DATE,
    Feed,
)

FEEDS = {feed.name: feed for feed in ALL_FEEDS}

# Options of the run command that are forwarded to jobs with a parameter of the same name.
JOB_OPTIONS = {"dpd": int, "mob": int, "cutoff": as_date, "snapshot_date": as_date}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendlake")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    features = add_command("features", _cmd_features)
    for feed in FEATURE_FEEDS:
        features.add_argument(
            f"--{feed.name}", required=True, nargs="+", metavar="PATH"
        )
    _add_backfill_options(features)
    _add_buckets_option(features)

    labels = add_command("labels", _cmd_labels)
    labels.add_argument("--loans", required=True, nargs="+", metavar="PATH")
    _add_label_options(labels)
    _add_backfill_options(labels)

    land = add_command("land", _cmd_land)
    land.add_argument("feed", choices=FEEDS)
    land.add_argument("paths", nargs="+", metavar="PATH")
    _add_range_options(land)

    rebuild = add_command("rebuild", _cmd_rebuild)
    rebuild.add_argument("layer", choices=backfill.LAYERS)
    _add_label_options(rebuild)
    _add_range_options(rebuild)
    _add_months_per_job_option(rebuild)
    _add_buckets_option(rebuild)

    for name, handler in (
        ("status", _cmd_status),
        ("refresh", _cmd_refresh),
        ("compact", _cmd_compact),
    ):
        _add_datamart_option(add_command(name, handler))

    add = add_command("add", _add)
    add.add_argument("feed", choices=FEEDS)
    add.add_argument(
        "path", help="late records as Parquet, with record_id and received_at"
    )
    add.add_argument(
        "--delivery", required=True, help="a name; each is added only once"
    )
    _add_range_options(add)

    score = add_command("score", _cmd_score)
    score.add_argument(
        "--scorecard", metavar="PATH", help="by default the datamart's own"
    )
    _add_datamart_option(score)

    scan = add_command("scan", _scan)
    scan.add_argument("path")
    scan.add_argument(
        "--save", required=True, metavar="PATH", help="a folder for the two tables"
    )
    scan.add_argument("--text", action="store_true", help="infer no types")
    scan.add_argument(
        "--dates", nargs="+", default=[], metavar="COLUMN", help="in any layout"
    )

    month = add_command("month", _month)
    month.add_argument("snapshot_date", type=as_date)
    _add_datamart_option(month)

    merge = add_command("merge", _cmd_merge)
    merge.add_argument("feed", choices=FEEDS)
    merge.add_argument(
        "path", help="late records as Parquet, with record_id and received_at"
    )
    _add_range_options(merge)

    close = add_command("close", _cmd_close)
    close.add_argument("snapshot_date", type=as_date)
    for feed in ALL_FEEDS:
        close.add_argument(f"--{feed.name}", required=True, nargs="+", metavar="PATH")
    for feed in (FINANCIALS, LOANS):
        close.add_argument(f"--late-{feed.name}", metavar="PATH")
    _add_datamart_option(close)

    erase = add_command("erase", _cmd_erase)
    erase.add_argument(
        "path", help="a table with a customer_id column: CSV, or *.parquet"
    )
    _add_datamart_option(erase)

    audit = add_command("audit", _cmd_audit)
    audit.add_argument("path")
    audit.add_argument(
        "--save", metavar="PATH", help="a new folder for the flagged rows"
    )

    profile = add_command("profile", _cmd_profile)
    profile.add_argument("paths", nargs="+", metavar="PATH")

    run = add_command("run", _cmd_run)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="a folder of input tables, or a datamart"
    )
    run.add_argument(
        "--start", type=as_date, help="the first month of the reporting period"
    )
    run.add_argument(
        "--end", type=as_date, help="the last month of the reporting period"
    )
    run.add_argument("--output", help="where a job that stores tables keeps them")
    run.add_argument(
        "--save", metavar="PATH", help="a new folder: Parquet, or CSV if *.csv"
    )
    for name, option_type in JOB_OPTIONS.items():
        run.add_argument(
            f"--{name.replace('_', '-')}",
            type=option_type,
            help="for jobs that take it",
        )

    add_command("jobs", _cmd_jobs)
    return parser


def _add_datamart_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the datamart's root folder")


def _add_range_options(parser: argparse.ArgumentParser) -> None:
    _add_datamart_option(parser)
    parser.add_argument("--start", type=as_date, default=FIRST_MONTH)
    parser.add_argument("--end", type=as_date, default=LAST_MONTH)


def _add_label_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dpd", type=int, help="days past due of a bad loan: as stored, or 30"
    )
    parser.add_argument(
        "--mob", type=int, help="month on book to judge it at: as stored, or 6"
    )


def _add_months_per_job_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--months-per-job", type=int, help="the most that a stop loses; all"
    )


def _add_buckets_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--buckets", type=int, help="of silver by customer; 0 for none")


def _add_backfill_options(parser: argparse.ArgumentParser) -> None:
    _add_range_options(parser)
    _add_months_per_job_option(parser)
    parser.add_argument(
        "--run-id", help="give the same id again to resume after a stop"
    )


def _get_backfill_options(arguments: argparse.Namespace) -> dict:
    return {
        "output_dir": arguments.output,
        "start": arguments.start,
        "end": arguments.end,
        "run_id": arguments.run_id,
        "months_per_job": arguments.months_per_job,
    }


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("lendlake")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _cmd_features(arguments: argparse.Namespace) -> None:
    """Build bronze, silver and the feature store over a range of months."""
    feed_paths = {feed.name: getattr(arguments, feed.name) for feed in FEATURE_FEEDS}
    spark = _open_datamart(arguments).spark
    _print_report(
        backfill.feature_backfill(spark, feed_paths, **_get_backfill_options(arguments))
    )


def _cmd_labels(arguments: argparse.Namespace) -> None:
    """Build loan bronze, loan silver and the label store over a range of months."""
    options = {
        "dpd": arguments.dpd,
        "mob": arguments.mob,
        **_get_backfill_options(arguments),
    }
    _print_report(
        backfill.label_backfill(_get_spark_session(), arguments.loans, **options)
    )


def _month(arguments: argparse.Namespace) -> None:
    """Rebuild one monthly partition of the feature store from the stored silver tables."""
    step = backfill.rebuild_feature_month(
        _get_spark_session(), arguments.output, arguments.snapshot_date
    )
    print(f"{step.saved[arguments.snapshot_date]} rows in {arguments.snapshot_date}")


def _cmd_land(arguments: argparse.Namespace) -> None:
    """Ingest one feed into bronze and report line counts by outcome."""
    feed = FEEDS[arguments.feed]
    date_range = (arguments.start, arguments.end)
    line_counts = backfill.land(
        _open_datamart(arguments), feed, arguments.paths, *date_range
    )
    print(
        ", ".join(
            f"{count} {name.replace('_', ' ')}"
            for name, count in asdict(line_counts).items()
        )
    )


def _cmd_rebuild(arguments: argparse.Namespace) -> None:
    """Rebuild one layer of a stored datamart from its upstream layer."""
    options = {
        name: getattr(arguments, name) for name in ("dpd", "mob", "months_per_job")
    }
    date_range = (arguments.start, arguments.end)
    _print_steps(
        backfill.rebuild_layer(
            _open_datamart(arguments), arguments.layer, *date_range, **options
        )
    )


def _cmd_status(arguments: argparse.Namespace) -> None:
    """List stale partitions, stale tables and outdated models (read-only)."""
    lineage = Lineage(_open_datamart(arguments))
    for name in lineage.outdated_models():
        print(f"{name} was fitted on loans or features that have changed since")
    stale_tables = lineage.everything_stale()
    for name, months in stale_tables.items():
        print(name, *filter(None, months))
    print(f"{len(stale_tables)} tables are stale")


def _cmd_refresh(arguments: argparse.Namespace) -> None:
    """Rebuild all stale data from its stored inputs, including published tables and scores."""
    _print_steps(refresh.refresh(_open_datamart(arguments)))


def _cmd_compact(arguments: argparse.Namespace) -> None:
    """Compact each monthly partition's appends and patches into its base files."""
    for store in _open_datamart(arguments).monthly_stores():
        print(f"{store.root}: {len(store.compact())} months compacted")


def _add(arguments: argparse.Namespace) -> None:
    """Append late-arriving records to a feed's bronze table for the next refresh to process."""
    feed = FEEDS[arguments.feed]
    months = month_starts(arguments.start, arguments.end)
    late_records = _read_late_records(feed, arguments.path)
    row_counts = corrections.add_late_rows(
        _open_datamart(arguments), feed, late_records, arguments.delivery, months
    )
    print(f"{sum(row_counts.values())} rows added")


def _cmd_score(arguments: argparse.Namespace) -> None:
    """Score every customer in a stored datamart with a saved scorecard."""
    mart = _open_datamart(arguments)
    scorecard_path = arguments.scorecard or mart.path_of(SCORECARD)
    scores = refresh.publish_scores(
        Layers(mart.spark, mart.root), mart, SCORES_TABLE, scorecard_path
    )
    print(f"{scores.count()} customers scored")


def _scan(arguments: argparse.Namespace) -> None:
    """Import any CSV file with a header as a typed table and quarantine malformed lines."""

    def convert_types(raw_df: DataFrame) -> DataFrame:
        parsed_df = dates.parse_date_columns(raw_df, arguments.dates)
        return parsed_df if arguments.text else with_inferred_types(parsed_df)

    imported = import_csv(
        _get_spark_session(), arguments.path, arguments.save, convert_types
    )
    print(f"{imported.n_records} records read, {imported.n_broken} lines broken")
    print(imported.records.schema.treeString())


def _cmd_merge(arguments: argparse.Namespace) -> None:
    """Merge late-arriving records into silver and refresh gold."""
    feed = FEEDS[arguments.feed]
    months = month_starts(arguments.start, arguments.end)
    late_records = _read_late_records(feed, arguments.path)
    changed_months = corrections.merge_corrections(
        _open_datamart(arguments), feed, late_records, months
    )
    print(f"{len(changed_months)} months changed")


def _cmd_close(arguments: argparse.Namespace) -> None:
    """Load one month from all four feeds and propagate late records that are due to gold."""
    feed_paths = {name: getattr(arguments, name) for name in FEEDS}
    late_paths = {
        feed: getattr(arguments, f"late_{feed.name}") for feed in (FINANCIALS, LOANS)
    }
    late_records = {
        feed: _read_late_records(feed, path)
        for feed, path in late_paths.items()
        if path
    }
    mart = _open_datamart(arguments)
    _print_steps(
        closing.close_month(mart, feed_paths, late_records, arguments.snapshot_date)
    )


def _cmd_erase(arguments: argparse.Namespace) -> None:
    """Permanently erase customers from every table in a datamart."""
    spark, path = _get_spark_session(), arguments.path
    requests = spark.read.parquet(path) if is_parquet(path) else scan_csv(spark, path)
    erasure_report = erasure.erase_customers(_open_datamart(arguments), requests)
    for store, row_count in sorted(
        erasure_report.groupBy("store").sum("erased_rows").collect()
    ):
        print(f"{store}: {row_count} rows erased")


def _cmd_audit(arguments: argparse.Namespace) -> None:
    """Count valid and invalid ages and SSNs, and null values, in any CSV file with a header."""
    df = scan_csv(
        _get_spark_session(), arguments.path, set_aside=_print_malformed_lines
    )
    date_columns = [name for name in df.columns if name.lower() == SNAPSHOT_DATE]
    flagged = validity.with_validity_flags(dates.parse_date_columns(df, date_columns))
    validity.summarise_validity(flagged).show()
    if arguments.save:
        _save(flagged, arguments.save)


def _cmd_profile(arguments: argparse.Namespace) -> None:
    """Show sample rows, statistics, date formats and date ranges for CSV files with headers."""
    spark = _get_spark_session()
    names = [PurePosixPath(path).stem for path in arguments.paths]
    names = names if len(set(names)) == len(names) else arguments.paths
    dfs = [
        scan_csv(spark, path, set_aside=_print_malformed_lines)
        for path in arguments.paths
    ]
    tables = dict(zip(names, dfs))
    columns.show_samples(tables)
    profile = columns.profile_tables(tables).orderBy("feed", "position")
    profile.show(sum(len(df.columns) for df in tables.values()))
    is_date_column = f"dated_rows > 0 OR lower(column_name) = '{SNAPSHOT_DATE}'"
    dates.infer_date_formats(tables).filter(is_date_column).orderBy(
        "feed", "column_name"
    ).show(profile.count())


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Run one job on a directory of input tables, and show or save its result."""
    job = discover_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    if arguments.output and "output_dir" not in parameters:
        raise SystemExit(
            f"{arguments.job} stores no tables; use --save to keep its result."
        )
    cli_options = {name: getattr(arguments, name) for name in JOB_OPTIONS}
    cli_options["output_dir"] = arguments.output
    job_kwargs = {
        name: value for name, value in cli_options.items() if value is not None
    }
    if unsupported := sorted(job_kwargs.keys() - parameters.keys()):
        raise SystemExit(f"{arguments.job} takes no {' and no '.join(unsupported)}.")
    spark = _get_spark_session()
    for conf_key, value in (
        (START_SETTING, arguments.start),
        (END_SETTING, arguments.end),
    ):
        if value:
            spark.conf.set(conf_key, str(value))
    result = job(spark, arguments.data, **job_kwargs)
    if arguments.save:
        _save(result, arguments.save)
    else:
        result.show()


def _cmd_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _open_datamart(arguments: argparse.Namespace) -> Datamart:
    mart = Datamart(_get_spark_session(), arguments.output)
    if getattr(arguments, "buckets", None) is not None:
        mart.use_buckets(arguments.buckets)
    return mart


def _read_late_records(feed: Feed, path: str) -> DataFrame:
    return _get_spark_session().read.schema(feed.late_schema).parquet(path)


def _save(df: DataFrame, path: str) -> None:
    if path.rstrip("/").endswith(".csv"):
        export_csv(df, path)
    else:
        df.write.parquet(path)


def _print_malformed_lines(lines: DataFrame) -> None:
    print(f"{lines.count()} broken lines left out")


def _print_steps(steps: Sequence[backfill.StepResult]) -> None:
    for step in steps:
        row_count = sum(step.saved.values())
        print(
            f"{step.layer} {step.table}: {row_count} rows in {len(step.saved)} months"
        )


def _print_report(report: backfill.BackfillReport) -> None:
    print(f"{report.row_count} rows")
    print(report.schema.treeString())
