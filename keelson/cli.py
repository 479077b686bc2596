"""Hull and propeller performance analytics for merchant fleets."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from keelson.alerts.readings import AlertPolicy
from keelson.cleaning.daily import read_clean_daily
from keelson.cleaning.gate import CLEAN_BUCKETS, release_clean_table, release_raw_table
from keelson.intake.submissions import EXPECTED_ROWS, validate
from keelson.maintenance.events import align_events
from keelson.model.accuracy import MeasuredModel
from keelson.model.fuel_model import Boosting
from keelson.operators.expectations import read_checks
from keelson.plans import (
    agreement,
    alerts,
    cleaning,
    intake,
    maintenance,
    model,
    overview,
    publishing,
    speed_loss,
    streams,
)
from keelson.plans.fleet import Fleet
from keelson.publishing.results import publish_results
from keelson.session import build_session
from keelson.sources.formats import FORMATS, Layout
from keelson.sources.runs import RunTable
from keelson.sources.store import Store
from keelson.sources.tables import read_submission_files, read_table
from keelson.streaming.agreement import start_agreement_statistics
from keelson.streaming.alerts import start_active_alerts, start_alert_dispatch
from keelson.streaming.inbox import watch_inbox, watch_noon_files, watch_report_files
from keelson.streaming.inference import (
    load_history,
    pin_model,
    start_clean_releases,
    start_publishing,
)
from keelson.streaming.keyed_alerts import start_keyed_dispatch
from keelson.streaming.refresh import start_results_refresh
from keelson.streaming.reports import start_report_upsert
from keelson.streaming.uploads import start_upload_cleaning

_PLAN_MODULES = (
    intake,
    cleaning,
    maintenance,
    speed_loss,
    overview,
    alerts,
    agreement,
    model,
    publishing,
    streams,
)

# Stream name -> (start function, source table, whether it needs the maintenance log and ship register).
_STREAMS = {
    "uploads": (start_upload_cleaning, "noon_reports", True),
    "reports": (start_report_upsert, "noon_reports", False),
    "results": (start_results_refresh, "noon_reports", True),
    "clean-tables": (start_clean_releases, "noon_files", True),
    "alerts": (start_alert_dispatch, "loss_readings", False),
    "keyed-alerts": (start_keyed_dispatch, "loss_readings", False),
    "active-alerts": (start_active_alerts, "loss_readings", False),
    "agreement": (start_agreement_statistics, "fuel_checks", False),
}
_CSV_WATCHERS = {"noon_reports": watch_report_files, "noon_files": watch_noon_files}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `keelson.plans`, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _list(_options: argparse.Namespace) -> None:
    """List the queries and jobs."""
    for name, query in available_queries().items():
        print(f"{name:31}{inspect.getdoc(query)}")


def _run(options: argparse.Namespace) -> None:
    """Run a query or job on a data folder."""
    query = _bind_options(
        available_queries()[options.query],
        options,
        "output_dir",
        "model_dir",
        "policy",
        "boosting",
    )
    _show_or_save(query(build_session(options.master), options.data_dir), options)


def _publish(options: argparse.Namespace) -> None:
    """Publish the three documents from a stored clean table and a saved model."""
    spark = build_session(options.master)
    clean_df = read_clean_daily(spark, options.clean, options.clean_format)
    events_df = align_events(
        read_table(spark, options.data_dir, "maintenance_events", optional=True)
    )
    with Store(spark, options.output_dir).commit() as commit:
        publish_results(
            clean_df, MeasuredModel.load(spark, options.model_dir), events_df, commit
        )


def _release(options: argparse.Namespace) -> int:
    """Release a table as a new run if it meets its expectations; the exit status is 1 if it is refused."""
    spark = build_session(options.master)
    run_table = RunTable(spark, options.runs_dir)
    checks = read_checks(options.checks) if options.checks else []
    if options.table:
        validation_result = run_table.offer(spark.read.parquet(options.table), checks)
    elif options.raw:
        validation_result = release_raw_table(
            read_table(spark, options.raw, "noon_reports"), run_table, checks
        )
    else:
        fleet = Fleet(spark, options.clean)
        release_table = partial(
            release_clean_table, fleet.table("noon_reports"), **fleet.cleaning_inputs
        )
        validation_result = release_table(
            runs=run_table, more_checks=checks, buckets=options.buckets
        )
    for name, blocking, n_rows, n_bad in validation_result.outcomes:
        print(
            f"{name:24}{n_bad} bad of {n_rows}{'' if blocking else ' (not blocking)'}"
        )
    print("released" if validation_result.passed else "refused")
    return int(not validation_result.passed)


def _runs(options: argparse.Namespace) -> None:
    """List a table's releases, show what has changed since one of them, or go back to one."""
    run_table = RunTable(build_session(options.master), options.runs_dir)
    if options.changes_since is not None:
        _show_or_save(
            run_table.changes(options.changes_since, key=options.key), options
        )
        return
    if options.restore is not None:
        run_table.restore(options.restore)
    for release in run_table.releases():
        print(f"{release.number:<8}{release.run_id}")


def _follow(options: argparse.Namespace) -> None:
    """Publish the three documents whenever a clean table is released."""
    spark = build_session(options.master)
    store = Store(spark, options.output_dir)
    if options.new_model_dir:
        pin_model(store, options.new_model_dir)
    run_table = RunTable(spark, options.runs_dir)
    load_fleet = partial(Fleet, spark, options.data_dir, ["maintenance_events"])
    start_publishing(
        run_table, options.model_dir, lambda: load_fleet().events, store, options.every
    ).awaitTermination()


def _check_submission(options: argparse.Namespace) -> int:
    """Run the format checks on files of fuel estimates; the exit status is 1 if any fails."""
    spark = build_session(options.master)
    load_table = partial(read_table, spark, options.data_dir)
    files_df = (
        read_submission_files(spark, options.files)
        if options.files
        else load_table("submission_files")
    )
    checks_df = validate(files_df, load_table("ships"), options.expected_rows)
    failed_df = checks_df.filter("NOT passed")
    n_checks = checks_df.count()
    n_failed = failed_df.count()
    print(
        f"{n_failed} of {n_checks} checks failed"
        if n_checks
        else "there is nothing to check"
    )
    if n_failed:
        failed_df.drop("passed").show(truncate=False)
    return int(n_failed > 0 or n_checks == 0)


def _watch(options: argparse.Namespace) -> None:
    """Run a stream on the files that arrive in an inbox."""
    spark = build_session(options.master)
    start_stream, table, needs_fleet = _STREAMS[options.stream]
    if table == "loss_readings" and options.data_dir and not options.policy:
        options.policy = Fleet(spark, options.data_dir).policy
    start_stream = _bind_options(
        start_stream, options, "policy", "buckets", "max_delay"
    )
    if options.csv and table not in _CSV_WATCHERS:
        raise SystemExit("only noon reports can arrive as CSV")
    store = Store(spark, options.output_dir)
    if needs_fleet:
        if not options.data_dir:
            raise SystemExit(
                f"the {options.stream} stream needs --data-dir for the maintenance log and the register"
            )
        fleet = Fleet(spark, options.data_dir, optional_tables=["noon_reports"])
        start_stream = partial(start_stream, **fleet.cleaning_inputs)
        if table == "noon_files":
            backfill = _bind_options(load_history, options, "buckets")
            backfill(fleet.table("noon_reports"), store=store, **fleet.cleaning_inputs)
            load_fleet = partial(Fleet, spark, options.data_dir)
            start_stream = partial(
                start_stream,
                events=lambda: load_fleet().events,
                ships=lambda: load_fleet().ships,
            )
    read_stream = (
        _CSV_WATCHERS[table] if options.csv else partial(watch_inbox, table=table)
    )
    stream_df = read_stream(spark, options.inbox, max_files=options.max_files)
    start_stream(stream_df, store=store, every=options.every).awaitTermination()


def _outputs(options: argparse.Namespace) -> None:
    """Print the folders that now make up each table of an output folder, or those that may be deleted."""
    store = Store(build_session(options.master), options.output_dir)
    print(
        json.dumps(
            store.superseded() if options.superseded else store.locations(), indent=2
        )
    )


def _show_or_save(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        Layout(options.format).writer(df).save(options.save)
    else:
        df.show()


def _boosting(text: str) -> Boosting:
    return Boosting(*map(int, text.split(",")))


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _bind_options(
    function: Callable, options: argparse.Namespace, *names: str
) -> Callable:
    """Bind the named options that are set as keyword arguments; exit if the function does not accept one."""
    kwargs = {name: getattr(options, name) for name in names if getattr(options, name)}
    unsupported = sorted(kwargs.keys() - inspect.signature(function).parameters.keys())
    if unsupported:
        raise SystemExit(f"--{unsupported[0].replace('_', '-')} does not apply here")
    return partial(function, **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keelson", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("query", choices=available_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument("--output-dir", help="where a job keeps its outputs")
    run.add_argument("--model-dir", help="a saved model to use instead of training one")
    run.add_argument(
        "--boosting",
        type=_boosting,
        metavar="ROUNDS[,DEPTH]",
        help="the size of the fuel model",
    )

    publish = add_command("publish", _publish)
    publish.add_argument(
        "data_dir", help="the folder with the maintenance log, which may be absent"
    )
    for option in ("--clean", "--model-dir", "--output-dir"):
        publish.add_argument(option, required=True)
    publish.add_argument(
        "--clean-format", choices=("parquet", "csv"), default="parquet"
    )

    release = add_command("release", _release)
    release.add_argument("runs_dir", help="the folder of the table's runs")
    source_group = release.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--clean",
        metavar="DATA_DIR",
        help="offer the clean daily table of a data folder",
    )
    source_group.add_argument(
        "--raw",
        metavar="DATA_DIR",
        help="offer a data folder's reports without cleaning them",
    )
    source_group.add_argument(
        "--table", help="offer any Parquet table, judged by --checks alone"
    )
    release.add_argument("--checks", help="a JSON file of further checks")
    release.add_argument(
        "--buckets", type=int, default=CLEAN_BUCKETS, help="the files of a clean table"
    )

    runs = add_command("runs", _runs)
    runs.add_argument("runs_dir", help="the folder of the table's runs")
    action_group = runs.add_mutually_exclusive_group()
    action_group.add_argument(
        "--changes-since",
        type=int,
        metavar="NUMBER",
        help="compare this release with the current one",
    )
    action_group.add_argument(
        "--restore",
        type=int,
        metavar="NUMBER",
        help="make this release's rows the current ones again",
    )
    runs.add_argument(
        "--key",
        nargs="+",
        default=(),
        help="the columns that tell rows apart; by default ship and day",
    )

    follow = add_command("follow", _follow)
    follow.add_argument(
        "runs_dir", help="the folder in which clean tables are released"
    )
    follow.add_argument(
        "--data-dir",
        required=True,
        help="the folder with the maintenance log, which may be absent",
    )
    follow.add_argument("--output-dir", required=True)
    follow.add_argument(
        "--model-dir",
        help="the saved model, which the first start pins for all later ones",
    )
    follow.add_argument(
        "--new-model-dir", help="a saved model to pin in place of the present one"
    )

    check = add_command("check-submission", _check_submission)
    check.add_argument("data_dir", help="the folder with the register")
    check.add_argument(
        "--files",
        help="CSV files to check; by default the folder's submission_files table",
    )
    check.add_argument("--expected-rows", type=int, default=EXPECTED_ROWS)

    watch = add_command("watch", _watch)
    watch.add_argument("stream", choices=_STREAMS)
    watch.add_argument("inbox")
    watch.add_argument("--output-dir", required=True)
    watch.add_argument(
        "--data-dir",
        help="the folder with the maintenance log, the register and any thresholds",
    )
    watch.add_argument(
        "--csv",
        action="store_true",
        help="noon reports arrive as CSV files and not as Parquet",
    )
    watch.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )
    watch.add_argument(
        "--buckets",
        type=int,
        help="into how many buckets a new stream divides its tables by ship",
    )
    watch.add_argument(
        "--max-delay",
        type=_days,
        metavar="DAYS",
        help="how long keyed alerts wait for a late reading",
    )

    for subparser in (run, runs):
        subparser.add_argument(
            "--save",
            help="a new folder for the resulting rows; by default the first few are shown",
        )
        subparser.add_argument("--format", choices=FORMATS, default="parquet")
    for subparser in (watch, follow):
        subparser.add_argument(
            "--every",
            help="an interval such as '1 minute'; by default it catches up and stops",
        )
    for subparser in (run, watch):
        subparser.add_argument(
            "--policy", type=AlertPolicy.from_file, help="a JSON file of alert settings"
        )

    outputs = add_command("outputs", _outputs)
    outputs.add_argument("output_dir")
    outputs.add_argument("--superseded", action="store_true")
    return parser
