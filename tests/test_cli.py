"""Test the CLI and ingestion of raw CSV files submitted by ships and offices."""

import csv
import datetime
import itertools
import os
from operator import itemgetter

import pytest

from keelson.cli import main
from keelson.plans.cleaning import clean_daily_job
from keelson.sources.schemas import (
    RAW_MAINTENANCE_COLUMNS,
    RAW_REPORT_COLUMNS,
    REPORT_HEADER,
)
from keelson.sources.tables import read_table
from tests.odd_rows import to_csv_line, make_submission_csv
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    report,
    run_duckdb_statement,
    read_raw_rows,
)


def write_csv(path, header, rows) -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def test_csv_inputs_produce_same_clean_table(spark, small_dir, tmp_path):
    layouts = {
        "noon_reports": ("report_id", REPORT_HEADER[::-1], RAW_REPORT_COLUMNS[::-1]),
        "maintenance_events": (
            "event_id",
            RAW_MAINTENANCE_COLUMNS,
            RAW_MAINTENANCE_COLUMNS,
        ),
        "ships": ("ship_id", ("ship_id", "ship_type"), ("ship_id", "ship_type")),
    }
    for name, (sort_key, header, columns) in layouts.items():
        rows = sorted(read_raw_rows(small_dir, name), key=itemgetter(sort_key))
        write_csv(tmp_path / f"{name}.csv", header, map(itemgetter(*columns), rows))
    assert_same_rows(
        clean_daily_job(spark, str(tmp_path)),
        run_duckdb_statement(small_dir, "clean_daily_job").to_pylist(),
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    write_csv(
        tmp_path / "maintenance_events.csv",
        ["ship_id", "event_day"],
        [("A", day) for day in range(5000)],
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        days = collect_column(
            read_table(spark, str(tmp_path), "maintenance_events"),
            "event_day",
            "event_id",
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert days == [str(day) for day in range(5000)]


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    write_csv(tmp_path / "noon_reports.csv", REPORT_HEADER[:-1], [])
    with pytest.raises(ValueError, match="HOURS_TOTAL"):
        read_table(spark, str(tmp_path), "noon_reports")
    with pytest.raises(FileNotFoundError, match="ships"):
        read_table(spark, str(tmp_path), "ships")


def test_run_saves_result_and_rejects_unsupported_options(spark, small_dir, tmp_path):
    assert (
        main(["run", "event_resets", small_dir, "--save", str(tmp_path / "rows")]) == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rows")),
        run_duckdb_statement(small_dir, "event_resets").to_pylist(),
    )
    with pytest.raises(SystemExit, match="--output-dir"):
        main(["run", "event_resets", small_dir, "--output-dir", str(tmp_path)])


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("text", "status"),
    [(make_submission_csv(), 0), (make_submission_csv(n_rows=101), 1), ("", 1)],
    ids=["sound", "short", "empty"],
)
def test_exit_status_reflects_submission_validity(data_dir, tmp_path, text, status):
    (tmp_path / "estimates.csv").write_text(text)
    assert (
        main(["check-submission", data_dir, "--files", str(tmp_path / "estimates.csv")])
        == status
    )


def test_csv_uploads_are_merged_regardless_of_age_and_bad_rows_are_quarantined(
    store, tmp_path
):
    inbox = tmp_path / "inbox"
    header = ",".join(REPORT_HEADER)
    inbox.mkdir()

    def upload(name: str, modified_at: datetime.datetime, *lines: str) -> None:
        (inbox / name).write_text("\n".join(lines))
        os.utime(
            inbox / name, (0, modified_at.replace(tzinfo=datetime.UTC).timestamp())
        )
        assert (
            main(
                [
                    "watch",
                    "reports",
                    str(inbox),
                    "--csv",
                    "--output-dir",
                    store.folder.path,
                ]
            )
            == 0
        )

    recent = datetime.datetime(2025, 6, 1)
    old = datetime.datetime(2024, 11, 3, 9, 30)
    voyages = ((1, "1st"), (1, "2nd"), (2, "3rd"))
    first, second, third = (
        to_csv_line(report("A", day, voyage=voyage)) for day, voyage in voyages
    )
    upload("recent.csv", recent, header, first, second, "cut,short")
    upload("old.csv", old, header, third)
    upload("no header.csv", recent, first)
    assert sorted(store.read("reports").select("voyage").collect()) == [
        ("1st",),
        ("3rd",),
    ]
    assert collect_column(store.read("rejected_reports"), "received_at") == [
        recent,
        recent,
    ]


@pytest.mark.parametrize("batches", [["ab"], ["a", "b"], ["b", "a"]])
def test_file_timestamp_ties_are_broken_by_path_regardless_of_batching(
    store, tmp_path, batches
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for batch in batches:
        for name in batch:
            (inbox / f"{name}.csv").write_text(
                f"{','.join(REPORT_HEADER)}\n{to_csv_line(report('A', 1, voyage=name))}"
            )
            os.utime(inbox / f"{name}.csv", (0, NOON.timestamp()))
        assert (
            main(
                [
                    "watch",
                    "reports",
                    str(inbox),
                    "--csv",
                    "--output-dir",
                    store.folder.path,
                ]
            )
            == 0
        )
    assert store.read("reports").select("voyage", "n_reports").collect() == [("a", 2)]
