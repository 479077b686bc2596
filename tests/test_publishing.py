"""Tests for the output files of the publishing jobs, read back with plain Python."""

import csv
import itertools
import json
import statistics
from collections import Counter

import pytest
from keelson.plans import overview
from keelson.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    to_local_path,
    run_duckdb_statement,
)


def read_json_lines(store: Store, table_name: str) -> list[dict]:
    part_files = [
        path
        for folder in store.locations()[table_name]
        for path in to_local_path(folder).rglob("*.json")
    ]
    lines = [
        line for path in part_files for line in path.read_text().split("\n") if line
    ]
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


def query_by_ship(data_dir: str, statement: str) -> dict[str, dict]:
    return {
        row["ship_id"]: row
        for row in run_duckdb_statement(data_dir, statement).to_pylist()
    }


def count_rows_per_ship(data_dir: str, statement: str) -> Counter:
    return Counter(run_duckdb_statement(data_dir, statement)["ship_id"].to_pylist())


def test_monthly_report_writes_one_markdown_file_and_one_message(
    spark, data_dir, store
):
    worst_ship = collect_by_key(
        overview.monthly_fleet_report(spark, data_dir, store.folder.path),
        "severity_rank",
    )[1]
    markdown = (to_local_path(store.location("report")) / "report.md").read_text()
    assert all(
        f"## {heading}" in markdown
        for heading in ("Summary", "Priorities", "Model basis")
    )
    assert "maintenance is unknown" in markdown
    assert (
        f"--- |\n| {worst_ship['ship_id']} | {worst_ship['current_pct']:.1f}% |"
        in markdown
    )
    (message,) = read_json_lines(store, "report_outbox")
    assert message["message"] == markdown and message["html"].count("<tr>") == 6


def test_notifications_are_written_to_outbox_as_text_and_escaped_html(
    spark, data_dir, store
):
    notifications_df = overview.threshold_notifications(
        spark, data_dir, store.folder.path
    )
    outbox = read_json_lines(store, "notification_outbox")
    html_bodies = [message.pop("html") for message in outbox]
    assert_same_rows(notifications_df, outbox)
    assert any("&gt;= 6.0%" in body for body in html_bodies) and not any(
        ">= " in body for body in html_bodies
    )
