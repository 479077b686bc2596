"""Test ingestion of inbox files, register edits, pasted checks and submitted estimates against Python's CSV reader."""

import math
import re
from collections import Counter

import pytest

from keelson.agreement.comparisons import COMPARISON_LOG, IMPORTS, import_pasted_batches
from keelson.intake import register
from keelson.plans import intake
from keelson.sources.schemas import FUEL_COLUMNS, RAW_REPORT_COLUMNS, REPORT_HEADER
from keelson.sources.tables import read_table
from tests.odd_rows import SUBMISSION_HEADER
from tests.plain_readers import parse_csv_line, has_unclosed_quote, number
from tests.support import (
    NOON,
    assert_same_rows,
    make_raw_table,
    run_duckdb_statement,
    read_raw_rows,
)


def enumerate_lines(text: str | None) -> list[tuple[int, str]]:
    return [
        (line_no, line)
        for line_no, line in enumerate(re.split(r"\r?\n", text or ""), 1)
        if line
    ]


def is_whole_number(text: str | None) -> bool:
    return number(text) is not None and number(text).is_integer()


def check_file(notification: dict) -> tuple[dict, list[dict]]:
    """Return a file's validation result and its parsed lines (empty unless the file is accepted)."""
    result = {
        "file_id": notification["file_id"],
        "missing_columns": None,
        "unexpected_columns": None,
        "n_lines": None,
    }
    lines = enumerate_lines((notification["csv_text"] or "").removeprefix("\ufeff"))
    if not (
        notification["object_key"].startswith("noon-reports/")
        and notification["object_key"].endswith(".csv")
    ):
        return {**result, "status": "ignored"}, []
    if not lines:
        return {**result, "status": "empty"}, []
    header = parse_csv_line(lines[0][1])
    result["missing_columns"] = sorted(set(REPORT_HEADER) - set(header))
    result["unexpected_columns"] = sorted(Counter(header) - Counter(REPORT_HEADER))
    result["n_lines"] = len(lines) - 1
    if sorted(header) != sorted(REPORT_HEADER):
        return {**result, "status": "bad_header"}, []
    parsed_lines = [
        {
            "file_id": notification["file_id"],
            "line_no": line_no,
            **parse_report_line(header, line),
        }
        for line_no, line in lines[1:]
    ]
    return {**result, "status": "accepted"}, parsed_lines


def parse_report_line(header: list[str], line: str) -> dict:
    if len(parse_csv_line(line)) != 40 or has_unclosed_quote(line):
        return {"status": "malformed", "ship_id": None, "day": None, "cells": None}
    values_by_column = dict(zip(header, parse_csv_line(line)))
    cells = [values_by_column[name] or None for name in REPORT_HEADER]
    has_key = (
        (cells[0] or "").strip(" ")
        and is_whole_number(cells[2])
        and -(2**31) <= number(cells[2]) < 2**31
    )
    day = int(number(cells[2])) if has_key else None
    return {
        "status": "loaded" if has_key else "bad_key",
        "ship_id": cells[0],
        "day": day,
        "cells": cells,
    }


@pytest.fixture(scope="module")
def inbox(data_dir) -> list[tuple[dict, list[dict]]]:
    notifications = {
        notification["file_id"]: notification
        for notification in read_raw_rows(data_dir, "noon_files")
    }
    return [
        check_file(n)
        for n in sorted(
            notifications.values(), key=lambda n: (n["arrived_at"], n["file_id"])
        )
    ]


def test_file_check_matches_reference(spark, data_dir, inbox):
    assert_same_rows(
        intake.noon_file_check(spark, data_dir), [result for result, _ in inbox]
    )


def test_merge_prefers_earliest_predict_row_then_earliest_row(spark, data_dir, inbox):
    expected = {}
    for row in (
        run_duckdb_statement(data_dir, "noon_dedupe")
        .drop_columns(["n_reports", "n_versions"])
        .to_pylist()
    ):
        expected[row["ship_id"], row["day"]] = {
            **row,
            "outcome": "untouched",
            "file_id": None,
            "line_no": None,
        }
    for line in (
        line for _, lines in inbox for line in lines if line["status"] == "loaded"
    ):
        key = line["ship_id"], line["day"]
        has_predict = any(
            line["cells"][RAW_REPORT_COLUMNS.index(name)] == "PREDICT"
            for name in FUEL_COLUMNS.values()
        )
        incoming = {
            name: line[name] for name in ("ship_id", "day", "file_id", "line_no")
        }
        current = expected.setdefault(
            key,
            {
                **incoming,
                "has_predict": has_predict,
                "report_id": None,
                "outcome": "inserted",
            },
        )
        if current["outcome"] == "untouched":
            current["outcome"] = "kept"
        if has_predict and not current["has_predict"]:
            current.update(
                incoming,
                has_predict=True,
                report_id=None,
                outcome=current["outcome"].replace("kept", "replaced"),
            )
    assert {row["outcome"] for row in expected.values()} == {
        "inserted",
        "replaced",
        "kept",
        "untouched",
    }
    assert_same_rows(intake.noon_file_merge(spark, data_dir), list(expected.values()))


def test_register_merge_is_idempotent_and_records_rejection_reasons(spark, store):
    ships_df = make_raw_table(
        spark, "ships", [{"ship_id": "OLD", "ship_type": "W2", "age_years": 9}]
    )
    raw_edits = [
        ("set_threshold", "new", 5.0),
        ("add", " new ", None),
        ("add", "NEW", 3.0),
        ("add", " ", 3.0),
        ("set_threshold", "old", 0.0),
        ("set_threshold", "old", 4.5),
    ]
    rows = [
        {
            "edited_at": NOON,
            **dict(zip(("edit_kind", "ship_name", "threshold_pct"), edit)),
        }
        for edit in raw_edits
    ]
    edits_df = make_raw_table(spark, "ship_edits", rows)
    for batch_df in (edits_df.filter("edit_id <= 2"), edits_df, edits_df):
        register.merge_edits(ships_df, batch_df, store)

    merged_df = store.read(register.REGISTER).select(
        "ship_id", "threshold_pct", "age_years", "is_new", "last_edit_id"
    )
    assert sorted(merged_df.collect()) == [
        ("NEW", 8.0, None, True, 2),
        ("OLD", 4.5, 9, False, 6),
    ]
    reasons = sorted(
        store.read(register.REFUSED_EDITS).select("edit_id", "reason").collect()
    )
    assert reasons == [
        (1, "unknown_ship"),
        (3, "already_present"),
        (4, "no_name"),
        (5, "no_limit"),
    ]


def test_pasted_batch_import_is_idempotent_and_records_line_counts(spark, store):
    texts = ["A,48,24,14,48\nshort,1\nB,50,24,14", None]
    batches_df = make_raw_table(
        spark,
        "pasted_checks",
        [{"pasted_at": NOON, "pasted_text": text} for text in texts],
    )
    import_pasted_batches(batches_df, store)
    import_pasted_batches(batches_df, store)
    log_df = store.read(COMPARISON_LOG).select("ship_name", "agree", "is_batch")
    assert sorted(log_df.collect()) == [("A", True, True), ("B", False, True)]
    assert sorted(store.read(IMPORTS).collect()) == [(1, 2, 1), (2, 0, 0)]


def parse_estimate_rows(text: str | None) -> list[list[str]] | None:
    """Return the data rows of a submission file, or None if its header is invalid."""
    rows = [parse_csv_line(line) for _, line in enumerate_lines(text)]
    return (
        [(row + [""] * 4)[:4] for row in rows[1:]]
        if rows[:1] == [SUBMISSION_HEADER.split(",")]
        else None
    )
