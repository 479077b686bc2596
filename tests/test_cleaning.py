"""Test data cleaning edge cases against hand-computed results."""

import csv

import pytest

from keelson.cleaning.daily import CLEAN_COLUMNS, build_clean_daily
from keelson.cleaning.fuel import with_fuel_target
from keelson.cleaning.impute import impute_sea_temp
from keelson.cleaning.reports import count_duplicates, parse_reports
from keelson.cleaning.scrub import build_audit_log, scrub
from keelson.maintenance.events import align_events
from keelson.plans.cleaning import AUDIT_TABLE, cleaning_audit
from tests.support import (
    collect_column,
    make_event,
    make_df,
    collect_by_key,
    to_local_path,
    make_raw_table,
    collect_rows,
    report,
)


def parsed(spark, *reports: dict):
    return parse_reports(make_raw_table(spark, "noon_reports", reports))


def test_deduplication_prefers_predict_marker_over_earlier_report(spark):
    regular_report = report("A", 7, horse_power=1)
    predict_report = report("A", "7.0", me_fullspeed_consump_ulsfo="PREDICT")
    rows = [
        regular_report,
        regular_report,
        predict_report,
        predict_report,
        report("a", 7),
        report("A", 7.5),
        report(" ", 7),
    ]
    counts_df = count_duplicates(make_raw_table(spark, "noon_reports", rows))
    assert sorted(counts_df.collect()) == [
        ("A", 7, 3, True, 4, 2),
        ("a", 7, 5, False, 1, 1),
    ]


def test_markers_are_recorded_before_numeric_cast(spark):
    two_predict_markers = {
        "me_fullspeed_consump_hshfo": "PREDICT",
        "me_fullspeed_consump_lsmgo": "PREDICT",
    }
    invalid_markers = {
        "horse_power": "hidden",
        "me_fullspeed_consump_hshfo": " PREDICT",
    }
    days_df = parsed(
        spark,
        report("A", 1, horse_power="HIDDEN", **two_predict_markers),
        report("A", 2, **invalid_markers),
    )
    actual = (
        days_df.orderBy("day")
        .select("horse_power", "predict_fuel", "is_hidden")
        .collect()
    )
    assert actual == [(None, "ME_FULLSPEED_CONSUMP_LSMGO", True), (None, None, False)]


def test_fuel_target_is_energy_weighted_and_scaled_only_with_enough_hours(spark):
    fuels = {"me_fullspeed_consump_ulsfo": 20.1, "me_fullspeed_consump_lsmgo": 20.1}
    reports = [
        report("A", day, hours_full_speed=hours, **fuels)
        for day, hours in enumerate([0, 3.99, 4, None])
    ]
    target_df = with_fuel_target(parsed(spark, *reports))
    assert collect_column(target_df, "foc_eq", "day") == pytest.approx([41.95] * 4)
    assert collect_column(target_df, "foc_eq24", "day") == [
        None,
        None,
        pytest.approx(251.7),
        None,
    ]
    assert set(target_df.select("n_fuels", "main_fuel").collect()) == {(2, "ULSFO")}


def test_valid_ranges_exclude_lower_bound_and_include_upper_bound(spark):
    cases = [(1, -50), (1.1, 50), (30, 50.1), (30.1, None)]
    masked = {"horse_power": "HIDDEN"}
    rows = [
        report("A", day, avg_speed=speed, me_slip=slip, **masked)
        for day, (speed, slip) in enumerate(cases)
    ]
    assert collect_column(scrub(parsed(spark, *rows)), "avg_speed", "day") == [
        None,
        1.1,
        30,
        None,
    ]
    audit_df = build_audit_log(parsed(spark, *rows)).select(
        "day", "original_value", "reason_code"
    )
    assert set(audit_df.collect()) == {
        (0, 1, "OUT_OF_RANGE"),
        (2, 50.1, "SLIP_IMPLAUSIBLE"),
        (3, 30.1, "OUT_OF_RANGE"),
    }
    assert audit_df.count() == 3


def test_speed_mismatch_is_flagged_unless_explained_by_current(spark):
    cases = [(12, None), (11, None), (11, 2.5), (11, 2.4), (0.5, None)]
    rows = [
        report(
            "A",
            day,
            speed_through_water=15,
            avg_speed=speed_over_ground,
            diff_stw_sog_slip=current,
        )
        for day, (speed_over_ground, current) in enumerate(cases)
    ]
    assert collect_column(scrub(parsed(spark, *rows)), "speed_suspect", "day") == [
        False,
        True,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(("gap", "n_off_the_line"), [(90, 0), (91, 1), (93, 3)])
def test_median_imputation_applies_only_to_middle_of_long_gap(
    spark, gap, n_off_the_line
):
    observed = {0: 0, gap + 1: gap + 1, **{day: day for day in range(1000, 1050)}}
    rows = [
        report("A", day, sea_water_temp=observed.get(day))
        for day in {*range(gap + 2), *observed}
    ]
    imputed = collect_rows(impute_sea_temp(parsed(spark, *rows)))
    assert (
        sum(row["sea_water_temp"] != pytest.approx(row["day"]) for row in imputed)
        == n_off_the_line
    )
    assert sum(row["swt_imputed"] for row in imputed) == gap


def test_clean_daily_ignores_future_maintenance_events(spark):
    events = [
        make_event("A", 10, "DD", propeller_condition="Poor"),
        make_event(
            "A", 20, "UWI+PP", hull_fouling_type="Barnacle, algae,slime,calcium"
        ),
        make_event("A", 25, "UWI", propeller_condition="Good"),
        make_event("A", 99, "UWC"),
    ]
    reports_df = make_raw_table(
        spark, "noon_reports", [report("A", day) for day in (9, 10, 30)]
    )
    events_df = align_events(make_raw_table(spark, "maintenance_events", events))
    clean_df = build_clean_daily(
        reports_df, events_df, make_raw_table(spark, "ships", [])
    )
    assert clean_df.dtypes == list(CLEAN_COLUMNS.items())
    assert clean_df.orderBy("day").select(*list(CLEAN_COLUMNS)[-7:]).collect() == [
        (None, None, None, "NONE", None, None, None),
        (0, 0, 0, "DD", "Poor", 0, 0),
        (20, 10, 20, "UWI+PP", None, 1, 10),
    ]


@pytest.mark.parametrize(
    ("name", "cell", "day"),
    [("event_day", "-3.9", -3), ("event_date", "2021-02-01", 31)],
)
def test_align_events_accepts_either_date_column(spark, name, cell, day):
    events_df = make_df(
        spark,
        f"event_id bigint, ship_id string, event_type string, {name} string",
        [(1, "A", "DD", cell)],
    )
    assert collect_by_key(align_events(events_df), "event_id")[1]["event_day"] == day


def read_audit_lines(store) -> list[list[str]]:
    parts = sorted(to_local_path(store.location(AUDIT_TABLE)).glob("*.csv"))
    return [
        line for part in parts for line in csv.reader(part.read_text().splitlines())
    ]


@pytest.mark.usefixtures("many_partitions")
def test_audit_file_is_sorted(spark, small_dir, store):
    audit_df = cleaning_audit(spark, small_dir, store.folder.path)
    keys = [
        (line[0], int(line[1]), line[2])
        for line in read_audit_lines(store)
        if line != audit_df.columns
    ]
    assert keys == sorted(collect_by_key(audit_df, "ship_id", "day", "column_name"))


def test_empty_audit_file_has_header(spark, tmp_path, store):
    valid_df = make_raw_table(
        spark, "noon_reports", [report("A", 1, me_fullspeed_consump_vlsfo=40)]
    )
    valid_df.write.parquet(str(tmp_path / "noon_reports.parquet"))
    audit_df = cleaning_audit(spark, str(tmp_path), store.folder.path)
    assert read_audit_lines(store) == [audit_df.columns]
