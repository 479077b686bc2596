"""Test that batch and streaming jobs apply a fleet's custom thresholds."""

import json
import shutil
from datetime import timedelta

import pytest

from keelson.alerts.readings import AlertPolicy
from keelson.cleaning.features import SteadyStateLimits
from keelson.cli import main
from keelson.plans.alerts import alert_decisions
from keelson.plans.cleaning import clean_daily_job, data_quality_profile
from keelson.streaming import uploads
from keelson.thresholds import THRESHOLDS_FILE, Thresholds, read_thresholds
from tests.support import assert_same_rows, collect_column, collect_rows, read_raw_rows
from tests.test_alerts import reference_alert_decisions

SETTINGS = {
    "speed_loss": {"warning_pct": 2},
    "etl_filters": {"max_wind_scale": 6, "min_hours_full_speed": 12.5},
    "alert": {"dedup_window_hours": 72, "max_alerts_per_day_per_ship": 1},
}
CUSTOM_THRESHOLDS = Thresholds(
    SteadyStateLimits(12.5, 6), AlertPolicy(2, 12, timedelta(days=3), 1)
)


@pytest.fixture
def own_dir(small_dir, tmp_path) -> str:
    (fleet_dir := tmp_path / "fleet").mkdir()
    for table in ("noon_reports", "maintenance_events", "ships", "loss_readings"):
        shutil.copyfile(f"{small_dir}/{table}.parquet", fleet_dir / f"{table}.parquet")
    (fleet_dir / THRESHOLDS_FILE).write_text(json.dumps(SETTINGS))
    return str(fleet_dir)


def check_and_count_steady_days(days: list[dict]) -> int:
    """Count steady days, asserting that each flag matches the custom limits and some steady days fail the defaults."""

    def meets_limits(day: dict, min_hours: float, max_wind_scale: float) -> bool:
        return (
            (day["hours_full_speed"] or 0) >= min_hours
            and day["wind_scale"] is not None
            and day["wind_scale"] <= max_wind_scale
        )

    assert all(day["steady"] == meets_limits(day, 12.5, 6) for day in days)
    assert any(day["steady"] and not meets_limits(day, 22, 4) for day in days)
    return sum(day["steady"] for day in days)


def test_reads_custom_thresholds_or_falls_back_to_defaults(spark, small_dir, own_dir):
    assert read_thresholds(spark, own_dir) == CUSTOM_THRESHOLDS
    assert (
        read_thresholds(spark, small_dir) == Thresholds.from_json("{}") == Thresholds()
    )
    assert (
        CUSTOM_THRESHOLDS.steady.in_words()
        == "at least 12.5 hours at full speed in winds up to force 6"
    )


@pytest.mark.parametrize(
    "text",
    [
        "[]",
        '{"alert": 3}',
        '{"alert": {"cap": 3}}',
        '{"etl_filters": {"max_wind_scale": "4"}}',
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Thresholds.from_json(text)


def test_batch_jobs_apply_custom_thresholds(spark, own_dir):
    n_steady = check_and_count_steady_days(
        collect_rows(clean_daily_job(spark, own_dir))
    )
    assert (
        sum(collect_column(data_quality_profile(spark, own_dir), "n_steady"))
        == n_steady
    )
    expected = reference_alert_decisions(
        read_raw_rows(own_dir, "loss_readings"), policy=CUSTOM_THRESHOLDS.alerts
    )
    assert_same_rows(alert_decisions(spark, own_dir), expected)


def test_streaming_job_applies_custom_thresholds(own_dir, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(
        f"{own_dir}/noon_reports.parquet", tmp_path / "inbox" / "all.parquet"
    )
    dir_args = ["--data-dir", own_dir, "--output-dir", store.folder.path]
    assert main(["watch", "uploads", str(tmp_path / "inbox"), *dir_args]) == 0
    assert check_and_count_steady_days(collect_rows(store.read(uploads.CLEAN)))
