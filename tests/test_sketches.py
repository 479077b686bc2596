"""Tests that the approximate queries stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from keelson.cleaning.profile import SENSOR_QUANTILES, profile_sensors
from keelson.plans.alerts import fleet_loss_percentiles_approx
from keelson.plans.cleaning import sensor_quantiles_approx
from keelson.sources.schemas import MEASUREMENT_COLUMNS
from tests.plain_readers import number
from tests.support import collect_by_key, make_raw_table, read_raw_rows


def is_approx_quantile(
    value: float, sorted_values: list[float], share: float, rank_error: float
) -> bool:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    n = len(sorted_values)
    return (
        lower_rank < upper_rank
        and lower_rank <= (share + rank_error) * n + 1
        and upper_rank >= (share - rank_error) * n - 1
    )


def test_sensor_profile(spark, data_dir):
    profile = collect_by_key(sensor_quantiles_approx(spark, data_dir), "column_name")
    reports = read_raw_rows(data_dir, "noon_reports")
    assert profile.keys() == set(MEASUREMENT_COLUMNS)
    for name, stats in profile.items():
        raw_values = [row[name] for row in reports]
        values = sorted(value for value in map(number, raw_values) if value is not None)
        n_markers = raw_values.count("HIDDEN") + raw_values.count("PREDICT")
        assert (stats["n_values"], stats["n_markers"]) == (len(values), n_markers)
        assert stats["n_missing"] == len(raw_values) - len(values) - n_markers
        assert (stats["min_value"], stats["max_value"]) == (values[0], values[-1])
        assert all(
            is_approx_quantile(stats[label], values, quantile, 0.001)
            for label, quantile in SENSOR_QUANTILES.items()
        )


def test_sensor_profile_lists_every_measurement_even_without_reports(spark):
    profile = collect_by_key(
        profile_sensors(make_raw_table(spark, "noon_reports", [])), "column_name"
    )
    assert profile.keys() == set(MEASUREMENT_COLUMNS)
    assert {
        (row["n_values"], row["n_missing"], row["p50"]) for row in profile.values()
    } == {(0, 0, None)}


def test_monthly_loss_percentiles(spark, data_dir):
    readings_by_month = defaultdict(list)
    for reading in {
        row["reading_id"]: row for row in read_raw_rows(data_dir, "loss_readings")
    }.values():
        if reading["reported_loss_pct"] is not None and math.isfinite(
            reading["reported_loss_pct"]
        ):
            readings_by_month[reading["read_at"].date().replace(day=1)].append(
                (reading["reported_loss_pct"], reading["ship_id"])
            )
    stats_by_month = collect_by_key(
        fleet_loss_percentiles_approx(spark, data_dir), "month_start"
    )
    assert stats_by_month.keys() == readings_by_month.keys()
    for month, readings in readings_by_month.items():
        stats = stats_by_month[month]
        losses = sorted(loss for loss, _ in readings)
        assert stats["n_readings"] == len(losses)
        assert abs(stats["n_ships"] - len({ship for _, ship in readings})) <= 1
        assert (
            abs(
                stats["n_ships_alerting"]
                - len({ship for loss, ship in readings if loss >= 8})
            )
            <= 1
        )
        assert is_approx_quantile(
            stats["p50_pct"], losses, 0.5, 0.005
        ) and is_approx_quantile(stats["p97_pct"], losses, 0.97, 0.005)
