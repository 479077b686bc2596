"""Speed loss tests on synthetic ships with known ground-truth fouling."""

import math
import random

import pytest
from pyspark.sql import functions as F

from keelson.cleaning.daily import build_clean_daily
from keelson.maintenance.events import align_events
from keelson.plans.speed_loss import daily_fuel_components
from keelson.scratch import materialize
from keelson.sources.tables import read_table
from keelson.speed_loss.components import CAUSES, compute_daily_components
from keelson.speed_loss.series import compute_daily_speed_loss
from keelson.speed_loss.state import compute_ship_states
from tests.support import (
    make_event,
    collect_by_key,
    make_raw_table,
    collect_rows,
    report,
    run_duckdb_statement,
)

CLEANED_ON, INSPECTED_ON = (0, 300), 200


def true_excess_power(day: int) -> float:
    """Return the excess power fraction: zero for 45 days after a cleaning, then rising 0.01 every ten days."""
    return max(0, day % 300 - 45) / 1000


def make_synthetic_day(ship_id: str, day: int, rng: random.Random) -> dict:
    speed = rng.uniform(12, 18)
    displacement = rng.uniform(6e4, 9e4)
    wind = rng.uniform(0, 15)
    fouling_factor = 1 + (0 if ship_id == "SPOTLESS" else true_excess_power(day))
    power = speed**3 * displacement ** (2 / 3)
    return report(
        ship_id,
        day,
        speed_through_water=speed,
        displacement=displacement,
        me_avg_rpm=4 * speed,
        thrust=power / speed / 500 * (fouling_factor if ship_id == "FOUL HULL" else 1),
        me_fullspeed_consump_vlsfo=8e-6
        * power
        * fouling_factor
        * math.exp(0.001 * wind),
        **{
            "wind_scale": 3,
            "wind_speed": wind,
            "wind_direction": 0,
            "hours_full_speed": 24,
        },
    )


@pytest.fixture(scope="module")
def events(spark):
    schedule = [(day, "UWC+PP") for day in CLEANED_ON] + [(INSPECTED_ON, "UWI")]
    entries = [
        make_event(ship, day, kind)
        for ship in ("FOUL HULL", "ROUGH PROPELLER", "SPOTLESS")
        for day, kind in schedule
    ]
    return align_events(make_raw_table(spark, "maintenance_events", entries))


@pytest.fixture(scope="module")
def series(spark, events):
    rng = random.Random(5)
    days = [
        make_synthetic_day(ship, day, rng)
        for ship in ("FOUL HULL", "ROUGH PROPELLER", "SPOTLESS")
        for day in range(600)
    ]
    clean_df = build_clean_daily(
        make_raw_table(spark, "noon_reports", days),
        events,
        make_raw_table(spark, "ships", []),
    )
    return materialize(compute_daily_speed_loss(clean_df))


def test_recovers_true_loss_and_inspection_does_not_start_interval(series):
    for row in collect_rows(series.filter("ship_id = 'FOUL HULL'")):
        assert row["speed_loss_pct"] == pytest.approx(
            100 * true_excess_power(row["day"]) / 3, abs=1e-8
        )
        assert row["interval_no"] == row["day"] // 300


def test_ship_states_report_true_cause_and_recommendation(series):
    states = collect_by_key(compute_ship_states(series), "ship_id")
    assert states["FOUL HULL"]["primary_cause"] == "HULL_FOULING"
    assert states["ROUGH PROPELLER"]["primary_cause"] == "PROPELLER_ROUGHNESS"
    summaries = {
        ship: (state["status"], state["trend"], state["recommend_drydock"])
        for ship, state in states.items()
    }
    assert summaries["FOUL HULL"] == ("critical", "degrading", True)
    assert summaries["SPOTLESS"] == ("normal", "stable", False)
    assert states["FOUL HULL"]["rationale"].startswith(
        "current speed loss 8.0% >= 6.0% critical; fouling rate 3.1%"
    )


def test_daily_components_attribute_fuel_to_true_cause(series):
    components = collect_rows(
        compute_daily_components(series).join(
            series.select("ship_id", "day", "wind_speed"), ["ship_id", "day"]
        )
    )
    median_wind = dict(
        series.filter("is_reference")
        .groupBy("ship_id")
        .agg(F.median("wind_speed"))
        .collect()
    )
    for day in (row for row in components if true_excess_power(row["day"]) > 0.2):
        if day["ship_id"] == "SPOTLESS":
            assert day["hull_t"] + day["propeller_t"] == pytest.approx(0, abs=1e-8)
            continue
        true_cause_t = day["hull_t" if day["ship_id"] == "FOUL HULL" else "propeller_t"]
        fouling_t = day["hull_t"] + day["propeller_t"]
        assert true_cause_t > 0.95 * fouling_t
        clean_hull_foc = day["actual_foc"] - fouling_t
        wind_delta = day["wind_speed"] - median_wind[day["ship_id"]]
        assert fouling_t / clean_hull_foc == pytest.approx(
            true_excess_power(day["day"])
        )
        assert day["wind_t"] / (clean_hull_foc - day["base_foc"]) == pytest.approx(
            0.001 * wind_delta / math.log(clean_hull_foc / day["base_foc"])
        )


def test_components_are_plausible_and_reconcile_even_with_degenerate_curve(
    spark, data_dir
):
    components = collect_by_key(
        daily_fuel_components(spark, data_dir), "ship_id", "day"
    )
    expected_extra_foc = {
        (row["ship_id"], row["day"]): row["extra_foc"]
        for row in run_duckdb_statement(data_dir, "clean_hull_extra_fuel").to_pylist()
    }
    assert components.keys() == expected_extra_foc.keys()
    for key, day in components.items():
        assert sum(day[f"{cause}_t"] for cause in CAUSES) == pytest.approx(
            day["extra_t"], abs=1e-8
        )
        assert day["base_foc"] + day["extra_t"] == pytest.approx(day["actual_foc"])
        fouling = day["hull_t"], day["propeller_t"], day["other_fouling_t"]
        assert min(fouling) >= 0 and sum(fouling) == pytest.approx(
            expected_extra_foc[key], abs=1e-6
        )
        assert abs(day["wind_t"]) < 0.6 * day["base_foc"]
    # V27 has a degenerate curve: fitted fuel consumption drops 150-fold per metre of sea height.
    degenerate_days = [
        day for (ship_id, _), day in components.items() if ship_id == "V27"
    ]
    assert len(degenerate_days) > 100 and not any(
        day["is_curve_sound"] for day in degenerate_days
    )
    actual_foc = [day["actual_foc"] for day in degenerate_days]
    assert all(
        min(actual_foc) < day["base_foc"] < max(actual_foc) for day in degenerate_days
    )
    assert sum(
        0.5 < day["base_foc"] / day["actual_foc"] < 2 for day in components.values()
    ) > 0.99 * len(components)
