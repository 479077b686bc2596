"""Test the adaptive tolerance against a sequential reference implementation."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from keelson.plans.agreement import adaptive_tolerance_replay
from tests.support import assert_same_rows, run_duckdb_statement, read_raw_rows


def expected_tolerance(agreement_history: list[bool], ship: dict) -> float:
    tolerance = Decimal(
        {"container": "1.5", "tanker": "2.5"}.get(
            (ship.get("vessel_class") or "").lower(), "2"
        )
    )
    if len(agreement_history) >= 10 and all(agreement_history[-10:]):
        tolerance *= Decimal("0.8")
    if len(agreement_history) >= 10 and sum(agreement_history[-10:]) < 7:
        tolerance *= Decimal("1.3")
    if (ship.get("age_years") or 0) > 15:
        tolerance *= Decimal("1.2")
    return float(tolerance.quantize(Decimal("0.1"), ROUND_HALF_UP))


@pytest.mark.usefixtures("many_partitions")
def test_tolerance_adapts_to_previous_check_results(spark, data_dir):
    ships = {ship["ship_id"]: ship for ship in read_raw_rows(data_dir, "ships")}
    timestamps = {
        check["check_id"]: check["checked_at"]
        for check in read_raw_rows(data_dir, "fuel_checks")
    }
    checks = (
        run_duckdb_statement(data_dir, "check_comparisons")
        .select(["check_id", "ship_id", "gap_pct"])
        .to_pylist()
    )
    history_by_ship = defaultdict(list)
    for check in sorted(
        checks, key=lambda check: (timestamps[check["check_id"]], check["check_id"])
    ):
        check["applied_tolerance_pct"] = expected_tolerance(
            history_by_ship[check["ship_id"]], ships.get(check["ship_id"], {})
        )
        check["agree"] = abs(check["gap_pct"]) <= check["applied_tolerance_pct"]
        history_by_ship[check["ship_id"]].append(check["agree"])
    assert_same_rows(adaptive_tolerance_replay(spark, data_dir), checks)
