"""Test agreement statistics against hand-computed values for small sets of synthetic fuel checks."""

import pytest

from keelson.agreement import statistics
from tests.support import make_df, collect_by_key, collect_rows

COMPARISON_SCHEMA = "check_id long, ship_id string, system_foc double, manual_foc double, gap_pct double"


def checks(spark, **pairs_by_ship: list[tuple[float, float]]):
    rows = [
        (ship, system, manual)
        for ship, pairs in pairs_by_ship.items()
        for system, manual in pairs
    ]
    return make_df(
        spark,
        COMPARISON_SCHEMA,
        [(i, *row, 100 * (row[2] - row[1]) / row[1]) for i, row in enumerate(rows)],
    )


def make_pairs_from_gaps(*gaps: float) -> list[tuple[float, float]]:
    return [(100, 100 + gap) for gap in gaps]


def test_limits_of_agreement_require_three_checks(spark):
    rows = collect_rows(
        statistics.bland_altman(
            checks(
                spark,
                A=make_pairs_from_gaps(-1, -2, -3),
                FEW=make_pairs_from_gaps(1, 2),
            )
        )
    )
    assert sorted((row["difference"], row["pair_mean"]) for row in rows) == [
        (1, 99.5),
        (2, 99),
        (3, 98.5),
    ]
    limits = [
        rows[0][name] for name in ("mean_diff", "sd_diff", "lower_limit", "upper_limit")
    ]
    assert limits == pytest.approx([2, 1, 0.04, 3.96])


def test_confidence_interval_narrows_above_thirty_checks(spark):
    alternating_gaps = [1, -1] * 15
    checks_df = checks(
        spark,
        N30=make_pairs_from_gaps(*alternating_gaps),
        N31=make_pairs_from_gaps(*alternating_gaps, 0),
        N2=make_pairs_from_gaps(1, 3),
        N1=make_pairs_from_gaps(1),
    )
    margins = {
        ship: row["margin"]
        for ship, row in collect_by_key(
            statistics.compute_gap_confidence_intervals(checks_df), "ship_id"
        ).items()
    }
    assert margins == pytest.approx(
        {"N30": 0.420043, "N31": 0.352026, "N2": 2.262}, abs=1e-6
    )


def test_regression_with_zero_and_nonzero_variance(spark):
    checks_df = checks(
        spark,
        LINE=[(1, 1), (2, 3), (3, 2)],
        FLAT=[(1, 5), (2, 5)],
        UPRIGHT=[(4, 1), (4, 2)],
    )
    fits = {row[0]: row[2:] for row in statistics.fit_regressions(checks_df).collect()}
    assert fits["LINE"] == pytest.approx((0.5, 0.5, 1, 0.25))
    assert (fits["FLAT"], fits["UPRIGHT"]) == ((0, 0, 5, None), (0, None, None, None))


def test_outliers_are_strictly_outside_iqr_fences(spark):
    # With eight sorted gaps, Q1 and Q3 are the third and seventh values (0 and 4), so the IQR fences are -6 and 10.
    checks_df = checks(
        spark,
        ON=make_pairs_from_gaps(-6, 0, 0, 1, 2, 3, 4, 10),
        BEYOND=make_pairs_from_gaps(-7, 0, 0, 1, 2, 3, 4, 11),
        TIES=make_pairs_from_gaps(1, 1, 1, 1, 2),
        FEW=make_pairs_from_gaps(0, 0, 99),
    )
    outliers = statistics.gap_outliers(checks_df).drop("check_id").collect()
    assert sorted(outliers) == [
        ("BEYOND", -7, 0, 4, "low"),
        ("BEYOND", 11, 0, 4, "high"),
        ("TIES", 2, 1, 1, "high"),
    ]


def test_fleet_row_includes_ships_below_minimum_check_count(spark):
    report = collect_by_key(
        statistics.agreement_report(
            checks(
                spark, A=make_pairs_from_gaps(-2, 0, 2, 4), B=make_pairs_from_gaps(46)
            )
        ),
        "scope",
        "ship_id",
    )
    columns = (
        "n_checks",
        "agreement_rate",
        "mean_gap_pct",
        "manual_max",
        "within_limits_rate",
        "n_outliers",
    )
    metrics = {key: tuple(row[name] for name in columns) for key, row in report.items()}
    assert metrics == {
        ("ship", "A"): (4, 0.75, 1, 104, 1, 0),
        ("fleet", "ALL"): (5, 0.6, 10, 146, 1, 1),
    }
    assert statistics.agreement_report(
        checks(spark, A=make_pairs_from_gaps(1, 2))
    ).isEmpty()
