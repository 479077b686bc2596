"""Test reference days, anchors, curves, cards and advice against hand-computed values for small synthetic datasets."""

from datetime import datetime, timedelta

import pytest

from keelson.maintenance.events import align_events
from keelson.overview import advice, cards, curves, fallbacks
from keelson.overview.cross_check import compare_sources
from keelson.speed_loss import rpm_bins
from keelson.speed_loss.clean_hull import mark_reference_days
from keelson.speed_loss.series import with_anchors
from tests.support import (
    collect_column,
    make_event,
    make_df,
    collect_by_key,
    make_raw_table,
    collect_rows,
)

DAYS = (
    "ship_id string, day int, ship_type string, steady boolean, days_since_hull int, days_since_prop int, "
    "interval_no int, segment_start int, foc_eq24 double, v3d23 double, log_v3d23 double, speed_through_water double, "
    "displacement double, me_avg_rpm double, residual double, speed_loss_pct double, smooth_pct double, loss_pct double"
)
DEFAULT_DAY = {
    **{
        "ship_type": "W1",
        "steady": True,
        "interval_no": 0,
        "segment_start": 0,
        "foc_eq24": 50,
    },
    **{
        "v3d23": 1e9,
        "log_v3d23": 20,
        "speed_through_water": 14,
        "displacement": 80_000,
    },
}
CARD_SCHEMA = (
    "ship_id string, current_pct double, threshold_pct double, trend_pct array<double>, clean_count int, "
    "days_clean int, penalty_t_per_day double, recommend_drydock boolean, rationale string"
)


def make_ship_rows(ship_id: str, **columns) -> list[dict]:
    """Build a ship's rows from equal-length column values; `day` defaults to the zero-based row index."""
    rows = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return [
        {"ship_id": ship_id, "day": day, **DEFAULT_DAY, **row}
        for day, row in enumerate(rows)
    ]


def make_events_df(spark, *entries: tuple):
    return align_events(
        make_raw_table(
            spark, "maintenance_events", [make_event(*entry) for entry in entries]
        )
    )


def test_reference_day_selection_rules(spark):
    days = (
        make_ship_rows("20 CLEAN", days_since_hull=range(26, 76))
        + make_ship_rows("19 CLEAN", days_since_hull=range(27, 108))
        + make_ship_rows("THIN QUARTER", days_since_hull=range(100, 175))
        + make_ship_rows("NO CLOCK", days_since_hull=[None] * 30)
        + make_ship_rows("SHORT", days_since_hull=range(3))
    )
    reference_df = mark_reference_days(make_df(spark, DAYS, days)).filter(
        "is_reference"
    )
    assert sorted(
        reference_df.groupBy("ship_id", "rule_used", "n_ref_days").max("day").collect()
    ) == [
        ("19 CLEAN", "lowest_quartile", 21, 20),
        ("20 CLEAN", "clean_window", 20, 19),
        ("NO CLOCK", "earliest", 20, 19),
        ("SHORT", "earliest", 3, 2),
        ("THIN QUARTER", "earliest", 25, 24),
    ]


def test_anchor_selection_rules(spark):
    days = make_ship_rows(
        "A",
        interval_no=[0] * 6 + [1] * 17 + [2] * 4,
        days_since_hull=[*range(41, 47), *range(42, 59), *range(4)],
        residual=range(27),
    )
    anchors_df = (
        with_anchors(make_df(spark, DAYS, days))
        .select("interval_no", "anchor_rule", "anchor")
        .distinct()
    )
    assert sorted(anchors_df.collect()) == [
        (0, "clean_window", 2),
        (1, "first_days", 13),
        (2, "whole_ship", 13),
    ]


def test_smoothing_uses_upper_median_and_resets_at_propeller_polish(spark):
    losses = [-5, 1, 2, 3, *[9] * 7, 40, *[9] * 8]
    days = make_ship_rows(
        "A", speed_loss_pct=losses, days_since_prop=[None] * 4 + [*range(16)]
    ) + make_ship_rows("19", speed_loss_pct=[1] * 19)
    points_df = curves.build_display_points(make_df(spark, DAYS, days))
    assert sorted(
        points_df.select("day", "segment_start", "raw_pct", "smooth_pct").collect()
    ) == [
        *[(day, 0, day, 2) for day in range(4)],
        *[(day, 4, losses[day], 9) for day in range(4, 20)],
    ]


def test_trend_lines_gap_filling_and_lookback_stats(spark):
    segments = {
        "day": [0, 2, 4, 1810, 1812, 1825],
        "segment_start": [0, 0, 0, 9, 9, 1820],
    }
    points_df = make_df(
        spark, DAYS, make_ship_rows("A", **segments, smooth_pct=[0, 0, 6, 1, 2, 7])
    )
    assert curves.fit_trend_lines(points_df).collect() == [("A", 0, 3, 0, 4, 1.5, 0, 5)]
    loss_by_day = dict(
        curves.fill_daily_gaps(points_df).select("day", "loss_pct").collect()
    )
    assert loss_by_day == {0: 0, 1: 0, 2: 0, 3: 3, 4: 6, 1810: 1, 1811: 1.5, 1812: 2}
    events_df = make_events_df(
        spark, ("A", 9, "DD"), ("A", 1815, "UWI"), ("A", 1820, "PP")
    )
    stats = {
        row[1]: row[2:]
        for row in curves.compute_lookback_stats(points_df, events_df).collect()
    }
    assert (stats["2w"], stats["3m"], stats["all"]) == ((2, 1, 2), (3, 1, 2), (6, 2, 6))


def test_comparable_days_filter_applies_only_if_twenty_rows_remain(spark):
    days = (
        make_ship_rows(
            "TIE", speed_through_water=[11.5] * 19 + [13.5, 13.6, 8] + [16] * 19
        )
        + make_ship_rows(
            "LOAD", displacement=[60_000] * 11 + [80_000] * 9 + [100_000, 100_001]
        )
        + make_ship_rows("WIDE", speed_through_water=[12] * 19 + [18])
        + make_ship_rows("FEW", speed_through_water=[12] * 19)
    )
    counts_df = (
        fallbacks.filter_comparable_days(make_df(spark, DAYS, days))
        .groupBy("ship_id", "modal_speed", "narrowed")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        ("LOAD", 14, True, 21),
        ("TIE", 12, True, 20),
        ("WIDE", 12, False, 20),
    ]


def test_fallback_cards_use_reported_loss_given_twenty_days_else_derived_loss(spark):
    # The baseline is the mean of the two lowest values in the first five days (50 t), so 55 t is a 10% loss.
    fuel = [49, 51, 60, 60, 60, 40, *[55] * 14]
    clean_df = make_df(
        spark,
        DAYS,
        make_ship_rows("FUEL", foc_eq24=fuel)
        + make_ship_rows("MONITOR", foc_eq24=fuel, ship_type=["W2"] * 20),
    )
    derived_df = fallbacks.compute_derived_points(clean_df).filter("ship_id = 'FUEL'")
    assert collect_column(derived_df, "raw_pct", "day")[:7] == pytest.approx(
        [0, 2, 20, 20, 20, 0, 10]
    )
    readings = [
        {
            "ship_id": ship_id,
            "read_at": datetime(2021, 1, 1) + timedelta(days=day),
            "reported_loss_pct": float(day),
        }
        for ship_id, n_days in (("FUEL", 19), ("MONITOR", 20))
        for day in range(n_days)
    ]
    tables = (
        make_raw_table(spark, "loss_readings", readings),
        make_events_df(spark),
        make_raw_table(spark, "ships", []),
    )
    cards_by_ship = collect_by_key(cards.fallback_cards(clean_df, *tables), "ship_id")
    columns = ("source", "current_pct", "threshold_pct", "days_clean")
    assert [cards_by_ship["FUEL"][name] for name in columns] == [
        "derived",
        pytest.approx(10),
        8,
        19,
    ]
    assert [cards_by_ship["MONITOR"][name] for name in columns] == [
        "daily-pct",
        12,
        7,
        19,
    ]
    assert cards_by_ship["FUEL"]["fleet_mode"] == "mixed"


def test_modelled_card_trend_and_metrics(spark):
    series_df = make_df(
        spark,
        DAYS,
        make_ship_rows("A", speed_loss_pct=range(47), days_since_hull=range(100, 147)),
    )
    events_df = make_events_df(
        spark,
        ("A", -100, "DD"),
        ("A", -200, "UWC"),
        ("A", -300, "PP"),
        ("A", -5, "UWI"),
    )
    (card,) = collect_rows(
        cards.build_modelled_cards(
            series_df, events_df, make_raw_table(spark, "ships", [])
        )
    )
    assert card["trend_pct"] == [2, 3, *range(4, 44, 2), 44, 45]
    metrics = [
        card[name]
        for name in (
            "current_pct",
            "days_clean",
            "clean_count",
            "penalty_t_per_day",
            "threshold_pct",
        )
    ]
    assert metrics == pytest.approx([45, 146, 2, 24.75, 6])


def test_advice_at_status_boundaries(spark):
    def make_card(
        ship_id: str,
        loss_pct: float,
        increase_pct: float,
        n_cleanings: int,
        drydock: bool | None = None,
    ) -> tuple:
        return (
            ship_id,
            loss_pct,
            8,
            [0] * 23 + [increase_pct],
            n_cleanings,
            10,
            1,
            drydock,
            None,
        )

    rows = [
        make_card("AT", 8, 0, 2),
        make_card("WORN", 9, 0, 3),
        make_card("SOUND", 9, 0, 4, False),
        make_card("HALF", 4, 9, 0),
        make_card("LOW", 3.99, -1, 1),
    ]
    assert sorted(
        advice.build_ship_advice(make_df(spark, CARD_SCHEMA, rows)).collect()
    ) == [
        ("AT", "crit", 0, False, "schedule_cleaning", 4),
        ("HALF", "watch", 80, False, "watch", 7),
        ("LOW", "good", 365, False, "none", 5.5),
        ("SOUND", "crit", 0, False, "schedule_cleaning", 2),
        ("WORN", "crit", 0, True, "evaluate_drydock", 2.5),
    ]
    totals = advice.aggregate_by_status(make_df(spark, CARD_SCHEMA, rows[:2])).collect()
    assert totals == [
        ("crit", 2, 8.5, 2),
        ("watch", 0, None, 0),
        ("good", 0, None, 0),
        ("all", 2, 8.5, 2),
    ]


def test_speed_loss_uses_nearest_rpm_bin_and_lower_bin_on_tie(spark):
    days = make_ship_rows(
        "A",
        day=[0, 1, 30, 31, 32],
        days_since_hull=[0, 1, 30, 31, 32],
        me_avg_rpm=[60, 63.9, 68, 64, 90],
        speed_through_water=[15, 17, 20, 12, 19],
        foc_eq24=[50, 52, 1, 1, 1],
    )
    losses_df = rpm_bins.compute_speed_loss_at_equal_rpm(
        make_df(spark, DAYS, days)
    ).select("day", "reference_bin", "loss_kn", "loss_pct")
    assert sorted(losses_df.collect()) == [
        (0, 15, 1, 6.25),
        (1, 15, -1, -6.25),
        (30, 17, 0, 0),
        (31, 15, 4, 25),
        (32, 17, 1, 5),
    ]
    assert sorted(
        rpm_bins.compute_fouling_correlation(make_df(spark, DAYS, days)).collect()
    )[:2] == [("A", 15, 2, 51, 1), ("A", 16, 1, 1, None)]


def test_cross_check_uses_separate_threshold_per_source(spark):
    modelled_df, reported_df = (
        make_df(spark, DAYS, make_ship_rows("A", **values))
        for values in ({"smooth_pct": [1, 6, 9]}, {"loss_pct": [2, 7]})
    )
    comparison_df = compare_sources(
        modelled_df,
        reported_df,
        modelled_df.limit(0),
        make_raw_table(spark, "ships", []),
    )
    assert sorted(comparison_df.collect()) == [
        ("A", "daily-pct", 2, 3.5, 4.5, 1, 1, 0.5),
        ("A", "derived", 0, *[None] * 5),
    ]
