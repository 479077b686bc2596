"""Test batch and streaming alert decisions against a sequential reference implementation."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from keelson.alerts.decisions import decide_alerts
from keelson.alerts.feed import build_feed, filter_alert_candidates, sequence_feed
from keelson.alerts.messages import build_alert_details, open_alerts
from keelson.alerts.readings import LEVELS, AlertPolicy
from keelson.alerts.thinning import prune_candidates
from keelson.cli import main
from keelson.functions.calendar import DAY_ZERO
from keelson.maintenance.events import align_events
from keelson.plans.alerts import alert_decisions, alert_messages, alert_worklist_job
from tests.support import (
    NOON,
    assert_same_rows,
    collect_column,
    make_event,
    make_raw_table,
    collect_rows,
    run_duckdb_statement,
    read_raw_rows,
)


def reference_alert_decisions(
    readings: list[dict], order_by: str = "read_at", policy: AlertPolicy = AlertPolicy()
) -> list[dict]:
    readings_by_id = {
        r["reading_id"]: r for r in readings if r["reported_loss_pct"] is not None
    }
    previous = {}
    sent = defaultdict(list)
    decisions = []
    for reading in sorted(
        readings_by_id.values(), key=lambda r: (r[order_by], r["reading_id"])
    ):
        ship_id, time, loss = (
            reading["ship_id"],
            reading["read_at"],
            reading["reported_loss_pct"],
        )
        latest_time, previous_level = previous.get(ship_id, (time, 0))
        if time < latest_time or not math.isfinite(loss):
            continue
        level = (loss >= policy.warning_pct) + (loss >= policy.critical_pct)
        is_in_window = any(
            sent_level == level and time - sent_at < policy.resend_after
            for sent_at, sent_level in sent[ship_id]
        )
        outcomes = {
            "quiet": level == 0,
            "fell": level < previous_level,
            "repeat": level == previous_level and is_in_window,
            "capped": sum(sent_at.date() == time.date() for sent_at, _ in sent[ship_id])
            >= policy.daily_cap,
        }
        decision = next((name for name, applies in outcomes.items() if applies), "sent")
        if decision == "sent":
            sent[ship_id].append((time, level))
        previous[ship_id] = time, level
        levels = {
            "alert_level": LEVELS[level],
            "previous_level": LEVELS[previous_level],
        }
        decisions.append(
            {
                "reading_id": reading["reading_id"],
                "ship_id": ship_id,
                **levels,
                "decision": decision,
            }
        )
    return decisions


def get_sent_ids(decisions: list[dict]) -> list[int]:
    return sorted(row["reading_id"] for row in decisions if row["decision"] == "sent")


def make_readings(
    *hours_and_losses: tuple[float, float], ship_id: str = "A"
) -> list[dict]:
    """Build readings whose arrival order matches the argument order."""
    return [
        {
            "reading_id": index,
            "ship_id": ship_id,
            "read_at": NOON + timedelta(hours=hours),
            "received_at": NOON + timedelta(days=99, seconds=index),
            "reported_loss_pct": float(loss),
        }
        for index, (hours, loss) in enumerate(hours_and_losses)
    ]


def make_hot_key_readings(change_rate: float, n_readings: int = 6000) -> list[dict]:
    """Generate readings every few minutes for one ship, with duplicate timestamps and occasional long gaps."""
    rng = random.Random(n_readings)
    minutes, loss, points = 0, 9, []
    for _ in range(n_readings):
        minutes += (
            rng.randrange(3000)
            if rng.random() < 0.001
            else rng.choice([0, 1, 2, 5, 7, 13])
        )
        loss = rng.choice([1, 9, 13]) if rng.random() < change_rate else loss
        points.append((minutes / 60, loss))
    return make_readings(*points)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        (
            [(0, 9), (23.99, 9), (24, 9), (47, 9), (48, 9)],
            ["sent", "repeat", "sent", "repeat", "sent"],
        ),
        (
            [(0, 9), (1, 13), (2, 9), (3, 9), (4, 1), (5, 9)],
            ["sent", "sent", "fell", "repeat", "quiet", "sent"],
        ),
        (
            [(0, 9), (1, 1), (2, 9), (3, 1), (4, 9), (5, 13), (6, 13), (12, 13)],
            ["sent", "quiet", "sent", "quiet", "sent", "capped", "capped", "sent"],
        ),
    ],
    ids=[
        "only a sent alert opens a window",
        "rises pass and falls are silent",
        "the cap lifts at midnight",
    ],
)
def test_decisions_match_hand_computed_cases(spark, points, expected):
    decisions_df = decide_alerts(
        make_raw_table(spark, "loss_readings", make_readings(*points))
    )
    assert collect_column(decisions_df, "decision", "reading_id") == expected


@pytest.mark.usefixtures("many_partitions")
def test_sample_feed_decisions_match_reference(spark, data_dir):
    assert_same_rows(
        alert_decisions(spark, data_dir),
        reference_alert_decisions(read_raw_rows(data_dir, "loss_readings")),
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("change_rate", "policy"),
    [
        (0, AlertPolicy()),
        (0.005, AlertPolicy()),
        (0.3, AlertPolicy()),
        (0.005, AlertPolicy(5, 10, timedelta(hours=7), 4)),
        (0.002, AlertPolicy(resend_after=timedelta(hours=60), daily_cap=1)),
        (0.01, AlertPolicy(resend_after=timedelta(0))),
    ],
)
def test_hot_key_pruning_preserves_decisions(spark, change_rate, policy):
    readings = make_hot_key_readings(change_rate)
    decisions_df = decide_alerts(
        make_raw_table(spark, "loss_readings", readings), policy, readings_at_once=80
    )
    assert_same_rows(decisions_df, reference_alert_decisions(readings, policy=policy))


def test_hot_key_pruning_removes_most_candidates(spark):
    feed_df = build_feed(
        make_raw_table(spark, "loss_readings", make_hot_key_readings(0.005)),
        AlertPolicy(),
    )
    candidates_df = filter_alert_candidates(
        sequence_feed(feed_df, ["time", "reading_id"]), AlertPolicy()
    )
    assert (
        prune_candidates(candidates_df, AlertPolicy(), 1000).count()
        < candidates_df.count() / 10
    )


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_with_tied_timestamps_spans_partitions_and_matches_reference(
    spark, monkeypatch
):
    readings = make_readings(
        *[(24 * (index // 400), 9 if index < 2900 else 13) for index in range(4000)]
    )
    readings_df = make_raw_table(spark, "loss_readings", readings)
    pruning_inputs = []
    original_map_in_arrow = type(readings_df).mapInArrow
    monkeypatch.setattr(
        type(readings_df),
        "mapInArrow",
        lambda df, *args: pruning_inputs.append(df) or original_map_in_arrow(df, *args),
    )
    assert_same_rows(decide_alerts(readings_df), reference_alert_decisions(readings))
    assert (
        max(
            collect_column(
                pruning_inputs[0].groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < len(readings) / 4
    )


def test_policy_file_overrides_default_policy(spark, small_dir, tmp_path):
    (tmp_path / "policy.json").write_text(
        '{"warning_pct": 2, "resend_after_hours": 72}'
    )
    options = [
        "--policy",
        str(tmp_path / "policy.json"),
        "--save",
        str(tmp_path / "rows"),
    ]
    assert main(["run", "alert_decisions", small_dir, *options]) == 0
    policy = AlertPolicy(warning_pct=2, resend_after=timedelta(days=3))
    expected = reference_alert_decisions(
        read_raw_rows(small_dir, "loss_readings"), policy=policy
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "rows")), expected)


def to_worklist_row(reading: dict, trigger_reading: dict, events: list[dict]) -> dict:
    day = (reading["read_at"].date() - DAY_ZERO).days
    past_events = [
        event
        for event in events
        if event["ship_id"] == reading["ship_id"] and event["event_day"] <= day
    ]
    days_since_cleanings = [
        day - event["event_day"]
        for event in past_events
        if event["event_type"] in ("DD", "UWC", "UWC+PP")
    ]
    latest_finding = max(
        (e for e in past_events if e["fouling_types"]),
        key=lambda e: (e["event_day"], e["event_id"]),
        default={},
    )
    n_cleanings = sum(
        event["event_type"] in ("UWC", "PP", "UWC+PP", "UWI+PP")
        for event in past_events
    )
    return {
        **{
            name: reading[name]
            for name in ("ship_id", "alert_level", "reported_loss_pct")
        },
        "triggered_at": trigger_reading["read_at"].strftime("%Y-%m-%dT%H:%M:%SZ"),
        "days_since_cleaning": min(days_since_cleanings, default=None),
        "found_day": latest_finding.get("event_day"),
        **{
            name: latest_finding.get(name)
            for name in ("fouling_types", "fouling_severity")
        },
        "action": "evaluate_drydock" if n_cleanings >= 3 else "schedule_cleaning",
    }


@pytest.fixture(scope="module")
def sample(data_dir) -> tuple[list[dict], list[dict]]:
    readings = {
        reading["reading_id"]: reading
        for reading in read_raw_rows(data_dir, "loss_readings")
    }
    decisions = [
        readings[row["reading_id"]] | row
        for row in reference_alert_decisions(list(readings.values()))
    ]
    return decisions, run_duckdb_statement(data_dir, "maintenance_align").to_pylist()


def test_messages_use_maintenance_history_as_of_alert_day(spark, data_dir, sample):
    decisions, events = sample
    expected = [
        {"reading_id": row["reading_id"], **to_worklist_row(row, row, events)}
        for row in decisions
        if row["decision"] == "sent"
    ]
    assert_same_rows(alert_messages(spark, data_dir).drop("message", "day"), expected)


def test_inspection_after_polish_is_latest_finding(spark):
    today = (NOON.date() - DAY_ZERO).days
    entries = [
        (-90, "UWC", None),
        (-60, "PP", "algae"),
        (-30, "UWI", "barnacle, slime"),
        (-9, "UWI", None),
        (2, "PP", "algae"),
    ]
    events = [
        make_event("A", today + offset, event_type, hull_fouling_type=fouling)
        for offset, event_type, fouling in entries
    ]
    events_df = align_events(make_raw_table(spark, "maintenance_events", events))
    readings_df = make_raw_table(
        spark,
        "loss_readings",
        make_readings((-2, 13), (-1, 1), (0.0001, 12), (24, 12.55)),
    )
    (message,) = collect_rows(
        build_alert_details(readings_df, events_df)
        .filter("reading_id = 2")
        .drop("reading_id", "day")
    )
    assert message == {
        "ship_id": "A",
        "alert_level": "critical",
        "reported_loss_pct": 12,
        "triggered_at": "2024-03-09T12:00:00Z",
        "days_since_cleaning": 90,
        "found_day": today - 30,
        "fouling_types": ["barnacle", "slime"],
        "fouling_severity": 4,
        "action": "schedule_cleaning",
        "message": "Ship A is at critical level with a speed loss of 12.0%, triggered at 2024-03-09T12:00:00Z. "
        "Schedule an underwater cleaning.",
    }
    updated_fields = {
        "reported_loss_pct": 12.55,
        "days_since_cleaning": 91,
        "message": message["message"].replace("12.0%", "12.6%"),
    }
    assert collect_rows(open_alerts(readings_df, events_df)) == [
        message | updated_fields
    ]


def test_worklist_contains_open_alerts_and_is_overwritten_by_empty_result(
    spark, data_dir, sample, store
):
    decisions, events = sample
    latest = {row["ship_id"]: row for row in decisions}
    run_starts = {
        row["ship_id"]: row
        for row in decisions
        if row["alert_level"] != row["previous_level"]
    }
    expected = [
        to_worklist_row(row, run_starts[ship_id], events)
        for ship_id, row in latest.items()
        if row["alert_level"] != "normal"
    ]
    assert_same_rows(
        alert_worklist_job(spark, data_dir, store.folder.path).drop("message"), expected
    )
    assert (
        collect_column(store.read("open_alerts_header"), "n_alerts")
        == [len(expected)]
        != [0]
    )
    assert alert_worklist_job(
        spark, data_dir, store.folder.path, AlertPolicy(1e9, 1e9)
    ).isEmpty()
    assert store.read("open_alerts_header").drop("generated_at").collect() == [
        (0, 1e9, 1e9)
    ]


@pytest.mark.parametrize(
    "settings",
    [{"warning_pct": 13}, {"daily_cap": -1}, {"resend_after": timedelta(hours=-1)}],
)
def test_rejects_invalid_policies(settings):
    with pytest.raises(ValueError):
        AlertPolicy(**settings)
