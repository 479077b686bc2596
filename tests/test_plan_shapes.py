"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from keelson.agreement import statistics
from keelson.agreement.comparisons import compare_checks
from keelson.cli import available_queries
from keelson.sources.tables import read_table

QUERIES = available_queries()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Yield a function that returns a query's physical plan as if no table were small enough to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }

    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    for key, value in settings.items():
        spark.conf.set(key, value)
    yield explain
    for key in settings:
        spark.conf.unset(key)


def test_scan_prunes_unused_columns(plan_of):
    (schema,) = re.findall(r"ReadSchema: (.*)", plan_of("sea_temp_impute"))
    assert "sea_water_temp" in schema and "thrust" not in schema


def test_unused_cleaning_steps_are_pruned(plan_of):
    plan = plan_of("rpm_bin_fouling_correlation")
    assert not any(
        term in plan for term in ("ships.parquet", "displacement", "sea_water_temp")
    )


def test_no_shuffle_between_days_since_maintenance_and_fleet_summary(plan_of):
    after_last_shuffle, before_last_shuffle = plan_of("fleet_summary").split(
        "Exchange", 1
    )
    assert (
        "Window" in after_last_shuffle
        and "Python" not in after_last_shuffle + before_last_shuffle
    )
    assert "Union" in before_last_shuffle.splitlines()[1]


@pytest.mark.parametrize(
    "name",
    ["fleet_summary", "derived_series", "training_rows", "speed_loss_cross_check"],
)
def test_reports_are_scanned_once(plan_of, name):
    assert len(re.findall(r"ReadSchema: struct<report_id", plan_of(name))) == 1


@pytest.mark.parametrize(
    "statistic", [statistics.gap_outliers, statistics.agreement_report]
)
def test_fuel_checks_are_scanned_once(spark, small_dir, statistic):
    checks_df = read_table(spark, small_dir, "fuel_checks")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert statistic(
        compare_checks(checks_df.mapInArrow(count_rows, checks_df.schema))
    ).collect()
    assert rows_read.value == checks_df.count()


def test_tolerance_replay_stays_in_the_jvm(plan_of):
    assert not re.search("Python|Arrow", plan_of("adaptive_tolerance_replay"))


@pytest.mark.parametrize(
    "name", ["bland_altman", "gap_outliers", "agreement_report", "event_resets"]
)
def test_per_ship_joins_are_salted(plan_of, name):
    assert re.search(r"Left keys .*_salt", plan_of(name))


@pytest.mark.parametrize(
    "name", ["fleet_summary", "event_recovery", "holdout_windows", "scenario_parse"]
)
def test_no_nested_loop_joins_or_row_at_a_time_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )
