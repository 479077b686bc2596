"""Tests that cleaning shuffles report columns once and keeps the same report per day as deduplicating first."""

import pytest
from pyspark.sql import functions as F

from keelson.cleaning.daily import CORE_COLUMNS, build_clean_daily
from keelson.cleaning.reports import parse_candidate_reports
from keelson.maintenance.events import align_events
from keelson.operators.joins import asof_join
from tests.support import assert_same_rows, make_df, make_raw_table, report


@pytest.fixture
def no_log(spark) -> dict:
    return {
        "events": align_events(make_raw_table(spark, "maintenance_events", [])),
        "ships": make_raw_table(spark, "ships", []),
    }


def test_used_columns_are_shuffled_once_and_unused_columns_are_pruned(
    spark, no_log, tmp_path, capsys
):
    make_raw_table(spark, "noon_reports", [report("A", 1)]).write.parquet(
        str(tmp_path / "reports")
    )
    clean_df = build_clean_daily(
        spark.read.parquet(str(tmp_path / "reports")), n_reports=1, **no_log
    )
    clean_df.select("water_depth", "displacement", "days_since_hull").explain(
        "formatted"
    )
    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [
        node for node in plan_nodes if node.partition("\n")[0].endswith(") Exchange")
    ]
    assert sum("water_depth" in node or "_packed" in node for node in shuffles) == 1
    assert not any("thrust" in node for node in plan_nodes)


def test_skewed_ship_is_deduplicated_early_without_changing_results(
    spark, no_log, tmp_path
):
    # Synthetic data: one ship has 30,000 reports over 50 days, and three others have two reports per day.
    column_exprs = {
        "report_id": "id",
        "ship_id": "if(id < 300, concat('S', id % 3), 'flood')",
        "noon_utc": "string(id % 50)",
        "displacement": "if(id % 7 = 0 OR id < 300 AND id % 3 = 0, NULL, string(5000 + id))",
        "cargo_on_board": "string(id % 11)",
        "sea_water_temp": "string(nullif(id % 4, 0))",
        "me_fullspeed_consump_vlsfo": "if(id % 199 = 0, 'PREDICT', '30')",
    }
    copies_df = spark.range(0, 30_300, 1, 2).crossJoin(
        F.broadcast(make_raw_table(spark, "noon_reports", [report("A", 1)]))
    )
    copies_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).write.parquet(str(tmp_path / "reports"))
    reports_df = spark.read.parquet(str(tmp_path / "reports"))
    candidate_counts = dict(
        parse_candidate_reports(reports_df).groupBy("ship_id").count().collect()
    )
    assert candidate_counts == {"S0": 100, "S1": 100, "S2": 100, "flood": 50}
    default_df, early_dedup_df = (
        build_clean_daily(reports_df, n_reports=30_300, **no_log, **kwargs)
        for kwargs in ({}, {"needed": CORE_COLUMNS})
    )
    assert_same_rows(default_df, early_dedup_df, tolerance=0)


def test_asof_join_can_keep_first_row_per_key_and_time(spark):
    left_df = make_df(
        spark,
        "k string, t int, rank int",
        [("a", 1, 2), ("a", 1, 1), ("a", 2, 5), ("b", 2, 7), ("b", 2, 7)],
    )
    right_df = make_df(spark, "k string, t int, v string", [("a", 2, "x")])
    joined_df = asof_join(left_df, right_df, ["k"], "t", first_by=["rank"])
    assert sorted(joined_df.collect()) == [
        ("a", 1, 1, None),
        ("a", 2, 5, "x"),
        ("b", 2, 7, None),
    ]
