"""Tests for the shuffle and write costs of report processing."""

from keelson.cleaning.daily import build_clean_daily
from keelson.cleaning.reports import count_duplicates
from keelson.maintenance.events import align_events
from keelson.plans.cleaning import noon_parse
from keelson.streaming import reports
from tests.support import make_raw_table, report


def make_empty_events_and_ships(spark) -> dict:
    return {
        "events": align_events(make_raw_table(spark, "maintenance_events", [])),
        "ships": make_raw_table(spark, "ships", []),
    }


def test_clean_daily_partitions_match_hash_buckets(spark):
    reports_df = make_raw_table(
        spark, "noon_reports", [report(f"S{ship}", 1) for ship in range(30)]
    )
    clean_df = build_clean_daily(
        reports_df, n_reports=30, partitions=3, **make_empty_events_and_ships(spark)
    )
    rows = clean_df.selectExpr(
        "spark_partition_id()", "pmod(hash(ship_id), 3)", "*"
    ).collect()
    assert {row[:2] for row in rows} == {(0, 0), (1, 1), (2, 2)}


def test_report_parsing_does_not_sort_before_shuffle(spark, tmp_path, capsys):
    make_raw_table(spark, "noon_reports", [report("A", 1)]).write.parquet(
        str(tmp_path / "noon_reports.parquet")
    )
    noon_parse(spark, str(tmp_path)).explain()
    assert "Sort" not in capsys.readouterr().out.split("Exchange")[-1]


def test_versions_are_counted_without_shuffling_measurement_columns(spark, capsys):
    # These synthetic values would collide under naive concatenation.
    speeds = [("1|2", "3"), ("1", "2|3"), (None, ""), ("", None), ("~", ""), ("~", "")]
    rows = [
        report("A", 1, avg_speed=avg_speed, speed_through_water=water_speed)
        for avg_speed, water_speed in speeds
    ]
    counts_df = count_duplicates(make_raw_table(spark, "noon_reports", rows))
    counts_df.explain()
    assert not any(
        "avg_speed" in line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange" in line
    )
    assert counts_df.select("n_reports", "n_versions").collect() == [(6, 5)]
