"""Queries and jobs that compare manual fuel checks with system values."""

from pyspark.sql import DataFrame, SparkSession

from keelson.agreement import statistics, tolerance
from keelson.agreement.comparisons import (
    COMPARISON_LOG,
    compare_checks,
    import_pasted_batches,
)
from keelson.plans.fleet import Fleet
from keelson.sources.store import Store


def check_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manual fuel value with the system value and the baseline for its speed."""
    metric_cols = ("system_foc", "manual_foc", "baseline_foc", "diff_pct", "gap_pct")
    return _load_comparisons(spark, data_dir).select(
        "check_id", "ship_id", *metric_cols, "agree", "far_off"
    )


def pasted_check_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally import new pasted batches into the stored comparison log and return the log."""
    store = Store(spark, output_dir)
    import_pasted_batches(Fleet(spark, data_dir).table("pasted_checks"), store)
    metric_cols = ("system_foc", "manual_foc", "diff_pct", "gap_pct")
    return store.read(COMPARISON_LOG).select(
        "batch_id", "line_no", "ship_name", *metric_cols, "agree"
    )


def bland_altman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each check with its ship's Bland-Altman limits of agreement."""
    return statistics.bland_altman(_load_comparisons(spark, data_dir))


def gap_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% confidence interval of each ship's mean gap to detect systematic bias."""
    return statistics.compute_gap_confidence_intervals(
        _load_comparisons(spark, data_dir)
    )


def check_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress manual values on system values and compute their correlation for each ship."""
    return statistics.fit_regressions(_load_comparisons(spark, data_dir))


def gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks whose gap is an outlier for their ship."""
    return statistics.gap_outliers(_load_comparisons(spark, data_dir))


def agreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all agreement statistics per ship and for the whole fleet."""
    return statistics.agreement_report(_load_comparisons(spark, data_dir))


def dynamic_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ship's tolerance for manual checks from its class, age and recent check history."""
    return tolerance.compute_current_tolerances(
        _load_comparisons(spark, data_dir), Fleet(spark, data_dir).ships
    )


def adaptive_tolerance_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the check log, re-evaluating each check and updating the tolerance after each result."""
    return tolerance.replay_tolerances(
        _load_comparisons(spark, data_dir), Fleet(spark, data_dir).ships
    )


def _load_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_checks(Fleet(spark, data_dir).table("fuel_checks"))
