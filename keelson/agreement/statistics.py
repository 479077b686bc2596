"""Method-comparison statistics over the output of `compare_checks`.

The number of checks per ship is unbounded, so this module avoids window functions. Each statistic uses partial
aggregation, followed by a salted join back to the checks when a row-level comparison is needed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.agreement.comparisons import DEFAULT_TOLERANCE_PCT, is_within_tolerance
from keelson.functions.statistics import correlation, varies
from keelson.operators.joins import attach_summary, salted_join
from keelson.operators.quantiles import exact_quantiles
from keelson.scratch import materialize
from keelson.session import run_concurrently

BY_SHIP = ("ship_id",)

# 95% critical values: the normal z, and a single Student's t for all samples of up to SMALL_SAMPLE checks.
NORMAL_FACTOR = 1.96
SMALL_SAMPLE_FACTOR = 2.262
SMALL_SAMPLE = 30

# An outlier lies more than this many interquartile ranges outside the quartiles.
OUTLIER_IQR_MULTIPLIER = 1.5

# Minimum sample sizes for a regression or confidence interval, for limits of agreement, and for quartiles.
MIN_FOR_LINE = 2
MIN_FOR_LIMITS = 3
MIN_FOR_QUARTILES = 4


def bland_altman(comparisons: DataFrame, by: Sequence[str] = BY_SHIP) -> DataFrame:
    """Return each check's difference and pair mean, and whether it is within its group's limits of agreement."""
    limits = _aggregate_groups(comparisons, by, MIN_FOR_LIMITS, _limits_of_agreement())
    return salted_join(comparisons, limits, by, "check_id", size="n_checks").select(
        "check_id",
        *by,
        ((F.col("system_foc") + F.col("manual_foc")) / 2).alias("pair_mean"),
        _difference().alias("difference"),
        *_limits_of_agreement(),
        _is_within_limits().alias("within_limits"),
    )


def compute_gap_confidence_intervals(
    comparisons: DataFrame, by: Sequence[str] = BY_SHIP
) -> DataFrame:
    """Compute the 95% confidence interval of each group's mean gap."""
    n, mean = F.count("*"), F.avg("gap_pct")
    critical_value = F.when(n > SMALL_SAMPLE, NORMAL_FACTOR).otherwise(
        SMALL_SAMPLE_FACTOR
    )
    margin = F.stddev_samp("gap_pct") / F.sqrt(n) * critical_value
    interval = {
        "mean_gap_pct": mean,
        "margin": margin,
        "lower_bound": mean - margin,
        "upper_bound": mean + margin,
    }
    return _aggregate_groups(comparisons, by, MIN_FOR_LINE, interval)


def fit_regressions(comparisons: DataFrame, by: Sequence[str] = BY_SHIP) -> DataFrame:
    """Compute each group's correlation and least-squares regression of manual values on system values."""
    return _aggregate_groups(comparisons, by, MIN_FOR_LINE, _regression_aggregates())


def gap_outliers(comparisons: DataFrame, by: Sequence[str] = BY_SHIP) -> DataFrame:
    """Return the checks whose gap lies outside their group's IQR fences."""
    gaps = materialize(comparisons.select("check_id", *by, "gap_pct"))
    joined = salted_join(
        gaps, materialize(_compute_quartiles(gaps, by)), by, "check_id", size="n_values"
    )
    return joined.select(
        "check_id", *by, "gap_pct", "q1", "q3", _outlier_side().alias("side")
    ).dropna(subset="side")


def agreement_report(
    comparisons: DataFrame, tolerance_pct: float = DEFAULT_TOLERANCE_PCT
) -> DataFrame:
    """Compute all agreement statistics per ship and fleet-wide, evaluating every check against `tolerance_pct`."""
    checks = materialize(
        comparisons.select("check_id", "ship_id", "system_foc", "manual_foc", "gap_pct")
    )
    limits = {
        name: expr for name, expr in _limits_of_agreement().items() if name != "sd_diff"
    }
    metrics = {
        "agreement_rate": F.avg(is_within_tolerance(tolerance_pct).cast("int")),
        "mean_gap_pct": F.avg("gap_pct"),
        "sd_gap_pct": F.stddev_samp("gap_pct"),
        **{
            f"{source}_{name}": agg_func(f"{source}_foc")
            for source in ("system", "manual")
            for name, agg_func in (("mean", F.avg), ("min", F.min), ("max", F.max))
        },
        **_regression_aggregates(),
        **limits,
    }
    report_aggs = [
        *[F.first(name).alias(name) for name in ("n_checks", *metrics)],
        F.avg(_is_within_limits().cast("int")).alias("within_limits_rate"),
        F.count(_outlier_side()).alias("n_outliers"),
    ]
    summaries = [
        _aggregate_groups(checks, BY_SHIP, MIN_FOR_LIMITS, metrics).join(
            _compute_quartiles(checks, BY_SHIP), "ship_id", "left"
        ),
        attach_summary(
            _aggregate_groups(checks, [], MIN_FOR_LIMITS, metrics),
            _compute_quartiles(checks, []),
        ),
    ]
    ship_stats, fleet_stats = run_concurrently(
        checks.sparkSession, [partial(materialize, summary) for summary in summaries]
    )
    ship_report = (
        salted_join(checks, ship_stats, BY_SHIP, "check_id", size="n_checks")
        .groupBy("ship_id")
        .agg(*report_aggs)
    )
    fleet_report = (
        attach_summary(checks, fleet_stats).agg(*report_aggs).dropna(subset="n_checks")
    )
    return ship_report.select(F.lit("ship").alias("scope"), "*").union(
        fleet_report.select(F.lit("fleet"), F.lit("ALL"), "*")
    )


def _aggregate_groups(
    df: DataFrame, by: Sequence[str], min_checks: int, metrics: dict[str, Column]
) -> DataFrame:
    aggregates = [expr.alias(name) for name, expr in metrics.items()]
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n_checks"), *aggregates)
        .filter(F.col("n_checks") >= min_checks)
    )


def _difference() -> Column:
    return F.col("system_foc") - F.col("manual_foc")


def _limits_of_agreement() -> dict[str, Column]:
    difference = _difference()
    # Floating-point error can shift the mean of identical values, which would put all of them outside the limits.
    mean = F.when(varies(difference), F.avg(difference)).otherwise(F.min(difference))
    stddev = F.when(varies(difference), F.stddev_samp(difference)).otherwise(0.0)
    return {
        "mean_diff": mean,
        "sd_diff": stddev,
        "lower_limit": mean - NORMAL_FACTOR * stddev,
        "upper_limit": mean + NORMAL_FACTOR * stddev,
    }


def _is_within_limits() -> Column:
    return _difference().between(F.col("lower_limit"), F.col("upper_limit"))


def _regression_aggregates() -> dict[str, Column]:
    system, manual = "system_foc", "manual_foc"
    coefficient = correlation(system, manual)

    def guard_zero_variance(fitted: Column, fallback: Column) -> Column:
        return F.when(
            varies(system), F.when(varies(manual), fitted).otherwise(fallback)
        )

    return {
        "correlation": F.zeroifnull(coefficient),
        "slope": guard_zero_variance(F.regr_slope(manual, system), F.lit(0.0)),
        "intercept": guard_zero_variance(
            F.regr_intercept(manual, system), F.min(manual)
        ),
        "r_squared": coefficient * coefficient,
    }


def _compute_quartiles(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return exact_quantiles(df, by, "gap_pct", {"q1": 0.25, "q3": 0.75}).filter(
        F.col("n_values") >= MIN_FOR_QUARTILES
    )


def _outlier_side() -> Column:
    gap = F.col("gap_pct")
    q1 = F.col("q1")
    q3 = F.col("q3")
    return F.when(gap < q1 - OUTLIER_IQR_MULTIPLIER * (q3 - q1), "low").when(
        gap > q3 + OUTLIER_IQR_MULTIPLIER * (q3 - q1), "high"
    )
