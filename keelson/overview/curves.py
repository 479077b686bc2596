"""Speed-loss curves for display: floored at zero, smoothed, and segmented at each reset event.

A reset event is any maintenance that restores the hull or propeller. Smoothing, fitting and interpolation never
cross one, because a smoothed curve that lags behind a cleaning would suggest that the cleaning failed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.cells import at_least_zero
from keelson.functions.statistics import array_upper_median
from keelson.maintenance.events import is_reset_event
from keelson.operators.interpolate import interpolate_linear

SEGMENT_KEY = ("ship_id", "segment_start")

# The displayed day axis runs from 0 to this day.
LAST_DAY = 1825

# Minimum points per ship for a curve, and per segment for a trend line.
MIN_CURVE_POINTS = 20
MIN_TREND_POINTS = 3

# Number of rows on each side of the current row in the smoothing window.
SMOOTHING_HALF_WINDOW_ROWS = 3

# The standard lookback ranges in days, and the percentile used as their y-axis upper bound.
LOOKBACK_DAYS = {"2w": 14, "3m": 90, "1y": 365, "3y": 1095, "all": 1825}
AXIS_PERCENTILE = 97


def segment_start() -> Column:
    """Derive the day of the latest reset event from the days-since-maintenance columns; 0 before the first reset."""
    return F.coalesce(
        F.col("day") - F.least("days_since_hull", "days_since_prop"), F.lit(0)
    )


def with_enough_points(points: DataFrame) -> DataFrame:
    """Filter to ships with at least `MIN_CURVE_POINTS` rows."""
    with_counts = points.withColumn(
        "_n_points", F.count("*").over(Window.partitionBy("ship_id"))
    )
    return with_counts.filter(F.col("_n_points") >= MIN_CURVE_POINTS).drop("_n_points")


def smoothed(points: DataFrame) -> DataFrame:
    """Add `smooth_pct`, the centred rolling upper median of `raw_pct` within each segment."""
    rolling_window = (
        Window.partitionBy(*SEGMENT_KEY)
        .orderBy("day")
        .rowsBetween(-SMOOTHING_HALF_WINDOW_ROWS, SMOOTHING_HALF_WINDOW_ROWS)
    )
    with_window_values = points.withColumn(
        "smooth_pct", F.collect_list("raw_pct").over(rolling_window)
    )
    return with_window_values.withColumn(
        "smooth_pct", array_upper_median(F.col("smooth_pct"))
    )


def build_display_points(series: DataFrame, last_day: int = LAST_DAY) -> DataFrame:
    """Filter the series to the displayed day range and add `segment_start`, `raw_pct` and `smooth_pct`."""
    points = with_enough_points(series).filter(F.col("day").between(0, last_day))
    raw_pct = at_least_zero(F.round("speed_loss_pct", 3))
    return smoothed(
        points.withColumns({"segment_start": segment_start(), "raw_pct": raw_pct})
    )


def fit_trend_lines(
    points: DataFrame,
    value_col: str = "smooth_pct",
    group_cols: Sequence[str] = SEGMENT_KEY,
) -> DataFrame:
    """Fit a least-squares trend line to each group of points (each segment by default)."""
    lines = points.groupBy(*group_cols).agg(
        F.count("*").alias("n_points"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.regr_slope(value_col, "day").alias("slope_per_day"),
        F.regr_intercept(value_col, "day").alias("intercept"),
    )
    endpoints = {
        name: at_least_zero(
            F.col("intercept") + F.col("slope_per_day") * F.col(day_col)
        )
        for name, day_col in (("start_pct", "first_day"), ("end_pct", "last_day"))
    }
    return (
        lines.filter(F.col("n_points") >= MIN_TREND_POINTS)
        .withColumns(endpoints)
        .drop("intercept")
    )


def fill_daily_gaps(points: DataFrame) -> DataFrame:
    """Linearly interpolate missing days between each segment's first and last point, dropping single-point segments."""
    segment_window = Window.partitionBy(*SEGMENT_KEY).orderBy("day")
    point = F.struct("day", F.col("smooth_pct").alias("pct"))
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    intervals = points.select(
        *SEGMENT_KEY,
        point.alias("start"),
        F.lead(point).over(segment_window).alias("end"),
        F.row_number().over(segment_window).alias("place"),
    ).filter(end.isNotNull() | (F.col("place") > 1))
    interval_days = F.sequence(start["day"], F.coalesce(end["day"] - 1, start["day"]))
    is_observed = day == start["day"]
    interpolated_pct = interpolate_linear(
        day, start["day"], start["pct"], end["day"], end["pct"]
    )
    return intervals.withColumn("day", F.explode(interval_days)).select(
        "ship_id",
        "day",
        "segment_start",
        F.when(is_observed, start["pct"]).otherwise(interpolated_pct).alias("loss_pct"),
        is_observed.alias("is_observed"),
    )


def compute_lookback_stats(
    points: DataFrame, events: DataFrame, last_day: int = LAST_DAY
) -> DataFrame:
    """Compute the point count, reset event count and y-axis upper bound per ship and lookback range."""
    start_days = {name: last_day - days for name, days in LOOKBACK_DAYS.items()}
    values = [
        F.when(F.col("day").between(start, last_day), F.col("smooth_pct"))
        for start in start_days.values()
    ]
    reset_counts = [
        F.count_if(F.col("event_day").between(start, last_day))
        for start in start_days.values()
    ]
    curves = points.groupBy("ship_id").agg(
        F.array(*[F.collect_list(value) for value in values]).alias("values")
    )
    resets = (
        events.filter(is_reset_event())
        .groupBy("ship_id")
        .agg(F.array(*reset_counts).alias("n_events"))
    )
    n_points = F.size("values").cast("long")
    axis_max = F.get(
        F.sort_array("values"),
        F.floor(AXIS_PERCENTILE * (n_points - 1) / 100).cast("int"),
    )
    return (
        curves.join(resets, "ship_id", "left")
        .select("ship_id", "n_events", F.posexplode("values").alias("range", "values"))
        .select(
            "ship_id",
            F.get(F.lit(list(start_days)), F.col("range")).alias("range_name"),
            n_points.alias("n_points"),
            F.coalesce(F.get("n_events", F.col("range")), F.lit(0)).alias("n_events"),
            F.coalesce(axis_max, F.lit(0.0)).alias("p97_pct"),
        )
    )
