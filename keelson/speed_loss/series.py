"""The daily speed-loss series, anchored at zero after every hull cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.calendar import date_of, month_of
from keelson.functions.cells import null_as_false
from keelson.functions.statistics import clamp
from keelson.speed_loss.clean_hull import CLEAN_WINDOW_DAYS, compare_with_clean_hull

# An interval is anchored on its clean-window days, falling back to its first days. Both require a minimum sample size.
MIN_ANCHOR_DAYS = 5
INITIAL_WINDOW_DAYS = 15

# Daily fuel ratios outside these bounds indicate measurement error rather than fouling.
MIN_FUEL_RATIO, MAX_FUEL_RATIO = 0.70, 1.60

# Power scales with the cube of speed, so three percentage points of power correspond to one of speed.
POWER_PER_SPEED = 3

# Extra fuel in tonnes per day for each percentage point of speed loss.
FUEL_T_PER_LOSS_POINT = 0.55

# Rolling-mean window size, and the minimum rows required for a non-null result.
ROLLING_ROWS, MIN_ROLLING_ROWS = 30, 5

# A month-over-month increase above this many percentage points is an anomaly.
SUDDEN_RISE_PCT = 2

# Columns of the published series, and the `compute_daily_speed_loss` columns required by downstream analyses.
LOSS_COLUMNS = (
    *("ship_id", "day", "interval_no", "days_since_hull"),
    *("performance_loss_pct", "speed_loss_pct", "roll_speed_loss_pct"),
)
SERIES_COLUMNS = (
    *LOSS_COLUMNS,
    *("ship_type", "days_since_prop", "foc_eq24", "reference_foc", "anchor"),
    *("n_ref_days", "has_thrust_model", "hull_resid", "prop_resid"),
)


def compute_daily_speed_loss(cleaned_df: DataFrame) -> DataFrame:
    """Add the interval, anchor, speed loss and its rolling mean to the output of `compare_with_clean_hull`.

    The rolling window deliberately spans hull cleanings so that it reflects the ship's recent performance.
    """
    day_window = Window.partitionBy("ship_id").orderBy("day")
    fuel_ratio = clamp(
        F.exp(F.col("residual") - F.col("anchor")), MIN_FUEL_RATIO, MAX_FUEL_RATIO
    )
    rolling_mean = F.avg("speed_loss_pct").over(
        day_window.rowsBetween(1 - ROLLING_ROWS, 0)
    )
    loss_pct = 100 * (fuel_ratio - 1)
    return (
        with_anchors(with_intervals(compare_with_clean_hull(cleaned_df)))
        .withColumns(
            {
                "performance_loss_pct": loss_pct,
                "speed_loss_pct": loss_pct / POWER_PER_SPEED,
            }
        )
        .withColumn(
            "roll_speed_loss_pct",
            F.when(F.row_number().over(day_window) >= MIN_ROLLING_ROWS, rolling_mean),
        )
    )


def with_intervals(daily_df: DataFrame) -> DataFrame:
    """Add a zero-based `interval_no` that increments whenever `days_since_hull` becomes non-null or resets."""
    day_window = Window.partitionBy("ship_id").orderBy("day")
    days_since_hull = F.col("days_since_hull")
    previous = F.lag(days_since_hull, default=0).over(day_window)
    is_interval_start = days_since_hull.isNotNull() & (
        previous.isNull() | (previous - days_since_hull > 1)
    )
    numbered_df = daily_df.withColumn("_opens", is_interval_start).withColumn(
        "interval_no", F.count_if("_opens").over(day_window).cast("int")
    )
    return numbered_df.drop("_opens")


def with_anchors(daily_df: DataFrame) -> DataFrame:
    """Add each interval's `anchor` (the residual treated as zero loss) and the `anchor_rule` used to derive it."""
    interval_window = Window.partitionBy("ship_id", "interval_no")
    residual = F.col("residual")
    clean_residual = F.when(F.col("days_since_hull") <= CLEAN_WINDOW_DAYS, residual)
    initial_residual = F.when(F.col("_place") <= INITIAL_WINDOW_DAYS, residual)
    candidates = {
        rule: F.when(
            F.count(values).over(interval_window) >= MIN_ANCHOR_DAYS,
            F.median(values).over(interval_window),
        )
        for rule, values in (
            ("clean_window", clean_residual),
            ("first_days", initial_residual),
        )
    }
    candidates["whole_ship"] = F.median(residual).over(Window.partitionBy("ship_id"))
    selected_rule = F.coalesce(
        *[F.when(F.isnotnull(rule), rule) for rule in candidates]
    )
    return (
        daily_df.withColumn(
            "_place", F.row_number().over(interval_window.orderBy("day"))
        )
        .withColumns(candidates)
        .withColumns({"anchor": F.coalesce(*candidates), "anchor_rule": selected_rule})
        .drop("_place", *candidates)
    )


def summarize_hull_intervals(series_df: DataFrame) -> DataFrame:
    """Aggregate the series to one row per ship and interval between hull cleanings."""
    return series_df.groupBy("ship_id", "interval_no").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("n_days"),
        F.first("anchor").alias("anchor"),
        F.first("anchor_rule").alias("anchor_rule"),
    )


def compute_monthly_losses(series_df: DataFrame) -> DataFrame:
    """Compute each ship's mean loss per calendar month and its month-over-month change, which is null after a gap."""
    month_window = Window.partitionBy("ship_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    monthly_change = F.col("mean_loss_pct") - F.lag("mean_loss_pct").over(month_window)
    return (
        series_df.groupBy(
            "ship_id", month_of(date_of(F.col("day"))).alias("month_start")
        )
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.avg("speed_loss_pct").alias("mean_loss_pct"),
        )
        .withColumn("rise_pct", F.when(is_consecutive, monthly_change))
        .withColumn("is_anomaly", null_as_false(F.col("rise_pct") > SUDDEN_RISE_PCT))
    )
