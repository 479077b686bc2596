"""Current state of each ship: speed loss, trend, primary cause, fouling rate and dry-dock recommendation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.speed_loss.series import POWER_PER_SPEED

# Status thresholds for the current speed loss, and the band within which a loss is indistinguishable from zero.
WARNING_PCT, CRITICAL_PCT = 3.0, 6.0
FLAT_BAND_PCT = 2

# The trend is the regression slope of the most recent rolling values, in percentage points per row.
TREND_ROWS = 60
MIN_TREND_ROWS = 40
TREND_SLOPE = 0.02

# The cause is derived from recent thrust residuals; a component with the decisive share is reported as the sole cause.
CAUSE_ROWS = 120
MIN_CAUSE_ROWS = 10
DECISIVE_SHARE_PCT = 60
DRIFT_EPSILON = 1e-9

# A fouling rate requires an interval with at least this many rows, spanning more than this many days.
MIN_RATE_ROWS, MIN_RATE_SPAN_DAYS = 30, 60
FAST_FOULING_PCT_PER_100D = 1.5

# Message templates for the dry-dock rationale.
CRITICAL_LOSS_REASON = f"current speed loss %.1f%% >= {CRITICAL_PCT}%% critical"
FAST_FOULING_REASON = "fouling rate %.1f%%/100d, cleaning-benefit cycle is short"
NO_DRYDOCK_REASON = (
    "below critical and slow fouling; keep the underwater-cleaning schedule"
)

LATEST_COLUMNS = (
    "ship_id",
    "day",
    "speed_loss_pct",
    "performance_loss_pct",
    "status",
    "in_flat_band",
    "days_since_cleaning",
    "trend",
)
ATTRIBUTION_COLUMNS = (
    "hull_contribution_pct",
    "propeller_contribution_pct",
    "primary_cause",
    "window_days",
)


def compute_ship_states(daily_loss: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_daily_speed_loss` into one current-state row per ship.

    All metrics come from a single aggregation, and Spark prunes those the caller does not select.
    """
    newest_first = Window.partitionBy("ship_id").orderBy(F.desc("day"))
    metrics = (
        _with_interval_rate(daily_loss)
        .withColumn("_age", F.row_number().over(newest_first))
        .groupBy("ship_id")
        .agg(
            *[
                F.first(name).alias(name)
                for name in ("ship_type", "n_ref_days", "has_thrust_model")
            ],
            F.max("day").alias("day"),
            F.max_by("days_since_hull", "day").alias("days_since_cleaning"),
            F.max_by("roll_speed_loss_pct", "day").alias("current_speed_loss_pct"),
            F.max_by(F.coalesce("roll_speed_loss_pct", "speed_loss_pct"), "day").alias(
                "speed_loss_pct"
            ),
            _classify_trend().alias("trend"),
            F.count("_interval_rate").cast("int").alias("n_intervals"),
            F.median("_interval_rate").alias("fouling_rate_pct_per_100d"),
            *_recent_drift_aggregates(),
        )
    )
    derived_columns = {
        **_status_columns(),
        **_attribution_columns(),
        **_drydock_advice_columns(),
    }
    return metrics.withColumns(derived_columns).drop(
        "_hull_drift", "_prop_drift", "_n_drift", "_n_recent"
    )


def fleet_summary(states: DataFrame) -> DataFrame:
    """Select the per-ship columns needed for maintenance decisions."""
    return states.select(
        "ship_id",
        "ship_type",
        F.col("speed_loss_pct").alias("latest_speed_loss_pct"),
        "status",
        "days_since_cleaning",
        "primary_cause",
        "hull_contribution_pct",
        "propeller_contribution_pct",
        "trend",
        "recommend_drydock",
    )


def primary_cause(hull_pct: Column, threshold_pct: int) -> Column:
    """Return the cause that contributes at least `threshold_pct` of the loss, or COMBINED if neither does."""
    return (
        F.when(hull_pct >= threshold_pct, "HULL_FOULING")
        .when(100 - hull_pct >= threshold_pct, "PROPELLER_ROUGHNESS")
        .otherwise("COMBINED")
    )


def _with_interval_rate(daily_loss: DataFrame) -> DataFrame:
    """Add each qualifying interval's fouling rate, in percentage points per 100 days, to its first row."""
    by_interval = Window.partitionBy("ship_id", "interval_no")
    days_since_hull = F.col("days_since_hull")
    span_days = F.max(days_since_hull).over(by_interval) - F.min(days_since_hull).over(
        by_interval
    )
    has_enough_data = (F.count(days_since_hull).over(by_interval) >= MIN_RATE_ROWS) & (
        span_days > MIN_RATE_SPAN_DAYS
    )
    is_first = F.col("day") == F.min("day").over(by_interval)
    rate = 100 * F.regr_slope("speed_loss_pct", days_since_hull).over(by_interval)
    return daily_loss.withColumn(
        "_interval_rate", F.when(has_enough_data & is_first, rate)
    )


def _classify_trend() -> Column:
    recency_rank = F.col("_age")
    slope = F.regr_slope(
        "roll_speed_loss_pct", F.when(recency_rank <= TREND_ROWS, -recency_rank)
    )
    return (
        F.when(F.count("roll_speed_loss_pct") < MIN_TREND_ROWS, "stable")
        .when(slope > TREND_SLOPE, "degrading")
        .when(slope < -TREND_SLOPE, "improving")
        .otherwise("stable")
    )


def _recent_drift_aggregates() -> list[Column]:
    is_recent = F.col("_age") <= CAUSE_ROWS
    hull_resid = F.when(is_recent, F.col("hull_resid"))
    prop_resid = F.when(is_recent, F.col("prop_resid"))
    return [
        F.greatest(F.median(hull_resid), F.lit(0.0)).alias("_hull_drift"),
        F.greatest(F.median(prop_resid), F.lit(0.0)).alias("_prop_drift"),
        F.least(F.count(hull_resid), F.count(prop_resid)).alias("_n_drift"),
        F.count_if(is_recent).alias("_n_recent"),
    ]


def _status_columns() -> dict[str, Column]:
    loss = F.col("speed_loss_pct")
    return {
        "performance_loss_pct": POWER_PER_SPEED * loss,
        "status": F.when(loss >= CRITICAL_PCT, "critical")
        .when(loss >= WARNING_PCT, "warning")
        .otherwise("normal"),
        "in_flat_band": F.abs(loss) <= FLAT_BAND_PCT,
    }


def _attribution_columns() -> dict[str, Column]:
    too_few_rows = F.col("_n_drift") < MIN_CAUSE_ROWS
    drift = F.col("_hull_drift") + F.col("_prop_drift")
    hull_pct = F.when(
        ~too_few_rows & (drift > DRIFT_EPSILON),
        F.bround(F.try_divide(100 * F.col("_hull_drift"), drift)),
    )
    no_cause = F.when(too_few_rows, "INDETERMINATE").when(
        drift <= DRIFT_EPSILON, "CLEAN"
    )
    return {
        "hull_contribution_pct": hull_pct.cast("int"),
        "propeller_contribution_pct": (100 - hull_pct).cast("int"),
        "primary_cause": no_cause.otherwise(
            primary_cause(hull_pct, DECISIVE_SHARE_PCT)
        ),
        "window_days": F.when(too_few_rows, F.col("_n_drift"))
        .otherwise(F.col("_n_recent"))
        .cast("int"),
    }


def _drydock_advice_columns() -> dict[str, Column]:
    loss = F.col("current_speed_loss_pct")
    rate = F.col("fouling_rate_pct_per_100d")
    reasons = [
        F.when(loss >= CRITICAL_PCT, F.format_string(CRITICAL_LOSS_REASON, loss)),
        F.when(
            rate >= FAST_FOULING_PCT_PER_100D,
            F.format_string(FAST_FOULING_REASON, rate),
        ),
    ]
    is_recommended = F.coalesce(*reasons).isNotNull()
    return {
        "recommend_drydock": is_recommended,
        "rationale": F.when(is_recommended, F.concat_ws("; ", *reasons)).otherwise(
            NO_DRYDOCK_REASON
        ),
    }
