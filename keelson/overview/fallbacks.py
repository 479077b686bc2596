"""Two fallback sources for the modelled series: onboard monitor readings and an estimate derived from fuel consumption."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.alerts.readings import filter_valid_readings
from keelson.functions.calendar import day_index
from keelson.functions.cells import at_least_zero
from keelson.functions.statistics import value_at_share
from keelson.maintenance.history import with_maintenance_history
from keelson.operators.top import top_n_per_key
from keelson.overview.curves import (
    LAST_DAY,
    MIN_CURVE_POINTS,
    SEGMENT_KEY,
    segment_start,
    smoothed,
    with_enough_points,
)

# The `source` values of the two fallbacks, in order of preference.
REPORTED, DERIVED = "daily-pct", "derived"

# The clean daily columns required by the fallbacks.
FALLBACK_INPUTS = (
    *("ship_id", "day", "ship_type", "days_since_hull", "days_since_prop"),
    *("steady", "foc_eq24", "speed_through_water", "displacement", "v3d23"),
)

# Comparable days are above manoeuvring speed and close to the ship's modal speed and median displacement.
MIN_SPEED_KN = 8
SPEED_BAND_KN = 1.5
DISPLACEMENT_BAND = 0.25

# A segment's baseline is the mean of the lowest 25% of values in its first 20% of rows, subject to these minimum counts.
MIN_EARLY_ROWS, MIN_BEST_ROWS = 5, 2


def select_fallback_points(
    clean_daily: DataFrame, readings: DataFrame, events: DataFrame
) -> DataFrame:
    """Select a single `source` curve for each ship in the clean daily table, preferring reported over derived."""
    reported = get_reported_points(readings, events).join(
        clean_daily.select("ship_id").distinct(), "ship_id", "semi"
    )
    derived = compute_derived_points(clean_daily).select(
        *SEGMENT_KEY, "day", F.col("smooth_pct").alias("loss_pct")
    )
    combined = reported.withColumn("source", F.lit(REPORTED)).unionByName(
        derived.withColumn("source", F.lit(DERIVED))
    )
    is_reported = F.col("source") == REPORTED
    is_preferred_source = is_reported == F.max(is_reported).over(
        Window.partitionBy("ship_id")
    )
    return (
        combined.withColumn("_is_best", is_preferred_source)
        .filter("_is_best")
        .drop("_is_best")
    )


def get_reported_points(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest valid monitor reading per ship and day, for ships with enough points for a curve."""
    valid_readings = filter_valid_readings(readings).withColumn(
        "day", day_index(F.col("read_at"))
    )
    latest_readings = top_n_per_key(
        valid_readings, ["ship_id", "day"], [F.desc("read_at"), F.desc("reading_id")]
    )
    return with_enough_points(with_maintenance_history(latest_readings, events)).select(
        "ship_id",
        "day",
        segment_start().alias("segment_start"),
        at_least_zero(F.col("reported_loss_pct")).alias("loss_pct"),
    )


def filter_comparable_days(clean_daily: DataFrame) -> DataFrame:
    """Filter to steady-state days at each ship's typical speed and load, and add normalised fuel as `admiralty_index`.

    A ship with too few matching days keeps all its eligible steady-state days, with `narrowed` set to false.
    """
    ship_window = Window.partitionBy("ship_id")
    speed = F.col("speed_through_water")
    displacement = F.col("displacement")
    median_displacement = F.col("_usual_displacement")
    is_candidate = (
        F.col("steady")
        & F.isnotnull("foc_eq24")
        & (speed > MIN_SPEED_KN)
        & (displacement > 0)
    )
    return (
        with_enough_points(clean_daily.filter(is_candidate))
        .withColumn(
            "modal_speed",
            F.mode(F.floor(speed + 0.5).cast("int"), deterministic=True).over(
                ship_window
            ),
        )
        .withColumn(
            "_load",
            F.when(F.abs(speed - F.col("modal_speed")) <= SPEED_BAND_KN, displacement),
        )
        .withColumn(
            "_usual_displacement", value_at_share("_load", 0.5).over(ship_window)
        )
        .withColumn(
            "_is_usual",
            F.abs(F.col("_load") - median_displacement) / median_displacement
            <= DISPLACEMENT_BAND,
        )
        .withColumn(
            "narrowed", F.count_if("_is_usual").over(ship_window) >= MIN_CURVE_POINTS
        )
        .filter("_is_usual OR NOT narrowed")
        .withColumn("admiralty_index", 1e9 * F.col("foc_eq24") / F.col("v3d23"))
        .drop("_load", "_usual_displacement", "_is_usual")
    )


def compute_derived_points(
    clean_daily: DataFrame, last_day: int = LAST_DAY
) -> DataFrame:
    """Estimate loss as each comparable day's excess normalised fuel over the mean of its segment's lowest early values."""
    segment_window = Window.partitionBy(*SEGMENT_KEY)
    admiralty_index = F.col("admiralty_index")
    n_early = F.col("_n_early")
    is_early = F.row_number().over(segment_window.orderBy("day")) <= n_early
    n_baseline_rows = F.greatest(F.lit(MIN_BEST_ROWS), F.floor(n_early / 4))
    is_baseline_row = (
        F.row_number().over(
            segment_window.orderBy(F.desc("_is_early"), admiralty_index)
        )
        <= n_baseline_rows
    )
    return (
        filter_comparable_days(clean_daily)
        .filter(F.col("day").between(0, last_day))
        .withColumn("segment_start", segment_start())
        .withColumn("_n_rows", F.count("*").over(segment_window))
        .filter(F.col("_n_rows") >= MIN_EARLY_ROWS)
        .transform(with_enough_points)
        .withColumn(
            "_n_early", F.greatest(F.lit(MIN_EARLY_ROWS), F.floor(F.col("_n_rows") / 5))
        )
        .withColumn("_is_early", is_early)
        .withColumn("_is_best", is_baseline_row)
        .withColumn(
            "baseline_index",
            F.avg(F.when(F.col("_is_best"), admiralty_index)).over(segment_window),
        )
        .withColumn(
            "raw_pct",
            at_least_zero(100 * (admiralty_index / F.col("baseline_index") - 1)),
        )
        .transform(smoothed)
        .drop("_n_rows", "_n_early", "_is_early", "_is_best")
    )
