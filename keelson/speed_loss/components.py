"""Decompose each steady day's fuel consumption into a clean-hull baseline plus wind, load and fouling components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.cleaning.features import DISPLACEMENT_EXPONENT
from keelson.functions.cells import at_least_zero, null_as_false
from keelson.speed_loss.clean_hull import MIN_REFERENCE_DAYS
from keelson.speed_loss.extra_fuel import clean_hull_fuel
from keelson.speed_loss.series import with_anchors

CAUSES = ("wind", "draft", "hull", "propeller", "other_fouling", "unexplained")

# Physically plausible range and fallback for each fuel-curve slope, as (min, max, fallback), in coefficient order.
SLOPES = {
    "per_power": (0.5, 1.5, 1.0),
    "per_knot_of_wind": (0.0, 0.015, 0.0),
    "per_metre_of_sea": (0.0, 0.15, 0.0),
}

# On a steady day, readings outside these ranges are treated as measurement errors.
HEAD_WIND_KN, SEA_HEIGHT_M = (-35, 35), (0, 5)


def compute_daily_components(series_df: DataFrame) -> DataFrame:
    """Decompose each day's fuel above `base_foc` into tonnes for each of `CAUSES`, summing to `extra_t`.

    The baseline is clean-hull consumption at the day's speed and the median weather and load of the reference days.
    Wind (including sea state) and draft apply the ship's fuel curve to the day's deviation from those medians, so a
    following wind or a light load gives a negative component. A slope that is physically implausible or fitted on too
    few days is replaced by its fallback, and `is_curve_sound` is then false.

    Hull, propeller and other fouling sum to `extra_foc` from `compute_extra_fuel`. The first two are allocated in
    proportion to the day's thrust residuals. The remainder is unexplained, mostly from days that outperform the curve.
    Each `_share_pct` is the cause's share of the positive components.
    """
    actual_foc = F.col("foc_eq24")
    base_foc = F.col("base_foc")
    expected_foc = F.col("_expected")
    extra_foc = at_least_zero(actual_foc - F.col("_clean_foc"))
    hull_drift, propeller_drift = (
        F.greatest(name, F.lit(0.0)) for name in ("hull_resid", "prop_resid")
    )
    attributable_foc = F.least(extra_foc, at_least_zero(actual_foc - expected_foc))
    foc_per_drift = F.zeroifnull(
        F.try_divide(attributable_foc, hull_drift + propeller_drift)
    )
    # Wind and draft effects are multiplicative. The logarithmic mean converts their logs to additive tonnes.
    log_effect = F.col("_wind") + F.col("_draft")
    log_mean = base_foc * F.coalesce(
        F.try_divide(F.expm1(log_effect), log_effect), F.lit(1.0)
    )
    components = {
        "wind_t": F.col("_wind") * log_mean,
        "draft_t": F.col("_draft") * log_mean,
        "hull_t": foc_per_drift * hull_drift,
        "propeller_t": foc_per_drift * propeller_drift,
        "other_fouling_t": at_least_zero(
            extra_foc - foc_per_drift * (hull_drift + propeller_drift)
        ),
        "unexplained_t": actual_foc - expected_foc - extra_foc,
    }
    penalties = {cause: at_least_zero(F.round(f"{cause}_t", 9)) for cause in CAUSES}
    return (
        _with_expected_fuel(series_df.withColumn("_clean_foc", clean_hull_fuel()))
        .withColumn("base_foc", expected_foc * F.exp(-log_effect))
        .withColumns(components)
        .select(
            "ship_id",
            "day",
            actual_foc.alias("actual_foc"),
            base_foc,
            (actual_foc - base_foc).alias("extra_t"),
            (100 * (actual_foc / base_foc - 1)).alias("extra_pct_of_base"),
            *components,
            *[
                F.try_divide(100 * penalty, sum(penalties.values())).alias(
                    f"{name}_share_pct"
                )
                for name, penalty in penalties.items()
            ],
            "is_curve_sound",
        )
    )


def _with_expected_fuel(series_df: DataFrame) -> DataFrame:
    """Add the log effects `_wind` and `_draft`, and `_expected`, the clean-hull fuel using only plausible slopes."""
    ship_window = Window.partitionBy("ship_id")

    def deviation_from_reference(
        value: Column, bounds: tuple[float, float] | None = None
    ) -> Column:
        valid_value = F.when(value.between(*bounds), value) if bounds else value
        return F.zeroifnull(
            valid_value
            - F.median(F.when(F.col("is_reference"), valid_value)).over(ship_window)
        )

    fitted_slopes = {
        name: F.get("fuel_curve", index) for index, name in enumerate(SLOPES, 1)
    }
    has_enough_days = F.col("n_ref_days") >= MIN_REFERENCE_DAYS
    is_valid = {
        name: null_as_false(has_enough_days & fitted_slopes[name].between(low, high))
        for name, (low, high, _) in SLOPES.items()
    }
    power_slope, wind_slope, sea_slope = (
        F.when(is_valid[name], fitted_slopes[name]).otherwise(SLOPES[name][2])
        for name in SLOPES
    )
    wind_delta = deviation_from_reference(F.col("fit_wind_head"), HEAD_WIND_KN)
    sea_delta = deviation_from_reference(F.col("fit_sea_height"), SEA_HEIGHT_M)
    effects = {
        "_wind": wind_slope * wind_delta + sea_slope * sea_delta,
        "_draft": power_slope
        * DISPLACEMENT_EXPONENT
        * deviation_from_reference(F.log("displacement")),
        "is_curve_sound": F.least(*is_valid.values()),
    }
    # Anchoring cancels any constant offset, so the curve's intercept is not needed.
    residual = F.log("foc_eq24") - power_slope * F.col("log_v3d23") - F.col("_wind")
    anchored_df = with_anchors(
        series_df.withColumns(effects).withColumn("residual", residual)
    )
    return anchored_df.withColumn(
        "_expected", F.col("foc_eq24") * F.exp(F.col("anchor") - F.col("residual"))
    )
