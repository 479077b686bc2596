"""Fit each ship's clean-hull baseline and compute the residuals of its steady days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.cleaning.features import weather_components
from keelson.functions.cells import null_as_false
from keelson.operators.least_squares import RegressionSpec, with_fits

# A hull counts as clean for this many days after a cleaning.
CLEAN_WINDOW_DAYS = 45

# Minimum days for a reliable fit, and minimum non-null `days_since_hull` values for computing a quartile.
MIN_REFERENCE_DAYS = 20
MIN_DAYS_WITH_HULL_HISTORY = 40

# Input columns that the three curves require in addition to fuel, speed and load.
CURVE_INPUT_COLUMNS = (
    "wind_speed",
    "wind_direction",
    "sea_height",
    "thrust",
    "me_avg_rpm",
)


def mark_reference_days(cleaned_df: DataFrame) -> DataFrame:
    """Filter to steady days with non-null fuel and power terms, and flag clean-hull baseline days as `is_reference`.

    `rule_used` records how each ship's reference days were selected. In order of preference: the days just after
    a cleaning, the lowest quartile of `days_since_hull`, or the earliest third of its days.
    """
    ship_window = Window.partitionBy("ship_id")
    days_since_hull = F.col("days_since_hull")
    rule = F.col("rule_used")
    in_clean_window = days_since_hull <= CLEAN_WINDOW_DAYS
    in_lowest_quartile = (F.col("_n_clocked") >= MIN_DAYS_WITH_HULL_HISTORY) & (
        days_since_hull <= F.col("_clock_quartile")
    )
    earliest_count = F.greatest(
        F.lit(MIN_REFERENCE_DAYS), F.floor(F.count("*").over(ship_window) / 3)
    )
    fallback_columns = {
        "_clock_quartile": F.percentile(days_since_hull, 0.25).over(ship_window),
        "_is_early": F.row_number().over(ship_window.orderBy("day")) <= earliest_count,
    }
    selected_rule = (
        F.when(
            F.count_if(in_clean_window).over(ship_window) >= MIN_REFERENCE_DAYS,
            "clean_window",
        )
        .when(
            F.count_if(in_lowest_quartile).over(ship_window) >= MIN_REFERENCE_DAYS,
            "lowest_quartile",
        )
        .otherwise("earliest")
    )
    is_reference = (
        F.when(rule == "clean_window", in_clean_window)
        .when(rule == "lowest_quartile", in_lowest_quartile)
        .otherwise(F.col("_is_early"))
    )
    return (
        cleaned_df.withColumn("_n_clocked", F.count(days_since_hull).over(ship_window))
        .filter("steady AND foc_eq24 IS NOT NULL AND log_v3d23 IS NOT NULL")
        .withColumns(fallback_columns)
        .withColumn("rule_used", selected_rule)
        .withColumn("is_reference", null_as_false(is_reference))
        .withColumn("n_ref_days", F.count_if("is_reference").over(ship_window))
        .drop("_n_clocked", *fallback_columns)
    )


def compare_with_clean_hull(cleaned_df: DataFrame) -> DataFrame:
    """Fit three clean-hull curves per ship and return the valid steady days with their log residuals.

    `residual` is for fuel given speed, load and weather; `hull_resid` for thrust given speed and load; `prop_resid`
    for fuel per unit thrust given RPM. Days with suspect speed are used for fitting but excluded from the output.
    """
    ship_window = Window.partitionBy("ship_id")
    is_reference = F.col("is_reference")

    def reference_median(value: Column) -> Column:
        return F.median(F.when(is_reference, value)).over(ship_window)

    weather = {
        "fit_wind_head": weather_components("wind")["wind_head"],
        "fit_sea_height": F.col("sea_height"),
    }
    imputed_weather = {
        name: F.coalesce(value, reference_median(value), F.lit(0.0))
        for name, value in weather.items()
    }
    # The log of a non-positive thrust is null, which excludes the day from both thrust curves.
    log_fuel = F.log("foc_eq24")
    log_thrust = F.log("thrust")
    regression_specs = {
        "fuel_curve": RegressionSpec(
            log_fuel, [F.col(name) for name in ("log_v3d23", *weather)], 1
        ),
        "hull_curve": RegressionSpec(
            log_thrust,
            [F.log("speed_through_water"), F.log("displacement")],
            MIN_REFERENCE_DAYS,
        ),
        "prop_curve": RegressionSpec(
            log_fuel - log_thrust, [F.log("me_avg_rpm")], MIN_REFERENCE_DAYS
        ),
    }
    predictions = {
        name: spec.fitted_value(F.col(name)) for name, spec in regression_specs.items()
    }
    comparison_columns = {
        "reference_foc": F.exp(predictions["fuel_curve"]),
        "residual": log_fuel - predictions["fuel_curve"],
        "hull_resid": log_thrust - predictions["hull_curve"],
        "prop_resid": log_fuel - log_thrust - predictions["prop_curve"],
        "has_thrust_model": F.isnotnull("hull_curve"),
    }
    return (
        mark_reference_days(cleaned_df)
        .withColumns(
            {
                **imputed_weather,
                "reference_displacement": reference_median(F.col("displacement")),
            }
        )
        .transform(with_fits, "ship_id", "day", is_reference, regression_specs)
        .withColumns(comparison_columns)
        .filter(~F.col("speed_suspect"))
    )
