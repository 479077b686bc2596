"""Data quality profiling: completeness and plausibility of the fleet's reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.cleaning.features import SteadyStateLimits
from keelson.cleaning.fuel import with_fuel_target
from keelson.cleaning.reports import filter_keyed_reports, parse_reports
from keelson.cleaning.scrub import audit_records
from keelson.functions.cells import to_number
from keelson.operators.shaping import repartition_if_needed
from keelson.sources.schemas import HIDDEN, MEASUREMENT_COLUMNS, PREDICT

SENSOR_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
SENSOR_SKETCH_ACCURACY = 2000


def profile_ships(
    reports_df: DataFrame, steady: SteadyStateLimits = SteadyStateLimits()
) -> DataFrame:
    """Summarize how much of each ship's data is duplicated, missing, masked, scrubbed and usable."""
    report_counts_df = (
        filter_keyed_reports(reports_df)
        .groupBy("ship_id")
        .agg(F.count("*").alias("n_reports"))
    )
    daily_df = with_fuel_target(parse_reports(reports_df))
    ship_stats_df = daily_df.groupBy("ship_id").agg(
        F.count("*").alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("predict_fuel").alias("n_predict"),
        F.count_if("is_hidden").alias("n_hidden"),
        F.count("foc_eq24").alias("n_targets"),
        F.count_if(steady.are_met()).alias("n_steady"),
        _missing_pct("sea_water_temp").alias("sea_temp_missing_pct"),
        _missing_pct("displacement").alias("displacement_missing_pct"),
        F.sum(F.size(audit_records())).alias("n_audit"),
    )
    return report_counts_df.join(ship_stats_df, "ship_id")


def profile_sensors(reports_df: DataFrame) -> DataFrame:
    """Compute counts, exact min and max, and approximate quantiles for each raw measurement column."""

    def profile_column(name: str) -> Column:
        value = F.col(f"{name}_value")
        n_values = F.count(value)
        n_markers = F.count_if(F.col(name).isin(HIDDEN, PREDICT))
        return F.struct(
            F.lit(name).alias("column_name"),
            n_values.alias("n_values"),
            n_markers.alias("n_markers"),
            (F.count("*") - n_values - n_markers).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.percentile_approx(
                value, list(SENSOR_QUANTILES.values()), SENSOR_SKETCH_ACCURACY
            ).alias("quantiles"),
        )

    return (
        repartition_if_needed(reports_df.select(*MEASUREMENT_COLUMNS))
        .withColumns(
            {f"{name}_value": to_number(F.col(name)) for name in MEASUREMENT_COLUMNS}
        )
        .agg(F.array(*map(profile_column, MEASUREMENT_COLUMNS)).alias("profiles"))
        .select(F.inline("profiles"))
        .withColumns(
            {
                label: F.get("quantiles", index)
                for index, label in enumerate(SENSOR_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def _missing_pct(column: str) -> Column:
    return 100 * F.count_if(F.isnull(column)) / F.count("*")
