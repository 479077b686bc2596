"""Imputation of the two most frequently missing measurements: sea temperature and displacement."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.cleaning.scrub import null_if_out_of_range
from keelson.functions.statistics import array_median
from keelson.operators.interpolate import interpolate
from keelson.operators.joins import attach_summary, salted_join
from keelson.operators.quantiles import exact_median

# Maximum fill distance in rows; a reading further away is a poor estimate of the sea temperature.
SEA_TEMP_MAX_FILL_ROWS = 45


def impute_sea_temp(days: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Interpolate `sea_water_temp` by day for each ship, using the ship's median in the middle of long gaps."""
    ship_key = [*scope, "ship_id"]
    flagged_df = days.withColumn("swt_imputed", F.isnull("sea_water_temp"))
    interpolated_df = interpolate(
        flagged_df, ship_key, "day", "sea_water_temp", SEA_TEMP_MAX_FILL_ROWS
    )
    ship_median = F.median("sea_water_temp").over(Window.partitionBy(*ship_key))
    return interpolated_df.withColumn(
        "sea_water_temp", F.coalesce("sea_water_temp", ship_median)
    )


def daily_offset() -> Column:
    """Compute the non-cargo weight (hull, ballast, fuel and stores); null without a valid displacement and cargo."""
    return null_if_out_of_range("displacement") - F.col("cargo_on_board")


def compute_ship_offsets(
    parsed_df: DataFrame, scope: Sequence[str] = (), n_reports: float = math.inf
) -> DataFrame:
    """Compute each ship's median `daily_offset` as `offset_used`. A row count upper bound, `n_reports`, can save passes.

    Ships that never report both displacement and cargo use the median over all ships' days, flagged by `is_borrowed`.
    """
    ships_df = _collect_offsets(parsed_df, scope)
    daily_df = ships_df.withColumn("offset", F.explode_outer("offsets"))
    median_df = exact_median(
        daily_df, scope, "offset", "fleet_offset", at_most=n_reports
    )
    joined_df = (
        salted_join(ships_df, median_df, scope, "ship_id")
        if scope
        else attach_summary(ships_df, median_df)
    )
    return joined_df.select(
        *scope, *_offset_columns_with_fallback(F.col("fleet_offset"))
    )


def compute_subset_offsets(
    parsed_df: DataFrame, fleet_offset: float | None
) -> DataFrame:
    """Compute offsets like `compute_ship_offsets` for a subset of ships, using a precomputed fleet median."""
    return _collect_offsets(parsed_df).select(
        *_offset_columns_with_fallback(F.lit(fleet_offset))
    )


def impute_displacement(
    scrubbed: DataFrame, offsets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join the `compute_ship_offsets` output, fill null `displacement` with cargo plus offset and add `disp_imputed`."""
    estimate = F.col("cargo_on_board") + F.col("offset_used")
    imputed_cols = {
        "disp_imputed": F.isnull("displacement") & estimate.isNotNull(),
        "displacement": F.coalesce("displacement", estimate),
    }
    return scrubbed.join(offsets, [*scope, "ship_id"], "left").withColumns(imputed_cols)


def _collect_offsets(parsed_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Collect each ship's `offsets` (at most one per day) into an array reused by every pass of the fleet median."""
    return parsed_df.groupBy(*scope, "ship_id").agg(
        F.collect_list(daily_offset()).alias("offsets")
    )


def _offset_columns_with_fallback(fleet_offset: Column) -> list[Column]:
    offset = F.coalesce(array_median(F.col("offsets")), fleet_offset)
    return [
        F.col("ship_id"),
        offset.alias("offset_used"),
        (F.size("offsets") == 0).alias("is_borrowed"),
    ]
