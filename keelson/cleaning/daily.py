"""Build and read the clean daily table, the base table for all fleet analyses."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.cleaning.features import SteadyStateLimits, with_physics, with_ship_type
from keelson.cleaning.fuel import with_fuel_target
from keelson.cleaning.impute import (
    impute_displacement,
    impute_sea_temp,
    compute_ship_offsets,
)
from keelson.cleaning.reports import (
    PARSED_COLUMNS,
    QUARTER,
    keep_by_quarter,
    parse_candidate_reports,
    parse_reports,
    dedup_order,
)
from keelson.cleaning.scrub import scrub
from keelson.maintenance.history import with_maintenance_history
from keelson.scratch import materialize_wide
from keelson.sources.formats import build_reader
from keelson.sources.schemas import FUEL_COLUMNS, MEASUREMENT_COLUMNS

CLEAN_DAILY = "clean_daily"

# Source columns for the daily fuel, speed, load and steady-state values.
CORE_COLUMNS = (
    *(
        "avg_speed",
        "speed_through_water",
        "diff_stw_sog_slip",
        "displacement",
        "cargo_on_board",
    ),
    *("wind_scale", "hours_full_speed", "horse_power", *FUEL_COLUMNS.values()),
)

CLEAN_COLUMNS = {
    "ship_id": "string",
    "day": "int",
    "voyage": "string",
    **dict.fromkeys(MEASUREMENT_COLUMNS, "double"),
    "predict_fuel": "string",
    "is_hidden": "boolean",
    "foc_eq": "double",
    "foc_eq24": "double",
    "n_fuels": "int",
    "main_fuel": "string",
    "swt_imputed": "boolean",
    "disp_imputed": "boolean",
    "stw_sog_gap": "double",
    "speed_suspect": "boolean",
    "trim_m": "double",
    "v3d23": "double",
    "log_v3d23": "double",
    "ship_type": "string",
    "steady": "boolean",
    "days_since_hull": "int",
    "days_since_prop": "int",
    "days_since_dd": "int",
    "last_event_type": "string",
    "last_event_prop_cond": "string",
    "last_event_had_hard_fouling": "int",
    "fouling_severity_score": "double",
}
CLEAN_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CLEAN_COLUMNS.items())


def enrich_days(
    parsed: DataFrame,
    events: DataFrame,
    ships: DataFrame,
    scope: Sequence[str] = (),
    offsets: DataFrame | None = None,
    steady: SteadyStateLimits = SteadyStateLimits(),
    partitions: int | None = None,
    first_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Scrub, impute and enrich parsed reports, keeping intermediate columns as well as `CLEAN_COLUMNS`.

    Scrubbing runs before imputation so that invalid values are not propagated, and imputation runs before the physics
    features so that days with missing displacement still get them. All windows share one shuffle by ship, with
    `partitions` as the partition count if given. `offsets` defaults to `compute_ship_offsets` of these reports. With
    `offsets` and no `scope`, a day may have several reports; the same shuffle deduplicates them, keeping the first
    in `first_by` order.
    """
    ship_attributes = with_ship_type(
        compute_ship_offsets(parsed, scope) if offsets is None else offsets, ships
    )
    if partitions:
        ship_attributes = ship_attributes.repartition(partitions, *scope, "ship_id")
    return (
        with_fuel_target(scrub(parsed))
        .transform(with_maintenance_history, events, scope, partitions, first_by)
        .transform(impute_sea_temp, scope)
        .transform(impute_displacement, ship_attributes, scope)
        .transform(with_physics, steady)
    )


def build_clean_daily(
    reports: DataFrame,
    events: DataFrame,
    ships: DataFrame,
    needed: Sequence[str] = PARSED_COLUMNS,
    n_reports: float = math.inf,
    steady: SteadyStateLimits = SteadyStateLimits(),
    partitions: int | None = None,
    read_in_parts: bool = False,
) -> DataFrame:
    """Build one clean row per ship and day from raw reports, aligned maintenance events and the ship register.

    Four arguments only affect performance. `needed` lists the columns the caller will use, which are then read only
    once. `n_reports` lets the median for a small fleet skip the passes that a large one requires. Setting `partitions`
    to the bucket count of a table bucketed by ship lets the result be written to it without another shuffle.
    `read_in_parts` materializes fleet-wide dependencies up front, for a table that is read a subset of ships at a time.

    The full set of columns is too wide to shuffle twice, so it is shuffled by ship once and deduplicated in that
    shuffle. Only the two weight columns used for the ship offsets are read a second time.
    """
    if set(needed) == set(PARSED_COLUMNS):
        parsed = parse_candidate_reports(reports, store_floods=read_in_parts)
        first_by = dedup_order()
        deduplicated = keep_by_quarter(parsed.withColumn("quarter", F.expr(QUARTER)))
    else:
        parsed = parse_reports(reports, bundled=needed)
        first_by = ()
        deduplicated = parsed
    offsets = compute_ship_offsets(deduplicated, n_reports=n_reports)
    if read_in_parts:
        offsets = materialize_wide(offsets)
    enriched = enrich_days(
        parsed,
        events,
        ships,
        offsets=offsets,
        steady=steady,
        partitions=partitions,
        first_by=first_by,
    )
    return enriched.select(*CLEAN_COLUMNS)


def read_clean_daily(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a clean daily table from Parquet or CSV."""
    return build_reader(spark, CLEAN_SCHEMA, file_format).load(path)
