"""Queries and jobs for cleaning noon reports, both as individual steps and as a full pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.cleaning import features, gate, impute, profile
from keelson.cleaning.daily import enrich_days
from keelson.cleaning.fuel import with_fuel_target
from keelson.cleaning.reports import (
    DAY_KEY,
    PARSED_COLUMNS,
    count_duplicates,
    parse_reports,
)
from keelson.cleaning.scrub import SCRUBBED_COLUMNS, build_audit_log, scrub
from keelson.operators.expectations import Check
from keelson.plans.fleet import Fleet
from keelson.scratch import materialize, new_scratch_path
from keelson.sources.formats import Layout
from keelson.sources.runs import RunTable
from keelson.sources.store import Store

AUDIT_TABLE = "audit"


def noon_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by ship and day, counting the copies and versions received."""
    return count_duplicates(Fleet(spark, data_dir).table("noon_reports"))


def noon_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deduplicated reports into numeric columns, recording their HIDDEN and PREDICT markers."""
    return parse_reports(
        Fleet(spark, data_dir).table("noon_reports"), bundled=PARSED_COLUMNS
    )


def fuel_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each day's five fuel types into one energy-equivalent value so that days are comparable."""
    days = with_fuel_target(Fleet(spark, data_dir).parsed)
    return days.select(*DAY_KEY, "foc_eq", "foc_eq24", "n_fuels", "main_fuel")


def outlier_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out implausible measurements and flag days where speed through water and speed over ground conflict."""
    return scrub(Fleet(spark, data_dir).parsed).select(
        *DAY_KEY, *SCRUBBED_COLUMNS, "stw_sog_gap", "speed_suspect"
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an audit log of scrubbed or flagged values and write it as sorted CSV for the data owners."""
    audit_log = materialize(build_audit_log(Fleet(spark, data_dir).parsed))
    with Store(spark, output_dir).commit() as commit:
        commit.replace(
            AUDIT_TABLE, audit_log, Layout("csv", order=[*DAY_KEY, "column_name"])
        )
    return audit_log


def sea_temp_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sea temperatures from each ship's own time series."""
    return impute.impute_sea_temp(Fleet(spark, data_dir).parsed).select(
        *DAY_KEY, "sea_water_temp", "swt_imputed"
    )


def displacement_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing displacements from cargo weight and the ship's typical non-cargo weight."""
    return _with_imputed_displacement(Fleet(spark, data_dir)).select(
        *DAY_KEY, "displacement", "disp_imputed", "offset_used"
    )


def physics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's trim, mean draft, Admiralty power term, ship type and steady-state flag."""
    fleet = Fleet(spark, data_dir)
    days = features.with_ship_type(
        features.with_physics(_with_imputed_displacement(fleet), fleet.steady),
        fleet.ships,
    )
    return days.select(
        *DAY_KEY, "trim_m", "mid_draft", "v3d23", "log_v3d23", "ship_type", "steady"
    )


def weather_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each day's wind, sea and swell into longitudinal and transverse components relative to the ship."""
    return features.compute_weather_vectors(Fleet(spark, data_dir).parsed)


def steady_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the steady-state feature table with fouling indicators, propeller score and power-to-speed ratio."""
    fleet = Fleet(spark, data_dir)
    return features.build_steady_state_features(
        enrich_days(fleet.parsed, **fleet.cleaning_inputs)
    )


def clean_daily_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all cleaning steps and store the clean daily table as Parquet."""
    return Fleet(spark, data_dir).save_clean(Store(spark, output_dir))


def clean_table_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checks: Sequence[Check] = (),
) -> DataFrame:
    """Run the clean and raw daily tables through the release quality gate and return the check results for each."""
    fleet = Fleet(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark, "output")
    reports = fleet.table("noon_reports")
    run_tables = {
        name: RunTable(spark, f"{base_dir}/{name}") for name in ("clean", "raw")
    }
    gate.release_clean_table(
        reports,
        fleet.events,
        fleet.ships,
        run_tables["clean"],
        checks,
        steady=fleet.steady,
    )
    gate.release_raw_table(reports, run_tables["raw"], checks)
    clean_results, raw_results = (
        table.last_verdict().select(F.lit(stage).alias("stage"), "*")
        for stage, table in run_tables.items()
    )
    return clean_results.union(raw_results)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ship's reports for duplicate, missing, masked, scrubbed and usable data."""
    fleet = Fleet(spark, data_dir)
    return profile.profile_ships(fleet.table("noon_reports"), fleet.steady)


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each raw measurement for reviewing the plausibility limits."""
    return profile.profile_sensors(Fleet(spark, data_dir).table("noon_reports"))


def _with_imputed_displacement(fleet: Fleet) -> DataFrame:
    offsets = impute.compute_ship_offsets(fleet.parsed, n_reports=fleet.n_reports)
    return impute.impute_displacement(scrub(fleet.parsed), offsets)
