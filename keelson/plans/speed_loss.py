"""Plans for daily and per-ship speed loss metrics."""

from pyspark.sql import DataFrame, SparkSession

from keelson.cleaning.reports import DAY_KEY
from keelson.maintenance.history import get_latest_propeller_condition
from keelson.plans.fleet import Fleet
from keelson.speed_loss import components, extra_fuel, rpm_bins, series, state
from keelson.speed_loss.clean_hull import mark_reference_days


def reference_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's clean-hull reference days and the rule that selected them."""
    days = mark_reference_days(Fleet(spark, data_dir).clean_core)
    return days.filter("is_reference").select(*DAY_KEY, "rule_used", "n_ref_days")


def fuel_reference_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each steady day's fuel consumption with the ship's clean-hull fuel curve."""
    series_df = Fleet(spark, data_dir).series
    return series_df.select(*DAY_KEY, "foc_eq24", "reference_foc", "residual")


def thrust_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residuals that measure hull drag (thrust at a given speed) and propeller wear (fuel per thrust)."""
    series_df = Fleet(spark, data_dir).series
    return series_df.select(*DAY_KEY, "hull_resid", "prop_resid", "has_thrust_model")


def hull_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's intervals between hull cleanings, with the zero-loss baseline for each interval."""
    return series.summarize_hull_intervals(Fleet(spark, data_dir).series)


def speed_loss_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each steady day's speed loss relative to the ship's clean-hull baseline, with its rolling mean."""
    return Fleet(spark, data_dir).series.select(*series.LOSS_COLUMNS)


def monthly_loss_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ship's monthly mean speed loss and flag months with an anomalous jump."""
    return series.compute_monthly_losses(Fleet(spark, data_dir).series)


def loss_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ship's recent speed loss to its hull or propeller."""
    return state.compute_ship_states(Fleet(spark, data_dir).series).select(
        "ship_id", *state.ATTRIBUTION_COLUMNS
    )


def fouling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's fouling rate, in percentage points of speed loss per 100 days."""
    states = state.compute_ship_states(Fleet(spark, data_dir).series)
    return states.select("ship_id", "n_intervals", "fouling_rate_pct_per_100d")


def ship_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's current speed loss, status, trend and last known propeller condition."""
    fleet = Fleet(spark, data_dir)
    latest_states = state.compute_ship_states(fleet.series).select(
        *state.LATEST_COLUMNS
    )
    return latest_states.join(
        get_latest_propeller_condition(fleet.events), "ship_id", "left"
    )


def drydock_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ships that need dry docking due to critical speed loss or rapid fouling, with a rationale."""
    metric_cols = ("current_speed_loss_pct", "fouling_rate_pct_per_100d")
    states = state.compute_ship_states(Fleet(spark, data_dir).series)
    return states.select("ship_id", "recommend_drydock", *metric_cols, "rationale")


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per ship: current speed loss, status, cause, trend and dry-dock recommendation."""
    return state.fleet_summary(state.compute_ship_states(Fleet(spark, data_dir).series))


def rpm_bin_speed_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure speed loss directly, relative to the post-cleaning speed in the same RPM bin."""
    return rpm_bins.compute_speed_loss_at_equal_rpm(
        Fleet(spark, data_dir).clean_for("me_avg_rpm")
    )


def rpm_bin_fouling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between fuel consumption and time since hull cleaning within RPM bins."""
    return rpm_bins.compute_fouling_correlation(
        Fleet(spark, data_dir).clean_for("me_avg_rpm")
    )


def clean_hull_extra_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each steady day's fuel consumption above the clean-hull baseline, in tonnes."""
    return extra_fuel.compute_extra_fuel(Fleet(spark, data_dir).series)


def extra_fuel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ship's recent extra fuel to hull, propeller and other causes."""
    fleet = Fleet(spark, data_dir)
    return extra_fuel.split_recent_extra_fuel(
        fleet.stored_series, fleet.assessed_cards()
    )


def daily_fuel_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each steady day's extra fuel into that day's wind, draft, hull and propeller components."""
    return components.compute_daily_components(Fleet(spark, data_dir).series)
