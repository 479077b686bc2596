"""Plans for the maintenance log: time since maintenance, inspection findings and effects on speed loss."""

from pyspark.sql import DataFrame, SparkSession

from keelson.cleaning.reports import DAY_KEY, filter_keyed_reports
from keelson.maintenance.events import ALIGNED_COLUMNS
from keelson.maintenance.history import (
    CLOCK_RESET_EVENTS,
    with_maintenance_history,
    with_resets,
)
from keelson.plans.fleet import Fleet
from keelson.speed_loss.maintenance_effects import (
    attribute_by_findings,
    effect_by_type,
    with_recovery,
)

_EVENT_KEY_COLUMNS = ("event_id", "ship_id", "event_day", "event_type")


def maintenance_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align maintenance events to the reports' day index and score the fouling found by divers."""
    return Fleet(spark, data_dir).events.select(*ALIGNED_COLUMNS)


def maintenance_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since the last hull cleaning, propeller polish and dry dock for each reported day."""
    return _load_days_with_history(Fleet(spark, data_dir)).select(
        *DAY_KEY, *CLOCK_RESET_EVENTS
    )


def last_event_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings from the ship's latest physical maintenance as of each reported day."""
    finding_cols = (
        "last_event_type",
        "last_event_prop_cond",
        "last_event_had_hard_fouling",
        "fouling_severity_score",
    )
    return _load_days_with_history(Fleet(spark, data_dir)).select(
        *DAY_KEY, "last_event_id", *finding_cols
    )


def event_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components each event reset and the days since hull cleaning, which inspections do not reset."""
    events = with_resets(Fleet(spark, data_dir).events)
    return events.select(
        *_EVENT_KEY_COLUMNS, "resets", "is_inspection_only", "days_since_hull_at_event"
    )


def event_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed loss recovered by each event, comparing the month before with the month after."""
    fleet = Fleet(spark, data_dir)
    events = with_recovery(fleet.events, fleet.series)
    return events.select(
        *_EVENT_KEY_COLUMNS,
        "n_before",
        "n_after",
        "sl_before_pct",
        "sl_after_pct",
        "recovery_pct"
    )


def maintenance_effect_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide effect of each maintenance type, using inspections as the control group."""
    fleet = Fleet(spark, data_dir)
    return effect_by_type(fleet.events, fleet.series)


def rule_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute speed loss to the hull and propeller using only divers' findings."""
    return attribute_by_findings(Fleet(spark, data_dir).events)


def _load_days_with_history(fleet: Fleet) -> DataFrame:
    report_days = (
        filter_keyed_reports(fleet.table("noon_reports")).select(*DAY_KEY).distinct()
    )
    return with_maintenance_history(report_days, fleet.events)
