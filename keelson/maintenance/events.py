"""Align maintenance events to the reports' day index and score fouling severity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.calendar import day_index, parse_iso_date
from keelson.functions.cells import null_as_false, lookup, strip, to_int, to_number
from keelson.sources.schemas import RAW_MAINTENANCE_COLUMNS

# Event types: DD dry dock, UWC underwater hull cleaning, PP propeller polish, UWI underwater inspection.
DRY_DOCK, INSPECTION = "DD", "UWI"
EVENT_TYPES = ("DD", "UWC", "PP", "UWI", "UWC+PP", "UWI+PP")
HULL_RESET_EVENTS = ("DD", "UWC", "UWC+PP")
PROPELLER_RESET_EVENTS = ("DD", "PP", "UWI+PP", "UWC+PP")

# Severity weight of each fouling type, and the types classed as hard (shell-forming) fouling.
FOULING_WEIGHTS = {"slime": 1, "algae": 2, "barnacle": 3, "calcium": 4, "tubeworm": 5}
HARD_FOULING = ("barnacle", "calcium", "tubeworm")

ALIGNED_COLUMNS = (
    "event_id",
    "ship_id",
    "event_type",
    "event_day",
    "propeller_condition",
    "fouling_types",
    "fouling_severity",
    "had_hard_fouling",
)


def is_event_type(*event_types: str) -> Column:
    """Return whether `event_type` exactly matches one of the given types, or false if it is null."""
    return null_as_false(F.col("event_type").isin(*event_types))


def is_reset_event() -> Column:
    """Return whether the event resets the hull or propeller condition."""
    return is_event_type(*HULL_RESET_EVENTS, *PROPELLER_RESET_EVENTS)


def is_physical_event() -> Column:
    """Return whether the event may have changed the ship's condition: true unless it is inspection-only."""
    return ~is_event_type(INSPECTION)


def align_events(df: DataFrame) -> DataFrame:
    """Normalize the maintenance log to an integer `event_day`, numeric drafts and fouling scores.

    Rows without a ship or day are dropped. `event_day` takes precedence over `event_date`. Either column, and any of
    the findings columns, may be missing from the input.
    """
    df = df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in RAW_MAINTENANCE_COLUMNS
            if name not in df.columns
        }
    )
    raw_day = F.col("event_day")
    day_from_date = F.when(
        raw_day.isNull(), day_index(parse_iso_date(F.col("event_date")))
    )
    fouling_text = F.lower(F.coalesce("hull_fouling_type", F.lit("")))
    fouling_types = F.array_remove(F.transform(F.split(fouling_text, ","), strip), "")
    severity = F.aggregate(
        fouling_types, F.lit(0), lambda acc, x: acc + lookup(x, FOULING_WEIGHTS, 0)
    )
    aligned_df = df.withColumns(
        {
            "event_day": day_from_date.otherwise(to_int(raw_day)),
            "draft_fwd_m": to_number(F.col("draft_fwd_m")),
            "draft_aft_m": to_number(F.col("draft_aft_m")),
            "fouling_types": fouling_types,
            "fouling_severity": severity,
            "had_hard_fouling": fouling_text.rlike("|".join(HARD_FOULING)).cast("int"),
        }
    )
    return aligned_df.filter("ship_id IS NOT NULL AND event_day IS NOT NULL").drop(
        "event_date"
    )
