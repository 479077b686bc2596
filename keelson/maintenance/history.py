"""Point-in-time maintenance history for each ship.

The log is pre-aggregated to one row per ship and event day, so duplicate entries add no cost to the
window functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.maintenance.events import (
    DRY_DOCK,
    FOULING_WEIGHTS,
    HULL_RESET_EVENTS,
    PROPELLER_RESET_EVENTS,
    is_physical_event,
    is_event_type,
    is_reset_event,
)
from keelson.operators.joins import asof_join, salted_join

# Maps each days-since counter to the event types that reset it.
CLOCK_RESET_EVENTS = {
    "days_since_hull": HULL_RESET_EVENTS,
    "days_since_prop": PROPELLER_RESET_EVENTS,
    "days_since_dd": (DRY_DOCK,),
}

# Each cleaning wears the coating; after this many, further cleanings are no longer cost-effective.
WORN_OUT_CLEANING_THRESHOLD = 3


def with_maintenance_history(
    days: DataFrame,
    events: DataFrame,
    scope: Sequence[str] = (),
    partitions: int | None = None,
    first_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Add the three days-since counters and the latest physical event's findings as of each row's day (no lookahead).

    When `scope` is empty, `partitions` sets the number of output partitions, keyed by ship, and `first_by`
    deduplicates by ship and day, keeping the first row in that sort order.
    """
    if scope:
        # The same ship and day can appear in many scopes, so compute its history once and join it back.
        keys = ["ship_id", "day"]
        return salted_join(
            days,
            with_maintenance_history(days.select(keys).distinct(), events),
            keys,
            F.struct(*scope),
        )
    last_event = F.col("_last_event")
    history_columns = {
        **{counter: F.try_subtract("day", counter) for counter in CLOCK_RESET_EVENTS},
        "last_event_id": last_event["event_id"],
        "last_event_type": F.when(last_event.isNull(), "NONE").otherwise(
            last_event["event_type"]
        ),
        "last_event_prop_cond": last_event["propeller_condition"],
        "last_event_had_hard_fouling": last_event["had_hard_fouling"],
        "fouling_severity_score": last_event["fouling_severity"].cast("double"),
        "last_event_fouling": last_event["known_fouling"],
    }
    joined_df = asof_join(
        days, _build_timeline(events), ["ship_id"], "day", partitions, first_by
    )
    return joined_df.withColumns(history_columns).drop("_last_event")


def with_hull_history(days: DataFrame, events: DataFrame) -> DataFrame:
    """Add `days_since_cleaning`, `n_cleanings` and the latest fouling findings, including those from inspections.

    `n_cleanings` is the running total of in-water hull or propeller cleanings.
    """
    finding = F.struct(
        "event_id",
        F.col("event_day").alias("found_day"),
        "fouling_types",
        "fouling_severity",
    )
    timeline_df = events.groupBy("ship_id", F.col("event_day").alias("day")).agg(
        _latest_event_day(HULL_RESET_EVENTS).alias("_cleaned_on"),
        F.count_if(is_reset_event() & ~is_event_type(DRY_DOCK)).alias("n_cleanings"),
        F.max(F.when(F.size("fouling_types") > 0, finding)).alias("_finding"),
    )
    cumulative_cleanings = F.sum("n_cleanings").over(
        Window.partitionBy("ship_id").orderBy("day")
    )
    history_columns = {
        "days_since_cleaning": F.try_subtract("day", "_cleaned_on"),
        "n_cleanings": F.zeroifnull("n_cleanings"),
        **{
            name: F.col("_finding")[name]
            for name in ("found_day", "fouling_types", "fouling_severity")
        },
    }
    joined_df = asof_join(
        days,
        timeline_df.withColumn("n_cleanings", cumulative_cleanings),
        ["ship_id"],
        "day",
    )
    return joined_df.withColumns(history_columns).drop("_cleaned_on", "_finding")


def with_resets(events: DataFrame) -> DataFrame:
    """Add the components each event reset and the days since the last hull reset. Inspections are not resets."""
    ship_window = Window.partitionBy("ship_id").orderBy("event_day")
    days_since_hull_df = (
        events.groupBy("ship_id", "event_day")
        .agg(_latest_event_day(HULL_RESET_EVENTS).alias("cleaned_on"))
        .withColumn(
            "days_since_hull_at_event",
            F.try_subtract("event_day", F.max("cleaned_on").over(ship_window)),
        )
        .drop("cleaned_on")
    )
    resets = F.array(
        F.when(is_event_type(*HULL_RESET_EVENTS), "hull"),
        F.when(is_event_type(*PROPELLER_RESET_EVENTS), "propeller"),
    )
    return (
        salted_join(events, days_since_hull_df, ["ship_id", "event_day"], "event_id")
        .withColumn("resets", F.array_compact(resets))
        .withColumn("is_inspection_only", F.size("resets") == 0)
    )


def get_latest_propeller_condition(events: DataFrame) -> DataFrame:
    """Return each ship's latest non-null propeller condition recorded during propeller maintenance."""
    conditions_df = events.filter(
        is_event_type(*PROPELLER_RESET_EVENTS)
        & F.col("propeller_condition").isNotNull()
    )
    latest_condition = F.max_by(
        "propeller_condition", F.struct("event_day", "event_id")
    )
    return conditions_df.groupBy("ship_id").agg(
        latest_condition.alias("propeller_condition")
    )


def _build_timeline(events: DataFrame) -> DataFrame:
    """Aggregate to one row per ship and event day, with that day's last physical event.

    Each counter column holds the day if the counter was reset on it, and null otherwise.
    """
    known_fouling = F.array_intersect(
        "fouling_types", F.lit(list(FOULING_WEIGHTS))
    ).alias("known_fouling")
    findings = F.struct(
        "event_id",
        "event_type",
        "propeller_condition",
        "had_hard_fouling",
        "fouling_severity",
        known_fouling,
    )
    return events.groupBy("ship_id", F.col("event_day").alias("day")).agg(
        *[
            _latest_event_day(event_types).alias(counter)
            for counter, event_types in CLOCK_RESET_EVENTS.items()
        ],
        F.max(F.when(is_physical_event(), findings)).alias("_last_event"),
    )


def _latest_event_day(event_types: Sequence[str]) -> Column:
    return F.max(F.when(is_event_type(*event_types), F.col("event_day")))
