"""Batch generation of period reports, each covering one ship over a requested date range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.calendar import day_index
from keelson.functions.cells import at_least_zero, null_as_false
from keelson.operators.joins import salted_join
from keelson.publishing.documents import listed, or_empty
from keelson.speed_loss.series import FUEL_T_PER_LOSS_POINT

# Ships with more requests than this are salted across multiple tasks to limit skew.
REQUESTS_PER_TASK = 500

SUMMARY_COLUMNS = (
    "n_days",
    "avg_speed_loss_pct",
    "max_speed_loss_pct",
    "fuel_waste_mt",
    "n_events",
)


def build_period_reports(
    requests: DataFrame,
    series: DataFrame,
    events: DataFrame,
    requests_per_task: int = REQUESTS_PER_TASK,
) -> DataFrame:
    """Return each request with `is_valid` and, if valid, its summary, `speed_loss_trend` and `maintenance_events`.

    Each ship's history is aggregated into a single row of per-day arrays, which each request filters to its date range.
    This avoids a range join between requests and days. Duplicate log entries are listed once, with their count.
    """
    loss_history = series.groupBy("ship_id").agg(
        listed(F.struct("day", "speed_loss_pct"), ["day"]).alias("days")
    )
    event_counts = events.groupBy("ship_id", "event_day", "event_type").agg(
        F.count("*").alias("n_entries")
    )
    event_log = event_counts.groupBy("ship_id").agg(
        listed(F.struct(*event_counts.columns[1:]), ["event_day"]).alias("log")
    )
    histories = loss_history.join(event_log, "ship_id", "full")

    def filter_to_period(history_col: str, day_field: str) -> Column:
        filtered = F.filter(
            or_empty(history_col),
            lambda entry: entry[day_field].between(F.col("_from"), F.col("_to")),
        )
        return F.when(F.col("is_valid"), filtered)

    periods = requests.withColumns(
        {
            "is_valid": F.isnotnull("ship_id")
            & null_as_false(F.col("date_from") <= F.col("date_to")),
            "_from": day_index(F.col("date_from")),
            "_to": day_index(F.col("date_to")),
        }
    )
    losses = F.col("speed_loss_trend.speed_loss_pct")
    summary_cols = {
        "n_days": F.array_size(losses).cast("long"),
        "avg_speed_loss_pct": F.try_divide(
            _array_sum(losses, "double"), F.array_size(losses)
        ),
        "max_speed_loss_pct": F.array_max(losses),
        "fuel_waste_mt": FUEL_T_PER_LOSS_POINT
        * _array_sum(F.transform(losses, at_least_zero), "double"),
        "n_events": _array_sum(F.col("maintenance_events.n_entries"), "long"),
    }
    period_cols = {
        "speed_loss_trend": filter_to_period("days", "day"),
        "maintenance_events": filter_to_period("log", "event_day"),
    }
    # Use a sort-merge join: Spark sizes each array as one element, so it could broadcast histories that are too large.
    return (
        salted_join(
            periods,
            histories.hint("merge"),
            ["ship_id"],
            "request_id",
            "left",
            requests_per_task,
        )
        .withColumns(period_cols)
        .withColumns(summary_cols)
        .select(
            *requests.columns,
            "is_valid",
            *SUMMARY_COLUMNS,
            "speed_loss_trend",
            "maintenance_events"
        )
    )


def _array_sum(values: Column, data_type: str) -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
