"""Enrich sent and open alerts with hull history, a recommended action and a message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.alerts.feed import filter_alert_candidates, sequence_by_event_time
from keelson.alerts.readings import AlertPolicy, level_name, filter_valid_readings
from keelson.alerts.sending import select_sent_alerts
from keelson.functions.calendar import (
    day_index,
    format_iso_timestamp,
    micros_to_timestamp,
)
from keelson.maintenance.history import WORN_OUT_CLEANING_THRESHOLD, with_hull_history
from keelson.operators.joins import salted_join

_MESSAGE_TEMPLATE = (
    "Ship %s is at %s level with a speed loss of %.1f%%, triggered at %s. %s"
)
_RECOMMENDATIONS = {
    "evaluate_drydock": "Cleaning no longer lasts: evaluate a dry dock.",
    "schedule_cleaning": "Schedule an underwater cleaning.",
}


def build_alert_details(
    readings: DataFrame, events: DataFrame, policy: AlertPolicy = AlertPolicy()
) -> DataFrame:
    """Return every sent alert with its trigger time, the hull history as of that day, and a recommended action."""
    feed = sequence_by_event_time(readings, policy)
    sent_readings = feed.join(
        select_sent_alerts(filter_alert_candidates(feed, policy), policy),
        "reading_id",
        "semi",
    )
    alerts = sent_readings.withColumns(
        dict.fromkeys(["read_at", "triggered_at"], micros_to_timestamp(F.col("time")))
    )
    # The daily cap bounds each ship's alert count by the number of days, which the as-of join requires.
    return _enrich_alerts(alerts, events, "reading_id", "day")


def open_alerts(
    readings: DataFrame, events: DataFrame, policy: AlertPolicy = AlertPolicy()
) -> DataFrame:
    """Return each ship whose latest reading is above normal, with the start time of its current streak at that level.

    The streak starts after the latest reading at any other level, which avoids sorting each ship's readings.
    """
    sort_key = F.struct("read_at", "reading_id", "reported_loss_pct")
    level = policy.level(F.col("reported_loss_pct"))
    classified = filter_valid_readings(readings).select(
        "ship_id", sort_key.alias("place"), level.alias("level")
    )
    latest_per_level = classified.groupBy("ship_id", "level").agg(
        F.max("place").alias("place"), F.count("*").alias("n")
    )
    newest_first = F.sort_array(F.collect_list(F.struct("place", "level")), asc=False)
    ship_status = latest_per_level.groupBy("ship_id").agg(
        newest_first[0].alias("current"),
        F.get(newest_first, 1)["place"].alias("break"),
        F.sum("n").alias("n"),
    )
    alerting_ship_readings = salted_join(
        classified,
        ship_status.filter("current.level > 0"),
        ["ship_id"],
        "place",
        size="n",
    )
    streak_groups = alerting_ship_readings.filter(
        "break IS NULL OR place > break"
    ).groupBy("ship_id")
    streaks = streak_groups.agg(
        F.min("place.read_at").alias("triggered_at"),
        F.first("current").alias("current"),
    )
    return _enrich_alerts(
        streaks.select("ship_id", "triggered_at", "current.level", "current.place.*"),
        events,
    )


def _enrich_alerts(
    alerts: DataFrame, events: DataFrame, *extra_columns: str
) -> DataFrame:
    is_worn_out = F.col("n_cleanings") >= WORN_OUT_CLEANING_THRESHOLD
    action, advice = (
        F.when(is_worn_out, drydock).otherwise(cleaning)
        for drydock, cleaning in (_RECOMMENDATIONS, _RECOMMENDATIONS.values())
    )
    level = level_name(F.col("level"))
    triggered_at = format_iso_timestamp(F.col("triggered_at"))
    return with_hull_history(
        alerts.withColumn("day", day_index(F.col("read_at"))), events
    ).select(
        "ship_id",
        level.alias("alert_level"),
        "reported_loss_pct",
        triggered_at.alias("triggered_at"),
        "days_since_cleaning",
        "found_day",
        "fouling_types",
        "fouling_severity",
        action.alias("action"),
        F.format_string(
            _MESSAGE_TEMPLATE,
            "ship_id",
            level,
            "reported_loss_pct",
            triggered_at,
            advice,
        ).alias("message"),
        *extra_columns,
    )
