"""Alert decisions for every reading in the feed: sent, or the reason no alert was sent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.alerts.feed import (
    TIME_ORDER,
    filter_alert_candidates,
    sequence_by_event_time,
    time_bucket,
)
from keelson.alerts.readings import AlertPolicy, level_name
from keelson.alerts.sending import select_sent_alerts
from keelson.alerts.thinning import READINGS_PER_BATCH
from keelson.operators.joins import salted_join


def decide_alerts(
    readings: DataFrame,
    policy: AlertPolicy = AlertPolicy(),
    readings_at_once: int = READINGS_PER_BATCH,
) -> DataFrame:
    """Replay the full feed in event-time order and label each reading as sent, or with the reason it was not."""
    feed = sequence_by_event_time(readings, policy)
    level = F.col("level")
    previous_level = F.col("previous_level")

    # Time buckets are one resend window long, so an alert can only suppress readings in its own bucket and the next.
    period = time_bucket(policy.period_micros)
    join_keys = ["ship_id", "level", "period"]
    alerts_by_period = (
        select_sent_alerts(
            filter_alert_candidates(feed, policy), policy, readings_at_once
        )
        .withColumn("period", F.explode(F.array(period, period + 1)))
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct(*TIME_ORDER)).alias("alerts"))
    )

    def suppresses_reading(alert: Column) -> Column:
        return (alert < F.struct(*TIME_ORDER)) & (
            F.col("time") - alert["time"] < policy.resend_micros
        )

    decision = (
        F.when(level == 0, "quiet")
        .when(level < previous_level, "fell")
        .when(F.array_contains("alerts.reading_id", F.col("reading_id")), "sent")
        .when(
            (level == previous_level) & F.exists("alerts", suppresses_reading), "repeat"
        )
        .otherwise("capped")
    )
    return salted_join(
        feed.withColumn("period", period),
        alerts_by_period,
        join_keys,
        "reading_id",
        "left",
    ).select(
        "reading_id",
        "ship_id",
        level_name(level).alias("alert_level"),
        level_name(previous_level).alias("previous_level"),
        decision.alias("decision"),
    )
