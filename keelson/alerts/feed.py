"""Sequence each ship's readings and select the alert candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.alerts.readings import AlertPolicy, filter_valid_readings
from keelson.functions.calendar import DAY_MICROS, timestamp_to_micros
from keelson.functions.cells import null_as_false
from keelson.operators.ordered import BLOCK, with_preceding_max
from keelson.scratch import materialize

TIME_ORDER = ("time", "arrival", "reading_id")


def build_feed(readings: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Return the deduplicated valid readings with their `level`, and their `time` and `arrival` in microseconds."""
    feed = filter_valid_readings(readings).select(
        "ship_id",
        timestamp_to_micros(F.col("read_at")).alias("time"),
        timestamp_to_micros(F.col("received_at")).alias("arrival"),
        "reading_id",
        "reported_loss_pct",
        policy.level(F.col("reported_loss_pct")).alias("level"),
    )
    return feed.distinct()


def sequence_feed(feed: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Process each ship's feed in the given order, drop stale (out-of-order) readings, and add `previous_level`.

    `earlier_rises` is a lower bound on the ship's earlier escalations (level increases) on the reading's date.
    """
    latest = F.col("_latest")
    feed_with_latest = with_preceding_max(
        feed, ["ship_id"], order_by, F.struct(*TIME_ORDER, "level"), "_latest"
    )
    is_stale = null_as_false(F.struct(*TIME_ORDER, "level") <= latest)
    daily_window = Window.partitionBy(
        "ship_id", BLOCK, time_bucket(DAY_MICROS)
    ).orderBy(*TIME_ORDER)
    n_escalations = F.count_if(F.col("level") > latest["level"]).over(
        daily_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_columns = {
        "previous_level": F.zeroifnull(latest["level"]),
        "earlier_rises": n_escalations,
    }
    return (
        feed_with_latest.filter(~is_stale)
        .withColumns(new_columns)
        .drop("_latest", BLOCK)
    )


def sequence_by_event_time(readings: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Apply `sequence_feed` in event-time order and materialize. Arrival time is ignored, so no reading is stale."""
    feed = build_feed(readings, policy).withColumn("arrival", F.lit(0).cast("long"))
    return materialize(sequence_feed(feed, TIME_ORDER))


def filter_alert_candidates(
    sequenced_feed: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Keep the `sequence_feed` rows that are above normal, not de-escalations, and not capped by escalations alone."""
    level = F.col("level")
    previous_level = F.col("previous_level")
    is_candidate = (
        (level > 0)
        & (level >= previous_level)
        & (F.col("earlier_rises") < policy.daily_cap)
    )
    return sequenced_feed.filter(is_candidate).withColumn(
        "is_rise", level > previous_level
    )


def time_bucket(bucket_micros: int) -> Column:
    """Floor-divide a reading's `time` by the bucket size, rounding down even for times before day zero."""
    return F.expr(f"(time - pmod(time, {bucket_micros})) DIV {bucket_micros}")
