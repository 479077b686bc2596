"""Streaming jobs that dispatch alerts and maintain the active alerts table from monitor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.alerts.feed import (
    TIME_ORDER,
    build_feed,
    filter_alert_candidates,
    sequence_feed,
)
from keelson.alerts.readings import AlertPolicy, level_name, filter_valid_readings
from keelson.alerts.sending import select_sent_alerts
from keelson.functions.calendar import DAY_MICROS
from keelson.operators.top import top_n_per_key
from keelson.scratch import materialize
from keelson.sources.formats import Layout
from keelson.sources.store import Commit, Store
from keelson.streaming.runner import SHIP_BUCKETS, by_ship, start_stream

ALERT_LOG = "alert_log"
ALERT_STATE = "alert_state"
ACTIVE_ALERTS = "active_alerts"


def start_alert_dispatch(
    readings: DataFrame,
    store: Store,
    policy: AlertPolicy = AlertPolicy(),
    every: str | None = None,
    buckets: int = SHIP_BUCKETS,
) -> StreamingQuery:
    """Append outgoing alerts to a log partitioned by level, ignoring out-of-order readings.

    Each ship's state is one stored row with its last reading and its alerts from the last day. Prepending these
    to each micro-batch lets the stream reuse the batch replay logic, including its hot-key handling.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.has_applied("dispatch", batch_id):
            with store.commit("dispatch", batch_id) as commit:
                _dispatch_batch(
                    build_feed(batch, policy), policy, store, commit, buckets
                )

    return start_stream(readings, store, process_batch, every)


def start_active_alerts(
    readings: DataFrame,
    store: Store,
    policy: AlertPolicy = AlertPolicy(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table of ships whose latest reading is above the normal alert level.

    Ships at the normal level are also kept in state, so a late-arriving older reading cannot reactivate their alert.
    """
    latest = F.max(F.struct("read_at", "reading_id", "reported_loss_pct")).alias(
        "latest"
    )
    latest_readings = (
        filter_valid_readings(readings)
        .groupBy("ship_id")
        .agg(latest)
        .select("ship_id", "latest.*")
    )
    classified = latest_readings.withColumn(
        "alert_level", level_name(policy.level(F.col("reported_loss_pct")))
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with store.commit() as commit:
            commit.upsert(
                ACTIVE_ALERTS,
                batch,
                by_ship(buckets=1, visible="alert_level <> 'normal'"),
            )

    return start_stream(classified, store, process_batch, every)


def _dispatch_batch(
    incoming: DataFrame, policy: AlertPolicy, store: Store, commit: Commit, buckets: int
) -> None:
    state = None
    feed = incoming.withColumn("is_new", F.lit(True))
    if store.has(ALERT_STATE):
        state = store.read(ALERT_STATE, matching=incoming.select("ship_id").distinct())
        feed = feed.unionByName(state.select("last.*", F.lit(False).alias("is_new")))
    sequenced = materialize(sequence_feed(feed, ["is_new", "arrival", "reading_id"]))
    new_candidates = candidates = filter_alert_candidates(
        sequenced.filter("is_new"), policy
    )
    if state is not None:
        # Replay prior alerts as escalations so all are selected again, restoring resend windows and the daily count.
        prior_alerts = state.select(F.inline("recent")).withColumn(
            "is_rise", F.lit(True)
        )
        candidates = prior_alerts.unionByName(
            new_candidates.select(*prior_alerts.columns)
        )
    sent = materialize(select_sent_alerts(candidates, policy))

    def is_unexpired(alert: Column) -> Column:
        return alert["time"] >= F.col("last.time") - max(
            policy.resend_micros, DAY_MICROS
        )

    latest = top_n_per_key(
        sequenced, ["ship_id"], [F.desc(name) for name in TIME_ORDER]
    )
    recent = sent.groupBy("ship_id").agg(
        F.collect_list(F.struct(*sent.columns)).alias("recent")
    )
    new_state = latest.select(
        "ship_id", F.struct(*incoming.columns).alias("last")
    ).join(recent, "ship_id", "left")
    level = level_name(F.col("level")).alias("alert_level")
    alerts = new_candidates.join(sent, "reading_id", "semi").select(
        "reading_id", "ship_id", level, "reported_loss_pct"
    )
    commit.upsert(
        ALERT_STATE,
        new_state.withColumn("recent", F.filter("recent", is_unexpired)),
        by_ship(buckets),
    )
    commit.append(ALERT_LOG, alerts, Layout(folder_by=["alert_level"]))
