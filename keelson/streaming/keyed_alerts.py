"""Stateful alert dispatch, with per-ship state in Spark's state store and timeouts that expire resend windows.

    inbox --(staging query)--> handover/ --(stateful query)--> alert log

A stateful operator sends all rows for a key to one task, so hot keys must be reduced first to avoid skew.
The staging query passes other ships through unchanged. For a hot key, it reads the ship's state from the state store
and drops, in parallel, the readings that cannot trigger an alert. This does not affect the output.

The watermark follows the latest arrival time. A reading that took longer than `max_delay` to arrive is too stale to
alert on and is ignored, as is one delivered that far behind the latest arrival. Once the latest arrival is `max_delay`
past the end of a ship's windows, no reading can fall into them. A timeout then clears the windows, and removes the
ship's state entirely if its level is normal.
"""

import uuid
from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keelson.alerts.feed import (
    TIME_ORDER,
    build_feed,
    filter_alert_candidates,
    sequence_feed,
)
from keelson.alerts.memory import STATE_SCHEMA, Reading, ShipAlertState
from keelson.alerts.readings import AlertPolicy, level_name
from keelson.alerts.thinning import CANDIDATE_COLUMNS, prune_candidates
from keelson.functions.calendar import DAY_MICROS, DAY_ZERO, timestamp_to_micros
from keelson.operators.top import top_n_per_key
from keelson.scratch import materialize
from keelson.sources.formats import Layout
from keelson.sources.store import Store
from keelson.streaming.alerts import ALERT_LOG
from keelson.streaming.inbox import watch_parquet
from keelson.streaming.runner import Chain, catch_up, start_stream

MAX_DELAY = timedelta(days=30)
# A ship with more readings than this in one micro-batch is treated as a hot key.
HOT_KEY_READING_THRESHOLD = 10_000

STAGING_TABLE = "handover"

_CHECKPOINT = "_keyed_stream"
_DRAFTS = "_handover_drafts"
_STAGING_SCHEMA = (
    "ship_id string, time long, arrival long, reading_id long, reported_loss_pct double, level int, "
    "previous_level int, batch long"
)
_MISSING_SENTINEL = -1
_DAY_ZERO_MICROS = (DAY_ZERO - date(1970, 1, 1)).days * DAY_MICROS
_MICROSECOND = timedelta(microseconds=1)
_MILLISECOND = timedelta(milliseconds=1)


def start_keyed_dispatch(
    readings: DataFrame,
    store: Store,
    policy: AlertPolicy = AlertPolicy(),
    every: str | None = None,
    max_delay: timedelta = MAX_DELAY,
    flood_readings: int = HOT_KEY_READING_THRESHOLD,
) -> Chain:
    """Append outgoing alerts to a log partitioned by level, ignoring out-of-order readings.

    The output does not depend on micro-batch boundaries, restarts or the hot-key threshold `flood_readings`.
    """
    store.folder.make_folder(STAGING_TABLE)
    decision_query = _start_decision_stream(store, policy, max_delay)

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        if store.folder.exists(f"{STAGING_TABLE}/{batch_id}"):
            return
        feed = build_feed(batch, policy).where(
            F.col("arrival") - F.col("time") <= max_delay // _MICROSECOND
        )
        hot_keys = materialize(
            batch.groupBy("ship_id").count().where(F.col("count") > flood_readings)
        )
        staged = feed.join(hot_keys, "ship_id", "anti").withColumn(
            "previous_level", F.lit(_MISSING_SENTINEL)
        )
        if not hot_keys.isEmpty():
            catch_up(decision_query)
            hot_feed, states = (
                df.join(hot_keys, "ship_id", "semi")
                for df in (feed, read_alert_state(store))
            )
            staged = staged.unionByName(
                _prefilter_hot_key_readings(
                    hot_feed, materialize(states), policy
                ).select(*staged.columns)
            )
        temp_dir = f"{_DRAFTS}/{uuid.uuid4().hex}"
        staged.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(
            store.folder.path_of(temp_dir)
        )
        store.folder.rename(temp_dir, f"{STAGING_TABLE}/{batch_id}")

    return Chain(start_stream(readings, store, stage_batch, every), decision_query)


def read_alert_state(store: Store) -> DataFrame:
    """Read each `ship_id` with its `last` reading and `recent` alerts from the stream's state store."""
    if not any(
        name.isdigit() for name in store.folder.names_in(f"{_CHECKPOINT}/commits")
    ):
        return store.spark.createDataFrame([], f"ship_id string, {STATE_SCHEMA}")
    state = store.spark.read.format("statestore").load(
        store.folder.path_of(_CHECKPOINT)
    )
    return state.select("key.ship_id", "value.groupState.*")


def compute_required_max_delay(readings: DataFrame) -> timedelta:
    """Return the smallest `max_delay` for which none of these readings is dropped as late."""
    delay = timestamp_to_micros(F.col("received_at")) - timestamp_to_micros(
        F.col("read_at")
    )
    return max(readings.agg(F.max(delay)).first()[0] or 0, 0) * _MICROSECOND


def _prefilter_hot_key_readings(
    hot_feed: DataFrame, states: DataFrame, policy: AlertPolicy
) -> DataFrame:
    """Keep the readings that may trigger an alert and each ship's latest reading, with their `previous_level`.

    The output size is bounded by the time span covered.
    """
    last_readings = states.select("ship_id", "last.*", F.lit(False).alias("is_new"))
    feed = hot_feed.withColumn("is_new", F.lit(True)).unionByName(
        last_readings, allowMissingColumns=True
    )
    sequenced = materialize(
        sequence_feed(feed, ["is_new", "arrival", "reading_id"]).where("is_new")
    )
    prior_alerts = states.select(
        "ship_id", F.inline("recent"), F.lit(True).alias("is_rise")
    )
    candidates = prune_candidates(
        prior_alerts.unionByName(
            filter_alert_candidates(sequenced, policy).select(*CANDIDATE_COLUMNS)
        ),
        policy,
    )
    latest = top_n_per_key(
        sequenced, ["ship_id"], [F.desc(name) for name in TIME_ORDER]
    )
    return sequenced.join(
        candidates.select("reading_id").union(latest.select("reading_id")),
        "reading_id",
        "semi",
    )


def _start_decision_stream(
    store: Store, policy: AlertPolicy, max_delay: timedelta
) -> StreamingQuery:
    def write_alerts(alerts: DataFrame, batch_id: int) -> None:
        if store.has_applied("dispatch", batch_id):
            # Force evaluation with a no-op write: Spark only updates the state if the batch is computed.
            alerts.write.format("noop").mode("append").save()
            return
        with store.commit("dispatch", batch_id) as commit:
            commit.append(ALERT_LOG, alerts, Layout(folder_by=["alert_level"]))

    staged = watch_parquet(
        store.spark, store.folder.path_of(STAGING_TABLE), _STAGING_SCHEMA
    )
    timestamped = staged.withColumn(
        "clock", F.timestamp_micros(F.col("arrival") + _DAY_ZERO_MICROS)
    )
    per_ship = timestamped.withWatermark(
        "clock", f"{max_delay // _MILLISECOND + 1} milliseconds"
    ).groupBy("ship_id")
    sent = per_ship.applyInPandasWithState(
        partial(_update_alert_state, policy),
        "reading_id long, ship_id string, level int, reported_loss_pct double",
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    alerts = sent.select(
        "reading_id",
        "ship_id",
        level_name(F.col("level")).alias("alert_level"),
        "reported_loss_pct",
    )
    writer = alerts.writeStream.option(
        "checkpointLocation", store.folder.path_of(_CHECKPOINT)
    )
    return (
        writer.foreachBatch(write_alerts)
        .trigger(processingTime="500 milliseconds")
        .start()
    )


def _update_alert_state(
    policy: AlertPolicy, _ship: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply new readings to one ship's state, set its timeout and yield its alerts. On timeout, expire the state."""
    ship_state = ShipAlertState(policy, *(state.getOption or ()))
    if state.hasTimedOut:
        if ship_state.last.level:
            state.update(ShipAlertState(policy, ship_state.last).as_row())
        else:
            state.remove()
        return
    pdf = pd.concat(parts).sort_values(["batch", "arrival", "reading_id"])
    readings = map(Reading, *(pdf[name].tolist() for name in Reading._fields))
    previous_levels = (
        None if level == _MISSING_SENTINEL else level
        for level in pdf["previous_level"].tolist()
    )
    is_sent = list(map(ship_state.take, readings, previous_levels))
    state.update(ship_state.as_row())
    expiry_ms = -(-(ship_state.lapses_at() + _DAY_ZERO_MICROS) // 1000)
    state.setTimeoutTimestamp(max(expiry_ms, state.getCurrentWatermarkMs() + 1))
    # Spark pads the output with null rows; object dtype preserves the values when pandas would upcast the columns.
    yield pdf.loc[
        is_sent, ["reading_id", "ship_id", "level", "reported_loss_pct"]
    ].astype(object)
