"""Alert throttling: send escalations immediately and unchanged levels after the resend window, up to a daily cap.

Whether a reading is sent depends on the alerts sent before it, so each ship's readings are folded in order. Unsent
readings do not change the state, so folding any superset of the sent readings produces the same alerts. `thinning`
provides a superset whose size is bounded by the time span covered, even for a ship with a very high reading volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.alerts.feed import time_bucket
from keelson.alerts.readings import LEVELS, AlertPolicy
from keelson.alerts.thinning import (
    CANDIDATE_COLUMNS,
    READINGS_PER_BATCH,
    prune_candidates,
)
from keelson.functions.calendar import DAY_MICROS

_MIN_TIMESTAMP = -(2**63)


def select_sent_alerts(
    candidates: DataFrame, policy: AlertPolicy, batch_size: int = READINGS_PER_BATCH
) -> DataFrame:
    """Return the `filter_alert_candidates` rows that are sent. Materialize their source, as it is read more than once."""
    reading = F.struct(*CANDIDATE_COLUMNS[1:], time_bucket(DAY_MICROS).alias("date"))
    by_ship = prune_candidates(candidates, policy, batch_size).groupBy("ship_id")
    by_ship = by_ship.agg(F.sort_array(F.collect_list(reading)).alias("readings"))
    return by_ship.select(
        "ship_id", F.inline(_throttle_ship_alerts(F.col("readings"), policy))
    ).drop("date")


def _throttle_ship_alerts(readings: Column, policy: AlertPolicy) -> Column:
    """Fold one ship's candidates into sent alerts, tracking each level's next resend time and the daily sent count."""

    def build_state(
        due_times: Column, date: Column, n_sent: Column, sent_indices: Column
    ) -> Column:
        return F.struct(
            due_times.alias("due"),
            date.alias("date"),
            n_sent.alias("n_sent"),
            sent_indices.alias("places"),
        )

    def update_state(state: Column, index: Column) -> Column:
        time, level, date = (
            readings[index][name] for name in ("time", "level", "date")
        )
        n_sent = F.when(date == state["date"], state["n_sent"]).otherwise(0)
        is_sent = (readings[index]["is_rise"] | (time >= state["due"][level])) & (
            n_sent < policy.daily_cap
        )
        resend_at = time + policy.resend_micros
        due_times = F.transform(
            state["due"],
            lambda due_at, level_index: F.when(
                level_index == level, resend_at
            ).otherwise(due_at),
        )
        next_state = build_state(
            due_times, date, n_sent + 1, F.concat(state["places"], F.array(index))
        )
        return F.when(is_sent, next_state).otherwise(state)

    initial_state = build_state(
        F.lit([_MIN_TIMESTAMP] * len(LEVELS)),
        F.lit(_MIN_TIMESTAMP),
        F.lit(0),
        F.array().cast("array<int>"),
    )
    final_state = F.aggregate(
        F.sequence(F.lit(0), F.size(readings) - 1), initial_state, update_state
    )
    return F.transform(final_state["places"], lambda index: readings[index])
