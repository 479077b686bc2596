"""Parallel, lossless pruning of alert candidates that cannot be sent.

A resend occurs at about the same phase (time modulo the resend window) as the alert it follows. When a ship's
readings at one level are sorted by phase, any contiguous range can therefore determine independently which of its
readings are reachable by a chain of resends. Range partitioning splits the sorted rows by position, so partitions
stay balanced even if all readings share the same time of day.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.alerts.feed import TIME_ORDER
from keelson.alerts.readings import LEVELS, AlertPolicy
from keelson.functions.calendar import DAY_MICROS

# Number of new readings a task buffers before pruning them together with the rows carried over from earlier batches.
READINGS_PER_BATCH = 500_000

CANDIDATE_COLUMNS = ("ship_id", *TIME_ORDER, "level", "is_rise")


def prune_candidates(
    candidates: DataFrame, policy: AlertPolicy, batch_size: int = READINGS_PER_BATCH
) -> DataFrame:
    """Drop the `filter_alert_candidates` rows that provably cannot be sent, first per range partition, then per ship."""

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_new = [], 0
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                buffer.append(batch.slice(start, batch_size))
                n_new += len(buffer[-1])
                if n_new >= batch_size:
                    completed, carryover = _prune_batch(
                        pa.concat_batches(buffer), policy
                    )
                    buffer, n_new = [carryover], 0
                    yield completed
        if buffer:
            yield from _prune_batch(pa.concat_batches(buffer), policy)

    order_by = [
        "ship_id",
        "level",
        F.pmod("time", F.lit(policy.period_micros)),
        *TIME_ORDER,
    ]
    df = candidates.select(*CANDIDATE_COLUMNS)
    partially_pruned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(prune_partition, df.schema)
    )
    return (
        partially_pruned.repartition("ship_id")
        .sortWithinPartitions(*order_by)
        .mapInArrow(prune_partition, df.schema)
    )


def _prune_batch(
    batch: pa.RecordBatch, policy: AlertPolicy
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Prune a batch and split it into completed (ship, level) groups and the last group, which may span batches."""
    batch = batch.sort_by(
        [(name, "ascending") for name in ("ship_id", "level", *TIME_ORDER)]
    )
    ship_codes = (
        batch["ship_id"].dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    group_ids = ship_codes * len(LEVELS) + batch["level"].to_numpy()
    sendable = _sendable_mask(
        group_ids,
        batch["time"].to_numpy(),
        batch["is_rise"].to_numpy(zero_copy_only=False),
        policy,
    )
    return batch.filter(sendable & (group_ids < group_ids[-1:])), batch.filter(
        sendable & (group_ids == group_ids[-1:])
    )


def _sendable_mask(
    group_ids: np.ndarray,
    times: np.ndarray,
    is_escalation: np.ndarray,
    policy: AlertPolicy,
) -> np.ndarray:
    """Return a mask of the candidates that could be sent, regardless of other batches. Groups are (ship, level) pairs.

    A sent escalation is among the first `daily_cap` on its date. A resend is the first unchanged-level reading at
    least one resend window after an alert. If that alert is in this batch, the resend chain is traversed here. If it
    is in another batch, or the cap delays the resend until midnight, the resend is this batch's first such reading
    in its period or on its date.
    """
    resend_window = policy.resend_micros
    daily_cap = policy.daily_cap
    bucket_ids = times // policy.period_micros + times // DAY_MICROS
    bucket_ids = np.cumsum(
        (np.diff(bucket_ids, prepend=0) != 0) | (np.diff(group_ids, prepend=0) != 0)
    )
    sendable = np.zeros(len(times), bool)
    unchanged_indices = np.flatnonzero(~is_escalation)
    for indices, limit in (
        (np.flatnonzero(is_escalation), daily_cap),
        (unchanged_indices, 1 if resend_window else daily_cap),
    ):
        buckets = bucket_ids[indices]
        sendable[
            indices[np.arange(len(buckets)) - np.searchsorted(buckets, buckets) < limit]
        ] = True

    unique_times = np.unique(times)
    time_keys, due_keys = (
        group_ids * (len(unique_times) + 1)
        + np.searchsorted(unique_times, times + delay)
        for delay in (0, resend_window)
    )
    successor = np.append(unchanged_indices, -1)[
        np.searchsorted(time_keys[unchanged_indices], due_keys)
    ]
    successor[group_ids[successor] != group_ids] = -1
    frontier = np.flatnonzero(sendable)
    while len(frontier):
        reached = np.unique(successor[frontier])
        frontier = reached[(reached >= 0) & ~sendable[reached]]
        sendable[frontier] = True
    return sendable
