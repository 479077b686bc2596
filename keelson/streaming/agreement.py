"""Streaming per-ship agreement statistics, updated as manual checks arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.agreement.comparisons import (
    DEFAULT_TOLERANCE_PCT,
    compare_checks,
    is_within_tolerance,
)
from keelson.sources.store import Store
from keelson.streaming.runner import by_ship, start_stream

AGREEMENT_TABLE = "agreement"


def start_agreement_statistics(
    checks: DataFrame,
    store: Store,
    tolerance_pct: float = DEFAULT_TOLERANCE_PCT,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert running statistics for the ships in each micro-batch.

    The streaming state holds a few aggregates per ship and emits cumulative totals, so the write is idempotent.
    """
    per_ship = compare_checks(checks).groupBy("ship_id")
    statistics = per_ship.agg(
        F.count("*").alias("n_checks"),
        F.count_if(is_within_tolerance(tolerance_pct)).alias("n_agree"),
        F.avg("gap_pct").alias("mean_gap_pct"),
        F.stddev_samp("gap_pct").alias("sd_gap_pct"),
        F.max(F.struct("checked_at", "check_id"))["check_id"].alias("last_check_id"),
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with store.commit() as commit:
            commit.upsert(AGREEMENT_TABLE, batch, by_ship(buckets=1))

    return start_stream(statistics, store, process_batch, every)
