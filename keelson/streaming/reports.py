"""Streaming deduplication to one report per ship and day, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.cleaning.reports import (
    DAY_KEY,
    QUARTER,
    deduplicate_full_reports,
    filter_keyed_reports,
    with_report_key,
)
from keelson.intake.report_table import BY_QUARTER, REPORTS, with_stored_rivals
from keelson.sources.schemas import RAW_REPORT_COLUMNS
from keelson.sources.store import Store
from keelson.streaming.runner import start_stream

REJECTED_REPORTS_TABLE = "rejected_reports"


def start_report_upsert(
    reports: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each day's deduplicated report, with its 40 raw columns and input row count, and quarantine rejects.

    The stored table holds the state, so the stream itself is stateless and accepts arbitrarily late reports.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_applied("upsert", batch_id):
            return
        n_reports = F.lit(1).cast("long").alias("n_reports")
        changes = filter_keyed_reports(batch).select(
            "day", "has_predict", "report_id", *RAW_REPORT_COLUMNS, n_reports
        )
        with store.commit("upsert", batch_id) as commit:
            commit.upsert(
                REPORTS,
                _deduplicate_with_counts(with_stored_rivals(changes, store)),
                BY_QUARTER,
                gathered=True,
            )
            commit.append(
                REJECTED_REPORTS_TABLE,
                with_report_key(batch).filter(F.isnull("day")).select(*batch.columns),
            )

    return start_stream(reports, store, process_batch, every)


def _deduplicate_with_counts(candidates: DataFrame) -> DataFrame:
    counts = candidates.groupBy(*DAY_KEY).agg(F.sum("n_reports").alias("n_reports"))
    # Join the counts on ship and quarter to avoid a second shuffle of the wide report rows.
    by_quarter = counts.groupBy("ship_id", F.expr(QUARTER).alias("quarter"))
    by_quarter = by_quarter.agg(
        F.map_from_entries(F.collect_list(F.struct("day", "n_reports"))).alias("counts")
    )
    deduplicated = deduplicate_full_reports(candidates.drop("n_reports")).join(
        by_quarter, ["ship_id", "quarter"]
    )
    value_columns = candidates.drop(*DAY_KEY, "n_reports").columns
    return deduplicated.select(
        *DAY_KEY, *value_columns, F.expr("counts[day]").alias("n_reports")
    )
