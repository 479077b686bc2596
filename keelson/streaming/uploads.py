"""Streaming job that cleans each uploaded file independently as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.cleaning.daily import CLEAN_COLUMNS, enrich_days
from keelson.cleaning.features import SteadyStateLimits
from keelson.cleaning.reports import PARSED_COLUMNS, parse_reports, with_report_key
from keelson.cleaning.scrub import build_audit_log
from keelson.functions.cells import safe_folder_name
from keelson.scratch import materialize
from keelson.sources.formats import Layout
from keelson.sources.store import Store
from keelson.streaming.runner import start_stream

UPLOADS = "uploads"
CLEAN = "clean"
AUDIT = "audit"
FILE, FILE_FOLDER = "source_file", "upload"


def start_upload_cleaning(
    reports: DataFrame,
    events: DataFrame,
    ships: DataFrame,
    store: Store,
    every: str | None = None,
    steady: SteadyStateLimits = SteadyStateLimits(),
) -> StreamingQuery:
    """Write a cleaned Parquet partition and a CSV audit partition per `source_file`, which must not span batches.

    All files in a micro-batch are cleaned in one job with the source file as part of every key, so files stay
    isolated and a very large file is still distributed across the cluster.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_applied("clean", batch_id):
            return
        parsed = materialize(parse_reports(batch, [FILE], PARSED_COLUMNS))
        cleaned = enrich_days(parsed, events, ships, [FILE], steady=steady).select(
            FILE, *CLEAN_COLUMNS
        )
        counts = with_report_key(batch).groupBy(FILE)
        counts = counts.agg(
            F.count("*").alias("input_records"),
            F.count_if(F.isnull("day")).alias("rejected_records"),
        )
        partition = safe_folder_name(F.col(FILE)).alias(FILE_FOLDER)
        with store.commit("clean", batch_id) as commit:
            commit.append(
                CLEAN, cleaned.select("*", partition), Layout(folder_by=[FILE_FOLDER])
            )
            commit.append_csv_per_folder(
                AUDIT,
                build_audit_log(parsed, [FILE]).select("*", partition),
                counts.select(partition),
            )
            commit.append(UPLOADS, counts.select("*", partition))

    return start_stream(reports, store, process_batch, every)


def summarize_uploads(store: Store) -> DataFrame:
    """Return input row counts and output statistics for each uploaded file."""
    per_file = store.read(CLEAN).groupBy(FILE_FOLDER)
    output_stats = per_file.agg(
        F.count("*").alias("output_records"),
        F.count("predict_fuel").alias("predict_cells"),
        F.count("days_since_hull").alias("rows_with_hull_clock"),
        F.avg("sea_water_temp").alias("mean_sea_water_temp"),
        F.avg("displacement").alias("mean_displacement"),
    )
    audit_counts = (
        store.read(AUDIT)
        .groupBy(FILE_FOLDER)
        .agg(F.count("*").alias("cleaning_records"))
    )
    joined = (
        store.read(UPLOADS)
        .join(output_stats, FILE_FOLDER, "left")
        .join(audit_counts, FILE_FOLDER, "left")
    )
    count_columns = [
        "output_records",
        "predict_cells",
        "rows_with_hull_clock",
        "cleaning_records",
    ]
    return joined.fillna(0, count_columns).drop(FILE_FOLDER)
