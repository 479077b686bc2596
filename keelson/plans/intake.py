"""Plans for inbox file ingestion, ship register updates and submission validation."""

from pyspark.sql import DataFrame, SparkSession

from keelson.intake import noon_files, register, report_table, submissions
from keelson.plans.fleet import Fleet
from keelson.scratch import materialize
from keelson.sources.formats import JSON
from keelson.sources.store import Store


def noon_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each inbox file against the 40-column noon report schema and return any failure reason."""
    checked_files = noon_files.check_files(Fleet(spark, data_dir).table("noon_files"))
    return checked_files.select(*noon_files.VERDICT_COLUMNS).distinct()


def noon_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new inbox files into the raw report table and return their lines, quarantining invalid files and lines."""
    return noon_files.ingest(
        Fleet(spark, data_dir).table("noon_files"), Store(spark, output_dir)
    )


def noon_file_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and resent inbox reports into the stored report table, keyed by ship and day."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, output_dir)
    if not store.has(report_table.REPORTS):
        report_table.merge_reports(fleet.table("noon_reports"), store)
    checked_files = noon_files.check_files(
        fleet.table("noon_files").dropDuplicates(["file_id"])
    )
    incoming_reports = materialize(
        noon_files.loaded_reports(noon_files.read_lines(checked_files))
    )
    existing_reports = store.read(report_table.REPORTS)
    report_table.merge_reports(incoming_reports, store)
    return report_table.merge_outcomes(
        existing_reports, incoming_reports, store.read(report_table.REPORTS)
    )


def ship_registry_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert operators' new ships and threshold changes into a stored copy of the register, and return it."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, output_dir)
    register.merge_edits(fleet.ships, fleet.table("ship_edits"), store)
    return store.read(register.REGISTER).select(
        "ship_id", "ship_type", "threshold_pct", "is_new", "last_edit_id"
    )


def submission_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the format of each submission file and write the failed checks with sample invalid values."""
    fleet = Fleet(spark, data_dir)
    checks = materialize(
        submissions.validate(fleet.table("submission_files"), fleet.ships)
    )
    with Store(spark, output_dir).commit() as commit:
        commit.replace("failed_checks", checks.filter("NOT passed"), JSON)
    return checks.drop("samples")


def submission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and range of estimates per ship for each submission file that passes validation."""
    fleet = Fleet(spark, data_dir)
    return submissions.summarise_passing(fleet.table("submission_files"), fleet.ships)


def submission_regression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each revised submission with its baseline to detect drift or confirm that a rerun is identical."""
    return submissions.compare_with_baselines(
        Fleet(spark, data_dir).table("submission_files")
    )
