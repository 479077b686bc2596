"""Read the fleet's raw tables from a data directory.

Each table is read from `<name>.parquet`, falling back to `<name>.csv` so that files submitted by ships and
offices can be analysed without conversion. Either path may be a single file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.functions.calendar import to_utc_ntz
from keelson.operators.ordered import with_row_number
from keelson.sources.files import Folder
from keelson.sources.schemas import RAW_REPORT_COLUMNS, REPORT_HEADER, SCHEMAS

# Manually maintained files have no IDs, so the row number in upload order serves as a surrogate key.
_LINE_NUMBER_COLUMNS = {"noon_reports": "report_id", "maintenance_events": "event_id"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a raw table with its declared schema. Return an empty DataFrame if an `optional` table is missing."""
    folder = Folder(spark, data_dir)
    if folder.exists(f"{name}.parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(
            folder.path_of(f"{name}.parquet")
        )
    if folder.exists(f"{name}.csv"):
        return read_csv_table(spark, folder.path_of(f"{name}.csv"), name)
    if optional:
        return spark.createDataFrame([], SCHEMAS[name]).limit(0)
    raise FileNotFoundError(f"neither {name}.parquet nor {name}.csv is in {data_dir}")


def get_table_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of the files that `read_table` reads, or 0 if the table is missing."""
    folder = Folder(spark, data_dir)
    return next(
        map(folder.size_of, filter(folder.exists, (f"{name}.parquet", f"{name}.csv"))),
        0,
    )


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files that share a header and cast them to the named table's schema.

    Columns are matched by name and first read as strings to preserve sentinel values. Noon reports must have
    all 40 columns; in other tables, missing columns are filled with null.
    """
    raw_df = spark.read.options(header=True, escape='"', enforceSchema=False).csv(path)
    if name == "noon_reports":
        missing = [column for column in REPORT_HEADER if column not in raw_df.columns]
        if missing:
            raise ValueError(
                f"{path} lacks the noon-report columns {', '.join(missing)}"
            )
    if (
        name in _LINE_NUMBER_COLUMNS
        and _LINE_NUMBER_COLUMNS[name] not in raw_df.columns
    ):
        raw_df = _assign_ids_in_upload_order(raw_df, _LINE_NUMBER_COLUMNS[name])
    raw_df = raw_df.withColumnsRenamed(dict(zip(REPORT_HEADER, RAW_REPORT_COLUMNS)))
    source_columns = {column: F.col(f"`{column}`") for column in raw_df.columns}
    schema = StructType.fromDDL(SCHEMAS[name])
    return raw_df.select(
        *[
            source_columns.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def read_submission_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each fuel-estimate file as one `submission_files` row, using the file path as its ID."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        F.col("_metadata.file_path").alias("submission_id"),
        F.col("value").alias("csv_text"),
    )


def _assign_ids_in_upload_order(df: DataFrame, id_column: str) -> DataFrame:
    """Assign row numbers ordered by file modification time, file path and position within the file."""
    sort_columns = {
        "received_at": to_utc_ntz(F.col("_metadata.file_modification_time")),
        "source_file": F.col("_metadata.file_path"),
        "_split_start": F.col("_metadata.file_block_start"),
        "_place": F.monotonically_increasing_id(),
    }
    return with_row_number(df.withColumns(sort_columns), list(sort_columns), id_column)
