"""Deduplication and parsing of noon reports into one row per ship and day.

This step mitigates data skew. A ship may send any number of reports, but downstream it has at most
one row per calendar day, so per-ship windows and groups are bounded by its number of days in service.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.cells import null_as_false, is_whole_number, to_int, to_number
from keelson.operators.packing import concat_null_safe, apply_with_packed_columns
from keelson.operators.top import top_n_per_key, find_hot_keys, prune_hot_key_rows
from keelson.scratch import materialize_wide
from keelson.sources.schemas import (
    FUEL_COLUMNS,
    HIDDEN,
    MEASUREMENT_COLUMNS,
    PREDICT,
    RAW_REPORT_COLUMNS,
)

DAY_KEY = ("ship_id", "day")
QUARTER = "floor(day / 92)"

# The non-key columns read from a report.
PARSED_COLUMNS = ("voyage", *MEASUREMENT_COLUMNS)

# Hot key threshold: roughly how many of one ship's reports a single task may receive before deduplication.
MAX_REPORTS_PER_SHIP = 10_000


def report_day(ship_id: Column, noon_utc: Column) -> Column:
    """Parse a report's day index; null (rejecting the report) if the ship id is blank or the day is not an integer."""
    int_day = noon_utc.try_cast("int")
    # Fast path: nearly every day is a plain integer, which is several times cheaper to parse.
    day = F.when(int_day.cast("string") == noon_utc, int_day).when(
        is_whole_number(noon_utc.try_cast("double")), to_int(noon_utc)
    )
    return F.when(F.trim(ship_id) != "", day)


def with_report_key(reports_df: DataFrame) -> DataFrame:
    """Add `day` (null for rejected reports) and `has_predict` (whether any fuel column requests a prediction)."""
    has_predict = F.lit(PREDICT).isin(*[F.col(name) for name in FUEL_COLUMNS.values()])
    return reports_df.withColumns(
        {
            "day": report_day(F.col("ship_id"), F.col("noon_utc")),
            "has_predict": null_as_false(has_predict),
        }
    )


def filter_keyed_reports(reports_df: DataFrame) -> DataFrame:
    """Return the reports with a valid ship id and day."""
    # Joins on ship_id would push its null check down to only some scans, preventing shuffle reuse.
    return with_report_key(reports_df).filter("ship_id IS NOT NULL AND day IS NOT NULL")


def dedup_order(arrival: Sequence[str] = ("report_id",)) -> list[Column | str]:
    """Return the deduplication sort order: prediction requests first, then arrival order."""
    return [F.desc("has_predict"), *arrival]


def deduplicate_reports(
    keyed: DataFrame, scope: Sequence[str] = (), arrival: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Keep one report per ship and day, preferring prediction requests and then the earliest arrival."""
    return top_n_per_key(keyed, [*scope, *DAY_KEY], dedup_order(arrival))


def keep_by_quarter(
    rows: DataFrame, scope: Sequence[str] = (), arrival: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Like `deduplicate_reports`, for rows with a `quarter` column and no hot keys. Sorts only after the shuffle."""
    partition_cols = [*scope, "ship_id", "quarter"]
    partitioned_df = rows.repartition(*partition_cols)
    day_window = Window.partitionBy(
        F.xxhash64(*partition_cols), *partition_cols, "day"
    ).orderBy(*dedup_order(arrival))
    return (
        partitioned_df.withColumn("_place", F.row_number().over(day_window))
        .filter("_place = 1")
        .select(*rows.columns)
    )


def deduplicate_full_reports(
    keyed: DataFrame, scope: Sequence[str] = (), arrival: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Like `deduplicate_reports`, for full-width reports. Output is partitioned by ship and a new `quarter` column.

    A Parquet split holds millions of reports, too many to sort in full. Hot key rows are therefore pruned using a
    sample, and the remaining rows are sorted only after the shuffle.
    """
    key_cols = [*scope, *DAY_KEY]
    deduplicate = partial(keep_by_quarter, scope=scope, arrival=arrival)
    pruned_df = prune_hot_key_rows(
        keyed, key_cols, F.struct((~F.col("has_predict")).alias("is_plain"), *arrival)
    )
    return apply_with_packed_columns(
        pruned_df.withColumn("quarter", F.expr(QUARTER)),
        [*key_cols, *arrival],
        deduplicate,
    )


def count_duplicates(reports_df: DataFrame) -> DataFrame:
    """Return the retained report id, row count and distinct version count for each ship and day."""
    row_hash = F.unhex(F.sha2(concat_null_safe(RAW_REPORT_COLUMNS), 256))
    versions = filter_keyed_reports(reports_df).groupBy(
        *DAY_KEY, "has_predict", row_hash
    )
    versions = versions.agg(
        F.min("report_id").alias("first_id"), F.count("*").alias("copies")
    )
    first_predict_id = F.min(F.when(F.col("has_predict"), F.col("first_id")))
    return versions.groupBy(*DAY_KEY).agg(
        F.coalesce(first_predict_id, F.min("first_id")).alias("report_id"),
        F.max("has_predict").alias("has_predict"),
        F.sum("copies").alias("n_reports"),
        F.count("*").alias("n_versions"),
    )


def parse_measurements(
    reports_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse measurements as numbers, recording the PREDICT and HIDDEN markers that would otherwise be lost as nulls."""
    requested_fuels = [
        F.when(F.col(name) == PREDICT, name.upper()) for name in FUEL_COLUMNS.values()
    ]
    parsed_cols = {
        **{name: to_number(F.col(name)) for name in MEASUREMENT_COLUMNS},
        "predict_fuel": F.coalesce(*reversed(requested_fuels)),
        "is_hidden": F.col("horse_power").eqNullSafe(HIDDEN),
    }
    return reports_df.withColumns(parsed_cols).select(
        *passthrough_cols, *DAY_KEY, "voyage", *parsed_cols
    )


def parse_candidate_reports(
    reports_df: DataFrame, store_floods: bool = False
) -> DataFrame:
    """Parse raw reports and keep the `dedup_order` columns, for callers that already shuffle by ship.

    Only hot keys (ships with too many reports for that shuffle) are deduplicated here. Other rows are not shuffled.
    `store_floods` materializes the deduplicated rows so that downstream jobs do not each recompute them.
    """
    order_cols = "has_predict", "report_id"

    def select_keyed_reports(df: DataFrame) -> DataFrame:
        return filter_keyed_reports(df).select(*DAY_KEY, *order_cols, *PARSED_COLUMNS)

    if not (hot_keys := find_hot_keys(reports_df, "ship_id", MAX_REPORTS_PER_SHIP)):
        return parse_measurements(select_keyed_reports(reports_df), order_cols)
    is_hot_key = F.col("ship_id").isin(hot_keys)
    deduped_df = deduplicate_full_reports(
        select_keyed_reports(reports_df.filter(is_hot_key))
    ).drop("quarter")
    if store_floods:
        deduped_df = materialize_wide(deduped_df)
    return parse_measurements(
        select_keyed_reports(reports_df.filter(~is_hot_key)).unionByName(deduped_df),
        order_cols,
    )


def parse_reports(
    reports_df: DataFrame, scope: Sequence[str] = (), bundled: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and parse raw reports into one numeric row per ship and day within each `scope` group.

    Spark prunes columns separately for each consumer of the result, causing a scan and shuffle per consumer. The
    `bundled` columns are packed into one array, so consumers that need only those share a single scan and shuffle.
    """
    if set(bundled) == set(PARSED_COLUMNS):
        full_df = filter_keyed_reports(reports_df).select(
            *scope, *DAY_KEY, "has_predict", "report_id", *PARSED_COLUMNS
        )
        return parse_measurements(deduplicate_full_reports(full_df, scope), scope)
    keyed_df = filter_keyed_reports(reports_df).withColumn("_bundle", F.array(*bundled))
    unpacked_cols = {
        name: F.get("_bundle", index) for index, name in enumerate(bundled)
    }
    return parse_measurements(
        deduplicate_reports(keyed_df, scope).withColumns(unpacked_cols), scope
    )
