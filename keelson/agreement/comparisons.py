"""Compare manual and system fuel consumption values, for individual checks and pasted batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.cells import finite_or_null, null_as_false, leading_number, strip
from keelson.scratch import materialize
from keelson.sources.store import Store

# Maximum gap that counts as agreement (a check can override it), and the gap above which `far_off` is set.
DEFAULT_TOLERANCE_PCT = 2.0
LARGE_GAP_PCT = 5

# Heuristic baseline: BASELINE_T per day at BASELINE_KN, plus BASELINE_T_PER_KN for each additional knot.
BASELINE_T = 50
BASELINE_KN = 14
BASELINE_T_PER_KN = 3.2

# Numeric fields that follow the ship name in a pasted line. Only the last is optional.
PASTED_NUMERIC_FIELDS = ("consumption_t", "run_hours", "speed_kn", "manual_foc")

COMPARISON_LOG = "comparison_log"
IMPORTS = "imports"


def is_within_tolerance(tolerance_pct: Column | float) -> Column:
    """Return whether the absolute gap is at most the tolerance, or false if the gap is null."""
    return null_as_false(F.abs("gap_pct") <= tolerance_pct)


def compare_checks(checks: DataFrame) -> DataFrame:
    """Filter to checks with positive consumption, run hours and manual value, and add the comparison columns."""
    consumption, hours, manual = (
        finite_or_null(F.col(name))
        for name in ("consumption_t", "run_hours", "manual_foc")
    )
    return _with_comparison(
        checks.filter((consumption > 0) & (hours > 0) & (manual > 0))
    )


def parse_pasted_batches(batches: DataFrame) -> DataFrame:
    """Parse pasted batches into one comparison per line. `is_imported` is false for lines with too few fields."""
    lines = batches.select(
        "*", F.posexplode_outer(F.split("pasted_text", "\n")).alias("place", "line")
    )
    parsed_lines = lines.withColumn("fields", F.split("line", ",")).select(
        "batch_id",
        "pasted_at",
        "tolerance_pct",
        (F.col("place") + 1).alias("line_no"),
        (F.array_size("fields") >= len(PASTED_NUMERIC_FIELDS)).alias("is_imported"),
        strip(F.get("fields", 0)).alias("ship_name"),
        *[
            leading_number(strip(F.get("fields", index))).alias(name)
            for index, name in enumerate(PASTED_NUMERIC_FIELDS, 1)
        ],
    )
    return _with_comparison(parsed_lines)


def import_pasted_batches(batches: DataFrame, store: Store) -> None:
    """Append new batches to the comparison log, and their counts of imported and skipped lines to `imports`."""
    if store.has(IMPORTS):
        batches = batches.join(store.read(IMPORTS), "batch_id", "anti")
    lines = materialize(parse_pasted_batches(batches))
    is_imported = F.col("is_imported")
    counts = lines.groupBy("batch_id").agg(
        F.count_if(is_imported).alias("n_imported"),
        F.count_if(~is_imported).alias("n_skipped"),
    )
    with store.commit() as commit:
        commit.append(
            COMPARISON_LOG,
            lines.filter(is_imported)
            .drop(is_imported)
            .withColumn("is_batch", F.lit(True)),
        )
        commit.append(IMPORTS, counts)


def _with_comparison(checks: DataFrame) -> DataFrame:
    system = F.col("system_foc")
    baseline = F.col("baseline_foc")
    tolerance = F.coalesce(
        finite_or_null(F.col("tolerance_pct")), F.lit(DEFAULT_TOLERANCE_PCT)
    )
    foc_columns = {
        "system_foc": F.try_divide("consumption_t", "run_hours") * 24,
        "baseline_foc": BASELINE_T
        + (finite_or_null(F.col("speed_kn")) - BASELINE_KN) * BASELINE_T_PER_KN,
    }
    gap_columns = {
        "diff_pct": F.try_divide(system - baseline, baseline) * 100,
        "gap_pct": F.try_divide(F.col("manual_foc") - system, system) * 100,
    }
    flag_columns = {
        "agree": is_within_tolerance(tolerance),
        "far_off": null_as_false(F.abs("gap_pct") > LARGE_GAP_PCT),
    }
    return (
        checks.withColumns(foc_columns)
        .withColumns(gap_columns)
        .withColumns(flag_columns)
    )
