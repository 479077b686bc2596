"""Validation rules that null out-of-range readings, flag suspect days and record both in an audit log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.cleaning.fuel import MIN_SCALABLE_HOURS, equivalent_fuel
from keelson.cleaning.reports import DAY_KEY
from keelson.functions.cells import null_as_false

# Slip readings, whose absolute value must not exceed MAX_SLIP.
SLIP_COLUMNS = ("full_spd_stw_slip", "diff_stw_sog_slip", "me_slip")
MAX_SLIP = 50

# Valid ranges for a merchant ship under way: exclusive lower bound, inclusive upper bound.
PHYSICAL_RANGES = {
    "speed_through_water": (1, 30),
    "avg_speed": (1, 30),
    "fore_draft": (2, 25),
    "after_draft": (2, 25),
    "displacement": (1000, 400000),
    "me_avg_rpm": (10, 150),
}
SCRUBBED_COLUMNS = (*SLIP_COLUMNS, *PHYSICAL_RANGES)

# The speeds through water and over ground may differ by more than MAX_SPEED_GAP_KN only if the reported
# current explains the gap to within CURRENT_TOLERANCE_KN.
MAX_SPEED_GAP_KN = 3
CURRENT_TOLERANCE_KN = 1.5

# Values of the audit log's `action` column.
SCRUBBED = "scrubbed_to_nan"
FLAGGED = "flagged_excluded_from_training"


def scrub(parsed_df: DataFrame) -> DataFrame:
    """Set out-of-range values to null without dropping rows, and add `stw_sog_gap` and `speed_suspect`."""
    gap, is_suspect = _speed_check()
    scrubbed_cols = {name: null_if_out_of_range(name) for name in SCRUBBED_COLUMNS}
    return parsed_df.withColumns(
        {**scrubbed_cols, "stw_sog_gap": gap, "speed_suspect": is_suspect}
    )


def null_if_out_of_range(name: str) -> Column:
    """Return the named column from `SCRUBBED_COLUMNS` with out-of-range values set to null."""
    return F.when(~_is_out_of_range(name), F.col(name))


def audit_records() -> Column:
    """Build an array of audit records, one per rule violation in a parsed row. Must be applied before `scrub`."""
    gap, is_suspect = _speed_check()
    is_visible = ~F.col("is_hidden")
    fuel = equivalent_fuel()
    hours = F.col("hours_full_speed")
    rules = [
        *[
            (
                _is_out_of_range(name),
                _audit_record(name, F.col(name), *_out_of_range_reason(name)),
            )
            for name in SCRUBBED_COLUMNS
        ],
        (
            is_visible & (fuel <= 0),
            _audit_record(
                "foc_eq",
                fuel,
                "FUEL_ZERO_AT_FULL_SPEED",
                "no fuel was logged, so consumption is unknown",
            ),
        ),
        (
            is_visible & (hours < MIN_SCALABLE_HOURS),
            _audit_record(
                "hours_full_speed",
                hours,
                "INSUFFICIENT_FULL_SPEED_HOURS",
                "too few hours to scale fuel to a day",
            ),
        ),
        (
            is_suspect,
            _audit_record(
                "stw_sog_gap",
                gap,
                "SPEED_INCONSISTENT",
                "no reported current explains the speed gap",
                FLAGGED,
            ),
        ),
    ]
    return F.array_compact(
        F.array(*[F.when(is_violated, record) for is_violated, record in rules])
    )


def build_audit_log(
    parsed_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per scrubbed or flagged value, with the original value and the reason."""
    return parsed_df.select(*passthrough_cols, *DAY_KEY, F.inline(audit_records()))


def _is_out_of_range(name: str) -> Column:
    if name in SLIP_COLUMNS:
        return F.abs(name) > MAX_SLIP
    low, high = PHYSICAL_RANGES[name]
    return F.expr(f"{name} <= {low} OR {name} > {high}")


def _out_of_range_reason(name: str) -> tuple[str, str]:
    if name in SLIP_COLUMNS:
        return "SLIP_IMPLAUSIBLE", f"slip must lie between -{MAX_SLIP} and {MAX_SLIP}"
    low, high = PHYSICAL_RANGES[name]
    return "OUT_OF_RANGE", f"must be above {low} and at most {high}"


def _speed_check() -> tuple[Column, Column]:
    """Return the gap between the in-range speeds through water and over ground, and whether it is suspect."""
    gap = null_if_out_of_range("speed_through_water") - null_if_out_of_range(
        "avg_speed"
    )
    explained_by_current = null_as_false(
        F.abs(null_if_out_of_range("diff_stw_sog_slip") - gap) <= CURRENT_TOLERANCE_KN
    )
    return gap, null_as_false(F.abs(gap) > MAX_SPEED_GAP_KN) & ~explained_by_current


def _audit_record(
    column: str, value: Column, code: str, reason: str, action: str = SCRUBBED
) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        value.alias("original_value"),
        F.lit(action).alias("action"),
        F.lit(code).alias("reason_code"),
        F.lit(reason).alias("reason"),
    )
