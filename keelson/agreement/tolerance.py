"""Adaptive tolerances for manual checks, based on a ship's class, age and recent agreement rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.agreement.comparisons import DEFAULT_TOLERANCE_PCT, is_within_tolerance
from keelson.functions.cells import lookup
from keelson.operators.automaton import with_state
from keelson.operators.joins import salted_join
from keelson.operators.top import top_n_per_key

# Overrides of the default base tolerance, by vessel class.
CLASS_TOLERANCE_PCT = {"container": 1.5, "tanker": 2.5}

# The agreement rate covers the latest RECENT_CHECKS checks. A high rate tightens the tolerance; a low rate loosens it.
RECENT_CHECKS = 10
GOOD_RECORD, TIGHTENING = 0.95, 0.8
POOR_RECORD, LOOSENING = 0.7, 1.3

# Ships older than AGED_YEARS have their tolerance multiplied by AGE_ALLOWANCE.
AGED_YEARS, AGE_ALLOWANCE = 15, 1.2

# The replay state is a bitmask of the latest check results, with a leading sentinel 1 that marks how many it holds.
_NO_VERDICTS, _FULL_RECORD = 1, 1 << RECENT_CHECKS


def compute_current_tolerances(comparisons: DataFrame, ships: DataFrame) -> DataFrame:
    """Compute the current tolerance for every ship that is registered or has checks."""
    counts = comparisons.groupBy("ship_id").agg(F.count("*").alias("n_checks"))
    recent_checks = top_n_per_key(
        comparisons,
        ["ship_id"],
        [F.desc("checked_at"), F.desc("check_id")],
        RECENT_CHECKS,
    )
    agreement_rate = F.when(
        F.count("*") == RECENT_CHECKS, F.count_if("agree") / RECENT_CHECKS
    )
    ship_stats = counts.join(
        recent_checks.groupBy("ship_id").agg(agreement_rate.alias("recent_agreement")),
        "ship_id",
    )
    return ship_stats.join(ships, "ship_id", "full").select(
        "ship_id",
        F.zeroifnull("n_checks").alias("n_checks"),
        "recent_agreement",
        F.get(
            _tolerance_tiers(), _select_tolerance_tier(F.col("recent_agreement"))
        ).alias("tolerance_pct"),
    )


def replay_tolerances(comparisons: DataFrame, ships: DataFrame) -> DataFrame:
    """Evaluate each ship's checks in time order, deriving each check's tolerance from the preceding results."""
    ship_tiers = ships.select("ship_id", _tolerance_tiers().alias("tolerances"))
    default_tiers = _tolerance_tiers(vessel_class=F.lit(None), age_years=F.lit(None))
    checks = (
        salted_join(comparisons, ship_tiers, ["ship_id"], "check_id", "left")
        .select(
            "check_id",
            "ship_id",
            "checked_at",
            "gap_pct",
            F.coalesce("tolerances", default_tiers).alias("ladder"),
        )
        .withColumn(
            "n_exceeded",
            F.size(
                F.filter("ladder", lambda tolerance: ~is_within_tolerance(tolerance))
            ),
        )
    )
    order_by = ["checked_at", "check_id"]
    replayed = with_state(
        checks,
        ["ship_id"],
        order_by,
        "n_exceeded",
        _next_state,
        2 * _FULL_RECORD,
        _NO_VERDICTS,
    )
    applied_pct = F.get("ladder", _tier_for_state(F.col("state")))
    return replayed.select(
        "check_id",
        "ship_id",
        "gap_pct",
        applied_pct.alias("applied_tolerance_pct"),
        is_within_tolerance(applied_pct).alias("agree"),
    )


def _tolerance_tiers(
    vessel_class: Column | str = "vessel_class", age_years: Column | str = "age_years"
) -> Column:
    """Return a ship's tight, standard and loose tolerances. Decimal arithmetic makes 1.5 * 1.3 round up to 2.0."""
    base = lookup(F.lower(vessel_class), CLASS_TOLERANCE_PCT, DEFAULT_TOLERANCE_PCT)
    age_factor = F.when(F.zeroifnull(age_years) > AGED_YEARS, AGE_ALLOWANCE).otherwise(
        1.0
    )
    decimal_type = "decimal(6, 2)"
    tiers = [
        base.cast(decimal_type)
        * age_factor.cast(decimal_type)
        * F.lit(f).cast(decimal_type)
        for f in (TIGHTENING, 1.0, LOOSENING)
    ]
    return F.array(*[F.round(tier, 1).cast("double") for tier in tiers])


def _select_tolerance_tier(agreement_rate: Column) -> Column:
    """Return the index into `_tolerance_tiers` for an agreement rate. A null rate selects the standard tier."""
    return (
        F.when(agreement_rate >= GOOD_RECORD, 0)
        .when(agreement_rate < POOR_RECORD, 2)
        .otherwise(1)
    )


def _tier_for_state(state: Column) -> Column:
    """Return the `_select_tolerance_tier` index for a replay state."""
    tier_by_count = F.array(
        *[
            _select_tolerance_tier(F.lit(n_agreed / RECENT_CHECKS))
            for n_agreed in range(RECENT_CHECKS + 1)
        ]
    )
    return F.when(
        state >= _FULL_RECORD, tier_by_count[F.bit_count(state) - 1]
    ).otherwise(_select_tolerance_tier(F.lit(None)))


def _next_state(state: Column, n_exceeded: Column) -> Column:
    """Return the state after a check whose gap exceeds `n_exceeded` of the ship's `_tolerance_tiers`."""
    shifted = 2 * state + (n_exceeded <= _tier_for_state(state)).cast("int")
    return F.when(
        state >= _FULL_RECORD, _FULL_RECORD + shifted % _FULL_RECORD
    ).otherwise(shifted)
