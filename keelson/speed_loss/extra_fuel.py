"""Convert speed loss to tonnes of extra fuel and attribute it to causes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.cells import at_least_zero
from keelson.operators.top import top_n_per_key

# A day is flagged as high when its consumption exceeds this multiple of its clean-hull fuel.
HIGH_FUEL_RATIO = 1.04

# Number of most recent steady days per ship included in the extra-fuel attribution.
RECENT_DAYS = 14

# Heuristic share of each component in percent: (share at zero loss, increase per point of loss, cap).
HULL_GUESS = (45, 4, 82)
PROPELLER_GUESS = (10, 1.5, 30)
MAX_HEURISTIC_PCT = 96


def clean_hull_fuel() -> Column:
    """Return a series row's expected fuel consumption with the hull as it was just after the last cleaning."""
    return F.col("reference_foc") * F.exp("anchor")


def compute_extra_fuel(series_df: DataFrame) -> DataFrame:
    """Compare each day's fuel consumption with the clean-hull baseline, in tonnes per 24 hours."""
    actual_foc = F.col("foc_eq24")
    clean_foc = clean_hull_fuel()
    return series_df.select(
        "ship_id",
        "day",
        actual_foc.alias("actual_foc"),
        clean_foc.alias("clean_foc"),
        at_least_zero(actual_foc - clean_foc).alias("extra_foc"),
        (100 * (F.try_divide(actual_foc, clean_foc) - 1)).alias("over_base_pct"),
        (actual_foc > HIGH_FUEL_RATIO * clean_foc).alias("is_high"),
    )


def split_recent_extra_fuel(
    series_df: DataFrame, assessed_cards_df: DataFrame
) -> DataFrame:
    """Attribute the extra fuel of each ship's most recent days to hull, propeller and other causes.

    Shares come from the ship's measured attribution. If that is missing, they fall back to a heuristic in which
    the hull's share grows with speed loss, and `is_estimate` is true.
    """
    loss_pct, hull_pct, propeller_pct, extra_foc = map(
        F.col, ("current_pct", "hull_pct", "propeller_pct", "extra_foc")
    )

    def estimate_share(intercept: float, slope: float, cap: float) -> Column:
        return F.least(intercept + slope * loss_pct, F.lit(cap))

    estimated_hull_pct = estimate_share(*HULL_GUESS)
    estimated_propeller_pct = F.least(
        estimate_share(*PROPELLER_GUESS), MAX_HEURISTIC_PCT - estimated_hull_pct
    )
    shares_df = assessed_cards_df.select(
        "ship_id",
        F.isnull("hull_contribution_pct").alias("is_estimate"),
        F.coalesce("hull_contribution_pct", estimated_hull_pct).alias("hull_pct"),
        F.coalesce("propeller_contribution_pct", estimated_propeller_pct).alias(
            "propeller_pct"
        ),
    ).withColumn("other_pct", 100 - hull_pct - propeller_pct)
    recent_df = top_n_per_key(
        compute_extra_fuel(series_df), ["ship_id"], [F.desc("day")], RECENT_DAYS
    )
    return recent_df.join(shares_df, "ship_id").select(
        "ship_id",
        "day",
        *shares_df.columns[1:],
        *[
            (extra_foc * F.col(f"{cause}_pct") / 100).alias(f"{cause}_t")
            for cause in ("hull", "propeller", "other")
        ],
        F.try_divide(100 * extra_foc, "clean_foc").alias("extra_pct_of_base"),
    )
