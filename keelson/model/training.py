"""Feature definitions and training data selection for the fuel consumption model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.cleaning.reports import DAY_KEY
from keelson.scratch import materialize_wide

# Model features. All remain available on days whose engine and fuel readings are masked.
NUMERIC_FEATURES = (
    "log_v3d23",
    "speed_through_water",
    "me_avg_rpm",
    "propeller_speed",
    "displacement",
    "mid_draft",
    "trim_m",
    "cargo_on_board",
    "wind_scale",
    "wind_speed",
    "sea_height",
    "swell_height",
    "sea_water_temp",
    "water_depth",
    "diff_stw_sog_slip",
    "full_spd_stw_slip",
    "days_since_hull",
    "days_since_prop",
    "days_since_dd",
    "last_event_had_hard_fouling",
    "hours_full_speed",
)
CATEGORY_FEATURES = ("ship_id", "ship_type", "last_event_type", "last_event_prop_cond")
FEATURES = (*NUMERIC_FEATURES, *CATEGORY_FEATURES)

# A training day needs fuel consumption above MIN_FOC_T per 24 hours and at least MIN_HOURS at full speed.
MIN_FOC_T, MIN_HOURS = 3, 6

# Predictions are requested for steady days, so other days are down-weighted.
STEADY_WEIGHT, UNSTEADY_WEIGHT = 1.0, 0.3

# The columns of the cleaned data that `training_rows` itself requires.
TRAINING_FILTER_COLUMNS = (
    *DAY_KEY,
    "foc_eq24",
    "log_v3d23",
    "hours_full_speed",
    "speed_suspect",
    "steady",
)

SEED = 42
EXPLANATION_SAMPLE_ROWS = 3000


def training_rows(clean_df: DataFrame) -> DataFrame:
    """Filter the cleaned days to those reliable enough for training, and add `log_target` and `sample_weight`."""
    is_reliable = (F.col("foc_eq24") > MIN_FOC_T) & (
        F.col("hours_full_speed") >= MIN_HOURS
    )
    return clean_df.filter(
        is_reliable & F.isnotnull("log_v3d23") & ~F.col("speed_suspect")
    ).select(
        "*",
        F.log("foc_eq24").alias("log_target"),
        F.when(F.col("steady"), STEADY_WEIGHT)
        .otherwise(UNSTEADY_WEIGHT)
        .alias("sample_weight"),
    )


def materialize_training_rows(clean_df: DataFrame, n_batches: int = 1) -> DataFrame:
    """Materialize the columns that models need from `training_rows`, in `n_batches` sequential batches of ships."""
    training_df = training_rows(clean_df).select(
        *FEATURES, "day", "steady", "foc_eq24", "log_target", "sample_weight"
    )
    return materialize_wide(training_df, n_batches, by="ship_id")


def shuffle_sort_keys(*key_cols: str) -> list[Column | str]:
    """Return sort keys for a pseudo-random order that depends only on the key columns, not on partitioning."""
    return [F.xxhash64(F.lit(SEED), *key_cols), *key_cols]


def sample_days(
    training_df: DataFrame, sample_size: int = EXPLANATION_SAMPLE_ROWS
) -> DataFrame:
    """Return a deterministic, uniform sample of days."""
    return training_df.orderBy(*shuffle_sort_keys(*DAY_KEY)).limit(sample_size)
