"""Estimate fouling without a fitted curve by comparing days with similar engine RPM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.statistics import correlation

BIN_WIDTH_RPM = 4

# Number of days after a hull cleaning used to compute baseline speeds.
BASELINE_DAYS = 30


def compute_speed_loss_at_equal_rpm(cleaned_df: DataFrame) -> DataFrame:
    """Compare each steady day's speed with the nearest RPM bin's baseline from just after the last hull cleaning."""
    speed = F.col("speed_through_water")
    days_since_hull = F.col("days_since_hull")
    baseline_speed = F.col("baseline_speed")
    cycle_keys = ["ship_id", "cleaning_day"]
    bin_speed = F.avg(F.when(days_since_hull <= BASELINE_DAYS, speed)).over(
        Window.partitionBy(*cycle_keys, "rpm_bin")
    )
    baseline_bins = F.collect_set(
        F.when(baseline_speed.isNotNull(), F.struct("rpm_bin", baseline_speed))
    ).over(Window.partitionBy(*cycle_keys))

    def with_bin_distance(entry: Column) -> Column:
        return F.struct(
            F.abs(entry["rpm_bin"] - F.col("rpm_bin")).alias("distance"),
            entry.alias("entry"),
        )

    nearest_bin = F.array_min(F.transform("pool", with_bin_distance))["entry"]
    loss_kn = nearest_bin["baseline_speed"] - speed
    return (
        cleaned_df.filter("steady")
        .dropna(subset=["speed_through_water", "me_avg_rpm", "days_since_hull"])
        .withColumns(
            {"cleaning_day": F.col("day") - days_since_hull, "rpm_bin": _rpm_bin()}
        )
        .withColumn("baseline_speed", bin_speed)
        .withColumn("pool", baseline_bins)
        .filter(F.size("pool") > 0)
        .select(
            "ship_id",
            "day",
            "cleaning_day",
            "rpm_bin",
            nearest_bin["rpm_bin"].alias("reference_bin"),
            nearest_bin["baseline_speed"].alias("reference_speed_kn"),
            loss_kn.alias("loss_kn"),
            (100 * loss_kn / nearest_bin["baseline_speed"]).alias("loss_pct"),
        )
    )


def compute_fouling_correlation(cleaned_df: DataFrame) -> DataFrame:
    """Compute the correlation between fuel consumption and days since hull cleaning, per ship and RPM bin."""
    non_null_df = cleaned_df.dropna(
        subset=["foc_eq24", "me_avg_rpm", "days_since_hull"]
    )
    return non_null_df.groupBy("ship_id", _rpm_bin().alias("rpm_bin")).agg(
        F.count("*").alias("n_days"),
        F.avg("foc_eq24").alias("mean_foc_eq24"),
        correlation("foc_eq24", "days_since_hull").alias("correlation"),
    )


def _rpm_bin() -> Column:
    return F.floor(F.col("me_avg_rpm") / BIN_WIDTH_RPM).cast("int")
