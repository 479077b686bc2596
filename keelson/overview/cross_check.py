"""Measure agreement between the modelled curve and the overview's two fallback sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.cleaning.reports import DAY_KEY
from keelson.functions.cells import finite_or_null
from keelson.functions.statistics import correlation
from keelson.intake.register import default_threshold
from keelson.overview.advice import card_status
from keelson.overview.fallbacks import DERIVED, REPORTED
from keelson.speed_loss.state import CRITICAL_PCT

# A curve with a smaller range is constant up to rounding error, so its correlation is undefined.
MIN_SPAN_PCT = 1e-9


def compare_sources(
    modelled: DataFrame, reported: DataFrame, derived: DataFrame, ships: DataFrame
) -> DataFrame:
    """Compute agreement metrics per modelled ship and fallback source, over the days where both curves have a value.

    Each source's status uses the threshold its own card would have, so `same_status_rate` measures how often
    switching to the fallback would leave the overview status unchanged.
    """
    ship_threshold = finite_or_null(F.col("threshold_pct"))
    pairs = (
        modelled.select(*DAY_KEY, "ship_type", "smooth_pct")
        .join(
            reported.select(*DAY_KEY, F.col("loss_pct").alias(REPORTED)),
            list(DAY_KEY),
            "left",
        )
        .join(
            derived.select(*DAY_KEY, F.col("smooth_pct").alias(DERIVED)),
            list(DAY_KEY),
            "left",
        )
        .join(ships.select("ship_id", "threshold_pct"), "ship_id", "left")
        .unpivot(
            ["ship_id", "ship_type", "threshold_pct", "smooth_pct"],
            [REPORTED, DERIVED],
            "source",
            "source_pct",
        )
        .withColumn("model_pct", F.when(F.isnotnull("source_pct"), F.col("smooth_pct")))
        .withColumn("model_limit", F.coalesce(ship_threshold, F.lit(CRITICAL_PCT)))
        .withColumn(
            "source_limit",
            F.coalesce(ship_threshold, default_threshold(F.col("ship_type"))),
        )
    )
    model_pct = F.col("model_pct")
    source_pct = F.col("source_pct")
    both_vary = (
        F.least(
            F.max(model_pct) - F.min(model_pct), F.max(source_pct) - F.min(source_pct)
        )
        >= MIN_SPAN_PCT
    )
    is_same_status = card_status("model_pct", "model_limit") == card_status(
        "source_pct", "source_limit"
    )
    return pairs.groupBy("ship_id", "source").agg(
        F.count(source_pct).alias("n_days"),
        F.avg(model_pct).alias("model_mean_pct"),
        F.avg(source_pct).alias("source_mean_pct"),
        F.avg(F.abs(model_pct - source_pct)).alias("mean_abs_diff_pct"),
        F.when(both_vary, correlation("model_pct", "source_pct")).alias("correlation"),
        F.avg(F.when(source_pct.isNotNull(), is_same_status.cast("int"))).alias(
            "same_status_rate"
        ),
    )
