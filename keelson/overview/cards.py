"""Build one overview card per ship with its current loss, trend, cleaning history, fuel penalty and threshold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.cells import finite_or_null
from keelson.functions.statistics import array_upper_median, varies
from keelson.intake.register import default_threshold
from keelson.maintenance.events import DRY_DOCK, is_event_type, is_reset_event
from keelson.operators.joins import attach_summary
from keelson.operators.ordered import with_row_number
from keelson.overview.curves import build_display_points
from keelson.overview.fallbacks import FALLBACK_INPUTS, select_fallback_points
from keelson.scratch import materialize
from keelson.speed_loss.series import FUEL_T_PER_LOSS_POINT
from keelson.speed_loss.state import CRITICAL_PCT

# The `source` value for cards built from the modelled series.
MODELLED = "iso"

# Each card's curve is resampled to this many evenly spaced points.
TREND_POINTS = 24

# Fallback curves are noisy, so their current loss is the median of this many trailing points.
WARMUP_POINTS = 15

CARD_COLUMNS = (
    "ship_id",
    "ship_type",
    "source",
    "fleet_mode",
    "current_pct",
    "trend_pct",
    "days_clean",
    "clean_count",
    "penalty_t_per_day",
    "threshold_pct",
)


def build_modelled_cards(
    series: DataFrame, events: DataFrame, ships: DataFrame
) -> DataFrame:
    """Build and materialize cards for ships whose speed-loss series has enough points to display."""
    latest_days_since_hull = F.max_by("days_since_hull", "day").over(
        Window.partitionBy("ship_id")
    )
    points = build_display_points(
        series.withColumns(
            {"last_clock": latest_days_since_hull, "source": F.lit(MODELLED)}
        )
    )
    curves = points.groupBy("ship_id", "ship_type", "last_clock", "source").agg(
        *_curve_aggregates("smooth_pct")
    )
    cards = _build_cards(
        curves, events, ships, F.element_at("points", -1), F.lit(CRITICAL_PCT)
    )
    return materialize(
        cards.withColumn("fleet_mode", F.lit(MODELLED)).select(*CARD_COLUMNS)
    )


def fallback_cards(
    clean_daily: DataFrame, readings: DataFrame, events: DataFrame, ships: DataFrame
) -> DataFrame:
    """Build and materialize fallback cards from each ship's reported curve if available, otherwise its derived curve."""
    clean_daily = materialize(clean_daily.select(*FALLBACK_INPUTS))
    ship_attributes = clean_daily.groupBy("ship_id", "ship_type").agg(
        F.max_by("days_since_hull", "day").alias("last_clock")
    )
    curves = (
        select_fallback_points(clean_daily, readings, events)
        .groupBy("ship_id", "source")
        .agg(*_curve_aggregates("loss_pct"))
    )
    current_loss = array_upper_median(F.slice("points", -WARMUP_POINTS, WARMUP_POINTS))
    cards = _build_cards(
        curves.join(ship_attributes, "ship_id"),
        events,
        ships,
        current_loss,
        default_threshold(F.col("ship_type")),
    )
    cards = materialize(cards)
    fleet_mode = cards.agg(
        F.when(varies("source"), "mixed").otherwise(F.min("source")).alias("fleet_mode")
    )
    return attach_summary(cards, fleet_mode).select(*CARD_COLUMNS)


def severity_sort_order() -> list[Column]:
    """Return the overview sort order: current loss descending, with ties broken by ship ID."""
    return [F.desc("current_pct"), F.asc("ship_id")]


def with_severity_rank(cards: DataFrame) -> DataFrame:
    """Add a 1-based `severity_rank` column."""
    return with_row_number(cards, severity_sort_order(), "severity_rank")


def _curve_aggregates(value_col: str) -> list[Column]:
    """Return aggregate expressions for a ship's values sorted by day and its last day. Expects at most one row per day."""
    return [
        F.sort_array(F.collect_list(F.struct("day", value_col)))[value_col].alias(
            "points"
        ),
        F.max("day").alias("last_day"),
    ]


def _build_cards(
    curves: DataFrame,
    events: DataFrame,
    ships: DataFrame,
    current_loss: Column,
    fallback_threshold: Column,
) -> DataFrame:
    resets = events.filter(is_reset_event()).groupBy("ship_id")
    resets = resets.agg(
        F.max("event_day").alias("last_cut"),
        F.count_if(~is_event_type(DRY_DOCK)).alias("n_cleanings"),
    )
    days_since_reset = F.greatest(
        F.col("last_day") - F.zeroifnull("last_cut"), F.lit(0)
    )

    def sample_point(index: Column) -> Column:
        return F.get(
            "points",
            F.floor(index * (F.size("points") - 1) / (TREND_POINTS - 1)).cast("int"),
        )

    return (
        curves.join(resets, "ship_id", "left")
        .join(ships.select("ship_id", "threshold_pct"), "ship_id", "left")
        .select(
            "ship_id",
            "ship_type",
            "source",
            current_loss.alias("current_pct"),
            F.transform(
                F.sequence(F.lit(0), F.lit(TREND_POINTS - 1)), sample_point
            ).alias("trend_pct"),
            F.coalesce("last_clock", days_since_reset).alias("days_clean"),
            F.zeroifnull("n_cleanings").alias("clean_count"),
            (FUEL_T_PER_LOSS_POINT * current_loss).alias("penalty_t_per_day"),
            F.coalesce(
                finite_or_null(F.col("threshold_pct")), fallback_threshold
            ).alias("threshold_pct"),
        )
    )
