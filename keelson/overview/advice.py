"""Ship-level advice, fleet aggregates and department recommendations derived from the overview cards."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.maintenance.history import (
    WORN_OUT_CLEANING_THRESHOLD,
    with_maintenance_history,
)
from keelson.overview.cards import MODELLED
from keelson.speed_loss.series import compute_monthly_losses
from keelson.speed_loss.state import ATTRIBUTION_COLUMNS

STATUSES = ("crit", "watch", "good")

# A cleaning is effective for LIFE_MONTHS minus LIFE_LOST_MONTHS per previous cleaning, floored at MIN_LIFE_MONTHS.
LIFE_MONTHS = 7
LIFE_LOST_MONTHS = 1.5
MIN_LIFE_MONTHS = 2.0

# Days until threshold are extrapolated from the last trend steps, assumed to span this many days, with a minimum slope.
RECENT_TREND_STEPS, RECENT_TREND_DAYS = 6, 180
MIN_DAILY_RISE_PCT = 0.008
MAX_BUFFER_DAYS = 365

# Thresholds for the recommendation rules.
URGENT_MARGIN_PCT = 1
OLD_SHIP_YEARS = 15
DOCKING_CYCLE_DAYS = 1825

# The departments responsible for each kind of recommendation.
DEPARTMENTS = {
    "hull_cleaning": ["ENGINE"],
    "drydock_evaluation": ["ENGINE", "MANAGEMENT"],
    "performance_anomaly": ["ENGINE", "TECHNICAL"],
}


@dataclass(frozen=True)
class RecommendationRule:
    """A rule that emits a recommendation for every ship matching its condition."""

    name: str
    kind: str
    condition: Column
    priority: str | None = None


def is_over_threshold() -> Column:
    """Return whether a card's speed loss is at or above the ship's threshold."""
    return F.col("current_pct") >= F.col("threshold_pct")


def card_status(
    loss_col: str = "current_pct", threshold_col: str = "threshold_pct"
) -> Column:
    """Classify the loss as 'crit' at or above the threshold, 'watch' at or above half of it, otherwise 'good'."""
    ratios = {"crit": 1, "watch": 0.5}
    return F.coalesce(
        *[
            F.when(F.col(loss_col) >= F.col(threshold_col) * ratios[name], name)
            for name in ratios
        ],
        F.lit("good")
    )


def is_worn_out() -> Column:
    """Return whether the ship has been cleaned too many times for another cleaning to stay effective."""
    return F.col("clean_count") >= WORN_OUT_CLEANING_THRESHOLD


def recommend_action(needs_drydock: Column) -> Column:
    """Return the recommended action for a card. `needs_drydock` flags ships for which cleaning is insufficient."""
    maintenance_action = F.when(needs_drydock, "evaluate_drydock").otherwise(
        "schedule_cleaning"
    )
    return (
        F.when(is_over_threshold(), maintenance_action)
        .when(card_status() == "watch", "watch")
        .otherwise("none")
    )


def days_until_threshold() -> Column:
    """Estimate the days until a card's loss reaches its threshold by extrapolating the recent trend."""
    increase = F.element_at("trend_pct", -1) - F.element_at(
        "trend_pct", -1 - RECENT_TREND_STEPS
    )
    daily_rate = F.greatest(increase / RECENT_TREND_DAYS, F.lit(MIN_DAILY_RISE_PCT))
    days = F.least(
        (F.col("threshold_pct") - F.col("current_pct")) / daily_rate,
        F.lit(MAX_BUFFER_DAYS),
    )
    return F.when(is_over_threshold(), 0).otherwise(F.floor(days + 0.5).cast("int"))


def assess_cards(cards: DataFrame, states: DataFrame) -> DataFrame:
    """Left-join each ship's modelled state onto its card. The added columns are null for fallback cards."""
    state_cols = (
        *ATTRIBUTION_COLUMNS,
        "fouling_rate_pct_per_100d",
        "recommend_drydock",
        "rationale",
    )
    modelled_states = states.select(
        "ship_id", F.lit(MODELLED).alias("source"), *state_cols
    )
    return cards.join(modelled_states, ["ship_id", "source"], "left")


def build_ship_advice(assessed_cards: DataFrame) -> DataFrame:
    """Return each ship's status, recommended action, days until threshold and expected cleaning lifetime."""
    needs_drydock = F.coalesce("recommend_drydock", is_worn_out())
    cleaning_life_months = F.greatest(
        LIFE_MONTHS - LIFE_LOST_MONTHS * F.col("clean_count"), F.lit(MIN_LIFE_MONTHS)
    )
    return assessed_cards.select(
        "ship_id",
        card_status().alias("status"),
        days_until_threshold().alias("buffer_days"),
        needs_drydock.alias("needs_drydock"),
        recommend_action(needs_drydock).alias("advice"),
        cleaning_life_months.alias("cleaning_life_months"),
    )


def aggregate_by_status(cards: DataFrame) -> DataFrame:
    """Aggregate ship count, mean loss and fuel penalty per status and for 'all', including statuses with no ships."""

    def build_status_metrics(label: str, condition: Column) -> Column:
        return F.struct(
            F.lit(label).alias("status"),
            F.count_if(condition).alias("n_ships"),
            F.avg(F.when(condition, F.col("current_pct"))).alias("avg_loss_pct"),
            F.zeroifnull(F.sum(F.when(condition, F.col("penalty_t_per_day")))).alias(
                "penalty_t_per_day"
            ),
        )

    groups = [
        *[build_status_metrics(status, card_status() == status) for status in STATUSES],
        build_status_metrics("all", F.lit(True)),
    ]
    return cards.agg(F.array(*groups).alias("groups")).select(F.inline("groups"))


def aggregate_fleet(cards: DataFrame) -> DataFrame:
    """Return one row with fleet size, mean loss, and the count and total fuel penalty of ships over threshold."""
    return cards.agg(
        F.count("*").alias("n_ships"),
        F.avg("current_pct").alias("fleet_avg_pct"),
        F.count_if(is_over_threshold()).alias("n_over_threshold"),
        F.zeroifnull(
            F.sum(F.when(is_over_threshold(), F.col("penalty_t_per_day")))
        ).alias("over_penalty_t_per_day"),
    )


def build_recommendation_rules() -> list[RecommendationRule]:
    """Build the rules for `route_recommendations`. All matching rules fire; a null condition does not match."""
    loss = F.col("current_pct")
    threshold = F.col("threshold_pct")
    is_urgent = loss > threshold + URGENT_MARGIN_PCT
    is_old_and_degrading = (F.col("age_years") > OLD_SHIP_YEARS) & (
        F.col("trend") == "degrading"
    )
    return [
        RecommendationRule("clean_now", "hull_cleaning", is_urgent, "high"),
        RecommendationRule(
            "clean_next_port", "hull_cleaning", (loss > threshold) & ~is_urgent
        ),
        RecommendationRule(
            "cleaning_worn_out",
            "drydock_evaluation",
            (loss > threshold) & is_worn_out(),
            "critical",
        ),
        RecommendationRule(
            "old_and_degrading", "drydock_evaluation", is_old_and_degrading
        ),
        RecommendationRule(
            "dock_overdue",
            "drydock_evaluation",
            F.col("days_since_dd") > DOCKING_CYCLE_DAYS,
        ),
        RecommendationRule("sudden_rise", "performance_anomaly", F.col("is_anomaly")),
    ]


def route_recommendations(
    cards: DataFrame,
    states: DataFrame,
    series: DataFrame,
    report_days: DataFrame,
    events: DataFrame,
    ships: DataFrame,
) -> DataFrame:
    """Return one row per ship, matching rule and responsible department. `report_days` needs only `ship_id` and `day`."""
    latest_days = with_maintenance_history(
        report_days.groupBy("ship_id").agg(F.max("day").alias("day")), events
    )
    latest_anomaly_flag = F.max_by("is_anomaly", "month_start").alias("is_anomaly")
    latest_months = (
        compute_monthly_losses(series).groupBy("ship_id").agg(latest_anomaly_flag)
    )
    rule_inputs = (
        cards.join(states.select("ship_id", "trend"), "ship_id", "left")
        .join(latest_days.select("ship_id", "days_since_dd"), "ship_id", "left")
        .join(latest_months, "ship_id", "left")
        .join(ships.select("ship_id", "age_years"), "ship_id", "left")
    )

    def build_recommendation(rule: RecommendationRule, department: str) -> Column:
        fields = {
            "rule_name": rule.name,
            "department": department,
            "kind": rule.kind,
            "priority": rule.priority,
        }
        recommendation = F.struct(
            *[F.lit(value).cast("string").alias(key) for key, value in fields.items()]
        )
        return F.when(rule.condition, recommendation)

    recommendations = [
        build_recommendation(rule, department)
        for rule in build_recommendation_rules()
        for department in DEPARTMENTS[rule.kind]
    ]
    return rule_inputs.select(
        "ship_id", F.inline(F.array_compact(F.array(*recommendations)))
    )
