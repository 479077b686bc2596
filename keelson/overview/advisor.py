"""Build the input context for a text advisor and process its logged requests and replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.cells import finite_or_null, null_as_false, lookup, strip
from keelson.functions.strict_json import as_number, as_object, as_string, parse_object
from keelson.maintenance.history import get_latest_propeller_condition
from keelson.operators.shaping import with_costly_column
from keelson.overview.advice import RECENT_TREND_STEPS, is_worn_out, recommend_action
from keelson.overview.cards import MODELLED
from keelson.speed_loss.state import ATTRIBUTION_COLUMNS

# The action summary template, and a mapping from each recommendation to its action type and summary suffix.
SUMMARY_TEMPLATE = "Speed loss is %.1f%% against a limit of %s%%: %s."
ACTIONS = {
    "evaluate_drydock": (
        "ESCALATE_DRYDOCK",
        "cleaning no longer lasts, so evaluate a dry dock",
    ),
    "schedule_cleaning": ("SCHEDULE_CLEANING", "schedule an underwater cleaning"),
    "watch": ("MONITOR", "keep watching the trend"),
}

# The keys of a reply's `details` object.
DETAIL_KEYS = (
    "for_technical_dept",
    "for_route_planning",
    "roi_analysis",
    "risk_if_deferred",
)

_FENCED_JSON_PATTERN = r"(?sU)```json\s*(\{.*?\})\s*```"


def build_ship_contexts(assessed_cards: DataFrame, events: DataFrame) -> DataFrame:
    """Build a JSON context per ship. Null fields are omitted, so the advisor never relies on guessed values."""
    # Convert to a variant to preserve nulls inside the attribution while top-level null fields are dropped.
    attribution = F.parse_json(
        F.to_json(F.struct(*ATTRIBUTION_COLUMNS), {"ignoreNullFields": "false"})
    )
    recent_trend = F.slice("trend_pct", -RECENT_TREND_STEPS, RECENT_TREND_STEPS)
    required_fields = {
        "ship_id": F.col("ship_id"),
        "current_pct": _round_two_decimals("current_pct"),
        "thr": _round_two_decimals("threshold_pct"),
        "days_since_cleaning": F.col("days_clean"),
        "clean_count": F.col("clean_count"),
        "penalty_t_per_day": _round_two_decimals("penalty_t_per_day"),
        "recent_trend_pct": F.transform(recent_trend, _round_two_decimals),
        "src_mode": F.col("source"),
    }
    optional_fields = {
        "attribution": F.when(F.isnotnull("primary_cause"), attribution),
        "dock_rationale": F.col("rationale"),
        "fouling_rate_pct_per_100d": _round_two_decimals("fouling_rate_pct_per_100d"),
        "propeller_condition": F.when(
            F.col("source") == MODELLED, F.col("propeller_condition")
        ),
        "recommend_drydock": F.col("recommend_drydock"),
    }
    present_keys = F.array_compact(
        F.array(
            *[
                F.when(optional_fields[key].isNotNull(), key)
                for key in sorted(optional_fields)
            ]
        )
    )
    context = F.struct(
        *[
            value.alias(key)
            for key, value in {**required_fields, **optional_fields}.items()
        ]
    )
    return assessed_cards.join(
        get_latest_propeller_condition(events), "ship_id", "left"
    ).select(
        "ship_id",
        recent_trend.alias("recent_trend_pct"),
        present_keys.alias("optional_keys"),
        F.to_json(context, {"ignoreNullFields": "true"}).alias("context_json"),
    )


def suggest_actions(consults: DataFrame) -> DataFrame:
    """Validate each request and derive its action from its ship context, never from the advisor's reply."""
    requests = consults.select(
        "consult_id",
        null_as_false((F.col("view_name") != "") & (F.col("question") != "")).alias(
            "is_valid"
        ),
        "ship_context.ship_id",
        "ship_context.clean_count",
        finite_or_null(F.col("ship_context.current_pct")).alias("current_pct"),
        finite_or_null(F.col("ship_context.thr")).alias("threshold_pct"),
    )
    has_valid_inputs = (
        F.col("is_valid") & F.isnotnull("current_pct") & F.isnotnull("threshold_pct")
    )
    recommendation = F.when(has_valid_inputs, recommend_action(is_worn_out()))
    action = lookup(
        recommendation,
        {name: action_type for name, (action_type, _) in ACTIONS.items()},
    )
    summary_suffix = lookup(
        recommendation, {name: suffix for name, (_, suffix) in ACTIONS.items()}
    )
    summary = F.format_string(
        SUMMARY_TEMPLATE, "current_pct", "threshold_pct", summary_suffix
    )
    return requests.select(
        "consult_id",
        "is_valid",
        action.alias("action_type"),
        F.when(action.isNotNull(), F.col("ship_id")).alias("ship_id"),
        F.when(action.isNotNull(), summary).alias("summary"),
    )


def parse_replies(consults: DataFrame) -> DataFrame:
    """Parse the first fenced JSON block of each detailed reply and extract the surrounding text as the answer."""
    reply = F.col("reply")
    block = F.col("block")
    parsed = F.col("parsed")
    details_requested = null_as_false(F.col("want_detailed"))
    first_block = F.nullif(
        F.when(details_requested, F.regexp_extract(reply, _FENCED_JSON_PATTERN, 1)),
        F.lit(""),
    )
    answer_text = F.when(
        block.isNotNull(),
        strip(F.array_join(F.split(reply, _FENCED_JSON_PATTERN, 2), "")),
    )
    status = (
        F.when(reply.isNull(), "no_reply")
        .when(~details_requested, "not_asked")
        .when(block.isNull(), "no_block")
        .when(parsed.isNull(), "bad_json")
        .otherwise("parsed")
    )
    return (
        with_costly_column(consults, "block", first_block)
        .transform(
            with_costly_column,
            "parsed",
            parse_object(block, ["recommendation", "confidence", "details"]),
        )
        .transform(
            with_costly_column, "details", as_object(parsed["details"], DETAIL_KEYS)
        )
        .select(
            "consult_id",
            status.alias("status"),
            F.coalesce(F.nullif(answer_text, F.lit("")), strip(reply)).alias("answer"),
            as_string(parsed["recommendation"]).alias("recommendation"),
            as_number(parsed["confidence"]).alias("confidence"),
            *[as_string(F.col("details")[key]).alias(key) for key in DETAIL_KEYS],
        )
    )


def _round_two_decimals(value: Column | str) -> Column:
    return F.round(value, 2)
