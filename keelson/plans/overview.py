"""Plans for the fleet overview: speed loss curves, ship cards, recommendations and notifications."""

from pyspark.sql import DataFrame, SparkSession

from keelson.cleaning.reports import DAY_KEY, filter_keyed_reports
from keelson.model.accuracy import Accuracy
from keelson.overview import advice, advisor, cross_check, curves, fallbacks, messages
from keelson.overview.cards import with_severity_rank
from keelson.plans.fleet import Fleet
from keelson.publishing.management import publish_fleet_context, publish_report
from keelson.scratch import materialize
from keelson.sources.formats import JSON, Layout
from keelson.sources.store import Store
from keelson.speed_loss.state import compute_ship_states


def display_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each ship's speed loss for display, separately for each segment between maintenance events."""
    points = curves.build_display_points(Fleet(spark, data_dir).series)
    return points.select(*DAY_KEY, "segment_start", "raw_pct", "smooth_pct")


def segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the display series for each segment between maintenance events."""
    return curves.fit_trend_lines(display_series(spark, data_dir))


def daily_curve_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill the display series to one value per calendar day, without filling across maintenance events."""
    return curves.fill_daily_gaps(display_series(spark, data_dir))


def visible_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ship's display series over the five standard lookback windows."""
    fleet = Fleet(spark, data_dir)
    return curves.compute_lookback_stats(
        curves.build_display_points(fleet.series), fleet.events
    )


def reported_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily speed loss series from onboard monitor readings (the overview's first fallback)."""
    fleet = Fleet(spark, data_dir)
    return fallbacks.get_reported_points(fleet.table("loss_readings"), fleet.events)


def comparable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's days at its typical speed and load, with normalized fuel consumption."""
    days = fallbacks.filter_comparable_days(Fleet(spark, data_dir).clean_core)
    return days.select(*DAY_KEY, "modal_speed", "narrowed", "admiralty_index")


def derived_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive speed loss from fuel use on comparable days, without a fitted model (the overview's last fallback)."""
    points = fallbacks.compute_derived_points(Fleet(spark, data_dir).clean_core)
    return points.select(
        *DAY_KEY, "segment_start", "baseline_index", "raw_pct", "smooth_pct"
    )


def fallback_segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trend lines to each ship's best available fallback series instead of the modelled series."""
    fleet = Fleet(spark, data_dir)
    points = fallbacks.select_fallback_points(
        fleet.clean_core, fleet.table("loss_readings"), fleet.events
    )
    return curves.fit_trend_lines(points, "loss_pct", [*curves.SEGMENT_KEY, "source"])


def speed_loss_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ship's modelled speed loss with its onboard monitor readings and the fuel-derived estimate."""
    fleet = Fleet(spark, data_dir)
    reported = fallbacks.get_reported_points(fleet.table("loss_readings"), fleet.events)
    derived = fallbacks.compute_derived_points(fleet.clean_for_curves)
    return cross_check.compare_sources(
        curves.build_display_points(fleet.series), reported, derived, fleet.ships
    )


def ship_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one overview card per ship with loss, trend, cleaning history and fuel penalty, ranked by severity."""
    return with_severity_rank(Fleet(spark, data_dir).cards())


def fallback_ship_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build overview cards from each ship's best available fallback series instead of the modelled series."""
    return with_severity_rank(Fleet(spark, data_dir).fallback_cards())


def ship_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ship's recommended action, how long it can be deferred and how long a cleaning would last."""
    return advice.build_ship_advice(Fleet(spark, data_dir).assessed_cards())


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ship count, mean speed loss and extra fuel by status and for the whole fleet."""
    return advice.aggregate_by_status(Fleet(spark, data_dir).cards())


def monthly_fleet_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Build the management report (fleet totals and five worst ships) and write it as Markdown and to an outbox."""
    fleet = Fleet(spark, data_dir)
    priorities = materialize(messages.priority_list(fleet.cards()))
    with Store(spark, output_dir).commit() as commit:
        publish_report(
            priorities, Accuracy.load(spark, model_dir), fleet.steady, commit
        )
    return messages.report_rows(priorities)


def threshold_notifications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a text and HTML notification to an outbox for each ship at or above its own threshold."""
    fleet = Fleet(spark, data_dir)
    notifications = materialize(
        messages.notifications(fleet.assessed_cards(), fleet.policy)
    )
    with Store(spark, output_dir).commit() as commit:
        commit.replace("notification_outbox", notifications, JSON)
    return notifications.drop("html")


def department_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rule-based recommendations to an outbox partitioned by responsible department."""
    fleet = Fleet(spark, data_dir)
    series = fleet.stored_series
    report_days = filter_keyed_reports(fleet.table("noon_reports"))
    recommendations = advice.route_recommendations(
        fleet.cards(series),
        compute_ship_states(series),
        series,
        report_days,
        fleet.events,
        fleet.ships,
    )
    store = Store(spark, output_dir)
    with store.commit() as commit:
        commit.replace(
            "department_outbox",
            recommendations,
            Layout("json", folder_by=["department"]),
        )
    return store.read("department_outbox")


def advisor_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the per-ship context for the text advisor and write the fleet-level context as JSON."""
    fleet = Fleet(spark, data_dir)
    cards = fleet.cards(fleet.stored_series)
    with Store(spark, output_dir).commit() as commit:
        publish_fleet_context(cards, Accuracy.load(spark, model_dir), commit)
    return advisor.build_ship_contexts(
        advice.assess_cards(cards, compute_ship_states(fleet.stored_series)),
        fleet.events,
    )


def consult_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each advisor request and suggest an action based on its ship context."""
    return advisor.suggest_actions(Fleet(spark, data_dir).table("consults"))


def advisor_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each advisor reply into a structured recommendation and the surrounding free text."""
    return advisor.parse_replies(Fleet(spark, data_dir).table("consults"))
