"""The feed of ships' own speed-loss monitors. Without a `policy`, the fleet's own thresholds apply."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.alerts.decisions import decide_alerts
from keelson.alerts.messages import build_alert_details, open_alerts
from keelson.alerts.readings import AlertPolicy, compute_monthly_percentiles
from keelson.plans.fleet import Fleet
from keelson.publishing.results import publish, with_header
from keelson.scratch import materialize
from keelson.sources.formats import Layout
from keelson.sources.store import Store


def alert_decisions(
    spark: SparkSession, data_dir: str, policy: AlertPolicy | None = None
) -> DataFrame:
    """For every reading, whether it raises an alert or why it is held back."""
    fleet = Fleet(spark, data_dir)
    return decide_alerts(fleet.table("loss_readings"), policy or fleet.policy)


def alert_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: AlertPolicy | None = None,
) -> DataFrame:
    """Every sent alert with its time, the last fouling found and what to do, written to an outbox divided by level."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, output_dir)
    messages = build_alert_details(
        fleet.table("loss_readings"), fleet.events, policy or fleet.policy
    )
    with store.commit() as commit:
        commit.replace(
            "alert_outbox", messages, Layout("json", folder_by=["alert_level"])
        )
    return store.read("alert_outbox")


def alert_worklist_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: AlertPolicy | None = None,
) -> DataFrame:
    """Publish the open alerts as work: since when each has stood, what is known of the hull, and what to do."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, output_dir)
    policy = policy or fleet.policy
    work = materialize(open_alerts(fleet.table("loss_readings"), fleet.events, policy))
    limits = [
        F.lit(float(getattr(policy, name))).alias(name)
        for name in ("warning_pct", "critical_pct")
    ]
    with store.commit() as commit:
        publish(
            with_header(
                "open_alerts", work, work.agg(F.count("*").alias("n_alerts"), *limits)
            ),
            commit,
        )
    return store.read("open_alerts").select(*work.columns)


def fleet_loss_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, the fleet's typical and high loss and how many ships reached alert level."""
    fleet = Fleet(spark, data_dir)
    return compute_monthly_percentiles(fleet.table("loss_readings"), fleet.policy)
