"""Validate the fuel model on its target period: steady-state days in the weeks after maintenance.

Training inputs are the materialized output of `training_rows`. Independent models are fitted concurrently.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.cleaning.reports import DAY_KEY
from keelson.functions.statistics import error_metrics, percentage_error
from keelson.maintenance.events import is_physical_event
from keelson.model.backbone import Backbone
from keelson.model.fuel_model import Boosting, FuelModel
from keelson.model.training import FEATURES, shuffle_sort_keys
from keelson.operators.joins import broadcast_if_small
from keelson.operators.ordered import with_row_number
from keelson.scratch import materialize, materialize_wide
from keelson.session import run_concurrently

# Length of the holdout window after each event.
HOLDOUT_DAYS = 35
FOLDS = 5

FitFunction = Callable[[DataFrame], FuelModel | Backbone]

_NON_MAINTENANCE_FEATURES = tuple(
    name for name in FEATURES if not name.startswith(("days_since", "last_event"))
)

# Fit functions for the full model and its ablations. Each takes a training DataFrame and a `boosting` config.
VARIANTS: dict[str, Callable[..., FuelModel | Backbone]] = {
    "full": FuelModel.fit,
    "no_maintenance": partial(FuelModel.fit, features=_NON_MAINTENANCE_FEATURES),
    "no_backbone": partial(FuelModel.fit, use_backbone=False),
    "rpm_only": partial(FuelModel.fit, features=("me_avg_rpm",), use_backbone=False),
    "backbone_only": lambda df, boosting: Backbone.fit(df),
}


def holdout_events(events: DataFrame, ships: DataFrame) -> DataFrame:
    """Return the physical maintenance events of ships whose fuel consumption is never masked."""
    unmasked_ships = ships.filter(F.col("model_role") == "train")
    return (
        events.filter(is_physical_event())
        .join(unmasked_ships, "ship_id", "semi")
        .select("event_id", "ship_id", "event_day")
    )


def select_holdout_days(training: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per steady training day in any holdout window, with `n_events` and `latest_event_day`."""
    event_days = events.groupBy("ship_id", "event_day").count()
    window_days = _with_window_days(event_days).groupBy(*DAY_KEY)
    window_days = window_days.agg(
        F.sum("count").cast("int").alias("n_events"),
        F.max("event_day").alias("latest_event_day"),
    )
    return training.filter("steady").join(window_days, list(DAY_KEY))


def materialize_holdout_days(training: DataFrame, events: DataFrame) -> DataFrame:
    """Materialize `select_holdout_days`, filtering to the holdout windows first to avoid shuffling other days."""
    in_windows = training.join(
        *_build_membership_lookup(_with_window_days(events), DAY_KEY), "semi"
    )
    return materialize_wide(select_holdout_days(in_windows, events))


def exclude_days(training: DataFrame, days: DataFrame) -> DataFrame:
    """Remove the given ship days from the training rows."""
    return training.join(*_build_membership_lookup(days, DAY_KEY), "anti")


def cross_validate_by_event(
    training: DataFrame, events: DataFrame, fit: FitFunction = FuelModel.fit
) -> DataFrame:
    """Split events into folds and predict each event's holdout days with a model trained without that fold's days."""
    event_folds = _assign_folds(events, "event_id")
    fold_days = _with_window_days(
        event_folds.select("fold", "ship_id", "event_day").distinct()
    )
    predictions = _predict_folds(
        training, training.filter("steady"), fold_days, DAY_KEY, fit
    )
    event_predictions = _with_window_days(event_folds).join(
        predictions, ["fold", *DAY_KEY]
    )
    return event_predictions.select(
        "event_id", "day", "ship_id", "fold", "truth", "prediction"
    )


def cross_validate_by_ship(
    training: DataFrame, test: DataFrame, fit: FitFunction = FuelModel.fit
) -> DataFrame:
    """Split the test ships into folds and predict their test days with a model trained without that fold's ships."""
    ships = _assign_folds(test.select("ship_id").distinct(), "ship_id")
    return _predict_folds(training, test, ships, ("ship_id",), fit)


def build_error_report(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Report per-ship and fleet errors for distinct (fold, ship, day) predictions, with the backbone as a baseline."""
    truth = F.col("truth")
    prediction = F.col("prediction")
    daily_errors = predictions.groupBy(*DAY_KEY).agg(
        F.count("*").alias("pairs"),
        F.sum(percentage_error(prediction, truth)).alias("error"),
        F.sum(F.pow(prediction - truth, 2)).alias("squared_error"),
    )
    days = (
        Backbone.fit(training)
        .predict(training, "backbone_foc")
        .join(daily_errors, list(DAY_KEY))
    )
    report = days.rollup("ship_id").agg(
        F.count("*").alias("n_days"),
        F.sum("pairs").alias("n_pairs"),
        (F.sum("error") / F.sum("pairs")).alias("mape_pct"),
        F.sqrt(F.sum("squared_error") / F.sum("pairs")).alias("rmse"),
        F.avg(percentage_error(F.col("backbone_foc"), F.col("foc_eq24"))).alias(
            "backbone_mape_pct"
        ),
    )
    scope = F.when(F.isnull("ship_id"), "fleet").otherwise("ship")
    return (
        report.filter("n_days > 0")
        .select(scope.alias("scope"), "*")
        .fillna({"ship_id": "ALL"})
    )


def compare_variants(
    training: DataFrame, test: DataFrame, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit each model in `VARIANTS` without the test days and return its error metrics on those days."""
    train_split = exclude_days(training, test)
    n_train = F.lit(train_split.count()).cast("long")

    def evaluate(variant: str) -> DataFrame:
        summary_cols = [
            F.lit(variant).alias("variant"),
            n_train.alias("n_train"),
            F.count("*").alias("n_test"),
        ]
        predictions = VARIANTS[variant](train_split, boosting=boosting).predict(test)
        return predictions.agg(
            *summary_cols, *error_metrics(F.col("predicted_foc"), F.col("foc_eq24"))
        )

    results = run_concurrently(
        training.sparkSession, [partial(evaluate, variant) for variant in VARIANTS]
    )
    return reduce(DataFrame.unionByName, results)


def _with_window_days(events: DataFrame) -> DataFrame:
    offsets = events.withColumn(
        "day", F.explode(F.sequence(F.lit(1), F.lit(HOLDOUT_DAYS)))
    )
    return offsets.withColumn("day", F.try_add("event_day", "day"))


def _build_membership_lookup(
    members: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, Column]:
    """Return a materialized lookup table of ships or ship days, and a join condition matching exactly their rows.

    Days are encoded as bitmaps, 64 per row. This keeps even a large fleet's windows small enough to broadcast, which
    avoids shuffling the training rows on every pass of a model fit.
    """
    day = "day" if "day" in keys else "0"
    bucket = F.expr(f"shiftright({day}, 6)")
    bitmask = F.expr(f"shiftleft(1L, int({day} & 63))")
    buckets = members.groupBy(F.col("ship_id").alias("_ship"), bucket.alias("_stretch"))
    bitmaps = broadcast_if_small(
        materialize(buckets.agg(F.bit_or(bitmask).alias("_bits")))
    )
    matches_bucket = (F.col("ship_id") == F.col("_ship")) & (
        bucket == F.col("_stretch")
    )
    return bitmaps, matches_bucket & (bitmask.bitwiseAND(F.col("_bits")) != 0)


def _assign_folds(df: DataFrame, key: str) -> DataFrame:
    """Assign `fold` round-robin in pseudorandom order, so fold sizes differ by at most one."""
    shuffled = with_row_number(df, shuffle_sort_keys(key), "fold")
    return shuffled.withColumn("fold", ((F.col("fold") - 1) % FOLDS).cast("int"))


def _predict_folds(
    training: DataFrame,
    test: DataFrame,
    fold_assignments: DataFrame,
    keys: tuple[str, ...],
    fit: FitFunction,
) -> DataFrame:
    """For each fold, fit on the training rows outside the fold and predict the test rows inside it."""

    def predict(fold: int) -> DataFrame:
        holdout_lookup = _build_membership_lookup(
            fold_assignments.filter(F.col("fold") == fold), keys
        )
        model = fit(training.join(*holdout_lookup, "anti"))
        predictions = model.predict(test.join(*holdout_lookup, "semi"), "prediction")
        return predictions.select(
            *DAY_KEY,
            F.lit(fold).alias("fold"),
            F.col("foc_eq24").alias("truth"),
            "prediction",
        )

    fold_predictions = run_concurrently(
        training.sparkSession, [partial(predict, fold) for fold in range(FOLDS)]
    )
    return reduce(DataFrame.unionByName, fold_predictions)
