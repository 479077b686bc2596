"""Plans for fuel model training, validation, explainability and inference."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keelson import __version__
from keelson.cleaning.reports import DAY_KEY
from keelson.model import explanation, scenarios, training, validation
from keelson.model.backbone import Backbone, evaluate_leave_one_ship_out
from keelson.model.estimates import estimate_masked_cells, if_just_maintained
from keelson.model.fuel_model import Boosting, FuelModel
from keelson.model.tuning import MOST_ROUNDS
from keelson.plans.fleet import Fleet
from keelson.publishing.documents import generation_time
from keelson.publishing.results import build_tuned_model
from keelson.scratch import materialize, new_scratch_path
from keelson.sources.formats import JSON
from keelson.sources.store import Store

_BACKBONE_INPUTS = (*DAY_KEY, "steady", "foc_eq24", "log_v3d23", "log_target")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days eligible for training the fuel model, with their target and sample weight."""
    train_df = training.training_rows(Fleet(spark, data_dir).clean_core)
    return train_df.select(
        *DAY_KEY, "foc_eq24", "log_v3d23", "log_target", "sample_weight"
    )


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of training days for quick model inspection."""
    return training.sample_days(training_rows(spark, data_dir).drop("log_target"))


def backbone_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fleet-wide physics baseline relating fuel to speed and displacement, and report its errors."""
    train_df = _materialize_backbone_inputs(Fleet(spark, data_dir))
    return Backbone.fit(train_df).describe(train_df)


def backbone_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the masked fuel values using only the physics baseline."""
    clean_df = materialize(
        Fleet(spark, data_dir).clean_core.select(
            *training.TRAINING_FILTER_COLUMNS, "predict_fuel"
        )
    )
    return estimate_masked_cells(
        clean_df, Backbone.fit(training.training_rows(clean_df))
    )


def holdout_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout set of steady days immediately after maintenance."""
    fleet = Fleet(spark, data_dir)
    holdout_df = validation.select_holdout_days(
        training.training_rows(fleet.clean_core), fleet.holdout_events
    )
    return holdout_df.select(*DAY_KEY, "n_events", "latest_event_day", "foc_eq24")


def physics_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the physics baseline with leave-one-ship-out cross-validation."""
    fleet = Fleet(spark, data_dir)
    train_df = _materialize_backbone_inputs(fleet)
    return evaluate_leave_one_ship_out(
        train_df, validation.select_holdout_days(train_df, fleet.holdout_events)
    )


def fuel_model_fit(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train the fuel model and return its in-sample predictions alongside those of the physics baseline."""
    train_df = Fleet(spark, data_dir).stored_training
    model = FuelModel.fit(train_df, boosting=boosting)
    predictions = model.backbone.predict(model.predict(train_df), "backbone_foc")
    return predictions.select(*DAY_KEY, "foc_eq24", "backbone_foc", "predicted_foc")


def model_tuning_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = MOST_ROUNDS,
) -> DataFrame:
    """Tune the number of boosting rounds, evaluate the fuel model on days not used for tuning, and save it."""
    train_df, test_df = _get_train_test_data(Fleet(spark, data_dir))
    return build_tuned_model(
        train_df, test_df, Store(spark, output_dir), boosting
    ).as_table(spark)


def event_holdout_cv(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run five-fold cross-validation on the weeks after maintenance, the period the model must predict."""
    return _run_event_cv(Fleet(spark, data_dir), boosting)


def leave_one_ship_out_cv(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return out-of-fold predictions for ships held out entirely from training."""
    train_df, test_df = _get_train_test_data(Fleet(spark, data_dir))
    return validation.cross_validate_by_ship(
        train_df, test_df, partial(FuelModel.fit, boosting=boosting)
    )


def validation_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_version: str = __version__,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Export per-ship and fleet-wide holdout errors and their actual/predicted pairs as JSON, by model version."""
    fleet = Fleet(spark, data_dir)
    predictions = materialize(
        _run_event_cv(fleet, boosting).drop("event_id").distinct()
    )
    store = Store(spark, output_dir)
    with store.commit() as commit:
        commit.replace(f"{model_version}/pairs", predictions, JSON)
        commit.replace(
            f"{model_version}/errors",
            validation.build_error_report(predictions, fleet.stored_training),
            JSON,
        )
    return store.read(f"{model_version}/errors")


def feature_ablation(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compare the holdout error of the full model and simpler variants to measure each component's contribution."""
    return validation.compare_variants(
        *_get_train_test_data(Fleet(spark, data_dir)), boosting
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Rank features by the increase in holdout error when each is permuted."""
    train_df, test_df = _get_train_test_data(Fleet(spark, data_dir))
    model = FuelModel.fit(validation.exclude_days(train_df, test_df), boosting=boosting)
    return explanation.permutation_importances(test_df, model)


def feature_contributions(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Decompose each training day's prediction into additive contributions from the 25 features."""
    train_df = Fleet(spark, data_dir).stored_training
    return explanation.contributions(
        train_df, FuelModel.fit(train_df, boosting=boosting)
    )


def explain_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute feature and feature group importances for a saved model, and write a JSON summary."""
    fleet = Fleet(spark, data_dir)
    importances = materialize(
        explanation.importances(
            fleet.stored_training, _load_or_train_model(fleet, model_dir)
        )
    )
    summary = explanation.importance_summary(importances, fleet.stored_training.count())
    with Store(spark, output_dir).commit() as commit:
        commit.replace(
            "importance_summary", summary.select(generation_time(), "*"), JSON
        )
    return importances


def clean_hull_counterfactual(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Predict each steady day's fuel consumption as if the ship had just been maintained."""
    train_df = Fleet(spark, data_dir).stored_training
    return if_just_maintained(train_df, FuelModel.fit(train_df, boosting=boosting))


def scenario_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate what-if requests and parse them into the model's main features, applying the standard defaults."""
    numeric_cols = (
        "speed_through_water",
        "displacement",
        "me_avg_rpm",
        "days_since_hull",
        "log_v3d23",
    )
    requests = scenarios.parse_scenarios(Fleet(spark, data_dir).table("scenarios"))
    return requests.select(
        "scenario_id",
        "status",
        *scenarios.TEXT_DEFAULTS,
        *numeric_cols,
        "fuel_type",
        "heating_value",
    )


def scenario_scoring(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score all what-if requests with a saved model."""
    fleet = Fleet(spark, data_dir)
    return scenarios.score_scenarios(
        fleet.table("scenarios"), _load_or_train_model(fleet, model_dir)
    )


def _run_event_cv(fleet: Fleet, boosting: Boosting) -> DataFrame:
    fit_model = partial(FuelModel.fit, boosting=boosting)
    return validation.cross_validate_by_event(
        fleet.stored_training, fleet.holdout_events, fit_model
    )


def _materialize_backbone_inputs(fleet: Fleet) -> DataFrame:
    return materialize(
        training.training_rows(fleet.clean_core).select(*_BACKBONE_INPUTS)
    )


def _get_train_test_data(fleet: Fleet) -> tuple[DataFrame, DataFrame]:
    return fleet.stored_training, validation.materialize_holdout_days(
        fleet.stored_training, fleet.holdout_events
    )


def _load_or_train_model(fleet: Fleet, model_dir: str | None) -> FuelModel:
    """Load the model from `model_dir`. If that is None, first train one on this fleet and save it to scratch space."""
    if model_dir is None:
        model_dir = new_scratch_path(fleet.spark, "model")
        FuelModel.fit(fleet.stored_training).save(model_dir)
    return FuelModel.load(fleet.spark, model_dir)
