"""Tests for the fuel model: holdout accuracy, data leakage, and explanations against a brute-force reference."""

import itertools
import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.model import validation
from keelson.model.backbone import Backbone
from keelson.model.fuel_model import INPUTS, Boosting, FuelModel
from keelson.model.scenarios import parse_scenarios
from keelson.model.shapley import PathCondition, Leaf, shapley_values
from keelson.model.training import FEATURES, sample_days
from keelson.model.trees import Split
from keelson.plans import model as plans
from keelson.plans.fleet import Fleet
from keelson.scratch import materialize
from tests.support import (
    SMALL_BOOSTING_CONFIG,
    assert_same_rows,
    make_df,
    collect_by_key,
    collect_rows,
    run_duckdb_statement,
)


def mean_relative_error(rows, prediction_col: str, label_col: str) -> float:
    return statistics.fmean(
        abs(row[prediction_col] / row[label_col] - 1) for row in rows
    )


@pytest.fixture(scope="module")
def fleet(spark, data_dir) -> Fleet:
    return Fleet(spark, data_dir)


@pytest.fixture(scope="module")
def training(fleet):
    return fleet.stored_training


@pytest.fixture(scope="module")
def test_days(fleet, training):
    return materialize(validation.select_holdout_days(training, fleet.holdout_events))


@pytest.fixture(scope="module")
def model(training) -> FuelModel:
    return FuelModel.fit(training, boosting=SMALL_BOOSTING_CONFIG)


@pytest.fixture(scope="module")
def model_dir(model, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("saved") / "model")
    model.save(path)
    return path


@pytest.fixture(scope="module")
def backbone_error(model, test_days) -> float:
    return mean_relative_error(
        collect_rows(model.backbone.predict(test_days)), "predicted_foc", "foc_eq24"
    )


def test_default_boosting_halves_backbone_error(spark, data_dir):
    rows = collect_rows(plans.fuel_model_fit(spark, data_dir))
    assert mean_relative_error(
        rows, "predicted_foc", "foc_eq24"
    ) < 0.5 * mean_relative_error(rows, "backbone_foc", "foc_eq24")


def test_training_is_deterministic(spark, data_dir, training, model):
    scored_df = plans.fuel_model_fit(spark, data_dir, SMALL_BOOSTING_CONFIG)
    columns = ("ship_id", "day", "predicted_foc")
    assert_same_rows(
        model.predict(training).select(*columns), scored_df.select(*columns)
    )
    refitted_model = FuelModel.fit(
        training.repartition(5), boosting=SMALL_BOOSTING_CONFIG
    )
    assert_same_rows(
        refitted_model.predict(training).select(*columns), scored_df.select(*columns)
    )


def test_reloaded_model_gives_identical_predictions(spark, training, model, model_dir):
    assert_same_rows(
        FuelModel.load(spark, model_dir).predict(training),
        model.predict(training),
        tolerance=0,
    )


def test_predictions_are_null_with_no_training_rows_and_constant_with_one(training):
    sample_df = materialize(training.limit(5))
    assert {
        row["predicted_foc"]
        for row in collect_rows(FuelModel.fit(sample_df.limit(0)).predict(sample_df))
    } == {None}
    one_row_df = materialize(sample_df.limit(1))
    predictions = [
        row["predicted_foc"]
        for row in collect_rows(
            FuelModel.fit(one_row_df, boosting=Boosting(1)).predict(sample_df)
        )
    ]
    assert predictions == pytest.approx([one_row_df.first().foc_eq24] * 5)


def make_synthetic_days(spark, training, n_days: int):
    """Replicate one training row, with 20% higher fuel consumption only where days_since_hull is null."""
    is_missing = F.col("id") % 4 == 0
    days_df = spark.range(n_days).withColumns(
        {
            name: F.lit(value).cast(dtype)
            for (name, dtype), value in zip(training.dtypes, training.first())
        }
    )
    overrides = {
        "day": F.col("id").cast("int"),
        "days_since_hull": F.when(~is_missing, 100),
        "log_target": F.log(F.when(is_missing, 60.0).otherwise(50.0)),
    }
    return days_df.withColumns(overrides)


def test_splits_missing_from_typical_values_with_same_settings_at_any_row_count(
    spark, training
):
    settings = []
    for n_days in (400, 60_000):
        days_df = make_synthetic_days(spark, training, n_days)
        model = FuelModel.fit(days_df, boosting=Boosting(rounds=1, trees_at_once=1))
        predictions = dict(
            model.predict(days_df.limit(2))
            .select("days_since_hull", "predicted_foc")
            .collect()
        )
        assert predictions == pytest.approx({None: 50 * (60 / 50) ** 0.05, 100: 50})
        settings.append((model.boosting, model.booster.trees[0].split))
    assert settings[0] == settings[1]


def test_event_cv_covers_holdout_windows_and_beats_backbone(
    spark, data_dir, backbone_error
):
    pairs = collect_by_key(
        plans.event_holdout_cv(spark, data_dir, SMALL_BOOSTING_CONFIG),
        "event_id",
        "day",
    ).values()
    holdout_rows = run_duckdb_statement(data_dir, "holdout_windows").to_pylist()
    event_counts = {
        (row["ship_id"], row["day"]): row["n_events"] for row in holdout_rows
    }
    assert Counter((pair["ship_id"], pair["day"]) for pair in pairs) == event_counts
    assert {pair["fold"] for pair in pairs} == set(range(5))
    assert mean_relative_error(pairs, "prediction", "truth") < 0.7 * backbone_error


def test_model_beats_backbone_on_unseen_ships(
    spark, data_dir, test_days, backbone_error
):
    pairs = collect_by_key(
        plans.leave_one_ship_out_cv(spark, data_dir, SMALL_BOOSTING_CONFIG),
        "ship_id",
        "day",
    )
    assert pairs.keys() == collect_by_key(test_days, "ship_id", "day").keys()
    ship_folds = {(pair["ship_id"], pair["fold"]) for pair in pairs.values()}
    assert len(ship_folds) == len(dict(ship_folds))
    assert max(Counter(fold for _, fold in ship_folds).values()) <= math.ceil(
        len(ship_folds) / 5
    )
    assert (
        mean_relative_error(pairs.values(), "prediction", "truth")
        < 0.8 * backbone_error
    )


class SpyModel:
    """Test double that predicts 1 for the keys it was trained on and 0 for all others."""

    def __init__(self, train_df, *key: str):
        self.seen = train_df.select(*key).distinct().withColumn("seen", F.lit(1.0))
        self.key = list(key)

    def predict(self, df, output_col: str):
        return df.join(self.seen, self.key, "left").withColumn(
            output_col, F.zeroifnull("seen")
        )


def test_cross_validation_has_no_train_test_leakage(fleet, training, test_days):
    event_cv_df = validation.cross_validate_by_event(
        training, fleet.holdout_events, lambda df: SpyModel(df, "ship_id", "day")
    )
    ship_cv_df = validation.cross_validate_by_ship(
        training, test_days, lambda df: SpyModel(df, "ship_id")
    )
    assert {
        row["prediction"]
        for row in collect_rows(event_cv_df) + collect_rows(ship_cv_df)
    } == {0}


def test_exported_metrics_match_exported_predictions(spark, small_dir, store):
    metrics = collect_by_key(
        plans.validation_export(
            spark, small_dir, store.folder.path, "v7", SMALL_BOOSTING_CONFIG
        ),
        "scope",
        "ship_id",
    )
    pairs = collect_by_key(store.read("v7/pairs"), "fold", "ship_id", "day").values()
    fleet_metrics = metrics.pop(("fleet", "ALL"))
    assert (
        fleet_metrics["n_days"]
        == run_duckdb_statement(small_dir, "holdout_windows").num_rows
    )
    assert (
        fleet_metrics["n_pairs"]
        == len(pairs)
        == sum(ship["n_pairs"] for ship in metrics.values())
    )
    assert fleet_metrics["mape_pct"] == pytest.approx(
        100 * mean_relative_error(pairs, "prediction", "truth")
    )
    assert fleet_metrics["rmse"] == pytest.approx(
        statistics.fmean((p["prediction"] - p["truth"]) ** 2 for p in pairs) ** 0.5
    )
    assert fleet_metrics["mape_pct"] < fleet_metrics["backbone_mape_pct"]


def test_full_model_beats_ablation_baselines(spark, data_dir, training, test_days):
    variants = collect_by_key(
        plans.feature_ablation(spark, data_dir, SMALL_BOOSTING_CONFIG), "variant"
    )
    assert variants.keys() == validation.VARIANTS.keys()
    assert {row["n_train"] + row["n_test"] for row in variants.values()} == {
        training.count()
    }
    assert variants["full"]["mape_pct"] < min(
        variants[name]["mape_pct"] for name in ("backbone_only", "rpm_only")
    )
    train_pdf = validation.exclude_days(training, test_days).toPandas()
    test_pdf = test_days.toPandas()
    predictions = np.exp(
        np.polyval(
            np.polyfit(train_pdf["log_v3d23"], train_pdf["log_target"], 1),
            test_pdf["log_v3d23"],
        )
    )
    assert variants["backbone_only"]["mape_pct"] == pytest.approx(
        100 * np.mean(abs(predictions / test_pdf["foc_eq24"] - 1))
    )


def test_shapley_values_match_brute_force(spark):
    rng = np.random.default_rng(2)

    def make_random_condition(feature: int) -> PathCondition:
        branches = [
            (Split(feature, rng.normal()), rng.random() < 0.5),
            (Split(feature + 6, None, [0.0, 2.0]), True),
        ]
        return PathCondition(tuple(branches[: rng.integers(1, 3)]), rng.random())

    def satisfies(point, condition: PathCondition) -> bool:
        return all(
            (point[index] in categories if categories else point[index] <= threshold)
            == is_left
            for (index, threshold, categories), is_left in condition.turns
        )

    leaves = [
        Leaf(
            rng.normal(),
            {
                int(feature): make_random_condition(feature)
                for feature in rng.permutation(5)[:depth]
            },
        )
        for depth in (0, 1, 2, 3, 4, 5, 5)
    ]

    def coalition_value(point, coalition) -> float:
        return sum(
            leaf.value
            * math.prod(
                satisfies(point, c) if f in coalition else c.share
                for f, c in leaf.conditions.items()
            )
            for leaf in leaves
        )

    def brute_force_shapley(point, feature: int) -> float:
        others = [other for other in range(6) if other != feature]
        subsets = [
            subset
            for size in range(6)
            for subset in itertools.combinations(others, size)
        ]
        return (
            sum(
                (coalition_value(point, {*s, feature}) - coalition_value(point, s))
                / math.comb(5, len(s))
                for s in subsets
            )
            / 6
        )

    inputs = np.hstack([rng.normal(size=(30, 6)), rng.integers(3, size=(30, 6))])
    points_df = make_df(
        spark, "point array<double>", [(point,) for point in inputs.tolist()]
    )
    for row in collect_rows(
        points_df.withColumn("values", shapley_values(F.col("point"), leaves, 6))
    ):
        assert row["values"] == pytest.approx(
            [brute_force_shapley(row["point"], feature) for feature in range(6)],
            abs=1e-12,
        )


def test_contributions_sum_to_prediction(spark, data_dir, training, model):
    days = collect_by_key(model.predict(training), "ship_id", "day")
    explanations = collect_by_key(
        plans.feature_contributions(spark, data_dir, SMALL_BOOSTING_CONFIG),
        "ship_id",
        "day",
    )
    mean_log_v3d23 = statistics.fmean(day["log_v3d23"] for day in days.values())
    assert (
        explanations.keys() == days.keys()
        and len({row["base_log"] for row in explanations.values()}) == 1
    )
    for key, row in explanations.items():
        log_predictions = [
            row["base_log"] + sum(row["contributions"]),
            row["explained_log"],
            row["model_log"],
        ]
        assert log_predictions == pytest.approx(
            [math.log(days[key]["predicted_foc"])] * 3, abs=1e-9
        )
        expected_contribution = model.backbone.slope * (
            days[key]["log_v3d23"] - mean_log_v3d23
        )
        assert row["backbone_contribution"] == pytest.approx(
            expected_contribution, abs=1e-9
        )


def test_importance_summary_ranks_operation_features_first(
    spark, data_dir, training, model_dir, store
):
    features = collect_by_key(
        plans.explain_model_job(spark, data_dir, store.folder.path, model_dir),
        "feature",
    )
    ranked = sorted(
        features.values(),
        key=lambda row: (-row["mean_abs_contribution"], row["feature"]),
    )
    assert features.keys() == set(FEATURES) and [
        row["importance_rank"] for row in ranked
    ] == list(range(1, 26))
    assert sum(row["pct_of_total"] for row in ranked) == pytest.approx(100)
    (summary,) = collect_rows(store.read("importance_summary"))
    assert (summary["n_rows"], summary["groups"][0]["feature_group"]) == (
        training.count(),
        "operation_physics",
    )
    assert sum(group["group_pct"] for group in summary["groups"]) == pytest.approx(100)
    assert (
        summary["hull_vs_propeller"]["hull_fouling_pct"]
        == features["days_since_dd"]["group_pct"]
    )


def test_permutation_importance_ranks_physics_feature_first(spark, data_dir, test_days):
    features = collect_by_key(
        plans.permutation_importance(spark, data_dir, SMALL_BOOSTING_CONFIG),
        "importance_rank",
    )
    assert (
        sorted(features) == list(range(1, 26)) and features[1]["feature"] == "log_v3d23"
    )
    assert {row["n_test"] for row in features.values()} == {test_days.count()}


def test_maintenance_lowers_predicted_consumption_for_fouled_ships(
    spark, data_dir, training
):
    days = collect_rows(plans.clean_hull_counterfactual(spark, data_dir))
    assert len(days) == training.where("steady").count()
    assert (
        statistics.fmean(
            1 / 1.5 < day["maintained_foc"] / day["as_sailed_foc"] < 1.5 for day in days
        )
        > 0.99
    )
    fouled_ratios = [
        day["maintained_foc"] / day["as_sailed_foc"]
        for day in days
        if (day["days_since_hull"] or 0) > 500
    ]
    assert statistics.fmean(fouled_ratios) < 0.99


def test_valid_scenarios_get_finite_and_plausible_predictions(
    spark, data_dir, fleet, model, model_dir
):
    scored = collect_by_key(
        plans.scenario_scoring(spark, data_dir, model_dir), "scenario_id"
    )
    requests = collect_by_key(
        model.backbone.predict(parse_scenarios(fleet.table("scenarios"))), "scenario_id"
    )
    assert scored.keys() == requests.keys()
    ratios = []
    for key, request in requests.items():
        prediction = scored[key]["foc_eq24_vlsfo"]
        tonnes = scored[key]["predicted_mt_per_day"]
        if request["status"] != "ok":
            assert prediction is None and tonnes is None
            continue
        assert 0 <= prediction < math.inf
        assert tonnes == pytest.approx(
            prediction * 40.2 / request["heating_value"], rel=1e-9, abs=0.011
        )
        ratios += (
            [prediction / request["predicted_foc"]]
            if request["log_v3d23"] is not None
            else []
        )
    assert statistics.fmean(1 / 1.5 < ratio < 1.5 for ratio in ratios) > 0.95


def test_encoder_spreads_skewed_and_null_ship_ids_across_partitions(
    spark, model, many_partitions
):
    requests_df = spark.range(40_000).selectExpr(
        "id", "if(id % 2 = 0, 'V1', NULL) AS ship_id"
    )
    ship_encoder = model.encoder.copy(
        {model.encoder.inputCols: ["ship_id"], model.encoder.rowIdCol: "id"}
    )
    ship_encoder.ship_effects = model.encoder.ship_effects.hint("merge")
    encoded_df = ship_encoder.transform(requests_df).selectExpr(
        "ship_id", f"{INPUTS}[1]", "spark_partition_id()"
    )
    row_counts = Counter(map(tuple, encoded_df.collect()))
    effect = model.encoder.ship_effects.where("ship_id = 'V1'").first()["_ship_effect"]
    assert {(ship, value) for ship, value, _ in row_counts} == {
        ("V1", effect),
        (None, 0.0),
    }
    assert row_counts.total() == 40_000 and max(row_counts.values()) < 20_000


def test_sample_is_representative_and_independent_of_partitioning(
    spark, data_dir, training
):
    sample = collect_by_key(plans.explanation_sample(spark, data_dir), "ship_id", "day")
    assert (
        len(sample) == 3000
        and sample.keys()
        == collect_by_key(sample_days(training.repartition(7)), "ship_id", "day").keys()
    )
    population = collect_rows(training)
    for name in ("ship_id", "sample_weight"):
        sample_counts, total_counts = Counter(
            row[name] for row in sample.values()
        ), Counter(row[name] for row in population)
        assert all(
            abs(sample_counts[value] / 3000 - count / len(population)) < 0.03
            for value, count in total_counts.items()
        )


def test_backbone_fit_is_null_for_constant_predictor(training):
    constant_df = training.withColumn("log_v3d23", F.lit(15.1))
    assert Backbone.fit(constant_df).describe(constant_df).first()[1:] == (
        None,
        None,
        15.1,
        None,
        None,
    )
