"""Test median boosting against NumPy, categorical encoding, and tuning the number of rounds."""

import json
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import functions as F

from keelson.model.binning import Bins
from keelson.model.encoding import MAX_LABELS
from keelson.model.fuel_model import (
    BACKBONE_LOG,
    INPUTS,
    MODEL_LOG,
    Boosting,
    FuelModel,
    build_fuel_pipeline,
)
from keelson.model.trees import Split, to_input_matrix
from keelson.operators.quantiles import weighted_medians
from keelson.plans.model import model_tuning_job
from tests.support import make_df

FEATURES = ("wind_speed", "last_event_type", "ship_id")


def make_synthetic_days(n_days: int, seed: int = 0) -> pd.DataFrame:
    """Generate daily records where fuel use rises with wind speed and after two non-standard event types."""
    rng = np.random.default_rng(seed)
    days = pd.DataFrame(
        {
            "ship_id": rng.choice(["A", "B", "C"], n_days),
            "day": np.arange(n_days, dtype=np.int32),
            "log_v3d23": rng.normal(15, 0.3, n_days),
            "wind_speed": np.where(
                rng.random(n_days) < 0.2, np.nan, rng.uniform(0, 30, n_days)
            ),
            "last_event_type": rng.choice(
                ["usual", "odd", "other", "rare", None],
                n_days,
                p=[0.5, 0.2, 0.1, 0.1, 0.1],
            ),
            "sample_weight": rng.choice([1.0, 0.3], n_days),
        }
    )
    effects = 0.004 * days["wind_speed"].fillna(0) + 0.2 * days["last_event_type"].isin(
        ["odd", "rare"]
    )
    days["log_target"] = days["log_v3d23"] - 11 + effects + rng.normal(0, 0.01, n_days)
    return days.assign(foc_eq24=np.exp(days["log_target"]))


def as_table(spark, days: pd.DataFrame):
    return spark.createDataFrame(days).replace(float("nan"), None).coalesce(2)


def reference_weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.median(np.repeat(values, weights))


@pytest.mark.parametrize("buffer_values", [2, 10**6])
def test_weighted_medians_match_reference_with_and_without_range_narrowing(
    spark, buffer_values
):
    rng = np.random.default_rng(4)
    groups = [
        (rng.standard_cauchy(20_001), rng.integers(1, 10, 20_001)),
        (rng.integers(0, 3, 500).astype(float), rng.integers(1, 10, 500)),
        (np.array([-1e308, -5.0, 7.0, 1e308]), np.array([1, 2, 2, 1])),
        (1 + np.arange(50) * 2.0**-52, np.append(np.ones(49, int), 2)),
        (np.array([3.0]), np.array([4])),
    ]
    rows = [
        (key, float(v), int(w))
        for key, group in enumerate(groups)
        for v, w in zip(*group)
    ]
    df = make_df(spark, "k int, v double, w long", rows)
    actual = weighted_medians(df, F.col("k"), F.col("v"), "w", len(rows), buffer_values)
    assert actual == [
        (reference_weighted_median(values, weights), len(values))
        for values, weights in groups
    ]


def test_binned_splits_match_raw_thresholds_regardless_of_partitioning(spark):
    rng = np.random.default_rng(2)
    often_missing = np.where(rng.random(900) < 0.4, 1e300, rng.random(900))
    inputs = np.array(
        [
            rng.normal(size=900),
            often_missing,
            rng.integers(0, 3, 900),
            np.ones(900),
            np.arange(900) % 40,
        ]
    )
    df = make_df(spark, "id int, inputs array<double>", enumerate(inputs.T.tolist()))
    bins, repartitioned_bins = (
        Bins.fit(input_df, "inputs", ["id"], 8, [4], sample_rows=200)
        for input_df in (df, df.repartition(5))
    )
    np.testing.assert_equal(bins.edges, repartitioned_bins.edges)
    assert [len(bins.edges[feature_idx]) for feature_idx in (0, 2, 3)] == [
        7,
        2,
        0,
    ] and bins.edges[1][-1] > 1

    binned = (
        df.select("id", bins.numbers(F.col("inputs")).alias("bins"))
        .toArrow()
        .sort_by("id")
    )
    bin_indices = to_input_matrix(binned["bins"].combine_chunks())
    binned_splits = [
        Split(feature_idx, edge_idx + 0.5)
        for feature_idx, edges in bins.edges.items()
        for edge_idx in range(len(edges))
    ]
    binned_splits += [Split(0, 3.0), Split(4, None, [7, 39])]
    for binned_split, raw_split in zip(binned_splits, bins.on_inputs(binned_splits)):
        assert (
            binned_split.goes_left(bin_indices) == raw_split.goes_left(inputs)
        ).all()


@pytest.mark.parametrize("trees_at_once", [1, 3])
def test_leaf_values_equal_learning_rate_times_weighted_median_residual(
    spark, trees_at_once
):
    df = as_table(spark, make_synthetic_days(1500))
    model = FuelModel.fit(df, features=FEATURES, boosting=Boosting(4, 3, trees_at_once))
    scored = model.pipeline.transform(df).toArrow()
    inputs = to_input_matrix(scored[INPUTS].combine_chunks())
    weights = np.rint(10 * scored["sample_weight"].to_numpy())
    residuals = scored["log_target"].to_numpy() - scored[BACKBONE_LOG].to_numpy()
    weights = weights.astype(int)
    residuals = residuals - reference_weighted_median(residuals, weights)
    assert len(model.booster.trees) == 4
    for tree in model.booster.trees:
        leaf_values = tree.predict(inputs)
        for leaf_value in np.unique(leaf_values):
            in_leaf = leaf_values == leaf_value
            assert in_leaf.sum() >= 40
            assert leaf_value == pytest.approx(
                0.05 * reference_weighted_median(residuals[in_leaf], weights[in_leaf]),
                abs=1e-8,
            )
        residuals = residuals - leaf_values
    assert scored["log_target"].to_numpy() - scored[
        MODEL_LOG
    ].to_numpy() == pytest.approx(residuals, abs=1e-7)


def test_model_is_robust_to_outliers_and_learns_categories(spark, tmp_path):
    days = make_synthetic_days(3000).assign(log_v3d23=15.0, wind_speed=np.nan)
    days["log_target"] = 4 + 0.2 * days["last_event_type"].isin(["odd", "rare"])
    # Inject outliers: multiply fuel use by roughly 20,000 on every 20th day.
    days.loc[::20, "log_target"] += 10
    fitted = FuelModel.fit(
        as_table(spark, days), features=["last_event_type"], boosting=Boosting(20, 1)
    )
    fitted.save(str(tmp_path / "m"))
    model = FuelModel.load(spark, str(tmp_path / "m"))
    assert set(model.encoder.getOrDefault("labels")["last_event_type"]) == {
        "usual",
        "odd",
        "other",
        "rare",
        None,
    }
    test_days = days.head(6).assign(
        last_event_type=["usual", "other", None, "never seen", "odd", "rare"]
    )
    log_predictions = np.log(
        [
            row.predicted_foc
            for row in model.predict(as_table(spark, test_days))
            .orderBy("day")
            .collect()
        ]
    )
    assert log_predictions == pytest.approx(
        [4] * 4 + [4 + 0.2 * (1 - 0.95**20)] * 2, abs=1e-6
    )


def test_ships_beyond_max_labels_are_distinguished_by_ship_effect(spark):
    days = make_synthetic_days(8000).assign(
        log_v3d23=15.0, ship_id=lambda pdf: (pdf["day"] % 200).astype(str)
    )
    days["log_target"], days["sample_weight"] = 4 + 0.2 * (days["day"] % 2), 1.0
    df = as_table(spark, days)
    model = FuelModel.fit(df, features=["ship_id"], boosting=Boosting(1, 1, 1))
    assert len(model.encoder.getOrDefault("labels")["ship_id"]) == MAX_LABELS
    log_predictions = (
        model.predict(df)
        .selectExpr("day % 2", "ln(predicted_foc)")
        .distinct()
        .collect()
    )
    assert [prediction for _, prediction in sorted(log_predictions)] == pytest.approx(
        [4.095, 4.105]
    )


def test_pipeline_can_be_tuned_with_train_validation_split(spark):
    pipeline = build_fuel_pipeline(FEATURES, boosting=Boosting(depth=2))
    grid = [{pipeline.getStages()[-1].maxIter: rounds} for rounds in (1, 4)]
    evaluator = RegressionEvaluator(
        labelCol="log_target", predictionCol=MODEL_LOG, metricName="mae"
    )
    validator = TrainValidationSplit(
        estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    )
    assert (
        FuelModel(
            validator.fit(as_table(spark, make_synthetic_days(1000))).bestModel
        ).boosting.rounds
        == 4
    )
