"""Tests for MLlib parity of trees grown on binned blocks, and for the data that boosting materializes."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from keelson.model import boosting
from keelson.model.binning import Bins
from keelson.model.blocks import build_blocks, task_count
from keelson.model.fuel_model import Boosting, FuelModel
from keelson.model.splits import TreeGrower
from keelson.model.trees import Split
from keelson.scratch import materialize
from tests.test_boosting import FEATURES, as_table, make_synthetic_days

NODE_PATTERN = re.compile(r"If \(feature (\d+) (?:<= (\S+)|in \{(\S*)\})\)|Predict:")


def parse_split(feature_index: str, threshold: str, categories: str) -> Split | None:
    if threshold:
        return Split(int(feature_index), int(float(threshold)))
    return (
        Split(int(feature_index), None, [float(code) for code in categories.split(",")])
        if feature_index
        else None
    )


@pytest.mark.parametrize(("n_trees", "n_tasks"), [(1, 1), (3, 2), (10, 5)])
def test_splits_match_mllib_random_forest(spark, n_trees, n_tasks):
    rng = np.random.default_rng(n_trees)
    inputs = rng.integers(0, [40, 8, 2, 64, 6, 20, 1], (3000, 7)).astype(float)
    error = np.round(
        inputs[:, 0] / 10 - 2 + np.isin(inputs[:, 4], [1, 4]) + rng.normal(size=3000)
    )
    weight = np.where(np.arange(3000) < 1500, 1000, rng.integers(1, 1000, 3000))
    columns = {
        "inputs": inputs.tolist(),
        "error": error,
        "weight": weight,
        "held": rng.random(3000) < 0.1,
    }
    df = spark.createDataFrame(pa.table(columns))
    blocks_df = materialize(build_blocks(df, Bins({}), n_tasks))

    metadata = {
        "ml_attr": {"num_attrs": 7, "attrs": {"nominal": [{"idx": 4, "num_vals": 6}]}}
    }
    features = array_to_vector(F.col("inputs")).alias("features", metadata=metadata)
    train_df = df.filter("NOT held").select(
        features, F.signum("error").alias("label"), "weight"
    )
    params = {
        "maxDepth": 4,
        "maxBins": 64,
        "minInstancesPerNode": 40,
        "bootstrap": False,
        "weightCol": "weight",
    }
    subset_strategy = "0.5" if n_trees > 1 else "all"
    forest = RandomForestRegressor(
        numTrees=n_trees, featureSubsetStrategy=subset_strategy, seed=7, **params
    ).fit(train_df)
    nodes_by_tree = [
        NODE_PATTERN.findall(tree) for tree in forest.toDebugString.split("  Tree ")[1:]
    ]
    expected = [[parse_split(*node) for node in tree] for tree in nodes_by_tree]
    assert TreeGrower(n_trees, 4, 40, 64, [4]).shapes(blocks_df, n_tasks, 7) == expected


def test_rows_are_materialized_once_and_rematerializing_does_not_change_model(
    spark, monkeypatch
):
    df = as_table(spark, make_synthetic_days(1500))
    materialized_dfs = []

    def materialize_spy(input_df):
        materialized_dfs.append(materialize(input_df))
        return materialized_dfs[-1]

    monkeypatch.setattr(boosting, "materialize", materialize_spy)
    model = FuelModel.fit(df, features=FEATURES, boosting=Boosting(6, 2, 2))
    assert len(materialized_dfs) == 1
    assert materialized_dfs[0].agg(F.sum(F.length("bins"))).first()[0] == 1500 * len(
        model.encoder.input_features
    )

    monkeypatch.setattr(boosting, "_ROUNDS_PER_COPY", 2)
    assert (
        FuelModel.fit(df, features=FEATURES, boosting=Boosting(6, 2, 2)).version
        == model.version
    )
    assert len(materialized_dfs) == 4


def test_rows_per_task_are_bounded():
    assert all(
        n_rows / task_count(n_rows, 12) <= 500_000 for n_rows in (1, 10**6, 10**10)
    )


def test_predict_joins_ship_effects_without_shuffle(spark, capsys):
    df = as_table(spark, make_synthetic_days(100))
    model = FuelModel.fit(df, features=FEATURES, boosting=Boosting(rounds=0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        model.predict(df).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in capsys.readouterr().out
