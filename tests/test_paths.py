"""Tests that fitting computes leaf values without re-traversing the trees and keeps ship effects exact."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.model import blocks, boosting
from keelson.model.bundles import Bundles
from keelson.model.fuel_model import Boosting, FuelModel
from keelson.model.leaf_values import BoostingRounds
from tests.test_boosting import FEATURES, as_table, make_synthetic_days


def test_leaf_values_are_computed_from_paths_without_reading_bins(spark, monkeypatch):
    original_leaves = BoostingRounds.leaves
    columns_read = []

    def spy_leaves(rounds, df):
        columns_read.append(set(df.columns) & {"bins", "paths"})
        return original_leaves(rounds, df)

    monkeypatch.setattr(BoostingRounds, "leaves", spy_leaves)
    FuelModel.fit(
        as_table(spark, make_synthetic_days(600)),
        features=FEATURES,
        boosting=Boosting(4, 2, 2),
    )
    assert columns_read[1:] == [{"paths"}] * 2


def test_ship_effect_is_exact_median_of_residuals(spark):
    df = as_table(spark, make_synthetic_days(201))
    model = FuelModel.fit(df, features=FEATURES, boosting=Boosting(rounds=0))
    residual = (
        (F.col("log_target") - model.backbone.log_estimate())
        .cast("float")
        .cast("double")
    )
    medians_df = df.groupBy("ship_id").agg(F.median(residual))
    assert dict(model.encoder.ship_effects.collect()) == dict(medians_df.collect())


@pytest.mark.parametrize("n_leaves", [32, 1000])
def test_block_paths_round_trip_for_any_leaf_count(n_leaves):
    rng = np.random.default_rng(1)
    paths = rng.integers(n_leaves, size=(3, 7)).astype(np.min_scalar_type(n_leaves))
    block = blocks.Block(
        False,
        Bundles.of(np.zeros((2, 7), np.uint8)),
        np.full(7, 300),
        rng.normal(size=7),
        paths,
    )
    arrow_table = pa.Table.from_batches(
        [block.as_batch(), block._replace(held=True).as_batch()]
    )
    actual = list(
        blocks.paths_in(arrow_table.drop_columns(["bins", "layout"]).to_batches())
    )
    np.testing.assert_equal(actual, [(paths, block.error, block.weight)])
