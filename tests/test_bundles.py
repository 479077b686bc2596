"""Test that bundling features into one byte preserves their bins and produces the same trees."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from keelson.model import blocks
from keelson.model.binning import Bins
from keelson.model.bundles import Bundles
from keelson.model.splits import TreeGrower
from keelson.scratch import materialize


def make_synthetic_bins(n_rows: int) -> np.ndarray:
    """Generate bin indices for six features.

    The first two encode the same numeric feature, with missing values in the lowest and highest bin
    respectively. Of the rest, one has high cardinality and three have low cardinality.
    """
    rng = np.random.default_rng(3)
    values = rng.integers(0, 63, n_rows)
    is_missing = rng.random(n_rows) < 0.2
    imputed_pair = [
        np.where(is_missing, 0, values + 1),
        np.where(is_missing, 63, values),
    ]
    return np.array(
        [*imputed_pair, *[rng.integers(0, n_bins, n_rows) for n_bins in (6, 64, 1, 9)]],
        np.uint8,
    )


def test_bins_round_trip_even_when_bundle_uses_full_byte():
    bins = np.vstack(
        [
            make_synthetic_bins(5000),
            np.array(divmod(np.arange(5000) % 256, 16), np.uint8),
        ]
    )
    for subset in (bins, bins[-2:]):
        bundles = Bundles.of(subset)
        assert len(bundles.codes) <= len(subset) / 2
        np.testing.assert_equal(
            [bundles[feature_idx] for feature_idx in range(len(subset))], list(subset)
        )
        code_counts = np.bincount(
            (bundles.codes + bundles.first_codes()[:-1, None]).ravel()
        )
        expected = np.concatenate(
            [np.bincount(feature_bins, minlength=64) for feature_bins in subset]
        )
        np.testing.assert_equal(bundles.by_bin(code_counts[None], 64)[0], expected)


def test_bundling_halves_bin_storage_and_preserves_splits(spark):
    rng = np.random.default_rng(5)
    bins = make_synthetic_bins(6000).astype(float)
    residuals = np.round(
        bins[1] / 30 - 1 + np.isin(bins[2], [1, 4]) + rng.normal(size=6000)
    )
    columns = {
        "inputs": bins.T.tolist(),
        "error": residuals,
        "weight": rng.choice([300, 1000], 6000),
    }
    df = spark.createDataFrame(pa.table(columns)).withColumn("held", F.lit(False))
    bundled_df = materialize(blocks.build_blocks(df, Bins({}), 1))
    assert bundled_df.agg(
        F.sum(F.length("bins")), F.sum(F.length("weight"))
    ).first() == (3 * 6000, 2 * 8)

    unbundled = Bundles.of(bins.astype(np.uint8), share=False)
    unbundled_table = pa.Table.from_batches(
        [blocks.Block(False, unbundled, columns["weight"], residuals).as_batch()]
    )
    grower = TreeGrower(3, 3, 40, 64, [2])
    assert grower.shapes(bundled_df, 1, 7) == grower.shapes(
        spark.createDataFrame(unbundled_table), 1, 7
    )
