"""Quantile binning of numeric tree inputs, computed once per boosting run.

Trees are trained on single-byte bin indices. Split thresholds are then mapped back to the original input scale.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.model.trees import TreeStructure, Split, to_input_matrix

# Sample size for computing bin edges, as in MLlib. Splits and leaf values are learnt from all rows.
EDGE_SAMPLE_ROWS = 10_000
# The hash prefilter keeps roughly this multiple of the sample size.
_OVERSAMPLING_FACTOR = 1.2


class Bins(NamedTuple):
    """Ascending bin `edges` per numeric input, keyed by input index. A value's bin is the number of edges below it."""

    edges: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        inputs_col: str,
        key_cols: Sequence[str],
        max_bins: int,
        categorical_indices: Collection[int] = (),
        sample_rows: int = EDGE_SAMPLE_ROWS,
        n_rows: int = 0,
    ) -> "Bins":
        """Fit roughly equal-frequency bins. Sampling by a hash of `key_cols` makes them independent of partitioning.

        `n_rows` does not affect the result. It enables a prefilter that skips computing inputs for high-hash rows.
        """

        def sample_by_hash(candidates_df: DataFrame) -> pa.Table:
            return (
                candidates_df.orderBy(F.xxhash64(*key_cols), *key_cols)
                .limit(sample_rows)
                .select(inputs_col)
                .toArrow()
            )

        fraction = _OVERSAMPLING_FACTOR * sample_rows / max(n_rows, 1)
        sample = (
            sample_by_hash(
                df.filter(F.xxhash64(*key_cols) < int((fraction - 0.5) * 2**64))
            )
            if fraction < 1
            else None
        )
        if sample is None or len(sample) < sample_rows:
            sample = sample_by_hash(df)
        indexed_inputs = enumerate(to_input_matrix(sample[inputs_col].combine_chunks()))
        return cls(
            {
                idx: _edges(values, max_bins)
                for idx, values in indexed_inputs
                if idx not in categorical_indices
            }
        )

    def of(self, inputs: np.ndarray) -> np.ndarray:
        """Map the numeric values in a `to_input_matrix` batch to bin indices. Category codes are unchanged."""
        values = inputs.copy()
        for input_idx, edges in self.edges.items():
            values[input_idx] = np.searchsorted(edges, values[input_idx])
        return values

    def numbers(self, inputs: Column) -> Column:
        """Bin a column of input arrays using `of`."""

        @F.arrow_udf("array<double>")
        def bin_inputs(batch: pa.Array) -> pa.Array:
            values = self.of(to_input_matrix(batch))
            return pa.FixedSizeListArray.from_arrays(
                values.T.ravel(), len(values)
            ).cast(pa.list_(pa.float64()))

        return bin_inputs(inputs)

    def on_inputs(self, structure: TreeStructure) -> TreeStructure:
        """Convert a tree's bin-index thresholds to equivalent thresholds on the unbinned inputs."""

        def convert_threshold(split: Split | None) -> Split | None:
            if split is None or split.threshold is None:
                return split
            return split._replace(
                threshold=float(self.edges[split.place][int(split.threshold)])
            )

        return [convert_threshold(split) for split in structure]


def _edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints of adjacent distinct values, keeping only those at quantiles if `max_bins` is exceeded."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
    )
    return np.unique(midpoints.take(quantile_indices, mode="clip"))
