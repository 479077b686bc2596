"""Compute exact leaf values for several consecutive boosting rounds in a few shared passes over the data.

A round's medians depend on the leaf values of earlier rounds, but only weakly, because the learning rate is small. All
medians are therefore estimated at once, and one pass builds a histogram of each leaf's residuals under those estimates.
This bounds the first round's medians, which bounds the error in the second round's residuals and hence its medians,
and so on. The midpoints of the bounds become the next estimates. Once few enough candidate residuals remain, a final
pass collects them, along with only the total weight of the other residuals on each side. The result is bit-for-bit
identical to computing the rounds sequentially.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.model.sums import KeyedArrays, sum_by_key
from keelson.model.trees import Node
from keelson.operators.quantiles import BUFFER_VALUES, weighted_medians

# Residuals are binned by the top 16 bits of their offset from the estimated median. Bin edges grow by at most 1/16, so
# a leaf uses a few hundred bins and needs no predefined range. The outermost bin on each side is unbounded.
_BINS_PER_SIDE, _DROPPED_BITS = 1024, 48
_FIRST_BITS = np.float64(2.0**-40).view(np.int64) >> _DROPPED_BITS
_DISTANCES = np.clip(np.arange(1 << 15) - _FIRST_BITS, 0, _BINS_PER_SIDE - 1)
_BIN_OF_BITS = np.concatenate(
    [_BINS_PER_SIDE + _DISTANCES, _BINS_PER_SIDE - 1 - _DISTANCES]
)
_OUTER_EDGES = np.append(
    ((_FIRST_BITS + np.arange(1, _BINS_PER_SIDE)) << _DROPPED_BITS).view(np.float64),
    np.inf,
)
_EDGES = np.concatenate([-_OUTER_EDGES[::-1], [0.0], _OUTER_EDGES])
# Number of rows processed through all rounds at a time, sized to fit in the CPU cache.
_ROW_BATCH_SIZE = 12_288
# Bounds are widened by this fraction of the largest median, which far exceeds any rounding error in a residual.
_ROUNDING_TOLERANCE = 1e-12
# After this many passes, each pass must halve the candidate count. Otherwise they are ties that no pass can reduce.
_FREE_PASSES = 3

# A batch of rows as (leaf indices with shape [n_rounds, n_rows], residuals, weights).
RoutedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


class _MedianBounds(NamedTuple):
    """Per-leaf bounds: of the residuals computed from `guesses`, only those in [`low`, `high`] are median candidates."""

    guesses: np.ndarray
    low: np.ndarray
    high: np.ndarray
    most_near: float
    n_rows: np.ndarray


class BoostingRounds:
    """Consecutive boosting rounds whose splits are already known.

    Each row has a finite `error` (its residual), a positive integer `weight` and, in each of `leaf_columns`, its leaf
    index for that round. For other schemas, `route_fn` extracts these from a task's batches. Every leaf must be
    non-empty. Internally, leaves are indexed globally across all rounds. Passing the DataFrame's `n_tasks` can avoid
    shuffles.
    """

    def __init__(
        self,
        leaf_columns: Sequence[str],
        leaf_counts: Sequence[int],
        learning_rate: float,
        route_fn: (
            Callable[[Iterator[pa.RecordBatch]], Iterator[RoutedBatch]] | None
        ) = None,
        n_tasks: float = math.inf,
    ):
        def route_from_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[RoutedBatch]:
            for batch in batches:
                *leaf_indices, residuals, weights = (
                    batch[name].to_numpy()
                    for name in (*leaf_columns, "error", "weight")
                )
                yield np.stack(leaf_indices), residuals, weights

        offsets = list(accumulate(leaf_counts, initial=0))
        self._spans = dict(zip(leaf_columns, map(slice, offsets, offsets[1:])))
        self._n_leaves = offsets[-1]
        self._rate = learning_rate
        self._route = route_fn or route_from_columns
        self._n_tasks = n_tasks

    def leaves(
        self, df: DataFrame, near_errors: int = BUFFER_VALUES
    ) -> list[list[Node]]:
        """Return each round's leaves, valued at the learning rate times the weighted median residual entering the round.

        At most `near_errors` residuals are collected across all leaves, regardless of the row count.
        """
        estimates = np.zeros(self._n_leaves)
        prev_candidate_count = math.inf
        for n_passes in count(1):
            bounds = self._brackets(df, estimates)
            if bounds.most_near <= near_errors:
                leaf_values = self._settle(df, bounds)
                break
            if math.isinf(bounds.most_near) or (
                n_passes > _FREE_PASSES and 2 * bounds.most_near > prev_candidate_count
            ):
                leaf_values = self._round_by_round(df, bounds.n_rows)
                break
            estimates = bounds.guesses
            prev_candidate_count = bounds.most_near
        return [
            list(map(Node, bounds.n_rows[span].tolist(), leaf_values[span].tolist()))
            for span in self._spans.values()
        ]

    def errors_after(self, leaves: Sequence[Sequence[Node]]) -> list[Column]:
        """Return one column per round with the residual remaining after that round."""
        leaf_values = np.array(
            [leaf.value for round_leaves in leaves for leaf in round_leaves]
        )
        subtractions = (
            f" - {_build_lookup_sql(leaf_values[span], leaf_col)}"
            for leaf_col, span in self._spans.items()
        )
        return [
            F.expr(residual_sql)
            for residual_sql in accumulate(subtractions, initial="error")
        ][1:]

    def _arrivals(
        self, paths: np.ndarray, residuals: np.ndarray, leaf_values: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the rows' global leaf indices and incoming residuals for each round, given `leaf_values`."""
        for span, local_leaf in zip(self._spans.values(), paths):
            leaf = np.add(local_leaf, span.start, dtype=np.int64)
            yield leaf, residuals
            residuals = residuals - leaf_values[leaf]

    def _pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedBatch]:
        for paths, residuals, weights in self._route(batches):
            for start in range(0, len(residuals), _ROW_BATCH_SIZE):
                chunk = slice(start, start + _ROW_BATCH_SIZE)
                yield paths[:, chunk], residuals[chunk], weights[chunk].astype(np.int64)

    def _histogram(
        self, batches: Iterator[pa.RecordBatch], estimates: np.ndarray
    ) -> KeyedArrays:
        """Compute a task's residual weights and counts by leaf and bin for each round, given the estimated medians."""
        # Pack weight and count into a complex number to add both at once. Per-task sums are small enough to be exact.
        histogram = np.zeros((self._n_leaves, 2 * _BINS_PER_SIDE), np.complex128)
        for paths, residuals, weights in self._pieces(batches):
            weight_and_count = weights + 1j
            for leaf, round_residuals in self._arrivals(
                paths, residuals, self._rate * estimates
            ):
                bits = (round_residuals - estimates[leaf]).view(np.uint64) >> np.uint64(
                    _DROPPED_BITS
                )
                np.add.at(
                    histogram.ravel(),
                    leaf * (2 * _BINS_PER_SIDE) + _BIN_OF_BITS[bits.view(np.int64)],
                    weight_and_count,
                )
        return enumerate(
            histogram[span].view(np.float64).astype(np.int64).ravel()
            for span in self._spans.values()
        )

    def _near(
        self, batches: Iterator[pa.RecordBatch], bounds: _MedianBounds
    ) -> Iterator[pa.RecordBatch]:
        """Yield a task's median candidates with their paths, then each leaf's total weight below and above its bounds."""
        names = ["leaf", "start", "path", "weight"]
        path_type = pa.list_(pa.int32())
        bucket_weights = np.zeros(3 * self._n_leaves, np.int64)
        for paths, residuals, weights in self._pieces(batches):
            candidate_leaves, candidates_by_round = [], []
            for leaf, round_residuals in self._arrivals(
                paths, residuals, self._rate * bounds.guesses
            ):
                at_least_low = round_residuals >= bounds.low[leaf]
                above_high = round_residuals > bounds.high[leaf]
                np.add.at(bucket_weights, 3 * leaf + at_least_low + above_high, weights)
                candidates_by_round.append(np.flatnonzero(at_least_low & ~above_high))
                candidate_leaves.append(leaf[candidates_by_round[-1]])
            candidates = np.concatenate(candidates_by_round)
            path = pa.FixedSizeListArray.from_arrays(
                paths.T[candidates].ravel(), len(paths)
            ).cast(path_type)
            columns = [
                np.concatenate(candidate_leaves),
                residuals[candidates],
                path,
                weights[candidates],
            ]
            yield pa.record_batch(columns, names=names)
        for sentinel, tail_weights in (
            (-np.inf, bucket_weights[::3]),
            (np.inf, bucket_weights[2::3]),
        ):
            leaf = np.flatnonzero(tail_weights)
            columns = [
                leaf,
                np.full(len(leaf), sentinel),
                pa.nulls(len(leaf), path_type),
                tail_weights[leaf],
            ]
            yield pa.record_batch(columns, names=names)

    def _brackets(self, df: DataFrame, estimates: np.ndarray) -> _MedianBounds:
        sums = sum_by_key(
            df, lambda batches: self._histogram(batches, estimates), self._n_tasks
        )
        histogram = np.concatenate(
            [sums[round_idx] for round_idx in range(len(self._spans))]
        ).reshape(-1, 2)
        nonempty_bins = np.flatnonzero(histogram[:, 1])
        (leaf, bin_idx), (weights, counts) = (
            divmod(nonempty_bins, 2 * _BINS_PER_SIDE),
            histogram[nonempty_bins].T,
        )
        bin_min = estimates[leaf] + _EDGES[bin_idx]
        bin_max = estimates[leaf] + _EDGES[bin_idx + 1]
        lower_idx, upper_idx = _find_median_indices(leaf, weights)
        low = bin_min[lower_idx]
        high = bin_max[upper_idx]
        n_rows = np.bincount(leaf, counts).astype(np.int64)
        if np.isinf([low, high]).any():
            return _MedianBounds(estimates, low, high, math.inf, n_rows)

        # A true residual is `min_shift` to `max_shift` away from its estimate, and within `margin` of the next estimate.
        tolerance = np.full(
            self._n_leaves, _ROUNDING_TOLERANCE * np.abs([low, high, estimates]).max()
        )
        min_shift = -tolerance
        max_shift = tolerance.copy()
        margin = tolerance.copy()
        # A small leaf's lower and upper medians can be far apart. Later rounds depend only on their mean, the median.
        median_min = low / 2 + bin_min[upper_idx] / 2
        median_max = bin_max[lower_idx] / 2 + high / 2
        for span in self._spans.values():
            for bound, shift in (
                (low, min_shift),
                (median_min, min_shift),
                (high, max_shift),
                (median_max, max_shift),
            ):
                bound[span] += shift[span]
            min_shift[span.stop :] += self._rate * (estimates - median_max)[span].min()
            max_shift[span.stop :] += self._rate * (estimates - median_min)[span].max()
            margin[span.stop :] += (
                self._rate * (median_max - median_min)[span].max() / 2
            )
        is_candidate = (bin_max >= (low - 2 * margin - max_shift)[leaf]) & (
            bin_min <= (high + 2 * margin - min_shift)[leaf]
        )
        return _MedianBounds(
            median_min / 2 + median_max / 2,
            low - margin,
            high + margin,
            counts[is_candidate].sum(),
            n_rows,
        )

    def _settle(self, df: DataFrame, bounds: _MedianBounds) -> np.ndarray:
        """Compute exact leaf values by replaying the rounds on the candidates, treating other residuals as +/-inf."""
        schema = "leaf long, start double, path array<int>, weight long"
        candidates = df.mapInArrow(
            lambda batches: self._near(batches, bounds), schema
        ).toArrow()
        leaf, residuals, weights = (
            candidates[name].to_numpy().copy() for name in ("leaf", "start", "weight")
        )
        paths = (
            candidates["path"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self._spans))
        )
        leaf_values = np.zeros(self._n_leaves)
        is_candidate = np.isfinite(residuals)
        for span, local_leaf in zip(self._spans.values(), paths.T):
            indices = np.flatnonzero((span.start <= leaf) & (leaf < span.stop))
            indices = indices[np.lexsort((residuals[indices], leaf[indices]))]
            lower, upper = residuals[
                indices[_find_median_indices(leaf[indices], weights[indices])]
            ]
            leaf_values[span] = self._rate * (lower / 2 + upper / 2)
            residuals[is_candidate] -= leaf_values[span][local_leaf]
        return leaf_values

    def _round_by_round(self, df: DataFrame, n_rows: np.ndarray) -> np.ndarray:
        leaf_values = np.zeros(self._n_leaves)

        def compute_round_residuals(
            round_idx: int, leaf_values: np.ndarray
        ) -> DataFrame:
            def map_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for paths, residuals, weights in self._route(batches):
                    *_, last_round = self._arrivals(
                        paths[: round_idx + 1], residuals, leaf_values
                    )
                    yield pa.record_batch(
                        [*last_round, weights.astype(np.int64)],
                        names=["leaf", "error", "weight"],
                    )

            return df.mapInArrow(map_partition, "leaf long, error double, weight long")

        for round_idx, span in enumerate(self._spans.values()):
            residuals_df = compute_round_residuals(round_idx, leaf_values.copy())
            medians = weighted_medians(
                residuals_df,
                F.col("leaf"),
                F.col("error"),
                "weight",
                n_rows[span].sum(),
            )
            leaf_values[span] = [self._rate * median for median, _ in medians]
        return leaf_values


def _find_median_indices(leaf: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the indices of each leaf's lower and upper weighted median in entries sorted by leaf and value."""
    cumulative_weights = np.cumsum(weights)
    leaf_ends = cumulative_weights[np.flatnonzero(np.diff(leaf, append=-1))]
    totals = np.diff(leaf_ends, prepend=0)
    return np.searchsorted(
        cumulative_weights,
        leaf_ends - totals + [(totals - 1) // 2, totals // 2],
        "right",
    )


def _build_lookup_sql(values: np.ndarray, index_col: str) -> str:
    """Build SQL that indexes `values` by `index_col`. One string parses much faster than hundreds of literals."""
    return f"get(CAST(split('{','.join(map(repr, values.tolist()))}', ',') AS array<double>), {index_col})"
