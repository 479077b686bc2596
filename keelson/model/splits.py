"""Find splits for several regression trees fitted to the residual signs, with one pass over the data per tree level.

Each task builds a histogram per node, and Spark sums them. Only the smaller of two siblings is counted; the other is
derived by subtracting it from their parent. All sums are integers, so the trees do not depend on partitioning.
Given the same bins and seed, the splits match those of MLlib's `RandomForestRegressor` without bootstrapping.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import lru_cache, partial, reduce
from itertools import groupby, repeat
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keelson.model.blocks import Block, iter_blocks
from keelson.model.sums import KeyedArrays, sum_by_key
from keelson.model.trees import TreeStructure, Split

# A histogram holds four statistics per input and bin: the row count, and the total weight of the rows with negative,
# zero and positive residuals.
_FIGURES, _SIGNS = 4, 3
# Number of rows counted at a time, sized so that their histogram indices fit in the CPU cache.
_HISTOGRAM_BATCH_SIZE = 2048

_SUBSET_BATCH_SIZE = 320
# The order in which trees sample feature subsets while more than four are growing. The model version depends on it.
_TREE_ORDER = {tree: rank for rank, tree in enumerate((0, 5, 1, 6, 9, 2, 7, 3, 8, 4))}


class TreeGrower(NamedTuple):
    """Grows trees level by level. The root is node 1, and the children of node n are 2n and 2n + 1."""

    n_trees: int
    depth: int
    min_rows: int
    n_bins: int
    categories: Collection[int]

    def shapes(
        self,
        blocks_df: DataFrame,
        n_tasks: int,
        seed: int,
        residual_fn: Callable[[Block], np.ndarray] = attrgetter("error"),
    ) -> list[TreeStructure]:
        """Grow tree structures on the binned blocks. With several trees, each node considers a random half of the inputs.

        `residual_fn` returns a block's current residuals.
        """
        trees: list[dict[int, Split]] = [{} for _ in range(self.n_trees)]
        compute_histograms = partial(self._histograms, blocks_df, n_tasks, residual_fn)
        (root_histogram,) = compute_histograms([frozenset()])
        n_inputs = root_histogram.shape[1]
        subsets = (
            _iter_feature_subsets(blocks_df.sparkSession, n_inputs, seed)
            if self.n_trees > 1
            else repeat(np.arange(n_inputs))
        )
        level = {(tree, 1): root_histogram for tree in range(self.n_trees)}
        for levels_left in reversed(range(self.depth)):
            best_splits = {
                node_key: self._best_split(level[node_key], next(subsets))
                for node_key in reversed(level)
            }
            tree_order = (
                _TREE_ORDER if len({tree for tree, _ in best_splits}) > 4 else {}
            )
            smaller_nodes, active_nodes = [], []
            for tree, node in sorted(
                filter(best_splits.get, best_splits),
                key=lambda node_key: tree_order.get(node_key[0], node_key[0]),
            ):
                trees[tree][node], child_stats = best_splits[tree, node]
                impure_nodes = [
                    (tree, 2 * node + side)
                    for side in (0, 1)
                    if np.count_nonzero(child_stats[side][1:]) > 1
                ]
                smaller_nodes += (
                    [(tree, 2 * node + int(child_stats[1][0] < child_stats[0][0]))]
                    if impure_nodes
                    else []
                )
                active_nodes += impure_nodes
            if not (levels_left and active_nodes):
                break
            histograms = dict(
                zip(
                    smaller_nodes,
                    compute_histograms(
                        [
                            _get_node_path(trees[tree], node)
                            for tree, node in smaller_nodes
                        ]
                    ),
                    strict=True,
                )
            )
            histograms |= {
                (tree, node ^ 1): level[tree, node // 2] - histograms[tree, node]
                for tree, node in smaller_nodes
            }
            level = {node_key: histograms[node_key] for node_key in active_nodes}
        return [
            [splits.get(node) for node in _list_node_ids(splits)] for splits in trees
        ]

    def _best_split(
        self, histogram: np.ndarray, input_indices: np.ndarray
    ) -> tuple[Split, list[np.ndarray]] | None:
        """Return the split that most reduces residual sign variance and its child statistics, or None if none does."""
        stats = histogram[:, input_indices]
        bin_orders = {}
        for subset_idx, input_idx in enumerate(input_indices):
            if input_idx in self.categories:
                _, negative, zero, positive = stats[:, subset_idx]
                weight = negative + zero + positive
                mean = np.divide(
                    positive - negative,
                    weight,
                    out=np.full(self.n_bins, np.inf),
                    where=weight > 0,
                )
                bin_orders[subset_idx] = np.argsort(mean, kind="stable")
                stats[:, subset_idx] = stats[:, subset_idx, bin_orders[subset_idx]]
        left = stats.cumsum(axis=2)
        parent = stats[:, 0].sum(axis=1)
        right = parent[:, None, None] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            child_impurities = [
                side[1:].sum(axis=0) / parent[1:].sum() * _variance(side)
                for side in (left, right)
            ]
            gain = _variance(parent) - child_impurities[0] - child_impurities[1]
        gain[np.isnan(gain) | (np.minimum(left[0], right[0]) < self.min_rows)] = 0
        subset_idx, split_bin = divmod(int(gain.argmax()), self.n_bins)
        if gain[subset_idx, split_bin] <= 0:
            return None
        split_args = (
            (None, sorted(map(float, bin_orders[subset_idx][: split_bin + 1])))
            if subset_idx in bin_orders
            else (split_bin,)
        )
        return Split(int(input_indices[subset_idx]), *split_args), [
            left[:, subset_idx, split_bin],
            right[:, subset_idx, split_bin],
        ]

    def _histograms(
        self,
        blocks_df: DataFrame,
        n_tasks: int,
        residual_fn: Callable[[Block], np.ndarray],
        paths: Sequence[frozenset],
    ) -> list[np.ndarray]:
        """Compute the histogram of the node at the end of each path.

        Trees often share their first splits, so paths are deduplicated before counting.
        """
        unique_paths = list(dict.fromkeys(paths))
        n_bins = self.n_bins

        def build_partition_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> KeyedArrays:
            training_blocks = (
                block for block in iter_blocks(batches) if not block.held
            )
            for _, layout_group in groupby(
                training_blocks, lambda block: block.bins.layout.tobytes()
            ):
                by_weight = {}
                for block in layout_group:
                    _accumulate_histograms(
                        block._replace(error=residual_fn(block)),
                        _select_rows_by_path(block, unique_paths),
                        by_weight,
                    )
                yield from enumerate(
                    block.bins.by_bin(
                        _compute_histogram_stats(by_weight), n_bins
                    ).reshape(len(unique_paths), -1)
                )

        sums = sum_by_key(blocks_df, build_partition_histograms, n_tasks)
        path_indices = {path: idx for idx, path in enumerate(unique_paths)}
        return [
            sums[path_indices[path]].reshape(_FIGURES, -1, n_bins) for path in paths
        ]


def _select_rows_by_path(block: Block, paths: Sequence[frozenset]) -> list[np.ndarray]:
    """Return the block's row indices for each path. Each split is evaluated once, and results are combined as bitmaps."""
    left_masks = {
        split: np.packbits(split.goes_left(block.bins))
        for split in {split for path in paths for split, _ in path}
    }
    all_rows_mask = np.packbits(np.ones(len(block.error), bool))
    path_masks = (
        [~left_masks[split] if side else left_masks[split] for split, side in path]
        for path in paths
    )
    return [
        np.flatnonzero(
            np.unpackbits(reduce(np.bitwise_and, masks, all_rows_mask)).view(bool)
        )
        for masks in path_masks
    ]


def _accumulate_histograms(
    block: Block,
    rows_by_node: Sequence[np.ndarray],
    by_weight: dict[int | None, np.ndarray],
) -> None:
    """Add each node's row counts by residual sign and code to `by_weight`, keyed by the block's uniform weight.

    If the block's weights are not uniform, counts are stored under key 0 and weight sums under key None.
    """
    (*offsets, n_codes), weight = block.bins.first_codes(), block.even_weight
    dtype = np.min_scalar_type(_SIGNS * n_codes)
    cell_indices = block.bins.codes + np.array(offsets, dtype)[:, None]
    cell_indices += ((block.error >= 0).astype(dtype) + (block.error > 0)) * dtype.type(
        n_codes
    )
    cell_indices = np.ascontiguousarray(cell_indices.T)
    for key in {weight or 0, weight} - by_weight.keys():
        by_weight[key] = np.zeros((len(rows_by_node), _SIGNS * n_codes), np.int64)
    for node_idx, rows in enumerate(rows_by_node):
        for start in range(0, len(rows), _HISTOGRAM_BATCH_SIZE):
            chunk = rows[start : start + _HISTOGRAM_BATCH_SIZE]
            chunk_cells = cell_indices.take(chunk, axis=0).ravel().astype(np.intp)
            by_weight[weight or 0][node_idx] += np.bincount(
                chunk_cells, minlength=_SIGNS * n_codes
            )
            if weight is None:
                np.add.at(
                    by_weight[None][node_idx],
                    chunk_cells,
                    block.weight[chunk].repeat(len(offsets)),
                )


def _compute_histogram_stats(by_weight: Mapping[int | None, np.ndarray]) -> np.ndarray:
    """Convert the sums from `_accumulate_histograms` into a matrix with one row per node and statistic."""
    by_sign = {
        weight: sums.reshape(len(sums), _SIGNS, -1)
        for weight, sums in by_weight.items()
    }
    nonuniform_weights = by_sign.pop(None, 0)
    weights = sum(
        (weight * counts for weight, counts in by_sign.items()), nonuniform_weights
    )
    n_rows = sum(counts.sum(axis=1, keepdims=True) for counts in by_sign.values())
    return np.concatenate([n_rows, weights], axis=1).reshape(-1, weights.shape[-1])


def _get_node_path(splits: Mapping[int, Split], node: int) -> frozenset:
    """Return the (split, side) pairs on the path from the root to a node, where side 0 is left and 1 is right."""
    if node == 1:
        return frozenset()
    input_idx, threshold, codes = splits[node // 2]
    return _get_node_path(splits, node // 2) | {
        (Split(input_idx, threshold, tuple(codes)), node % 2)
    }


def _variance(stats: np.ndarray) -> np.ndarray:
    _, negative, zero, positive = stats.astype(float)
    weight = negative + zero + positive
    total = positive - negative
    return (positive + negative - total * total / weight) / weight


def _list_node_ids(splits: Mapping[int, Split], node: int = 1) -> list[int]:
    """Return a tree's node IDs in preorder, matching `TreeStructure`."""
    return (
        [node, *_list_node_ids(splits, 2 * node), *_list_node_ids(splits, 2 * node + 1)]
        if node in splits
        else [node]
    )


def _iter_feature_subsets(
    spark: SparkSession, n_inputs: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield random subsets of half the input indices, indefinitely."""
    if n_inputs == 1:
        yield from repeat(np.arange(1))
    start, stop = 0, _SUBSET_BATCH_SIZE
    while True:
        yield from _sample_feature_subsets(spark, n_inputs, seed, start, stop)
        start, stop = stop, 2 * stop


@lru_cache(maxsize=64)
def _sample_feature_subsets(
    spark: SparkSession, n_inputs: int, seed: int, start: int, stop: int
) -> np.ndarray:
    """Draw feature subsets [`start`, `stop`) by reservoir sampling. They are data-independent, so all folds share them."""
    subset_size = math.ceil(n_inputs / 2)
    rng = spark._jvm.java.util.Random(seed)
    seeds = [rng.nextLong() for _ in range(stop)][start:]
    # Spark evaluates a query over inline VALUES on the driver, without code generation or launching a job.
    indices_sql = ", ".join(map(str, range(subset_size, n_inputs)))
    rand_sql = ", ".join(f"rand({subset_seed}L)" for subset_seed in seeds)
    subsets = np.tile(np.arange(subset_size), (len(seeds), 1))
    for input_idx, draws in spark.sql(
        f"SELECT col1, array({rand_sql}) AS drawn FROM VALUES {indices_sql}"
    ).collect():
        slots = (np.array(draws) * (input_idx + 1)).astype(int)
        subsets[slots < subset_size, slots[slots < subset_size]] = input_idx
    return subsets
