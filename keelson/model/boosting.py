"""Boosted trees that minimise weighted absolute error (LAD_TreeBoost in Friedman, 2001).

MLlib's booster sets each leaf to the mean sign of its residuals, so updates ignore residual magnitude. Here the signs
are only used to choose splits. The model is initialised to the weighted median, and each round sets every leaf to
`stepSize` times the exact weighted median of its residuals. This makes leaf values robust to outliers.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, nullcontext
from functools import partial, reduce
from itertools import accumulate, repeat
from threading import BoundedSemaphore, Lock

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
    HasWeightCol,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.model.binning import Bins
from keelson.model.blocks import (
    Block,
    iter_blocks,
    build_blocks,
    pass_task_count,
    paths_in,
    task_count,
    with_paths,
)
from keelson.model.bundles import MAX_BINS
from keelson.model.leaf_values import BoostingRounds, RoutedBatch
from keelson.model.splits import TreeGrower
from keelson.model.stages import (
    ValidationAwareEstimator,
    PersistableStage,
    declare_param,
)
from keelson.model.trees import Node, TreeStructure, predict_ensemble, build_tree
from keelson.scratch import materialize, release_finished_work
from keelson.session import get_available_cores

# Stop early when the last `PATIENCE` rounds together improve the validation loss by no more than `MIN_GAIN`.
PATIENCE, MIN_GAIN = 10, 1e-7

# Weights are stored as integer thousandths. Integer sums are exact, so splits do not depend on summation order.
_WEIGHT_UNITS = 1000
# Blocks are cached per batch of trees and checkpointed after this many rounds to limit recomputation on cache loss.
_ROUNDS_PER_COPY = 120
# Two concurrent large fits saturate the cluster. Each additional one would only add another copy of its data.
_LARGE_FIT_SEMAPHORE = BoundedSemaphore(2)
# Building blocks temporarily keeps two copies of the data on disk, so large fits build theirs one at a time.
_BLOCK_BUILD_LOCK = Lock()


class MedianBooster(
    ValidationAwareEstimator,
    Estimator,
    HasFeaturesCol,
    HasWeightCol,
    HasPredictionCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
):
    """Fits an additive correction to `offsetCol`. With `validationIndicatorCol`, keeps rounds up to the lowest loss.

    Training is deterministic for given data and params, regardless of row order or cluster configuration. Training
    for fewer rounds produces a prefix of the same trees.
    """

    keyCols = declare_param("keyCols", "columns that tell the rows apart")
    maxDepth = declare_param("maxDepth", "the depth of a tree")
    maxBins = declare_param(
        "maxBins", "the most split points of a number, and the most codes of a category"
    )
    minInstancesPerNode = declare_param(
        "minInstancesPerNode", "the fewest rows in a leaf"
    )
    treesAtOnce = declare_param(
        "treesAtOnce",
        "for how many rounds the splits are found in the same passes over the rows, from the same signs and from "
        "different halves of the inputs; leaf values are always found round by round",
    )

    def _fit(self, dataset: DataFrame) -> "MedianBoosterModel":
        n_rows, n_validation = dataset.agg(
            F.count_if(~self.is_held_out()), F.count_if(self.is_held_out())
        ).first()
        if n_rows == 0:
            return self._copyValues(
                MedianBoosterModel(start=0.0, nodes=[], validationLoss=[])
            )
        inputs_col, key_cols, max_bins = map(
            self.getOrDefault, (self.featuresCol, self.keyCols, self.maxBins)
        )
        cardinalities = _get_category_cardinalities(dataset, inputs_col)
        n_bins = max([max_bins, *cardinalities.values()])
        if n_bins >= MAX_BINS:
            raise ValueError(f"an input must have fewer than {MAX_BINS} bins or codes")
        bins = Bins.fit(
            dataset.filter(~self.is_held_out()),
            inputs_col,
            key_cols,
            max_bins,
            cardinalities,
            n_rows=n_rows,
        )
        n_tasks = pass_task_count(
            n_rows + n_validation, get_available_cores(dataset.sparkSession)
        )
        tree_params = map(
            self.getOrDefault,
            (self.treesAtOnce, self.maxDepth, self.minInstancesPerNode),
        )
        with _acquire_fit_slot(dataset.sparkSession, n_rows + n_validation) as cleanup:
            return self._boosted(
                dataset,
                n_rows,
                n_validation,
                n_tasks,
                bins,
                TreeGrower(*tree_params, n_bins, cardinalities),
                cleanup,
            )

    def _boosted(
        self,
        dataset: DataFrame,
        n_rows: int,
        n_validation: int,
        n_tasks: int,
        bins: Bins,
        grower: TreeGrower,
        cleanup: Callable,
    ) -> "MedianBoosterModel":
        n_build_tasks = task_count(n_rows + n_validation, n_tasks)
        with (
            _BLOCK_BUILD_LOCK
            if _is_large_fit(dataset.sparkSession, n_rows + n_validation)
            else nullcontext()
        ):
            cleanup()
            blocks = materialize(
                build_blocks(self._examples(dataset), bins, n_build_tasks)
            ).coalesce(n_tasks)
        initial_value = _compute_median_residual(blocks, n_tasks)
        initial_node = Node(n_rows, initial_value)
        cardinalities = _get_category_cardinalities(dataset, self.getFeaturesCol())
        trees = []
        losses = _losses(blocks, [initial_node]) if n_validation else []
        with closing(
            self._rounds(
                blocks,
                n_tasks,
                initial_node,
                grower,
                bins,
                cardinalities,
                n_validation > 0,
                cleanup,
            )
        ) as rounds:
            for tree, loss in rounds:
                trees.append(tree)
                losses += [loss] if n_validation else []
                if (
                    len(losses) > PATIENCE
                    and min(losses[:-PATIENCE]) - min(losses) <= MIN_GAIN
                ):
                    break
        best_trees = trees[: losses.index(min(losses))] if losses else trees
        return self._copyValues(
            MedianBoosterModel(
                start=initial_value, nodes=best_trees, validationLoss=losses
            )
        )

    def _examples(self, dataset: DataFrame) -> DataFrame:
        return dataset.filter(self.is_held_out().isNotNull()).select(
            F.col(self.getFeaturesCol()).alias("inputs"),
            F.round(F.col(self.getWeightCol()) * _WEIGHT_UNITS)
            .cast("long")
            .alias("weight"),
            self.is_held_out().alias("held"),
            self.residual().alias("error"),
        )

    def _rounds(
        self,
        initial_blocks: DataFrame,
        n_tasks: int,
        start: Node,
        grower: TreeGrower,
        bins: Bins,
        cardinalities: Mapping[int, int],
        has_validation: bool,
        cleanup: Callable[[], None],
    ) -> Iterator[tuple[Node, float | None]]:
        """Yield each boosting round's tree and the resulting validation loss."""
        if start.n_rows < 2 * grower.min_rows:
            # Too few rows to split, and the initial value already makes the median residual zero.
            loss = _losses(initial_blocks, [start])[0] if has_validation else None
            yield from repeat((Node(start.n_rows, 0.0), loss), self.getMaxIter())
            return

        def assemble_tree(structure: TreeStructure, leaves: list[Node]) -> Node:
            return build_tree(iter(structure), iter(leaves), cardinalities)

        blocks = initial_blocks
        residual_fn = partial(_initial_residuals, start.value)
        rounds_since_checkpoint = 0
        cached_dfs = []
        try:
            for round_idx in range(0, self.getMaxIter(), grower.n_trees):
                cleanup()
                structures = grower.shapes(
                    blocks, n_tasks, self.getSeed() + round_idx, residual_fn
                )[: self.getMaxIter() - round_idx]
                # Traverse each batch of trees once, then reuse the leaf indices for leaf values and residual updates.
                blocks = with_paths(blocks, residual_fn, structures)
                if rounds_since_checkpoint >= _ROUNDS_PER_COPY:
                    blocks, rounds_since_checkpoint = materialize(blocks), 0
                cached_dfs.append(blocks.persist())
                leaves_by_tree = _fit_leaves(
                    blocks, n_tasks, structures, self.getStepSize()
                )
                if len(cached_dfs) > 1:
                    cached_dfs.pop(0).unpersist()
                residual_fn, rounds_since_checkpoint = partial(
                    _update_residuals, leaves_by_tree
                ), rounds_since_checkpoint + len(structures)
                binned_trees = tuple(map(assemble_tree, structures, leaves_by_tree))
                losses = (
                    _losses(blocks, binned_trees) if has_validation else repeat(None)
                )
                yield from zip(
                    map(assemble_tree, map(bins.on_inputs, structures), leaves_by_tree),
                    losses,
                )
        finally:
            for cached_df in reversed(cached_dfs):
                cached_df.unpersist()


class MedianBoosterModel(PersistableStage, Model, HasFeaturesCol, HasPredictionCol):
    """Adds `predictionCol`, the sum of the offset, the initial value and all tree predictions."""

    start = declare_param("start", "the weighted median of the training rows' errors")
    nodes = declare_param("nodes", "the trees' roots")
    validationLoss = declare_param(
        "validationLoss",
        "the weighted mean absolute error at the start and after each round",
    )
    maxDepth, treesAtOnce = MedianBooster.maxDepth, MedianBooster.treesAtOnce

    @property
    def trees(self) -> list[Node]:
        """The fitted trees, one per retained boosting round."""
        return [Node.from_lists(root) for root in self.getOrDefault(self.nodes)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        correction = predict_ensemble(
            F.col(self.getFeaturesCol()), self.trees, self.getOrDefault(self.start)
        )
        return dataset.withColumn(
            self.getPredictionCol(),
            F.col(self.getOrDefault(self.offsetCol)) + correction,
        )


def _is_large_fit(spark: SparkSession, n_rows: int) -> bool:
    cores = spark.sparkContext.defaultParallelism
    return task_count(n_rows, cores) > cores


@contextmanager
def _acquire_fit_slot(spark: SparkSession, n_rows: int) -> Iterator[Callable[[], None]]:
    """Limit concurrent large fits. Yield a callback that frees completed passes' disk space (a no-op for small fits)."""
    if not _is_large_fit(spark, n_rows):
        yield lambda: None
        return
    with _LARGE_FIT_SEMAPHORE:
        yield partial(release_finished_work, spark)
        release_finished_work(spark)


def _get_category_cardinalities(df: DataFrame, inputs: str) -> dict[int, int]:
    """Return the cardinality of each categorical input, keyed by input index."""
    nominal = (
        df.schema[inputs]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
        .get("nominal", [])
    )
    return {attribute["idx"]: attribute["num_vals"] for attribute in nominal}


def _compute_median_residual(blocks: DataFrame, n_tasks: int) -> float:
    """Return the weighted median of the training residuals."""

    def assign_single_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[RoutedBatch]:
        for block in iter_blocks(batches):
            if not block.held:
                yield np.zeros(
                    (1, len(block.error)), np.uint8
                ), block.error, block.weight

    return (
        BoostingRounds(["leaf"], [1], 1.0, assign_single_leaf, n_tasks)
        .leaves(blocks)[0][0]
        .value
    )


def _fit_leaves(
    blocks: DataFrame,
    n_tasks: int,
    structures: Sequence[TreeStructure],
    learning_rate: float,
) -> list[list[Node]]:
    """Fit the leaf values of consecutive rounds using the leaf indices added by `with_paths`."""
    leaf_cols = [f"leaf_{i}" for i in range(len(structures))]
    paths_df = blocks.drop("bins", "layout")
    return BoostingRounds(
        leaf_cols,
        [structure.count(None) for structure in structures],
        learning_rate,
        paths_in,
        n_tasks,
    ).leaves(paths_df)


def _initial_residuals(start: float, block: Block) -> np.ndarray:
    return block.error - start


def _update_residuals(rounds: Sequence[Sequence[Node]], block: Block) -> np.ndarray:
    """Return a block's residuals after subtracting each round's leaf values."""
    updates = (
        np.array([leaf.value for leaf in leaves]).take(leaf_indices)
        for leaves, leaf_indices in zip(rounds, block.paths)
    )
    return reduce(np.subtract, updates, block.error)


def _losses(blocks: DataFrame, trees: Sequence[Node]) -> list[float]:
    """Return the weighted validation MAE after each successive tree. The trees must split on bin indices."""

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        error_sums, total_weight = np.zeros(len(trees)), 0
        for block in iter_blocks(batches):
            _, *residuals = accumulate(
                (tree.predict(block.bins) for tree in trees),
                np.subtract,
                initial=block.error,
            )
            error_sums += [
                (np.abs(residual) * block.weight).sum() for residual in residuals
            ]
            total_weight += int(block.weight.sum())
        yield pa.record_batch({"errors": [error_sums], "weight": [total_weight]})

    partition_sums = (
        blocks.filter("held")
        .mapInArrow(sum_partition_errors, "errors array<double>, weight long")
        .toArrow()
        .to_pydict()
    )
    return [
        math.fsum(partial_sums) / sum(partition_sums["weight"])
        for partial_sums in zip(*partition_sums["errors"])
    ]
