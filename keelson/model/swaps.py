"""Compute ensemble predictions with one feature at a time replaced by its value from another row.

A swap affects only the splits on that feature and their ancestors, so all swaps share one traversal of each tree.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.model.trees import Node, TreeStructure, to_input_matrix


def predict_with_feature_swaps(
    original: Column,
    replacement: Column,
    input_features: Sequence[int],
    trees: Sequence[Node],
    base_score: float,
) -> Column:
    """Return `predict_ensemble` results with each feature's inputs taken from `replacement` in turn, then with no swap."""
    swaps = [*range(max(input_features) + 1), None]
    tree_nodes = [tree.descendants() for tree in trees]
    structures = [[node.split for node in nodes] for nodes in tree_nodes]
    values_by_tree = [
        np.array([node.value for node in nodes if node.split is None])
        for nodes in tree_nodes
    ]

    @F.arrow_udf("array<double>")
    def predict(original_batch: pa.Array, replacement_batch: pa.Array) -> pa.Array:
        inputs = (to_input_matrix(original_batch), to_input_matrix(replacement_batch))
        predictions = np.full((len(swaps), len(original_batch)), base_score)
        for structure, leaf_values in zip(structures, values_by_tree):
            tree_outputs = {
                swap: leaf_values.take(leaves)
                for swap, leaves in _predict_swapped_leaves(
                    structure, *inputs, input_features
                ).items()
            }
            for swap_predictions, swap in zip(predictions, swaps):
                swap_predictions += tree_outputs.get(swap, tree_outputs[None])
        return pa.FixedSizeListArray.from_arrays(
            predictions.T.ravel(), len(swaps)
        ).cast(pa.list_(pa.float64()))

    return predict(original, replacement)


def _predict_swapped_leaves(
    structure: TreeStructure,
    original: np.ndarray,
    replacement: np.ndarray,
    features: Sequence[int],
) -> dict[int | None, np.ndarray]:
    """Like `predict_leaf_indices`, but keyed by swapped feature for each feature the tree uses. None means no swap."""
    n_leaves = structure.count(None)
    leaf_indices = list(np.arange(n_leaves, dtype=np.min_scalar_type(n_leaves)))
    subtrees = []
    for split in reversed(structure):
        if split is None:
            subtrees.append({None: leaf_indices.pop()})
            continue
        left_masks = {
            None: split.goes_left(original),
            features[split.place]: split.goes_left(replacement),
        }
        operands, leaves_by_swap = (left_masks, subtrees.pop(), subtrees.pop()), {}
        for swap in set().union(*operands):
            goes_left, left, right = (
                operand.get(swap, operand[None]) for operand in operands
            )
            leaves_by_swap[swap] = right - goes_left.view(np.uint8) * (right - left)
        subtrees.append(leaves_by_swap)
    return subtrees.pop()
