"""Regression tree data structures and vectorized batch prediction."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """A split on the input at index `place`. Rows go left if it is at most `threshold` or, if that is None, in `codes`."""

    place: int
    threshold: float | None
    codes: Sequence[float] = ()

    def goes_left(self, inputs: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows that go left, for a batch from `to_input_matrix`."""
        values = inputs[self.place]
        if self.threshold is not None:
            return values <= self.threshold
        codes = np.array(self.codes, np.intp)
        is_left = np.bincount(codes, minlength=max(codes.max(initial=0) + 2, 256)) > 0
        if values.dtype == np.uint8:
            return np.frombuffer(
                values.tobytes().translate(is_left[:256].tobytes()), bool
            )
        return is_left.take(values.astype(np.intp), mode="clip")


# A tree's splits in preorder, with None for each leaf.
TreeStructure = list[Split | None]


class Node(NamedTuple):
    """A leaf with a `value`, or a split with two children. `n_rows` is the number of training rows that reached it."""

    n_rows: int
    value: float | None = None
    split: Split | None = None
    left: "Node | None" = None
    right: "Node | None" = None

    @classmethod
    def from_lists(cls, serialized: Sequence) -> "Node":
        """Deserialize a tree from its JSON representation as nested lists."""
        n_rows, value, split, *children = serialized
        return (
            cls(n_rows, value, Split(*split), *map(cls.from_lists, children))
            if split
            else cls(n_rows, value)
        )

    def descendants(self) -> list["Node"]:
        """Return this node and its descendants in preorder, matching `TreeStructure`."""
        return (
            [self, *self.left.descendants(), *self.right.descendants()]
            if self.split
            else [self]
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = self.descendants()
        leaf_values = np.array([node.value for node in nodes if node.split is None])
        return leaf_values.take(
            predict_leaf_indices([node.split for node in nodes], inputs)
        )


def predict_leaf_indices(structure: TreeStructure, inputs: np.ndarray) -> np.ndarray:
    """Return each row's leaf index, numbered from left to right, for a batch from `to_input_matrix`."""
    n_leaves = structure.count(None)
    leaf_indices = list(np.arange(n_leaves, dtype=np.min_scalar_type(n_leaves)))
    subtrees = []
    for split in reversed(structure):
        if split is None:
            subtrees.append(leaf_indices.pop())
        else:
            left, right = subtrees.pop(), subtrees.pop()
            # Arithmetic on bytes is many times faster than `np.where`.
            subtrees.append(
                right - split.goes_left(inputs).view(np.uint8) * (right - left)
            )
    return np.broadcast_to(subtrees.pop(), inputs.shape[1])


def build_tree(
    structure: Iterator[Split | None],
    leaves: Iterator[Node],
    cardinalities: Mapping[int, int],
) -> Node:
    """Build a tree from preorder splits and leaves. Unseen categories (last code + 1) go to the child with more rows."""
    split = next(structure)
    if split is None:
        return next(leaves)
    left = build_tree(structure, leaves, cardinalities)
    right = build_tree(structure, leaves, cardinalities)
    if split.threshold is None and left.n_rows > right.n_rows:
        split = split._replace(codes=[*split.codes, cardinalities[split.place]])
    return Node(left.n_rows + right.n_rows, None, split, left, right)


def to_input_matrix(batch: pa.Array) -> np.ndarray:
    """Convert a batch of input arrays to a matrix with shape [n_inputs, n_rows]."""
    return np.ascontiguousarray(batch.flatten().to_numpy().reshape(len(batch), -1).T)


def predict_ensemble(
    inputs: Column, trees: Sequence[Node], base_score: float
) -> Column:
    """Return `base_score` plus each tree's prediction, summed in tree order."""

    @F.arrow_udf("double")
    def predict(batch: pa.Array) -> pa.Array:
        input_matrix = to_input_matrix(batch)
        return pa.array(
            sum(
                (tree.predict(input_matrix) for tree in trees),
                np.full(len(batch), base_score),
            )
        )

    return predict(inputs)
