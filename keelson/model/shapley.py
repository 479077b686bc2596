"""Compute exact Shapley values for shallow regression trees using lookup tables.

This implements the path-dependent TreeSHAP attribution of Lundberg et al. (2020). A leaf's contribution depends
only on which of the few conditions on its path a row satisfies, so contributions are precomputed for every such
pattern. Neighbouring leaves share most of their splits, so their contributions are summed into one table, and
explaining a batch of rows takes a few lookups per tree.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.model.trees import Node, Split, to_input_matrix

# Maximum number of distinct splits on the paths of leaves that share a table. Covers a quarter of a depth-5 tree.
_SPLITS_PER_TABLE = 9

SplitDecisions = tuple[tuple[Split, bool], ...]

_quadrature = cache(np.polynomial.legendre.leggauss)


@dataclass(frozen=True)
class PathCondition:
    """A path's condition on one feature, and the fraction of training rows that followed those branches.

    Each entry in `turns` is a (split, is_left) pair for a split on one of the feature's inputs.
    """

    turns: SplitDecisions = ()
    share: float = 1.0


@dataclass(frozen=True)
class Leaf:
    """A leaf's value and its path conditions, keyed by feature index."""

    value: float
    conditions: Mapping[int, PathCondition]


class _ContributionTable(NamedTuple):
    """Per-feature contributions of a group of leaves, indexed by the bitmask of `questions` that a row satisfies."""

    questions: list[SplitDecisions]
    shares: dict[int, np.ndarray]


def extract_leaves(trees: Sequence[Node], input_features: Sequence[int]) -> list[Leaf]:
    """Return all leaves of the trees. `input_features` maps each input index to its feature index."""

    def traverse(node: Node, conditions: dict[int, PathCondition]) -> Iterator[Leaf]:
        if node.split is None:
            yield Leaf(node.value, conditions)
            return
        feature = input_features[node.split.place]
        current = conditions.get(feature, PathCondition())
        for child, is_left in ((node.left, True), (node.right, False)):
            extended = PathCondition(
                (*current.turns, (node.split, is_left)),
                current.share * child.n_rows / node.n_rows,
            )
            yield from traverse(child, {**conditions, feature: extended})

    return [leaf for tree in trees for leaf in traverse(tree, {})]


def expected_value(leaves: list[Leaf]) -> float:
    """Return the Shapley base value: the ensemble's mean prediction over its training rows."""
    return sum(
        leaf.value
        * math.prod(condition.share for condition in leaf.conditions.values())
        for leaf in leaves
    )


def shapley_values(inputs: Column, leaves: list[Leaf], n_features: int) -> Column:
    """Return an array column of each feature's contribution to the prediction, given an array column of tree inputs."""
    tables = [
        _build_contribution_table(group)
        for group in _group_leaves([leaf for leaf in leaves if leaf.conditions])
    ]

    @F.arrow_udf("array<double>")
    def explain(batch: pa.Array) -> pa.Array:
        input_matrix = to_input_matrix(batch)
        totals = np.zeros((n_features, len(batch)))
        for conditions, contributions in tables:
            pattern = _encode_decision_pattern(
                conditions, lambda split: split.goes_left(input_matrix)
            )
            for feature, by_pattern in contributions.items():
                totals[feature] += by_pattern.take(pattern)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * n_features, totals.T.ravel()
        )

    return explain(inputs)


def _collect_splits(leaves: Sequence[Leaf]) -> dict[int, Split]:
    """Return the distinct splits on the leaves' paths, keyed by object identity."""
    return {
        id(split): split
        for leaf in leaves
        for condition in leaf.conditions.values()
        for split, _ in condition.turns
    }


def _group_leaves(leaves: Sequence[Leaf]) -> list[list[Leaf]]:
    """Group consecutive leaves that can share a lookup table."""
    groups = []
    for leaf in leaves:
        if groups and len(_collect_splits([*groups[-1], leaf])) <= _SPLITS_PER_TABLE:
            groups[-1].append(leaf)
        else:
            groups.append([leaf])
    return groups


def _build_contribution_table(leaves: Sequence[Leaf]) -> _ContributionTable:
    """Build a lookup table indexed by one bit per split or, for a single leaf of any depth, one bit per feature."""
    leaf_conditions = [
        [condition.turns for condition in leaf.conditions.values()] for leaf in leaves
    ]
    if len(leaves) == 1:
        return _ContributionTable(
            leaf_conditions[0],
            dict(zip(leaves[0].conditions, _contributions_by_pattern(leaves[0]))),
        )
    splits = _collect_splits(leaves)
    contributions = {}
    left_masks = {
        split_id: (np.arange(2 ** len(splits)) >> bit) & 1 == 1
        for bit, split_id in enumerate(splits)
    }
    for leaf, conditions in zip(leaves, leaf_conditions):
        pattern = _encode_decision_pattern(
            conditions, lambda split: left_masks[id(split)]
        )
        for feature, by_pattern in zip(
            leaf.conditions, _contributions_by_pattern(leaf)
        ):
            contributions[feature] = contributions.get(feature, 0) + by_pattern.take(
                pattern
            )
    return _ContributionTable(
        [((split, True),) for split in splits.values()], contributions
    )


def _encode_decision_pattern(
    conditions: Sequence[SplitDecisions], goes_left: Callable[[Split], np.ndarray]
) -> np.ndarray:
    """Return a bitmask per row, with bit i set if the row matches every split decision in condition i."""
    pattern = np.zeros(1, np.min_scalar_type(2 ** len(conditions) - 1))
    for decisions in reversed(conditions):
        matches = (
            goes_left(split) if is_left else ~goes_left(split)
            for split, is_left in decisions
        )
        pattern = pattern + pattern + reduce(np.logical_and, matches).view(np.uint8)
    return pattern.astype(np.intp)


def _contributions_by_pattern(leaf: Leaf) -> np.ndarray:
    """Return a matrix whose entry [i, p] is the leaf's contribution to its i-th feature for condition bitmask p.

    A feature's factor in the leaf's weight is its training fraction when unknown and 0 or 1 when known. The Shapley
    value of such a product is the integral of a polynomial (Owen, 1972), which Gaussian quadrature computes exactly.
    """
    fractions = np.array([condition.share for condition in leaf.conditions.values()])[
        :, None
    ]
    depth = len(fractions)
    delta = ((np.arange(2**depth) >> np.arange(depth)[:, None]) & 1) - fractions
    points, weights = _quadrature(depth)
    factors = fractions + delta * (points[:, None, None] + 1) / 2
    leave_one_out = np.stack(
        [np.delete(factors, feature, axis=1).prod(axis=1) for feature in range(depth)],
        axis=1,
    )
    return leaf.value * delta * np.tensordot(weights / 2, leave_one_out, axes=1)
