"""Tests for leaf values computed over multiple rounds at once, against a sequential NumPy reference."""

import numpy as np
import pyarrow as pa
import pytest

from keelson.model.leaf_values import BoostingRounds

LEARNING_RATE = 0.05


def make_synthetic_rows(
    distribution: str, n_rows: int, leaf_counts: list[int]
) -> dict[str, np.ndarray]:
    """Generate leaf-dependent residuals so that each round shifts the medians of the next."""
    rng = np.random.default_rng(len(distribution))
    leaves = {
        f"leaf_{i}": rng.permutation(n_rows) % count
        for i, count in enumerate(leaf_counts)
    }
    effects = sum(
        rng.normal(size=count)[leaf]
        for count, leaf in zip(leaf_counts, leaves.values())
    )
    residuals = {
        "heavy tails": effects + rng.standard_cauchy(n_rows) ** 3,
        "two clusters": 1e-9 * effects + rng.choice([-1e3, 1e3], n_rows),
        "ties": np.sign(effects),
        "all zero": np.zeros(n_rows),
    }
    return {
        **leaves,
        "error": residuals[distribution],
        "weight": rng.choice([3, 10], n_rows),
    }


def reference_leaf_values(
    rows: dict[str, np.ndarray], leaf_counts: list[int]
) -> tuple[list, np.ndarray]:
    residuals, leaves = rows["error"], []
    for i, count in enumerate(leaf_counts):
        masks = [rows[f"leaf_{i}"] == leaf for leaf in range(count)]
        values = LEARNING_RATE * np.array(
            [
                np.median(np.repeat(residuals[mask], rows["weight"][mask]))
                for mask in masks
            ]
        )
        leaves.append([(mask.sum(), value) for mask, value in zip(masks, values)])
        residuals = residuals - values[rows[f"leaf_{i}"]]
    return leaves, residuals


@pytest.mark.parametrize(
    ("kind", "near_errors"),
    [("heavy tails", 10**6), ("two clusters", 500), ("ties", 10**6), ("all zero", 50)],
)
def test_leaf_values_and_residuals_match_reference_exactly(spark, kind, near_errors):
    leaf_counts = [4, 1, 7]
    rows = make_synthetic_rows(kind, 3000, leaf_counts)
    df = spark.createDataFrame(pa.table(rows))
    rounds = BoostingRounds(list(rows)[:-2], leaf_counts, LEARNING_RATE)
    leaves, (expected, residuals) = rounds.leaves(
        df, near_errors
    ), reference_leaf_values(rows, leaf_counts)
    assert [
        [(leaf.n_rows, leaf.value) for leaf in round_leaves] for round_leaves in leaves
    ] == expected
    assert (
        df.select(rounds.errors_after(leaves)[-1]).toArrow()[0].to_numpy() == residuals
    ).all()


def test_ten_rounds_need_fewer_passes_than_rounds_and_collect_few_residuals(
    spark, monkeypatch
):
    leaf_counts = [8] * 10
    rows = make_synthetic_rows("heavy tails", 50_000, leaf_counts)
    df = spark.createDataFrame(pa.table(rows))
    rounds = BoostingRounds(list(rows)[:-2], leaf_counts, LEARNING_RATE)
    collected = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(result_df):
        collected.append(original_to_arrow(result_df))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    leaves, (expected, _) = rounds.leaves(df, near_errors=1000), reference_leaf_values(
        rows, leaf_counts
    )
    assert [
        [(leaf.n_rows, leaf.value) for leaf in round_leaves] for round_leaves in leaves
    ] == expected
    assert (
        len(collected) <= 7
        and np.isfinite(collected[-1]["start"].to_numpy()).sum() <= 1000
    )


def test_wide_gap_at_leaf_median_does_not_trigger_sequential_fallback(
    spark, monkeypatch
):
    rows = make_synthetic_rows("heavy tails", 20_000, [4] * 5)
    leaf_counts = [5, 4, 4, 4, 4]
    rows["leaf_0"][:40], rows["error"][:40], rows["weight"][:40] = (
        4,
        np.tile([-1.0, 1.3], 20),
        10,
    )
    df = spark.createDataFrame(pa.table(rows))
    rounds = BoostingRounds(list(rows)[:-2], leaf_counts, LEARNING_RATE)
    monkeypatch.setattr("keelson.model.leaf_values.weighted_medians", None)
    leaves, (expected, _) = rounds.leaves(df, near_errors=1000), reference_leaf_values(
        rows, leaf_counts
    )
    assert [
        [(leaf.n_rows, leaf.value) for leaf in round_leaves] for round_leaves in leaves
    ] == expected
