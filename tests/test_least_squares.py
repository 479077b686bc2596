"""Tests for moment-based regression, against NumPy least squares on the raw rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators.least_squares import RegressionSpec, co_moments, solve, with_fits
from tests.support import make_df, is_close, collect_rows

POINT_SCHEMA = "key string, at int, a double, b double, c double, y double"


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    a, b, c = rng.normal([[15], [0], [1]], [[0.3], [10], [0.5]], (3, 60))
    designs = {
        "regular": [a, b, c],
        "a wild reading": [a, np.append(b[1:], 1e6), c],
        "one constant": [a, np.full(60, 7.3), c],
        "all constant": [np.full(60, 15.1), np.zeros(60), np.full(60, 0.1)],
        "only rounding noise": [a, b * np.cos(np.pi / 2), c],
        "collinear": [a, b, 3 + 2 * a - b / 4],
        **{f"{n} rows": [a[:n], b[:n], c[:n]] for n in range(1, 6)},
    }
    return {
        key: np.column_stack([*xs, xs[0] - 11 + rng.normal(0, 0.05, len(xs[0]))])
        for key, xs in designs.items()
    }


@pytest.fixture(scope="module")
def points(spark, groups):
    rows = [
        (key, i, *row)
        for key, matrix in groups.items()
        for i, row in enumerate(matrix.tolist())
    ]
    return make_df(spark, POINT_SCHEMA, rows).repartition(7)


def assert_matches_numpy(actual: list[dict], groups: dict[str, np.ndarray]) -> None:
    assert {row["key"] for row in actual} == groups.keys()
    for row in actual:
        matrix = groups[row["key"]]
        expected = np.linalg.lstsq(
            np.column_stack([np.ones(len(matrix)), matrix[:, :-1]]), matrix[:, -1]
        )[0]
        assert row["fit"] == pytest.approx(expected, rel=1e-8, abs=1e-10), row["key"]


def test_with_fits_adds_group_minimum_norm_solution_to_every_row(points, groups):
    fitted_df = with_fits(
        points,
        "key",
        "at",
        F.lit(True),
        {"fit": RegressionSpec(F.col("y"), [F.col(name) for name in "abc"])},
    )
    assert fitted_df.columns == [*points.columns, "fit"]
    assert_matches_numpy(collect_rows(fitted_df), groups)


def test_moments_merge_across_tasks(points, groups):
    moments_df = points.groupBy("key").agg(co_moments(list("abcy")).alias("moments"))
    assert_matches_numpy(
        collect_rows(moments_df.withColumn("fit", solve("moments", 3))), groups
    )


def test_fit_is_numerically_stable_with_large_mean(spark):
    line_df = spark.range(1000, numPartitions=4).selectExpr(
        "1e9 + id AS x", "5e0 - 2 * id AS y"
    )
    fit = (
        line_df.agg(co_moments(["x", "y"]).alias("moments"))
        .select(solve("moments", 1))
        .first()[0]
    )
    assert fit == pytest.approx([2e9 + 5, -2], rel=1e-12)


def test_fit_skips_null_non_finite_and_filtered_out_rows(spark):
    rows = [("line", x, 1.0 + 2 * x) for x in (0.0, 1.0, 2.0)] + [
        ("line", None, 9.0),
        ("line", 5.0, float("inf")),
    ]
    rows += [("line", float("nan"), 1.0), ("line", 3.0, -1.0)]
    rows += [
        ("constant", 2.0, 4.0),
        ("constant", 2.0, 6.0),
        ("single", 1.0, 1.0),
        ("none", None, None),
    ]
    df = make_df(
        spark,
        "at int, key string, x double, y double",
        [(i, *row) for i, row in enumerate(rows)],
    )
    fitted_df = with_fits(
        df,
        "key",
        "at",
        F.col("y") > 0,
        {"fit": RegressionSpec(F.col("y"), [F.col("x")], min_rows=2)},
    )
    actual = {row["key"]: row["fit"] for row in collect_rows(fitted_df)}
    assert is_close(
        actual, {"line": [1, 2], "constant": [1, 2], "single": None, "none": None}
    )
