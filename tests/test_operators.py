"""Tests for the generic operators against plain Python, using skewed keys across many partitions."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelson.operators.automaton import with_state
from keelson.operators.interpolate import interpolate
from keelson.operators.joins import asof_join, salted_join
from keelson.operators.ordered import (
    BLOCK,
    assign_ordered_blocks,
    with_preceding_max,
    with_row_number,
)
from keelson.operators.quantiles import exact_median, exact_quantiles
from keelson.operators.top import top_n_per_key
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    is_close,
    collect_by_key,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed_rows() -> list[dict]:
    rng = random.Random(1)
    keys = ["hot"] * 20 + list("abcxyz")
    return [
        {"id": i, "key": rng.choice(keys), "value": rng.randrange(4)}
        for i in range(3000)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return make_df(spark, "id bigint, key string, value int", skewed_rows).repartition(
        5
    )


def test_top_n_per_key_limits_before_shuffle(skewed, skewed_rows):
    top_df = top_n_per_key(skewed, ["key"], [F.desc("id")], 2)
    rows_by_key = defaultdict(list)
    for row in skewed_rows:
        rows_by_key[row["key"]].append(row)
    assert_same_rows(
        top_df, [row for rows in rows_by_key.values() for row in rows[-2:]]
    )
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


def test_asof_join_forward_fills_each_column_without_lookahead(spark):
    left_df = make_df(
        spark, "key string, at int", [("a", 1), ("a", 5), ("a", 9), ("b", 9)]
    )
    right_df = make_df(
        spark,
        "key string, at int, x int, y int",
        [("a", 5, 1, 2), ("a", 7, 3, None), ("a", 10, 4, 4)],
    )
    rows = collect_by_key(asof_join(left_df, right_df, ["key"], "at"), "key", "at")
    actual = {key: (row["x"], row["y"]) for key, row in rows.items()}
    assert actual == {
        ("a", 1): (None, None),
        ("a", 5): (1, 2),
        ("a", 9): (3, 2),
        ("b", 9): (None, None),
    }


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark, skewed):
    df = skewed.unionByName(
        make_df(spark, "id bigint, key string, value int", [(-1, None, 0)])
    )
    labels_df = make_df(
        spark, "key string, label int", [("hot", 1), ("a", 2), ("unused", 3)]
    )
    joined_df = salted_join(
        df, labels_df.hint("merge"), ["key"], "id", "left", rows_per_salt=50
    )
    assert_same_rows(joined_df, df.join(labels_df, "key", "left"))
    counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("label").alias("n"))
    )
    assert max(collect_column(counts_df, "n")) < 800


@pytest.mark.parametrize("reach", [1, 3, 45])
def test_interpolate_matches_pandas(spark, reach):
    rng = random.Random(reach)
    rows = [
        {
            "key": key,
            "at": position,
            "value": rng.uniform(0, 30) if rng.random() < density else None,
        }
        for key, density in enumerate([0, 0.01, 0.1, 0.6, 1])
        for position in sorted(rng.sample(range(-50, 900), 300))
    ]
    filled_df = interpolate(
        make_df(spark, "key int, at int, value double", rows),
        ["key"],
        "at",
        "value",
        reach,
    )
    series = pd.DataFrame(rows).set_index("at").groupby("key")["value"]
    expected = series.transform(
        lambda s: s.interpolate("index", limit=reach, limit_direction="both")
    )
    assert is_close(
        collect_column(filled_df, "value", "key", "at"),
        [None if pd.isna(value) else value for value in expected],
    )


def test_quantiles_are_exact_for_ties_close_values_and_extremes(spark):
    rng = np.random.default_rng(3)
    groups = {
        "continuous": rng.standard_cauchy(200_000),
        "odd count": rng.normal(size=70_001),
        "ties": rng.integers(0, 3, 60_000).astype(float),
        "two clusters": np.repeat([-1e300, 1e300], 30_000),
        "neighbouring doubles": 1 + rng.integers(-(2**30), 2**30, 20_000) * 2.0**-52,
        "tiny": rng.integers(-50, 1000, 1_001) * 5e-324,
        "huge": np.append(rng.uniform(1.7e308, 1.79e308, 1_000), np.inf),
        **{f"size {n}": rng.normal(size=n) for n in range(1, 10)},
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    )
    df = make_df(
        spark,
        "key string, value double",
        [*pdf.itertuples(index=False), ("ties", None)],
    ).repartition(7)
    medians = collect_by_key(exact_median(df, ["key"], "value", "median"), "key")
    quartiles = collect_by_key(
        exact_quantiles(df, ["key"], "value", {"q1": 0.25, "q3": 0.75}), "key"
    )
    for key, values in groups.items():
        sorted_values, n = np.sort(values), len(values)
        assert medians[key]["median"] == statistics.median(sorted_values)
        assert quartiles[key] == {
            "key": key,
            "n_values": n,
            "q1": sorted_values[n // 4],
            "q3": sorted_values[3 * n // 4],
        }
    assert collect_rows(exact_median(df, [], "value", "median")) == [
        {"median": statistics.median(pdf["value"])}
    ]
    assert collect_rows(exact_median(df.limit(0), [], "value", "median")) == [
        {"median": None}
    ]


def test_ordered_blocks_split_a_hot_key_evenly(skewed):
    blocks = collect_column(
        assign_ordered_blocks(skewed, ["key", "id"]), BLOCK, "key", "id"
    )
    assert blocks == sorted(blocks)
    assert max(np.bincount(blocks)) < len(blocks) / 5


def test_row_numbers_follow_sort_order_across_partitions(skewed, skewed_rows):
    numbered_df = with_row_number(skewed, [F.desc("value"), "id"], "number")
    expected = [
        row["id"]
        for row in sorted(skewed_rows, key=lambda row: (-row["value"], row["id"]))
    ]
    assert collect_column(numbered_df, "id", "number") == expected
    assert collect_column(numbered_df, "number", "number") == list(
        range(1, len(expected) + 1)
    )
    assert with_row_number(skewed.limit(0), ["id"], "number").isEmpty()


def test_preceding_max_propagates_across_blocks(skewed, skewed_rows):
    value = (F.col("id") * 7919) % 1009 + F.col("id")
    actual = collect_column(
        with_preceding_max(skewed, ["key"], ["id"], value, "greatest"), "greatest", "id"
    )
    running_max, expected = {}, []
    for row in skewed_rows:
        expected.append(running_max.get(row["key"]))
        running_max[row["key"]] = max(
            running_max.get(row["key"], 0), row["id"] * 7919 % 1009 + row["id"]
        )
    assert actual == expected


def test_history_dependent_state_machine_matches_sequential_replay(skewed, skewed_rows):
    def transition(state, symbol):
        return (3 * state + symbol) % 97

    actual = collect_column(
        with_state(skewed, ["key"], ["id"], "value", transition, n_states=97, start=5),
        "state",
        "id",
    )
    states, expected = defaultdict(lambda: 5), []
    for row in skewed_rows:
        expected.append(states[row["key"]])
        states[row["key"]] = transition(states[row["key"]], row["value"])
    assert actual == expected
