"""Test the cost of model fitting in tasks, data passes and disk usage, especially for concurrent fits."""

import time
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from keelson.model import blocks, boosting, splits
from keelson.model.binning import Bins
from keelson.model.fuel_model import Boosting, FuelModel
from keelson.session import run_concurrently
from tests.test_boosting import FEATURES, as_table, make_synthetic_days


def make_small_fit_fn(spark, rounds: int = 2, **fit_kwargs):
    df = as_table(spark, make_synthetic_days(1200)).withColumn(
        "is_tuning", F.col("day") % 10 == 0
    )
    return partial(
        FuelModel.fit,
        df,
        features=FEATURES,
        boosting=Boosting(rounds, 2, 2),
        **fit_kwargs,
    )


def test_concurrent_fits_use_fewer_tasks_and_produce_same_model(spark, monkeypatch):
    fit = make_small_fit_fn(spark)
    original_shapes = splits.TreeGrower.shapes
    task_counts = []

    def spy_shapes(grower, df, *args):
        task_counts.append(df.rdd.getNumPartitions())
        return original_shapes(grower, df, *args)

    monkeypatch.setattr(splits.TreeGrower, "shapes", spy_shapes)
    monkeypatch.setattr(blocks, "_MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    standalone_model, (concurrent_model, *_) = fit(), run_concurrently(
        spark, [fit, *[list] * 4]
    )
    assert (
        task_counts == [6, 2] and standalone_model.version == concurrent_model.version
    )


def test_large_fits_materialize_blocks_sequentially(spark, monkeypatch):
    fit = make_small_fit_fn(spark)
    original_materialize = boosting.materialize
    steps = []

    def slow_materialize(df):
        steps.append("begin")
        time.sleep(2)
        materialized_df = original_materialize(df)
        steps.append("end")
        return materialized_df

    monkeypatch.setattr(boosting, "materialize", slow_materialize)
    monkeypatch.setattr(boosting, "task_count", lambda n_rows, cores: cores + 1)
    first_model, second_model = run_concurrently(spark, [fit, fit])
    assert steps == ["begin", "end"] * 2 and first_model.version == second_model.version


def test_each_tuning_loss_evaluation_runs_one_job(spark, monkeypatch):
    sc = spark.sparkContext
    original_losses = boosting._losses
    calls = []

    def compute_losses_in_job_group(*args):
        sc.setLocalProperty("spark.jobGroup.id", "tuning losses")
        calls.append(original_losses(*args))
        sc.setLocalProperty("spark.jobGroup.id", None)
        return list(calls[-1])

    monkeypatch.setattr(boosting, "_losses", compute_losses_in_job_group)
    make_small_fit_fn(spark, 4, tuning_days="is_tuning")()
    assert len(sc.statusTracker().getJobIdsForGroup("tuning losses")) == len(calls) == 3


def test_binning_evaluates_inputs_for_few_rows_and_produces_same_edges(spark):
    n_evaluated = spark.sparkContext.accumulator(0)

    @F.arrow_udf("double")
    def count_and_cast(ids: pa.Array) -> pa.Array:
        n_evaluated.add(len(ids))
        return ids.cast(pa.float64())

    fit = partial(
        Bins.fit,
        spark.range(0, 20_000, 1, 2).withColumn("x", F.array(count_and_cast("id"))),
        "x",
        ["id"],
        8,
        (),
        500,
    )
    edges = fit(n_rows=20_000).edges
    assert 500 <= n_evaluated.value < 700
    for n_rows in (0, 10**6):
        np.testing.assert_equal(fit(n_rows=n_rows).edges, edges)


def test_second_fit_reuses_random_subsamples(spark, monkeypatch):
    first_model = make_small_fit_fn(spark)()
    monkeypatch.setattr(type(spark), "sql", None)
    assert make_small_fit_fn(spark)().version == first_model.version


def test_blocks_are_sent_to_python_in_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    wide_df = spark.range(0, 20, 1, 1).selectExpr(
        "binary(repeat(string(id % 10), 1000000)) AS bins"
    )
    assert (
        max(
            size
            for (size,) in wide_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 6_000_000
    )
