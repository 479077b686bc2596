"""Exact quantiles of groups too large for one task.

Spark's exact percentile keeps a count for every distinct value of a group in one aggregation buffer. This module
refines a quantile over passes of increasing precision. Rounding is monotonic, so the quantile of the rounded values is
the rounded quantile. Each later pass keeps more bits for the values that match the current estimate and maps all others
to positive or negative infinity. A buffer therefore holds at most a few million counts, regardless of the row count.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.cells import lookup
from keelson.functions.statistics import lower_median, value_at_share
from keelson.operators.joins import attach_summary, salted_join
from keelson.scratch import materialize

# Significant bits kept in each pass; the last is full double precision.
_PRECISION_BITS = (11, 32, 53)
# Rounding involves a multiplication, so values that could overflow are scaled down first.
_HUGE, _SCALE = 2.0**900, 2.0**-64

# Up to this many values fit in one aggregation buffer and need no refinement passes.
BUFFER_VALUES = 1 << 19
_BINS = 1024
_VALUES_PER_TASK = 20_000


class _MedianBounds(NamedTuple):
    """A range containing a group's median, with an upper bound on the number of distinct values in it."""

    low: float
    high: float
    n_values: int


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    at_most: float = math.inf,
) -> DataFrame:
    """Return the median of the non-null values for each key, averaging the two middle values for an even count.

    `at_most` is an upper bound on the row count. It can save passes and does not affect the result.
    """
    statistics = {"_low": lower_median, "_high": partial(value_at_share, share=0.5)}
    middle_values = _compute_order_statistics(
        df,
        keys,
        column,
        statistics,
        _PRECISION_BITS[-1:] if at_most <= BUFFER_VALUES else _PRECISION_BITS,
    )
    return middle_values.select(
        *keys, (F.col("_low") / 2 + F.col("_high") / 2).alias(output_col)
    )


def weighted_medians(
    df: DataFrame,
    key: Column,
    value: Column,
    weight_col: str,
    at_most: float,
    buffer_size: int = BUFFER_VALUES,
) -> list[tuple[float, int]]:
    """Return the exact weighted median and value count per key, sorted by key. Expects few keys and finite values.

    Weights are positive integer frequencies. While any key may have more values than fit in a buffer, a histogram
    narrows the range containing its median. Values outside that range are then clamped to its bounds, which does not
    change the median.
    """
    df = df.select(
        key.alias("key"), value.alias("value"), F.col(weight_col).alias("weight")
    )
    median_input = F.col("value")
    if at_most > buffer_size:
        key_stats = (
            df.groupBy("key")
            .agg(F.min("value"), F.max("value"), F.count("*"))
            .collect()
        )
        bounds_by_key = {
            group_key: _MedianBounds(*stats) for group_key, *stats in key_stats
        }
        while any(
            bounds.n_values > max(buffer_size, 2) for bounds in bounds_by_key.values()
        ):
            bounds_by_key = _narrow_bounds(df, bounds_by_key)
        if bounds_by_key:
            low, high = _lookup_bounds(bounds_by_key)
            median_input = F.least(F.greatest(median_input, low), high)
    elif at_most > _VALUES_PER_TASK:
        # The buffers are small in bytes, so Spark would otherwise merge and sort them all in a single task.
        df = df.repartition(math.ceil(at_most / _VALUES_PER_TASK), "key")
    results = (
        df.groupBy("key")
        .agg(F.percentile(median_input, 0.5, F.col("weight")), F.count("*"))
        .collect()
    )
    return [(median, count) for _, median, count in sorted(results)]


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with `n_values` and, for each named probability p, the sorted value at index floor(n * p)."""
    return _compute_order_statistics(
        df,
        keys,
        column,
        {name: partial(value_at_share, share=p) for name, p in probabilities.items()},
    )


def round_to_significant_bits(column: str, n_bits: int) -> Column:
    """Round a double to the nearest value with `n_bits` significant bits, using Veltkamp splitting."""
    if n_bits == _PRECISION_BITS[-1]:
        return F.col(column)
    scale = f"if(abs({column}) > {_HUGE!r}, {_SCALE!r}, 1e0)"
    product = f"({column} * {scale} * {2 ** (_PRECISION_BITS[-1] - n_bits) + 1}e0)"
    return F.expr(
        f"nanvl(({product} - ({product} - {column} * {scale})) / {scale}, {column})"
    )


def _compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    statistics: Mapping[str, Callable[[str], Column]],
    precision_bits: Sequence[int] = _PRECISION_BITS,
) -> DataFrame:
    values = df.select(*keys, F.col(column).cast("double").alias("_value"))
    aggregates = [
        F.count("_value").alias("n_values"),
        *[agg_func(name).alias(name) for name, agg_func in statistics.items()],
    ]
    rounded_cols = [
        round_to_significant_bits("_value", n_bits) for n_bits in precision_bits
    ]
    estimates = (
        values.withColumns(dict.fromkeys(statistics, rounded_cols[0]))
        .groupBy(*keys)
        .agg(*aggregates)
    )
    # Include the input partition ID in the salt so that even a group of identical values is spread across tasks.
    salt = F.struct("_value", F.spark_partition_id())
    for coarse, fine in zip(rounded_cols, rounded_cols[1:]):
        if keys:
            joined = salted_join(
                values, materialize(estimates), keys, salt, size="n_values"
            )
        else:
            joined = attach_summary(values, estimates)
        refined_cols = {
            name: F.when(coarse < F.col(name), -math.inf)
            .when(coarse > F.col(name), math.inf)
            .otherwise(fine)
            for name in statistics
        }
        estimates = joined.withColumns(refined_cols).groupBy(*keys).agg(*aggregates)
    return estimates


def _lookup_bounds(bounds_by_key: Mapping[int, _MedianBounds]) -> list[Column]:
    return [
        lookup(F.col("key"), {key: bounds[i] for key, bounds in bounds_by_key.items()})
        for i in (0, 1)
    ]


def _narrow_bounds(
    df: DataFrame, bounds_by_key: Mapping[int, _MedianBounds]
) -> dict[int, _MedianBounds]:
    """Narrow each range to the histogram bin containing the median, or to the gap between two bins if it falls there."""
    value, (low, high) = F.col("value"), _lookup_bounds(bounds_by_key)
    interior_bin = F.zeroifnull(
        F.floor(F.try_divide(value / 2 - low / 2, high / 2 - low / 2) * _BINS)
    )
    bin_index = (
        F.when(value < low, -1)
        .when(value > high, _BINS + 2)
        .when(value == high, _BINS + 1)
        .otherwise(interior_bin)
    )
    bin_stats = [
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("n_values"),
    ]
    histogram = df.groupBy("key", bin_index.alias("bin")).agg(
        F.sum("weight").alias("weight"), *bin_stats
    )
    new_bounds = {}
    for key, bins in histogram.toArrow().to_pandas().sort_values("bin").groupby("key"):
        cum_weights = bins["weight"].cumsum().to_numpy()
        lower_bin, upper_bin = bins.iloc[
            np.searchsorted(
                cum_weights, [(cum_weights[-1] - 1) // 2, cum_weights[-1] // 2], "right"
            )
        ].itertuples()
        if lower_bin.bin == upper_bin.bin and lower_bin.low < lower_bin.high:
            new_bounds[key] = _MedianBounds(
                lower_bin.low, lower_bin.high, lower_bin.n_values
            )
        else:
            new_bounds[key] = _MedianBounds(lower_bin.high, upper_bin.low, 2)
    return new_bounds
