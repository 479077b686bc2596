"""Top-N selection per key, and hot key detection and pruning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.joins import MAX_HOT_KEYS

# The sampling fraction, and the minimum number of sampled rows for a key to count as hot.
_SAMPLED_SHARE, _HOT_IN_SAMPLE = 0.01, 4


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Keep the first `n` rows of each key in the given order.

    Spark applies the limit both before and after the shuffle, so each input partition shuffles
    at most `n` rows per key, regardless of skew.
    """
    # Leading with a hash lets both sorts compare numeric prefixes instead of full keys.
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def find_hot_keys(df: DataFrame, column: str, min_rows: int) -> list:
    """Return up to `MAX_HOT_KEYS` non-null values estimated by sampling to occur in at least `min_rows` rows."""
    sample_counts = (
        df.select(column)
        .sample(_SAMPLED_SHARE, seed=1)
        .dropna()
        .groupBy(column)
        .count()
    )
    hot_keys = sample_counts.filter(
        F.col("count") >= min_rows * _SAMPLED_SHARE
    ).orderBy(F.desc("count"), column)
    return [value for value, _ in hot_keys.take(MAX_HOT_KEYS)]


def prune_hot_key_rows(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Prune each hot key to roughly 100 rows without sorting or shuffling them, keeping all rows with its minimum `rank`.

    A row is dropped only if a sampled row with the same key has a lower rank, so sampling never affects which row
    ranks first. Keys and ranks are scanned eagerly, and at most `MAX_HOT_KEYS` are collected to the driver.
    """
    sampled = (
        df.select(*keys, rank.alias("_bar"))
        .sample(_SAMPLED_SHARE, seed=1)
        .groupBy(*keys)
    )
    hot_keys = sampled.agg(
        F.count("*").alias("_seen"), F.min("_bar").alias("_bar")
    ).filter(F.col("_seen") >= _HOT_IN_SAMPLE)
    top_hot_keys = hot_keys.orderBy(F.desc("_seen"), *keys).take(MAX_HOT_KEYS)
    if not top_hot_keys:
        return df
    thresholds = F.broadcast(
        df.sparkSession.createDataFrame(top_hot_keys, hot_keys.schema)
    )
    return (
        df.join(thresholds, list(keys), "left")
        .filter(F.isnull("_bar") | (rank <= F.col("_bar")))
        .select(*df.columns)
    )
