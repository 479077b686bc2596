"""Distributed running totals for window partitions too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.tables import Store, stored


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, Column | str],
    keys: Sequence[str] = (),
    store: Store = stored,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each entry in `totals`. Keys must not be null.

    Rows are range-partitioned into blocks of roughly equal size, so a hot key is spread across many tasks, and only
    one subtotal per key and block is exchanged between them.
    """
    blocks = store(
        df.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    subtotals = blocks.groupBy(*keys, "_block").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    block_offsets = F.struct(
        *[
            F.coalesce(F.sum(name).over(prior_blocks_window), F.lit(0)).alias(name)
            for name in totals
        ]
    )
    return (
        blocks.join(
            subtotals.select(*keys, "_block", block_offsets.alias("_carried")),
            [*keys, "_block"],
        )
        .withColumns(
            {
                name: F.col("_carried")[name] + F.sum(value).over(running_window)
                for name, value in totals.items()
            }
        )
        .drop("_block", "_carried")
    )
