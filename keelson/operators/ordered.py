"""Order-dependent operations on sequences too large for one task.

A window over an entire key or table runs in a single task. These operators split the sorted rows into
blocks of roughly equal size regardless of key skew, process each block independently, and propagate only
a small summary between blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.scratch import materialize

BLOCK = "_block"
MAX_BLOCK_ROWS = 1 << 16

# Number of low bits in which `monotonically_increasing_id` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def assign_ordered_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `BLOCK`, a block ID that is non-decreasing in sort order. `order_by` should end with a unique column.

    Each block has at most `MAX_BLOCK_ROWS` rows. The result is materialized because the block boundaries come from
    sampling and must be the same for every consumer.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumn(
            BLOCK, F.expr(f"monotonically_increasing_id() DIV {MAX_BLOCK_ROWS}")
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in the given order. Only one count per block is collected to the driver."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset = F.monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)
    indexed_df = materialize(
        sorted_df.withColumns({BLOCK: F.spark_partition_id(), output_col: row_offset})
    )
    block_sizes = dict(indexed_df.groupBy(BLOCK).count().collect())
    block_starts = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=1,
    )
    block_start = F.expr(f"array({', '.join(map(str, block_starts))})[{BLOCK}]")
    return indexed_df.withColumn(output_col, F.col(output_col) + block_start).drop(
        BLOCK
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `BLOCK` and the maximum `value` over the preceding rows of the same key (null for the key's first row)."""
    blocks = assign_ordered_blocks(df, [*keys, *order_by])
    preceding_rows = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_block_max = (
        blocks.groupBy(*keys, BLOCK)
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_blocks))
        .filter(F.col("_carried").isNotNull())
    )
    return (
        blocks.join(preceding_block_max, [*keys, BLOCK], "left")
        .withColumn(
            output_col, F.greatest(F.max(value).over(preceding_rows), "_carried")
        )
        .drop("_carried")
    )
