"""Helpers that tune the physical plan without changing query results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate it only once per row regardless of downstream use.

    When Spark pushes a filter below a projection, it inlines the column's full expression at every reference.
    Exploding a single-element array blocks that pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition a newly read table across all cores if it has fewer partitions than cores; otherwise skip the shuffle."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows
