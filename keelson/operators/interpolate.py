"""Linear interpolation along an ordered axis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interpolate_linear(
    x: Column, x0: Column, y0: Column, x1: Column, y1: Column
) -> Column:
    """Evaluate the line through (x0, y0) and (x1, y1) at x."""
    return y0 + (y1 - y0) * ((x.cast("double") - x0) / (x1.cast("double") - x0))


def interpolate(
    df: DataFrame, keys: Sequence[str], axis: str, column: str, max_distance: int
) -> DataFrame:
    """Fill nulls in `column` that are within `max_distance` rows of a non-null value with the same key.

    Interior gaps are interpolated linearly along `axis`. Leading and trailing nulls take the nearest non-null value.
    """
    window = Window.partitionBy(*keys).orderBy(axis)
    value = F.col(column)
    row_number = F.col("_row")
    prev_point = F.col("_before")
    next_point = F.col("_after")
    in_range = (row_number - prev_point["row"] <= max_distance) | (
        next_point["row"] - row_number <= max_distance
    )
    interpolated = interpolate_linear(
        F.col(axis), prev_point["x"], prev_point["y"], next_point["x"], next_point["y"]
    )
    known_point = F.when(
        value.isNotNull(),
        F.struct(row_number.alias("row"), F.col(axis).alias("x"), value.alias("y")),
    )
    # `lead ... IGNORE NULLS` takes a single pass; `first` over the following rows would rescan them for every row.
    neighbours = {
        "_before": F.expr("lag(_known) IGNORE NULLS").over(window),
        "_after": F.expr("lead(_known) IGNORE NULLS").over(window),
    }
    return (
        df.withColumn("_row", F.row_number().over(window))
        .withColumn("_known", known_point)
        .withColumns(neighbours)
        .withColumn(
            column,
            F.coalesce(
                value,
                F.when(
                    in_range, F.coalesce(interpolated, prev_point["y"], next_point["y"])
                ),
            ),
        )
        .drop("_row", "_known", *neighbours)
    )
