"""Statistical functions that handle edge cases common in fleet data: constant columns, ties and even counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column) -> Column:
    """Return an array's median, averaging the two middle values for an even count; null if it is empty."""
    return (
        F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))
        + array_upper_median(values)
    ) / 2


def array_upper_median(values: Column) -> Column:
    """Return the value at zero-based index floor(k / 2) of an array's k sorted values."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values), 1))


def value_at_share(column: str, share: float) -> Column:
    """Aggregate: return the discrete quantile at zero-based index floor(n * share) of a group's n sorted values."""
    return F.expr(
        f"percentile_disc({1 - share}) WITHIN GROUP (ORDER BY `{column}` DESC)"
    )


def lower_median(column: str) -> Column:
    """Aggregate: return a group's median, using the lower of the two middle values for an even count."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def varies(column: Column | str) -> Column:
    """Aggregate: return whether the group has at least two distinct values."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant (where `corr` fails)."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), clamp(coefficient, -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [low, high]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def percentage_error(predicted: Column, actual: Column) -> Column:
    """Return the absolute percentage error of a prediction; `actual` must be positive."""
    return 100 * F.abs(predicted - actual) / actual


def error_metrics(predicted: Column, actual: Column) -> list[Column]:
    """Return the aggregates `mape_pct` (mean absolute percentage error) and `rmse`."""
    return [
        F.avg(percentage_error(predicted, actual)).alias("mape_pct"),
        F.sqrt(F.avg(F.pow(predicted - actual, 2))).alias("rmse"),
    ]
