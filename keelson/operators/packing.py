"""Pack many short string columns into one to reduce sort and shuffle size.

Each string takes at least 16 bytes in a sort or shuffle, so a report's 40 short fields grow to several times their
raw size. Once concatenated, they need only one extra byte each.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum number of string columns for packing to be worthwhile.
_PACKING_COLUMN_THRESHOLD = 8
_PACKED_COLUMN = "_packed"


def concat_null_safe(columns: Sequence[str]) -> Column:
    """Concatenate string columns so that two results are equal if and only if all columns match, including nulls."""
    # Fields are pipe-delimited. A lone tilde encodes null; otherwise a tilde escapes a literal tilde or pipe.
    escaped_cols = [
        F.expr(f"coalesce(replace(replace(`{name}`, '~', '~t'), '|', '~b'), '~')")
        for name in columns
    ]
    return F.concat_ws("|", *escaped_cols)


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the given string columns with a single packed column."""
    return df.withColumn(_PACKED_COLUMN, concat_null_safe(columns)).drop(*columns)


def unpack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse `pack_columns`, appending the restored string columns at the end."""
    unpacked_cols = {
        name: F.expr(
            f"replace(replace(nullif(get({_PACKED_COLUMN}, {i}), '~'), '~b', '|'), '~t', '~')"
        )
        for i, name in enumerate(columns)
    }
    return (
        df.withColumn(_PACKED_COLUMN, F.split(_PACKED_COLUMN, r"\|"))
        .withColumns(unpacked_cols)
        .drop(_PACKED_COLUMN)
    )


def apply_with_packed_columns(
    df: DataFrame,
    required_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform`, packing the string columns outside `required_cols` if there are enough of them.

    `transform` may only filter, reorder or repartition rows, and must read no string columns beyond `required_cols`.
    """
    packable_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in required_cols
    ]
    if len(packable_cols) < _PACKING_COLUMN_THRESHOLD:
        return transform(df)
    return unpack_columns(
        transform(pack_columns(df, packable_cols)), packable_cols
    ).select(*df.columns)
