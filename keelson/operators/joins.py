"""As-of joins, salted joins for skewed keys, lookup joins, and attaching a summary to every row."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.cells import null_as_false

# A key with more than ROWS_PER_SALT rows is hot. Only the largest MAX_HOT_KEYS are salted, to bound the broadcast size.
# Any other key is joined unsalted and accounts for at most 1 / MAX_HOT_KEYS of the rows.
ROWS_PER_SALT = 5_000
MAX_HOT_KEYS = MAX_SALTS = 10_000

# A lookup pushes down at most MAX_LOOKUP_VALUES literals. For an IN list longer than `_VALUES_PER_LIST`, Parquet filters
# pages only by the list's min and max, which skips almost nothing.
MAX_LOOKUP_VALUES = 1_000
_VALUES_PER_LIST = 10
_MAX_SCANS = 16

# At this size, a hash table of narrow rows (a key and a few numbers) takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small, to avoid shuffling a join's other side."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    n_partitions: int | None = None,
    first_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Add the latest non-null value of each right value column to every left row, as of that row's `on` value.

    `right` must have at most one row per key and `on` value. Exact matches on `on` are included.
    Both sides are unioned and sorted per key, which avoids pairing each left row with every earlier right row.
    `n_partitions` sets the number of output partitions, hashed by key. With `first_by`, left rows that share a key and
    a non-null `on` value are deduplicated, keeping the first in that order. This needs no additional sort.
    """
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    window = Window.partitionBy(*keys).orderBy(on, "_is_left", *first_by)
    fill_window = window.rowsBetween(Window.unboundedPreceding, 0)
    should_keep = F.col("_is_left")
    if first_by:
        should_keep &= ~null_as_false(
            F.lag(F.when(F.col("_is_left"), F.col(on))).over(window) == F.col(on)
        )
    left, right = left.withColumn("_is_left", F.lit(True)), right.withColumn(
        "_is_left", F.lit(False)
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    return (
        (combined.repartition(n_partitions, *keys) if n_partitions else combined)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(fill_window)
                for name in value_cols
            }
            | {"_is_kept": should_keep}
        )
        .filter("_is_kept")
        .drop("_is_left", "_is_kept")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    how: Literal["inner", "left"] = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    size: str | None = None,
) -> DataFrame:
    """Join to a table with one row per key, salting hot keys by a hash of `row_id` to spread them across tasks.

    Adaptive query execution cannot split a join whose other side is an aggregate, and does not detect skew in
    per-row cost. Only hot keys have their `lookup_df` row replicated. `size` names a column of `lookup_df` that holds
    each key's row count; if omitted, `df` is scanned a second time to compute the counts.
    """
    keys, n_salts = list(keys), F.coalesce("_salts", F.lit(1))
    key_hash = F.xxhash64(*keys).alias("_key")
    key_counts = (
        lookup_df.select(key_hash, F.col(size).alias("count"))
        if size
        else df.groupBy(key_hash).count()
    )
    hot_key_counts = key_counts.filter(F.col("count") > rows_per_salt)
    required_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS)
    ).alias("_salts")
    hot_keys = F.broadcast(
        hot_key_counts.orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .select("_key", required_salts)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_key", F.xxhash64(*keys)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.select(*side.columns, salt.alias("_salt"))

    replicated = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return (
        add_salt(df, F.pmod(F.xxhash64(row_id), n_salts))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    table: DataFrame, keys: DataFrame, partition_col: str, partition_expr: Column
) -> DataFrame:
    """Semi-join a stored table to `keys` on all key columns, reading only the partitions of those keys.

    If the first key column has few distinct values, each is also pushed down to the scan of its own partition, so files
    sorted by that column can skip pages. In other partitions, the value would only cause false-positive page matches.
    """
    leading_key = F.col(keys.columns[0])
    values_by_partition = defaultdict(list)
    lookup_pairs = (
        keys.select(partition_expr, leading_key)
        .dropna()
        .distinct()
        .take(MAX_LOOKUP_VALUES + 1)
    )
    if len(lookup_pairs) > MAX_LOOKUP_VALUES:
        scan_filters = [
            F.col(partition_col).isin(
                [
                    partition
                    for (partition,) in keys.select(partition_expr).distinct().collect()
                ]
            )
        ]
    else:
        for partition, value in lookup_pairs:
            values_by_partition[partition].append(value)
        partition_groups = (
            list(values_by_partition)[offset::_MAX_SCANS]
            for offset in range(min(len(values_by_partition), _MAX_SCANS))
        )
        scan_filters = [
            F.col(partition_col).isin(group)
            & _isin_chunked(leading_key, [*chain(*map(values_by_partition.get, group))])
            for group in partition_groups
        ]
    candidates = reduce(
        DataFrame.union, map(table.where, scan_filters or [F.lit(False)])
    )
    return candidates.join(keys, keys.columns, "semi").select(*table.columns)


def pushdown_semi_join(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join like `lookup_join` but without partition pruning, for keys whose rows may be in any partition."""
    leading_key = F.col(keys.columns[0])
    values = [
        value
        for (value,) in keys.select(leading_key)
        .dropna()
        .distinct()
        .take(MAX_LOOKUP_VALUES + 1)
    ]
    if len(values) <= MAX_LOOKUP_VALUES:
        table = table.filter(
            _isin_chunked(leading_key, values) if values else F.lit(False)
        )
    return table.join(keys, keys.columns, "semi").select(*table.columns)


def attach_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery."""
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def _isin_chunked(column: Column, values: list) -> Column:
    chunks = (
        values[i : i + _VALUES_PER_LIST]
        for i in range(0, len(values), _VALUES_PER_LIST)
    )
    return reduce(or_, map(column.isin, chunks))
