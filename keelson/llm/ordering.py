"""Global ordering across partitions: row numbering in write order, and a cyclic `lead`."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.running import with_running_totals
from keelson.llm.tables import stored, working_tables
from keelson.llm.text import to_lossless_json

TASK_BYTES = 32 << 20
# Using several ranges per task reduces skew when ranges are hash-partitioned. Every task receives one bound per range.
RANGES_PER_TASK, MAX_RANGES = 8, 100_000

_MIN_ROW_BYTES = 64


def with_write_order(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add or replace `output_col` with a 1-based row number in the order Spark wrote the rows.

    Spark reads a directory's files largest first, so the order is recovered from file names and row indices. Input
    that is not read directly from files is first materialized in its current order. Only per-file counts are sorted.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        metadata = (df := stored(df)).metadataColumn("_metadata")
    indexed = df.select(
        F.struct("*"), metadata["file_path"], metadata["row_index"] + 1
    ).toDF("row", "file", "place")
    partition_id = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    with working_tables(df.sparkSession) as store:
        file_counts = indexed.groupBy("file").agg(F.max("place").alias("n_rows"))
        running_totals = with_running_totals(
            file_counts, [partition_id, "file"], {"end": "n_rows"}, store=store
        )
        file_offsets = stored(
            running_totals.select(
                "file", (F.col("end") - F.col("n_rows")).alias("start")
            )
        )
    numbered = F.col("row").withField(
        f"`{output_col}`", F.col("start") + F.col("place")
    )
    return (
        indexed.join(file_offsets, "file").select(numbered.alias("row")).select("row.*")
    )


def with_cyclic_lead(
    df: DataFrame, order: Sequence[Column], lead_cols: Sequence[str], row_bytes: Column
) -> DataFrame:
    """Add `next_<name>` for each of `lead_cols` from the next row in ascending order, wrapping from last to first.

    Rows are range-partitioned into roughly equal byte sizes. The first row of each range is replicated at the end of
    the previous one (`is_guest`), so only one shuffle is needed. Nulls sort first. Rows with equal sort keys share a
    range in unspecified order. Empty input gives empty output, and existing columns with the output names are replaced.
    """
    key = F.struct(*[sort_col.alias(f"part_{i}") for i, sort_col in enumerate(order)])
    keyed = df.select(
        F.struct("*"), key, F.greatest(row_bytes, F.lit(_MIN_ROW_BYTES))
    ).toDF("row", "key", "bytes")
    total_bytes = keyed.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    n_tasks = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // TASK_BYTES,
    )
    bounds = _compute_range_bounds(
        keyed, total_bytes // min(RANGES_PER_TASK * n_tasks, MAX_RANGES) + 1
    )

    range_id = F.col("range")
    replica_flags = F.when(
        F.col("key") == bounds[range_id], F.lit([False, True])
    ).otherwise(F.lit([False]))
    exploded = keyed.withColumn(
        "range", _find_range_index(F.col("key"), bounds)
    ).withColumn("is_guest", F.explode(replica_flags))
    routed = exploded.withColumn(
        "range",
        F.when(F.col("is_guest"), F.pmod(range_id - 1, F.size(bounds))).otherwise(
            range_id
        ),
    )
    values = F.struct(*[F.col("row")[name].alias(name) for name in lead_cols])
    next_values = F.lead(values).over(
        Window.partitionBy("range").orderBy("is_guest", "key")
    )
    with_next = (
        routed.repartition(n_tasks, "range")
        .withColumn("next", next_values)
        .filter("NOT is_guest")
    )
    new_cols = {f"next_{name}": F.col("next")[name] for name in lead_cols}
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in df.columns if name not in new_cols
    ]
    return with_next.select(
        *passthrough_cols, *[value.alias(name) for name, value in new_cols.items()]
    )


def _compute_range_bounds(keyed: DataFrame, range_bytes: int) -> Column:
    """Return a sorted array literal of lower bounds: the minimum key plus about one sampled key per `range_bytes`."""
    sampled = keyed.filter(
        F.pmod(F.xxhash64("key"), F.lit(range_bytes)) < F.col("bytes")
    ).select("key")
    bounds = sampled.union(keyed.agg(F.min("key"))).agg(
        F.sort_array(F.collect_set("key")).alias("starts")
    )
    return F.from_json(
        F.lit(bounds.select(to_lossless_json(F.col("starts"))).first()[0]),
        bounds.schema["starts"].dataType,
    )


def _find_range_index(key: Column, bounds: Column) -> Column:
    """Find the range containing `key` by binary search, setting one bit of the index at a time."""

    def try_set_bit(index: Column, bit: Column) -> Column:
        return F.when(F.get(bounds, index + bit) <= key, index + bit).otherwise(index)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(MAX_RANGES.bit_length() + 1))]),
        F.lit(0),
        try_set_bit,
    )
