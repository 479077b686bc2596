"""Aggregate per-partition histograms by key."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SCHEMA = "key long, size long, figures binary"
# With at most this many tasks, compressed histograms are collected directly, without a shuffle to merge them first.
_MAX_DIRECT_COLLECT_TASKS = 12

# Pairs of (aggregation key, flat integer array).
KeyedArrays = Iterable[tuple[int, np.ndarray]]


def sum_by_key(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], KeyedArrays],
    n_tasks: float = math.inf,
) -> dict[int, np.ndarray]:
    """Apply `map_fn` to each partition's batches and sum the resulting arrays element-wise by key."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if sums := _sum_locally(map_fn(batches)):
            yield from _compress_sums(sums).to_batches()

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        return _compress_sums(_sum_locally(_decompress_sums(partial_sums)))

    partial_sums = df.mapInArrow(aggregate_partition, _SCHEMA)
    if n_tasks > _MAX_DIRECT_COLLECT_TASKS:
        partial_sums = partial_sums.groupBy("key").applyInArrow(
            merge_partial_sums, _SCHEMA
        )
    return _sum_locally(_decompress_sums(partial_sums.toArrow()))


def _sum_locally(keyed_arrays: KeyedArrays) -> dict[int, np.ndarray]:
    sums = {}
    for key, array in keyed_arrays:
        sums[key] = sums[key] + array if key in sums else array
    return sums


def _compress_sums(sums: Mapping[int, np.ndarray]) -> pa.Table:
    compressed = [
        pa.compress(array.tobytes(), "zstd", asbytes=True) for array in sums.values()
    ]
    return pa.table(
        {
            "key": list(sums),
            "size": [array.nbytes for array in sums.values()],
            "figures": compressed,
        }
    )


def _decompress_sums(table: pa.Table) -> KeyedArrays:
    for key, size, compressed in zip(
        table["key"].to_pylist(), table["size"].to_pylist(), table["figures"]
    ):
        yield key, np.frombuffer(
            pa.decompress(compressed.as_buffer(), size, "zstd"), np.int64
        )
