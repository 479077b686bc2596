"""Block storage for boosting data, using at most one byte per input value to keep full scans cheap."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.model.binning import Bins
from keelson.model.bundles import Bundles
from keelson.model.leaf_values import RoutedBatch
from keelson.model.trees import TreeStructure, to_input_matrix, predict_leaf_indices

_BASE_SCHEMA = "held boolean, bins binary, weight binary, error binary"
_SCHEMA = f"{_BASE_SCHEMA}, layout binary"
_SCHEMA_WITH_PATHS = f"{_SCHEMA}, paths binary, n_trees long"
_COLUMN_DTYPES = {
    "bins": np.uint8,
    "weight": np.int64,
    "error": np.float64,
    "layout": np.uint16,
    "paths": np.uint8,
}
_BLOCK_ROWS = 1 << 16
# Task startup costs about as much as scanning `_MIN_ROWS_PER_TASK` rows.
_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 500_000
# Scan tasks stream one block at a time, so they can handle more rows than the tasks that build the blocks.
_MAX_ROWS_PER_PASS_TASK = 1_500_000
# Below this row count, bundling is not worth the cost of checking every pair of byte values.
_MIN_BUNDLED_ROWS = 4096
# Split blocks by weight when there are at most this many distinct weights.
_MAX_WEIGHT_GROUPS = 4


class Block(NamedTuple):
    """A block of either validation (`held`) or training rows. `paths` holds leaf indices, shaped (trees, rows)."""

    held: bool
    bins: Bundles
    weight: np.ndarray
    error: np.ndarray
    paths: np.ndarray | None = None

    @property
    def even_weight(self) -> int | None:
        """The weight shared by all rows, or None if the weights differ."""
        return (
            int(self.weight[0])
            if self.weight.strides == (0,) or np.ptp(self.weight) == 0
            else None
        )

    def as_batch(self) -> pa.RecordBatch:
        """Serialize the block to a single-row record batch. A uniform weight is stored only once."""
        weight = self.weight if self.even_weight is None else self.weight[:1]
        row = _serialize_row(
            self.held,
            bins=self.bins.codes,
            weight=weight,
            error=self.error,
            layout=self.bins.layout,
        )
        if self.paths is None:
            return row
        return row.append_column("paths", [self.paths.tobytes()]).append_column(
            "n_trees", [len(self.paths)]
        )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield the blocks in one partition of a DataFrame from `build_blocks`."""
    for row in _deserialize_rows(batches):
        yield Block(
            row["held"],
            Bundles(row["bins"], row["layout"]),
            row["weight"],
            row["error"],
            row.get("paths"),
        )


def paths_in(batches: Iterable[pa.RecordBatch]) -> Iterator[RoutedBatch]:
    """Yield training leaf indices, residuals and weights from a `with_paths` partition. `bins` may be absent."""
    return (
        (row["paths"], row["error"], row["weight"])
        for row in _deserialize_rows(batches)
        if not row["held"]
    )


def task_count(
    n_rows: int, cores: int, max_rows_per_task: int = _MAX_ROWS_PER_TASK
) -> int:
    """Return a task count that caps rows per task and, when worth the startup cost, loads all cores evenly."""
    return min(
        math.ceil(n_rows / _MIN_ROWS_PER_TASK),
        cores * math.ceil(n_rows / (cores * max_rows_per_task)),
    )


def pass_task_count(n_rows: int, cores: int) -> int:
    """Return the `task_count` for a block scan. Each task sends full histograms, so fewer tasks are cheaper."""
    return task_count(n_rows, max(cores, 2), _MAX_ROWS_PER_PASS_TASK)


def build_blocks(examples_df: DataFrame, bins: Bins, n_tasks: int) -> DataFrame:
    """Pack rows of `inputs`, `held`, `weight` and `error` into blocks, binning the inputs before the shuffle."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bin_indices = bins.of(to_input_matrix(batch["inputs"])).astype(np.uint8)
            held, weight, error = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("held", "weight", "error")
            )
            for is_held_out in np.unique(held):
                mask = held == is_held_out
                yield _serialize_row(
                    bool(is_held_out),
                    bins=bin_indices.compress(mask, axis=1),
                    weight=weight[mask],
                    error=error[mask],
                )

    return (
        examples_df.mapInArrow(bin_batches, _BASE_SCHEMA)
        .repartition(n_tasks)
        .mapInArrow(_coalesce_blocks, _SCHEMA)
    )


def with_paths(
    blocks_df: DataFrame,
    errors: Callable[[Block], np.ndarray],
    structures: Sequence[TreeStructure],
) -> DataFrame:
    """Update residuals using `errors` and add each row's leaf index per tree. The trees must split on bin indices."""

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            leaf_indices = np.stack(
                [
                    predict_leaf_indices(structure, block.bins)
                    for structure in structures
                ]
            )
            yield block._replace(error=errors(block), paths=leaf_indices).as_batch()

    return blocks_df.mapInArrow(assign_leaves, _SCHEMA_WITH_PATHS)


def _coalesce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's small blocks into full ones, sorted by weight since equal-weight rows only need counting."""
    small_blocks = list(_deserialize_rows(batches))
    for held in {row["held"] for row in small_blocks}:
        parts = (
            [row[name] for row in small_blocks if row["held"] == held]
            for name in ("bins", "weight", "error")
        )
        bins, weight, error = (np.concatenate(part, axis=-1) for part in parts)
        bundles = Bundles.of(bins, len(error) >= _MIN_BUNDLED_ROWS)
        order = np.argsort(weight, kind="stable")
        boundaries = np.flatnonzero(np.diff(weight[order])) + 1
        for group in (
            np.split(order, boundaries)
            if len(boundaries) < _MAX_WEIGHT_GROUPS
            else [order]
        ):
            for row_indices in np.array_split(
                group, math.ceil(len(group) / _BLOCK_ROWS)
            ):
                block_bundles = Bundles(
                    bundles.codes.take(row_indices, axis=1), bundles.layout
                )
                yield Block(
                    held, block_bundles, weight[row_indices], error[row_indices]
                ).as_batch()


def _serialize_row(held: bool, **arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"held": [held], **{name: [array.tobytes()] for name, array in arrays.items()}}
    )


def _deserialize_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Deserialize rows written by `_serialize_row` or `Block.as_batch`, decoding whichever columns are present."""
    for batch in batches:
        for cells in zip(*batch.columns):
            raw_row = dict(zip(batch.column_names, cells))
            row = {
                name: np.frombuffer(raw_row[name].as_buffer(), _COLUMN_DTYPES[name])
                for name in _COLUMN_DTYPES.keys() & raw_row
            }
            n_rows = len(row["error"])
            if "bins" in raw_row:
                row["bins"] = row["bins"].reshape(-1, n_rows)
            if "paths" in raw_row:
                path_bytes = row["paths"].reshape(raw_row["n_trees"].as_py(), -1)
                row["paths"] = path_bytes.view(f"u{path_bytes.shape[1] // n_rows}")
            yield row | {
                "held": raw_row["held"].as_py(),
                "weight": np.broadcast_to(row["weight"], n_rows),
            }
