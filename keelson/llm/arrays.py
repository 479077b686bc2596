"""Numpy and Arrow helpers for work inside tasks.

A batch of lists is held as one flat array and `offsets`: list `i` is `flat[offsets[i] : offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.llm.text import null_to_empty

# Working arrays are some tens of times the size of the text they describe, so this bounds a task's memory.
BATCH_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """The words of a batch of texts, as `codes` that index the batch's `distinct` words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    returns: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a function of whole Arrow arrays to a text column, a bounded batch at a time. Null arrives as empty."""

    @F.arrow_udf(returns)
    def batched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_slices(texts, batch_bytes):
                yield function(texts[part])

    return batched(null_to_empty(text))


def text_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs of about equal size, each of which exceeds the limit by less than one item."""
    offsets = lengths_to_offsets(sizes)
    n_runs = max(1, -(-int(offsets[-1]) // limit))
    cuts = np.unique(
        [
            *np.searchsorted(offsets, np.arange(n_runs) * offsets[-1] // n_runs),
            len(sizes),
        ]
    ).tolist()
    return map(slice, cuts, cuts[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every item, the number of the list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of integers; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flat_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """An Arrow array of lists as its items and offsets. A null list is empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as their UTF-8 bytes and offsets."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary(*parts: pa.Array | pa.Scalar) -> pa.Array:
    """Binary values joined row by row."""
    return pc.binary_join_element_wise(
        *[part.cast(pa.large_binary()) for part in (*parts, pa.scalar(b""))]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at ASCII white space."""
    parts, offsets = flat_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts).to_numpy() > 0
    coded = parts.filter(is_word).dictionary_encode()
    return EncodedWords(
        coded.dictionary, coded.indices.to_numpy(), lengths_to_offsets(is_word)[offsets]
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """The stretches of equal values."""
    cuts = [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
    return map(slice, cuts, cuts[1:])


def rank_rows(columns: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort the distinct rows of columns of natural numbers. Returns each row's rank, and a row of each rank."""
    key, span = 0, 1
    for column in columns:
        width = int(column.max(initial=0)) + 1
        if span * width >= 1 << 63:
            key, examples = rank_rows([key])
            span = len(examples)
        key = key * width + column.astype(np.int64, copy=False)
        span = span * width
    order = np.argsort(key)
    is_new = run_starts(key[order])
    key[order] = np.cumsum(is_new) - 1
    return key, order[is_new]


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among sorted keys, or -1."""
    if not len(keys):
        return np.full(wanted.shape, -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


def hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )


def extend_hash(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences, each made one value longer. The empty sequence hashes to 0."""
    # The increment and multipliers of the SplitMix64 generator.
    mixed = (values.astype(np.uint64) ^ hashes) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
