"""Compact binary serialisation of non-negative integer columns, for shuffles and intermediate tables."""

import struct
from collections.abc import Sequence

import numpy as np
import zstandard

_HEADER, _HEADER_BYTES = "<IB", 5


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length columns one byte plane at a time, since high bytes vary far less than low bytes."""
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(columns[0]) * sum(widths)
    )
    chunks = [struct.pack(_HEADER, len(columns[0]), len(columns)), bytes(widths)]
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            chunks.append(
                compressor.compress((column >> 8 * byte_index).astype(np.uint8))
            )
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(data: bytes) -> np.ndarray:
    """Decompress packed data into a matrix with one row per original column."""
    length, n_columns = struct.unpack_from(_HEADER, data)
    widths = data[_HEADER_BYTES : _HEADER_BYTES + n_columns]
    payload = data[_HEADER_BYTES + n_columns :]
    planes = iter(
        np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            sum(widths), length
        )
    )
    columns = np.zeros((n_columns, length, 8), np.uint8)
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column[:, byte_index] = next(planes)
    return columns.view("<i8")[:, :, 0]
