"""Vectorized CRC-32C over a batch of messages.

CRC is linear, so all messages are split into fixed-size chunks that are checksummed in parallel. Each chunk's CRC is
then advanced past the remaining bytes of its message, and the results are combined with XOR.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelson.llm import arrays

# The bit-reversed Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum to mask it.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

_CHUNK_BYTES = 32


def masked_crc32c(messages: pa.Array) -> np.ndarray:
    """Return masked (rotated and offset) checksums, which avoid degenerate CRCs of data with embedded checksums."""
    checksums = crc32c(messages)
    return (checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA)


def crc32c(messages: pa.Array) -> np.ndarray:
    """Compute the CRC-32C of each binary value."""
    lengths = pc.binary_length(messages).to_numpy().astype(np.int64)
    # Leading zeros leave a zero-initialized register unchanged, so left-padding does not affect the result.
    padding = pc.binary_repeat(b"\0", _CHUNK_BYTES - lengths % _CHUNK_BYTES)
    data, offsets = arrays.flat_bytes(arrays.concat_binary(padding, messages))
    registers = np.zeros(len(data) // _CHUNK_BYTES, np.uint32)
    for words in data.view("<u4").reshape(-1, _CHUNK_BYTES // 4).T:
        registers = _advance_registers(registers ^ words, _ZERO_RUN_TABLES[2])
    chunk_offsets = offsets // _CHUNK_BYTES
    trailing_bytes = offsets[1:][
        arrays.parent_indices(chunk_offsets)
    ] - _CHUNK_BYTES * np.arange(1, len(registers) + 1)
    raw_crcs = np.bitwise_xor.reduceat(
        _advance_by_zero_bytes(registers, trailing_bytes), chunk_offsets[:-1]
    )
    return ~(
        raw_crcs
        ^ _advance_by_zero_bytes(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)
    )


def _advance_by_zero_bytes(registers: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        indices = np.flatnonzero(n_bytes >> power & 1)
        registers[indices] = _advance_registers(
            registers[indices], _ZERO_RUN_TABLES[power]
        )
    return registers


def _advance_registers(registers: np.ndarray, table: np.ndarray) -> np.ndarray:
    low, high = registers & 0xFFFF, registers >> 16
    return (
        table[0].take(low & 0xFF)
        ^ table[1].take(low >> 8)
        ^ table[2].take(high & 0xFF)
        ^ table[3].take(high >> 8)
    )


def _build_zero_run_tables() -> list[np.ndarray]:
    """Build lookup tables where table `k` advances each of the register's four bytes by 2**k zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * np.uint32(POLYNOMIAL)
    tables = [table]
    while len(tables) < 32:
        tables.append(_advance_registers(tables[-1], tables[-1]))
    return tables


_ZERO_RUN_TABLES = _build_zero_run_tables()
