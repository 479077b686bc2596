"""Elias-Fano encoding of a non-decreasing sequence, with vectorised random access and successor search.

The low bits of all values are bit-packed. The high bits are unary-coded: a 0 starts each bucket of values with equal
high bits, followed by a 1 for each value in it. This takes about 2 + log2(mean gap) bits per value.
"""

import numpy as np

_HEADER_BYTES = 16
_WORD_BITS = 16
_RANKS_PER_HINT = 8


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of non-negative integers."""
    values = np.ascontiguousarray(values, "<i8")
    low_bits = min(max(int(values[-1]) // len(values), 1).bit_length() - 1, 56)
    low = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :low_bits]
    # Two empty sentinel buckets at the end handle searches past the maximum value.
    n_words = (len(values) + (int(values[-1]) >> low_bits) + 3) // _WORD_BITS + 1
    high = np.zeros(_WORD_BITS * n_words, bool)
    high[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
    header = np.array([low_bits, n_words], "<i8")
    return b"".join(
        [
            header,
            *(np.packbits(bits, bitorder="little") for bits in (high, low)),
            bytes(8),
        ]
    )


class EliasFano:
    """A zero-copy view of an encoded sequence, plus two small select indexes over the high bits."""

    def __init__(self, encoded, set_bits: np.ndarray | None = None):
        self._low_bits, n_words = np.frombuffer(encoded, "<i8", 2).tolist()
        high = np.frombuffer(encoded, "<u2", n_words, _HEADER_BYTES)
        low = np.frombuffer(encoded, np.uint8, offset=_HEADER_BYTES + high.nbytes)
        self._low_windows = np.ndarray(len(low) - 7, "<i8", low, strides=1)
        set_bits = set_bit_table() if set_bits is None else set_bits
        self._ones = _SelectIndex(high, 0, set_bits)
        self._zeros = _SelectIndex(high, (1 << _WORD_BITS) - 1, set_bits)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices - 1) << self._low_bits | self._low(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        buckets = np.minimum(targets >> self._low_bits, self._zeros.count - 2)
        indices = self._zeros[buckets] - buckets
        stop = self._zeros[buckets + 1] - buckets - 1
        target_low = targets & ((1 << self._low_bits) - 1)
        active = np.flatnonzero(stop - indices > 1)
        start = indices[active]
        size = (stop - indices)[active]
        low = target_low[active]
        while len(active):
            for _ in range(2):
                half = size >> 1
                start = start + half * (self._low(start + half - 1) < low)
                size = size - half
            indices[active], unresolved = start, np.flatnonzero(size > 1)
            active = active[unresolved]
            start = start[unresolved]
            size = size[unresolved]
            low = low[unresolved]
        found_low = self._low(indices)
        in_bucket = indices < stop
        return indices + (in_bucket & (found_low < target_low)), in_bucket & (
            found_low == target_low
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (self._low_windows[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._low_bits) - 1
        )


def set_bit_table() -> np.ndarray:
    """Build a lookup table in which row `w` starts with the positions of the set bits in word `w`."""
    bits = np.unpackbits(
        np.arange(1 << _WORD_BITS, dtype="<u2").view(np.uint8), bitorder="little"
    )
    sort_keys = (1 - bits.reshape(-1, _WORD_BITS)) * _WORD_BITS + np.arange(
        _WORD_BITS, dtype=np.int32
    )
    return np.sort(sort_keys).astype(np.uint8)


class _SelectIndex:
    """An index for finding the position of the n-th set bit in `words`, with each word XORed with `xor_mask`."""

    def __init__(self, words: np.ndarray, xor_mask: int, set_bits: np.ndarray):
        self._words = words
        self._flip = xor_mask
        self._set_bits = set_bits.ravel()
        self._before = np.zeros(len(words) + 1, np.uint32)
        np.cumsum(np.bitwise_count(words ^ xor_mask), out=self._before[1:])
        self.count = int(self._before[-1])
        hint_offsets = (self._before + _RANKS_PER_HINT - 1) // _RANKS_PER_HINT
        self._hints = np.repeat(
            np.arange(len(words), dtype=np.uint32), np.diff(hint_offsets)
        )

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        cumulative_counts = self._before[1:]
        word_indices = self._hints[ranks // _RANKS_PER_HINT].astype(np.int64)
        word_indices += cumulative_counts[word_indices] <= ranks
        hint_misses = np.flatnonzero(cumulative_counts[word_indices] <= ranks)
        word_indices[hint_misses] = np.searchsorted(
            cumulative_counts, ranks[hint_misses].astype(np.uint32), "right"
        )
        row_offsets = (self._words[word_indices] ^ self._flip).astype(
            np.int64
        ) * _WORD_BITS
        return (
            _WORD_BITS * word_indices
            + self._set_bits[row_offsets + ranks - self._before[word_indices]]
        )
