"""b-bit MinHash signatures, and a multi-index that guarantees close signatures share a key.

The Hamming distance between two signatures is the number of hash functions on which they differ. If it is at most
`radius`, at least one of `radius // (chunk_errors + 1) + 1` chunks has no more than `chunk_errors` mismatches. A probe
is a chunk with one combination of `chunk_errors` positions omitted, so the two signatures match on at least one probe.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa

from keelson.llm import arrays
from keelson.llm.near_duplicates.shingles import ShingleSets

# Hash shingles in batches small enough to stay in the CPU cache.
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Similarity:
    """MinHash settings. Texts are near-duplicates if their shingle sets' Jaccard similarity is at least `percent`.

    `miss_rate` is the false negative rate at that threshold: the probability that a pair's Hamming distance exceeds
    the radius. It drops sharply above the threshold. Raising `chunk_errors` gives more keys per text and fewer false
    positive candidates.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 128
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-4

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.bits <= 16
            or self.n_hashes % 64
        ):
            raise ValueError(
                "need shingle_words >= 1, percent in 1..100, bits in 1..16 and n_hashes a multiple of 64"
            )
        if self.n_hashes // self.n_chunks <= self.chunk_errors:
            raise ValueError("signatures are too short for so low a similarity")

    @property
    def radius(self) -> int:
        n = self.n_hashes
        p_mismatch = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        cdf = accumulate(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n)
        )
        return sum(probability < 1 - self.miss_rate for probability in cdf)

    @property
    def n_chunks(self) -> int:
        return self.radius // (self.chunk_errors + 1) + 1

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute `n_shingles` and `signature` for each text. The signature is meaningless if there are no shingles."""
        shingle_sets = ShingleSets(texts, self.shingle_words)
        hashes = shingle_sets.hashes()[shingle_sets.members]
        factors = arrays.extend_hash(0, np.arange(self.n_hashes)) | 1
        min_hashes = np.zeros((self.n_hashes, len(texts)), np.uint64)
        non_empty = np.flatnonzero(shingle_sets.sizes)
        for batch in arrays.bounded_slices(
            shingle_sets.sizes[non_empty], _SHINGLE_BATCH_SIZE
        ):
            indices = non_empty[batch]
            batch_hashes = hashes[
                shingle_sets.offsets[indices[0]] : shingle_sets.offsets[indices[-1] + 1]
            ]
            starts = shingle_sets.offsets[indices] - shingle_sets.offsets[indices[0]]
            min_hashes[:, indices] = [
                np.minimum.reduceat(batch_hashes * factor, starts) for factor in factors
            ]
        signatures = np.ascontiguousarray(
            arrays.extend_hash(0, min_hashes.T) >> (64 - self.bits), "<u2"
        )
        packed = arrays.to_binary_array(
            signatures, np.arange(len(texts) + 1) * 2 * self.n_hashes
        )
        return arrays.to_struct_array(
            n_shingles=shingle_sets.sizes, signature=packed.cast(pa.binary())
        )


class MultiIndex:
    """Multi-index hashing probes for a `Similarity`. Each key stores its probe id in the low bits."""

    def __init__(self, similarity: Similarity):
        self._n_hashes = similarity.n_hashes
        self._radius = similarity.radius
        chunks = np.array_split(np.arange(self._n_hashes), similarity.n_chunks)
        n_omitted = similarity.chunk_errors
        self._probes = [
            list(probe)
            for chunk in chunks
            for probe in combinations(chunk, len(chunk) - n_omitted)
        ]
        self._probe_bits = len(self._probes).bit_length()
        self._masks = _pack_bits(
            np.array(
                [np.isin(np.arange(self._n_hashes), probe) for probe in self._probes]
            )
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        return arrays.flat_bytes(signatures)[0].view("<u2").reshape(-1, self._n_hashes)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one index key per signature and probe."""
        hashes = arrays.extend_hash(
            np.arange(self._n_hashes, dtype=np.uint64)[:, None] << 16, signatures.T
        )
        keys = [
            hashes[probe].sum(axis=0) << self._probe_bits | probe_id
            for probe_id, probe in enumerate(self._probes)
        ]
        return np.stack(keys, axis=1).view(np.int64)

    def close_pairs(
        self, lefts: np.ndarray, rights: np.ndarray, keys: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the indices of the signature pairs within the Hamming radius.

        If `keys` gives each pair's join key, deduplicate by keeping a pair only for the first key its signatures share.
        """
        diff_bits = _pack_bits(lefts != rights)
        matches = np.flatnonzero(
            sum(np.bitwise_count(word).astype(np.int32) for word in diff_bits.T)
            <= self._radius
        )
        if keys is None:
            return matches
        probe_ids = keys & ((1 << self._probe_bits) - 1)
        first_matches = [matches[:0]]
        for probe_id, mask in enumerate(self._masks):
            if not len(matches):
                break
            shares_probe = ~(diff_bits[matches] & mask).any(axis=1)
            first_matches.append(
                matches[shares_probe & (probe_ids[matches] == probe_id)]
            )
            matches = matches[~shares_probe]
        return np.concatenate(first_matches)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags.ravel()).view(np.uint64).reshape(-1, flags.shape[1] // 64)
