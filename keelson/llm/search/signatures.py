"""Bit-sliced Bloom filter signatures for a block of documents (Goodwin et al., 2017).

Documents are grouped into stripes of 64, so one 64-bit word holds one signature bit per document. A key hashes to a
few words in each stripe. Their bitwise AND is a bitmap of the documents that may contain the key, with a few false
positives and no false negatives. A stripe's height (signature length) is set by its document with the most keys, so
documents of similar size should be grouped together.
"""

from typing import NamedTuple

import numpy as np

from keelson.llm import arrays

STRIPE_DOCS = 64
PROBES = 3

# Maximum signature length. Very large documents get more false positives, but still no false negatives.
_MAX_HEIGHT = 1 << 18


class Signatures(NamedTuple):
    """Block signatures, stored as per-stripe `heights` and the concatenated `words` of all stripes."""

    heights: np.ndarray
    words: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, doc_indices: np.ndarray, n_docs: int, bits_per_key: int
    ) -> "Signatures":
        """Build the signatures by inserting each key into its document's Bloom filter."""
        n_keys = np.bincount(
            doc_indices, minlength=n_docs + -n_docs % STRIPE_DOCS
        ).reshape(-1, STRIPE_DOCS)
        heights = np.clip(bits_per_key * n_keys.max(axis=1), 1, _MAX_HEIGHT)
        offsets, (stripes, lanes) = arrays.lengths_to_offsets(heights), np.divmod(
            doc_indices, STRIPE_DOCS
        )
        bits = np.zeros(offsets[-1] * STRIPE_DOCS, bool)
        for probe in probes(keys):
            bits[
                (offsets[stripes] + (probe * heights[stripes] >> 32)) * STRIPE_DOCS
                + lanes
            ] = True
        return cls(heights, np.packbits(bits, bitorder="little").view("<u8"))

    def bitmaps(self, key_probes: np.ndarray) -> np.ndarray:
        """Given the keys' `probes`, return one bitmap word per key and stripe of documents that may contain the key."""
        word_indices = arrays.lengths_to_offsets(self.heights)[:-1] + (
            key_probes[..., None] * self.heights >> 32
        )
        return np.bitwise_and.reduce(self.words.take(word_indices))


def probes(keys: np.ndarray) -> np.ndarray:
    """Hash each key to `PROBES` relative stripe positions (fractions of 2**32), stacked along a new first axis."""
    return np.stack(
        [arrays.extend_hash(seed, keys) >> 32 for seed in range(PROBES)]
    ).view(np.int64)


def unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack bitmaps along the last axis to one byte per document."""
    return np.unpackbits(
        np.ascontiguousarray(bitmaps).view(np.uint8), axis=-1, bitorder="little"
    )
