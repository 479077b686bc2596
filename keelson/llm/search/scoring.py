"""Tokenization and BM25 scoring. Integer arithmetic makes scores independent of summation order."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.llm import arrays

# A term is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_CASE_FOLD_TABLE = np.frombuffer(
    bytes(
        b if re.match(TERM_PATTERN, chr(b)) else ord(" ") for b in range(256)
    ).lower(),
    np.uint8,
)


def extract_terms(text: Column) -> Column:
    """Extract the terms from a text column, keeping duplicates."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(TERM_PATTERN),
        0,
    )


def split_terms(texts: pa.Array) -> arrays.EncodedWords:
    """Split a batch of texts into dictionary-encoded terms."""
    data, offsets = arrays.flat_bytes(texts)
    return arrays.split_words(
        arrays.to_binary_array(_CASE_FOLD_TABLE[data], offsets).view(pa.large_string())
    )


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.

    Each term contributes its `weight` (in thousandths) multiplied by its `saturation` (in millionths).
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative and b_percent must lie between 0 and 100"
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return the inverse document frequency (IDF), which is never negative."""
        return F.floor(1000 * F.log(float(2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length-normalized k1 (the term frequency at half saturation), in thousandths."""
        # Use Python integers because the product overflows int64 on a large corpus.
        relative_lengths = (
            doc_lengths.astype(object) * self.b_percent * n_docs // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)


def saturation(term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Return the BM25 saturation factor applied to a term's weight. It is non-decreasing in term frequency."""
    return 1_000_000_000 * term_freqs // np.maximum(1000 * term_freqs + damping, 1)
