"""Additive document fingerprints: a homomorphic multiset hash of a text's paragraphs.

Each paragraph (a non-blank line) is hashed to a wide vector. A fingerprint is the hex-encoded sum of these vectors,
modulo 2**32 in each lane. It is independent of paragraph order and can be updated incrementally: inserting or deleting
a paragraph adds or subtracts its vector, without needing the rest of the text.

The leading lanes are uniformly distributed and determine equality. They guard against accidental collisions, but are
too few to resist collision attacks. The remaining lanes hold signed feature hashes of three-word shingles, so the dot
product of two fingerprints estimates how many shingles their texts share, even within an edited paragraph.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.ordering import with_cyclic_lead
from keelson.llm.text import column_named, null_to_empty

EQUALITY_LANES = 32
SIMILARITY_LANES = 64

_LANES = EQUALITY_LANES + SIMILARITY_LANES
_SHINGLE_WORDS = 3
_PARAGRAPHS_PER_BATCH = 1 << 14


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or overwrite the `fingerprint` column. No shuffle is required.

    Null, empty or blank text gets an all-zero fingerprint. Texts are hashed in full, and every occurrence of a repeated
    paragraph counts. Duplicate rows get equal fingerprints, and empty input produces an empty result.
    """
    return docs.withColumn("fingerprint", fingerprint(text))


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text column. Multiple calls in one `select` share a Python worker."""

    @F.arrow_udf("string")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _to_hex(_sum_paragraph_vectors(texts))

    return fingerprint_batch(null_to_empty(text))


def update_fingerprint(
    fingerprints: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Add the `inserted` paragraphs to a fingerprint and subtract the `deleted` ones. Nulls are treated as empty."""

    @F.arrow_udf("string")
    def update_batch(
        old: pa.Array, insertions: pa.Array, deletions: pa.Array
    ) -> pa.Array:
        return _to_hex(_update_lanes(old, insertions, deletions))

    return update_batch(fingerprints, null_to_empty(inserted), null_to_empty(deleted))


def splice_fingerprint(
    fingerprints: Column | str,
    text: Column,
    start: Column,
    stop: Column,
    replacement: Column,
) -> Column:
    """Return a struct with the `fingerprint` after an edit and its similarity (`likeness`) to the old fingerprint.

    The edit replaces the zero-based code point range [`start`, `stop`). As in `update_fingerprint`, only the affected
    paragraphs are hashed, and nulls are treated as empty.
    """

    @F.arrow_udf("fingerprint string, likeness double")
    def splice_batch(
        old: pa.Array, insertions: pa.Array, deletions: pa.Array
    ) -> pa.Array:
        new = _update_lanes(old, insertions, deletions)
        return arrays.to_struct_array(
            fingerprint=_to_hex(new), likeness=_estimate_similarity(_from_hex(old), new)
        )

    text = null_to_empty(text)
    prefix = F.substring_index(F.left(text, start), "\n", -1)
    removed = F.substr(text, start + 1, stop - start)
    suffix = F.substring_index(F.substr(text, stop + 1), "\n", 1)
    return splice_batch(
        fingerprints,
        F.concat(prefix, null_to_empty(replacement), suffix),
        F.concat(prefix, removed, suffix),
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' word shingles from their fingerprints.

    The result is exactly 1 for equal fingerprints, and has a standard error of about 0.07 otherwise. Null is treated
    as the fingerprint of empty text.
    """

    @F.arrow_udf("double")
    def estimate(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return _estimate_similarity(_from_hex(left_batch), _from_hex(right_batch))

    return estimate(left, right)


def compare_with_next(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add `fingerprint`, the next document's fingerprint and text as `next_<name>`, and their similarity `near_next`.

    Documents are sorted by ascending id, nulls last, with ties broken by text hash. The last document wraps around to
    the first. Each text is hashed once and shuffled once. Otherwise this behaves like `fingerprint_documents`.
    """
    id_col = column_named(doc_id)
    text_col = null_to_empty(column_named(text))
    order = [F.isnull(id_col), id_col, F.xxhash64(text_col)]
    paired = with_cyclic_lead(
        fingerprint_documents(docs, text),
        order,
        ["fingerprint", text],
        F.octet_length(text_col),
    )
    return paired.withColumn(
        "near_next", estimate_similarity("fingerprint", "next_fingerprint")
    )


def _update_lanes(
    fingerprints: pa.Array, inserted: pa.Array, deleted: pa.Array
) -> np.ndarray:
    return (
        _from_hex(fingerprints)
        + _sum_paragraph_vectors(inserted)
        - _sum_paragraph_vectors(deleted)
    )


def _estimate_similarity(a: np.ndarray, b: np.ndarray) -> pa.Array:
    x, y = (
        lanes[:, EQUALITY_LANES:].astype(np.int32).astype(float) for lanes in (a, b)
    )
    intersection = (x * y).sum(axis=1)
    union = (x * x).sum(axis=1) + (y * y).sum(axis=1) - intersection
    return pa.array(
        np.where(
            (a == b).all(axis=1),
            1.0,
            np.clip(intersection / np.maximum(union, 1), 0, 1),
        )
    )


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            _sum_batch(texts[batch_slice])
            for batch_slice in arrays.text_slices(texts, arrays.BATCH_BYTES)
        ]
    )


def _sum_batch(texts: pa.Array) -> np.ndarray:
    lines, offsets = arrays.flat_lists(
        pc.split_pattern(texts.cast(pa.large_string()), "\n")
    )
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    paragraphs = lines.filter(has_word)
    parents = arrays.parent_indices(offsets)[has_word]
    sums = np.zeros((len(texts), _LANES), np.uint32)
    for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
        batch_slice = slice(start, start + _PARAGRAPHS_PER_BATCH)
        doc_starts = np.flatnonzero(arrays.run_starts(parents[batch_slice]))
        sums[parents[batch_slice][doc_starts]] += np.add.reduceat(
            _paragraph_vectors(paragraphs[batch_slice]), doc_starts, dtype=np.uint32
        )
    return sums


def _paragraph_vectors(paragraphs: pa.Array) -> np.ndarray:
    as_bytes = paragraphs.cast(pa.large_binary()).to_pylist()
    digests = b"".join(
        hashlib.shake_128(paragraph).digest(4 * EQUALITY_LANES)
        for paragraph in as_bytes
    )
    return np.hstack(
        [
            np.frombuffer(digests, "<u4").reshape(-1, EQUALITY_LANES),
            _similarity_lanes(paragraphs),
        ]
    )


def _similarity_lanes(paragraphs: pa.Array) -> np.ndarray:
    """Feature-hash each paragraph's shingles. The shingle ending at each word adds 1 or -1 to one lane."""
    words = arrays.split_words(paragraphs)
    word_hashes = shingle_hashes = arrays.hash_texts(words.distinct)[words.codes]
    for _ in range(_SHINGLE_WORDS - 1):
        prev_hashes = np.roll(shingle_hashes, 1)
        prev_hashes[words.offsets[:-1]] = 0
        shingle_hashes = arrays.extend_hash(
            arrays.extend_hash(0, prev_hashes), word_hashes
        )
    bins = 2 * SIMILARITY_LANES * arrays.parent_indices(words.offsets) + (
        shingle_hashes % (2 * SIMILARITY_LANES)
    ).view(np.int64)
    counts = np.bincount(
        bins, minlength=2 * SIMILARITY_LANES * len(paragraphs)
    ).reshape(-1, 2, SIMILARITY_LANES)
    return (counts[:, 0] - counts[:, 1]).astype(np.uint32)


def _to_hex(lanes: np.ndarray) -> pa.Array:
    digits = np.frombuffer(lanes.astype(">u4").tobytes().hex().encode(), np.uint8)
    return arrays.to_binary_array(digits, np.arange(len(lanes) + 1) * 8 * _LANES).cast(
        pa.string()
    )


def _from_hex(fingerprints: pa.Array) -> np.ndarray:
    digits, offsets = arrays.flat_bytes(
        fingerprints.cast(pa.string()).fill_null("0" * 8 * _LANES)
    )
    if (np.diff(offsets) != 8 * _LANES).any():
        raise ValueError(f"a fingerprint has {8 * _LANES} hexadecimal digits")
    return (
        np.frombuffer(bytes.fromhex(digits.tobytes().decode()), ">u4")
        .reshape(-1, _LANES)
        .astype(np.uint32)
    )
