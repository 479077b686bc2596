"""Split the hot buckets of the Hamming join with lossless filters before generating candidate pairs.

Texts generated from one template all fall within the Hamming radius of each other, but few are similar enough to match.
The members of such buckets are regrouped, and their pairs are pruned by three filters with no false negatives:

- Prefix filter: with shingles sorted rarest first, matching texts share one in their prefixes (Xiao et al., 2008).
- Positional filter: from the first common shingle onwards, each text must have enough shingles left for a match.
- Bitmap filter: the parity bitmaps of two shingle sets differ in no more places than the sets do (Sandes et al., 2020).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.near_duplicates import tiles
from keelson.llm.near_duplicates.shingles import ShingleSets
from keelson.llm.near_duplicates.signatures import MultiIndex, Similarity
from keelson.llm.tables import Store
from keelson.operators.joins import salted_join

# A bucket is hot if more than this many members are outside its main component. Other buckets take linear time.
HOT_BUCKET_THRESHOLD = 64

_PARITY_BITS_PER_SHINGLE = 3


def find_hot_bucket_nodes(
    buckets: DataFrame,
    nodes: DataFrame,
    store: Store,
    threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each distinct `node` that is a non-leader member of a hot bucket."""
    followers = buckets.filter("node != leader").select(
        "key", "node", F.lit(False).alias("is_passive")
    )
    hot_buckets = store(
        tiles.find_unresolved_groups(followers, nodes).filter(
            F.col("size") - F.col("main.count") > threshold
        )
    )
    return (
        salted_join(followers, hot_buckets, ["key"], "node", size="size")
        .select("node")
        .distinct()
    )


def find_hot_bucket_pairs(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    store: Store,
    slice_size: int = tiles.SLICE_SIGNATURES,
) -> DataFrame:
    """Return the pairs of texts from different components that are within the Hamming radius and pass all filters."""
    hash_expr = arrays.apply_text_udf(
        _make_shingle_hasher(similarity), "text", "shingles array<long>, parity binary"
    )
    shingled = store(
        texts.select("node", "n_shingles", hash_expr.alias("of")).select(
            "node", "n_shingles", "of.*"
        )
    )
    members = store(_build_prefix_index(shingled, similarity.percent, store))
    with_parity = store(nodes.join(shingled.select("node", "parity"), "node"))
    member = tiles.build_member_struct("n_shingles", "n_left", "parity", "signature")
    pairs = tiles.find_matching_pairs(
        tiles.build_tile_sides(members, with_parity, member, store, slice_size),
        _make_pair_test(similarity),
    )
    # Deduplicate, since a pair is emitted once for every prefix shingle it shares.
    distinct_pairs = pairs.select(
        "left_block", "right_block", F.inline(F.arrays_zip("lefts", "rights"))
    ).distinct()
    return tiles.group_pairs_by_block(
        distinct_pairs.withColumns(
            {side: F.array(side) for side in ("lefts", "rights")}
        )
    )


def _build_prefix_index(shingled: DataFrame, percent: int, store: Store) -> DataFrame:
    """Return one row per node and prefix shingle (`key`), with `n_left` counting the shingles from that one onwards.

    A row is passive if `n_left` is too small to match a text of equal size, so its node must be the larger of a pair.
    """
    postings = shingled.select("node", "n_shingles", F.explode("shingles").alias("key"))
    shared_shingles = store(
        postings.groupBy("key")
        .agg(F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_holders"), "key")
    with_frequency = salted_join(
        postings, shared_shingles, ["key"], "node", size="n_holders"
    )
    ranked = with_frequency.withColumn(
        "n_left", F.row_number().over(frequency_window).cast("long")
    )
    n_left = F.col("n_left")
    size = F.col("n_shingles")
    is_passive = ((100 + percent) * n_left < 2 * percent * size).alias("is_passive")
    return ranked.filter(100 * n_left >= percent * size).select(
        "key", "node", "n_left", is_passive
    )


def _make_shingle_hasher(similarity: Similarity) -> Callable[[pa.Array], pa.Array]:
    """Return a function that computes each text's shingle hashes and a parity bitmap whose length is a power of two."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, similarity.shingle_words)
        hashes = sets.hashes()[sets.members].view(np.int64)
        text_indices = arrays.parent_indices(sets.offsets)
        n_bits = 1 << np.ceil(
            np.log2(np.maximum(_PARITY_BITS_PER_SHINGLE * sets.sizes, 64))
        ).astype(np.int64)
        bit_offsets = arrays.lengths_to_offsets(n_bits)
        is_odd = (
            np.bincount(
                bit_offsets[text_indices] + hashes % n_bits[text_indices],
                minlength=bit_offsets[-1],
            )
            % 2
            == 1
        )
        parity = arrays.to_binary_array(np.packbits(is_odd), bit_offsets // 8).cast(
            pa.binary()
        )
        return arrays.to_struct_array(
            shingles=arrays.to_list_array(hashes, sets.offsets), parity=parity
        )

    return hash_shingles


def _make_pair_test(similarity: Similarity) -> tiles.PairFilter:
    index = MultiIndex(similarity)
    percent = similarity.percent

    def build_filter(members: pa.Array) -> Callable[..., np.ndarray]:
        sizes, n_left = (
            members.field(name).to_numpy() for name in ("n_shingles", "n_left")
        )
        signatures = index.unpack(members.field("signature"))
        bitmaps = _ParityBitmaps(members.field("parity"))

        def filter_pairs(a: np.ndarray, b: np.ndarray, _keys: np.ndarray) -> np.ndarray:
            total_size = sizes[a] + sizes[b]
            min_overlap = -(-percent * total_size // (100 + percent))
            indices = np.flatnonzero(np.minimum(n_left[a], n_left[b]) >= min_overlap)
            indices = indices[
                bitmaps.differences(a[indices], b[indices])
                <= (total_size - 2 * min_overlap)[indices]
            ]
            return indices[
                index.close_pairs(
                    signatures.take(a[indices], axis=0),
                    signatures.take(b[indices], axis=0),
                )
            ]

        return filter_pairs

    return build_filter


class _ParityBitmaps:
    """Variable-length parity bitmaps. XOR-folding a bitmap is equivalent to computing it at the shorter length."""

    def __init__(self, parities: pa.Array):
        self._parities = parities
        self._n_words = pc.binary_length(parities).to_numpy() // 8
        self._by_length = {}

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a lower bound on the size of the symmetric difference of each pair's shingle sets."""
        counts = np.zeros(len(a), np.int64)
        min_lengths = np.minimum(self._n_words[a], self._n_words[b])
        for n_words in np.unique(min_lengths).tolist():
            indices, (rows, words) = np.flatnonzero(
                min_lengths == n_words
            ), self._folded(n_words)
            diff_bits = words.take(rows[a[indices]], axis=0) ^ words.take(
                rows[b[indices]], axis=0
            )
            counts[indices] = np.bitwise_count(diff_bits).sum(axis=1)
        return counts

    def _folded(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        if n_words not in self._by_length:
            is_long_enough = self._n_words >= n_words
            data, offsets = arrays.flat_bytes(self._parities.filter(is_long_enough))
            words = np.bitwise_xor.reduceat(
                data.view("<u8").reshape(-1, n_words), offsets[:-1] // (8 * n_words)
            )
            self._by_length[n_words] = np.cumsum(is_long_enough) - 1, words
        return self._by_length[n_words]
