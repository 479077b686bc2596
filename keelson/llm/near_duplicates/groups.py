"""Group near-duplicates by finding the connected components of texts with similar shingle sets.

Exact duplicates are merged first, so each node is a distinct text. A Hamming join on the signatures generates candidate
pairs, and every edge is verified on the full shingle sets. Only texts with a candidate are kept for verification, in
blocks of related texts, so a text is shuffled once per block in which it has candidates rather than once per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.arrays import apply_text_udf
from keelson.llm.near_duplicates.components import find_connected_components
from keelson.llm.near_duplicates.crowds import (
    HOT_BUCKET_THRESHOLD,
    find_hot_bucket_nodes,
    find_hot_bucket_pairs,
)
from keelson.llm.near_duplicates.hamming_join import (
    find_leader_pairs,
    find_remaining_pairs,
    find_shared_buckets,
)
from keelson.llm.near_duplicates.pruning import prune_buckets
from keelson.llm.near_duplicates.shingles import ShingleSets
from keelson.llm.near_duplicates.signatures import MultiIndex, Similarity
from keelson.llm.near_duplicates.tiles import SLICE_SIGNATURES
from keelson.llm.tables import Store, stored, working_tables
from keelson.llm.text import WORD_PATTERN, digest, null_to_empty
from keelson.operators.joins import salted_join

# Maximum shingles per block, unless it holds a single text. Each text counts as at least `_MIN_SHINGLES`.
BLOCK_SHINGLES = 1 << 18
_MIN_SHINGLES = 512


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
    slice_signatures: int = SLICE_SIGNATURES,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's smallest id) and `kept` (it has that id).

    Texts without words, including nulls, never match. Texts are compared in full. Null ids sort last, duplicate rows
    get the same result, and empty input gives an empty result. Other columns are ignored.
    The last three arguments only tune performance and do not affect the result.
    """
    with working_tables(docs.sparkSession) as store:
        texts = _select_texts(docs, doc_id, text)
        sketches = store(_compute_sketches(texts, similarity))
        nodes = _cluster_nodes(
            texts, sketches, similarity, store, block_shingles, slice_signatures, crowd
        )
        roots = nodes.filter("node = component").select(
            "component", F.col("first_doc").alias("root_doc")
        )
        root_lookup = store(
            salted_join(nodes, roots, ["component"], "node").select(
                "digest", "n_copies", "root_doc"
            )
        )
        rows = salted_join(
            sketches.drop("signature"), root_lookup, ["digest"], "row", size="n_copies"
        )
        component_id = F.when(F.col("n_shingles") > 0, F.col("root_doc")).otherwise(
            F.col("doc_id")
        )
        is_kept = component_id.eqNullSafe(F.col("doc_id"))
        return stored(
            rows.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns regardless of name.

    Exactly one row is kept per group, even with null ids or duplicate rows. Rows without words are all kept.
    """
    with working_tables(docs.sparkSession) as store:
        texts = _select_texts(docs, doc_id, text)
        nodes = _cluster_nodes(
            texts, _compute_sketches(texts, similarity), similarity, store
        )
        root_keys = stored(
            nodes.filter("node = component").select(
                _first_copy_join_key("first_doc", "digest")
            )
        )
    has_words = null_to_empty(text).rlike(WORD_PATTERN)
    keyed = docs.filter(has_words).select(
        _first_copy_join_key(doc_id, digest(null_to_empty(text))),
        F.struct("*").alias("document"),
    )
    return (
        _deduplicate_rows(keyed.join(root_keys, "identity"))
        .select("document.*")
        .union(docs.filter(~has_words))
    )


def _select_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(doc_id, null_to_empty(text), digest(null_to_empty(text))).toDF(
        "doc_id", "text", "digest"
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sketch = apply_text_udf(
        similarity.sketch, "text", "n_shingles long, signature binary"
    )
    sketches = texts.select("doc_id", "digest", sketch.alias("sketch"))
    return sketches.select(
        "doc_id", "digest", "sketch.*", F.monotonically_increasing_id().alias("row")
    )


def _first_copy_join_key(doc_id: str, text_digest: Column | str) -> Column:
    """Build a join key that matches only a text's first copy, so that its duplicates do not create a hot key."""
    return F.named_struct(F.lit("doc_id"), doc_id, F.lit("digest"), text_digest).alias(
        "identity"
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return df.withColumn("repeat", row_number).filter("repeat = 1")


def _cluster_nodes(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    store: Store,
    block_shingles: int = BLOCK_SHINGLES,
    slice_size: int = SLICE_SIGNATURES,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return one row per distinct text. Node ids follow `first_doc` order; `component` is the group's smallest node."""
    distinct_texts = sketches.groupBy("digest", "n_shingles", "signature").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("n_copies")
    )
    ordered = distinct_texts.orderBy(F.asc_nulls_last("first_doc"), "digest")
    nodes = store(ordered.withColumn("node", F.monotonically_increasing_id()))
    index = MultiIndex(similarity)
    buckets = find_shared_buckets(nodes.filter("n_shingles > 0"), index, store)
    colliding_nodes = nodes.join(buckets.select("node").distinct(), "node")
    node_keys = colliding_nodes.select(
        _first_copy_join_key("first_doc", "digest"), "node", "n_shingles"
    )
    matched_texts = texts.select(_first_copy_join_key("doc_id", "digest"), "text").join(
        node_keys, "identity"
    )
    node_texts = store(
        _deduplicate_rows(matched_texts).select("node", "n_shingles", "text")
    )
    buckets = prune_buckets(buckets, node_texts, similarity, store)
    candidates = store(_assign_blocks(nodes, buckets, block_shingles))

    leader_edges = _confirm(
        store(find_leader_pairs(buckets, candidates, index)), node_texts, similarity
    )
    components = find_connected_components(leader_edges, store)
    candidates = store(_with_component(candidates, components))
    hot_nodes = store(find_hot_bucket_nodes(buckets, candidates, store, crowd))
    pairs = find_remaining_pairs(
        buckets, candidates, index, store, slice_size, hot_nodes
    )
    if not hot_nodes.isEmpty():
        hot_texts = node_texts.join(hot_nodes, "node")
        pairs = pairs.union(
            find_hot_bucket_pairs(hot_texts, candidates, similarity, store, slice_size)
        )
    components = find_connected_components(
        components.unionByName(_confirm(store(pairs), node_texts, similarity)), store
    )
    return store(_with_component(nodes.drop("signature"), components))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return (
        nodes.join(components, "node", "left")
        .withColumn("component", F.coalesce("other", "node"))
        .drop("other")
    )


def _assign_blocks(
    nodes: DataFrame, buckets: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each node in a shared bucket to a `block` of similarly sized texts that mostly have the same leader."""
    anchors = buckets.groupBy("node").agg(F.min("leader").alias("anchor"))
    size_class = F.pow(
        2, F.ceil(F.log2(F.greatest("n_shingles", F.lit(_MIN_SHINGLES))))
    )
    texts_per_block = F.ceil(block_shingles / size_class)
    ordered = nodes.join(anchors, "node").orderBy(size_class, "anchor", "node")
    indexed = ordered.withColumn("place", F.monotonically_increasing_id())
    return indexed.withColumn(
        "block",
        F.xxhash64(size_class, F.col("place") - F.col("place") % texts_per_block),
    )


def _confirm(
    pairs: DataFrame, node_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify candidate pairs on the full shingle sets and return a spanning forest of the matches per block pair."""

    def find_spanning_edges(pair_batches: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        nodes = members["node"].to_numpy()
        sets = ShingleSets(
            members["text"].cast(pa.large_string()).combine_chunks(),
            similarity.shingle_words,
        )
        sides = [
            np.searchsorted(nodes, pair_batches[side].combine_chunks().flatten())
            for side in ("lefts", "rights")
        ]
        roots = nodes[sets.connect(*sides, similarity.percent)]
        return pa.table({"node": nodes[roots < nodes], "other": roots[roots < nodes]})

    block_keys = ["left_block", "right_block"]
    block_nodes = pairs.select(
        *block_keys, F.explode(F.array_union("lefts", "rights")).alias("node")
    )
    members = salted_join(block_nodes, node_texts, ["node"], F.struct(*block_keys))
    # Re-alias the columns to avoid ambiguous references, since both sides of the cogroup derive from one DataFrame.
    members = members.select(*[F.col(name).alias(name) for name in members.columns])
    cogrouped = pairs.groupBy(*block_keys).cogroup(members.groupBy(*block_keys))
    return cogrouped.applyInArrow(find_spanning_edges, "node long, other long")
