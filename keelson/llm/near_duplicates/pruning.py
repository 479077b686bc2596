"""Prune texts that provably have no match in their bucket before generating candidate pairs.

In a large cluster of edited copies, many members have signatures close to all the others but still fall below the
similarity threshold. Rejecting these false positives pairwise would take quadratic time. However, edits introduce
shingles that are unique to a text, and their count gives an upper bound on its similarity to every other text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.near_duplicates.shingles import ShingleSets
from keelson.llm.near_duplicates.signatures import Similarity
from keelson.llm.tables import Store
from keelson.operators.joins import salted_join

_SHARED_SHINGLE_OWNER = -1


def prune_buckets(
    buckets: DataFrame, node_texts: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Drop members that cannot match, and make the member with the fewest unique shingles each bucket's leader.

    Pruning uses an upper bound on Jaccard similarity. A text's intersection with any other member contains at most
    its non-unique shingles, while their union is at least as large as its unique shingles plus the bucket's smallest
    shingle set.
    """
    counts = node_texts.select("node", "n_shingles").join(
        _count_unique_shingles(node_texts, similarity), "node", "left"
    )
    members = store(
        buckets.select("key", "node").join(counts.fillna({"n_own": 0}), "node")
    )
    leader = F.min(F.struct("n_own", "node"))["node"].alias("leader")
    bucket_stats = members.groupBy("key").agg(
        leader, F.min("n_shingles").alias("smallest"), F.count("*").alias("size")
    )
    max_overlap = F.col("n_shingles") - F.col("n_own")
    min_union = F.greatest("n_shingles", F.col("smallest") + F.col("n_own"))
    members_with_stats = salted_join(
        members, bucket_stats, ["key"], "node", size="size"
    )
    is_candidate = (100 * max_overlap >= similarity.percent * min_union) | (
        F.col("node") == F.col("leader")
    )
    return store(
        members_with_stats.filter(is_candidate).select("key", "node", "leader")
    )


def _count_unique_shingles(node_texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Count the shingles unique to each node as `n_own`. Hash collisions can only lower the count."""

    def emit_shingle_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.text_slices(batch["text"], arrays.BATCH_BYTES):
                shingle_sets = ShingleSets(
                    batch["text"][chunk], similarity.shingle_words
                )
                owners = np.empty(shingle_sets.n_distinct, np.int64)
                owners[shingle_sets.members] = np.repeat(
                    batch["node"][chunk].to_numpy(), shingle_sets.sizes
                )
                owners[np.bincount(shingle_sets.members) > 1] = _SHARED_SHINGLE_OWNER
                yield pa.record_batch(
                    {"shingle": shingle_sets.hashes().view(np.int64), "node": owners}
                )

    shingles = node_texts.select("node", "text").mapInArrow(
        emit_shingle_owners, "shingle long, node long"
    )
    owners = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("other")
    )
    return (
        owners.filter("node = other").groupBy("node").agg(F.count("*").alias("n_own"))
    )
