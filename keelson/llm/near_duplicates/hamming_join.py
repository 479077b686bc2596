"""Multi-index Hamming join: find pairs of signatures within a given Hamming radius.

Signatures that share a key form a bucket. A cluster of duplicates would fill its buckets with redundant pairs, so the
join runs in two passes. `find_leader_pairs` compares each member with its bucket leader, which connects such a cluster
in linear time. `find_remaining_pairs` then finds every close pair that is still unconnected, so no match is missed.

Both passes split buckets into bounded tiles and return one row per pair of text blocks that has matches.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.near_duplicates import tiles
from keelson.llm.near_duplicates.signatures import MultiIndex
from keelson.llm.tables import Store
from keelson.operators.joins import salted_join

_KEYING_BATCH_SIZE = 2_048


def find_shared_buckets(nodes: DataFrame, index: MultiIndex, store: Store) -> DataFrame:
    """Return `key`, `node` and `leader` (the bucket's minimum node) for each index key shared by multiple nodes."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch.slice(start, _KEYING_BATCH_SIZE)
                for start in range(0, len(batch), _KEYING_BATCH_SIZE)
            ):
                keys = index.keys(index.unpack(rows["signature"]))
                yield pa.record_batch(
                    {
                        "key": keys.ravel(),
                        "node": np.repeat(rows["node"].to_numpy(), keys.shape[1]),
                    }
                )

    keyed = nodes.select("node", "signature").mapInArrow(
        generate_keys, "key long, node long"
    )
    buckets = (
        keyed.groupBy("key")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return store(
        salted_join(keyed, store(buckets), ["key"], "node", size="size").drop("size")
    )


def find_leader_pairs(
    buckets: DataFrame, nodes: DataFrame, index: MultiIndex
) -> DataFrame:
    """Find each bucket's leader-member pairs within the radius. `nodes` must have `node`, `block` and `signature`."""
    member = tiles.build_member_struct("signature", component="node")
    members = nodes.withColumn("is_passive", F.lit(False)).select("node", member)
    followers = (
        buckets.filter("node != leader")
        .select("node", "leader")
        .distinct()
        .join(members, "node")
    )
    tiled = followers.select(
        F.col("leader").alias("key"), F.col("member.block").alias("tile"), "member"
    )
    leaders = (
        tiled.select("key", "tile")
        .distinct()
        .join(members.withColumnRenamed("node", "key"), "key")
    )
    sides = leaders.withColumn("is_left", F.lit(True)).unionByName(
        tiled.withColumn("is_left", F.lit(False))
    )
    return tiles.group_pairs_by_block(
        tiles.find_matching_pairs(
            sides.withColumn("within", F.lit(False)), _make_hamming_filter(index, False)
        )
    )


def find_remaining_pairs(
    buckets: DataFrame,
    nodes: DataFrame,
    index: MultiIndex,
    store: Store,
    slice_signatures: int = tiles.SLICE_SIGNATURES,
    passive_nodes: DataFrame | None = None,
) -> DataFrame:
    """Find the remaining distinct close pairs that differ in `component`, skipping pairs of two `passive_nodes`."""
    followers = buckets.filter("node != leader").select("key", "node")
    flags = (nodes.limit(0) if passive_nodes is None else passive_nodes).select(
        "node", F.lit(True).alias("is_passive")
    )
    flagged = nodes.join(flags, "node", "left").fillna({"is_passive": False})
    sides = tiles.build_tile_sides(
        followers,
        flagged,
        tiles.build_member_struct("signature"),
        store,
        slice_signatures,
    )
    return tiles.group_pairs_by_block(
        tiles.find_matching_pairs(sides, _make_hamming_filter(index, True))
    )


def _make_hamming_filter(index: MultiIndex, first_key_only: bool) -> tiles.PairFilter:
    def bind_members(members: pa.Array) -> Callable[..., np.ndarray]:
        signatures = index.unpack(members.field("signature"))

        def filter_pairs(a: np.ndarray, b: np.ndarray, keys: np.ndarray) -> np.ndarray:
            join_keys = keys if first_key_only else None
            return index.close_pairs(
                signatures.take(a, axis=0), signatures.take(b, axis=0), join_keys
            )

        return filter_pairs

    return bind_members
