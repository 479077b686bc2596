"""Pairwise comparison within groups of texts, split into bounded tiles that can be spread over any number of tasks.

A pair is skipped if its members are in the same component or are both passive, meaning the caller already knows they
need no comparison with each other. Pairs that pass the filter are returned as one row per pair of text blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.tables import Store
from keelson.operators.joins import salted_join

SLICE_SIGNATURES = 2_048

# Takes the members of a batch of tiles and returns a function (left indices, right indices, keys) -> match indices.
PairFilter = Callable[
    [pa.Array], Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
]

_PAIR_BATCH_SIZE = _MEMBERS_AT_ONCE = 1 << 14
_PAIRS_SCHEMA = (
    "left_block long, right_block long, lefts array<long>, rights array<long>"
)
_PASSIVE = -1


def find_unresolved_groups(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the `size` and largest subgroup (`main`) of each `key` that still has pairs to compare.

    A subgroup (`party`) needs no internal comparisons: it is either one component or the set of passive members.
    `members` must have `key` and `node`, `nodes` must have `node` and `component`, and one must have `is_passive`.
    """
    subgroups = F.array_compact(
        F.array("component", F.when(F.col("is_passive"), _PASSIVE))
    )
    exploded = members.join(nodes, "node").select("key", F.posexplode(subgroups))
    counts = F.count("*").alias("count"), F.count_if(F.col("pos") == 0).alias("size")
    subgroup_counts = exploded.groupBy("key", F.col("col").alias("party")).agg(*counts)
    main = F.max(F.struct("count", "party")).alias("main")
    return (
        subgroup_counts.groupBy("key")
        .agg(F.sum("size").alias("size"), main)
        .filter("main.count < size")
    )


def build_tile_sides(
    members: DataFrame, nodes: DataFrame, member: Column, store: Store, slice_size: int
) -> DataFrame:
    """Hash-partition each unresolved group into slices and build one tile per pair of slices.

    If a group is large or its main subgroup is the majority, that subgroup gets separate slices, which are not
    compared with each other.
    """
    groups = store(find_unresolved_groups(members, nodes))
    subgroup = F.when(
        (F.col("main.party") == _PASSIVE) & F.col("is_passive"), _PASSIVE
    ).otherwise(F.col("component"))
    in_main = subgroup == F.col("main.party")
    main_size = F.col("main.count")
    isolate_main = (F.col("size") > slice_size) | (2 * main_size > F.col("size"))
    in_main = isolate_main & in_main
    main_size = F.when(isolate_main, main_size).otherwise(0)
    n_main = F.ceil(main_size / slice_size)
    n_rest = F.ceil((F.col("size") - main_size) / slice_size)
    node_hash = F.xxhash64("node")
    slice_id = F.when(in_main, n_rest + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_rest)
    )
    paired_slice_ids = F.sequence(
        F.lit(0), F.when(in_main, n_rest).otherwise(n_rest + n_main) - 1
    )
    joined = salted_join(members, groups, ["key"], "node", size="size").join(
        nodes, "node"
    )
    sliced = joined.select(
        "key", member, slice_id.alias("own"), F.explode(paired_slice_ids).alias("other")
    )
    return sliced.selectExpr(
        "key",
        "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
        "own <= other AS is_left",
        "own = other AS within",
        "member",
    )


def build_member_struct(*fields: str, component: str = "component") -> Column:
    """Build a node's `member` struct from the columns tiling requires plus the `fields` used by the pair filter."""
    return F.struct(
        "node", "block", F.col(component).alias("component"), "is_passive", *fields
    ).alias("member")


def find_matching_pairs(sides: DataFrame, pair_filter: PairFilter) -> DataFrame:
    """Compare each tile's left members with its right members, or with each other if the tile is `within` one slice."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                batch[side].value_lengths().to_numpy() for side in ("lefts", "rights")
            )
            for chunk in arrays.bounded_slices(sizes, _MEMBERS_AT_ONCE):
                yield from _compare_tiles(batch[chunk], pair_filter)

    lefts, rights = (
        F.collect_list(F.when(F.col("is_left") == side, F.col("member")))
        for side in (True, False)
    )
    tiles = sides.repartition("key", "tile").groupBy("key", "tile", "within")
    return tiles.agg(lefts.alias("lefts"), rights.alias("rights")).mapInArrow(
        compare_batches, _PAIRS_SCHEMA
    )


def group_pairs_by_block(pairs: DataFrame) -> DataFrame:
    """Aggregate the pair lists into one row per (`left_block`, `right_block`)."""
    grouped = pairs.groupBy("left_block", "right_block").agg(
        F.collect_list(F.struct("lefts", "rights")).alias("parts")
    )
    return grouped.withColumns(
        {side: F.flatten(f"parts.{side}") for side in ("lefts", "rights")}
    ).drop("parts")


def _compare_tiles(
    tiles: pa.RecordBatch, pair_filter: PairFilter
) -> Iterator[pa.RecordBatch]:
    (lefts, left_offsets), (rights, right_offsets) = map(
        arrays.flat_lists, (tiles["lefts"], tiles["rights"])
    )
    members = pa.concat_arrays([lefts, rights])
    node, block, component = (
        members.field(name).to_numpy() for name in ("node", "block", "component")
    )
    is_passive = members.field("is_passive").to_numpy(zero_copy_only=False)
    filter_pairs = pair_filter(members)
    keys = tiles["key"].to_numpy()
    tile = arrays.parent_indices(left_offsets)
    left_indices = np.arange(len(lefts))
    is_self_join = tiles["within"].to_numpy(zero_copy_only=False)[tile]
    starts = np.where(is_self_join, left_indices + 1, len(lefts) + right_offsets[tile])
    n_pairs = (
        np.where(
            is_self_join, left_offsets[tile + 1], len(lefts) + right_offsets[tile + 1]
        )
        - starts
    )
    for chunk in arrays.bounded_slices(n_pairs, _PAIR_BATCH_SIZE):
        a = np.repeat(left_indices[chunk], n_pairs[chunk])
        b = arrays.concat_ranges(starts[chunk], n_pairs[chunk])
        is_candidate = (component[a] != component[b]) & ~(is_passive[a] & is_passive[b])
        a, b = a[is_candidate], b[is_candidate]
        if len(matches := filter_pairs(a, b, keys[tile[a]])):
            yield _build_pair_batch(a[matches], b[matches], node, block)


def _build_pair_batch(
    a: np.ndarray, b: np.ndarray, node: np.ndarray, block: np.ndarray
) -> pa.RecordBatch:
    a, b = np.where(
        (block[a] < block[b]) | ((block[a] == block[b]) & (node[a] < node[b])),
        (a, b),
        (b, a),
    )
    group_ids, unique_indices = arrays.rank_rows(
        np.unique(block[side], return_inverse=True)[1] for side in (a, b)
    )
    order = np.argsort(group_ids)
    offsets = arrays.lengths_to_offsets(np.bincount(group_ids))
    return pa.record_batch(
        {
            "left_block": block[a[unique_indices]],
            "right_block": block[b[unique_indices]],
            "lefts": arrays.to_list_array(node[a[order]], offsets),
            "rights": arrays.to_list_array(node[b[order]], offsets),
        }
    )
