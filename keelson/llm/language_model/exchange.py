"""Multi-hop shuffle that routes trigrams from text blocks to model shards and returns the responses.

The numbers of blocks and shards both grow with the corpus, so an all-to-all exchange would produce ever more, ever
smaller messages. Each sender is therefore limited to `fan_out` recipients. With more shards than that, messages go to
shard groups first. There, a relay merges a size-bounded bundle of messages, forwards it as a block would, and later
splits the responses among the original senders. All operations are vectorised over whole messages.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from keelson.llm import arrays
from keelson.llm.language_model import shards
from keelson.llm.language_model.layout import Layout, RoutedTrigrams
from keelson.llm.language_model.trie import Trie
from keelson.llm.tables import Store

# `shard` is the recipient (a shard or shard group). `block` is the sender (a text block or relay).
MESSAGE_COLUMNS = "block long, shard long, message binary"

_BUNDLE_BYTES = 4 << 20


def group_sizes(n_shards: int, fan_out: int) -> list[int]:
    """Return the number of shards per recipient at each hop, using the fewest hops with a balanced fan-out."""
    n_hops = next(n for n in count(1) if fan_out**n >= n_shards)
    branching_factor = next(n for n in count(1) if n**n_hops >= n_shards)
    return [branching_factor**power for power in reversed(range(n_hops))]


def build_message_batch(
    sender: int, routed: RoutedTrigrams, *value_columns: np.ndarray
) -> pa.RecordBatch:
    """Encode one sender's routed trigrams and optional value columns as a batch of messages."""
    messages = pa.array(shards.encode_messages(routed, *value_columns), pa.binary())
    return pa.record_batch(
        {
            "block": np.full(len(messages), sender),
            "shard": routed.shards,
            "message": messages,
        }
    )


def shuffle_counts(
    messages: DataFrame, layout: "Broadcast[Layout]", remaining_hops: list[int]
) -> DataFrame:
    """Reroute trigram counts until each message targets a single shard, summing counts per trigram at each hop."""
    if not remaining_hops:
        return messages

    def forward_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _bundle_messages(batches):
            trigram_counts, _ = shards.decode_messages(bundle["message"].to_pylist())
            routed = layout.value.route(trigram_counts[:3], remaining_hops[0])
            yield build_message_batch(
                0, routed, np.bincount(routed.ranks, trigram_counts[3]).astype(np.int64)
            )

    return shuffle_counts(
        _partition_by_recipient(messages).mapInArrow(forward_counts, MESSAGE_COLUMNS),
        layout,
        remaining_hops[1:],
    )


def fetch_responses(
    requests: DataFrame,
    layout: "Broadcast[Layout]",
    trie_dir: str,
    remaining_hops: list[int],
    store: Store,
) -> DataFrame:
    """Look up each request's trigrams in the tries and return a response row with the same sender and recipient."""

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shard, trie = None, None
        for bundle in _bundle_messages(batches):
            if (shard := bundle["shard"][0].as_py()) != open_shard:
                open_shard = shard
                trie = Trie(trie_path(trie_dir, shard))
            yield bundle.set_column(
                2,
                "message",
                pa.array(shards.lookup_trigrams(trie, bundle["message"].to_pylist())),
            )

    def assign_relays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for relay_id, bundle in enumerate(
            _bundle_messages(batches), TaskContext.get().partitionId() << 32
        ):
            yield bundle.append_column(
                "relay", pa.array(np.full(len(bundle), relay_id))
            )

    def merge_requests(bundle: pa.Table) -> tuple[RoutedTrigrams, np.ndarray]:
        trigrams, end_offsets = shards.decode_messages(bundle["message"].to_pylist())
        return layout.value.route(trigrams, remaining_hops[0]), end_offsets

    def forward_requests(bundle: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build_message_batch(bundle["relay"][0].as_py(), merge_requests(bundle)[0])]
        )

    def split_responses(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        routed, end_offsets = merge_requests(bundle)
        codes = shards.decode_responses(
            responses.sort_by("shard")["message"].to_pylist()
        ).take(routed.ranks, axis=1)
        return bundle.select(["block", "shard"]).append_column(
            "message", pa.array(shards.encode_responses(codes, end_offsets))
        )

    if not remaining_hops:
        return _partition_by_recipient(requests).mapInArrow(
            handle_requests, MESSAGE_COLUMNS
        )
    # Bundles depend on arrival order, so materialise them: requests and responses must use the same ones after a retry.
    relays = store(
        _partition_by_recipient(requests).mapInArrow(
            assign_relays, f"{MESSAGE_COLUMNS}, relay long"
        )
    ).groupBy("relay")
    responses = fetch_responses(
        relays.applyInArrow(forward_requests, MESSAGE_COLUMNS),
        layout,
        trie_dir,
        remaining_hops[1:],
        store,
    )
    return relays.cogroup(responses.groupBy("block")).applyInArrow(
        split_responses, MESSAGE_COLUMNS
    )


def trie_path(trie_dir: str, shard: int) -> str:
    return f"{trie_dir}/{shard}.trie"


def _partition_by_recipient(messages: DataFrame) -> DataFrame:
    """Rebalance and sort by recipient. Any task can serve any recipient, so Spark may split skewed partitions."""
    return messages.hint("rebalance", "shard").sortWithinPartitions("shard")


def _bundle_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded bundles of consecutive messages with the same recipient."""
    for batch in batches:
        for run in arrays.run_slices(batch["shard"].to_numpy()):
            yield from (
                batch[run][chunk]
                for chunk in arrays.text_slices(batch["message"][run], _BUNDLE_BYTES)
            )
