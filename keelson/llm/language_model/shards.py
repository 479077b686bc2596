"""Executor-side logic: serialising a block's trigrams for each shard, building a shard's trie, and scoring texts.

Each n-gram order is interpolated with the next lower order:

    P(word | context) = (count(context, word) + prior * P(word | shorter context)) / (count(context) + prior)

In Witten-Bell smoothing the prior is the number of distinct words that follow the context. Here it is estimated from
the context's count using Heaps' law, so a context that is split across shards only needs its total count.
A trie node stores the n-gram's discounted probability and, if it is also a context, its backoff weight.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from keelson.llm import arrays
from keelson.llm.language_model.layout import Layout, RoutedTrigrams
from keelson.llm.language_model.packing import pack, unpack
from keelson.llm.language_model.trie import TrieLevel, Trie

_MERGE_THRESHOLD_GRAMS = 1 << 21
# Small enough for each batch of lookups to fit in the CPU cache.
_GRAMS_PER_SEARCH = 1 << 14


def encode_messages(
    routed: RoutedTrigrams, *extra_columns: np.ndarray
) -> Iterator[bytes]:
    """Yield one message per shard with its trigrams and any extra columns. The sorted first words are delta-encoded."""
    for start, stop in zip(routed.offsets, routed.offsets[1:]):
        first_ids, *other_columns = (
            column[start:stop] for column in (*routed.grams, *extra_columns)
        )
        yield pack([np.diff(first_ids, prepend=0), *other_columns])


def _decode_message(message: bytes) -> np.ndarray:
    columns = unpack(message)
    np.cumsum(columns[0], out=columns[0])
    return columns


def decode_messages(messages: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode the messages and return their concatenated columns and the end offset of each message."""
    parts = [_decode_message(message) for message in messages]
    return np.hstack(parts), np.cumsum([part.shape[1] for part in parts])


def encode_responses(codes: np.ndarray, end_offsets: np.ndarray) -> list[bytes]:
    """Split the codes for a batch of messages into one encoded response per message."""
    return [pack(part) for part in np.hsplit(codes, end_offsets[:-1])]


def decode_responses(responses: Iterable[bytes]) -> np.ndarray:
    return np.hstack([unpack(response).astype(np.uint8) for response in responses])


def build_trie_levels(
    layout: Layout, shard: int, messages: Iterable[bytes]
) -> list[TrieLevel]:
    """Build a shard's unigram, bigram and trigram levels from its trigram count messages."""
    hot_pairs = layout.hot_pairs_in(shard)
    w1, w2, w3, counts = _aggregate_counts(
        np.vstack([hot_pairs, hot_pairs[2]]), map(_decode_message, messages)
    )
    is_new_word = arrays.run_starts(w1)
    is_new_bigram = is_new_word | arrays.run_starts(w2)
    bigrams = np.flatnonzero(is_new_bigram)
    trigrams = np.flatnonzero(w3)

    local_counts = arrays.list_sums(counts, np.append(bigrams, len(counts)))
    bigram_counts = np.maximum(
        local_counts, layout.hot_counts_of(w1[bigrams], w2[bigrams])
    )
    words = w1[is_new_word]
    bigram_parents = np.cumsum(is_new_word)[bigrams] - 1
    trigram_parents = np.cumsum(is_new_bigram)[trigrams] - 1
    word_totals, _ = _smooth_context_counts(layout, layout.counts_of(words))
    bigram_totals, backoffs = _smooth_context_counts(
        layout, np.where(w2[bigrams] == layout.end_id, 0, bigram_counts)
    )
    bigram_values = np.column_stack(
        [bigram_counts / word_totals[bigram_parents], backoffs]
    )
    return [
        TrieLevel(np.zeros_like(words), words, np.zeros((len(words), 0), np.uint8)),
        TrieLevel(bigram_parents, w2[bigrams], layout.quantise(bigram_values)),
        TrieLevel(
            trigram_parents,
            w3[trigrams],
            layout.quantise(counts[trigrams] / bigram_totals[trigram_parents])[:, None],
        ),
    ]


def _smooth_context_counts(
    layout: Layout, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context counts with the prior added, and the corresponding backoff weights."""
    prior = layout.prior(counts)
    return counts + prior, prior / (counts + prior)


def _aggregate_counts(initial: np.ndarray, parts: Iterable[np.ndarray]) -> np.ndarray:
    """Sort trigrams and sum their counts, merging incrementally so that duplicates do not accumulate in memory."""
    buffer, n_pending = [initial], 0
    for part in parts:
        buffer.append(part)
        n_pending += part.shape[1]
        if n_pending > max(_MERGE_THRESHOLD_GRAMS, buffer[0].shape[1]):
            buffer, n_pending = [_merge_counts(buffer)], 0
    return _merge_counts(buffer)


def _merge_counts(parts: list[np.ndarray]) -> np.ndarray:
    trigram_counts = np.hstack(parts)
    parts.clear()
    ranks, unique_indices = arrays.rank_rows(trigram_counts[:3])
    merged = trigram_counts.take(unique_indices, axis=1)
    merged[3] = np.bincount(ranks, trigram_counts[3])
    return merged


def lookup_trigrams(trie: Trie, requests: Iterable[bytes]) -> list[bytes]:
    """Look up three quantised values per trigram: its prefix's probability and backoff weight, and its own probability.

    The requests are sorted and deduplicated together so that they share most lookups.
    """
    grams, end_offsets = decode_messages(requests)
    ranks, unique_indices = arrays.rank_rows(grams)
    chunks = np.array_split(
        unique_indices, len(unique_indices) // _GRAMS_PER_SEARCH + 1
    )
    codes = np.hstack(
        [list(trie.values_along(grams.take(chunk, axis=1))) for chunk in chunks]
    )
    return encode_responses(codes.take(ranks, axis=1), end_offsets)


def score_block_texts(
    layout: Layout, grams: np.ndarray, lengths: np.ndarray, codes: np.ndarray
) -> dict[str, np.ndarray]:
    """Score a block's texts from the quantised values looked up for each of its trigrams."""
    counts = layout.counts_of(grams[1])
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    unigram_probs = (counts + 1) / (layout.n_tokens + layout.n_words + 1)
    bigram_probs = (
        layout.dequantise(codes[0])
        + _smooth_context_counts(layout, np.roll(counts, 1))[1] * unigram_probs
    )
    # Shift by one, since the trigram that ends in a token was looked up for the previous token.
    backoffs, discounted_probs = layout.dequantise(np.roll(codes[1:], 1, axis=1))
    trigram_probs = (
        discounted_probs + np.where(backoffs > 0, backoffs, 1.0) * bigram_probs
    )
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
        "score": np.add.reduceat(np.log10(np.minimum(trigram_probs, 1.0)), starts),
    }
