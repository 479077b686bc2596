"""Model metadata needed by every task: smoothing, word counts and the trigram-to-shard mapping."""

import json
from dataclasses import dataclass, fields
from typing import NamedTuple

import numpy as np

from keelson.llm import arrays

_MAX_CODE = 255


class RoutedTrigrams(NamedTuple):
    """A block's distinct trigrams (`grams`), sorted by shard. `ranks` maps each input trigram to its index in `grams`.

    `shards[i]` holds the trigrams from `offsets[i]` up to, but excluding, `offsets[i + 1]`.
    """

    shards: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray
    ranks: np.ndarray


@dataclass(frozen=True)
class Layout:
    """Model metadata and sharding scheme.

    The size is bounded: word counts are non-increasing by id and run-length encoded in fewer than sqrt(2 * n_tokens)
    runs, and the number of hot pairs is capped.

    Trigrams are hash-partitioned by their first two words. A hot pair's trigrams are salted by their last word across
    several shards, one per `hot_count` occurrences of the pair.
    """

    smoothing: float
    n_tokens: int
    n_words: int
    end_id: int
    step_ids: np.ndarray
    step_counts: np.ndarray
    n_shards: int
    hot_count: int
    hot_firsts: np.ndarray
    hot_seconds: np.ndarray
    hot_counts: np.ndarray

    def to_json(self) -> str:
        return json.dumps(
            {
                field.name: np.asarray(getattr(self, field.name)).tolist()
                for field in fields(self)
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        items = json.loads(text).items()
        return cls(
            **{
                name: np.array(value, np.int64) if isinstance(value, list) else value
                for name, value in items
            }
        )

    def counts_of(self, word_ids: np.ndarray) -> np.ndarray:
        return np.append(0, self.step_counts)[
            np.searchsorted(self.step_ids, word_ids, "right")
        ]

    def prior(self, context_counts: np.ndarray | int) -> np.ndarray:
        """Return the pseudo-count given to the next lower-order context."""
        return self.smoothing * np.cbrt(np.maximum(context_counts, 1)) ** 2

    def quantise(self, probabilities: np.ndarray) -> np.ndarray:
        """Quantise to one-byte codes on a log scale from the minimum possible probability to 1. Code 0 represents 0."""
        return (_MAX_CODE + np.rint(np.log10(probabilities) / self.log_step)).astype(
            np.uint8
        )

    def dequantise(self, codes: np.ndarray) -> np.ndarray:
        return np.append(0.0, 10 ** (self.log_step * np.arange(1 - _MAX_CODE, 1)))[
            codes
        ]

    @property
    def log_step(self) -> float:
        return float(np.log10(self.n_tokens + 1 + self.prior(self.n_tokens))) / (
            _MAX_CODE - 1
        )

    def hot_counts_of(
        self, first_ids: np.ndarray, second_ids: np.ndarray
    ) -> np.ndarray:
        """Return each pair's count in the whole training corpus, or 0 if the pair is not hot."""
        radix = (
            int(max(self.hot_firsts.max(initial=0), self.hot_seconds.max(initial=0)))
            + 1
        )
        counts = np.zeros(len(first_ids), np.int64)
        in_range = np.flatnonzero(np.maximum(first_ids, second_ids) < radix)
        indices = arrays.find_sorted(
            self.hot_firsts * radix + self.hot_seconds,
            first_ids[in_range] * radix + second_ids[in_range],
        )
        counts[in_range] = np.append(self.hot_counts, 0)[indices]
        return counts

    def hot_pairs_in(self, shard: int) -> np.ndarray:
        """Return the hot pairs that may be routed to `shard`, as trigrams ending in 0."""
        in_shard = (
            shard - self._home(self.hot_firsts, self.hot_seconds)
        ) % self.n_shards < self._spread(self.hot_counts)
        return np.stack(
            [self.hot_firsts, self.hot_seconds, np.zeros_like(self.hot_counts)]
        )[:, in_shard]

    def route(self, trigrams: np.ndarray, group_size: int = 1) -> RoutedTrigrams:
        """Deduplicate trigrams and partition them by shard, or by group of `group_size` consecutive shards."""
        shards = self._home(trigrams[0], trigrams[1])
        hot_counts = self.hot_counts_of(trigrams[0], trigrams[1])
        hot_idx = np.flatnonzero(hot_counts)
        shards[hot_idx] = (
            shards[hot_idx] + trigrams[2, hot_idx] % self._spread(hot_counts[hot_idx])
        ) % self.n_shards
        shards //= group_size
        ranks, unique_idx = arrays.rank_rows([shards, *trigrams])
        starts = np.flatnonzero(arrays.run_starts(shards[unique_idx]))
        return RoutedTrigrams(
            shards[unique_idx[starts]],
            np.append(starts, len(unique_idx)),
            trigrams.take(unique_idx, axis=1),
            ranks,
        )

    def _home(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        return (
            arrays.extend_hash(first_ids.astype(np.uint64) << 32, second_ids)
            % self.n_shards
        ).astype(np.int64)

    def _spread(self, hot_counts: np.ndarray) -> np.ndarray:
        return -(-hot_counts // self.hot_count)
