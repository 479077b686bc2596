"""Determine which pieces of a BPE model can be adjacent.

BPE scores are merge priorities, so the highest-scoring path is not the BPE encoding. However, a sequence of pieces is
a BPE encoding if and only if every adjacent pair is the encoding of its own concatenated text. Allowing only those
transitions leaves a single path through a word's lattice, so the Viterbi search reproduces the model's token ids.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from keelson.llm.arrays import find_sorted
from keelson.llm.pieces.model_file import PieceModel

# A prime, so that pairs spread evenly over the cache slots.
_CACHE_SLOTS = 2_000_003


class MergeRule:
    """Stores the sequence of BPE merges that builds each piece from its characters."""

    def __init__(self, model: PieceModel):
        vocab = model.text_pieces()
        scores = model.scores.tolist()
        unk_id = model.unknown
        self._n_pieces = len(model.pieces)
        # Step 0 is a sentinel for an unknown character or the start of a word, neither of which can be merged.
        steps = [(unk_id, unk_id, -np.inf)]
        self._first_step = np.zeros(self._n_pieces, np.int32)
        self.reachable: dict[str, int] = {}
        for text, piece in vocab.items():
            trace = _trace_merges(text, vocab, scores)
            if len(trace[-1][0]) == 1:
                self.reachable[text], self._first_step[piece] = piece, len(steps)
                steps += [
                    (vocab.get(parts[0], unk_id), vocab.get(parts[-1], unk_id), score)
                    for parts, score in trace
                ]
        self._first_part, self._last_part, self._next_score = map(np.array, zip(*steps))
        merges = sorted(
            (vocab[text[:split]] * self._n_pieces + vocab[text[split:]], scores[piece])
            for text, piece in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        )
        self._merge_pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merge_scores = np.array([*(score for _, score in merges), -np.inf])
        self._memo: np.ndarray | None = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of pieces, whether BPE encodes their concatenated text as the same two pieces."""
        if self._memo is None:
            self._memo = np.full(_CACHE_SLOTS, -1)
        keys = left.astype(np.int64) * self._n_pieces + right
        entries = self._memo[keys % _CACHE_SLOTS]
        is_cache_miss = entries >> 1 != keys
        if is_cache_miss.any():
            misses, inverse = np.unique(keys[is_cache_miss], return_inverse=True)
            self._memo[misses % _CACHE_SLOTS] = computed = misses << 1 | self._replay(
                *np.divmod(misses, self._n_pieces)
            )
            entries[is_cache_miss] = computed[inverse]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority, leftmost first, and check that no merge crosses their boundary."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pending):
            boundary_pairs = (
                self._last_part[left] * self._n_pieces + self._first_part[right]
            )
            boundary_score = self._merge_scores[
                find_sorted(self._merge_pairs, boundary_pairs)
            ]
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_valid[pending[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid


def _trace_merges(
    text: str, vocab: Mapping[str, int], scores: Sequence[float]
) -> list[tuple[list[str], float]]:
    """Run BPE on `text` and return (parts before the merge, merge score) per step, ending with (final parts, -inf)."""
    parts, trace = list(text), []
    while merges := [
        (scores[vocab[a + b]], -i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in vocab
    ]:
        score, neg_index = max(merges)
        trace.append((parts, score))
        parts = [
            *parts[:-neg_index],
            parts[-neg_index] + parts[1 - neg_index],
            *parts[2 - neg_index :],
        ]
    return [*trace, (parts, -np.inf)]
