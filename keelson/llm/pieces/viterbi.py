"""Vectorized Viterbi segmentation of words into pieces."""

from collections import deque
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from keelson.llm.arrays import (
    bounded_slices,
    extend_hash,
    find_sorted,
    lengths_to_offsets,
    run_starts,
)
from keelson.llm.pieces.merges import MergeRule
from keelson.llm.pieces.model_file import PieceModel

NO_PIECE = -1

# Subtracted from a unigram model's minimum piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
_CHAR_BATCH_SIZE = 1 << 16
_LONG_WORD_THRESHOLD = 1_000
_NO_CHAR = 0x110000
_PREFIX_BITS = 19


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Lattice:
    """A segmentation lattice that looks up a model's pieces in a sorted array of their text hashes."""

    def __init__(self, model: PieceModel):
        self._merges = MergeRule(model) if model.is_bpe else None
        vocab = self._merges.reachable if self._merges else model.text_pieces()
        ids = np.array(list(vocab.values()))
        lengths = np.array([len(text) for text in vocab])
        chars = to_code_points("".join(vocab))
        hashes = np.zeros(len(vocab), np.uint64)
        for indices, positions in _by_length(lengths_to_offsets(lengths)):
            hashes[indices] = reduce(extend_hash, chars[positions].T, 0)
        order = np.argsort(hashes)
        self._keys = hashes[order]
        self._pieces = np.append(ids[order], NO_PIECE).astype(np.int32)
        self._is_key_prefix = np.zeros(1 << _PREFIX_BITS, bool)
        self._is_key_prefix[hashes >> (64 - _PREFIX_BITS)] = True
        self._unknown = model.unknown
        self._longest = int(lengths.max())
        self._lengths = np.ones(len(model.pieces), np.int32)
        self._lengths[ids] = lengths
        self._scores = np.append(model.scores, -np.inf)
        self._scores[self._unknown] = model.scores[ids].min() - _UNKNOWN_PENALTY

    def segment(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment the words and return the id of the piece ending at each character, or `NO_PIECE` if none does."""
        piece_ids = np.empty(len(chars), np.int32)
        for _, positions in _by_length(offsets):
            if positions.shape[1] > _LONG_WORD_THRESHOLD:
                backpointers = np.array(
                    [self._best_last_pieces_of_one(word) for word in chars[positions]],
                    np.int32,
                )
            else:
                backpointers = self._best_last_pieces(chars[positions])
            piece_ids[positions] = self._trace_back(backpointers)
        return piece_ids

    def _best_last_pieces(self, words: np.ndarray) -> np.ndarray:
        """Compute backpointers: column `n` holds the last piece on the best path over a word's first n characters."""
        n_words, length = words.shape
        rows = np.arange(n_words)
        best_scores = np.zeros((n_words, length + 1))
        backpointers = np.full((n_words, length + 1), self._unknown, np.int32)
        for end, pieces in enumerate(
            map(self._probe, self._substring_hashes(words)), 1
        ):
            starts = slice(end - pieces.shape[1], end)
            path_scores = best_scores[:, starts] + self._step_scores(
                backpointers[:, starts], pieces
            )
            best_cols = path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[rows, best_cols],
                pieces[rows, best_cols],
            )
        return backpointers

    def _best_last_pieces_of_one(self, word: np.ndarray) -> list[int]:
        """Compute backpointers for a word too long to batch. Piece lookups are vectorized; scoring is sequential."""
        score = cache(
            lambda prev_piece, piece: self._step_scores(
                np.array([prev_piece]), np.array([piece])
            ).item()
        )
        windows = sliding_window_view(
            np.pad(word, (self._longest - 1, 0), constant_values=_NO_CHAR),
            self._longest,
        )
        best_scores = deque([0.0], self._longest)
        backpointers = [self._unknown]
        for start in range(0, len(word), _LONG_WORD_THRESHOLD):
            *_, hashes = self._substring_hashes(
                windows[start : start + _LONG_WORD_THRESHOLD]
            )
            for pieces in self._probe(hashes)[:, ::-1].tolist():
                edges = (
                    (n, piece) for n, piece in enumerate(pieces, 1) if piece != NO_PIECE
                )
                total, _, best_piece = max(
                    (best_scores[-n] + score(backpointers[-n], piece), n, piece)
                    for n, piece in edges
                )
                best_scores.append(total)
                backpointers.append(best_piece)
        return backpointers

    def _substring_hashes(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield hashes of the substrings ending at each position, one per column. The longest is first, to win ties."""
        seed = np.zeros((len(words), 1), np.uint64)
        hashes = seed[:, :0]
        for chars in words.T:
            hashes = extend_hash(
                np.hstack([hashes, seed])[:, -self._longest :], chars[:, None]
            )
            yield hashes

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash. Most substrings are not pieces, so prefilter on the hash prefix."""
        pieces = np.full(hashes.shape, NO_PIECE, np.int32)
        is_candidate = self._is_key_prefix[
            (hashes >> (64 - _PREFIX_BITS)).view(np.int64)
        ]
        pieces[is_candidate] = self._pieces[
            find_sorted(self._keys, hashes[is_candidate])
        ]
        pieces[pieces[:, -1] == NO_PIECE, -1] = self._unknown
        return pieces

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._merges is None:
            return self._scores[pieces]
        allowed = pieces != NO_PIECE
        allowed[allowed] = self._merges.stay_apart(
            prev_pieces[allowed], pieces[allowed]
        )
        return np.where(allowed, 0.0, -np.inf)

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        best_paths = np.full_like(backpointers, NO_PIECE)
        rows = np.arange(len(backpointers))
        ends = np.full(len(backpointers), backpointers.shape[1] - 1)
        while len(rows):
            best_paths[rows, ends] = pieces = backpointers[rows, ends]
            ends = ends - self._lengths[pieces]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return best_paths[:, 1:]


def _by_length(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of equal-length words as (word indices, matrix of character positions)."""
    lengths = np.diff(offsets)
    order = np.argsort(lengths)
    for group in np.split(order, np.flatnonzero(run_starts(lengths[order]))[1:]):
        for chunk in bounded_slices(lengths[group], _CHAR_BATCH_SIZE):
            yield group[chunk], offsets[group[chunk], None] + np.arange(
                lengths[group[0]]
            )
