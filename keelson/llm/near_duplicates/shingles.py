"""Word shingle sets for a batch of texts."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelson.llm import arrays


class ShingleSets:
    """The distinct `width`-word shingles of each text after ASCII lowercasing. A shorter text is a single shingle.

    `members` holds the shingle ids, grouped by text. Within a batch, ids are equal if and only if their shingles are.
    """

    def __init__(self, texts: pa.Array, width: int):
        self._words = words = arrays.split_words(pc.ascii_lower(texts))
        self._width = width
        n_words = np.diff(words.offsets)
        n_windows = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        # Pad short texts to the window width with a sentinel code that no word uses.
        padded_offsets = arrays.lengths_to_offsets(np.maximum(n_words, width))
        self._codes = np.full(padded_offsets[-1], len(words.distinct), np.int32)
        self._codes[arrays.concat_ranges(padded_offsets[:-1], n_words)] = words.codes
        starts = arrays.concat_ranges(padded_offsets[:-1], n_windows)
        shingle_ids, unique_indices = arrays.rank_rows(
            self._codes[starts + pos] for pos in range(width)
        )
        self._starts = starts[unique_indices]
        self.n_distinct = len(unique_indices)
        base_keys = np.arange(len(texts) + 1) * self.n_distinct
        composite_keys = np.sort(np.repeat(base_keys[:-1], n_windows) + shingle_ids)
        composite_keys = composite_keys[arrays.run_starts(composite_keys)]
        self.offsets = np.searchsorted(composite_keys, base_keys)
        self.sizes = np.diff(self.offsets)
        self.members = composite_keys - np.repeat(base_keys[:-1], self.sizes)

    def hashes(self) -> np.ndarray:
        """Return shingle hashes, indexed by the ids in `members`. Hashes are stable across batches."""
        word_hashes = np.append(arrays.hash_texts(self._words.distinct), np.uint64(0))
        columns = (
            word_hashes[self._codes[self._starts + pos]] for pos in range(self._width)
        )
        return reduce(arrays.extend_hash, columns, 0)

    def connect(
        self, lefts: np.ndarray, rights: np.ndarray, percent: int
    ) -> np.ndarray:
        """Label each text with the lowest text index in its connected component.

        The edges are the given pairs with a Jaccard similarity of at least `percent`. Pairs that are already
        connected are skipped.
        """
        labels = np.arange(len(self.sizes))
        in_left = np.zeros(self.n_distinct, bool)
        order = np.argsort(lefts)
        starts = np.flatnonzero(arrays.run_starts(lefts[order]))
        for left, candidates in zip(
            lefts[order[starts]], np.split(rights[order], starts[1:])
        ):
            candidates = candidates[labels[candidates] != labels[left]]
            if not len(candidates):
                continue
            left_set = self.members[self.offsets[left] : self.offsets[left + 1]]
            sizes = self.sizes[candidates]
            in_left[left_set] = True
            is_shared = in_left[
                self.members[arrays.concat_ranges(self.offsets[candidates], sizes)]
            ]
            in_left[left_set] = False
            overlap = arrays.list_sums(is_shared, arrays.lengths_to_offsets(sizes))
            to_merge = labels[
                np.append(
                    candidates[
                        100 * overlap >= percent * (len(left_set) + sizes - overlap)
                    ],
                    left,
                )
            ]
            labels[np.isin(labels, to_merge)] = to_merge.min()
        return labels
