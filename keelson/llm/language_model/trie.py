"""An n-gram trie with Elias-Fano encoded levels, stored in a file that can be queried without deserialising it.

Each level lists the last words of its n-grams, sorted by context and then by word. Offsetting each word by the last
value of the previous context makes the list monotonic. A second sequence points to the start of each context's words.
A word lookup is therefore a successor search for its id, relative to its context (Pibiri and Venturini, 2017).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from keelson.llm.arrays import lengths_to_offsets, run_starts
from keelson.llm.language_model import elias_fano
from keelson.sources.task_files import new_file, open_file

NOT_FOUND = -1


class TrieLevel(NamedTuple):
    """A level's sorted nodes, each with a parent index, a 1-based word id and a row of one-byte values."""

    parents: np.ndarray
    words: np.ndarray
    values: np.ndarray


def write_trie(path: str, levels: Sequence[TrieLevel]) -> None:
    """Write the levels to a fully qualified URI. A failed or retried task never leaves a partially written trie."""
    sections, n_contexts = [], 1
    for parents, words, values in levels:
        deltas = np.where(run_starts(parents), words, np.diff(words, prepend=0))
        pointers = lengths_to_offsets(np.bincount(parents, minlength=n_contexts))
        # Append a sentinel row so that indexing with `NOT_FOUND` returns zeros.
        rows = np.vstack([values, np.zeros((1, values.shape[1]), np.uint8)])
        sections += [
            elias_fano.encode(pointers),
            elias_fano.encode(lengths_to_offsets(deltas)),
            rows.tobytes(),
        ]
        n_contexts = len(words)
    header = [
        len(levels),
        *(level.values.shape[1] for level in levels),
        *map(len, sections),
    ]
    with new_file(path) as out:
        for section in [np.array(header, "<i8").tobytes(), *sections]:
            out.write(section + bytes(-len(section) % 8))


class Trie:
    """Reader for a trie file, which is memory-mapped on a mounted filesystem and otherwise fetched as raw bytes."""

    def __init__(self, path: str):
        with open_file(path) as source:
            data = np.frombuffer(source.read_buffer(), np.uint8)
        depth = int(data[:8].view("<i8")[0])
        widths, sizes = np.split(data[8 : 8 + 32 * depth].view("<i8"), [depth])
        starts = 8 + 32 * depth + lengths_to_offsets(sizes + -sizes % 8)
        sections = [data[start : start + size] for start, size in zip(starts, sizes)]
        set_bits = elias_fano.set_bit_table()
        self._pointers = [
            elias_fano.EliasFano(section, set_bits) for section in sections[0::3]
        ]
        self._words = [
            elias_fano.EliasFano(section, set_bits) for section in sections[1::3]
        ]
        self._values = [
            [rows[i::width] for i in range(width)]
            for rows, width in zip(sections[2::3], widths)
        ]

    def values_along(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the trie for each n-gram (one per column) and yield each level's values, or 0 for missing nodes."""
        nodes = np.zeros(grams.shape[1], np.int64)
        for depth, words in enumerate(grams):
            is_new = run_starts(nodes) | run_starts(words)
            nodes = self._children(depth, nodes[is_new], words[is_new])[
                np.cumsum(is_new) - 1
            ]
            yield from (values[nodes] for values in self._values[depth])

    def _children(
        self, depth: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        pointers = self._pointers[depth]
        sequence = self._words[depth]
        children = np.full(len(parents), NOT_FOUND)
        active = np.flatnonzero((parents != NOT_FOUND) & (words > 0))
        positions, is_equal = sequence.successor(
            sequence[pointers[parents[active]]] + words[active]
        )
        active = active[is_equal]
        positions = positions[is_equal]
        children[active] = np.where(
            positions <= pointers[parents[active] + 1], positions - 1, NOT_FOUND
        )
        return children
