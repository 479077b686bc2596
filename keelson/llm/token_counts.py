"""Count greedy longest-match WordPiece tokens in linear time without materializing them.

The vocabulary is stored as a byte trie. On a mismatch, greedy matching would emit some pieces and restart on the
remaining bytes. Each node instead precomputes the number of pieces emitted and the node at which matching resumes
(its failure link), so no byte is read twice (Song et al., "Fast WordPiece Tokenization", 2021).

Each word is matched with a leading space, so word-initial pieces are those that start with a space.
"""

import json
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm import arrays
from keelson.llm.pieces.model_file import SPACE, read_piece_model
from keelson.llm.shipping import broadcast

_ROOT, _NOWHERE = 0, -1
_WORD_START = b" "
_SMALL_BATCH_WORDS = 64


def read_word_pieces(path: str) -> list[bytes]:
    """Read pieces from a SentencePiece `.model`, a WordPiece tokenizer `.json`, or a `vocab.txt` with `##` prefixes."""
    if path.endswith(".model"):
        model = read_piece_model(path)
        byte_pieces = [bytes([byte]) for byte in model.byte_pieces()]
        return [
            piece.replace(SPACE, " ").encode() for piece in model.text_pieces()
        ] + byte_pieces
    content = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        vocab, prefix = model["vocab"], model.get("continuing_subword_prefix")
        if not prefix:
            raise ValueError(f"{path} does not mark the pieces that continue a word")
    else:
        vocab, prefix = filter(None, content.split("\n")), "##"
    return [
        (
            piece.removeprefix(prefix) if piece.startswith(prefix) else f" {piece}"
        ).encode()
        for piece in vocab
    ]


def count_tokens(
    docs_df: DataFrame, pieces: Iterable[bytes], text: str = "text"
) -> DataFrame:
    """Add `n_words` (split on ASCII whitespace), `n_tokens` and `n_unknown` columns.

    As in WordPiece, a word that greedy matching cannot tokenize counts as one unknown token. This never happens if the
    vocabulary contains every single byte. The text is not normalized. There is no shuffle, and the size of the only
    broadcast is bounded by the vocabulary.

    Null text is treated as empty and counts as 0. Texts and words are never truncated, duplicate rows are counted
    independently, and empty input returns an empty result. Existing columns with the output names are overwritten.
    """
    automaton_bc = broadcast(docs_df.sparkSession, LongestMatchAutomaton(pieces))

    def count_batch(texts: pa.Array) -> pa.Array:
        words = arrays.split_words(texts)
        n_pieces = automaton_bc.value.count(*arrays.flat_bytes(words.distinct))[
            words.codes
        ]
        return arrays.to_struct_array(
            n_words=np.diff(words.offsets),
            n_tokens=arrays.list_sums(np.maximum(n_pieces, 1), words.offsets),
            n_unknown=arrays.list_sums(n_pieces == 0, words.offsets),
        )

    counts = arrays.apply_text_udf(
        count_batch, text, "n_words long, n_tokens long, n_unknown long"
    )
    return docs_df.withColumns(
        {name: counts[name] for name in ("n_words", "n_tokens", "n_unknown")}
    )


class LongestMatchAutomaton:
    """A trie in which each node stores a failure link and the number of pieces emitted (popped) by following it."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)
        failure_links = [_NOWHERE] * len(children)
        pop_counts = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            queue += children[parent].values()
            for byte, node in children[parent].items():
                fallback = failure_links[parent]
                n_popped = pop_counts[parent]
                while fallback != _NOWHERE and byte not in children[fallback]:
                    fallback, n_popped = (
                        failure_links[fallback],
                        n_popped + pop_counts[fallback],
                    )
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = _ROOT, 1
                elif fallback != _NOWHERE:
                    failure_links[node], pop_counts[node] = (
                        children[fallback][byte],
                        n_popped,
                    )
        transitions = (
            (parent << 8 | byte, node)
            for parent, edges in enumerate(children)
            for byte, node in edges.items()
        )
        self._moves = dict(sorted(transitions))
        self._edges, self._targets = np.array(list(self._moves), np.int64), np.array(
            [*self._moves.values(), _NOWHERE]
        )
        self._failure = np.array(failure_links)
        self._popped = np.array(pop_counts)
        self._start = children[_ROOT].get(_WORD_START[0], _NOWHERE)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of pieces in each word, or 0 for unknown words.

        On each iteration, every active word either consumes a byte or follows a failure link.
        """
        counts = np.zeros(len(offsets) - 1, np.int64)
        word_indices = np.arange(len(counts) if self._start != _NOWHERE else 0)
        nodes = np.full(len(word_indices), self._start)
        positions = offsets[word_indices]
        while len(word_indices) > _SMALL_BATCH_WORDS:
            has_more = positions < offsets[word_indices + 1]
            next_nodes = self._targets[
                arrays.find_sorted(
                    self._edges, nodes << 8 | data.take(positions, mode="clip")
                )
            ]
            can_advance = has_more & (next_nodes != _NOWHERE)
            counts[word_indices] += np.where(can_advance, 0, self._popped[nodes])
            nodes = np.where(can_advance, next_nodes, self._failure[nodes])
            positions = positions + can_advance
            counts[word_indices[nodes == _NOWHERE]] = 0
            is_active = (nodes != _NOWHERE) & (has_more | (nodes != _ROOT))
            word_indices = word_indices[is_active]
            nodes = nodes[is_active]
            positions = positions[is_active]
        for i, node, start in zip(word_indices, nodes.tolist(), positions):
            counts[i] = self._finish(
                node, data[start : offsets[i + 1]].tobytes(), int(counts[i])
            )
        return counts

    def _finish(self, node: int, suffix: bytes, count: int) -> int:
        """Finish counting one word with a scalar loop, used when too few words remain to benefit from vectorization."""
        position = 0
        while node != _NOWHERE and (position < len(suffix) or node != _ROOT):
            if position < len(suffix) and (
                next_node := self._moves.get(node << 8 | suffix[position])
            ):
                node, position = next_node, position + 1
            else:
                node, count = self._failure.item(node), count + self._popped.item(node)
        return 0 if node == _NOWHERE else count
