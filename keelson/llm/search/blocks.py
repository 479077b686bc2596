"""Task-level search logic: index a block of documents, compute score upper bounds, and rescore unpruned candidates.

A term is added to a document's Bloom signature once for each `COUNT_STEPS` threshold that its term frequency reaches.
The signature can only overestimate the number of thresholds reached, and scores are monotonic in term frequency, so
weighted sums of the bitmaps give an upper bound. Above the last threshold, a frequency is bounded by both the
document's maximum term frequency and the term's maximum frequency in the block.
"""

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelson.llm import arrays
from keelson.llm.language_model.packing import pack, unpack
from keelson.llm.search.scoring import saturation, split_terms
from keelson.llm.search.signatures import Signatures, unpack_bitmaps, probes

COUNT_STEPS = (1, 2, 4, 8)

BLOCK_SCHEMA = (
    "n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, peaks array<long>, heights array<long>, "
    "signatures binary, terms array<string>, n_holding array<int>, term_peaks array<long>, counts binary"
)

_TERM_BATCH_SIZE = 128


def build_block(
    doc_ids: pa.Array, texts: pa.Array, bits_per_key: int
) -> pa.RecordBatch:
    """Build one `BLOCK_SCHEMA` row.

    `counts` holds all term frequencies; `peaks` and `term_peaks` hold the maximum per document and per term.
    """
    size_order = pc.sort_indices(pc.binary_length(texts))
    terms = split_terms(texts.take(size_order))
    vocab_size = max(len(terms.distinct), 1)
    lengths = np.diff(terms.offsets)
    cells, counts = np.unique(
        arrays.parent_indices(terms.offsets) * vocab_size + terms.codes,
        return_counts=True,
    )
    doc_indices, codes = np.divmod(cells, vocab_size)
    doc_max_tf = np.zeros(len(texts), np.int64)
    term_max_tf = np.zeros(len(terms.distinct), np.int64)
    np.maximum.at(doc_max_tf, doc_indices, counts)
    np.maximum.at(term_max_tf, codes, counts)
    cell_indices, steps = np.nonzero(counts[:, None] >= COUNT_STEPS)
    keys = arrays.extend_hash(
        arrays.hash_texts(terms.distinct)[codes[cell_indices]], steps
    )
    signatures = Signatures.of(
        keys, doc_indices[cell_indices], len(texts), bits_per_key
    )

    def to_list_row(values: np.ndarray | pa.Array) -> pa.Array:
        return arrays.to_list_array(values, np.array([0, len(values)]))

    return pa.record_batch(
        {
            "n_docs": [np.count_nonzero(lengths)],
            "n_terms": [len(terms.codes)],
            "doc_ids": to_list_row(doc_ids.take(size_order)),
            "lengths": to_list_row(lengths),
            "peaks": to_list_row(doc_max_tf),
            "heights": to_list_row(signatures.heights),
            "signatures": [signatures.words.tobytes()],
            "terms": to_list_row(terms.distinct.cast(pa.string())),
            "n_holding": to_list_row(np.bincount(codes).astype(np.int32)),
            "term_peaks": to_list_row(term_max_tf),
            "counts": [pack([np.diff(cells, prepend=0), counts])],
        }
    )


class Queries(NamedTuple):
    """A batch of queries with flattened `terms` and `weights`. `spans` holds each query's slice of those arrays."""

    numbers: list[int]
    spans: list[slice]
    terms: pa.Array
    weights: np.ndarray
    probes: np.ndarray

    @classmethod
    def of(cls, weighted_terms: pa.Table) -> "Queries":
        """Build a batch from a table with `query`, `term` and `weight` columns."""
        query_ids, terms, weights = (
            column.combine_chunks()
            for column in weighted_terms.sort_by("query").columns
        )
        spans = list(arrays.run_slices(query_ids.to_numpy()))
        keys = arrays.extend_hash(
            arrays.hash_texts(terms)[:, None], np.arange(len(COUNT_STEPS))
        )
        return cls(
            [query_ids[span.start].as_py() for span in spans],
            spans,
            terms,
            weights.to_numpy(),
            probes(keys),
        )


class TopKCollector:
    """Collects the top-k hits for one query, ordered by descending score, then ascending ID with nulls last.

    `floor` is a minimum score that at least k documents elsewhere are known to reach.
    """

    def __init__(self, size: int, floor: int = 1):
        self.size, self._floor = size, floor
        self.hits: list[tuple[int, int | None]] = []

    @property
    def least_score(self) -> int:
        """The minimum score a document needs to enter the top k."""
        return self.hits[-1][0] if len(self.hits) == self.size else self._floor

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Merge documents that reach the minimum score into the top k."""
        is_competitive = scores >= self.least_score
        candidates = [
            *self.hits,
            *zip(
                scores[is_competitive].tolist(),
                doc_ids.filter(is_competitive).to_pylist(),
            ),
        ]
        self.hits = heapq.nsmallest(
            self.size,
            candidates,
            key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0),
        )


class IndexBlock:
    """An index row loaded for a batch of queries. Term frequencies are unpacked lazily, on the first rescore."""

    def __init__(self, row: pa.RecordBatch, queries: Queries, damping: np.ndarray):
        self._row = row
        self._queries = queries
        self._damping = damping
        self.doc_ids = row["doc_ids"][0].values
        words = np.frombuffer(row["signatures"][0].as_py(), "<u8")
        self._signatures = Signatures(row["heights"][0].values.to_numpy(), words)
        self._peaks, self._term_peaks = (
            row[name][0].values.to_numpy() for name in ("peaks", "term_peaks")
        )
        step_max_tf = np.array(
            [*(step - 1 for step in COUNT_STEPS[1:]), COUNT_STEPS[-1]]
        )
        self._levels = saturation(
            np.minimum(step_max_tf[:, None], self._peaks), damping
        )
        self._gains = np.diff(self._levels, axis=0, prepend=0)
        self._codes = (
            pc.index_in(queries.terms, row["terms"][0].values).fill_null(-1).to_numpy()
        )
        self._counts = None

    def search(self, collectors: Sequence[TopKCollector]) -> int:
        """Rescore and collect each query's candidates, pruning by upper bound. Return the number rescored.

        Candidates are processed by descending upper bound, in batches that double in size, so that early scores
        prune more of the remaining candidates.
        """
        n_rescored = 0
        for span, collector in zip(self._queries.spans, collectors):
            bounds = self.upper_bounds(span)
            batch_size = collector.size
            candidates = np.flatnonzero(bounds >= collector.least_score)
            candidates = candidates[np.argsort(-bounds[candidates])]
            while len(candidates):
                doc_indices, candidates = np.split(candidates, [batch_size])
                collector.offer(
                    self.scores(span, doc_indices), self.doc_ids.take(doc_indices)
                )
                candidates = candidates[bounds[candidates] >= collector.least_score]
                n_rescored = n_rescored + len(doc_indices)
                batch_size = 2 * batch_size
        return n_rescored

    def upper_bounds(self, span: slice) -> np.ndarray:
        """Return an upper bound on each document's score for the query."""
        step_weights = np.zeros_like(self._gains)
        excess = np.zeros(len(self.doc_ids), np.int64)
        for term_batch in self._known_terms(span):
            weights = self._queries.weights[term_batch]
            term_max_tf = self._term_peaks[self._codes[term_batch]]
            bitmaps = np.bitwise_and.accumulate(
                self._signatures.bitmaps(self._queries.probes[:, term_batch]), axis=1
            )
            flags = unpack_bitmaps(bitmaps)[..., : len(self.doc_ids)]
            step_weights += np.einsum("t,tsd->sd", weights, flags)
            frequent = np.flatnonzero(term_max_tf > COUNT_STEPS[-1])
            terms, docs = np.divmod(
                np.flatnonzero(flags[frequent, -1].view(bool)), len(self.doc_ids)
            )
            max_levels = saturation(
                np.minimum(term_max_tf[frequent[terms]], self._peaks[docs]),
                self._damping[docs],
            )
            np.add.at(
                excess,
                docs,
                weights[frequent[terms]] * (max_levels - self._levels[-1, docs]),
            )
        return (step_weights * self._gains).sum(axis=0) + excess

    def scores(self, span: slice, docs: np.ndarray) -> np.ndarray:
        """Return exact scores for `docs`. Terms are compared as strings, so hash collisions cannot affect a score."""
        terms = self._row["terms"][0].values
        if self._counts is None:
            deltas, counts = unpack(self._row["counts"][0].as_py())
            # Append a zero sentinel as the count for cells that are not found.
            self._cells, self._counts = np.cumsum(deltas), np.append(counts, 0)
        totals = np.zeros(len(docs), np.int64)
        for term_batch in self._known_terms(span):
            counts = self._counts[
                arrays.find_sorted(
                    self._cells, docs[:, None] * len(terms) + self._codes[term_batch]
                )
            ]
            totals += (
                saturation(counts, self._damping[docs, None])
                @ self._queries.weights[term_batch]
            )
        return totals

    def _known_terms(self, span: slice) -> Iterator[np.ndarray]:
        """Yield batched indices of the query terms present in the block. Other terms could only be false positives."""
        term_indices = span.start + np.flatnonzero(self._codes[span] >= 0)
        return (
            term_indices[i : i + _TERM_BATCH_SIZE]
            for i in range(0, len(term_indices), _TERM_BATCH_SIZE)
        )
