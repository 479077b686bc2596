"""Tests for BM25 search, checked against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm import queries, sql
from keelson.llm.search.blocks import IndexBlock, TopKCollector, Queries, build_block
from keelson.llm.search.index import SearchIndex, build_index
from keelson.llm.search.scoring import Bm25
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.sample import fetch_sql_rows
from tests.support import assert_same_rows, rows_scanned


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
    )


def reference_ranking(
    docs: list[tuple], query_rows: list[tuple], top_k: int, scoring: Bm25
) -> Counter:
    doc_term_counts = [
        (doc_id, counts) for doc_id, text, _ in docs if (counts := count_terms(text))
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score(query_tf: Counter, tf: Counter) -> int:
        length_norm = (
            100 - scoring.b_percent + scoring.b_percent * tf.total() * n_docs // n_terms
        )
        shared_terms = query_tf.keys() & tf.keys()
        return sum(
            query_tf[t]
            * idf[t]
            * (10**9 * tf[t] // (1000 * tf[t] + scoring.k1_tenths * length_norm))
            for t in shared_terms
        )

    rows = Counter()
    for query_id, text, _ in query_rows:
        query_tf = count_terms(text)
        hits = sorted(
            (-score(query_tf, counts), doc_id is None, doc_id or 0, doc_id)
            for doc_id, counts in doc_term_counts
        )
        rows.update(
            (query_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(hits[:top_k], 1)
            if hit[0]
        )
    return rows


def generate_skewed_text(rng: random.Random, n_words: int) -> str:
    """Generate text with a Zipf-like distribution: a few words are very common and most are rare."""
    return " ".join(f"w{int(20_000 ** rng.random())}" for _ in range(n_words))


@pytest.mark.parametrize(
    ("bits_per_key", "batch_bytes", "scoring"),
    [(12, 1 << 20, Bm25(8, 75)), (1, 4000, Bm25(0, 100))],
)
def test_search_matches_reference_on_edge_cases_and_ties(
    spark, bits_per_key, batch_bytes, scoring
):
    rng = random.Random(1)
    duplicates = [
        (doc_id, "Tied-up_words, TIED.", None)
        for doc_id in [None, *range(390, 300, -1), 301]
    ]
    docs = (
        make_edge_case_rows()
        + duplicates
        + [
            (100 + n, generate_skewed_text(rng, rng.randrange(400)), None)
            for n in range(150)
        ]
    )
    query_texts = [
        "tied tied up",
        "unknown",
        "...",
        "ÜBER über Z",
        *(generate_skewed_text(rng, 20) for _ in range(12)),
    ]
    query_rows = make_edge_case_rows() + [
        (100 + n, text, None) for n, text in enumerate(query_texts)
    ]
    index = build_index(
        documents(spark, docs), bits_per_key=bits_per_key, block_bytes=70_000
    )
    results_df = index.search(
        documents(spark, query_rows),
        4,
        scoring,
        query_id="doc_id",
        batch_bytes=batch_bytes,
    )
    assert results_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(map(tuple, results_df.collect())) == reference_ranking(
        docs, query_rows, 4, scoring
    )


def test_score_upper_bounds_are_valid_and_prune_most_documents():
    rng = random.Random(2)
    texts = [generate_skewed_text(rng, int(2000 ** rng.random())) for _ in range(3000)]
    doc_freqs = Counter(term for text in texts for term in count_terms(text))
    terms = [
        (query, term)
        for query in range(30)
        for term in count_terms(generate_skewed_text(rng, 30))
    ]
    weighted_terms = [
        {
            "query": q,
            "term": t,
            "weight": int(1000 * math.log(3001 / (doc_freqs[t] + 0.5))),
        }
        for q, t in terms
    ]
    query_batch = Queries.of(pa.Table.from_pylist(weighted_terms))
    row = build_block(pa.array(range(3000)), pa.array(texts), 12)
    block = IndexBlock(
        row,
        query_batch,
        Bm25().damping(
            row["lengths"][0].values.to_numpy(), 3000, row["n_terms"][0].as_py()
        ),
    )
    assert all(
        (block.upper_bounds(span) >= block.scores(span, np.arange(3000))).all()
        for span in query_batch.spans
    )
    assert (
        block.search([TopKCollector(10) for _ in query_batch.spans]) < 0.03 * 30 * 3000
    )


def test_waves_scan_each_file_once_and_keep_ties_at_score_threshold(spark, monkeypatch):
    monkeypatch.setattr("keelson.llm.search.index.WAVE_GROWTH", 4)
    rng = random.Random(3)
    docs = [
        (n, generate_skewed_text(rng, 40) if n % 2 else "the same words", None)
        for n in range(400)
    ]
    query_rows = [
        (0, "same", None),
        *((n, generate_skewed_text(rng, n), None) for n in range(1, 12)),
    ]
    index = build_index(documents(spark, docs).repartition(16))
    waves = index.waves()
    assert len(waves) == 3 and sum(map(rows_scanned, waves)) == index.blocks.count()
    results_df = index.search(documents(spark, query_rows), 3, query_id="doc_id")
    assert Counter(map(tuple, results_df.collect())) == reference_ranking(
        docs, query_rows, 3, Bm25()
    )


def test_top_k_score_threshold_is_inclusive():
    collector = TopKCollector(3, floor=5)
    collector.offer(np.array([4, 5, 9]), pa.array([1, 2, 3]))
    assert collector.hits == [(9, 3), (5, 2)] and collector.least_score == 5


def test_search_across_index_shards_matches_full_corpus_ranking(spark, tmp_path):
    docs = [(n, generate_text(n), None) for n in range(40)]
    query_rows = [(n, generate_text(n, 24), None) for n in (3, 30)]
    shards = [
        build_index(
            documents(spark, docs[start : start + 20]), str(tmp_path / str(start))
        )
        for start in (0, 20)
    ]
    results_df = SearchIndex(spark, *shards[0].paths, *shards[1].paths).search(
        documents(spark, query_rows), query_id="doc_id"
    )
    assert Counter(map(tuple, results_df.collect())) == reference_ranking(
        docs, query_rows, 10, Bm25()
    )


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), ([None, "?!"], ["a"]), (["a", "b"], [])]
)
def test_empty_index_or_query_set_returns_no_results(spark, texts, asked):
    docs_df, queries_df = (
        documents(spark, [(n, text, None) for n, text in enumerate(values)])
        for values in (texts, asked)
    )
    assert build_index(docs_df).search(queries_df, query_id="doc_id").collect() == []


def test_benchmark_matches_agree_with_sql_on_sample_corpus(spark, sample_dir):
    assert_same_rows(
        queries.benchmark_matches(spark, sample_dir),
        fetch_sql_rows(sample_dir, sql.BENCHMARK_MATCHES),
    )
