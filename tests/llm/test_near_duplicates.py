"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from keelson.llm import queries, sql
from keelson.llm.near_duplicates import groups
from keelson.llm.near_duplicates.components import find_connected_components
from keelson.llm.near_duplicates.crowds import find_hot_bucket_pairs
from keelson.llm.near_duplicates.groups import (
    drop_near_duplicates,
    group_near_duplicates,
)
from keelson.llm.near_duplicates.hamming_join import (
    find_leader_pairs,
    find_remaining_pairs,
    find_shared_buckets,
)
from keelson.llm.near_duplicates.signatures import MultiIndex, Similarity
from keelson.llm.tables import stored
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_split_words,
    generate_text,
)
from tests.llm.sample import fetch_sql_rows
from tests.support import assert_same_rows, make_df, collect_rows

NODE_SCHEMA = "node long, block long, component long, signature binary"


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = reference_split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_duplicate_groups(rows: list[tuple], config: Similarity) -> list[dict]:
    shingle_sets = [build_shingles(text, config.shingle_words) for _, text, _ in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= config.percent * (len(a) + len(b) - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    component_ids = [
        min(
            (
                row[0]
                for row, other in zip(rows, labels)
                if other == label and row[0] is not None
            ),
            default=None,
        )
        for label in labels
    ]
    return [
        {
            "doc_id": row[0],
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": row[0] == component_id,
        }
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = reference_split_words(text)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_templated_texts(count: int, rng: random.Random) -> list[str]:
    """Generate texts from a synthetic 300-word template with 12 slots, each taking one of 30 values."""
    template = reference_split_words(generate_text(50, 300))
    suffixes = [range(30) if pos % 25 == 12 else [""] for pos in range(300)]
    return [
        " ".join(
            f"{word}{rng.choice(values)}" for word, values in zip(template, suffixes)
        )
        for _ in range(count)
    ]


def collect_pairs(*dfs) -> list[tuple]:
    return sorted(
        tuple(sorted(pair))
        for df in dfs
        for row in collect_rows(df)
        for pair in zip(row["lefts"], row["rights"])
    )


@pytest.mark.parametrize("crowd", [3, 1_000])
def test_clusters_chains_and_edge_cases_match_reference_with_small_blocks(
    spark, many_partitions, crowd
):
    rng = random.Random(1)
    words = reference_split_words(generate_text(40, 400))
    variants = [generate_text(30, 150)]
    for _ in range(90):
        variants.append(apply_random_edits(rng.choice(variants), rng.randrange(8), rng))
    chain = [" ".join(words[start : start + 100]) for start in range(0, 210, 7)]
    boundary_texts = [
        " ".join(f"w{n}" for n in range(length + 2)) for length in (100, 85, 72)
    ]
    texts = (
        variants
        + chain
        + boundary_texts
        + ["ONE", "one ", "one two", "One\ntwo", "one two two", "É", "é", ""]
    )
    rng.shuffle(texts)
    rows = make_edge_case_rows() + [
        (100 + n, text, None) for n, text in enumerate(texts)
    ]
    config = Similarity(3, 85)
    sizes = {"block_shingles": 8192, "slice_signatures": 8, "crowd": crowd}
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), config, **sizes),
        reference_duplicate_groups(rows, config),
    )


def test_templated_texts_require_few_exact_comparisons(spark, monkeypatch):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate(generate_templated_texts(600, random.Random(1)))
    ]
    pair_counts = []
    original_confirm = groups._confirm
    config = Similarity(3, 85)

    def confirm_spy(pairs_df, *args):
        pair_counts.append(len(collect_pairs(pairs_df)))
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(groups, "_confirm", confirm_spy)
    expected = reference_duplicate_groups(rows, config)
    assert_same_rows(group_near_duplicates(documents(spark, rows), config), expected)
    assert (
        50 < sum(not row["kept"] for row in expected)
        and pair_counts[1] < 0.002 * 600 * 599 / 2
    )


def test_hot_bucket_pruning_has_no_false_negatives(spark):
    rng, config = random.Random(2), Similarity(1, 80)
    # Set sizes straddle the threshold at which the parity sketch doubles in length.
    shingle_sets = [set(rng.sample(range(100), rng.randint(70, 98))) for _ in range(60)]
    texts = [" ".join(map(str, shingles)) for shingles in shingle_sets]
    signatures = config.sketch(pa.array(texts)).field("signature").to_pylist()
    rows = [
        (n, n // 16, n, signatures[n], len(shingle_sets[n]), texts[n])
        for n in range(60)
    ]
    nodes_df = make_df(spark, f"{NODE_SCHEMA}, n_shingles long, text string", rows)
    candidates = collect_pairs(
        find_hot_bucket_pairs(
            nodes_df, nodes_df.drop("text"), config, stored, slice_size=16
        )
    )
    all_pairs = list(combinations(range(60), 2))
    edges = {
        (a, b)
        for a, b in all_pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert (
        len(edges) > 100
        and edges <= set(candidates)
        and len(set(candidates)) == len(candidates) < len(all_pairs) / 2
    )


def test_handles_empty_input(spark):
    assert collect_rows(group_near_duplicates(documents(spark, []))) == []


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        (20, apply_random_edits(generate_text(8), 1, random.Random(1)), "z"),
        (21, generate_text(10).upper(), "z"),
        (None, generate_text(12), "z"),
    ]
    docs_df = documents(spark, make_edge_case_rows() + duplicates + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        map(str, (row["doc_id"] for row in collect_rows(deduplicated_df)))
    ) == sorted(map(str, [-(2**63), *range(1, 9), 21, None, None]))


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        fetch_sql_rows(sample_dir, sql.NEAR_DUPLICATES),
    )


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_share_a_bucket_key(chunk_errors):
    config = Similarity(chunk_errors=chunk_errors)
    rng = np.random.default_rng(1)
    index = MultiIndex(config)
    chunks = np.array_split(np.arange(128), config.n_chunks)
    for _ in range(100):
        # Worst case: mismatches are spread as evenly as possible across the chunks.
        flip_ranks = np.concatenate(
            [rng.permutation(len(chunk)) + rng.random() for chunk in chunks]
        )
        pair = np.tile(rng.integers(1 << 16, size=128, dtype=np.uint16), (2, 1))
        pair[1, np.argsort(flip_ranks)[: config.radius]] ^= 1
        assert (
            np.intersect1d(*index.keys(pair)).size
            and index.close_pairs(pair[:1], pair[1:]).size
        )
        pair[1, np.argsort(flip_ranks)[config.radius]] ^= 1
        assert not index.close_pairs(pair[:1], pair[1:]).size


def test_signature_distance_is_binomial_in_jaccard_distance():
    config = Similarity(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(shift, shift + 90))
        for pair in range(1000)
        for shift in (0, 10)
    ]
    signatures = MultiIndex(config).unpack(
        config.sketch(pa.array(texts)).field("signature")
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (distances.mean(), distances.std()) == pytest.approx(
        (128 * 0.2, (128 * 0.2 * 0.8) ** 0.5), abs=0.4
    )


def test_hamming_join_returns_all_pairs_within_radius(spark):
    config = Similarity()
    rng = np.random.default_rng(2)
    mutation_mask = rng.random((80, 128)) < rng.uniform(0.05, 0.35, (80, 1))
    signatures = np.where(mutation_mask, rng.integers(1, 1 << 16, (80, 128)), 0).astype(
        "<u2"
    )
    nodes_df = make_df(
        spark,
        NODE_SCHEMA,
        [(n, n // 16, n, sig.tobytes()) for n, sig in enumerate(signatures)],
    )
    index = MultiIndex(config)
    buckets_df = find_shared_buckets(nodes_df, index, stored)
    remaining_pairs = collect_pairs(
        find_remaining_pairs(buckets_df, nodes_df, index, stored, slice_signatures=5)
    )
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(80), 2)
        if (signatures[a] != signatures[b]).sum() <= config.radius
    }
    assert {
        *collect_pairs(find_leader_pairs(buckets_df, nodes_df, index)),
        *remaining_pairs,
    } == expected_pairs
    assert (
        len(set(remaining_pairs)) == len(remaining_pairs)
        and 500 < len(expected_pairs) < 2500
    )


def test_connected_component_is_not_expanded_into_all_pairs(spark):
    nodes_df = make_df(
        spark,
        NODE_SCHEMA,
        [(n, n // 64, 299 * (n == 299), bytes(256)) for n in range(300)],
    )
    index = MultiIndex(Similarity())
    buckets_df = find_shared_buckets(nodes_df, index, stored)
    assert collect_pairs(find_leader_pairs(buckets_df, nodes_df, index)) == [
        (0, n) for n in range(1, 300)
    ]
    assert collect_pairs(
        find_remaining_pairs(buckets_df, nodes_df, index, stored, 50)
    ) == [(n, 299) for n in range(1, 299)]


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (20_000, n) for n in range(100, 6_000)
    ] * 2
    component_rows = collect_rows(
        find_connected_components(
            make_df(spark, "node long, other long", edges), stored
        )
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 6_000), 20_000]
    ]
    assert sorted((row["node"], row["other"]) for row in component_rows) == expected
