"""Tests for fingerprints: equality on paragraph multisets, incremental updates and similarity estimation."""

import hashlib
import random
import struct
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from keelson.llm.fingerprints import (
    compare_with_next,
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    update_fingerprint,
    splice_fingerprint,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_split_words,
    generate_text,
)
from tests.support import collect_column, make_df, collect_rows


def count_paragraphs(text: str | None) -> Counter:
    return Counter(
        line for line in (text or "").split("\n") if reference_split_words(line)
    )


def splitmix64_step(state: int, value: int) -> int:
    """Compute one step of the SplitMix64 generator."""
    value = ((value ^ state) + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_fingerprint(text: str | None) -> str:
    """Sum all lanes one paragraph and one word at a time. Each paragraph's word hashes are left-padded with a zero."""
    lanes = [0] * 96
    for paragraph in count_paragraphs(text).elements():
        for lane, value in enumerate(
            struct.unpack("<32I", hashlib.shake_128(paragraph.encode()).digest(128))
        ):
            lanes[lane] += value
        word_hashes = [
            0,
            *(
                xxhash.xxh3_64_intdigest(word.encode())
                for word in reference_split_words(paragraph)
            ),
        ]
        for end in range(2, len(word_hashes) + 1):
            shingle_hash, *remaining_hashes = word_hashes[max(end - 3, 0) : end]
            for word in remaining_hashes:
                shingle_hash = splitmix64_step(splitmix64_step(0, shingle_hash), word)
            lanes[32 + shingle_hash % 64] += 1 if shingle_hash % 128 < 64 else -1
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def test_all_lanes_match_reference_implementation(spark):
    results = collect_rows(
        fingerprint_documents(
            documents(spark, make_edge_case_rows() + [(0, "a b\n\na b\nc", None)])
        )
    )
    assert all(
        row["fingerprint"] == reference_fingerprint(row["text"]) for row in results
    )


def test_splice_matches_fingerprint_of_edited_text(spark):
    rng = random.Random(1)
    rows = [(None, 0, 0, "new"), ("old", 0, 3, None)]
    for _ in range(300):
        text, replacement = (
            "".join(rng.choices(["a", "bé ", "\n", " ", "😀"], k=rng.randrange(n)))
            for n in (30, 6)
        )
        rows.append(
            (text, *sorted(rng.choices(range(len(text) + 1), k=2)), replacement)
        )
    df = make_df(spark, "text string, start int, stop int, new string", rows)
    edited = df.withColumn(
        "after", splice_fingerprint(fingerprint("text"), *map(F.col, df.columns))
    )
    for row in collect_rows(
        edited.withColumn(
            "near", estimate_similarity(fingerprint("text"), "after.fingerprint")
        )
    ):
        text = row["text"] or ""
        replacement = row["new"] or ""
        expected = reference_fingerprint(
            text[: row["start"]] + replacement + text[row["stop"] :]
        )
        assert (
            row["after"]["fingerprint"] == expected
            and row["after"]["likeness"] == row["near"]
        )


@pytest.mark.parametrize(
    "rows",
    [[], [(7, "alone", None)], make_edge_case_rows()],
    ids=["empty", "one", "odd"],
)
def test_each_document_has_exactly_one_predecessor(spark, rows):
    pairs = collect_rows(compare_with_next(documents(spark, rows)))
    assert Counter(row["next_text"] for row in pairs) == Counter(
        text for _, text, _ in rows
    )
    fingerprints = {row["text"]: row["fingerprint"] for row in pairs}
    text_by_id = {row[0]: row[1] for row in rows}
    for row in pairs:
        assert (
            row["next_fingerprint"] == fingerprints[row["next_text"]]
            and row["row"] == "mine"
        )
        assert (row["near_next"] == 1) == (
            row["fingerprint"] == row["next_fingerprint"]
        )
        assert (
            row["doc_id"] not in range(1, 7)
            or row["next_text"] == text_by_id[row["doc_id"] + 1]
        )


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    many_lines = [str(number) for number in range(40_000)]
    texts = [
        "a\nb",
        "b\n\n \na\n",
        "a\nb\nb",
        "a\na\nb",
        "ab",
        "a b",
        "A\nb",
        "a\n" * 65_536,
    ]
    texts += [
        "\n".join(many_lines),
        "\n".join(reversed(many_lines)),
        "\n".join(many_lines[:-1]),
    ]
    rows = make_edge_case_rows() + [(0, text, None) for text in texts]
    results = [
        (row["fingerprint"], count_paragraphs(row["text"]))
        for row in collect_rows(fingerprint_documents(documents(spark, rows)))
    ]
    assert len(results) == len(rows)
    assert all((a[0] == b[0]) == (a[1] == b[1]) for a, b in combinations(results, 2))
    assert all(
        (set(digest) == {"0"}) == (not paragraphs) for digest, paragraphs in results
    )


def test_incremental_update_matches_full_recompute(spark):
    retained = generate_text(1)
    removed = generate_text(2)
    added = generate_text(3)
    rows = [
        (f"{removed}\n{retained}", added, removed, f"{retained}\n{added}"),
        (retained, None, retained, ""),
        (None, retained, None, retained),
    ]
    df = make_df(spark, "before string, more string, fewer string, after string", rows)
    is_match = update_fingerprint(
        fingerprint("before"), "more", "fewer"
    ) == fingerprint("after")
    assert collect_column(df.select(is_match.alias("agrees")), "agrees") == [True] * 3


@pytest.mark.parametrize("n_common", [0, 5, 10, 15, 20])
def test_similarity_approximates_jaccard_index(spark, n_common):
    corpus = [generate_text(seed, 12 * 40).split("\n") for seed in range(100)]
    rows = [
        (
            "\n".join(lines[:20]),
            "\n".join(random.sample(lines[20 - n_common : 40 - n_common], 20)),
        )
        for lines in corpus
    ]
    similarities = collect_column(
        make_df(spark, "a string, b string", rows).select(
            estimate_similarity(fingerprint("a"), fingerprint("b")).alias("near")
        ),
        "near",
    )
    expected = n_common / (40 - n_common)
    assert mean(similarities) == pytest.approx(expected, abs=0.04)
    assert all(
        0 <= similarity <= 1 and abs(similarity - expected) < 0.3
        for similarity in similarities
    )


def test_small_paragraph_edit_keeps_similarity_high(spark):
    paragraph = " ".join(reference_split_words(generate_text(1, 400)))
    pair = make_df(spark, "a string, b string", [(paragraph, f"{paragraph} and more")])
    assert (
        0.95
        < pair.select(estimate_similarity(fingerprint("a"), fingerprint("b"))).first()[
            0
        ]
        < 1
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(fingerprint_documents(documents(spark, []))) == []
