"""Tests for license scanning against a brute-force search of all word n-grams. Corrupted notices are synthetic."""

import random
import re

import pyarrow as pa

from keelson.llm import queries
from keelson.llm.licenses import NOTICES, NoticeMatcher, scan_licenses
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_by_key, collect_rows, read_raw_rows

BASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def tokenize_notice(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def apply_random_edits(phrase: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(phrase) + 1)
        phrase = (
            phrase[:pos]
            + rng.choice(["x", "é", " ", ""])
            + phrase[pos + rng.randrange(2) :]
        )
    return phrase


def test_corrupted_notice_matches_iff_within_max_edits():
    rng = random.Random(1)
    for notice in NOTICES:
        texts = [
            f"é a {apply_random_edits(notice.phrase, rng.randrange(notice.max_edits + 3), rng)} b"
            for _ in range(60)
        ]
        for text, result in zip(
            texts, NoticeMatcher([notice]).scan(pa.array(texts)).to_pylist()
        ):
            words = tokenize_notice(text)
            ngrams = [
                " ".join(words[start:end])
                for end in range(len(words) + 1)
                for start in range(end)
            ]
            distances = [
                edit_distance(ngram, notice.phrase)
                for ngram in ngrams
                if abs(len(ngram) - len(notice.phrase)) <= notice.max_edits
            ]
            min_distance = min(distances, default=99)
            assert [match["edits"] for match in result["notices"]] == (
                [min_distance] if min_distance <= notice.max_edits else []
            ), text


def test_spans_and_word_indices_refer_to_original_text(spark):
    texts = [
        "© 2020 Ünï — ALL\n\trights, Reserved. CC-BY-NC; cc by",
        "GNU Genera1  Public Licence!",
        "acc by, cc bye, all rights, général_public",
        generate_text(1, 50_000) + "(all rights reserved)",
    ]
    scanned = collect_by_key(
        scan_licenses(make_numbered_documents(spark, texts)), "doc_id"
    )
    matches = [
        [
            (match["word"], match["edits"], text[match["start"] : match["end"]])
            for match in scanned[n]["notices"]
        ]
        for n, text in enumerate(texts)
    ]
    assert matches == [
        [
            (4, 0, "ALL\n\trights, Reserved"),
            (7, 0, "CC-BY"),
            (7, 0, "CC-BY-NC"),
            (10, 0, "cc by"),
        ],
        [(1, 2, "Genera1  Public Licence")],
        [],
        [(50_000, 0, "all rights reserved")],
    ]
    summaries = [(scanned[n]["labels"], scanned[n]["score"]) for n in range(3)]
    assert summaries == [
        ("cc-by,cc-by-nc,reserved", 1.0),
        ("gpl", 1 - 2 / 22),
        ("", 0.0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned = collect_rows(scan_licenses(documents(spark, make_edge_case_rows())))
    assert len(scanned) == len(make_edge_case_rows())
    assert all(
        (row["n_words"], row["notices"], row["labels"])
        == (len(tokenize_notice(row["text"])), [], "")
        for row in scanned
    )
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_sample_corpus_matches_brute_force_search(spark, sample_dir):
    scanned = collect_by_key(queries.license_notices(spark, sample_dir), "doc_id")
    for doc in read_raw_rows(sample_dir, "documents"):
        words, row = tokenize_notice(doc["text"]), scanned[doc["doc_id"]]
        ngrams = {
            (pos, " ".join(words[pos : pos + length]))
            for pos in range(len(words))
            for length in (2, 3)
        }
        matches = [
            (pos, BASE_LABELS[ngram]) for pos, ngram in ngrams if ngram in BASE_LABELS
        ]
        starts = [pos for pos, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(matches),
            ",".join(sorted(labels)),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert labels <= set(row["labels"].split(","))
    assert {"mit", "apache", "gpl"} <= {
        label for row in scanned.values() for label in row["labels"].split(",")
    }
