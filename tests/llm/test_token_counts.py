"""Tests for token counts, checked against naive greedy matching and the tokenizers library's WordPiece."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from keelson.llm import arrays, queries
from keelson.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_rows,
    reference_split_words,
)
from tests.support import collect_by_key, collect_rows, read_raw_rows


def count_tokens_greedily(text: str | None, vocab: set[bytes]) -> int:
    count = 0
    for word in reference_split_words(text):
        suffix = f" {word}".encode()
        while suffix:
            suffix = suffix[
                next(
                    length
                    for length in range(min(len(suffix), 64), 0, -1)
                    if suffix[:length] in vocab
                ) :
            ]
            count += 1
    return count


@pytest.mark.parametrize("seed", range(10))
def test_token_counts_match_wordpiece_on_random_vocabularies(tmp_path, seed):
    rng = random.Random(seed)
    vocab = {
        rng.choice(["", "##"]) + "".join(rng.choices("abé", k=rng.randint(1, 6)))
        for _ in range(70)
    }
    reference_model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(["[UNK]", *vocab])}
    )
    Tokenizer(reference_model).save(str(tmp_path / "tokenizer.json"))
    automaton = LongestMatchAutomaton(
        read_word_pieces(str(tmp_path / "tokenizer.json"))
    )
    words = ["".join(rng.choices("abé", k=rng.randint(1, 14))) for _ in range(500)]
    expected = [
        sum(token.id != 0 for token in reference_model.tokenize(word)) for word in words
    ]
    assert automaton.count(*arrays.flat_bytes(pa.array(words))).tolist() == expected


def test_unknown_word_counts_as_one_token(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    (row,) = collect_rows(
        count_tokens(
            make_numbered_documents(spark, ["abcdz abcz b a"]),
            read_word_pieces(str(tmp_path / "vocab.txt")),
        )
    )
    assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == (4, 4 + 1 + 1 + 1, 2)


def test_handles_edge_case_rows_and_empty_input(spark, model_path):
    vocab = set(read_word_pieces(model_path))
    results = collect_rows(count_tokens(documents(spark, make_edge_case_rows()), vocab))
    assert len(results) == len(make_edge_case_rows())
    for row in results:
        expected = (
            len(reference_split_words(row["text"])),
            count_tokens_greedily(row["text"], vocab),
            0,
        )
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == expected
    assert collect_rows(count_tokens(documents(spark, []), [b" a"])) == []


def test_token_counts_match_reference_on_sample_corpus(spark, small_dir, model_path):
    counts_by_doc = collect_by_key(queries.token_counts(spark, small_dir), "doc_id")
    vocab = set(read_word_pieces(model_path))
    for doc in read_raw_rows(small_dir, "documents"):
        assert counts_by_doc[doc["doc_id"]]["n_tokens"] == count_tokens_greedily(
            doc["text"], vocab
        )
