"""Tests for SentencePiece encoding and decoding: parity with the sentencepiece library, and round trips."""

import pickle
import random
import struct
import subprocess
import sys

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from keelson.llm import queries
from keelson.llm.pieces.coding import Decoder, Encoder, decode_pieces, encode_pieces
from keelson.llm.pieces.model_file import CONTROL, NORMAL, UNKNOWN, read_piece_model
from keelson.llm.shipping import WithCode
from tests.llm.corpus import documents, get_executed_plan, make_edge_case_rows
from tests.support import (
    collect_column,
    make_df,
    collect_by_key,
    collect_rows,
    read_raw_rows,
)


def write_model(
    path, scores: dict[str, float], model_type: int, piece_type: int = NORMAL
) -> str:
    """Write a synthetic model that has no byte fallback and collapses repeated spaces, and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([8 * field_number + 2, len(payload)]) + payload

    vocab = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        *((text, score, piece_type) for text, score in scores.items()),
    ]
    pieces = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, type_id),
        )
        for text, score, type_id in vocab
    ]
    path.write_bytes(b"".join(pieces) + encode_field(2, bytes([24, model_type])))
    return str(path)


def test_bpe_ids_match_sentencepiece_on_random_piece_sequences(model_path):
    model = read_piece_model(model_path)
    rng = random.Random(1)
    fragments = [*model.text_pieces(), *[" "] * 3000, *["😀𝔘\n\x00"] * 300]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(20))).replace("▁", " ")
        for _ in range(3000)
    ]
    texts += [char * length + "x" for char in " a=" for length in range(70)]
    token_ids = Encoder(model).encode(pa.array(texts))
    assert token_ids.to_pylist() == SentencePieceProcessor(
        model_file=model_path
    ).encode(texts)
    assert Decoder(model).decode(token_ids).to_pylist() == texts


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(5))
def test_matches_sentencepiece_with_tied_scores_and_unknown_characters(
    tmp_path, model_type, seed
):
    rng = random.Random(seed)
    subwords = ["".join(rng.choices("abé▁", k=rng.randint(2, 5))) for _ in range(120)]
    path = write_model(
        tmp_path / "m.model",
        {text: -rng.randint(1, 24) / 4 for text in [*"abé▁", *subwords]},
        model_type,
    )
    texts = [
        "".join(rng.choices("aaabbbéé ?", k=rng.randrange(30))) for _ in range(500)
    ]
    texts.append("".join(rng.choices("ab", k=3_000)))
    encoded = Encoder(read_piece_model(path)).encode(pa.array(texts))
    assert encoded.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


@pytest.mark.parametrize(("model_type", "kind"), [(3, NORMAL), (1, 4)])
def test_rejects_unsupported_models(tmp_path, model_type, kind):
    with pytest.raises(ValueError):
        read_piece_model(write_model(tmp_path / "m.model", {"a": -1}, model_type, kind))


def test_broadcast_encoder_works_without_keelson_installed(model_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['keelson'] = None; "
        "print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['Hello'])).to_pylist())"
    )
    payload = pickle.dumps(WithCode(Encoder(read_piece_model(model_path))))
    stdout = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True, check=True
    ).stdout
    assert stdout.decode().strip() == str(
        SentencePieceProcessor(model_file=model_path).encode(["Hello"])
    )


def test_edge_case_rows_round_trip(spark, model_path):
    rows = [*make_edge_case_rows(), (20, "the sign ▁ reads as a space", None)]
    actual = collect_rows(
        decode_pieces(
            encode_pieces(documents(spark, rows), model_path),
            model_path,
            into="decoded",
        )
    )
    processor = SentencePieceProcessor(model_file=model_path)
    assert len(actual) == len(rows)
    for row in actual:
        assert row["token_ids"] == processor.encode(row["text"] or "") and row[
            "n_tokens"
        ] == len(row["token_ids"])
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")
        assert row["round_trip"] == (row["doc_id"] != 20)


def test_decoding_handles_invalid_token_ids(spark, model_path):
    hello_ids = SentencePieceProcessor(model_file=model_path).encode("Hello")
    sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -5],
        [10**6],
        [3 + 0xFF],
        [1, 2],
    ]
    decoded_df = decode_pieces(
        make_df(spark, "id int, token_ids array<int>", enumerate(sequences)), model_path
    )
    assert collect_column(decoded_df, "text", "id") == [
        "",
        "",
        "Hello",
        "Hello ⁇  ⁇ ",
        " ⁇ ",
        "\ufffd",
        "",
    ]


def test_encodes_sample_corpus_in_one_pass_without_shuffle(
    spark, sample_dir, model_path
):
    encoded_df = queries.encoded_documents(spark, sample_dir)
    assert get_executed_plan(encoded_df).count(
        "batched("
    ) == 1 and "Exchange" not in get_executed_plan(encoded_df)
    encoded_by_id = collect_by_key(encoded_df, "doc_id")
    processor = SentencePieceProcessor(model_file=model_path)
    for row in read_raw_rows(sample_dir, "documents"):
        assert encoded_by_id[row["doc_id"]]["token_ids"] == processor.encode(
            row["text"]
        )
        assert encoded_by_id[row["doc_id"]]["round_trip"]
