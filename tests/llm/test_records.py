"""Tests for binary records, checked against a reference reader and the tokenizers library."""

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm import queries
from keelson.llm.records.checksums import crc32c
from keelson.llm.records.record_set import RecordSet, write_documents, write_sequences
from keelson.llm.records.tokenizing import TextEncoder, WordEncoder
from keelson.sources.files import Folder
from keelson.sources.task_files import new_file
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import make_df, collect_rows, read_raw_rows

SEQUENCE_SCHEMA = "doc_id long, token_ids array<int>"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.get_tokenizer_path(queries.RECORD_TOKENIZER)


def reference_token_ids(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def read_records_sequentially(record_set_dir: Path) -> list[dict]:
    """Read every frame in order and verify its checksums, without using the index."""
    records = []
    for file in sorted((record_set_dir / "records").iterdir()):
        data, offset = file.read_bytes(), 0
        while offset < len(data):
            end = offset + 12 + struct.unpack_from("<Q", data, offset)[0]
            for start, stop in ((offset, offset + 8), (offset + 12, end)):
                crc = bitwise_crc32c(data[start:stop])
                assert (
                    struct.unpack_from("<I", data, stop)[0]
                    == ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
                )
            doc_id, has_id, width = struct.unpack_from("<qHH", data, offset + 12)
            ids = [
                int.from_bytes(data[pos : pos + width], "little")
                for pos in range(offset + 24, end, width)
            ]
            records.append(
                {
                    "doc_id": doc_id if has_id else None,
                    "token_ids": ids,
                    "file": file.name,
                    "offset": offset,
                }
            )
            offset = end + 4
    return records


def test_crc32c_matches_bitwise_reference():
    rng = random.Random(1)
    messages = [
        b"123456789",
        *(rng.randbytes(size) for size in [*range(100), 4096, 70_001]),
        bytes(64),
    ]
    assert crc32c(pa.array(messages)).tolist() == [
        0xE3069283,
        *map(bitwise_crc32c, messages[1:]),
    ]


@pytest.mark.parametrize("known_word_bytes", [0, 1 << 20])
def test_word_encoder_matches_full_text_encoding(tokenizer_file, known_word_bytes):
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2028\0aZ9.'Σİßé東😀",
        "\u0301",
        "\u1100",
        "\u1161",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(2)
    encoder = WordEncoder(tokenizer_file, known_word_bytes)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
        ]
        assert encoder(pa.array(texts)).to_pylist() == reference_token_ids(
            tokenizer_file, texts
        )


def test_whitespace_preserving_tokenizer_requires_text_encoder():
    path = queries.get_tokenizer_path("byte_bpe_50k.json")
    texts = ["a  b\n\n c ", ""]
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(path)
    assert TextEncoder(path)(pa.array(texts)).to_pylist() == reference_token_ids(
        path, texts
    )


def test_edge_case_rows_are_consistent_across_files_index_and_reader(
    spark, tmp_path, tokenizer_file, many_partitions
):
    rows = make_edge_case_rows() + [
        (200 - n, generate_text(n), None) for n in range(60)
    ]
    output_dir = tmp_path / "with space é"
    record_set = write_documents(
        documents(spark, rows),
        WordEncoder(tokenizer_file),
        str(output_dir),
        2,
        file_bytes=2000,
    )
    records = read_records_sequentially(output_dir)
    expected_ids = reference_token_ids(tokenizer_file, [text for _, text, _ in rows])
    assert [record["doc_id"] for record in records] == sorted(
        (row[0] for row in rows), key=lambda i: (i is None, i or 0)
    )
    record_counts = Counter(
        (record["doc_id"], *record["token_ids"]) for record in records
    )
    assert record_counts == Counter(
        (row[0], *ids, 2) for row, ids in zip(rows, expected_ids)
    )
    assert len({record["file"] for record in records}) > 16

    token_offsets = list(
        accumulate((len(record["token_ids"]) for record in records), initial=0)
    )
    index = collect_rows(record_set.index.orderBy("position"))
    loaded_rows = collect_rows(RecordSet(spark, str(output_dir)).read())
    for position, (record, entry, row) in enumerate(
        zip(records, index, loaded_rows, strict=True)
    ):
        expected = {
            **record,
            "position": position,
            "start": token_offsets[position],
            "n_tokens": len(record["token_ids"]),
        }
        expected["n_bytes"] = 28 + 2 * expected["n_tokens"]
        assert all(
            actual == {name: expected[name] for name in actual}
            for actual in (entry, row)
        )
    assert (record_set.manifest["n_records"], record_set.manifest["n_tokens"]) == (
        len(rows),
        token_offsets[-1],
    )


def test_shuffled_and_random_access_reads(spark, tmp_path):
    rows = [(n, [70_000 + n] * (n % 5)) for n in range(300)] + [(300, None)]
    sequences_df = make_df(spark, SEQUENCE_SCHEMA, rows).withColumn(
        "turn", -F.col("doc_id")
    )
    record_set = write_sequences(
        sequences_df, 100_000, str(tmp_path), order=["turn"], file_bytes=1000
    )
    ordered_rows = collect_rows(record_set.read())
    assert [(row["doc_id"], row["token_ids"]) for row in ordered_rows] == [
        (n, ids or []) for n, ids in reversed(rows)
    ]
    shuffled, same_seed, other_seed = (
        collect_rows(record_set.shuffled(seed)) for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed != other_seed
        and sorted(shuffled, key=lambda row: row["position"]) == ordered_rows
    )
    assert (
        sum(
            abs(a["position"] - b["position"]) == 1
            for a, b in zip(shuffled, shuffled[1:])
        )
        < 10
    )
    duplicated_df = record_set.index.filter("doc_id = 2").withColumn(
        "copy", F.explode(F.lit([1, 2]))
    )
    assert [
        row["token_ids"] for row in collect_rows(record_set.fetch(duplicated_df, True))
    ] == [struct.pack("<2I", 70_002, 70_002)] * 2
    with pytest.raises(FileExistsError):
        write_sequences(sequences_df, 100_000, str(tmp_path))


@pytest.mark.parametrize(
    "place",
    [0, 9, 25, 31, None],
    ids=["length", "its sum", "ids", "their sum", "cut short"],
)
def test_fetch_fails_only_for_corrupted_record(spark, tmp_path, place):
    record_set = write_sequences(
        make_df(spark, SEQUENCE_SCHEMA, [(n, [n, n]) for n in range(3)]),
        10,
        str(tmp_path),
    )
    (file,) = (tmp_path / "records").iterdir()
    # Corrupt the last record by flipping a bit or truncating it.
    data = bytearray(file.read_bytes())
    if place is not None:
        data[64 + place] ^= 1
    file.write_bytes(data[:70] if place is None else data)
    assert len(record_set.fetch(record_set.index.filter("doc_id < 2")).collect()) == 2
    with pytest.raises(PythonException, match="damaged record at offset 64"):
        record_set.fetch(record_set.index).collect()


def test_failed_write_leaves_no_readable_record_set(spark, tmp_path):
    with pytest.raises(PythonException, match="too large for 2 bytes"):
        write_sequences(
            make_df(spark, SEQUENCE_SCHEMA, [(1, [70_000])]), 10, str(tmp_path)
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["records"]


def test_file_write_is_atomic_across_task_retries(spark, tmp_path):
    uri = f"{Folder(spark, str(tmp_path)).uri}/part"
    with pytest.raises(KeyboardInterrupt), new_file(uri) as out:
        out.write(b"ha")
        raise KeyboardInterrupt
    assert not (tmp_path / "part").exists()
    for _ in range(2):
        with new_file(uri) as out:
            out.write(b"whole")
    assert (tmp_path / "part").read_bytes() == b"whole"


def test_duplicate_rows_are_distributed_across_write_tasks(spark, many_partitions):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        F.lit(1).alias("doc_id"), F.lit([5]).alias("token_ids")
    )
    rows_per_file = [
        row["count"]
        for row in write_sequences(duplicates_df, 10)
        .index.groupBy("file")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 4000 and max(rows_per_file) <= 1000


def test_empty_input_writes_empty_record_set(spark, tokenizer_file):
    record_set = write_documents(documents(spark, []), TextEncoder(tokenizer_file))
    assert (
        collect_rows(record_set.read()) == collect_rows(record_set.shuffled(1)) == []
        and record_set.manifest["n_bytes"] == 0
    )


def test_token_records_match_reference_on_sample_corpus(
    spark, small_dir, tokenizer_file
):
    docs = sorted(read_raw_rows(small_dir, "documents"), key=lambda doc: doc["doc_id"])
    sequences = [
        [*ids, 2]
        for ids in reference_token_ids(tokenizer_file, [doc["text"] for doc in docs])
    ]
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc, ids, start in zip(
            docs, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
    assert queries.token_records(spark, small_dir).collect() == expected
