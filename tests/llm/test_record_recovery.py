"""Tests for recovering valid records from corrupted files and sharding an epoch across trainers."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest

from keelson.llm.records import framing
from keelson.llm.records.epochs import Epoch
from keelson.llm.records.record_set import RecordSet, write_sequences
from keelson.llm.records.recovery import iter_valid_frames, find_lost_records, reindex
from tests.support import make_df, collect_rows

SEQUENCE_SCHEMA = "doc_id long, token_ids array<int>"
ROWS = [(n, [70_000 + n, 0] * (n % 7)) for n in range(100)] + [
    (5, [1]),
    (5, [1]),
    (None, None),
]


@pytest.mark.parametrize("window_bytes", [0, 300, 1 << 20])
def test_recovers_exactly_the_uncorrupted_frames(window_bytes):
    rng = random.Random(window_bytes)
    for _ in range(20):
        sizes = rng.choices([0, 1, 12, 200, 70_000], [3, 3, 9, 9, 1], k=15)
        payloads = [rng.choice([bytes, rng.randbytes])(size) for size in sizes]
        frames = framing.encode_frames(pa.array(payloads)).to_pylist()
        # Simulate corruption by flipping bits and truncating the data.
        data, offsets = bytearray(b"".join(frames)), list(
            accumulate(map(len, frames), initial=0)
        )
        for frame_idx in rng.sample(range(15), 5):
            data[
                offsets[frame_idx]
                + rng.choice([0, 1, 7, 9, len(frames[frame_idx]) - 5, 15])
            ] ^= 1 << rng.randrange(8)
        data = bytes(data[: len(data) - rng.randrange(20)])
        batches = iter_valid_frames(pa.BufferReader(data), window_bytes)
        recovered = [
            pair
            for bounds, batch in batches
            for pair in zip(bounds.tolist(), batch.to_pylist())
        ]
        assert recovered == [
            (offset, payload)
            for offset, payload, frame in zip(offsets, payloads, frames)
            if data.startswith(frame, offset)
        ]


def test_reports_lost_records_and_reindexes_valid_records(spark, tmp_path):
    record_set = write_sequences(
        make_df(spark, SEQUENCE_SCHEMA, ROWS),
        100_000,
        str(tmp_path / "set"),
        file_bytes=1000,
    )
    index = collect_rows(record_set.index.orderBy("position"))
    original_rows = collect_rows(record_set.read())
    # Corrupt one record's length field and truncate one file to zero bytes.
    corrupted_entry = index[3]
    truncated_file = index[60]["file"]
    with open(tmp_path / "set" / "records" / corrupted_entry["file"], "r+b") as file:
        file.seek(corrupted_entry["offset"])
        file.write(b"\xff")
    (tmp_path / "set" / "records" / truncated_file).write_bytes(b"")
    lost_entries = [
        entry
        for entry in index
        if entry == corrupted_entry or entry["file"] == truncated_file
    ]
    assert (
        collect_rows(find_lost_records(record_set).orderBy("position")) == lost_entries
    )

    reindex(spark, str(tmp_path / "set"), str(tmp_path / "mended"))
    valid_rows = [
        row for row, entry in zip(original_rows, index) if entry not in lost_entries
    ]
    token_offsets = accumulate((row["n_tokens"] for row in valid_rows), initial=0)
    expected = [
        {**row, "position": i, "start": start}
        for i, (row, start) in enumerate(zip(valid_rows, token_offsets))
    ]
    assert collect_rows(RecordSet(spark, str(tmp_path / "mended")).read()) == expected


def test_reindex_accepts_empty_records_dir_and_rejects_missing_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        reindex(spark, str(tmp_path))
    (tmp_path / "records").mkdir()
    assert collect_rows(Epoch(reindex(spark, str(tmp_path)), seed=1).share(0, 2)) == []


def test_epoch_resumes_with_different_trainer_count(spark):
    record_set = write_sequences(
        make_df(spark, SEQUENCE_SCHEMA, ROWS), 100_000, file_bytes=1000
    )
    epoch = Epoch(record_set, seed=4)
    shuffled_rows = collect_rows(record_set.shuffled(4))
    assert collect_rows(epoch.share(1, 2)) == shuffled_rows[1::2]
    for trainer in range(3):
        assert (
            collect_rows(epoch.share(trainer, 3, n_used=40))
            == shuffled_rows[40 + trainer :: 3]
        )
    with pytest.raises(ValueError, match="trainers"):
        epoch.share(3, 3)
