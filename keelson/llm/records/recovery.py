"""Recover records after file corruption or the loss of the index.

Frames are length-prefixed, so a task can scan a file without an index. After a corrupt frame it resynchronizes at the
next eight bytes that are followed by their own checksum. The record files are never modified.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keelson.llm import arrays
from keelson.llm.records import framing
from keelson.llm.records.record_set import RECORDS, SUFFIX, RecordSet, write_index
from keelson.llm.tables import working_tables
from keelson.scratch import new_scratch_path
from keelson.sources.files import Folder
from keelson.sources.task_files import open_file

_SEARCH_BYTES = 64 << 10


def scan_files(
    spark: SparkSession, records_dir: str, window_bytes: int = arrays.BATCH_BYTES
) -> DataFrame:
    """Scan a directory of record files for valid records without using the index. Only the file listing is eager.

    Each row has `doc_id`, `n_tokens`, `id_bytes`, `file`, `offset` and `n_bytes`. An empty directory or empty files
    produce no rows.
    """
    folder = Folder(spark, records_dir)
    filenames = [name for name in folder.names_in("") if name.endswith(SUFFIX)]
    uri = folder.uri

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with open_file(f"{uri}/{name}") as source:
                for bounds, payloads in iter_valid_frames(source, window_bytes):
                    locations = {
                        "file": [name] * len(payloads),
                        "offset": bounds[:-1],
                        "n_bytes": np.diff(bounds),
                    }
                    yield pa.record_batch({**framing.describe(payloads), **locations})

    files = spark.createDataFrame(
        pa.table({"file": pa.array(filenames, pa.string())})
    ).repartition(max(len(filenames), 1))
    return files.mapInArrow(
        scan_partition,
        "doc_id long, n_tokens long, id_bytes long, file string, offset long, n_bytes long",
    )


def find_lost_records(records: RecordSet) -> DataFrame:
    """Return the index rows of records that need re-encoding: corrupt, truncated or in a missing file."""
    valid_entries = scan_files(records.index.sparkSession, records.records_dir)
    return records.index.join(
        valid_entries, ["file", "offset", "n_bytes"], "anti"
    ).select(*records.index.columns)


def reindex(
    spark: SparkSession,
    path: str,
    new_path: str | None = None,
    end_id: int | None = None,
) -> RecordSet:
    """Index the valid records under `path` as a new record set, in order and numbered consecutively, without copying.

    The old index and manifest are not read, so `end_id` is recorded as given. The files do not show whether the write
    job finished; any records it never wrote are missing from the new record set.
    """
    source = Folder(spark, path).qualified()
    if not source.exists(RECORDS):
        raise FileNotFoundError(f"{source.path} holds no records")
    with working_tables(spark) as store:
        valid_entries = store(scan_files(spark, source.path_of(RECORDS)))
        id_widths = [
            row.id_bytes
            for row in valid_entries.select("id_bytes").distinct().collect()
        ]
        if len(id_widths) > 1:
            raise ValueError(
                f"{source.path} mixes records with ids of {sorted(id_widths)} bytes"
            )
        metadata = {
            "id_bytes": max(id_widths, default=2),
            "end_id": end_id,
            "records_dir": source.path_of(RECORDS),
        }
        return write_index(
            valid_entries.drop("id_bytes"),
            Folder(spark, new_path or new_scratch_path(spark, "records")),
            metadata,
        )


def iter_valid_frames(
    source: pa.NativeFile, window_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the file offset bounds and payloads of each contiguous run of valid frames."""
    offset = 0
    while offset < source.size():
        bounds = _read_frame_bounds(source, offset, window_bytes)
        n_valid = 0
        if len(bounds) > 1:
            payloads, corrupt_indices = framing.decode_frames(
                arrays.to_binary_array(_read_bytes(source, offset, bounds[-1]), bounds)
            )
            n_valid = int(corrupt_indices.min(initial=len(payloads)))
        if n_valid:
            yield offset + bounds[: n_valid + 1], payloads[:n_valid]
            offset += int(bounds[n_valid])
        else:
            offset = _find_next_frame(source, offset + 1)


def _read_frame_bounds(
    source: pa.NativeFile, offset: int, window_bytes: int
) -> np.ndarray:
    """Return the bounds, relative to `offset`, of frames that start in the window, assuming their lengths are valid."""
    window = _read_bytes(source, offset, window_bytes + framing.BEFORE_PAYLOAD)
    remaining_bytes = source.size() - offset
    bounds = [0]
    while bounds[-1] + framing.BEFORE_PAYLOAD <= len(window):
        (length,) = struct.unpack_from("<Q", window, bounds[-1])
        end = bounds[-1] + framing.BEFORE_PAYLOAD + length + framing.AFTER_PAYLOAD
        if end > remaining_bytes:
            break
        bounds.append(end)
    return np.array(bounds)


def _find_next_frame(source: pa.NativeFile, offset: int) -> int:
    for start in range(offset, source.size(), _SEARCH_BYTES):
        frame_starts = framing.find_frame_starts(
            _read_bytes(source, start, _SEARCH_BYTES + framing.BEFORE_PAYLOAD)
        )
        if len(frame_starts):
            return start + int(frame_starts[0])
    return source.size()


def _read_bytes(source: pa.NativeFile, offset: int, n_bytes: int) -> np.ndarray:
    return np.frombuffer(
        source.read_at(min(n_bytes, source.size() - offset), offset), np.uint8
    )
