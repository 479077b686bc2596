"""Write token sequences as files of framed records, and read them back in order or shuffled.

    <path>/records/part-<task>-<number>.tfrecord   the records; sorted by name, the files form one sequence
    <path>/index/                                  Parquet: each record's position in that sequence and file offset
    <path>/manifest.json                           the totals; written last, so it marks the record set as complete

Rows are range-partitioned and sorted, and each task streams its partition into its own files. Task retries are
idempotent. Shuffling the records re-sorts only the index, and the records are then fetched by offset.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import arrays
from keelson.llm.records import framing
from keelson.llm.records.tokenizing import TextEncoder
from keelson.llm.running import with_running_totals
from keelson.llm.shipping import broadcast
from keelson.llm.tables import stored, working_tables
from keelson.llm.text import column_named, null_to_empty
from keelson.scratch import new_scratch_path
from keelson.sources.files import Folder
from keelson.sources.task_files import new_file, open_file

FILE_BYTES = 256 << 20
BYTES_PER_READER = 32 << 20

RECORDS, SUFFIX = "records", ".tfrecord"
_INDEX, _MANIFEST = "index", "manifest.json"


class RecordSet:
    """A directory of record files with an index and a manifest.

    `index` has one row per record: its zero-based `position`, `doc_id`, `start` (the number of preceding tokens),
    `n_tokens`, and the `file`, `offset` and `n_bytes` of its frame.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.path = folder.path
        self.manifest = json.loads(folder.read_text(_MANIFEST))
        self.records_dir = self.manifest.get("records_dir", folder.path_of(RECORDS))
        self.index = spark.read.parquet(folder.path_of(_INDEX))

    def read(self, packed: bool = False) -> DataFrame:
        """Read all records in write order. See `fetch` for the output schema."""
        return self.fetch_sorted(self.index, [F.col("position")], packed)

    def shuffled(self, seed: int, packed: bool = False) -> DataFrame:
        """Read all records in a pseudo-random order determined only by the seed. See `fetch` for the output schema."""
        return self.fetch_sorted(self.index, shuffle_sort_keys(seed), packed)

    def fetch(self, entries: DataFrame, packed: bool = False) -> DataFrame:
        """Return `position`, `start`, `doc_id`, `n_tokens` and `token_ids` for the given index rows, preserving order.

        `token_ids` is an array or, if `packed`, a binary value of little-endian 32-bit integers. Only the requested
        frames are read, and the job fails on a corrupt or truncated frame.
        """
        records_uri = Folder(entries.sparkSession, self.records_dir).uri
        id_bytes = self.manifest["id_bytes"]

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in arrays.bounded_slices(
                    batch["n_bytes"].to_numpy(), arrays.BATCH_BYTES
                ):
                    doc_ids, ids, offsets = framing.deserialize(
                        _read_payloads(records_uri, batch[chunk]), id_bytes
                    )
                    ids = ids.astype("<i4")
                    token_ids = (
                        arrays.to_binary_array(ids, 4 * offsets)
                        if packed
                        else arrays.to_list_array(ids, offsets)
                    )
                    yield pa.record_batch(
                        {
                            "position": batch["position"][chunk],
                            "start": batch["start"][chunk],
                            "doc_id": doc_ids,
                            "n_tokens": np.diff(offsets),
                            "token_ids": (
                                token_ids.cast(pa.binary()) if packed else token_ids
                            ),
                        }
                    )

        ids_type = "binary" if packed else "array<int>"
        return entries.mapInArrow(
            read_partition,
            f"position long, start long, doc_id long, n_tokens long, token_ids {ids_type}",
        )

    def fetch_sorted(
        self,
        entries: DataFrame,
        order: Sequence[Column],
        packed: bool = False,
        fraction: float = 1.0,
    ) -> DataFrame:
        """Fetch `entries` sorted by `order`. `fraction` is the approximate fraction of the record set they cover."""
        # Spark would size the partitions by the index, which is much smaller than the records it references.
        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            int(fraction * self.manifest["n_bytes"]) // BYTES_PER_READER, parallelism
        )
        return self.fetch(
            entries.repartitionByRange(n_partitions, *order).sortWithinPartitions(
                *order
            ),
            packed,
        )


def shuffle_sort_keys(seed: int) -> list[Column]:
    """Return sort keys that put an index in a deterministic pseudo-random order."""
    return [F.xxhash64(F.lit(seed), "position"), F.col("position")]


def write_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str | None = None,
    end_id: int | None = None,
    order: Sequence[str] = (),
    doc_id: str = "doc_id",
    text: str = "text",
    file_bytes: int = FILE_BYTES,
) -> RecordSet:
    """Tokenize each document and write its token ids, followed by `end_id`, as one record.

    `path` must be new and defaults to the shared scratch space. Records are sorted ascending by the `order` columns
    and then by the integer `doc_id`, nulls last, with ties broken by a content hash. A null `doc_id` is preserved, null
    text is treated as empty, and rows are not deduplicated. Documents are never split, so a file can exceed
    `file_bytes` by one record. Empty input produces no record files. Other columns are ignored regardless of name.
    """
    broadcast_encoder = broadcast(docs.sparkSession, encoder)
    sized_df = _sort_records(
        docs, null_to_empty(column_named(text)), order, doc_id
    ).withColumn("size", F.octet_length("content"))
    return _write_record_set(
        sized_df,
        lambda texts: broadcast_encoder.value(texts),
        encoder.vocabulary_size,
        path,
        end_id,
        file_bytes,
    )


def write_sequences(
    sequences: DataFrame,
    vocabulary_size: int,
    path: str | None = None,
    end_id: int | None = None,
    order: Sequence[str] = (),
    doc_id: str = "doc_id",
    token_ids: str = "token_ids",
    file_bytes: int = FILE_BYTES,
) -> RecordSet:
    """Write pre-tokenized rows as records, in the same way as `write_documents`.

    A null array is treated as empty. A token id that does not fit the storage width fails the job.
    """
    sorted_df = _sort_records(
        sequences, F.coalesce(column_named(token_ids), F.array()), order, doc_id
    )
    sized_df = sorted_df.withColumn("size", 4 * F.size("content").cast("long"))
    return _write_record_set(
        sized_df, lambda ids: ids, vocabulary_size, path, end_id, file_bytes
    )


def write_index(entries: DataFrame, folder: Folder, metadata: dict) -> RecordSet:
    """Finalize a record set: index the materialized `entries`, then write a manifest with totals and `metadata`."""
    increments = {"position": F.lit(1), "start": F.col("n_tokens")}
    with working_tables(entries.sparkSession) as store:
        running_totals = with_running_totals(
            entries, ["file", "offset"], increments, store=store
        )
        exclusive_totals = [
            (F.col(name) - increment).alias(name)
            for name, increment in increments.items()
        ]
        index = stored(
            running_totals.select(*exclusive_totals, *entries.columns),
            folder.path_of(_INDEX),
        )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("n_tokens", "n_bytes")]
    totals = index.agg(F.count("*").alias("n_records"), *sums).first().asDict()
    folder.publish_text(_MANIFEST, json.dumps({**totals, **metadata}, indent=2))
    return RecordSet(entries.sparkSession, folder.path)


def _sort_records(
    df: DataFrame, content: Column, order: Sequence[str], doc_id: str
) -> DataFrame:
    """Return `doc_id` and `content`, sorted. The last sort key spreads duplicate rows across tasks to avoid skew."""
    sort_keys = [
        *map(column_named, (*order, doc_id)),
        F.xxhash64(content),
        F.spark_partition_id(),
    ]
    key_names = [f"key_{i}" for i in range(len(sort_keys))]
    keyed_df = df.select(column_named(doc_id).cast("long"), content, *sort_keys).toDF(
        "doc_id", "content", *key_names
    )
    return keyed_df.orderBy(*map(F.asc_nulls_last, key_names)).drop(*key_names)


def _write_record_set(
    df: DataFrame,
    to_ids: Callable[[pa.Array], pa.Array],
    vocabulary_size: int,
    path: str | None,
    end_id: int | None,
    file_bytes: int,
) -> RecordSet:
    spark = df.sparkSession
    folder = Folder(spark, path or new_scratch_path(spark, "records"))
    if folder.exists(RECORDS):
        raise FileExistsError(f"{folder.path} already holds records")
    folder.make_folder(RECORDS)
    records_uri = Folder(spark, folder.path_of(RECORDS)).uri
    id_bytes = 2 if max(vocabulary_size - 1, end_id or 0) < 1 << 16 else 4

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.bounded_slices(
                batch["size"].to_numpy(), arrays.BATCH_BYTES
            ):
                doc_ids = batch["doc_id"][chunk]
                sequences = to_ids(batch["content"][chunk])
                frames = framing.encode_frames(
                    framing.serialize(doc_ids, sequences, id_bytes, end_id)
                )
                n_tokens = pc.list_value_length(sequences).to_numpy().astype(
                    np.int64
                ) + (end_id is not None)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "n_tokens": n_tokens, "frame": frames}
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(
            encode_batches(batches),
            records_uri,
            TaskContext.get().partitionId(),
            file_bytes,
        )

    with working_tables(spark) as store:
        entries = store(
            df.mapInArrow(
                write_partition,
                "doc_id long, n_tokens long, file string, offset long, n_bytes long",
            )
        )
        return write_index(entries, folder, {"id_bytes": id_bytes, "end_id": end_id})


def _write_files(
    batches: Iterator[pa.RecordBatch],
    records_uri: str,
    partition_id: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Stream one partition's frames to its files and yield their index entries."""
    for file_number, file_batches in groupby(
        _split_batches_by_file(batches, file_bytes), itemgetter(0)
    ):
        filename = f"part-{partition_id:08d}-{file_number:06d}{SUFFIX}"
        with new_file(f"{records_uri}/{filename}") as out:
            for _, batch in file_batches:
                data, offsets = arrays.flat_bytes(batch["frame"])
                locations = {
                    "file": [filename] * len(batch),
                    "offset": out.tell() + offsets[:-1],
                    "n_bytes": np.diff(offsets),
                }
                out.write(data)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": batch["n_tokens"],
                        **locations,
                    }
                )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at file boundaries, which depend only on the frames and not on how they are batched."""
    bytes_written = 0
    for batch in batches:
        offsets = bytes_written + arrays.lengths_to_offsets(
            pc.binary_length(batch["frame"]).to_numpy()
        )
        file_numbers = offsets[:-1] // file_bytes
        bytes_written = offsets[-1]
        for run in arrays.run_slices(file_numbers):
            yield int(file_numbers[run.start]), batch[run]


def _read_payloads(records_uri: str, entries: pa.RecordBatch) -> pa.Array:
    """Read and verify the entries' payloads, opening each file once and coalescing reads of contiguous frames."""
    sort_indices = pc.sort_indices(
        entries, [("file", "ascending"), ("offset", "ascending")]
    )
    entries = entries.take(sort_indices)
    offsets = entries["offset"].to_numpy()
    bounds = arrays.lengths_to_offsets(entries["n_bytes"].to_numpy())
    data = np.zeros(bounds[-1], np.uint8)
    for file_slice in arrays.run_slices(
        entries["file"].dictionary_encode().indices.to_numpy()
    ):
        with open_file(f"{records_uri}/{entries['file'][file_slice.start]}") as source:
            for run in arrays.run_slices(offsets[file_slice] - bounds[file_slice]):
                start, stop = file_slice.start + run.start, file_slice.start + run.stop
                chunk = source.read_at(
                    bounds[stop] - bounds[start], min(offsets[start], source.size())
                )
                data[bounds[start] : bounds[start] + len(chunk)] = np.frombuffer(
                    chunk, np.uint8
                )
    payloads, corrupt_indices = framing.decode_frames(
        arrays.to_binary_array(data, bounds)
    )
    if len(corrupt_indices):
        raise OSError(
            f"damaged record at offset {offsets[corrupt_indices[0]]} of {entries['file'][int(corrupt_indices[0])]}"
        )
    return payloads.take(np.argsort(sort_indices))
