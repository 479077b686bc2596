"""Output partitioned by ship, so that one ship's results can be read without scanning the rest of the fleet.

Tasks read and write the many small files directly, because Spark's built-in writers and readers would move and list
each file sequentially on the driver.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.cells import safe_folder_name
from keelson.maintenance.events import ALIGNED_COLUMNS
from keelson.maintenance.history import get_latest_propeller_condition
from keelson.operators.joins import salted_join
from keelson.operators.shaping import repartition_if_needed
from keelson.sources.files import Folder
from keelson.sources.store import Store
from keelson.sources.task_files import is_file, new_file, open_file
from keelson.speed_loss.series import LOSS_COLUMNS
from keelson.speed_loss.state import (
    ATTRIBUTION_COLUMNS,
    LATEST_COLUMNS,
    compute_ship_states,
)

SHIPS_DIR = "ships"
LATEST = "latest"
HISTORY = "history"
TIMELINE = "maintenance-timeline"

# The file manifest is stored next to the ship partitions. Its underscore prefix hides it from directory scans.
_LISTING = "_listing/files"
_LISTING_SCHEMA = "ship_id string, file_kind string, file string"
_READ_BYTES = 1 << 22


def publish_ship_files(series: DataFrame, events: DataFrame, store: Store) -> None:
    """Overwrite all `ship=<safe_folder_name(id)>` partitions, each with one `file_kind=` subdirectory per output.

    Each output is JSON Lines sorted by day, with `ship_id`, `day` and one `record` per line. A ship with no events
    gets an empty timeline file. All output is under `store.location(SHIPS_DIR)`, with no files from previous runs.
    """
    ships = series.select("ship_id").distinct()
    states = compute_ship_states(series).join(
        get_latest_propeller_condition(events), "ship_id", "left"
    )
    timelines = salted_join(events, ships, ["ship_id"], "event_id")
    ships_without_events = ships.join(
        events.select("ship_id").distinct(), "ship_id", "anti"
    )
    lines = (
        _to_output_lines(
            states,
            LATEST,
            "day",
            (*LATEST_COLUMNS, "propeller_condition", *ATTRIBUTION_COLUMNS),
        )
        .unionByName(_to_output_lines(series, HISTORY, "day", LOSS_COLUMNS))
        .unionByName(
            _to_output_lines(timelines, TIMELINE, "event_day", ALIGNED_COLUMNS)
        )
        .unionByName(
            ships_without_events.withColumn("file_kind", F.lit(TIMELINE)),
            allowMissingColumns=True,
        )
        .orderBy(
            "ship_id", "file_kind", "day", F.variant_get("record", "$.event_id", "long")
        )
    )
    subfolder = F.concat(
        F.lit("ship="),
        safe_folder_name(F.col("ship_id")),
        F.lit("/file_kind="),
        "file_kind",
    )
    json_col = F.to_json(
        F.struct("ship_id", "day", "record"), {"ignoreNullFields": "false"}
    )
    text_col = F.when(F.isnull("record"), "").otherwise(F.concat(json_col, F.lit("\n")))
    text_df = lines.select(
        "ship_id", "file_kind", subfolder.alias("subfolder"), text_col.alias("text")
    )

    def write_partitions(path: str) -> None:
        folder = Folder(store.spark, path)
        text_df.mapInArrow(
            partial(_write_files, folder.uri), _LISTING_SCHEMA
        ).write.parquet(folder.path_of(_LISTING))

    with store.commit() as commit:
        commit.replace_folder(SHIPS_DIR, write_partitions)


def build_file_inventory(store: Store) -> DataFrame:
    """Return the record count and day range for each ship and output on disk. Missing outputs are omitted."""
    folder = Folder(store.spark, store.location(SHIPS_DIR))
    manifest = repartition_if_needed(
        store.spark.read.schema(_LISTING_SCHEMA).parquet(folder.path_of(_LISTING))
    )
    text_df = manifest.mapInArrow(
        partial(_read_files, folder.uri),
        "ship_id string, file_kind string, text string",
    )
    lines = text_df.select(
        "ship_id", "file_kind", F.explode(F.split("text", "\n")).alias("line")
    )
    records = lines.withColumn(
        "line", F.explode(F.array(F.from_json("line", "ship_id string, day int")))
    )
    grouped_records = records.groupBy(
        F.coalesce("line.ship_id", "ship_id").alias("ship_id"), "file_kind"
    )
    day_range_aggs = [
        F.min("line.day").alias("first_day"),
        F.max("line.day").alias("last_day"),
    ]
    return grouped_records.agg(F.count("line.day").alias("n_records"), *day_range_aggs)


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's sorted lines and yield its manifest rows. An output spanning tasks gets one part file per task."""

    def iter_chunks() -> Iterator[tuple[list[str], str]]:
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["subfolder"]).run_ends.to_pylist()]
            ):
                output_key = [
                    batch[name][start].as_py()
                    for name in ("ship_id", "file_kind", "subfolder")
                ]
                yield output_key, "".join(batch["text"][start:end].to_pylist())

    manifest_rows = []
    for (ship_id, kind, subfolder), chunks in groupby(iter_chunks(), itemgetter(0)):
        _, first_chunk = next(chunks)
        path = (
            f"{subfolder}/part-{TaskContext.get().partitionId():06d}.json"
            if first_chunk
            else f"{subfolder}/empty.json"
        )
        with new_file(f"{root}/{path}") as stream:
            stream.write(first_chunk.encode())
            stream.writelines(text.encode() for _, text in chunks)
        manifest_rows.append({"ship_id": ship_id, "file_kind": kind, "file": path})
    if manifest_rows:
        yield pa.RecordBatch.from_pylist(manifest_rows)


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the files in the manifest in chunks of complete lines, skipping files that no longer exist."""
    buffered_rows, buffered_bytes = [], 0
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        uri = f"{root}/{manifest_row.pop('file')}"
        for chunk in _read_line_chunks(uri) if is_file(uri) else ():
            buffered_rows.append({**manifest_row, "text": chunk.decode()})
            if (buffered_bytes := buffered_bytes + len(chunk)) >= _READ_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows)
                buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows)


def _read_line_chunks(uri: str) -> Iterator[bytes]:
    remainder = b""
    with open_file(uri) as stream:
        while chunk := stream.read(_READ_BYTES):
            lines, _, remainder = (remainder + chunk).rpartition(b"\n")
            yield lines
    yield remainder


def _to_output_lines(
    df: DataFrame, kind: str, day: str, fields: Sequence[str]
) -> DataFrame:
    """Convert rows to lines of one output. Records are VARIANT values so different schemas can share one write."""
    record = F.to_variant_object(F.struct(*fields)).alias("record")
    return df.select(
        "ship_id", F.lit(kind).alias("file_kind"), F.col(day).alias("day"), record
    )
