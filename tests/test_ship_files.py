"""Tests for writing and reading per-ship files in Spark tasks."""

from functools import partial

from keelson.publishing import ship_files
from keelson.sources.files import Folder
from tests.support import to_local_path


def test_output_spanning_tasks_and_batches_round_trips(spark, store, monkeypatch):
    monkeypatch.setattr(ship_files, "_READ_BYTES", 1000)
    line_expr = """concat('{"ship_id":"船","day":', id, '}\\n') AS text"""
    lines_df = spark.range(25_000, numPartitions=2).selectExpr(
        "'船' AS ship_id",
        "'history' AS file_kind",
        "'ship=a/file_kind=history' AS subfolder",
        line_expr,
    )

    def write(path: str) -> None:
        writer = partial(ship_files._write_files, Folder(spark, path).uri)
        listing_df = lines_df.mapInArrow(writer, ship_files._LISTING_SCHEMA)
        listing_df.write.parquet(f"{path}/{ship_files._LISTING}")

    with store.commit() as commit:
        commit.replace_folder(ship_files.SHIPS_DIR, write)
    assert (
        len(list(to_local_path(store.location(ship_files.SHIPS_DIR)).rglob("*.json")))
        == 2
    )
    assert ship_files.build_file_inventory(store).collect() == [
        ("船", "history", 25_000, 0, 24_999)
    ]
