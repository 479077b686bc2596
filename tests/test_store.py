"""Tests for atomic commits in the output store and for resolving the scratch directory from the cluster config."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from keelson.functions.cells import safe_folder_name
from keelson.scratch import get_scratch_root
from keelson.sources.formats import Layout
from keelson.sources.store import KeyedTableSpec, Store
from tests.support import assert_same_rows, collect_column, make_df, to_local_path

EDGE_CASE_STRINGS = [
    "V1",
    "v1",
    "V1 ",
    " V1",
    "007",
    "a/b",
    "a=b",
    "..",
    'say "x", y\nz\\',
    "船",
    "",
    "x" * 3000,
]


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_strings_round_trip_without_partition_collisions(spark, store, file_format):
    df = make_df(
        spark,
        "text string, value double",
        [(text, None if text else 0.1 + 0.2) for text in EDGE_CASE_STRINGS],
    )
    df = df.withColumn("folder", safe_folder_name(F.col("text")))
    with store.commit() as commit:
        commit.replace("texts", df, Layout(file_format, folder_by=["folder"]))
    assert_same_rows(store.read("texts"), df, tolerance=0)
    partition_dirs = {
        path.name.lower()
        for path in to_local_path(store.location("texts")).glob("folder=*")
    }
    assert len(partition_dirs) == len(EDGE_CASE_STRINGS)


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    with store.commit("load", 0) as commit:
        commit.replace("replaced", spark.range(2))
        commit.append("appended", spark.range(2))
    with pytest.raises(Exception, match="lost power"), store.commit(
        "load", 1
    ) as commit:
        commit.append("appended", spark.range(5))
        commit.replace(
            "replaced",
            spark.range(5).filter(
                F.assert_true(F.col("id") < 4, "lost power").isNull()
            ),
        )
    assert (store.read("replaced").count(), store.read("appended").count()) == (2, 2)
    assert store.has_applied("load", 0) and not store.has_applied("load", 1)

    with store.commit("load", 1) as commit:
        commit.replace("replaced", spark.range(1))
        commit.append("appended", spark.range(1))
    assert (store.read("replaced").count(), store.read("appended").count()) == (1, 3)


def test_upserts_write_only_deltas_and_are_compacted_periodically(
    spark, store, monkeypatch
):
    monkeypatch.setattr("keelson.sources.store.MERGED_AT_ONCE", 2)
    spec = KeyedTableSpec(["id"], "id DIV 10", visible="value >= 0")
    folder_counts = []
    for revision, (start, stop) in enumerate(
        [(0, 30), (5, 7), (6, 8), (15, 30), (29, 31), (0, 0)]
    ):
        with store.commit() as commit:
            commit.upsert(
                "numbers",
                spark.range(start, stop).withColumn(
                    "value", F.lit(-1 if revision == 3 else revision)
                ),
                spec,
            )
        folder_counts.append(len(store.locations()["numbers"]))
    assert (
        folder_counts == [1, 1, 2, 1, 2, 2]
        and spark.read.parquet(store.locations()["numbers"][-1]).count() == 2
    )
    assert dict(store.read("numbers").collect()) == dict.fromkeys(range(15), 0) | {
        5: 1,
        6: 2,
        7: 2,
        29: 4,
        30: 4,
    }
    matched_df = store.read("numbers", matching=spark.range(28, 30))
    assert matched_df.collect() == [(29, 4)]
    assert re.search(
        r"PartitionFilters: .*bucket#\d+ = 2",
        matched_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_commit_file_size_is_bounded_across_appends(spark, store, monkeypatch):
    monkeypatch.setattr("keelson.sources.store.MAX_LISTED_FOLDERS", 2)
    for i in range(7):
        with store.commit() as commit:
            commit.append("log", spark.range(i, i + 1, numPartitions=1))
    assert (
        collect_column(store.read("log"), "id", "id") == list(range(7))
        and store.superseded() == []
    )
    assert (
        max(
            path.read_text().count("write=")
            for path in to_local_path(store.folder.path).glob("_commits/*.json")
        )
        == 2
    )


def test_run_deletes_own_superseded_folders_and_only_lists_older_ones(spark, store):
    def replace_table(target_store: Store) -> str:
        with target_store.commit() as commit:
            commit.replace("table", spark.range(1))
        return target_store.location("table")

    previous_run_path = replace_table(Store(spark, store.folder.path))
    first = replace_table(store)
    second = replace_table(store)
    third = replace_table(store)
    assert [
        to_local_path(path).exists()
        for path in (previous_run_path, first, second, third)
    ] == [True, False, True, True]
    assert set(store.superseded()) == {previous_run_path, second}


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    recorded_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: recorded_dirs[-1],
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(make_stub_session("yarn", "hdfs:///shared/scratch"))
        == "hdfs:///shared/scratch"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session(master, None))
