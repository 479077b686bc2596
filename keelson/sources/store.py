"""A store for a job's output tables, with atomic multi-table commits.

Spark writes each change to a new folder, `<table>/write=<id>/`. Once all writes in a commit have finished,
a numbered manifest in `_commits/` lists each table's current folders. Readers use the latest manifest, so a
job that fails midway leaves the previous snapshot readable and a rerun exposes no stale data.

Files are never overwritten. A `Store` deletes the folders it wrote one commit after they are superseded.
Superseded folders from earlier runs are listed but not deleted. Only one job may write to a store at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.operators.joins import lookup_join, pushdown_semi_join
from keelson.operators.packing import apply_with_packed_columns
from keelson.operators.top import top_n_per_key
from keelson.scratch import new_scratch_path
from keelson.session import run_concurrently
from keelson.sources.files import Folder
from keelson.sources.formats import PARQUET, Layout, build_reader

# Tiered compaction fan-in: this many upsert folders in one tier are merged into a single folder in the next.
MERGED_AT_ONCE = 8
# Maximum appended folders listed per table in a manifest. For the rest, it references an earlier commit.
MAX_LISTED_FOLDERS = 32

_COMMITS, _WRITE = "_commits", "write="
_BUCKET, _REVISION = "bucket", "revision"


@dataclass(frozen=True)
class KeyedTableSpec:
    """Spec for a table with one row per `key`. In SQL, `bucket` maps keys to a few buckets and `visible` filters rows.

    An upserted row replaces the stored row, or is added to it if `summed` names the table's only non-key column.
    Set `is_distinct` if writers guarantee unique keys in each upsert. A single-folder table is then read without a
    shuffle. A multi-folder table is repartitioned by the first key column, which must have a bounded number of rows
    per value, such as days per ship.
    """

    key: Sequence[str]
    bucket: str
    visible: str = "true"
    summed: str | None = None
    is_distinct: bool = False


class Store:
    """Named tables under one root folder, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "output"))
        commits = [
            name.removesuffix(".json")
            for name in self.folder.names_in(_COMMITS)
            if name.endswith(".json")
        ]
        self._number = max(map(int, commits), default=0)
        self._own_folders: set[str] = set()

    def has(self, name: str) -> bool:
        """Return whether the table has ever been committed."""
        return name in self._latest()["tables"]

    def locations(self) -> dict[str, list[str]]:
        """Return the current folder paths of each table."""
        tables = self._latest()["tables"]
        return {
            name: list(map(self.folder.path_of, self._folders(table)))
            for name, table in tables.items()
        }

    def location(self, name: str) -> str:
        """Return the single folder path of an output that is always replaced in full."""
        (path,) = self.locations()[name]
        return path

    def superseded(self) -> list[str]:
        """List the folders no longer referenced by any table. They are safe to delete while no job is writing."""
        return [
            path
            for name, active_paths in self.locations().items()
            for entry in self.folder.names_in(name)
            if entry.startswith(_WRITE)
            and (path := self.folder.path_of(f"{name}/{entry}")) not in active_paths
        ]

    def read(
        self, name: str, matching: DataFrame | None = None, any_bucket: bool = False
    ) -> DataFrame:
        """Read the table's latest committed snapshot.

        A keyed table is semi-joined to `matching`, if given, on all columns of `matching`. Unless `any_bucket` is set,
        these must determine the bucket, and other buckets are pruned. Looking up a few keys reads only their pages.
        """
        table = self._latest()["tables"][name]
        rows = self._scan(name, table, self._folders(table))
        if "keyed" not in table:
            return rows
        keyed = KeyedTableSpec(**table["keyed"])

        def filter_matching(rows: DataFrame) -> DataFrame:
            if matching is None:
                return rows
            if any_bucket:
                return pushdown_semi_join(rows, matching)
            return lookup_join(
                rows, matching, _BUCKET, F.expr(keyed.bucket).alias(_BUCKET)
            )

        def resolve_revisions(rows: DataFrame) -> DataFrame:
            # With distinct upserts, keys are unique per folder, so sorting before the shuffle would remove no rows.
            rows = (
                filter_matching(rows).repartition(keyed.key[0])
                if keyed.is_distinct
                else filter_matching(rows)
            )
            return _get_latest_revisions(rows, keyed)

        if keyed.is_distinct and len(table["folders"]) == 1:
            rows = filter_matching(rows)
        else:
            rows = apply_with_packed_columns(
                rows,
                [*keyed.key, *(() if matching is None else matching.columns)],
                resolve_revisions,
            )
        return rows.filter(keyed.visible).drop(_BUCKET, _REVISION)

    def read_fields(self, name: str, schema_ddl: str) -> DataFrame:
        """Read a JSON table with a pruned schema. Spark would otherwise parse every nested field, even unused ones."""
        table = self._latest()["tables"][name]
        return self._scan(
            name,
            {**table, "schema": StructType.fromDDL(schema_ddl).jsonValue()},
            self._folders(table),
        )

    def revision(self, name: str) -> int:
        """Return the number of upserts committed to a keyed table."""
        return self._latest()["tables"][name]["revision"]

    def revised_since(self, name: str, revision: int) -> DataFrame:
        """Return the keys upserted after `revision`. Parquet statistics let the scan skip older files."""
        table = self._latest()["tables"][name]
        rows = self._scan(name, table, self._folders(table))
        return rows.filter(F.col(_REVISION) > revision).select(*table["keyed"]["key"])

    def has_applied(self, step: str, batch_id: int) -> bool:
        """Return whether this streaming step has already committed the micro-batch."""
        return batch_id <= self._latest()["batches"].get(step, -1)

    @contextmanager
    def commit(
        self, step: str | None = None, batch_id: int | None = None
    ) -> Iterator["Commit"]:
        """Stage changes, then write them concurrently and publish them atomically.

        Streaming jobs pass `step` and `batch_id` so that `has_applied` can detect a replayed micro-batch.
        """
        manifest = self._latest()
        active_folders = {
            folder
            for table in manifest["tables"].values()
            for folder in table["folders"]
        }
        changes = Commit(self, manifest)
        yield changes
        run_concurrently(self.spark, changes.writes)
        changes.writes.clear()
        manifest["number"] += 1
        if step is not None:
            manifest["batches"][step] = batch_id
        self.folder.publish_text(
            _commit_file_path(manifest["number"]), json.dumps(manifest)
        )
        for folder in self._own_folders - active_folders:
            self.folder.remove(folder)
        self._own_folders = (
            self._own_folders & active_folders | changes.replaceable
        ) - changes.permanent

    def _latest(self) -> dict:
        while self.folder.exists(_commit_file_path(self._number + 1)):
            self._number += 1
        return (
            self._state(self._number)
            if self._number
            else {"number": 0, "batches": {}, "tables": {}}
        )

    def _state(self, commit_number: int) -> dict:
        return json.loads(self.folder.read_text(_commit_file_path(commit_number)))

    def _folders(self, table: dict) -> list[str]:
        folders = table["folders"]
        while table.get("earlier"):
            commit_number, name = table["earlier"]
            table = self._state(commit_number)["tables"][name]
            folders = table["folders"] + folders
        return folders

    def _scan(self, name: str, table: dict, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        reader = build_reader(self.spark, schema, table["format"]).option(
            "basePath", self.folder.path_of(name)
        )
        return reader.load([self.folder.path_of(folder) for folder in folders]).select(
            *schema.names
        )


class Commit:
    """The staged changes of a single commit, at most one per table."""

    def __init__(self, store: Store, manifest: dict):
        self._store = store
        self._tables = manifest["tables"]
        self._follows = manifest["number"]
        self.writes: list[Callable[[], None]] = []
        # New folders that a later commit may supersede, and folders that a table retains permanently.
        self.replaceable: set[str] = set()
        self.permanent: set[str] = set()

    def replace(self, name: str, rows: DataFrame, layout: Layout = PARQUET) -> None:
        """Replace the table's contents with `rows`."""
        self.replace_folder(name, layout.writer(rows).save)
        self._tables[name] |= _build_table_metadata(rows, layout)

    def replace_folder(self, name: str, write: Callable[[str], None]) -> None:
        """Replace a non-tabular artifact, such as a model or a rendered report, with the output of `write(path)`."""
        self._tables[name] = {"folders": [self._new_folder(name, write)]}

    def append(self, name: str, rows: DataFrame, layout: Layout = PARQUET) -> None:
        """Append `rows` to the table."""
        self._append(
            name, layout.writer(rows).save, _build_table_metadata(rows, layout)
        )

    def append_csv_per_folder(
        self, name: str, rows: DataFrame, partitions_df: DataFrame
    ) -> None:
        """Append `rows` as CSV, one partition per row of `partitions_df`. Empty partitions get a header-only file."""
        (partition_column,) = partitions_df.columns
        header = [
            F.lit(column).alias(column)
            for column in rows.columns
            if column != partition_column
        ]
        layout = Layout("csv", folder_by=[partition_column])
        header_writer = layout.writer(
            partitions_df.subtract(rows.select(partition_column).distinct()).select(
                *header, partition_column
            )
        )

        def write(path: str) -> None:
            layout.writer(rows).save(path)
            header_writer.save(path, mode="append", header=False)

        self._append(name, write, _build_table_metadata(rows, layout))

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        keyed: KeyedTableSpec,
        gathered: bool = False,
    ) -> None:
        """Upsert `updates_df`, which has one row per key. The table's `keyed` spec is fixed by its first upsert.

        Only the updates are written, as a new revision. Periodic tiered compaction rewrites each row O(log n) times
        over n revisions and leaves O(log n) folders. See `Layout` for `gathered`.
        """
        table = self._tables.get(
            name, {"folders": [], "keyed": asdict(keyed), "revision": 0}
        )
        keyed = KeyedTableSpec(**table["keyed"])
        revision = table["revision"] + 1
        rows = updates_df.withColumns(
            {
                _REVISION: F.lit(revision).cast("long"),
                _BUCKET: F.expr(keyed.bucket).cast("int"),
            }
        )
        n_retained = len(table["folders"])
        tier_revision = revision
        while tier_revision % MERGED_AT_ONCE == 0:
            n_retained = n_retained - (MERGED_AT_ONCE - 1)
            tier_revision = tier_revision // MERGED_AT_ONCE
        if folders_to_compact := table["folders"][n_retained:]:
            rows = rows.unionByName(self._store._scan(name, table, folders_to_compact))
            rows = apply_with_packed_columns(
                rows, keyed.key, partial(_get_latest_revisions, keyed=keyed)
            )
        layout = Layout(
            folder_by=[_BUCKET],
            file_order=keyed.key,
            gathered=gathered and not folders_to_compact,
        )
        folders = [
            *table["folders"][:n_retained],
            self._new_folder(name, layout.writer(rows).save),
        ]
        self._tables[name] = {
            **table,
            **_build_table_metadata(rows, layout),
            "folders": folders,
            "revision": revision,
        }

    def _append(self, name: str, write: Callable[[str], None], metadata: dict) -> None:
        table = self._tables.get(name, {"folders": []})
        if len(table["folders"]) >= MAX_LISTED_FOLDERS:
            self.permanent.update(table["folders"])
            table = {"folders": [], "earlier": [self._follows, name]}
        self._tables[name] = {
            **table,
            **metadata,
            "folders": [*table["folders"], self._new_folder(name, write)],
        }

    def _new_folder(self, name: str, write: Callable[[str], None]) -> str:
        folder = f"{name}/{_WRITE}{uuid.uuid4()}"
        self.replaceable.add(folder)
        self.writes.append(partial(write, self._store.folder.path_of(folder)))
        return folder


def _get_latest_revisions(rows: DataFrame, keyed: KeyedTableSpec) -> DataFrame:
    if keyed.summed:
        aggregates = F.sum(keyed.summed).alias(keyed.summed), F.max(_REVISION).alias(
            _REVISION
        )
        return (
            rows.groupBy(*keyed.key, _BUCKET)
            .agg(*aggregates)
            .filter(F.col(keyed.summed) != 0)
        )
    return top_n_per_key(rows, keyed.key, [F.desc(_REVISION)])


def _build_table_metadata(rows: DataFrame, layout: Layout) -> dict:
    return {"format": layout.file_format, "schema": rows.schema.jsonValue()}


def _commit_file_path(commit_number: int) -> str:
    return f"{_COMMITS}/{commit_number:010d}.json"
