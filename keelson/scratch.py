"""Scratch space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.files import Folder

# Small row groups limit writer memory and allow a file to be split across tasks.
_ROW_GROUP_BYTES = 16 << 20


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="keelson-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch space."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory when the `with` block exits."""
    root = Folder(spark, get_scratch_root(spark))
    name = f"{purpose}-{uuid.uuid4().hex}"
    try:
        yield root.path_of(name)
    finally:
        root.remove(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the scratch space so that multiple steps can reuse it without recomputation."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_wide(
    rows: DataFrame, n_buckets: int = 1, by: str | None = None
) -> DataFrame:
    """Materialize a large, wide DataFrame as compressed Parquet and release its upstream shuffle files.

    With multiple buckets, rows are hash-bucketed on the `by` column and the buckets are computed sequentially. If the
    upstream work is independent for each value of `by`, only one bucket's shuffle data is on disk at a time.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "rows")
    for bucket_id in range(n_buckets):
        bucket_df = (
            rows.filter(F.pmod(F.xxhash64(by), F.lit(n_buckets)) == bucket_id)
            if n_buckets > 1
            else rows
        )
        bucket_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, mode="append", compression="zstd"
        )
        release_finished_work(spark)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def as_parquet(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize as Parquet until the `with` block exits. Saves space for wide rows and allows column pruning."""
    with temporary_folder(rows.sparkSession, "rows") as path:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_finished_work(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver so that Spark can clean up shuffle files from completed jobs."""
    gc.collect()
    spark._jvm.System.gc()
