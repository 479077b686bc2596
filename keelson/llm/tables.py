"""Read corpus tables from a data directory and materialize intermediate tables in the cluster's shared scratch space."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from keelson.scratch import new_scratch_path, temporary_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table, by default in the scratch space, and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    with temporary_folder(spark, "work") as temp_dir:
        yield lambda rows: stored(rows, f"{temp_dir}/{uuid.uuid4().hex}")
