"""Helpers for creating a Spark session and running independent jobs in it concurrently."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only reduce overhead; they never affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# The JVM does not JIT-compile methods over 8000 bytes, a limit that Spark codegen easily exceeds for a 40-column
# report. This setting makes Spark use smaller methods instead, so wide stages run several times faster.
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_METHOD_LIMIT_BYTES = "8000"
# Spark allocates new Arrow buffers for each task and grows them to the batch size, up to 64 MB by default. Small
# batches reuse small buffers and let Python process one batch while the next is being written.
_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_LIMIT_BYTES = "4000000"

# Number of concurrent actions sharing the cluster, as set by `run_concurrently`.
_CONCURRENT_ACTION_COUNT = ContextVar("sharers", default=1)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("keelson").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return tune_for_wide_rows(
        (builder.master(master) if master else builder).getOrCreate()
    )


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Set the codegen method and Arrow batch size limits on a running session, unless already configured."""
    for key, limit in (
        (_METHOD_LIMIT_SETTING, _METHOD_LIMIT_BYTES),
        (_BATCH_LIMIT_SETTING, _BATCH_LIMIT_BYTES),
    ):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, limit)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(
        len(actions),
        initializer=_CONCURRENT_ACTION_COUNT.set,
        initargs=[_CONCURRENT_ACTION_COUNT.get() * len(actions)],
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_available_cores(spark: SparkSession) -> int:
    """Return the cluster's core count, or the current action's share of it when called within `run_concurrently`."""
    return math.ceil(
        spark.sparkContext.defaultParallelism / _CONCURRENT_ACTION_COUNT.get()
    )
