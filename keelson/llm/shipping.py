"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def broadcast(spark: SparkSession, value: T) -> "Broadcast[T]":
    """Broadcast a value with its class definitions. Spark's built-in broadcast pickles classes only by reference."""
    return spark.sparkContext.broadcast(WithCode(value))


class WithCode:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
