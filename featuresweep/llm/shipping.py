"""Broadcast an object to the executors along with its class definition."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size ``value`` with cloudpickle. A plain broadcast needs its class installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
