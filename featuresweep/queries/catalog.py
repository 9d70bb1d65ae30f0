"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featuresweep.queries import (
    classifiers,
    evaluation,
    experiments,
    loading,
    preparation,
    results,
    selection,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        preparation,
        selection,
        evaluation,
        results,
        loading,
        classifiers,
        experiments,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
