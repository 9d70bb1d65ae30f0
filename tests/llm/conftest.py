"""Shared fixtures for the corpus operator tests."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMNS, make_edge_case_rows, make_documents


@pytest.fixture(scope="session")
def awkward(spark):
    """Edge-case documents, with extra columns whose names collide with those the operators use."""
    return make_documents(spark, make_edge_case_rows()).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(samples):
    """Path to the sample dataset with 1,000 documents."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def many_partitions(spark):
    """Context manager that disables auto-broadcast and partition coalescing so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    @contextmanager
    def override_conf():
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in settings:
                spark.conf.unset(name)

    return override_conf
