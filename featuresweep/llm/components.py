"""Find the connected components of a document graph using graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from featuresweep.scratch import checkpoint_to_scratch

TASK_LINKS = 1 << 19


def components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component``, the smallest id connected to it. Component roots are omitted.

    ``edges`` has two id columns. Each step merges every node into its smallest neighbour, which at least
    halves the node count every two steps. Once at most ``TASK_LINKS`` edges remain, a single task finishes.
    """
    endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
        "low"
    )
    edges = checkpoint_to_scratch(
        edges.select(*endpoints).filter("high > low").distinct()
    )
    if edges.count() <= TASK_LINKS:
        return checkpoint_to_scratch(
            edges.coalesce(1).mapInArrow(
                _compute_local_components, "doc_id long, component long"
            )
        )
    roots = _resolve_roots(
        edges.groupBy(col("high").alias("doc_id")).agg(F.min("low").alias("component"))
    )
    root_components = components(
        _map_ids_to_components(
            _map_ids_to_components(edges, "high", roots), "low", roots
        )
    )
    return checkpoint_to_scratch(
        _map_ids_to_components(roots, "component", root_components).unionByName(
            root_components
        )
    )


def _map_ids_to_components(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its component, leaving unmapped ids unchanged."""
    joined = df.join(mapping.toDF(column, "new_name").hint("merge"), column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping. Each pass halves the depth and lowers the id sum until convergence."""
    previous_sum = None
    while True:
        parents = checkpoint_to_scratch(parents)
        current_sum = parents.agg(
            F.sum(col("component").cast("decimal(20, 0)"))
        ).first()[0]
        if current_sum == previous_sum:
            return parents
        parents = _map_ids_to_components(parents, "component", parents)
        previous_sum = current_sum


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns], axis=1)
        for batch in batches
    ]
    if not edge_arrays:
        return
    ids, indices = np.unique(np.concatenate(edge_arrays).ravel(), return_inverse=True)
    edges = indices.reshape(-1, 2)
    root = np.arange(len(ids))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    non_root = ids[root] != ids
    yield pa.record_batch(
        {
            "doc_id": ids[non_root].astype(np.int64),
            "component": ids[root][non_root].astype(np.int64),
        }
    )
