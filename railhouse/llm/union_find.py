"""Find connected components by running union-find per partition and merging the forests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railhouse.operators.graph import connected_components
from railhouse.operators.skew import broadcast_if_small
from railhouse.scratch import materialize_as_table

LINKS_PER_TASK = 1_000_000
# An edge adds at most two nodes, each stored as a row of two integers.
_BYTES_PER_LINK = 64


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the smallest node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        roots = parents[edges]
        edges = roots[:, roots[0] != roots[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, identified by the component's smallest node.

    ``edges`` has two columns of integer ids. No task gets more than ``LINKS_PER_TASK`` edges. The
    result is materialized, and gets a broadcast hint if the edge count shows it to be small.
    """
    materialized_edges = materialize_as_table(edges)
    num_edges = materialized_edges.count()
    num_partitions = num_edges // LINKS_PER_TASK + 1
    forest = materialized_edges.repartition(num_partitions).mapInArrow(
        _union_find_partition, "node bigint, component bigint"
    )
    if num_partitions > 1:
        forest = connected_components(forest.toDF("src", "dst")).select(
            "node", "component"
        )
    return broadcast_if_small(materialize_as_table(forest), num_edges * _BYTES_PER_LINK)
