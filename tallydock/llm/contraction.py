"""Connected components over edges between integer ids, with local contraction in each task.

Local contraction is analogous to map-side partial aggregation. A component's edges are mostly found by the same
task, which contracts them to a star, so the global iterations have little or no work left.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydock.llm.arrays import coalesce_tables
from tallydock.llm.memory import with_memory_release
from tallydock.operators.components import contract_to_stars
from tallydock.workspace import materialize

_BYTES_PER_EDGE = 16


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1 << 20
) -> DataFrame:
    """Return each non-root ``node`` with the smallest id in its component as ``parent``.

    ``edges`` is a materialized table of (node, parent). Each task holds at most about ``edges_per_task`` edges.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_tables(
            map(pa.table, batches), edges_per_task * _BYTES_PER_EDGE
        ):
            yield _contract_to_stars(
                chunk["node"].to_numpy(), chunk["parent"].to_numpy()
            )

    coalesced = edges.coalesce(1 + edges.count() // edges_per_task)
    contracted = coalesced.mapInArrow(
        with_memory_release(contract_partition), "node long, parent long"
    )
    return contract_to_stars(materialize(contracted, "contracted"))


def _contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Run union-find: attach each edge's larger root to the smaller and compress paths until convergence."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})
