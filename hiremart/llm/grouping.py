"""Connected components for near-duplicate graphs, whose edges form dense clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hiremart.operators.components import connected_components

MAX_BUFFERED_LINKS = 1_000_000


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over the edges (`src`, `dst`). `roots` maps each index to its component's minimum."""
    roots = roots.copy()
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `edges` has two non-null columns of type long. Each task first contracts its edges to star graphs in bounded
    batches, which leaves far fewer and shorter paths for the distributed passes.
    """
    return connected_components(
        edges.toDF("node", "root").mapInArrow(
            _contract_partition, "node long, root long"
        )
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        n_edges += len(batch)
        if n_edges >= MAX_BUFFERED_LINKS:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, indices = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[merge_components(np.arange(len(nodes)), *indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )
