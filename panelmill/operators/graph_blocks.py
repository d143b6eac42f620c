"""In-memory connected components for the edge blocks of a single task; see `panelmill.operators.graph`.

This module is pickled by value and shipped to the executors, so it must not import the rest of the package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Fibonacci hashing: multiplying by 2**64 divided by the golden ratio scatters consecutive ids without collisions.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _iter_blocks(batches: Batches, block_size: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= block_size:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def label_components(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Label ``count`` zero-indexed nodes with the smallest index in their component, given ``src``-``dst`` edges."""
    parent = np.arange(count)
    while not np.array_equal(parent[src], parent[dst]):
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def find_roots(edges: Batches, block_size: int) -> Batches:
    """Yield each block's nodes with a ``root`` that identifies their connected component within the block."""
    for block in _iter_blocks(edges, block_size):
        endpoints = np.concatenate(
            [block["node"].to_numpy(), block["neighbour"].to_numpy()]
        )
        _, first_index, inverse = np.unique(
            endpoints.astype(np.uint64) * HASH_MULTIPLIER,
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_index]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[label_components(*inverse.reshape(2, -1), len(nodes))],
            }
        )
