"""Connected components of a graph with integer nodes.

Large-star and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014), which shortens paths geometrically and never adds edges. A node's neighbours are
only aggregated and joined, so a high-degree node's edges are not collected in one task. Between
steps, each task contracts its local edges, which eliminates most of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.joins import lookup
from starwright.session import materialize

# Maximum number of edges that a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.expr("min(low) AS lowest")
    )
    return lookup(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS lowest"))
    joined = lookup(edges, min_neighbours, "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _contract_local_components(edges: DataFrame, num_chunks: int) -> DataFrame:
    """Replace each chunk's edges with edges to the minimum node of each local component."""
    chunk_size = EDGES_PER_CHUNK

    # Both helpers are nested so that executors do not need this package installed.
    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        left, right = np.split(indices, 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            root_a, root_b = root[left], root[right]
            np.minimum.at(root, np.maximum(root_a, root_b), np.minimum(root_a, root_b))
            while (root != root[root]).any():
                root = root[root]
        non_root = nodes != nodes[root]
        return pa.record_batch({"high": nodes[non_root], "low": nodes[root][non_root]})

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield union_find(buffer)
                    buffer = []
        if buffer:
            yield union_find(buffer)

    return (
        edges.distinct()
        .coalesce(num_chunks)
        .mapInArrow(contract, "high bigint, low bigint")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, links_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(links_down) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node of its component.

    ``src`` and ``dst`` name the edge endpoint columns. Roots themselves get no output row.
    """
    edges = links.filter(f"{src} != {dst}").selectExpr(
        f"bigint(greatest({src}, {dst})) AS high", f"bigint(least({src}, {dst})) AS low"
    )
    edges = materialize(edges)
    # Full chunks contract the most edges, and a graph that fits in one converges in a single pass.
    num_chunks = edges.count() // EDGES_PER_CHUNK + 1
    edges = materialize(_contract_local_components(edges, num_chunks))
    while num_chunks > 1 and not _is_forest_of_stars(edges):
        edges = materialize(
            _contract_local_components(_small_star(_large_star(edges)), num_chunks)
        )
    return edges.selectExpr("high AS node", "low AS root")
