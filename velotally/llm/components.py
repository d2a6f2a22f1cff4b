"""Connected components of a graph with 64-bit integer node ids.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The small-star step here contracts whole components within a partition rather than
just each node's neighbours, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.llm.batches import Batches, map_batches, rebatch_by_key
from velotally.llm.steps import Store, skew_safe_join

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node long, root long"


def contract_to_stars(
    source: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([source, other]), return_inverse=True)
    edges = edges.reshape(2, len(source))
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _contract_batches(batches: Batches) -> Iterator[tuple]:
    return (
        contract_to_stars(*(column.to_numpy() for column in batch.columns))
        for batch in batches
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Run a small-star step. Contracting before the shuffle limits hubs to one edge per batch."""
    edges_per_task = EDGES_PER_TASK
    partitioned_df = map_batches(edges, _contract_batches, _EDGE_SCHEMA).repartition(
        "node"
    )
    return map_batches(
        partitioned_df.coalesce(n_edges // edges_per_task + 1).sortWithinPartitions(
            "node"
        ),
        lambda batches: _contract_batches(
            rebatch_by_key(batches, "node", edges_per_task)
        ),
        _EDGE_SCHEMA,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return skew_safe_join(edges, min_roots, "root", "left").select(
        "node", F.coalesce("lowest", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("n_edges")
    )
    return degrees.where("side = 0 AND n_edges > 1").count() == 0


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` must be a materialized two-column DataFrame.
    """
    n_edges = input_edges.count()
    edges = store(_small_star(input_edges, n_edges))
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges), n_edges))
    return edges
