"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.steps import steps_of
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import checkpoint

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 2**20


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a ``(2, n)`` edge array to one edge from each node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]


def contract_edges(
    edge_chunks: Iterable[np.ndarray], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``EDGE_SCHEMA`` batches with the same connectivity, buffering about ``limit`` edges."""
    buffer, count = [np.zeros((2, 0), np.int64)], 0
    for chunk in edge_chunks:
        if count >= limit:
            yield pa.record_batch(
                list(contract_to_stars(np.hstack(buffer))), ["node", "parent"]
            )
            buffer, count = [], 0
        buffer.append(chunk)
        count += chunk.shape[1]
    yield pa.record_batch(
        list(contract_to_stars(np.hstack(buffer))), ["node", "parent"]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node")).toDF("centre", "node")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    has_parent = F.bool_or(F.col("node") < F.col("centre"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg((has_parent & (F.count("*") > 1)).alias("open"))
    )
    return nodes.filter("open").agg(F.count("*")).first()[0] == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    minima = neighbours.groupBy("centre").agg(
        F.least("centre", F.min("node")).alias("parent")
    )
    larger = neighbours.filter(F.col("node") > F.col("centre"))
    return (
        lookup_join(larger, minima, ["centre"], "inner")
        .select("node", "parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    minima = edges.groupBy("node").agg(F.min("parent").alias("least"))
    parents = lookup_join(edges, minima, ["node"], "inner").filter(
        F.col("parent") > F.col("least")
    )
    return (
        minima.union(parents.select("parent", "least"))
        .toDF("node", "parent")
        .distinct()
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (minimum node) as ``parent``.

    Each task contracts its local edges, then alternating large-star and small-star rounds (Kiveris
    et al., "Connected components in MapReduce and beyond") merge components across tasks.
    Neighbours are only aggregated, never collected into a list, so node degree is unbounded.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        return contract_edges(arrays, links_per_task)

    with steps_of(edges.sparkSession) as steps:
        while True:
            saved = steps.save(edges)
            tasks = saved.count() // links_per_task + 1
            forest = steps.save(
                saved.coalesce(tasks).mapInArrow(contract_partition, EDGE_SCHEMA)
            )
            steps.drop(saved)
            if _has_converged(forest):
                return checkpoint(forest)
            edges = _small_star(_large_star(forest))
