"""Connected components, in a number of iterations logarithmic in the graph diameter.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Between iterations, each task also contracts the edges in its own
partition. Every edge points from a ``node`` to a smaller ``parent``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import skew_join
from lendlake.runtime import materialize

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_IN_MEMORY = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component`` (the smallest node) and its ``size``.

    ``edges`` has two columns of the same type. Edges are undirected and may contain duplicates.
    """
    left, right = edges.columns
    edges = edges.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")
    )
    edges = _merge_within_tasks(edges)
    while not _is_star_forest(edges):
        edges = _merge_within_tasks(_small_star(_large_star(edges)))

    sizes = edges.groupBy("parent").agg((F.count("*") + 1).alias("size"))
    roots = sizes.select(F.col("parent").alias("node"), "parent", "size")
    members = skew_join(edges, sizes, ["parent"]).unionByName(roots)
    return members.withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every edge at its parent's smallest parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return skew_join(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and link its other parents to that one."""
    min_parents = _get_min_parents(edges)
    other_edges = skew_join(edges, min_parents, ["node"]).filter(
        F.col("parent") != F.col("smallest")
    )
    return min_parents.union(other_edges.select("parent", "smallest")).toDF(
        "node", "parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), F.sum("down").alias("down")
    )
    return degrees.filter("up > 1 OR (up = 1 AND down > 0)").isEmpty()


def _merge_within_tasks(edges: DataFrame) -> DataFrame:
    """Rebalance edges by parent and contract each partition. Spark may split skewed parents."""
    return materialize(
        edges.hint("rebalance", "parent").mapInArrow(_merge_batches, edges.schema)
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_IN_MEMORY:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Link every node directly to the smallest node in its component, preserving connectivity."""
    nodes = pc.unique(
        pa.chunked_array([*edges["node"].chunks, *edges["parent"].chunks])
    ).sort()
    parents, children = (
        pc.index_in(edges[name], nodes).to_numpy() for name in ("parent", "node")
    )
    root = np.arange(len(nodes))
    while (root[parents] != root[children]).any():
        endpoint_roots = root[parents], root[children]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
    )
