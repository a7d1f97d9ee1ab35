"""Distributed connected components for graphs too large for a single task.

Each task contracts its local components to their smallest node. When tasks assign different roots
to a node, those roots are connected in a smaller graph, which is solved recursively. A task emits
each node once regardless of its degree, so high-degree nodes cause no skew.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
)

from tillworth.operators.joins import lookup_join
from tillworth.scratch import materialize

EDGES_PER_TASK = 1_000_000
# Equivalent to EDGES_PER_TASK edges at Spark's default Arrow batch size.
BATCHES_PER_CONTRACTION = 100


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of an edge (``a``, ``b``) with its component's smallest node as ``root``.

    Nodes are integers. Self-loops and edges with a null endpoint are ignored. ``edges`` is read twice.
    """
    normalized_edges = edges.where(col("a") != col("b")).select(
        least("a", "b").cast("long").alias("a"),
        greatest("a", "b").cast("long").alias("b"),
    )
    return _find_components(
        normalized_edges.repartitionByRange("a", "b"), links_per_task
    )


def relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap each row's ``root`` using ``components``, leaving unmatched roots unchanged."""
    root_mapping = components.select(
        col("node").alias("root"), col("root").alias("new_root")
    )
    joined = lookup_join(df, root_mapping, ["root"], "left")
    return joined.withColumn("root", coalesce("new_root", "root")).drop("new_root")


def _find_components(edges: DataFrame, links_per_task: int) -> DataFrame:
    # Sort so that a retried task batches the same edges together.
    local_roots = edges.sortWithinPartitions("a", "b").mapInArrow(
        _contract_edges, "node long, root long"
    )
    roots_by_node = materialize(
        local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
    )
    labels = roots_by_node.select("node", array_min("roots").alias("root"))
    endpoints = array_min("roots").alias("a"), explode("roots").alias("b")
    root_edges = roots_by_node.select(*endpoints).where("a != b")
    # Use fewer partitions for the smaller graph so that each has enough edges to contract.
    num_partitions = -(-root_edges.count() // links_per_task)
    if not num_partitions:
        return labels
    contracted_edges = root_edges.repartitionByRange("a", "b").coalesce(num_partitions)
    return materialize(
        relabel(labels, _find_components(contracted_edges, links_per_task))
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})
