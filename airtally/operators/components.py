"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.balance import lookup_join
from airtally.scratch import checkpoint
from airtally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of Arrow batches a task contracts at a time: two million edges at the default batch size.
BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component`` ID, which is an arbitrary node in that component.

    ``edges`` must have bigint endpoint columns ``a`` and ``b``. Each task contracts its edges to one root per
    local component. Local components that share a node form a smaller graph, which is contracted in the next
    iteration. Roots are chosen at random in each iteration, so even a long chain shrinks by a constant factor.
    Edges are not grouped by node, so high-degree nodes do not cause skew.
    """
    labels_by_step = []
    for step in count():
        contracted = edges.select("a", "b").mapInArrow(
            partial(_contract_edges, step=step), "node bigint, root bigint"
        )
        local_roots = checkpoint(contracted)
        step_labels = local_roots.groupBy("node").agg(F.min("root").alias("component"))
        labels_by_step.append(step_labels)
        shared_nodes = local_roots.join(step_labels, "node").filter("root != component")
        edges = checkpoint(
            shared_nodes.select(
                F.col("component").alias("a"), F.col("root").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break

    labels = labels_by_step.pop()
    for step_labels in reversed(labels_by_step):
        joined = lookup_join(
            step_labels,
            labels.toDF("component", "merged_into"),
            ["component"],
            "node",
            outer=True,
        )
        labels = joined.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` ID of each row's ``node``. An isolated node forms its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _contract_edges(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = np.column_stack(pa.Table.from_batches(chunk).columns)
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        rank = np.random.default_rng([step, len(nodes)]).permutation(len(nodes))
        src, dst = rank[node_indices].reshape(endpoints.shape).T
        by_rank = nodes[np.argsort(rank)]
        yield pa.record_batch(
            {
                "node": by_rank,
                "root": by_rank[_min_component_labels(src, dst, len(nodes))],
            }
        )


def _min_component_labels(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each of the ``n_nodes`` nodes with the lowest node index in its connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
