"""Distributed connected components, without collecting the edges or a component on one machine.

Each iteration hooks every node to its smallest neighbour, pointer-jumps to that neighbour's parent,
and redirects all other edges to the parents. Each task then contracts its local edges into star
graphs. No step increases the edge count, and the algorithm converges when no edge changes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from ledgerloom.operators.joins import join_skewed
from ledgerloom.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two integer columns. The result is valid for the lifetime of ``scratch``.
    """
    edges, num_changed = scratch.save_counted(
        _contract_to_stars(edges.withColumn("moved", lit(True)))
    )
    while num_changed:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        with_min_parent = join_skewed(edges, min_parents, ["node"])
        updated_edges = join_skewed(
            with_min_parent, min_parents.toDF("parent", "above"), ["parent"], "left"
        ).selectExpr(
            "if(parent = lowest, node, lowest) AS node",
            "coalesce(above, parent) AS parent",
            "parent <> lowest OR above IS NOT NULL AS moved",
        )
        edges, num_changed = scratch.save_measured(
            _contract_to_stars(updated_edges), count_if("moved")
        )
    return edges.selectExpr("node", "parent AS root").distinct()


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components joined by ``(left, right)`` edges, labelling each by its smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nodes, endpoints = np.unique(
                [batch[0].to_numpy(), batch[1].to_numpy()], return_inverse=True
            )
            parents = nodes[
                union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            ]
            is_child = nodes != parents
            moved = np.full(is_child.sum(), batch["moved"].true_count > 0)
            yield pa.record_batch(
                {"node": nodes[is_child], "parent": parents[is_child], "moved": moved}
            )

    return edges.mapInArrow(contract_batches, "node long, parent long, moved boolean")
