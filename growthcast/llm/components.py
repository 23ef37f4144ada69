"""Distributed connected components.

Alternating large-star and small-star steps (Kiveris et al., 2014) contract each component into a
star rooted at its smallest node. The small-star step here also merges components locally within
each task, so most graphs converge in one or two iterations. High-degree nodes are salted, and each
iteration is checkpointed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from growthcast.llm.columns import with_group_minimum
from growthcast.llm.texts import Batches
from growthcast.workspace import materialize

_EDGES_AT_ONCE = 2**20


def min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest reachable node for each node in `range(n_nodes)`."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return root


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Rewrite the edges so each node links directly to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[min_reachable_nodes(*np.split(indices, 2), len(nodes))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in an integer edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own.
    """
    while True:
        edges = materialize(_contract_small_stars(edges.toDF("node", "root")))
        neighbours = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        # Convergence check: in a star forest, any node with a smaller neighbour has degree 1.
        unconverged = (F.min("neighbour") < col("node")) & (count("*") > 1)
        if (
            not neighbours.groupBy("node")
            .agg(unconverged.alias("moves"))
            .filter("moves")
            .count()
        ):
            return edges
        with_min = with_group_minimum(neighbours, "node", "neighbour", "smallest")
        edges = with_min.filter("neighbour > node").select(
            "neighbour", least("node", "smallest")
        )


def _contract_small_stars(edges: DataFrame) -> DataFrame:
    def contract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            if buffer.shape[1] >= _EDGES_AT_ONCE:
                # Keep the last node buffered: its edges may continue in the next batch and must
                # be contracted together.
                ready, buffer = np.hsplit(
                    buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
                )
                yield _to_star_edges(*ready)
        yield _to_star_edges(*buffer)

    oriented_edges = edges.filter("node != root").select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    partitioned_edges = oriented_edges.repartition("node").sortWithinPartitions(
        "node", "root"
    )
    return partitioned_edges.mapInArrow(contract_partition, "node BIGINT, root BIGINT")
