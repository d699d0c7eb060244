"""Connected components using union-find within partitions and iterative shuffles across them."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shoptrail.functions.columns import stack_rows
from shoptrail.llm.tables import Workspace
from shoptrail.llm.tasks import BatchIterator, Columns, map_batches
from shoptrail.operators.skew import salted_lookup_join

# At Spark's default of 10,000 rows per Arrow batch, a task holds one million edges at a time.
_BATCHES_AT_ONCE = 100


class UnionFind:
    """Disjoint sets over ``range(size)``. Each element points to the minimum of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            left, right = (
                np.maximum(left, right)[is_disjoint],
                np.minimum(left, right)[is_disjoint],
            )
            np.minimum.at(self.roots, left, right)
            while len(left) and not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots."""
        nodes = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return nodes, self.roots[nodes]


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to at most one per id, pointing to a smaller id and preserving connectivity."""
    ids, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    union_find = UnionFind(len(ids))
    union_find.unite(*np.split(endpoint_indices, 2))
    nodes, roots = union_find.links()
    return ids[nodes], ids[roots]


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root ``node`` with the minimum id of its component as ``parent``.

    Each input row is an edge from a ``node`` to a smaller ``parent``. A parent may have any number
    of children, but a node should have few parents, as ``spanning_links`` ensures. Each iteration
    repoints edges to grandparents (pointer jumping) and then unions each node's parents, so even a
    chain converges in O(log n) iterations. No task needs to hold an entire component.
    """
    edges = workspace.keep(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        grandparents = workspace.keep(
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        shortcut_edges = salted_lookup_join(edges, grandparents, ["parent"]).select(
            "node", coalesce("above", "parent").alias("parent")
        )
        edges_by_node = shortcut_edges.repartition("node").sortWithinPartitions("node")
        edges = workspace.keep(
            map_batches(edges_by_node, _union_parents, "node long, parent long")
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        stack_rows([("node", lit(1)), ("parent", lit(0))]).alias("id", "upward")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("upward").alias("upward"), count("*").alias("links")
    )
    return degrees.filter((col("upward") == 1) & (col("links") > 1)).isEmpty()


def _union_parents(batches: BatchIterator) -> Iterator[Columns]:
    # A chunk's last node may have more edges in the next chunk, so carry its edge over.
    nodes = parents = np.empty(0, np.int64)
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        edges = pa.concat_batches(chunk)
        nodes, parents = spanning_links(
            np.append(nodes[-1:], edges["node"]),
            np.append(parents[-1:], edges["parent"]),
        )
        yield nodes[:-1], parents[:-1]
    yield nodes[-1:], parents[-1:]
