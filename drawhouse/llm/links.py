"""Connected components of a graph with integer node ids, using union-find within each partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from drawhouse.llm.workers import rebatch_by_key
from drawhouse.operators.components import all_stars, large_star
from drawhouse.sources.scratch import Scratch

EDGE_SCHEMA = "node bigint, parent bigint"


class UnionFind:
    """Vectorized union-find over an array of nodes. Each tree is rooted at its smallest node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._number_at = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of nodes, given as two arrays of indices into the original node array."""
        left = self._number_at[left]
        right = self._number_at[right]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return a spanning forest with one edge from each non-root node to its root."""
        non_root = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            {
                "node": self._nodes[non_root],
                "parent": self._nodes[self._roots[non_root]],
            }
        )


def component_stars(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reduce edges with ``parent < node`` to one edge from each node to its component's minimum.

    Each iteration repartitions the edges by node, contracts them locally in each task, and then
    points nodes at their grandparents. Edges are never grouped by parent, so components can be
    arbitrarily large.
    """
    while True:
        by_node = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = scratch.keep(by_node.mapInArrow(_contract, EDGE_SCHEMA))
        if all_stars(edges):
            return edges
        edges = large_star(edges)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for nodes, parents in rebatch_by_key(batches):
        union_find = UnionFind(np.concatenate([nodes, parents]))
        indices = np.arange(len(nodes))
        union_find.link(indices, indices + len(nodes))
        yield union_find.stars()
