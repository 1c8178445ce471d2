"""Distributed union-find for graphs too large to fit on a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.runtime import ship_library
from starload.operators.components import find_component_roots

LINKS_SCHEMA = "node long, root long"
LINKS_PER_TASK = 2**19


class UnionFind:
    """Task-local disjoint sets. Nodes are addressed by index into ``ids``; a set's root is its smallest node."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._nodes = np.unique(ids, return_inverse=True)
        self._parents = np.arange(len(self._ids))

    def find(self, indices: np.ndarray) -> np.ndarray:
        return self._parents[self._nodes[indices]]

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Attach each pair's larger root to the smaller one and compress paths until all pairs are merged."""
        while (is_disjoint := self.find(left) != self.find(right)).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            roots = self.find(left), self.find(right)
            np.minimum.at(self._parents, np.maximum(*roots), np.minimum(*roots))
            while not np.array_equal(
                grandparents := self._parents[self._parents], self._parents
            ):
                self._parents = grandparents

    def links(self) -> pa.RecordBatch:
        """Return each non-root id with its root."""
        is_child = self._parents != np.arange(len(self._ids))
        return pa.record_batch(
            {"node": self._ids[is_child], "root": self._ids[self._parents[is_child]]}
        )


def resolve_roots(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Map each node to the smallest node in its connected component, given materialized (``node``, ``root``) links.

    Roots are omitted from the result. Each task first reduces a bounded shard of the links to a spanning forest.
    Joins then merge the forests by alternately linking the roots of each node and compressing paths.
    """
    ship_library(links.sparkSession)
    n_shards = max(math.ceil(links.count() / links_per_task), 1)
    sharded = links.withColumn("share", F.pmod(F.xxhash64("node"), F.lit(n_shards)))
    return find_component_roots(
        sharded.groupBy("share").applyInArrow(_compute_local_roots, LINKS_SCHEMA),
        "node",
        "root",
    )


def _compute_local_roots(links: pa.Table) -> pa.Table:
    forest = UnionFind(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    )
    indices = np.arange(links.num_rows)
    forest.union(indices, indices + links.num_rows)
    return pa.Table.from_batches([forest.links()])
