"""Connected components: distributed over a Spark edge list, and local to one tile within a task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import Materializer
from tillbook.llm.tasks import Batches, map_batches, batch_by_size
from tillbook.operators.joins import allow_skew_split


def connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest ID reachable from it.

    ``edges`` has two columns of non-null IDs and should be materialized. In each iteration, every
    task reduces a bounded subset of the edges to star graphs, then large-star and small-star steps
    merge them across tasks (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Even a path graph converges in a logarithmic number of iterations. Each step is a min aggregation
    and a join, so the neighbours of a high-degree node are never collected in a single task.
    """

    def reduce_to_stars(batches: Batches) -> Batches:
        for batch_group in batch_by_size(batches, len, edges_per_task):
            endpoints = [
                column.to_numpy() for column in pa.concat_batches(batch_group).columns
            ]
            ids, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
            union_find = UnionFind(len(ids))
            union_find.link(*indices.reshape(2, -1))
            yield pa.record_batch({"high": ids, "low": ids[union_find.roots]}).filter(
                ids != ids[union_find.roots]
            )

    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        stars = materialize(
            map_batches(
                edges.coalesce(num_partitions), reduce_to_stars, "high long, low long"
            )
        )
        neighbours = materialize(
            stars.selectExpr("stack(2, high, low, low, high) AS (node, other)")
            .groupBy("node")
            .agg(F.min("other").alias("lowest"), F.max("other").alias("highest"))
        )
        components = neighbours.selectExpr("node", "least(node, lowest) AS component")
        if neighbours.filter("lowest < node AND lowest != highest").isEmpty():
            return components
        large_star = stars.join(components.toDF("low", "centre"), "low").select(
            "high", "centre"
        )
        min_centres = allow_skew_split(
            large_star.groupBy("high").agg(F.min("centre").alias("low"))
        )
        edges = materialize(
            large_star.join(min_centres, "high").selectExpr(
                "if(centre = low, high, centre) AS high", "low"
            )
        )


class UnionFind:
    """Disjoint sets over the indices in a tile. ``roots`` maps each index to the smallest in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of indices."""
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                compressed_roots := self.roots[self.roots], self.roots
            ):
                self.roots = compressed_roots
