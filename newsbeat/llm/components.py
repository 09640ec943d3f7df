"""Connected components of a distributed edge list."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.tables import checkpointed


class Forest:
    """Union-find over the links that one task has found; keeps one edge for each merge."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def link(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        if x != y:
            self.parent[max(x, y)] = min(x, y)

    def edges(self) -> pa.RecordBatch:
        """Rows (src, dst) that connect the same nodes as all the links did, dst being smaller."""
        nodes = [x for x, up in self.parent.items() if x != up]
        ends = [self.root(x) for x in nodes]
        return pa.record_batch([pa.array(nodes, pa.int64()), pa.array(ends, pa.int64())], ["src", "dst"])


def _shrink(batches):
    forest = Forest()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.link(a, b)
    yield forest.edges()


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node has one edge to a centre that has none: then the centre is its component."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out")).union(edges.select("dst", F.lit(0)))
    counts = ends.groupBy("node").agg(F.sum("out").alias("out"), F.count("*").alias("n"))
    return counts.filter("out > 1 or (out = 1 and n > 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `edges` (src, dst: long); the component is its smallest node.

    Alternates the large-star and small-star steps: each node's larger neighbours, then its
    smaller ones, move to the smallest node it knows. Ends when only stars are left, after about
    log2 of the longest chain. Each task first reduces its edges to a forest. The smallest
    neighbours are computed into a table of their own, so that adaptive execution can split the
    join at nodes with very many edges.
    """
    edges = checkpointed(edges.select("src", "dst").mapInArrow(_shrink, "src long, dst long").distinct())
    while not _only_stars(edges):
        both = edges.union(edges.select("dst", "src"))
        least = checkpointed(both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least")))
        large = both.join(least, "src").filter("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        large = checkpointed(large.distinct())
        least = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = large.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).filter("src != dst")
        edges = checkpointed(small.union(least.select("src", "least")).distinct())
    roots = edges.select(F.col("dst").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)
