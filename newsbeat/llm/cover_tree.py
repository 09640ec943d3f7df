"""Near-duplicate embeddings: all pairs of equal label with a cosine at or above a threshold.

Vectors of length one are held in cover trees: nested levels of nodes whose radius halves from level
to level. Two trees are walked together; a pair of nodes is dropped as soon as the distance of their
centres, less both covering radii, exceeds the distance that the threshold allows. What is left are
exactly the pairs sought.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsbeat.llm.components import Forest, connected_components
from newsbeat.llm.tables import checkpointed

THRESHOLD = 0.93
SLICE_ROWS = 4000
BLOCK_VALUES = 1 << 20
_SLACK = 1e-7


@dataclass
class Level:
    """Nodes of one level: centre (row of the vectors), covering radius, and children one level down."""

    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    children: np.ndarray


def cover_tree(vectors: np.ndarray) -> list[Level]:
    """Levels of a cover tree over rows of length one, the root first and single rows last.

    Equal or nearly equal rows are told apart at the last level at the latest.
    """
    levels, members, radius = [], [np.arange(len(vectors))], 2.0
    while True:
        reach = [np.linalg.norm(vectors[m] - vectors[m[0]], axis=1).max() if len(m) > 1 else 0.0 for m in members]
        parts = []
        radius /= 2
        for own in members:
            found = []
            if radius < 1e-3:
                found, own = [own[k : k + 1] for k in range(len(own))], own[:0]
            while len(own):
                near = vectors[own] @ vectors[own[0]] >= 1 - radius**2 / 2
                near[0] = True
                found.append(own[near])
                own = own[~near]
            parts.append(found)
        n = np.array([len(p) for p in parts])
        levels.append(Level(np.array([m[0] for m in members]), np.array(reach), np.cumsum(n) - n, n))
        if len(members) == len(vectors):
            return levels
        members = [m for p in parts for m in p]


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float, block: int = BLOCK_VALUES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (i, j) arrays of all rows of `left` and `right` whose cosine reaches the threshold.

    Children are compared in blocks, and a block's survivors are followed down before the next block is
    begun. So a level holds about `block` numbers at most, also if one node has all rows as children.
    """
    trees = cover_tree(left), cover_tree(right)
    most, depth = math.sqrt(2 - 2 * threshold) + _SLACK, max(map(len, trees))

    def nodes(side: int, level: int) -> Level:
        return trees[side][min(level, len(trees[side]) - 1)]

    def children(side: int, level: int, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = nodes(side, level)
        return (of, np.ones(len(of), int)) if level >= len(trees[side]) - 1 else (own.first[of], own.children[of])

    def near(level: int, cosine: np.ndarray, radii: np.ndarray) -> np.ndarray:
        return cosine >= (threshold if level == depth - 1 else 1 - np.minimum(radii + most, 2) ** 2 / 2 - _SLACK)

    def descend(level: int, a: np.ndarray, b: np.ndarray):
        one, two = nodes(0, level), nodes(1, level)
        if level == depth - 1:
            yield one.centre[a], two.centre[b]
            return
        (first_a, n_a), (first_b, n_b) = children(0, level, a), children(1, level, b)
        one, two = nodes(0, level + 1), nodes(1, level + 1)
        large = n_a * n_b > 1024
        # Few nodes with many children: multiply their centres, a few rows at a time.
        for k in np.flatnonzero(large):
            others = np.arange(first_b[k], first_b[k] + n_b[k])
            step, width = max(1, block // max(n_b[k], right.shape[1])), max(1, block // right.shape[1])
            for start in range(first_a[k], first_a[k] + n_a[k], step):
                own = np.arange(start, min(start + step, first_a[k] + n_a[k]))
                for part in (others[j : j + width] for j in range(0, len(others), width)):
                    cosine = left[one.centre[own]] @ right[two.centre[part]].T
                    i, j = np.nonzero(near(level + 1, cosine, one.radius[own][:, None] + two.radius[part]))
                    yield from descend(level + 1, own[i], part[j])
        # Many nodes with few children: list the pairs.
        first_a, n_a, first_b, n_b = first_a[~large], n_a[~large], first_b[~large], n_b[~large]
        ends = np.cumsum(n_a * n_b)
        step = max(1, block // right.shape[1])
        for start in range(0, ends[-1] if len(ends) else 0, step):
            at = np.arange(start, min(start + step, ends[-1]))
            pair = np.searchsorted(ends, at, "right")
            place = at - (ends - n_a * n_b)[pair]
            own, other = first_a[pair] + place // n_b[pair], first_b[pair] + place % n_b[pair]
            cosine = np.einsum("ij,ij->i", left[one.centre[own]], right[two.centre[other]])
            kept = near(level + 1, cosine, one.radius[own] + two.radius[other])
            yield from descend(level + 1, own[kept], other[kept])

    if depth == 1:  # both sides have a single row
        if left[0] @ right[0] >= threshold:
            yield np.zeros(1, int), np.zeros(1, int)
        return
    yield from descend(0, np.zeros(1, int), np.zeros(1, int))


def _linked(vectors: DataFrame, threshold: float, slice_rows: int) -> DataFrame:
    """Links among distinct vectors: node, links (rows linked to it), root (another node it reaches)."""
    group = ["label", "size"]
    slices = vectors.groupBy(*group).agg(F.ceil(F.count("*") / slice_rows).alias("slices"))
    rows = (vectors.join(slices, group).withColumn("slice", F.pmod("node", "slices"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
            .select(*group, F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "slice", "node", "copies", "embedding"))

    def search(table: pa.Table) -> pa.Table:
        part, node, copies = (table.column(c).to_numpy() for c in ("slice", "node", "copies"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        vectors = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        own, other = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, forest = np.zeros(len(node), np.int64), Forest()
        for i, j in close_pairs(vectors[own], vectors[other], threshold) if len(own) and len(other) else ():
            i, j = own[i], other[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, copies[j], len(node)).astype(np.int64)
            if low != high:
                links += np.bincount(j, copies[i], len(node)).astype(np.int64)
            for x, y in zip(node[i].tolist(), node[j].tolist()):
                forest.link(x, y)
        hit = np.flatnonzero(links)
        return pa.table({"node": node[hit], "links": links[hit], "root": np.array([forest.root(x) for x in node[hit].tolist()], np.int64)})

    return rows.groupBy(*group, "low", "high").applyInArrow(search, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least `threshold`; one row for each input row.

    `vectors` has vec_id, embedding and label. Returns vec_id, n_links, component_id (the smallest
    vec_id reachable over links) and kept (whether that is its own). Vectors link with nothing if they
    or their label are null, or if they are zero or hold a null or a value that isn't finite. Equal
    vectors are compared once and counted as often as they occur. A label with more than
    `slice_rows` different vectors is cut into slices, and each pair of slices searched by one task.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    distinct = rows.filter("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    distinct = checkpointed(distinct.withColumn("size", F.size("embedding")))
    linked = checkpointed(_linked(distinct, threshold, slice_rows))
    components = connected_components(linked.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (distinct.select("node", "copies", "least_id").join(links, "node", "left").join(components, "node", "left")
               .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"), "least_id"))
    classes = checkpointed(classes)
    least = classes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = classes.join(least, "component").select("node", "n_links", "component_id")
    found = rows.select("vec_id", "node").join(classes, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_dedup_report(spark: SparkSession, tables: str) -> DataFrame:
    """The links and the group of each vector of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
