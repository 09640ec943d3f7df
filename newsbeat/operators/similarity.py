"""Similarity joins that find all similar rows.

* `similar_sets` joins sets whose shared members make up a given part of all their members. Members are
  ordered from rare to frequent: two similar sets must share one of their first few, so only sets that
  meet there are compared, and only where their sizes and the places of that member still allow it.
* `most_similar` finds the k nearest others by cosine. Items are compared block by block, so that the
  many products of frequent features are summed where they arise and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from newsbeat.operators.graph import checkpointed
from newsbeat.operators.ranking import global_positions, top_k_exact

RARE = 100
BLOCK_ITEMS = 1000
LEAST_BLOCKS = 8
SLICE_ROWS = 500_000


def numbered_members(rows: DataFrame, member: str) -> DataFrame:
    """Each member with its place from rare to frequent: member, place (1 for the rarest)."""
    counts = rows.groupBy(member).agg(F.count(F.lit(1)).alias("_n"))
    return global_positions(counts, [F.asc("_n"), F.asc(member)], "place").select(member, "place")


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, of different sets with |shared| / |all members| >= `threshold`.

    `sets` has id and members: an ascending array of the members' places from rare to frequent, not
    empty. The result is exact. A member that opens very many sets meets them all with each
    other; adaptive execution spreads those rows over tasks.
    """
    # Sets of sizes m <= n can only be similar if m >= t * n, and share at least t / (1 + t) * (m + n).
    least = lambda size: F.ceil(F.lit(threshold) * size - 1e-9)
    opening = F.slice("members", 1, (F.size("members") - least(F.size("members")) + 1).cast("int"))
    rows = checkpointed(sets.select("id", "members", F.posexplode(opening).alias("at", "member")))
    a, b = rows.alias("a"), rows.alias("b")
    size_a, size_b = F.size("a.members"), F.size("b.members")
    needed = F.ceil(F.lit(threshold / (1 + threshold)) * (size_a + size_b) - 1e-9)
    lengths = (size_a >= threshold * size_b - 1e-9) & (size_b >= threshold * size_a - 1e-9)
    places = F.least("a.at", "b.at") + F.least(size_a - F.col("a.at"), size_b - F.col("b.at")) >= needed
    shared = F.size(F.array_intersect("a.members", "b.members"))
    found = a.join(b, (F.col("a.member") == F.col("b.member")) & (F.col("a.id") < F.col("b.id")) & lengths & places)
    return found.where(shared >= needed).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _joined_in_place(df: DataFrame) -> DataFrame:
    """Checkpoint `df`; its joins keep rows where they are if those are dealt by some of the joined columns."""
    conf, key = df.sparkSession.conf, "spark.sql.requireAllClusterKeysForCoPartition"
    every = conf.get(key)
    conf.set(key, "false")
    try:
        return checkpointed(df)
    finally:
        conf.set(key, every)


def _shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions. Spark deals the sides of a join anew if they have fewer."""
    keys = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    return max(int(df.sparkSession.conf.get(key, "1")) for key in keys)


def most_similar(profiles: DataFrame, k: int, digits: int = 9, rare: int = RARE, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The k items most similar to each item: item, rank, other, similarity.

    `profiles` has item, feature and value (above 0), one row for each pair. Similarity is the cosine
    rounded to `digits` decimals; ties go to the smaller name, and items without a common
    feature are not similar. The result is exact.

    Items are dealt into blocks, and each pair of blocks is compared in one place: a profile is sent
    there once for each block, and the products of two items are summed where they arise. So what is
    shuffled grows with the profiles, not with the pairs of items that share a feature. Features that at
    most `rare` items have are sent only to blocks that hold them. Where two blocks have very many rows,
    these are split by feature into slices, whose sums are added up.

    Before that, profiles are computed once and dealt by feature once, which no feature makes uneven: it has
    at most one row for each item, however often the item has it.
    """
    profiles = checkpointed(profiles)
    sizes = profiles.groupBy("item").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_norm"))
    items = checkpointed(global_positions(sizes, [F.asc("item")], "id"))
    blocks = max(LEAST_BLOCKS, -(-items.count() // block_items))
    rows = profiles.where(F.col("feature").isNotNull()).repartition("feature")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")).withColumn("_row", F.monotonically_increasing_id())
    same = Window.partitionBy("feature")
    rows = rows.select("item", "block", "value", F.min("_row").over(same).alias("place"), F.count(F.lit(1)).over(same).alias("_n"), F.collect_set("block").over(same).alias("_blocks"))
    # A feature of one item adds to no pair.
    shared = rows.where(F.col("_n") > 1).select("item", "block", "place", "value", F.when(F.col("_n") <= rare, F.col("_blocks")).alias("at"))
    weights = shared.join(items, "item").select("id", "block", "place", (F.col("value") / F.col("_norm")).alias("weight"), "at")
    # Neighbouring rows of one item have much in common, so their many copies compress well.
    weights = checkpointed(weights.sortWithinPartitions("id", "place"))

    block, every = F.col("block"), F.sequence(F.lit(0), F.lit(blocks - 1))
    at = F.coalesce("at", every)
    slices = max(1, -(-2 * weights.count() // (blocks * SLICE_ROWS)))
    part = F.pmod("place", F.lit(slices)).alias("slice")
    left = weights.select(F.col("id").alias("a"), "place", part, F.col("weight").alias("weight_a"),
                          block.alias("block_a"), F.explode(F.filter(at, lambda other: other >= block)).alias("block_b"))
    right = weights.select(F.col("id").alias("b"), "place", part, F.col("weight").alias("weight_b"),
                           F.explode(F.filter(at, lambda other: other <= block)).alias("block_a"), block.alias("block_b"))
    # Dealt by their blocks and slices alone, rows meet where they are summed. Only sums of slices are shuffled.
    keys = ["block_a", "block_b", "slice"]
    places = max(blocks * (blocks + 1) // 2 * slices, _shuffle_partitions(weights))
    met = left.repartition(places, *keys).join(right.repartition(places, *keys).hint("merge"), [*keys, "place"])
    met = met.where((F.col("block_a") != F.col("block_b")) | (F.col("a") < F.col("b")))
    dots = met.groupBy(*(keys if slices == 1 else []), "a", "b").agg(F.sum(F.col("weight_a") * F.col("weight_b")).alias("dot"))
    pairs = dots.select("a", "b", F.round("dot", digits).alias("similarity")).where(F.col("similarity") > 0)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "similarity")

    # Items are numbered in the order of their names, so ties can be settled by number.
    best = _joined_in_place(top_k_exact(both.select("p.a", "p.b", "similarity"), ["a"], k, [F.desc("similarity"), F.asc("b")]))
    names = items.select(F.col("id").alias("a"), "item")
    others = items.select(F.col("id").alias("b"), F.col("item").alias("other"))
    return best.join(names, "a").join(others, "b").select("item", "rank", "other", "similarity")
