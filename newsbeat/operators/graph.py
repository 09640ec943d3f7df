"""Co-occurrence graphs of names and iterative graph algorithms on DataFrames.

Edges come from records: two names are linked once for every record holding both. Names that
cannot reach the minimum count on their own are pruned first, since a pair never occurs in more
records than either of its names.

The iterative algorithms keep the directed edge list hash-partitioned and sorted by source, so a
round shuffles what nodes send and receive but never the edges. A hub's edges are cut into parts
of bounded size, and the hub's state is sent to each part. Every round's state is checkpointed to
the shared `spark.checkpoint.dir`, which keeps plans short and lets a lost executor resume from the
last round instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newsbeat.session import checkpoint_root

PART_EDGES = 1_000_000


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def partitioned_by(df: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint `df` partitioned and sorted by `keys`, so that joins on them don't shuffle it.

    A checkpoint of an adaptive plan forgets how its rows are partitioned, so this one is planned
    with adaptive execution off.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return checkpointed(df.repartition(*keys).sortWithinPartitions(*keys))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def frequent_rows(record_topics: DataFrame, keys: list[str], min_count: int) -> DataFrame:
    """The rows whose `keys` occur in at least `min_count` rows.

    The frequent keys are materialised before the join: adaptive execution splits a hot key only
    where both sides of the join are plain shuffles.
    """
    if min_count <= 1:
        return record_topics
    counts = record_topics.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    frequent = checkpointed(counts.where(F.col("_n") >= min_count).drop("_n"))
    return record_topics.join(frequent, keys, "left_semi")


def cooccurrence_counts(record_topics: DataFrame, record_keys: list[str], group_keys: list[str],
                        min_count: int) -> DataFrame:
    """Per group, pairs of names held together by at least `min_count` records.

    `record_topics` has one row per record and distinct name (`topic`); `record_keys` identify a
    record and `group_keys` (e.g. ['date'] or []) the scope of the counts. A record's names are
    paired in two steps, first name by first name, so its pairs are never held together. Columns:
    *group_keys, topic_a, topic_b, count.
    """
    kept = frequent_rows(record_topics, [*group_keys, "topic"], min_count)
    sets = kept.groupBy(*record_keys, *group_keys).agg(
        F.array_sort(F.collect_set("topic")).alias("names"))
    firsts = sets.select(*group_keys, "names", F.posexplode("names").alias("i", "topic_a"))
    pairs = firsts.select(*group_keys, "topic_a", F.explode(
        F.slice("names", F.col("i") + 2, F.size("names"))).alias("topic_b"))
    counts = pairs.groupBy(*group_keys, "topic_a", "topic_b").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= min_count)


def graph_tables(edges: DataFrame, part_edges: int = PART_EDGES) -> tuple[DataFrame, DataFrame]:
    """The two tables of an undirected graph (topic_a, topic_b, weight) that the rounds use.

    Nodes: node, total_w, degree, parts. Links, in both directions: src, part, dst, w; a node's
    links are dealt into `parts` parts of about `part_edges`.
    """
    edges = checkpointed(edges.select("topic_a", "topic_b", F.col("weight").cast("double").alias("w")))
    both = edges.toDF("src", "dst", "w").unionByName(edges.toDF("dst", "src", "w"))
    nodes = partitioned_by(both.groupBy(F.col("src").alias("node")).agg(
        F.sum("w").alias("total_w"), F.count(F.lit(1)).alias("degree"))
        .withColumn("parts", F.ceil(F.col("degree") / part_edges)), "node")
    split = nodes.where(F.col("parts") > 1).select(F.col("node").alias("src"), "parts")
    # Each split node has over `part_edges` links, so there are few of them.
    part = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("parts")), F.lit(0)).cast("long")
    links = both.join(split, "src", "left").select("src", part.alias("part"), "dst", "w")
    return nodes, partitioned_by(links, "src", "part")


def along_links(links: DataFrame, state: DataFrame) -> DataFrame:
    """Every link with the state of its source; `state` has a row per node, with its `parts`."""
    sent = state.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return links.join(sent.withColumnRenamed("node", "src").drop("parts"), ["src", "part"])


def with_group_size(labels: DataFrame, label: str, size: str) -> DataFrame:
    """Add how many rows share each label; sizes are materialised so that a hot label can be split."""
    sizes = checkpointed(labels.groupBy(label).agg(F.count(F.lit(1)).alias(size)))
    return labels.join(sizes, label)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300, check_every: int = 10) -> DataFrame:
    """Weighted PageRank on an undirected graph (topic_a, topic_b, weight).

    s(v) = (1-d)/n + d * sum_u s(u) w(u,v) / W(u). Every `check_every` rounds the scores are
    checkpointed and compared with the previous checkpoint; iteration stops when their L1
    distance is below `tol`, and fails if that takes more than `max_iter` rounds. Columns: topic,
    score, degree.
    """
    nodes, links = graph_tables(edges)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("topic"), F.lit(0.0).alias("score"), "degree")
    base = (1.0 - damping) / n
    # Every node has an edge, so every node receives a contribution each round.
    ranks = snapshot = nodes.select("node", F.lit(1.0 / n).alias("s"))
    for i in range(1, max_iter + 1):
        state = ranks.join(nodes, "node").select("node", "parts", (F.col("s") / F.col("total_w")).alias("p"))
        ranks = (along_links(links, state)
                 .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("w")).alias("c"))
                 .select("node", (F.lit(base) + F.lit(damping) * F.col("c")).alias("s")))
        if i % check_every == 0:
            ranks = checkpointed(ranks)
            old = snapshot.select("node", F.col("s").alias("s_old"))
            delta = ranks.join(old, "node").agg(F.sum(F.abs(F.col("s") - F.col("s_old")))).first()[0]
            snapshot = ranks
            if delta < tol:
                return (ranks.join(nodes, "node")
                        .select(F.col("node").alias("topic"), F.col("s").alias("score"), "degree"))
    raise RuntimeError(f"PageRank did not settle within {max_iter} rounds")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, labelled by their smallest node.

    Each round takes the smallest label among a node and its neighbours, then jumps each node to
    its label's label, which halves distances to the smallest node. Labels only ever get smaller,
    so the rounds end, when none changes. Columns: topic, component, component_size.
    """
    nodes, links = graph_tables(edges)
    labels = nodes.select("node", "parts", F.col("node").alias("label"))
    changed = not labels.isEmpty()
    while changed:
        near = along_links(links, labels).groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("near"))
        stepped = checkpointed(labels.join(near, "node").select(
            "node", "parts", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = checkpointed(stepped.join(hop, "label").select("node", "parts", "old", F.col("next").alias("label")))
        changed = not jumped.where(F.col("label") != F.col("old")).isEmpty()
        labels = jumped.drop("old")
    return with_group_size(labels.select(F.col("node").alias("topic"), F.col("label").alias("component")),
                           "component", "component_size").select("topic", "component", "component_size")


def label_propagation(edges: DataFrame, max_iter: int = 10) -> DataFrame:
    """Communities by synchronous weighted label propagation.

    Every node starts with its own name as label and repeatedly adopts the label carrying the
    largest total edge weight among its neighbours (ties: the smallest label), for `max_iter`
    rounds or until no label changes. Some graphs never settle, as two nodes can swap labels for
    ever; `settled` tells whether a node kept its label in the last round. Both steps are plain
    aggregations, so a hub node with many neighbours is combined per task before any shuffle.
    Columns: topic, community, community_size, settled.
    """
    nodes, links = graph_tables(edges)
    labels = nodes.select("node", "parts", F.col("node").alias("label"), F.lit(False).alias("settled"))
    for _ in range(max_iter):
        scores = (along_links(links, labels.drop("settled"))
                  .groupBy(F.col("dst").alias("node"), "label").agg(F.sum("w").alias("score")))
        best = F.min(F.struct((-F.col("score")).alias("rank"), "label"))["label"]
        labels = checkpointed(labels.join(scores.groupBy("node").agg(best.alias("new")), "node").select(
            "node", "parts", F.col("new").alias("label"), (F.col("new") == F.col("label")).alias("settled")))
        if labels.where(~F.col("settled")).isEmpty():
            break
    return with_group_size(labels.select(F.col("node").alias("topic"), F.col("label").alias("community"), "settled"),
                           "community", "community_size").select("topic", "community", "community_size", "settled")
