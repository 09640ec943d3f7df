"""Ranking counts within groups and cutting them to the top k.

Groups here are typically days, so a group can hold millions of names. None of these operators
sends a whole group to one task:

* `rank_by_count`, `top_k_with_ties` and `ranked_top_k_with_ties` work from a per-group histogram of count values. A group
  with N counted rows has at most sqrt(2N) distinct count values, so the histogram stays small
  and joins back without moving the counted rows to one place.
* `top_k_exact` uses `row_number` with a literal limit, which Spark executes as a partial
  `WindowGroupLimit` in every task before the shuffle: each group reaches its final task with at
  most k rows per upstream partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from newsbeat.session import checkpoint_root


def count_histogram(counts: DataFrame, groups: list[str], count_col: str = "count") -> DataFrame:
    """Per group and count value: how many rows have that count (`n_equal`), and the rank of the
    value: 1 + the number of rows in the group with a strictly larger count."""
    hist = counts.groupBy(*groups, count_col).agg(F.count(F.lit(1)).alias("n_equal"))
    above = (Window.partitionBy(*groups).orderBy(F.desc(count_col))
             .rowsBetween(Window.unboundedPreceding, -1))
    return hist.withColumn("rank", (F.coalesce(F.sum("n_equal").over(above), F.lit(0)) + 1)
                           .cast("int"))


def rank_by_count(counts: DataFrame, groups: list[str], count_col: str = "count") -> DataFrame:
    """Add `rank` = 1 + rows of the same group with a strictly larger count (ties share a rank,
    gaps follow)."""
    hist = count_histogram(counts, groups, count_col).select(*groups, count_col, "rank")
    return counts.join(hist, [*groups, count_col])


def top_k_with_ties(counts: DataFrame, groups: list[str], k: int,
                    count_col: str = "count") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly larger count) is at most k; ties at the cut stay.

    The cut is the k-th largest count of each group, one row per group, broadcast to the counts.
    """
    hist = count_histogram(counts, groups, count_col)
    cut = (hist.where(F.col("rank") <= k)
           .groupBy(*groups).agg(F.min(count_col).alias("_cut")))
    return (counts.join(F.broadcast(cut), groups)
            .where(F.col(count_col) >= F.col("_cut")).drop("_cut"))


def ranked_top_k_with_ties(counts: DataFrame, groups: list[str], k: int,
                           count_col: str = "count") -> DataFrame:
    """The rows of `top_k_with_ties` with their `rank`; one histogram gives both the cut and the ranks.

    A group has at most k count values of rank k or better; these are broadcast to the counts.
    """
    top = count_histogram(counts, groups, count_col).where(F.col("rank") <= k).drop("n_equal")
    return counts.join(F.broadcast(top), [*groups, count_col])


def top_k_exact(counts: DataFrame, groups: list[str], k: int, order: list[Column],
                rank_col: str = "rank") -> DataFrame:
    """At most k rows per group in the given total order, numbered 1..k in `rank_col`."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (counts.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= F.lit(k)))


def top_names(counts: DataFrame, groups: list[str], k: int, name_col: str = "topic",
              count_col: str = "count") -> DataFrame:
    """The min(k, n) names of each group by count descending, then name ascending (code point)."""
    return top_k_exact(counts, groups, k, [F.desc(count_col), F.asc(name_col)])


def global_positions(rows: DataFrame, order: list[Column], position_col: str = "position",
                     checkpoint: bool = True) -> DataFrame:
    """Number rows 1..n in one global order without moving all rows to one task.

    Rows are range-partitioned and sorted (the plan of `orderBy`); each row's index inside its
    partition comes from `monotonically_increasing_id`, and each partition's offset from the
    sizes of the partitions before it. The sorted rows are checkpointed first, so the sizes and
    the indices come from the same materialised partitioning.
    """
    ordered = rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    if checkpoint:
        checkpoint_root(rows.sparkSession)
        ordered = ordered.checkpoint(eager=True)
    tagged = (ordered.withColumn("_part", F.shiftright(F.col("_id"), 33))
              .withColumn("_idx", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    # One row per partition of the sorted data: small by construction.
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(position_col, (F.col("_offset") + F.col("_idx") + 1).cast("long"))
            .drop("_part", "_idx", "_offset", "_id"))
