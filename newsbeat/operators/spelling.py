"""Find names that differ by one character without comparing all names.

Two names are one edit apart if one added, removed or replaced character turns one into the other. Such
names always share a key: one of them, or both, without one character. Long names would have too many
long keys; they share their first or their last half instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from newsbeat.operators.graph import checkpointed

LONGEST_DELETED = 64


def _halves(name: Column, shorter: Column) -> Column:
    """Keys for pairs whose shorter name has `shorter` characters: the edit leaves one half as it is."""
    half = F.floor(shorter / 2).cast("int")
    return F.array(F.xxhash64(F.lit("first"), shorter, F.left(name, half)), F.xxhash64(F.lit("last"), shorter, F.right(name, half)))


def edit_keys(name: Column, longest_deleted: int = LONGEST_DELETED) -> Column:
    """Distinct 64-bit keys of a name; names one edit apart have at least one in common."""
    length = F.char_length(name)
    without = lambda at: F.xxhash64(F.concat(F.left(name, at - 1), F.substring(name, at + 1, length)))
    deleted = F.concat(F.array(F.xxhash64(name)), F.transform(F.sequence(F.lit(1), F.greatest(length, F.lit(1))), without))
    none = F.array().cast("array<long>")
    return F.array_distinct(F.concat(
        F.when(length <= longest_deleted + 1, deleted).otherwise(none),
        F.when(length > longest_deleted, _halves(name, length)).otherwise(none),
        F.when(length > longest_deleted + 1, _halves(name, length - 1)).otherwise(none)))


def usual_spellings(counts: DataFrame, name: str, count: str, min_length: int, ratio: int) -> DataFrame:
    """For each rare name, the far more frequent name one edit away: `name`, `usual`.

    `counts` has one row for each name. A name of at least `min_length` characters is rare if such a
    name has `ratio` times its `count`; of several the most frequent one is taken, then the first by code
    point. If that name is rare too, it is followed to the end.
    """
    names = counts.select(F.col(name).alias("name"), F.col(count).alias("n"))
    rare = names.where(F.char_length("name") >= min_length).select("name", "n", F.explode(edit_keys(F.col("name"))).alias("key"))
    usual = names.where(F.col("n") >= ratio).select(F.col("name").alias("usual"), F.col("n").alias("usual_n"), F.explode(edit_keys(F.col("name"))).alias("key"))
    near = rare.join(usual, "key").where((F.col("usual_n") >= ratio * F.col("n")) & (F.levenshtein("name", "usual", 1) == 1))
    best = near.groupBy("name").agg(F.min(F.struct((-F.col("usual_n")).alias("rank"), "usual"))["usual"].alias("usual"))
    return follow_to_end(best, "name", "usual").withColumnRenamed("name", name)


def follow_to_end(links: DataFrame, start: str, end: str) -> DataFrame:
    """Follow links (one for each `start`, without cycles) until `end` has no link of its own.

    Every round doubles the steps that a link spans.
    """
    links = checkpointed(links.select(start, end))
    while True:
        further = links.select(F.col(start).alias(end), F.col(end).alias("_further"))
        stepped = checkpointed(links.join(further, end, "left"))
        if stepped.where(F.col("_further").isNotNull()).isEmpty():
            return links
        links = stepped.select(start, F.coalesce("_further", end).alias(end))
