"""Mix document sources to target weights by systematic sampling.

Each document of a source is expected `target / source size` times in the mix. The running sum of
these expectations over the source's documents, shifted by one random offset, crosses some whole
numbers at each document: it is taken once for each. Documents are ordered by size, so the words
taken stay close to the target. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsbeat.llm.tables import checkpointed, fresh_name
from newsbeat.llm.words import read_documents

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 42
BUCKETS = 1024
_SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and control characters 9 to 13.

    Its type says that it is never null. Otherwise a join on it would count all words a second time, to
    look for nulls.
    """
    inner = F.btrim(text, F.lit(_SPACES))
    words = F.size(F.split(inner, r"[\x20\x09-\x0D]+")).cast("long")
    return F.coalesce(F.when(F.length(inner) > 0, words), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    Sources in code-point order (null last) take the weights in turn and share the size of all
    sources. No target exceeds `max_repeats` times its source; the rest is shared by weight among
    the others. The common level, target per weight, is where the capped sources, those with the
    least room per weight, leave exactly that much for each weight that remains.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_repeats)
    order = everything.orderBy(F.col("most") / F.col("weight"), "weight", F.asc_nulls_last("source"))
    capped = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped) / sharing
    table = table.withColumn("level", F.when(level <= F.col("most") / F.col("weight"), level))
    share = F.col("weight") * F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return table.select("source", "source_size", F.least(F.col("most").cast("double"), share).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """Add size (words), source_size, target and copies to each row of `docs`.

    `copies` is how often the mix takes the document, `max_repeats` at most. The added columns get
    other names if `docs` has them. A null source is a source of its own; a null text has size 0.
    Repeated rows count as documents of their own. Reruns give the same copies.

    A document's place in its source comes from counts by size and by bucket of the doc_id's hash;
    rows are only numbered inside one such cell, so no source or size meets in one task.
    """
    size, bucket, before, number, rate, source_size, target, copies = (
        fresh_name(docs, c) for c in ("size", "mix_bucket", "mix_before", "mix_number", "mix_rate", "source_size", "target", "copies"))
    no_source, source = (fresh_name(docs, c) for c in ("no_source", "source_or_empty"))
    cell = [no_source, source, size, bucket]
    sized = docs.withColumn(size, word_count(F.col("text"))).withColumn(bucket, F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    cells = checkpointed(sized.groupBy("source", F.col(size).alias("n"), F.col(bucket).alias("b")).agg(F.count("*").alias("rows")))
    targets = source_targets(cells.groupBy("source").agg(F.sum(F.col("n") * F.col("rows")).alias("source_size")), weights, max_repeats)
    groups = cells.groupBy("source", "n").agg(F.sum("rows").alias("rows"))
    earlier = lambda window: F.coalesce(F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = groups.select(F.col("source").alias("group_source"), F.col("n").alias("group_n"), earlier(Window.partitionBy("source").orderBy("n")).alias("smaller"))
    cells = cells.select("source", "n", "b", earlier(Window.partitionBy("source", "n").orderBy("b")).alias("inside"))
    targets = targets.withColumnRenamed("source", "target_source")
    cells = checkpointed(
        cells.join(groups, F.col("source").eqNullSafe(F.col("group_source")) & (F.col("n") == F.col("group_n")))
        .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .select(F.isnull("source").alias(no_source), F.coalesce("source", F.lit("")).alias(source), F.col("n").alias(size), F.col("b").alias(bucket),
                (F.col("smaller") + F.col("inside")).alias(before), F.col("source_size").alias(source_size), F.col("target").alias(target)))
    # Keys without nulls let the numbering and the join share one shuffle of the documents.
    keyed = sized.withColumn(no_source, F.isnull("source")).withColumn(source, F.coalesce("source", F.lit("")))
    order = Window.partitionBy(*cell).orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    placed = keyed.withColumn(number, F.row_number().over(order)).join(cells, cell)
    place = F.col(before) + F.col(number)
    offset = F.pmod(F.xxhash64(F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    placed = placed.withColumn(before, place).withColumn(rate, F.when(F.col(source_size) > 0, F.col(target) / F.col(source_size)).otherwise(0.0))
    crossed = F.floor(F.col(before) * F.col(rate) + offset) - F.floor((F.col(before) - 1) * F.col(rate) + offset)
    return placed.select(*docs.columns, size, source_size, target, crossed.alias(copies))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of `docs`."""
    mixed = mix_sources(docs, weights, max_repeats, seed)
    return mixed.filter(F.col(mixed.columns[-1]) > 0).withColumn(fresh_name(mixed, "copy"), F.explode(F.sequence(F.lit(1), F.col(mixed.columns[-1]).cast("int")))).select(*docs.columns)


def source_mix_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, its size, its source's size and target, and the words the mix takes."""
    mixed = mix_sources(read_documents(spark, tables).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
