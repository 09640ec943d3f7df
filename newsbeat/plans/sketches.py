"""Approximate answers in bounded memory, and reproducible samples.

* Distinct names per day: HyperLogLog++ (`approx_count_distinct`). Distinct sources per day and
  name: HyperLogLog sketches that stay small for few values (`hll_sketch_agg`).
* A day's top names by records: frequent-item sketches (`approx_top_k`), never holding more than a
  fixed number of counters per day.
* Percentiles of per-name record counts: Greenwald-Khanna style `percentile_approx`.
* A per-day sample whose choice of record depends only on a seed and the record's position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.plans.article_job import article_counts, feed_records, topics_of_records
from newsbeat.sources.feed_table import feed_lines


def approx_distinct_topics_per_day(spark: SparkSession, tables: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty names per day (HyperLogLog++, relative s.d. `rsd`)."""
    rows = topics_of_records(feed_records(feed_lines(spark, tables)), ["date"])
    return rows.groupBy("date").agg(
        F.approx_count_distinct("topic", rsd).cast("double").alias("n_topics_est"))


def approx_daily_top_articles(spark: SparkSession, tables: str, k: int = 10,
                              tracked: int = 100_000) -> DataFrame:
    """Estimated top-k names per day by records, from sketches that track `tracked` names.

    For M record-name rows of a day, an estimate is off by at most about 3.5 M / `tracked`: within
    1% of the day's records as long as records hold 280 distinct names or fewer on average.
    """
    rows = topics_of_records(feed_records(feed_lines(spark, tables)), ["date"])
    top = rows.groupBy("date").agg(F.expr(f"approx_top_k(topic, {int(k)}, {int(tracked)})").alias("top"))
    return top.select("date", F.inline("top").alias("topic", "n")).select(
        "date", "topic", F.col("n").cast("double").alias("est_count"))


def approx_topic_count_percentiles(spark: SparkSession, tables: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Per day: distinct names and approximate 50th/90th/99th percentiles of their counts."""
    counts = article_counts(feed_lines(spark, tables))
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy("date").agg(F.count(F.lit(1)).alias("n_topics"), q.alias("q")).select(
        "date", "n_topics", F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def approx_topic_source_reach(spark: SparkSession, tables: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct sources per day and name, with a relative s.d. of 1.04 / 2^(lg_k / 2)."""
    recs = feed_records(feed_lines(spark, tables)).withColumn(
        "source", field(F.col("fields"), S.SOURCE))
    rows = topics_of_records(recs, ["date", "source"])
    return rows.groupBy("date", "topic").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", lg_k)).cast("double").alias("n_sources_est"))


def keep_fraction(seed: int, fraction: float, *keys) -> "F.Column":
    """True for a pseudo-random `fraction` of rows, decided only by the seed and `keys`."""
    u = F.xxhash64(F.lit(seed), *keys).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def sample_feed_records(spark: SparkSession, tables: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    """A reproducible `fraction` sample of records, the same whatever the partitioning."""
    recs = feed_records(feed_lines(spark, tables))
    return (recs.where(keep_fraction(seed, fraction, F.col("file_path"), F.col("line_no")))
            .select("file_path", "line_no", "date",
                    field(F.col("fields"), S.RECORD_ID).alias("record_id")))
