"""Story structure from names that appear together: daily co-occurrence pairs, and over the
whole span a weighted co-occurrence graph scored by PageRank, split into connected components
and into label-propagation communities.

Record-name sets follow the article job's reading (distinct non-empty names per record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsbeat.operators.graph import (checkpointed, connected_components, cooccurrence_counts,
                                      label_propagation, pagerank)
from newsbeat.plans.article_job import feed_records, topics_of_records
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE
from newsbeat.sources.feed_table import feed_lines

RECORD = ["record"]


def numbered_record_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Record-name rows (record, date, topic), materialised once; `record` is any unique number.

    The pair jobs read these rows two or three times (name counts for pruning, the pruned rows,
    per-name totals); checkpointing them to the shared folder parses each feed line once and fixes
    the numbers.
    """
    records = feed_records(feed_lines(spark, tables)).withColumn("record", F.monotonically_increasing_id())
    return checkpointed(topics_of_records(records, [*RECORD, "date"]))


def topic_cooccurrence(spark: SparkSession, tables: str, min_count: int = 2) -> DataFrame:
    """Per day, pairs of names held together by at least `min_count` records."""
    rows = numbered_record_topics(spark, tables)
    return cooccurrence_counts(rows, RECORD, ["date"], min_count).select(
        "date", "topic_a", "topic_b", "count")


def topic_graph_edges(spark: SparkSession, tables: str, min_weight: int = 3) -> DataFrame:
    """Undirected edges over the whole span: topic_a < topic_b, weight = records holding both."""
    rows = numbered_record_topics(spark, tables)
    return cooccurrence_counts(rows, RECORD, [], min_weight).withColumnRenamed("count", "weight")


def topic_graph_pagerank(spark: SparkSession, tables: str, min_weight: int = 3) -> DataFrame:
    """PageRank (damping 0.85) of names on the co-occurrence graph, with their degree."""
    return pagerank(topic_graph_edges(spark, tables, min_weight))


def topic_connected_components(spark: SparkSession, tables: str,
                               min_weight: int = 3) -> DataFrame:
    """Story clusters: connected components of the co-occurrence graph."""
    return connected_components(topic_graph_edges(spark, tables, min_weight))


def topic_label_propagation(spark: SparkSession, tables: str, min_weight: int = 3,
                            max_iter: int = 10) -> DataFrame:
    """Communities of names found by weighted label propagation on the co-occurrence graph."""
    return label_propagation(topic_graph_edges(spark, tables, min_weight), max_iter)


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
TOPIC_COOCCURRENCE_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT a.date, a.topic AS topic_a, b.topic AS topic_b, count(*) AS count
FROM rec_topics a JOIN rec_topics b
  ON a.file_path = b.file_path AND a.line_no = b.line_no AND a.topic < b.topic
GROUP BY ALL HAVING count(*) >= 2"""

TOPIC_CONNECTED_COMPONENTS_SQL = ("WITH RECURSIVE " + ARTICLE_RECORDS_CTE + """, edges AS (
  SELECT a.topic AS topic_a, b.topic AS topic_b
  FROM rec_topics a JOIN rec_topics b
    ON a.file_path = b.file_path AND a.line_no = b.line_no AND a.topic < b.topic
  GROUP BY ALL HAVING count(*) >= 3
), dir AS (
  SELECT topic_a AS src, topic_b AS dst FROM edges UNION ALL SELECT topic_b, topic_a FROM edges
), reach(v, u) AS (
  SELECT DISTINCT src, src FROM dir
  UNION
  SELECT r.v, d.dst FROM reach r JOIN dir d ON d.src = r.u
), comp AS (SELECT v AS topic, min(u) AS component FROM reach GROUP BY v)
SELECT topic, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp""")


def topic_cooccurrence_lift(spark: SparkSession, tables: str, min_count: int = 2) -> DataFrame:
    """Per day, pairs held together by at least `min_count` records, with their lift.

    lift = count * records of the day / (records holding a * records holding b): how many times
    more often the two names meet than if they were spread over the day's records independently.
    Pairs of two very common names score near 1; real story links score far above.
    """
    lines = feed_lines(spark, tables)
    rows = numbered_record_topics(spark, tables)
    pairs = cooccurrence_counts(rows, RECORD, ["date"], min_count)
    singles = rows.groupBy("date", "topic").agg(F.count(F.lit(1)).alias("n"))
    days = feed_records(lines).groupBy("date").agg(F.count(F.lit(1)).alias("n_day"))
    a = singles.select("date", F.col("topic").alias("topic_a"), F.col("n").alias("n_a"))
    b = singles.select("date", F.col("topic").alias("topic_b"), F.col("n").alias("n_b"))
    # One row per day: small whatever the feed's size.
    joined = pairs.join(a, ["date", "topic_a"]).join(b, ["date", "topic_b"]).join(
        F.broadcast(days), "date")
    return joined.select("date", "topic_a", "topic_b", "count",
                         (F.col("count") * F.col("n_day") / (F.col("n_a") * F.col("n_b")))
                         .alias("lift"))


TOPIC_COOCCURRENCE_LIFT_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, p AS (
  SELECT a.date, a.topic AS topic_a, b.topic AS topic_b, count(*) AS count
  FROM rec_topics a JOIN rec_topics b
    ON a.file_path = b.file_path AND a.line_no = b.line_no AND a.topic < b.topic
  GROUP BY ALL HAVING count(*) >= 2
), s AS (SELECT date, topic, count(*) AS n FROM rec_topics GROUP BY ALL),
d AS (SELECT date, count(*) AS n_day FROM recs GROUP BY date)
SELECT p.date, p.topic_a, p.topic_b, p.count,
       p.count * d.n_day / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.date = p.date AND sa.topic = p.topic_a
       JOIN s sb ON sb.date = p.date AND sb.topic = p.topic_b
       JOIN d ON d.date = p.date"""
