"""Topic trends over the feed: intensity, day-over-day change, rolling windows, lifespans,
newcomers, per-batch / hourly / weekly rankings and shares of a day.

All jobs count under the article job's reading (all feed files, plain tab split, at least 24
fields, exact stamp) and, unless stated otherwise, count a name once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.names import mention_names, record_names
from newsbeat.functions.paths import batch_time_of_path
from newsbeat.functions.stamps import stamp_hour
from newsbeat.operators.counting import count_by
from newsbeat.operators.graph import checkpointed
from newsbeat.operators.ranking import top_names
from newsbeat.plans.article_job import article_counts, feed_records, topics_of_records
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE
from newsbeat.sources.feed_table import feed_lines

TOP_K = 10


def _names():
    return field(F.col("fields"), S.ALL_NAMES)


def topic_mentions_per_article(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and name: mentions, records holding it, and mentions per record.

    Each entry is exploded with its position; an entry whose name first appears at that position
    in its record marks the record, so both counts come from one aggregation and one shuffle.
    """
    recs = feed_records(feed_lines(spark, tables)).select(
        "date", mention_names(_names()).alias("names"))
    entries = (recs.select("date", "names", F.posexplode("names").alias("pos", "topic"))
               .where(F.col("topic") != "")
               .withColumn("first", (F.array_position("names", F.col("topic")) == F.col("pos") + 1)
                           .cast("long")))
    counts = entries.groupBy("date", "topic").agg(F.count(F.lit(1)).alias("mentions"),
                                                  F.sum("first").alias("articles"))
    return counts.withColumn("ratio", F.col("mentions") / F.col("articles"))


def topic_day_over_day(spark: SparkSession, tables: str) -> DataFrame:
    """Each name's daily record count next to its count on the calendar day before."""
    counts = article_counts(feed_lines(spark, tables))
    w = Window.partitionBy("topic").orderBy("date")
    prev_date, prev_count = F.lag("date").over(w), F.lag("count").over(w)
    out = counts.withColumn("prev_count", F.when(F.date_add(prev_date, 1) == F.col("date"),
                                                 prev_count).otherwise(F.lit(0)).cast("long"))
    return out.select("date", "topic", "count", "prev_count",
                      (F.col("count") - F.col("prev_count")).alias("delta"))


def topic_rolling_7day(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing seven-calendar-day record count of each name on each day it appears.

    The window holds one row per active day of a name, so it stays small however hot the name.
    """
    counts = article_counts(feed_lines(spark, tables)).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("topic").orderBy("_d").rangeBetween(-6, 0)
    return counts.select("date", "topic", F.sum("count").over(w).alias("count_7d"),
                         F.count(F.lit(1)).over(w).cast("int").alias("days_7d"))


def topic_lifespan(spark: SparkSession, tables: str) -> DataFrame:
    """For every name: first and last day, active days and records overall."""
    per_day = article_counts(feed_lines(spark, tables))
    return per_day.groupBy("topic").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("active_days"), F.sum("count").alias("n_records"))


def emerging_top_topics(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """Names in a day's top k that were not in the top k of the calendar day before."""
    top = top_names(article_counts(feed_lines(spark, tables)), ["date"], k)
    before = top.select(F.date_add("date", 1).alias("date"), "topic")
    return (top.join(before, ["date", "topic"], "left_anti")
            .select("date", "topic", F.col("rank").cast("int").alias("rank"), "count"))


def batch_top_topics(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Top k names by records in each feed batch (English and translated files of one stamp)."""
    recs = feed_records(feed_lines(spark, tables)).withColumn(
        "batch_at", batch_time_of_path(F.col("file_path")))
    counts = count_by(topics_of_records(recs, ["batch_at"]), ["batch_at", "topic"])
    return top_names(counts, ["batch_at"], k).select(
        "batch_at", F.col("rank").cast("int").alias("rank"), "topic", "count")


def hourly_topic_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records per name for every hour of record time (UTC)."""
    recs = feed_records(feed_lines(spark, tables)).withColumn("hour", stamp_hour(F.col("stamp")))
    return count_by(topics_of_records(recs, ["hour"]), ["hour", "topic"])


def weekly_top_topics(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """Ten names per Monday-starting week found in the most records."""
    recs = feed_records(feed_lines(spark, tables)).withColumn(
        "week_start", F.date_sub("date", (F.dayofweek("date") + 5) % 7))
    counts = count_by(topics_of_records(recs, ["week_start"]), ["week_start", "topic"])
    return top_names(counts, ["week_start"], k).select(
        "week_start", F.col("rank").cast("int").alias("rank"), "topic", "count")


def topic_share_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each day's records that hold each name.

    One pass counts both: each record gives a row for each name and one without a name. The counts
    are materialised, since they are read twice.
    """
    names = F.concat(record_names(_names()), F.array(F.lit(None).cast("string")))
    rows = feed_records(feed_lines(spark, tables)).select("date", F.explode(names).alias("topic"))
    counts = checkpointed(count_by(rows, ["date", "topic"]))
    days = counts.where(F.col("topic").isNull()).select("date", F.col("count").alias("day_records"))
    # One row per day: small whatever the feed's size.
    return (counts.where(F.col("topic").isNotNull()).join(F.broadcast(days), "date")
            .withColumn("share", F.col("count") / F.col("day_records")))


def daily_distinct_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: records, non-empty name mentions and distinct names.

    Each record gives a row for each mention, or one row without a name; its first row counts it.
    """
    names = F.filter(mention_names(_names()), lambda n: n != "")
    rows = feed_records(feed_lines(spark, tables)).select(
        "date", F.posexplode_outer(names).alias("pos", "topic"))
    first = (F.coalesce("pos", F.lit(0)) == 0).cast("long")
    per_topic = rows.groupBy("date", "topic").agg(F.count("topic").alias("mentions"),
                                                  F.sum(first).alias("records"))
    return per_topic.groupBy("date").agg(F.sum("records").alias("n_records"),
                                         F.sum("mentions").alias("n_mentions"),
                                         F.count("topic").alias("n_topics"))


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
TOPIC_MENTIONS_PER_ARTICLE_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, ent AS (
  SELECT file_path, line_no, date, split_part(e, ',', 1) AS topic
  FROM recs, unnest(string_split(f[24], ';')) AS u(e)
), m AS (
  SELECT date, topic, count(*) AS mentions, count(DISTINCT (file_path, line_no)) AS articles
  FROM ent WHERE topic <> '' GROUP BY date, topic
)
SELECT date, topic, mentions, articles, mentions / articles AS ratio FROM m"""

TOPIC_DAY_OVER_DAY_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT c.date, c.topic, c.count, coalesce(p.count, 0) AS prev_count,
       c.count - coalesce(p.count, 0) AS delta
FROM article_counts c LEFT JOIN article_counts p
  ON p.topic = c.topic AND p.date = c.date - INTERVAL 1 DAY"""

TOPIC_ROLLING_7DAY_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT c.date, c.topic, CAST(sum(p.count) AS BIGINT) AS count_7d, CAST(count(*) AS INTEGER) AS days_7d
FROM article_counts c JOIN article_counts p
  ON p.topic = c.topic AND p.date BETWEEN c.date - INTERVAL 6 DAY AND c.date
GROUP BY c.date, c.topic"""

TOPIC_LIFESPAN_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT topic, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS INTEGER) AS active_days, count(*) AS n_records
FROM rec_topics GROUP BY topic"""

EMERGING_TOP_TOPICS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, top AS (
  SELECT date, topic, count,
         CAST(row_number() OVER (PARTITION BY date ORDER BY count DESC, topic) AS INTEGER) AS rank
  FROM article_counts QUALIFY rank <= 10
)
SELECT t.date, t.topic, t.rank, t.count FROM top t
WHERE NOT EXISTS (SELECT 1 FROM top p WHERE p.topic = t.topic
                  AND p.date = t.date - INTERVAL 1 DAY)"""

BATCH_TOP_TOPICS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, c AS (
  SELECT timezone('UTC', strptime(substr(regexp_extract(file_path, '[^/]*$'), 1, 14), '%Y%m%d%H%M%S')) AS batch_at,
         topic, count(*) AS count
  FROM rec_topics GROUP BY ALL
)
SELECT batch_at, CAST(row_number() OVER (PARTITION BY batch_at ORDER BY count DESC, topic) AS INTEGER)
       AS rank, topic, count
FROM c QUALIFY rank <= 5"""

HOURLY_TOPIC_COUNTS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT timezone('UTC', date_trunc('hour', ts)) AS hour, topic, count(*) AS count
FROM rec_topics GROUP BY ALL"""

WEEKLY_TOP_TOPICS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, c AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, topic, count(*) AS count
  FROM rec_topics GROUP BY ALL
)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY count DESC, topic)
       AS INTEGER) AS rank, topic, count
FROM c QUALIFY rank <= 10"""

TOPIC_SHARE_OF_DAY_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, d AS (
  SELECT date, count(*) AS day_records FROM recs GROUP BY date
)
SELECT c.date, c.topic, c.count, d.day_records, c.count / d.day_records AS share
FROM article_counts c JOIN d USING (date)"""

DAILY_DISTINCT_TOPICS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, m AS (
  SELECT date, count(*) AS n_mentions FROM (
    SELECT date, split_part(e, ',', 1) AS topic
    FROM recs, unnest(string_split(f[24], ';')) AS u(e)) WHERE topic <> '' GROUP BY date
), r AS (
  SELECT date, count(*) AS n_records FROM recs GROUP BY date
), t AS (
  SELECT date, count(*) AS n_topics FROM article_counts GROUP BY date
)
SELECT r.date, r.n_records, coalesce(m.n_mentions, 0) AS n_mentions,
       coalesce(t.n_topics, 0) AS n_topics
FROM r LEFT JOIN m USING (date) LEFT JOIN t USING (date)"""


def topic_burst_scores(spark: SparkSession, tables: str, threshold: float = 3.0) -> DataFrame:
    """Names whose daily record count jumps at least `threshold` deviations above their mean
    over the seven calendar days before (missing days count as 0; deviation floored at 1)."""
    counts = article_counts(feed_lines(spark, tables)).withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("topic").orderBy("_d").rangeBetween(-7, -1)
    s1 = F.coalesce(F.sum("count").over(w), F.lit(0)).cast("double")
    s2 = F.coalesce(F.sum(F.col("count") * F.col("count")).over(w), F.lit(0)).cast("double")
    stats = counts.select("date", "topic", "count", (s1 / 7).alias("mean_7"),
                          F.sqrt(F.greatest(s2 / 7 - (s1 / 7) * (s1 / 7), F.lit(0.0)))
                          .alias("sd_7"))
    z = (F.col("count") - F.col("mean_7")) / F.greatest(F.col("sd_7"), F.lit(1.0))
    return stats.withColumn("z", z).where(F.col("z") >= threshold)


TOPIC_BURST_SCORES_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, s AS (
  SELECT c.date, c.topic, c.count,
         coalesce(sum(p.count), 0) / 7.0 AS mean_7,
         sqrt(greatest(coalesce(sum(p.count * p.count), 0) / 7.0
                       - (coalesce(sum(p.count), 0) / 7.0) * (coalesce(sum(p.count), 0) / 7.0), 0))
           AS sd_7
  FROM article_counts c LEFT JOIN article_counts p
    ON p.topic = c.topic AND p.date BETWEEN c.date - INTERVAL 7 DAY AND c.date - INTERVAL 1 DAY
  GROUP BY c.date, c.topic, c.count
)
SELECT date, topic, count, mean_7, sd_7, (count - mean_7) / greatest(sd_7, 1.0) AS z FROM s
WHERE (count - mean_7) / greatest(sd_7, 1.0) >= 3"""
