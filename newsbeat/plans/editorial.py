"""Help for the editors of the topic reports: a headline for each top name, and the usual spelling of
misspelled names.

Records and names follow the article job's reading; repeated lines count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.names import record_names
from newsbeat.operators.counting import count_by
from newsbeat.operators.graph import checkpointed
from newsbeat.operators.ranking import top_k_exact, top_names
from newsbeat.operators.spelling import usual_spellings
from newsbeat.plans.article_job import TOP_K, feed_records, topics_of_records
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE
from newsbeat.sources.feed_table import feed_lines

PAGE_TITLE = "(?s)<PAGE_TITLE>(.*?)</PAGE_TITLE>"
MIN_LENGTH = 6
RATIO = 10


def daily_top_headlines(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """For each of a day's top names, the article most like all articles about it.

    Articles are compared by the other names they hold: an article's likeness is the cosine between its
    names and those of all the topic's records together. Ties go to the earliest record.
    """
    extras = field(F.col("fields"), S.EXTRAS)
    records = feed_records(feed_lines(spark, tables)).select(
        F.monotonically_increasing_id().alias("record"), "date", "stamp", "file_path", "line_no", field(F.col("fields"), S.URL).alias("url"),
        F.when(extras.rlike(PAGE_TITLE), F.regexp_extract(extras, PAGE_TITLE, 1)).alias("headline"),
        record_names(field(F.col("fields"), S.ALL_NAMES)).alias("names"))
    records = checkpointed(records)
    held = records.select("record", "date", F.explode("names").alias("topic"))
    tops = checkpointed(top_names(count_by(held, ["date", "topic"]), ["date"], k))
    # At most k rows for each day.
    about = checkpointed(held.join(tops.select("date", "topic"), ["date", "topic"]))
    others = about.join(records.select("record", "names"), "record").select(
        "date", "topic", "record", F.explode(F.array_remove("names", F.col("topic"))).alias("other"))
    others = checkpointed(others)
    weights = checkpointed(count_by(others, ["date", "topic", "other"], "weight"))
    lengths = weights.groupBy("date", "topic").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    shared = others.join(weights, ["date", "topic", "other"]).groupBy("date", "topic", "record").agg(
        F.sum("weight").alias("dot"), F.sqrt(F.count(F.lit(1))).alias("own_length"))
    cosine = F.round(F.col("dot") / (F.col("own_length") * F.col("length")), 9)
    alike = shared.join(lengths, ["date", "topic"]).select("date", "topic", "record", cosine.alias("similarity"))
    scored = about.join(alike, ["date", "topic", "record"], "left").join(records.drop("date", "names"), "record")
    scored = scored.withColumn("similarity", F.coalesce("similarity", F.lit(0.0)))
    best = top_k_exact(scored, ["date", "topic"], 1, [F.desc("similarity"), F.asc("stamp"), F.asc("file_path"), F.asc("line_no")], "_first")
    return tops.join(best, ["date", "topic"]).select("date", F.col("rank").cast("int").alias("rank"), "topic", "count", "url", "headline", "similarity")


def topic_misspellings(spark: SparkSession, tables: str, min_length: int = MIN_LENGTH, ratio: int = RATIO) -> DataFrame:
    """Rare names that differ by one character from a name with at least `ratio` times their records."""
    counts = checkpointed(count_by(topics_of_records(feed_records(feed_lines(spark, tables)), ["date"]), ["topic"], "n_records"))
    links = usual_spellings(counts, "topic", "n_records", min_length, ratio)
    usual = counts.select(F.col("topic").alias("usual"), F.col("n_records").alias("usual_records"))
    return links.join(counts, "topic").join(usual, "usual").select("topic", "n_records", F.col("usual").alias("usual_topic"), "usual_records")


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
DAILY_TOP_HEADLINES_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, r AS (
  SELECT row_number() OVER () AS id, date, f, file_path, line_no,
         list_distinct(list_filter(list_transform(string_split(f[24], ';'), lambda e: split_part(e, ',', 1)), lambda n: n <> '')) AS names
  FROM recs
), tops AS (
  SELECT date, topic, count, row_number() OVER (PARTITION BY date ORDER BY count DESC, topic) AS rank
  FROM article_counts QUALIFY rank <= 10
), a AS (SELECT tops.*, id, f, file_path, line_no, names FROM tops JOIN r ON r.date = tops.date AND list_contains(names, topic)),
o AS (SELECT date, topic, id, u.n FROM a, unnest(names) AS u(n) WHERE u.n <> topic),
w AS (SELECT date, topic, n, count(*) AS w FROM o GROUP BY ALL),
c AS (SELECT date, topic, sqrt(sum(w * w)) AS len FROM w GROUP BY ALL),
s AS (SELECT date, topic, id, sum(w) AS dot, sqrt(count(*)) AS own FROM o JOIN w USING (date, topic, n) GROUP BY ALL),
v AS (
  SELECT a.*, coalesce(round(dot / (own * len), 9), 0) AS similarity
  FROM a LEFT JOIN s USING (date, topic, id) LEFT JOIN c USING (date, topic)
)
SELECT date, CAST(rank AS INTEGER) AS rank, topic, count, f[5] AS url,
       CASE WHEN regexp_matches(f[27], '<PAGE_TITLE>.*</PAGE_TITLE>', 's')
            THEN regexp_extract(f[27], '<PAGE_TITLE>(.*?)</PAGE_TITLE>', 1, 's') END AS headline, similarity
FROM v QUALIFY row_number() OVER (PARTITION BY date, topic ORDER BY similarity DESC, f[2], file_path, line_no) = 1"""

TOPIC_MISSPELLINGS_SQL = "WITH RECURSIVE " + ARTICLE_RECORDS_CTE + """, c AS (
  SELECT topic, count(*) AS n FROM rec_topics GROUP BY topic
), near AS (
  SELECT a.topic, b.topic AS usual, b.n,
         CASE WHEN length(a.topic) >= length(b.topic) THEN a.topic ELSE b.topic END AS x,
         CASE WHEN length(a.topic) >= length(b.topic) THEN b.topic ELSE a.topic END AS y
  FROM c a JOIN c b ON b.n >= 10 * a.n AND length(a.topic) >= 6 AND abs(length(a.topic) - length(b.topic)) <= 1
), l AS (
  SELECT topic, usual FROM near
  WHERE len(list_filter(range(1, length(x) + 1), lambda i: x[:i - 1] = y[:i - 1]
                        AND x[i + 1:] = CASE WHEN length(x) = length(y) THEN y[i + 1:] ELSE y[i:] END)) > 0
  QUALIFY row_number() OVER (PARTITION BY topic ORDER BY n DESC, usual) = 1
), t AS (
  SELECT topic, usual FROM l UNION SELECT t.topic, l.usual FROM t JOIN l ON l.topic = t.usual
)
SELECT t.topic, a.n AS n_records, t.usual AS usual_topic, b.n AS usual_records
FROM t JOIN c a ON a.topic = t.topic JOIN c b ON b.topic = t.usual WHERE t.usual NOT IN (SELECT topic FROM l)"""
