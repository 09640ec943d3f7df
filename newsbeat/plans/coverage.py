"""Who covers what: per-source rankings and volumes, outlet countries, source diversity of a
topic, tone per topic or source, and the language mix of translated records.

Records follow the article job's reading (all feed files, plain tab split, at least 24 fields,
exact stamp). Sources are field 3 exactly as written. Names count once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.names import mention_names
from newsbeat.functions.numbers import tone_of
from newsbeat.operators.counting import count_by
from newsbeat.operators.ranking import top_k_exact, top_names
from newsbeat.plans.article_job import feed_records, topics_of_records
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE
from newsbeat.sources.feed_table import feed_lines, news_sources


def _f(position: int):
    return field(F.col("fields"), position)


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return feed_records(feed_lines(spark, tables)).withColumn("source_name", _f(S.SOURCE))


def source_top_topics(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The k names each news source covers in the most records over the whole span."""
    counts = count_by(topics_of_records(_records(spark, tables), ["source_name"]),
                      ["source_name", "topic"])
    return top_names(counts, ["source_name"], k).select(
        "source_name", F.col("rank").cast("int").alias("rank"), "topic", "count")


def source_daily_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Records, translated records and non-empty name mentions per day and source."""
    recs = _records(spark, tables).select(
        "date", "source_name",
        F.when(F.coalesce(_f(S.TRANSLATION), F.lit("")) != "", 1).otherwise(0).alias("tr"),
        F.size(F.filter(mention_names(_f(S.ALL_NAMES)), lambda n: n != "")).alias("m"))
    return recs.groupBy("date", "source_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("tr").cast("long").alias("n_translated"),
        F.sum("m").cast("long").alias("n_mentions"))


def country_top_topics(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Per day and outlet country, the k names found in the most records of its sources.

    Spark broadcasts the list of outlets if it is small enough.
    """
    countries = (news_sources(spark, tables).where(F.col("country").isNotNull())
                 .select("source_name", "country"))
    recs = _records(spark, tables).join(countries, "source_name")
    counts = count_by(topics_of_records(recs, ["date", "country"]), ["date", "country", "topic"])
    return top_names(counts, ["date", "country"], k).select(
        "date", "country", F.col("rank").cast("int").alias("rank"), "topic", "count")


def topic_source_diversity(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and name: records, distinct sources and the largest single-source share."""
    per_source = count_by(topics_of_records(_records(spark, tables), ["date", "source_name"]),
                          ["date", "topic", "source_name"], "n")
    return per_source.groupBy("date", "topic").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_sources"),
        (F.max("n") / F.sum("n")).alias("top_source_share"))


def _tone_stats(recs: DataFrame, keys: list[str]) -> DataFrame:
    return recs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"),
                                   F.avg("tone").alias("avg_tone"),
                                   F.stddev_pop("tone").alias("stddev_tone"))


def topic_daily_tone(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and population spread of record tone per day and name."""
    recs = (_records(spark, tables).withColumn("tone", tone_of(_f(S.TONE)))
            .where(F.col("tone").isNotNull()))
    return _tone_stats(topics_of_records(recs, ["date", "tone"]), ["date", "topic"])


def source_daily_tone(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and population spread of record tone per day and source."""
    recs = (_records(spark, tables).withColumn("tone", tone_of(_f(S.TONE)))
            .where(F.col("tone").isNotNull()))
    return _tone_stats(recs, ["date", "source_name"])


def translated_share_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, records per source language ('eng' when not translated) and their share."""
    info = F.coalesce(_f(S.TRANSLATION), F.lit(""))
    lang = F.when(info.startswith("srclc:"),
                  F.substring_index(F.substring(info, 7, 1 << 30), ";", 1)).otherwise("eng")
    recs = feed_records(feed_lines(spark, tables)).select("date", lang.alias("language"))
    counts = count_by(recs, ["date", "language"], "n_records")
    totals = counts.groupBy("date").agg(F.sum("n_records").alias("_day"))
    return (counts.join(totals, "date")
            .select("date", "language", "n_records",
                    (F.col("n_records") / F.col("_day")).alias("share")))


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
_TONE = ("CASE WHEN regexp_full_match(split_part(f[16], ',', 1), "
         "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         "THEN CAST(split_part(f[16], ',', 1) AS DOUBLE) END")

SOURCE_TOP_TOPICS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, c AS (
  SELECT f[4] AS source_name, topic, count(*) AS count FROM rec_topics GROUP BY ALL
)
SELECT source_name, CAST(row_number() OVER (PARTITION BY source_name ORDER BY count DESC, topic)
       AS INTEGER) AS rank, topic, count
FROM c QUALIFY rank <= 5"""

SOURCE_DAILY_VOLUME_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT date, f[4] AS source_name, count(*) AS n_records,
       count(*) FILTER (WHERE coalesce(f[26], '') <> '') AS n_translated,
       CAST(sum(len(list_filter(string_split(f[24], ';'), lambda e: split_part(e, ',', 1) <> '')))
            AS BIGINT) AS n_mentions
FROM recs GROUP BY ALL"""

COUNTRY_TOP_TOPICS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, c AS (
  SELECT r.date, s.country, r.topic, count(*) AS count
  FROM rec_topics r JOIN news_sources s ON s.source_name = r.f[4]
  WHERE s.country IS NOT NULL GROUP BY ALL
)
SELECT date, country, CAST(row_number() OVER (PARTITION BY date, country ORDER BY count DESC, topic)
       AS INTEGER) AS rank, topic, count
FROM c QUALIFY rank <= 3"""

TOPIC_SOURCE_DIVERSITY_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, s AS (
  SELECT date, topic, f[4] AS src, count(*) AS n FROM rec_topics GROUP BY ALL
)
SELECT date, topic, CAST(sum(n) AS BIGINT) AS n_records, count(*) AS n_sources,
       max(n) / sum(n) AS top_source_share
FROM s GROUP BY date, topic"""

TOPIC_DAILY_TONE_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, t AS (
  SELECT date, topic, """ + _TONE + """ AS tone FROM rec_topics
)
SELECT date, topic, count(*) AS n_records, avg(tone) AS avg_tone, stddev_pop(tone) AS stddev_tone
FROM t WHERE tone IS NOT NULL GROUP BY date, topic"""

SOURCE_DAILY_TONE_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, t AS (
  SELECT date, f[4] AS source_name, """ + _TONE + """ AS tone FROM recs
)
SELECT date, source_name, count(*) AS n_records, avg(tone) AS avg_tone,
       stddev_pop(tone) AS stddev_tone
FROM t WHERE tone IS NOT NULL GROUP BY date, source_name"""

TRANSLATED_SHARE_BY_LANGUAGE_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, l AS (
  SELECT date, CASE WHEN starts_with(coalesce(f[26], ''), 'srclc:')
                    THEN split_part(substr(f[26], 7), ';', 1) ELSE 'eng' END AS language
  FROM recs
), c AS (SELECT date, language, count(*) AS n_records FROM l GROUP BY ALL)
SELECT date, language, n_records, n_records / sum(n_records) OVER (PARTITION BY date) AS share
FROM c"""


def source_topic_bias(spark: SparkSession, tables: str, k: int = 5,
                      min_records: int = 1) -> DataFrame:
    """Per source, the k names it covers most out of proportion to the whole feed.

    bias = ln((n_st + 1) / (n_s + 1)) - ln((n_t + 1) / (N + 1)) for n_st records of source s
    holding name t, n_s records of s, n_t records holding t and N records overall; only names
    the source holds in at least `min_records` records qualify. Ties go to the name first in
    code-point order.
    """
    recs = _records(spark, tables)
    per_pair = count_by(topics_of_records(recs, ["source_name"]), ["source_name", "topic"], "n_st")
    per_source = count_by(recs, ["source_name"], "n_s")
    per_topic = per_pair.groupBy("topic").agg(F.sum("n_st").alias("n_t"))
    # The feed's record total enters as a scalar subquery: computed once, used as a value.
    n_all = recs.agg(F.count(F.lit(1))).scalar()
    scored = (per_pair.where(F.col("n_st") >= min_records)
              .join(per_source, "source_name").join(per_topic, "topic")
              .withColumn("bias", F.log((F.col("n_st") + 1) / (F.col("n_s") + 1))
                          - F.log((F.col("n_t") + 1) / (n_all + 1))))
    return top_k_exact(scored, ["source_name"], k, [F.desc("bias"), F.asc("topic")]).select(
        "source_name", F.col("rank").cast("int").alias("rank"), "topic", "n_st",
        F.col("n_t").cast("long").alias("n_t"), "bias")


SOURCE_TOPIC_BIAS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, st AS (
  SELECT f[4] AS source_name, topic, count(*) AS n_st FROM rec_topics GROUP BY ALL
), s AS (SELECT f[4] AS source_name, count(*) AS n_s FROM recs GROUP BY ALL),
t AS (SELECT topic, sum(n_st) AS n_t FROM st GROUP BY topic),
n AS (SELECT count(*) AS n_all FROM recs),
sc AS (
  SELECT st.source_name, st.topic, st.n_st, CAST(t.n_t AS BIGINT) AS n_t,
         ln((st.n_st + 1) / (s.n_s + 1)) - ln((t.n_t + 1) / (n.n_all + 1)) AS bias
  FROM st JOIN s USING (source_name) JOIN t USING (topic), n
)
SELECT source_name, CAST(row_number() OVER (PARTITION BY source_name ORDER BY bias DESC, topic)
       AS INTEGER) AS rank, topic, n_st, n_t, bias
FROM sc QUALIFY rank <= 5"""
