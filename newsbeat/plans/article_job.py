"""The article job: each day's ten names found in the most records.

Input is every feed file (`*.gkg.csv`) under the plain reading: split on tabs, quotes as text,
at least 24 fields, an exact stamp in field 1. A record holds a name once however often it lists
it; the empty name is dropped; repeated lines are separate records. Each day keeps exactly
min(10, n) names, ties cut by name in code-point order. The report is one compact JSON array of
`{"date":D,"result":[{"topic":T,"count":N},...]}` objects, days ascending, in a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.paths import ARTICLE_FILES
from newsbeat.functions.stamps import stamp_day
from newsbeat.operators.counting import count_by
from newsbeat.operators.ranking import global_positions, top_names
from newsbeat.operators.records import article_records, raw_record_fields as _raw_fields
from newsbeat.operators.records import split_lines, typed_records, with_valid_day
from newsbeat.operators.reports import json_array_text, nest_topic_counts, with_row_json
from newsbeat.operators.topics import explode_mentions, explode_record_topics
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE, STAMP_OK
from newsbeat.sinks.reports import write_single_text_file
from newsbeat.sources.feed_files import read_feed_text
from newsbeat.sources.feed_table import feed_lines, select_files

TOP_K = 10


def feed_records(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Usable records of all feed files (plain reading)."""
    return article_records(select_files(lines, ARTICLE_FILES), strict)


def topics_of_records(records: DataFrame, keep: list[str] | None = None,
                      drop_empty: bool = True) -> DataFrame:
    """One row per record and distinct non-empty name: the unit of record counts."""
    keep = keep or ["file_path", "line_no", "date"]
    return explode_record_topics(records, field(F.col("fields"), S.ALL_NAMES), keep, drop_empty)


def record_topic_rows(lines: DataFrame) -> DataFrame:
    """file_path, line_no, date, topic for every record and distinct name."""
    return topics_of_records(feed_records(lines))


def article_counts(lines: DataFrame) -> DataFrame:
    """date, topic, count = records holding the name that day."""
    return count_by(topics_of_records(feed_records(lines), ["date"]), ["date", "topic"])


def top_articles(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Exactly min(k, n) names per day with rank 1..k, ties cut by name."""
    return top_names(counts, ["date"], k)


def article_report(top: DataFrame) -> DataFrame:
    """date 'yyyy-MM-dd', result = (topic, count) pairs, json = the row as compact JSON."""
    nested = nest_topic_counts(top, ["date"])
    return with_row_json(nested.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "result"))


def raw_record_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed-file line split on tabs, with the stamp and name-list fields by position."""
    return _raw_fields(select_files(feed_lines(spark, tables), ARTICLE_FILES))


def record_days(spark: SparkSession, tables: str) -> DataFrame:
    """Each line's stamp turned into its day; invalid stamps give a null day."""
    lines = split_lines(select_files(feed_lines(spark, tables), ARTICLE_FILES))
    stamp = field(F.col("fields"), S.STAMP)
    return (lines.where(F.col("n_fields") >= 2)
            .select("file_path", "line_no", stamp.alias("stamp"))
            .withColumn("day", stamp_day(F.col("stamp")))
            .withColumn("day_text", F.date_format("day", "yyyy-MM-dd")))


def record_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per name-list entry of every record, position kept, repeats and empties kept."""
    recs = feed_records(feed_lines(spark, tables))
    names = field(F.col("fields"), S.ALL_NAMES)
    recs = recs.where(names != "").withColumn("all_names", names)
    rows = explode_mentions(recs, F.col("all_names"), ["file_path", "line_no", "date"],
                            with_position=True)
    return rows.select("file_path", "line_no", F.col("pos").cast("int").alias("pos"), "topic",
                       "date")


def record_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's distinct non-empty names with its day."""
    return record_topic_rows(feed_lines(spark, tables)).select("file_path", "line_no", "topic",
                                                               "date")


def daily_article_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and name, the records mentioning the name at least once, uncut."""
    return article_counts(feed_lines(spark, tables))


def daily_top_articles_flat(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """Exactly the k names per day found in the most records, as flat rows."""
    top = top_articles(article_counts(feed_lines(spark, tables)), k)
    return top.select("date", F.col("rank").cast("int").alias("rank"), "topic", "count")


def article_report_rows(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """One report row per day: date text, nested top-k topic counts and the row's JSON."""
    return article_report(top_articles(article_counts(feed_lines(spark, tables)), k))


def daily_top_articles(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """The article report rows: date STRING, result ARRAY<STRUCT<topic, count>>."""
    return article_report_rows(spark, tables, k).select("date", "result")


def article_report_array(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """The whole article report as one compact JSON array text, days ascending."""
    return json_array_text(article_report_rows(spark, tables, k))


def topic_counts_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """All day-name record counts numbered in one global order: count desc, date, topic."""
    counts = article_counts(feed_lines(spark, tables))
    ranked = global_positions(counts, [F.desc("count"), F.asc("date"), F.asc("topic")])
    return ranked.select("position", "date", "topic", "count").orderBy("position")


def _write_article_report(lines: DataFrame, output: str, k: int, drop_empty: bool, strict: bool, quote: str) -> DataFrame:
    if quote:
        records = with_valid_day(typed_records(lines, quote), "day", "DATE", strict).select(F.col("day").alias("date"), "AllNames")
        topics = explode_record_topics(records, F.col("AllNames"), ["date"], drop_empty)
    else:
        topics = topics_of_records(article_records(lines, strict), ["date"], drop_empty)
    report = json_array_text(article_report(top_articles(count_by(topics, ["date", "topic"]), k)))
    write_single_text_file(report, output)
    return report


def run_article_job(spark: SparkSession, tables: str, output: str, k: int = TOP_K,
                    drop_empty: bool = True, strict: bool = False, quote: str = "") -> DataFrame:
    """Compute the article report from the feed table and write it as one JSON array file.

    `drop_empty=False` counts the empty name too, `strict` fails on a record without a valid day, and
    `quote='"'` reads quoted fields as the mention job does.
    """
    lines = select_files(feed_lines(spark, tables), ARTICLE_FILES)
    return _write_article_report(lines, output, k, drop_empty, strict, quote)


def run_article_job_on_files(spark: SparkSession, feed_glob: str, output: str,
                             k: int = TOP_K, drop_empty: bool = True,
                             strict: bool = False, quote: str = "") -> DataFrame:
    """The same job over raw feed files, e.g. `feed_glob='/feeds/*/*.gkg.csv'`."""
    lines = read_feed_text(spark, feed_glob).withColumn("line_no", F.lit(None).cast("long"))
    return _write_article_report(lines, output, k, drop_empty, strict, quote)


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
RAW_RECORD_FIELDS_SQL = """
SELECT file_path, line_no, CAST(len(f) AS INTEGER) AS n_fields, f[2] AS stamp,
       CASE WHEN len(f) >= 24 THEN f[24] END AS all_names, len(f) >= 24 AS enough
FROM (SELECT file_path, line_no, string_split(line, chr(9)) AS f FROM gkg_lines
      WHERE ends_with(file_path, '.gkg.csv'))"""

RECORD_DAYS_SQL = """
SELECT file_path, line_no, f[2] AS stamp,
       CASE WHEN """ + STAMP_OK.format(s="f[2]") + """
            THEN CAST(strptime(f[2], '%Y%m%d%H%M%S') AS DATE) END AS day,
       CASE WHEN """ + STAMP_OK.format(s="f[2]") + """
            THEN strftime(strptime(f[2], '%Y%m%d%H%M%S'), '%Y-%m-%d') END AS day_text
FROM (SELECT file_path, line_no, string_split(line, chr(9)) AS f FROM gkg_lines
      WHERE ends_with(file_path, '.gkg.csv'))
WHERE len(f) >= 2"""

RECORD_MENTIONS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT file_path, line_no, CAST(i - 1 AS INTEGER) AS pos, split_part(parts[i], ',', 1) AS topic, date
FROM (SELECT file_path, line_no, date, string_split(f[24], ';') AS parts,
             unnest(range(1, len(string_split(f[24], ';')) + 1)) AS i
      FROM recs WHERE f[24] <> '')"""

RECORD_TOPICS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT file_path, line_no, topic, date FROM rec_topics"""

DAILY_ARTICLE_COUNTS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT date, topic, count FROM article_counts"""

DAILY_TOP_ARTICLES_FLAT_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY count DESC, topic) AS INTEGER) AS rank,
       topic, count
FROM article_counts QUALIFY rank <= 10"""

ARTICLE_REPORT_ROWS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, top AS (
  SELECT * FROM article_counts
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY count DESC, topic) <= 10
), rep AS (
  SELECT strftime(date, '%Y-%m-%d') AS date,
         list({'topic': topic, 'count': count} ORDER BY count DESC, topic) AS result
  FROM top GROUP BY date
)
SELECT date, result, CAST(to_json({'date': date, 'result': result}) AS VARCHAR) AS json FROM rep"""

DAILY_TOP_ARTICLES_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, top AS (
  SELECT * FROM article_counts
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY count DESC, topic) <= 10
)
SELECT strftime(date, '%Y-%m-%d') AS date,
       list({'topic': topic, 'count': count} ORDER BY count DESC, topic) AS result
FROM top GROUP BY date"""

ARTICLE_REPORT_ARRAY_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, top AS (
  SELECT * FROM article_counts
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY count DESC, topic) <= 10
), rep AS (
  SELECT strftime(date, '%Y-%m-%d') AS date,
         list({'topic': topic, 'count': count} ORDER BY count DESC, topic) AS result
  FROM top GROUP BY date
)
SELECT '[' || coalesce(string_agg(to_json({'date': date, 'result': result}), ',' ORDER BY date), '')
       || ']' AS report
FROM rep"""

TOPIC_COUNTS_SORTED_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT row_number() OVER (ORDER BY count DESC, date, topic) AS position, date, topic, count
FROM article_counts ORDER BY position"""
