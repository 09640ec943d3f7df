"""Feed quality audits: malformed lines, re-delivered records, repeated lines, late records,
unknown sources, names differing only in form, irregular name lists, and outages of collectors.

A line is checked in this order under the plain reading (tab split, quotes as text): fewer than
24 fields ('too_few_fields'), a stamp that is not exactly 14 digits forming a valid date-time
('bad_date'), a non-empty collection field that is not an integer ('bad_collection').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.names import mention_names, split_entries
from newsbeat.functions.paths import ARTICLE_FILES, batch_time_of_path, matches_glob
from newsbeat.functions.stamps import stamp_time
from newsbeat.functions.text import folded
from newsbeat.operators.counting import count_by
from newsbeat.operators.graph import checkpointed
from newsbeat.operators.records import article_records, integer_or_null, split_lines
from newsbeat.plans.article_job import feed_records, topics_of_records
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE, STAMP_OK
from newsbeat.sources.feed_table import feed_files, feed_lines, news_sources, select_files

BATCH_MINUTES = 15


def line_check(fields_col: str = "fields", n_col: str = "n_fields"):
    """The first failing check of a split line, or 'ok'."""
    stamp = field(F.col(fields_col), S.STAMP)
    coll = field(F.col(fields_col), S.COLLECTION)
    return (F.when(F.col(n_col) < S.MIN_RECORD_FIELDS, "too_few_fields")
            .when(stamp_time(stamp).isNull(), "bad_date")
            .when((coll != "") & integer_or_null(coll).isNull(), "bad_collection")
            .otherwise("ok"))


def checked_lines(lines: DataFrame) -> DataFrame:
    """file_path, line_no, n_fields, reason for every line."""
    return split_lines(lines).select("file_path", "line_no", "n_fields",
                                     line_check().alias("reason"))


def quarantine_malformed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed-file line that cannot be a record, with the first reason it fails."""
    checked = checked_lines(select_files(feed_lines(spark, tables), ARTICLE_FILES))
    return checked.where(F.col("reason") != "ok").select(
        "file_path", "line_no", F.col("n_fields").cast("int").alias("n_fields"), "reason")


def malformed_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per file (any name): lines, and lines in each check class."""
    checked = checked_lines(feed_lines(spark, tables))
    per = {r: F.sum(F.when(F.col("reason") == r, 1).otherwise(0)).cast("long").alias(f"n_{r}")
           for r in ("ok", "too_few_fields", "bad_date", "bad_collection")}
    report = checked.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"), *per.values())
    return report.select("file_path", matches_glob(F.col("file_path"), ARTICLE_FILES)
                         .alias("matched"), "n_lines", *[f"n_{r}" for r in per])


def _record_lines(spark: SparkSession, tables: str) -> DataFrame:
    lines = split_lines(select_files(feed_lines(spark, tables), ARTICLE_FILES))
    return lines.where(F.col("n_fields") >= S.MIN_RECORD_FIELDS)


def repeated_record_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Record ids found on two or more lines, with distinct files and distinct line versions.

    Versions compare by a SHA-256 digest of the line, so only digests cross the shuffle.
    """
    recs = _record_lines(spark, tables).select(
        field(F.col("fields"), S.RECORD_ID).alias("record_id"), "file_path",
        F.sha2("line", 256).alias("digest"),
        batch_time_of_path(F.col("file_path")).alias("batch_at"))
    agg = recs.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_path").alias("n_files"),
        F.countDistinct("digest").alias("n_versions"),
        F.min("batch_at").alias("first_batch_at"), F.max("batch_at").alias("last_batch_at"))
    return agg.where(F.col("n_lines") >= 2)


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that repeat an earlier line of the same file byte for byte, with the first copy.

    Copies are grouped by file and a SHA-256 digest of the line, so the shuffle moves digests,
    not line texts.
    """
    lines = feed_lines(spark, tables).select("file_path", "line_no",
                                             F.sha2("line", 256).alias("digest"))
    w = Window.partitionBy("file_path", "digest")
    return (lines.withColumn("first_line_no", F.min("line_no").over(w))
            .where(F.col("line_no") > F.col("first_line_no"))
            .select("file_path", "line_no", "first_line_no"))


def late_records(spark: SparkSession, tables: str, minutes: int = 60) -> DataFrame:
    """Records whose own time is more than `minutes` before the batch that delivered them."""
    recs = feed_records(feed_lines(spark, tables)).select(
        "file_path", "line_no", field(F.col("fields"), S.RECORD_ID).alias("record_id"),
        "event_time", batch_time_of_path(F.col("file_path")).alias("batch_at"))
    lag = F.unix_micros("batch_at") - F.unix_micros("event_time")
    return (recs.where(lag > F.lit(minutes * 60 * 1_000_000))
            .withColumn("lag_minutes", F.floor(lag / F.lit(60_000_000)).cast("long")))


def _stripped(text: Column) -> Column:
    """Text without outer white space of any kind."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def unknown_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Sources of records missing from the source dimension, and whether a loose match exists.

    Record counts are aggregated per source before the lookups.
    """
    dim = news_sources(spark, tables).select("source_name")
    loose = dim.select(F.lower(_stripped(F.col("source_name"))).alias("_key")).distinct()
    counts = count_by(_record_lines(spark, tables).select(
        field(F.col("fields"), S.SOURCE).alias("source_name")), ["source_name"], "n_records")
    unknown = counts.join(dim, "source_name", "left_anti")
    return (unknown.join(loose.withColumn("loose_match", F.lit(True)),
                         F.lower(_stripped(F.col("source_name"))) == F.col("_key"), "left")
            .select("source_name", "n_records",
                    F.coalesce("loose_match", F.lit(False)).alias("loose_match")))


def topic_case_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Names written in several forms that fold to the same text (trim, NFC, lower case).

    Records are counted per raw name first; folding then runs once per distinct name.
    """
    per_name = count_by(topics_of_records(feed_records(feed_lines(spark, tables)), ["date"]),
                        ["topic"], "n_records")
    with_fold = per_name.withColumn("folded", folded(F.col("topic")))
    w = Window.partitionBy("folded")
    return (with_fold.withColumn("n_forms", F.count(F.lit(1)).over(w).cast("int"))
            .where(F.col("n_forms") >= 2)
            .select("folded", "topic", "n_records", "n_forms"))


def empty_name_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per day: empty name lists, trailing separators, empty names and entries with no offset."""
    recs = feed_records(feed_lines(spark, tables)).withColumn(
        "names", field(F.col("fields"), S.ALL_NAMES))
    has = F.col("names") != ""
    entries = split_entries(F.col("names"))
    per_rec = recs.select(
        "date",
        F.when(~has, 1).otherwise(0).alias("no_names"),
        F.when(has & F.col("names").endswith(";"), 1).otherwise(0).alias("trailing"),
        F.when(has, F.size(F.filter(mention_names(F.col("names")), lambda n: n == "")))
        .otherwise(0).alias("empty_names"),
        F.when(has, F.size(F.filter(entries, lambda e: (e != "") & ~e.contains(","))))
        .otherwise(0).alias("no_offset"))
    return per_rec.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.sum(c).cast("long").alias(n) for c, n in [
            ("no_names", "n_no_names"), ("trailing", "n_trailing_sep"),
            ("empty_names", "n_empty_names"), ("no_offset", "n_no_offset")]])


def collector_of(path: Column) -> Column:
    """The folder a feed file lies in, '' without one."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def feed_outages(spark: SparkSession, tables: str, minutes: int = BATCH_MINUTES) -> DataFrame:
    """The stretches in which a collector delivered no batch, and how much of the news came later.

    An outage and the records that fall into it meet by collector and day, so that neither all of a
    collector's records nor all its outages are brought together. Only records older than their own
    batch can belong to an outage; the others are left out before anything is shuffled.
    """
    day = lambda at: F.floor(F.unix_seconds(at) / 86400)
    lines = select_files(feed_lines(spark, tables), ARTICLE_FILES).select(
        collector_of(F.col("file_path")).alias("collector"), batch_time_of_path(F.col("file_path")).alias("batch_at"), "file_path", "line_no", "line")
    batches = lines.where(F.col("batch_at").isNotNull()).select("collector", "batch_at").distinct()
    following = F.lead("batch_at").over(Window.partitionBy("collector").orderBy("batch_at"))
    gaps = batches.withColumn("first_after", following).where(F.unix_seconds("first_after") - F.unix_seconds("batch_at") > minutes * 60)
    gaps = checkpointed(gaps.withColumnRenamed("batch_at", "last_before"))
    days = gaps.withColumn("day", F.explode(F.sequence(day(F.col("last_before")), day(F.col("first_after")))))

    late = article_records(lines).where(F.col("event_time") < F.col("batch_at"))
    late = late.groupBy("collector", F.col("event_time").alias("at"), "batch_at").agg(F.count(F.lit(1)).alias("n"))
    listed = select_files(feed_files(spark, tables), ARTICLE_FILES).groupBy(
        collector_of(F.col("file_path")).alias("collector"), F.col("batch_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    found = late.withColumn("listed", F.lit(False)).unionByName(listed.withColumn("listed", F.lit(True)).withColumn("batch_at", F.lit(None).cast("timestamp")))
    missed = found.withColumn("day", day(F.col("at"))).join(days, ["collector", "day"]).where(
        (F.col("at") > F.col("last_before")) & (F.col("at") < F.col("first_after")) & (F.col("listed") | (F.col("batch_at") >= F.col("first_after"))))
    sums = missed.groupBy("collector", "last_before").agg(
        F.sum(F.when(F.col("listed"), F.col("n"))).alias("n_listed"), F.sum(F.when(~F.col("listed"), F.col("n"))).alias("n_recovered"),
        F.max("batch_at").alias("recovered_until"))
    return gaps.join(sums, ["collector", "last_before"], "left").select(
        "collector", "last_before", "first_after", F.coalesce("n_listed", F.lit(0)).alias("n_listed"),
        F.coalesce("n_recovered", F.lit(0)).alias("n_recovered"), "recovered_until")


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
_SPLIT_ALL = """SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM gkg_lines"""
_REASON = """CASE WHEN len(f) < 24 THEN 'too_few_fields'
     WHEN NOT (""" + STAMP_OK.format(s="coalesce(f[2], '')") + """) THEN 'bad_date'
     WHEN f[3] <> '' AND NOT (regexp_full_match(f[3], '[+-]?[0-9]+')
                              AND try_cast(f[3] AS INTEGER) IS NOT NULL) THEN 'bad_collection'
     ELSE 'ok' END"""
_BATCH = "timezone('UTC', strptime(substr(regexp_extract(file_path, '[^/]*$'), 1, 14), '%Y%m%d%H%M%S'))"

QUARANTINE_MALFORMED_LINES_SQL = """
SELECT file_path, line_no, CAST(len(f) AS INTEGER) AS n_fields, reason FROM (
  SELECT *, """ + _REASON + """ AS reason FROM (""" + _SPLIT_ALL + """
    WHERE ends_with(file_path, '.gkg.csv')))
WHERE reason <> 'ok'"""

MALFORMED_LINE_REPORT_SQL = """
SELECT file_path, ends_with(file_path, '.gkg.csv') AS matched, count(*) AS n_lines,
  count(*) FILTER (WHERE reason = 'ok') AS n_ok,
  count(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few_fields,
  count(*) FILTER (WHERE reason = 'bad_date') AS n_bad_date,
  count(*) FILTER (WHERE reason = 'bad_collection') AS n_bad_collection
FROM (SELECT *, """ + _REASON + """ AS reason FROM (""" + _SPLIT_ALL + """))
GROUP BY file_path"""

REPEATED_RECORD_IDS_SQL = """
SELECT f[1] AS record_id, count(*) AS n_lines, count(DISTINCT file_path) AS n_files,
       count(DISTINCT line) AS n_versions, min(""" + _BATCH + """) AS first_batch_at,
       max(""" + _BATCH + """) AS last_batch_at
FROM (""" + _SPLIT_ALL + """ WHERE ends_with(file_path, '.gkg.csv'))
WHERE len(f) >= 24 GROUP BY f[1] HAVING count(*) >= 2"""

REPEATED_LINES_SQL = """
SELECT file_path, line_no, first_line_no FROM (
  SELECT file_path, line_no, min(line_no) OVER (PARTITION BY file_path, line) AS first_line_no
  FROM gkg_lines)
WHERE line_no > first_line_no"""

LATE_RECORDS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT file_path, line_no, f[1] AS record_id, event_time, """ + _BATCH + """ AS batch_at,
       CAST(floor(epoch(""" + _BATCH + """ - event_time) / 60) AS BIGINT) AS lag_minutes
FROM recs WHERE event_time < """ + _BATCH + """ - INTERVAL 60 MINUTE"""

UNKNOWN_SOURCES_SQL = """
SELECT source_name, n_records,
       EXISTS (SELECT 1 FROM news_sources s
               WHERE lower(trim(s.source_name)) = lower(trim(c.source_name))) AS loose_match
FROM (SELECT f[4] AS source_name, count(*) AS n_records
      FROM (""" + _SPLIT_ALL + """ WHERE ends_with(file_path, '.gkg.csv'))
      WHERE len(f) >= 24 GROUP BY f[4]) c
WHERE source_name NOT IN (SELECT source_name FROM news_sources)"""

TOPIC_CASE_VARIANTS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, n AS (
  SELECT topic, count(*) AS n_records, lower(nfc_normalize(trim(topic))) AS folded
  FROM rec_topics GROUP BY topic
)
SELECT folded, topic, n_records, CAST(n_forms AS INTEGER) AS n_forms FROM (
  SELECT *, count(*) OVER (PARTITION BY folded) AS n_forms FROM n)
WHERE n_forms >= 2"""

EMPTY_NAME_REPORT_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT date, count(*) AS n_records,
  count(*) FILTER (WHERE f[24] = '') AS n_no_names,
  count(*) FILTER (WHERE f[24] <> '' AND ends_with(f[24], ';')) AS n_trailing_sep,
  CAST(coalesce(sum(CASE WHEN f[24] <> '' THEN len(list_filter(string_split(f[24], ';'),
       lambda e: split_part(e, ',', 1) = '')) ELSE 0 END), 0) AS BIGINT) AS n_empty_names,
  CAST(coalesce(sum(CASE WHEN f[24] <> '' THEN len(list_filter(string_split(f[24], ';'),
       lambda e: e <> '' AND NOT contains(e, ','))) ELSE 0 END), 0) AS BIGINT) AS n_no_offset
FROM recs GROUP BY date"""

FEED_OUTAGES_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, b AS (
  SELECT DISTINCT regexp_extract(file_path, '^(.*)/', 1) AS collector, substr(regexp_extract(file_path, '[^/]*$'), 1, 14) AS stamp FROM plain
), t AS (
  SELECT collector, timezone('UTC', strptime(stamp, '%Y%m%d%H%M%S')) AS batch_at FROM b WHERE """ + STAMP_OK.format(s="stamp") + """
), o AS (
  SELECT collector, batch_at AS last_before, lead(batch_at) OVER (PARTITION BY collector ORDER BY batch_at) AS first_after FROM t
  QUALIFY first_after - batch_at > INTERVAL 15 MINUTE
), r AS (
  SELECT regexp_extract(file_path, '^(.*)/', 1) AS collector, event_time,
         timezone('UTC', try_strptime(substr(regexp_extract(file_path, '[^/]*$'), 1, 14), '%Y%m%d%H%M%S')) AS batch_at FROM recs
)
SELECT collector, last_before, first_after,
       (SELECT count(*) FROM feed_files f WHERE ends_with(file_path, '.gkg.csv') AND regexp_extract(file_path, '^(.*)/', 1) = o.collector
        AND f.batch_at > last_before AND f.batch_at < first_after) AS n_listed,
       (SELECT count(*) FROM r WHERE r.collector = o.collector AND r.batch_at >= first_after
        AND event_time > last_before AND event_time < first_after) AS n_recovered,
       (SELECT max(r.batch_at) FROM r WHERE r.collector = o.collector AND r.batch_at >= first_after
        AND event_time > last_before AND event_time < first_after) AS recovered_until
FROM o"""
