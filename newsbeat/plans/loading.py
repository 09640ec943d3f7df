"""Loading the feed: typed ingestion with a quarantine, record upserts, restartable incremental
counts, manifest validation, path-pattern counts and loader state.

Writers here are idempotent: rerunning a step over the same input replaces what it wrote before
and never duplicates rows. Each writer takes its output locations as arguments and writes only
partitions of the feed files it loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.names import record_names
from newsbeat.functions.paths import (ARTICLE_FILES, MENTION_FILES, batch_day_of_path,
                                      batch_time_of_path, matches_glob)
from newsbeat.functions.stamps import stamp_day
from newsbeat.operators.counting import count_by
from newsbeat.operators.ranking import global_positions
from newsbeat.operators.records import integer_or_null, parse_once, split_lines
from newsbeat.plans.article_job import feed_records
from newsbeat.plans.feed_quality import checked_lines
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE
from newsbeat.session import checkpoint_root
from newsbeat.sinks.stored import replace_partitions, stored_table
from newsbeat.sources.feed_table import feed_files, feed_lines, load_log, select_files


def _text(c):
    return F.when(c != "", c)


def typed_records_of(lines: DataFrame) -> DataFrame:
    """Typed records of feed-file lines: the ingestion table's rows (empty text is null)."""
    recs = feed_records(lines)
    f = F.col("fields")
    return recs.select(
        "file_path", "line_no", _text(field(f, S.RECORD_ID)).alias("record_id"), "event_time",
        F.col("date").alias("day"), integer_or_null(field(f, S.COLLECTION)).alias("collection_id"),
        _text(field(f, S.SOURCE)).alias("source_name"),
        _text(field(f, S.ALL_NAMES)).alias("all_names"),
        _text(field(f, S.TONE)).alias("v2_tone"), _text(field(f, S.THEMES)).alias("themes"),
        _text(field(f, S.TRANSLATION)).alias("translation_info"))


def ingest_feed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed-file line that is a record, typed, with its source file and line."""
    return typed_records_of(select_files(feed_lines(spark, tables), ARTICLE_FILES))


def _write_by_file(rows: DataFrame, path: str, *within: str) -> None:
    """Write rows into one partition for each feed file (`source_file`), below those of `within`.

    Loading a file again replaces what it wrote to these partitions; rows of other files are never
    rewritten, so a run that stops halfway loses nothing that was stored before.
    """
    rows = rows.withColumn("source_file", F.col("file_path")).repartition("source_file")
    replace_partitions(rows, path, *within, "source_file")


def run_ingest(spark: SparkSession, lines: DataFrame, records_path: str,
               quarantine_path: str) -> None:
    """Write typed records and rejected lines, each partitioned by feed file.

    `lines` is any set of feed lines (file_path, line_no, line), e.g. the newest batch. Rerunning
    over the same files replaces their rows. Each line is either a record or rejected, for having
    too few fields or no valid stamp; a record with an odd collection code stays a record.
    """
    lines = select_files(lines, ARTICLE_FILES)
    _write_by_file(typed_records_of(lines), records_path)
    rejected = (checked_lines(lines).where(F.col("reason").isin("too_few_fields", "bad_date"))
                .withColumn("batch_day", batch_day_of_path(F.col("file_path")))
                .select("file_path", "line_no", "reason", "batch_day"))
    _write_by_file(rejected, quarantine_path)


# --- Upserts -------------------------------------------------------------------------------

# Given as text, so that Spark doesn't take the group's name for a number.
DELIVERIES_SCHEMA = ("record_id STRING, event_time TIMESTAMP, source_name STRING, all_names STRING, batch_at TIMESTAMP, "
                     "file_path STRING, line_no BIGINT, record_group STRING, source_file STRING")


def record_group(record_id: Column, n_other: int = 64) -> Column:
    """The partition of the record tables that an id belongs to.

    A record id starts with the stamp of the batch that first brought it, so ids are kept by that
    stamp's day: a batch of news touches one or two days, however many years are stored. Ids without
    a valid stamp are dealt into `n_other` further groups.
    """
    day = F.date_format(stamp_day(F.left(record_id, F.lit(14))), "yyyyMMdd")
    return F.coalesce(day, F.format_string("other-%d", F.pmod(F.xxhash64(record_id), F.lit(n_other))))


def deliveries_of(lines: DataFrame) -> DataFrame:
    """One row per record line: the fields the record table keeps, and its batch."""
    recs = feed_records(select_files(lines, ARTICLE_FILES))
    f = F.col("fields")
    return recs.select(
        field(f, S.RECORD_ID).alias("record_id"), "event_time",
        field(f, S.SOURCE).alias("source_name"), _text(field(f, S.ALL_NAMES)).alias("all_names"),
        batch_time_of_path(F.col("file_path")).alias("batch_at"), "file_path", "line_no")


def current_records(deliveries: DataFrame) -> DataFrame:
    """One row per record id: the latest delivery (batch time, then file path, then line)."""
    latest = F.max(F.struct("batch_at", "file_path", "line_no", "event_time", "source_name",
                            "all_names"))
    return (deliveries.groupBy("record_id")
            .agg(latest.alias("w"), F.count(F.lit(1)).alias("n_deliveries"))
            .select("record_id", "w.event_time", "w.source_name", "w.all_names", "w.batch_at",
                    "w.file_path", "w.line_no", "n_deliveries"))


def upsert_feed_records(spark: SparkSession, tables: str) -> DataFrame:
    """All batches merged into one current record per record id, later batches winning."""
    return current_records(deliveries_of(feed_lines(spark, tables)))


def run_upsert(spark: SparkSession, batch_lines: DataFrame, deliveries_path: str,
               records_path: str) -> None:
    """Merge a batch of feed lines into the keyed record table at `records_path`.

    The deliveries table keeps every delivered record line, by group of record ids and feed file. The
    record table is derived from it: only the groups that the batch touches are read and computed
    anew, so a rerun repairs a run that stopped at any point and a batch merged twice changes nothing.
    """
    new = deliveries_of(batch_lines).withColumn("record_group", record_group(F.col("record_id")))
    _write_by_file(new, deliveries_path, "record_group")
    # One value for each day in the batch's ids, for Spark to skip all other partitions.
    touched = [row[0] for row in new.select("record_group").distinct().collect()]
    if touched:
        replace_partitions(grouped_records(spark, deliveries_path, touched), records_path, "record_group")


def grouped_records(spark: SparkSession, deliveries_path: str, groups: list[str]) -> DataFrame:
    """The current records of some groups of the deliveries table, with their `record_group`."""
    stored = spark.read.schema(DELIVERIES_SCHEMA).parquet(deliveries_path).where(F.col("record_group").isin(groups))
    return current_records(stored).withColumn("record_group", record_group(F.col("record_id")))


# --- Restartable incremental counts ---------------------------------------------------------

def finished_files(log: DataFrame) -> DataFrame:
    """Files with a 'done' row in a load log."""
    return log.where(F.col("status") == "done").select("file_path").distinct()


def topics_of_files(lines: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """file_path, date, topic of the records whose file is in `files` (left_semi) or not (left_anti).

    Lines are parsed first, so that a join too big to broadcast shuffles only each record's path,
    day and names.
    """
    records = feed_records(lines)
    parsed = F.struct("file_path", "date", record_names(field(F.col("fields"), S.ALL_NAMES)).alias("names"))
    return (parse_once(records, parsed, "r").select("r.*").join(files, "file_path", how)
            .select("file_path", "date", F.explode("names").alias("topic")))


def incremental_article_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily record counts per name over only the files the earlier loader did not finish."""
    done = finished_files(load_log(spark, tables))
    return count_by(topics_of_files(feed_lines(spark, tables), done, "left_anti"), ["date", "topic"])


def stored_daily_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The daily counts table: per-file contributions summed by (date, topic)."""
    return (spark.read.parquet(counts_path).groupBy("date", "topic")
            .agg(F.sum("count").alias("count")))


def run_incremental_counts(spark: SparkSession, tables: str, counts_path: str,
                           log_path: str, run_id: int) -> int:
    """Add the counts of unfinished files into the stored counts and log them as done.

    A file is finished when the earlier loader's log or this job's own log (`log_path`) marks it
    done. The set of files to process is fixed first (checkpointed), so files arriving meanwhile
    wait for the next run. Counts are stored in a partition for each file, so reprocessing a
    file after a stop replaces its contribution instead of adding it twice; files are logged only
    after their counts are committed. Returns the number of files processed.
    """
    checkpoint_root(spark)
    earlier = finished_files(load_log(spark, tables))
    own = stored_table(spark, log_path)
    done = earlier if own is None else earlier.unionByName(finished_files(own)).distinct()
    lines = feed_lines(spark, tables)
    pending = (select_files(lines, ARTICLE_FILES).select("file_path").distinct()
               .join(done, "file_path", "left_anti").checkpoint(eager=True))
    n_files = pending.count()
    if n_files == 0:
        return 0
    counts = count_by(topics_of_files(lines, pending, "left_semi"), ["file_path", "date", "topic"])
    _write_by_file(counts, counts_path)
    (pending.select("file_path", F.lit(run_id).cast("long").alias("run_id"),
                    F.lit("done").alias("status"), F.current_timestamp().alias("logged_at"))
     .write.mode("append").parquet(log_path))
    return n_files


# --- Manifest and loader state ---------------------------------------------------------------

def validate_feed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every listed or present file checked against the manifest's size and MD5.

    A file's content is its lines in line order, each followed by a newline. Sizes add up per
    task before the shuffle; the checksum needs the file's lines in order, so each file's lines
    meet in one group, bounded by the size of that file.
    """
    lines = feed_lines(spark, tables)
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    present = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("actual_bytes"),
        F.md5(F.concat(F.array_join(F.transform(ordered, lambda x: x["line"]), "\n"),
                       F.lit("\n"))).alias("actual_md5"))
    listed = feed_files(spark, tables).select("file_path", "size_bytes", "md5",
                                              F.lit(True).alias("listed"))
    both = present.join(listed, "file_path", "full_outer")
    status = (F.when(F.col("n_lines").isNull(), "missing")
              .when(F.col("listed").isNull(), "unlisted")
              .when(F.col("size_bytes") != F.col("actual_bytes"), "size_mismatch")
              .when(F.col("md5").isNull(), "checksum_missing")
              .when(F.col("md5") != F.col("actual_md5"), "checksum_mismatch")
              .otherwise("ok"))
    return both.select("file_path", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                       "actual_bytes", status.alias("status"))


def feed_glob_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Files and lines each feed path pattern selects, with lines that have enough fields."""
    lines = split_lines(feed_lines(spark, tables))
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("n_fields") >= S.MIN_RECORD_FIELDS, 1).otherwise(0)).cast("long")
        .alias("n_record_lines"))
    by_pattern = [per_file.where(matches_glob(F.col("file_path"), p))
                  .select(F.lit(p).alias("pattern"), "file_path", "n_lines", "n_record_lines")
                  for p in (MENTION_FILES, ARTICLE_FILES)]
    return by_pattern[0].unionByName(by_pattern[1])


def feed_arrival_lag(spark: SparkSession, tables: str, minutes: int = 60) -> DataFrame:
    """Per UTC day of batch time: files, the longest listing lag, late and unverifiable files."""
    files = feed_files(spark, tables)
    lag = F.unix_micros("listed_at") - F.unix_micros("batch_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("batch_at") / 86400).cast("int"))
    return files.groupBy(day.alias("date")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.floor(F.max(lag) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        F.sum(F.when(lag > F.lit(minutes * 60 * 1_000_000), 1).otherwise(0)).cast("long")
        .alias("n_late"),
        F.sum(F.when(F.col("md5").isNull(), 1).otherwise(0)).cast("long").alias("n_unverifiable"))


def load_state(log: DataFrame) -> DataFrame:
    """Per logged file: state, distinct runs and the latest log time."""
    log = log.dropDuplicates()
    latest = F.max(F.struct("logged_at", (F.col("status") == "failed").alias("f"), "status"))
    agg = log.groupBy("file_path").agg(
        F.max((F.col("status") == "done").cast("int")).alias("has_done"),
        F.max((F.col("status") == "started").cast("int")).alias("has_started"),
        latest["status"].alias("latest_status"),
        F.countDistinct("run_id").alias("attempts"), F.max("logged_at").alias("last_logged_at"))
    state = (F.when(F.col("has_done") == 1, "done")
             .when(F.col("latest_status") == "failed", "failed")
             .when(F.col("has_started") == 1, "interrupted").otherwise("pending"))
    return agg.select("file_path", state.alias("state"), "attempts", "last_logged_at")


def file_load_status(spark: SparkSession, tables: str) -> DataFrame:
    """Load state of every listed or logged file after the earlier loader stopped."""
    listed = feed_files(spark, tables).select("file_path", F.lit(True).alias("listed"))
    both = load_state(load_log(spark, tables)).join(listed, "file_path", "full_outer")
    return both.select("file_path", F.coalesce("state", F.lit("pending")).alias("state"),
                       F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                       "last_logged_at", F.coalesce("listed", F.lit(False)).alias("listed"))


def pending_feed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Present feed files with no 'done' log row, numbered in the order to process them."""
    lines = select_files(feed_lines(spark, tables), ARTICLE_FILES)
    present = count_by(lines, ["file_path"], "n_lines")
    pending = present.join(finished_files(load_log(spark, tables)), "file_path", "left_anti")
    with_listing = pending.join(feed_files(spark, tables).select("file_path", "listed_at"),
                                "file_path", "left")
    numbered = global_positions(with_listing, [F.asc_nulls_last("listed_at"), F.asc("file_path")],
                                "seq")
    return numbered.select("seq", "file_path", "n_lines", "listed_at")


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
INGEST_FEED_RECORDS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT file_path, line_no, nullif(f[1], '') AS record_id, event_time, date AS day,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END
         AS collection_id,
       nullif(f[4], '') AS source_name, nullif(f[24], '') AS all_names,
       nullif(f[16], '') AS v2_tone, nullif(f[8], '') AS themes,
       nullif(f[26], '') AS translation_info
FROM recs"""

_BATCH = "timezone('UTC', strptime(substr(regexp_extract(file_path, '[^/]*$'), 1, 14), '%Y%m%d%H%M%S'))"

UPSERT_FEED_RECORDS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, d AS (
  SELECT f[1] AS record_id, event_time, f[4] AS source_name, nullif(f[24], '') AS all_names,
         """ + _BATCH + """ AS batch_at, file_path, line_no FROM recs
)
SELECT record_id, arg_max(event_time, (batch_at, file_path, line_no)) AS event_time,
       arg_max(source_name, (batch_at, file_path, line_no)) AS source_name,
       arg_max(all_names, (batch_at, file_path, line_no)) AS all_names,
       max(batch_at) AS batch_at,
       arg_max(file_path, (batch_at, file_path, line_no)) AS file_path,
       arg_max(line_no, (batch_at, file_path, line_no)) AS line_no,
       count(*) AS n_deliveries
FROM d GROUP BY record_id"""

INCREMENTAL_ARTICLE_COUNTS_SQL = ("WITH " + ARTICLE_RECORDS_CTE.replace(
    "FROM gkg_lines WHERE ends_with(file_path, '.gkg.csv')",
    "FROM gkg_lines WHERE ends_with(file_path, '.gkg.csv') AND file_path NOT IN "
    "(SELECT file_path FROM load_log WHERE status = 'done')") + """
SELECT date, topic, count FROM article_counts""")

VALIDATE_FEED_FILES_SQL = """
WITH p AS (
  SELECT file_path, count(*) AS n_lines, sum(octet_length(encode(line)) + 1) AS actual_bytes,
         md5(string_agg(line || chr(10), '' ORDER BY line_no)) AS actual_md5
  FROM gkg_lines GROUP BY file_path
)
SELECT coalesce(p.file_path, l.file_path) AS file_path, coalesce(p.n_lines, 0) AS n_lines,
       CAST(p.actual_bytes AS BIGINT) AS actual_bytes,
       CASE WHEN p.file_path IS NULL THEN 'missing'
            WHEN l.file_path IS NULL THEN 'unlisted'
            WHEN l.size_bytes <> p.actual_bytes THEN 'size_mismatch'
            WHEN l.md5 IS NULL THEN 'checksum_missing'
            WHEN l.md5 <> p.actual_md5 THEN 'checksum_mismatch'
            ELSE 'ok' END AS status
FROM p FULL OUTER JOIN feed_files l ON l.file_path = p.file_path"""

FEED_GLOB_RECORD_COUNTS_SQL = """
WITH per AS (
  SELECT file_path, count(*) AS n_lines,
         count(*) FILTER (WHERE len(string_split(line, chr(9))) >= 24) AS n_record_lines
  FROM gkg_lines GROUP BY file_path
)
SELECT '*500.gkg.csv' AS pattern, file_path, n_lines, n_record_lines FROM per
WHERE ends_with(file_path, '500.gkg.csv')
UNION ALL
SELECT '*.gkg.csv' AS pattern, file_path, n_lines, n_record_lines FROM per
WHERE ends_with(file_path, '.gkg.csv')"""

FEED_ARRIVAL_LAG_SQL = """
SELECT CAST(batch_at AS DATE) AS date, count(*) AS n_files,
       CAST(max(floor(epoch_us(listed_at - batch_at) / 1000000)) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (WHERE listed_at > batch_at + INTERVAL 60 MINUTE) AS n_late,
       count(*) FILTER (WHERE md5 IS NULL) AS n_unverifiable
FROM feed_files GROUP BY ALL"""

FILE_LOAD_STATUS_SQL = """
WITH log AS (SELECT DISTINCT * FROM load_log),
s AS (
  SELECT file_path, bool_or(status = 'done') AS has_done, bool_or(status = 'started') AS has_started,
         arg_max(status, (logged_at, status = 'failed')) AS latest_status,
         count(DISTINCT run_id) AS attempts, max(logged_at) AS last_logged_at
  FROM log GROUP BY file_path
), f AS (SELECT file_path FROM feed_files)
SELECT coalesce(s.file_path, f.file_path) AS file_path,
       CASE WHEN s.has_done THEN 'done' WHEN s.latest_status = 'failed' THEN 'failed'
            WHEN s.has_started THEN 'interrupted' ELSE 'pending' END AS state,
       coalesce(s.attempts, 0) AS attempts, s.last_logged_at, f.file_path IS NOT NULL AS listed
FROM s FULL OUTER JOIN f ON f.file_path = s.file_path"""

PENDING_FEED_FILES_SQL = """
WITH present AS (
  SELECT file_path, count(*) AS n_lines FROM gkg_lines
  WHERE ends_with(file_path, '.gkg.csv') GROUP BY file_path
), pending AS (
  SELECT p.file_path, p.n_lines, f.listed_at FROM present p
  LEFT JOIN feed_files f USING (file_path)
  WHERE p.file_path NOT IN (SELECT file_path FROM load_log WHERE status = 'done')
)
SELECT row_number() OVER (ORDER BY listed_at ASC NULLS LAST, file_path) AS seq, file_path,
       n_lines, listed_at
FROM pending ORDER BY seq"""
