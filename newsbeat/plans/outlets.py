"""How news outlets relate: who copies whom, who covers the same names, who is first with a name, and
whose choice of names changes.

Records and names follow the article job's reading: all feed files, at least 24 fields, an exact stamp,
distinct non-empty names per record. Sources are field 3 exactly as written; repeated lines count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.names import record_names
from newsbeat.operators.counting import count_by
from newsbeat.operators.graph import checkpointed, connected_components
from newsbeat.operators.similarity import most_similar, numbered_members, similar_sets
from newsbeat.plans.article_job import feed_records, topics_of_records
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE
from newsbeat.sources.feed_table import feed_lines

SAME_STORY = 0.8
MIN_NAMES = 5
WEEK = 7


def source_records(spark: SparkSession, tables: str) -> DataFrame:
    """Usable records with their source_name."""
    return feed_records(feed_lines(spark, tables)).withColumn("source_name", field(F.col("fields"), S.SOURCE))


def article_groups(records: DataFrame, threshold: float = SAME_STORY, min_names: int = MIN_NAMES) -> DataFrame:
    """Group records that tell the same story: two are copies if they share `threshold` of all their names.

    Equal name sets are compared once, however many records hold them. Columns: file_path, line_no,
    source_name, n_records, original_file_path, original_line_no.
    """
    names = record_names(field(F.col("fields"), S.ALL_NAMES))
    kept = records.select("file_path", "line_no", "source_name", "stamp", names.alias("names")).where(F.size("names") >= min_names)
    kept = checkpointed(kept.withColumn("record", F.monotonically_increasing_id()))
    members = kept.select("record", F.explode("names").alias("name"))
    places = checkpointed(numbered_members(members, "name"))
    sets = members.join(places, "name").groupBy("record").agg(F.array_sort(F.collect_list("place")).alias("members"))
    sets = checkpointed(sets)
    distinct = checkpointed(sets.groupBy("members").agg(F.min("record").alias("id")))
    links = similar_sets(distinct, threshold).select(F.col("a").alias("topic_a"), F.col("b").alias("topic_b"), F.lit(1).alias("weight"))
    stories = connected_components(links).select(F.col("topic").alias("id"), "component")
    stories = checkpointed(distinct.join(stories, "id", "left").select("members", F.coalesce("component", "id").alias("story")))
    told = checkpointed(sets.join(stories, "members").select("record", "story").join(kept.drop("names"), "record"))
    # Counting first lets adaptive execution split a story that very many records tell.
    first = F.min(F.struct("stamp", "file_path", "line_no"))
    groups = checkpointed(told.groupBy("story").agg(F.count(F.lit(1)).alias("n_records"), first.alias("first")).where(F.col("n_records") > 1))
    return told.join(groups, "story").select(
        "file_path", "line_no", "source_name", "n_records", F.col("first.file_path").alias("original_file_path"), F.col("first.line_no").alias("original_line_no"))


def syndicated_article_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Articles that tell the same story under other ids, sources or deliveries, with the original."""
    return article_groups(source_records(spark, tables))


def similar_sources(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The k sources whose daily choice of names is most like each source's own."""
    counts = count_by(topics_of_records(source_records(spark, tables), ["source_name", "date"]), ["source_name", "date", "topic"], "value")
    profiles = counts.select(F.col("source_name").alias("item"), F.struct("date", "topic").alias("feature"), F.col("value").cast("double"))
    return most_similar(profiles, k).select(
        F.col("item").alias("source_name"), F.col("rank").cast("int").alias("rank"), F.col("other").alias("other_source"), "similarity")


def source_reporting_lead(spark: SparkSession, tables: str) -> DataFrame:
    """How often each source is first with a name, and how far it trails the first source.

    Only names that several sources carry count. The first record of each source and name is found
    before anything is compared, so a name brings at most one row for each source.
    """
    rows = topics_of_records(source_records(spark, tables), ["source_name", "event_time"])
    starts = rows.groupBy("topic", "source_name").agg(F.min(F.unix_timestamp("event_time")).alias("start"))
    name = Window.partitionBy("topic")
    lags = starts.select("source_name", F.count(F.lit(1)).over(name).alias("n_sources"), (F.col("start") - F.min("start").over(name)).alias("lag"))
    return lags.where(F.col("n_sources") > 1).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("n_topics"), F.count_if(F.col("lag") == 0).alias("n_first"), (F.sum("lag") / F.count(F.lit(1)) / 3600).alias("avg_lag_hours"))


def source_daily_topic_share_shift(spark: SparkSession, tables: str, days: int = WEEK) -> DataFrame:
    """Per source and day, how far its shares of names moved from those of the `days` days before.

    The shift is half the sum of the differences of all shares. That equals 1 less what both periods
    have in common, so names that the day lacks needn't be looked at.
    """
    records = source_records(spark, tables)
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)
    counts = count_by(topics_of_records(records, ["source_name", "date"]), ["source_name", "date", "topic"], "n").withColumn("day", day)
    counts = checkpointed(counts.withColumn("week_n", F.coalesce(F.sum("n").over(before("source_name", "topic")), F.lit(0))))
    totals = counts.groupBy("source_name", "date").agg(F.sum("n").alias("names"))
    volumes = count_by(records, ["source_name", "date"], "n_records").join(totals, ["source_name", "date"], "left").withColumn("day", day)
    volumes = checkpointed(volumes.select("source_name", "date", "n_records", "names",
                                          F.coalesce(F.sum("n_records").over(before("source_name")), F.lit(0)).alias("week_records"),
                                          F.sum("names").over(before("source_name")).alias("week_names")))
    # Common shares times both totals are whole numbers, so equal periods give exactly 0.
    common = F.least(F.col("n") * F.col("week_names").cast("double"), F.col("week_n") * F.col("names").cast("double"))
    shared = counts.join(volumes, ["source_name", "date"]).groupBy("source_name", "date").agg(F.sum(common).alias("common"))
    both = F.col("names").cast("double") * F.col("week_names")
    return volumes.join(shared, ["source_name", "date"], "left").select(
        "date", "source_name", "n_records", "week_records", ((both - F.col("common")) / both).alias("shift"))


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
SYNDICATED_ARTICLE_GROUPS_SQL = "WITH RECURSIVE " + ARTICLE_RECORDS_CTE + """, named AS (
  SELECT row_number() OVER (ORDER BY file_path, line_no) AS id, file_path, line_no, f[4] AS source_name, f[2] AS stamp, names
  FROM (SELECT *, list_distinct(list_filter(list_transform(string_split(f[24], ';'), lambda e: split_part(e, ',', 1)),
                                            lambda n: n <> '')) AS names FROM recs)
  WHERE len(names) >= 5
), links AS (
  SELECT a.id AS a, b.id AS b FROM named a JOIN named b ON a.id <> b.id
  WHERE 5 * len(list_intersect(a.names, b.names)) >= 4 * (len(a.names) + len(b.names) - len(list_intersect(a.names, b.names)))
), reach(id, other) AS (
  SELECT id, id FROM named UNION SELECT r.id, l.b FROM reach r JOIN links l ON l.a = r.other
), story AS (SELECT id, min(other) AS story FROM reach GROUP BY id), told AS (
  SELECT n.*, s.story, count(*) OVER (PARTITION BY story) AS n_records FROM named n JOIN story s USING (id)
)
SELECT file_path, line_no, source_name, n_records,
       first_value(file_path) OVER w AS original_file_path, first_value(line_no) OVER w AS original_line_no
FROM told WHERE n_records > 1 WINDOW w AS (PARTITION BY story ORDER BY stamp, file_path, line_no)"""

SIMILAR_SOURCES_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, p AS (
  SELECT f[4] AS s, date, topic, count(*) AS n FROM rec_topics GROUP BY ALL
), norms AS (SELECT s, sqrt(sum(n * n)) AS norm FROM p GROUP BY s), dots AS (
  SELECT a.s AS source_name, b.s AS other_source, sum(a.n * b.n) AS dot
  FROM p a JOIN p b ON a.date = b.date AND a.topic = b.topic AND a.s <> b.s GROUP BY ALL
), sims AS (
  SELECT source_name, other_source, round(dot / (x.norm * y.norm), 9) AS similarity
  FROM dots JOIN norms x ON x.s = source_name JOIN norms y ON y.s = other_source
)
SELECT source_name, CAST(row_number() OVER (PARTITION BY source_name ORDER BY similarity DESC, other_source) AS INTEGER) AS rank,
       other_source, similarity
FROM sims WHERE similarity > 0 QUALIFY rank <= 5"""

SOURCE_REPORTING_LEAD_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, s AS (
  SELECT topic, f[4] AS source_name, min(ts) AS start FROM rec_topics GROUP BY ALL
), l AS (
  SELECT source_name, count(*) OVER (PARTITION BY topic) AS n_sources,
         epoch(start) - epoch(min(start) OVER (PARTITION BY topic)) AS lag FROM s
)
SELECT source_name, count(*) AS n_topics, count(*) FILTER (WHERE lag = 0) AS n_first, avg(lag / 3600) AS avg_lag_hours
FROM l WHERE n_sources > 1 GROUP BY source_name"""

SOURCE_DAILY_TOPIC_SHARE_SHIFT_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, c AS (
  SELECT f[4] AS source_name, date, topic, count(*) AS n FROM rec_topics GROUP BY ALL
), v AS (SELECT f[4] AS source_name, date, count(*) AS n_records FROM recs GROUP BY ALL), w AS (
  SELECT v.source_name, v.date, c.topic, sum(CASE WHEN c.date = v.date THEN n END) AS own, sum(CASE WHEN c.date < v.date THEN n END) AS week
  FROM v JOIN c ON c.source_name = v.source_name AND c.date BETWEEN v.date - 7 AND v.date GROUP BY ALL
), t AS (SELECT *, sum(own) OVER p AS owns, sum(week) OVER p AS weeks FROM w WINDOW p AS (PARTITION BY source_name, date)), d AS (
  SELECT source_name, date, CASE WHEN any_value(owns) > 0 AND any_value(weeks) > 0
         THEN sum(abs(coalesce(own, 0) / owns - coalesce(week, 0) / weeks)) / 2 END AS shift
  FROM t GROUP BY ALL
)
SELECT v.date, v.source_name, v.n_records,
       CAST(coalesce((SELECT sum(b.n_records) FROM v b WHERE b.source_name = v.source_name AND b.date BETWEEN v.date - 7 AND v.date - 1), 0) AS BIGINT) AS week_records,
       d.shift
FROM v LEFT JOIN d ON d.source_name = v.source_name AND d.date = v.date"""
