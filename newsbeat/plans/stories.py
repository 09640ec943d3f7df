"""What becomes of the news: episodes of coverage, published reports that changed later, links between
persons and organizations, and the wording of each day's articles.

Records and names follow the article job's reading; repeated lines count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.names import entry_name, split_entries
from newsbeat.operators.graph import checkpointed
from newsbeat.operators.ranking import top_names
from newsbeat.plans.article_job import TOP_K, feed_records, topics_of_records
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE
from newsbeat.plans.outlets import source_records
from newsbeat.sources.feed_table import feed_files, feed_lines

SILENCE_SECONDS = 24 * 3600


def topic_coverage_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Each name's coverage, cut where no record follows for more than 24 hours.

    Records of one UTC day always belong together, so a name's records are first combined by day and
    source; only these few rows are put in order, however many records a name has.
    """
    rows = topics_of_records(source_records(spark, tables), ["date", "event_time", "source_name"])
    daily = checkpointed(rows.groupBy("topic", "date", "source_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last")))
    days = daily.groupBy("topic", "date").agg(F.min("first").alias("begin"), F.max("last").alias("end"))
    order = Window.partitionBy("topic").orderBy("date")
    silence = F.unix_timestamp("begin") - F.unix_timestamp(F.lag("end").over(order))
    starts = days.withColumn("silence", silence).withColumn("start_at", F.when(F.col("silence").isNull() | (F.col("silence") > SILENCE_SECONDS), F.col("begin")))
    episodes = checkpointed(starts.select("topic", "date", F.last("start_at", ignorenulls=True).over(order).alias("start_at")))
    return daily.join(episodes, ["topic", "date"]).groupBy("topic", "start_at").agg(
        F.max("last").alias("end_at"), F.sum("n").alias("n_records"), F.count_distinct("source_name").alias("n_sources"))


def daily_report_revisions(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """Each day's top names as known at the following midnight and as they are now.

    The first edition counts the files that the manifest had listed by then. Both counts come from one
    pass over the feed.
    """
    listed = feed_files(spark, tables).groupBy("file_path").agg(F.min("listed_at").alias("listed_at"))
    rows = topics_of_records(feed_records(feed_lines(spark, tables)), ["file_path", "date"])
    midnight = F.make_timestamp(*[part(F.date_add("date", 1)) for part in (F.year, F.month, F.day)], F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    counts = rows.join(listed, "file_path", "left").groupBy("date", "topic").agg(
        F.count_if(F.col("listed_at") < midnight).alias("first_count"), F.count(F.lit(1)).alias("final_count"))
    first = top_names(counts.where(F.col("first_count") > 0), ["date"], k, count_col="first_count")
    final = top_names(counts, ["date"], k, count_col="final_count")
    none = F.lit(None).cast("int")
    both = first.select("*", none.alias("final_rank")).withColumnRenamed("rank", "first_rank").unionByName(
        final.select("*", none.alias("first_rank")).withColumnRenamed("rank", "final_rank"))
    return both.groupBy("date", "topic").agg(*[F.max(c).alias(c) for c in ("first_rank", "first_count", "final_rank", "final_count")])


def placed_entries(packed: Column) -> Column:
    """Name and offset of each `name,offset` entry whose name isn't empty and whose offset is a number."""
    entries = F.filter(split_entries(packed), lambda e: e.rlike(r"^[^,]+,(?:.*,)?[0-9]+\z"))
    return F.transform(entries, lambda e: F.struct(entry_name(e).alias("name"), F.substring_index(e, ",", -1).try_cast("long").alias("offset")))


def person_organization_links(spark: SparkSession, tables: str) -> DataFrame:
    """For each person, the organizations that stand closest to the name in articles.

    Persons and organizations of a record are sorted together by offset. The last organization before
    a person and the first one after it are the only candidates, so a record with many names takes
    no longer than the sort.
    """
    records = feed_records(feed_lines(spark, tables)).select(
        F.monotonically_increasing_id().alias("record"), placed_entries(field(F.col("fields"), S.PERSON_MENTIONS)).alias("persons"),
        placed_entries(field(F.col("fields"), S.ORGANIZATION_MENTIONS)).alias("organizations"))
    records = records.where((F.size("persons") > 0) & (F.size("organizations") > 0))
    tagged = lambda column, is_person: F.transform(column, lambda e: F.struct(e["offset"].alias("offset"), F.lit(is_person).alias("is_person"), e["name"].alias("name")))
    entries = records.select("record", F.inline(F.concat(tagged("persons", True), tagged("organizations", False))))
    organization = F.when(~F.col("is_person"), F.struct("offset", "name"))
    # Of several organizations at one offset, the first by name must be the one met last.
    before = F.last(organization, ignorenulls=True).over(Window.partitionBy("record").orderBy("offset", "is_person", F.desc("name")))
    after = F.last(organization, ignorenulls=True).over(Window.partitionBy("record").orderBy(F.desc("offset"), "is_person", F.desc("name")))
    near = entries.select("record", "is_person", "name", "offset", before.alias("before"), after.alias("after")).where("is_person")
    choice = lambda side: F.when(F.col(side).isNotNull(), F.struct(F.abs(F.col("offset") - F.col(side)["offset"]).alias("distance"), F.col(side)["name"].alias("name")))
    links = near.select("record", F.col("name").alias("person"), F.least(choice("before"), choice("after"))["name"].alias("organization"))
    counts = links.groupBy("person", "organization").agg(F.count_distinct("record").alias("n_records"))
    totals = links.groupBy("person").agg(F.count_distinct("record").alias("_all"))
    return counts.join(totals, "person").select("person", "organization", "n_records", (F.col("n_records") / F.col("_all")).alias("share"))


def daily_emotion_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's word shares (`c` dimensions) and average scores (`v` dimensions) over all records.

    Tasks add up their records' scores before anything is shuffled: what is sent is a row for each day
    and dimension, not thousands for each record.
    """
    entries = F.filter(F.split(field(F.col("fields"), S.SCORES), ",", -1), lambda e: e.rlike(r"^(?:wc|[cv][^:]*):-?[0-9]+(?:\.[0-9]+)?\z"))
    keys = F.transform(entries, lambda e: F.substring_index(e, ":", 1))
    records = feed_records(feed_lines(spark, tables)).select("date", entries.alias("entries"), keys.alias("keys"))
    # A dimension counts once for each record, also where the record gives it twice.
    once = F.size(F.array_distinct("keys")) == F.size("keys")
    scores = F.transform("entries", lambda e, at: F.struct(
        F.substring_index(e, ":", 1).alias("dimension"), F.substring_index(e, ":", -1).cast("double").alias("value"),
        (F.col("once") | (F.array_position("keys", F.substring_index(e, ":", 1)) == at + 1)).alias("first")))
    rows = records.withColumn("once", once).select("date", F.inline(scores))
    sums = rows.groupBy("date", "dimension").agg(F.count_if("first").alias("n_records"), F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    words = F.max(F.when(F.col("dimension") == "wc", F.col("total"))).over(Window.partitionBy("date"))
    score = F.when(F.col("dimension").startswith("v"), F.col("total") / F.col("n")).otherwise(F.try_divide("total", "words"))
    return sums.withColumn("words", words).where(F.col("dimension") != "wc").select("date", "dimension", "n_records", score.alias("score"))


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
TOPIC_COVERAGE_EPISODES_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, gaps AS (
  SELECT topic, event_time, f[4] AS source_name,
         coalesce(event_time - lag(event_time) OVER (PARTITION BY topic ORDER BY event_time) > INTERVAL 24 HOUR, false) AS begins
  FROM rec_topics
), episodes AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY topic ORDER BY event_time) AS episode FROM gaps
)
SELECT topic, min(event_time) AS start_at, max(event_time) AS end_at, count(*) AS n_records, count(DISTINCT source_name) AS n_sources
FROM episodes GROUP BY topic, episode"""

DAILY_REPORT_REVISIONS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, listed AS (
  SELECT file_path, min(listed_at) AS listed_at FROM feed_files GROUP BY file_path
), c AS (
  SELECT date, topic, count(*) AS final_count,
         count(*) FILTER (WHERE listed_at < timezone('UTC', CAST(date + 1 AS TIMESTAMP))) AS first_count
  FROM rec_topics LEFT JOIN listed USING (file_path) GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY first_count DESC, topic) AS a,
         row_number() OVER (PARTITION BY date ORDER BY final_count DESC, topic) AS b
  FROM c
)
SELECT date, topic, CAST(CASE WHEN a <= 10 AND first_count > 0 THEN a END AS INTEGER) AS first_rank, first_count,
       CAST(CASE WHEN b <= 10 THEN b END AS INTEGER) AS final_rank, final_count
FROM r WHERE a <= 10 AND first_count > 0 OR b <= 10"""

_ENTRIES = """list_transform(list_filter(string_split(f[{0}], ';'), lambda e: regexp_full_match(e, '[^,]+,(.*,)?[0-9]+')),
                             lambda e: {{'name': split_part(e, ',', 1), 'at': CAST(split_part(e, ',', -1) AS BIGINT)}})"""
PERSON_ORGANIZATION_LINKS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, e AS (
  SELECT file_path, line_no, """ + _ENTRIES.format(S.PERSON_MENTIONS + 1) + """ AS persons, """ + _ENTRIES.format(S.ORGANIZATION_MENTIONS + 1) + """ AS orgs
  FROM (SELECT *, row_number() OVER () AS id FROM recs)
), p AS (SELECT row_number() OVER () AS record, persons, orgs FROM e WHERE len(orgs) > 0), l AS (
  SELECT DISTINCT record, x.name AS person, list_min(list_transform(orgs, lambda o: {'d': abs(o.at - x.at), 'name': o.name})).name AS organization
  FROM p, unnest(persons) AS u(x)
), t AS (SELECT person, count(DISTINCT record) AS n FROM l GROUP BY person)
SELECT person, organization, count(*) AS n_records, count(*) / any_value(t.n) AS share
FROM l JOIN t USING (person) GROUP BY person, organization"""

DAILY_EMOTION_PROFILE_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, r AS (SELECT date, f, row_number() OVER () AS id FROM recs), e AS (
  SELECT date, id, split_part(e, ':', 1) AS k, CAST(substr(e, strpos(e, ':') + 1) AS DOUBLE) AS v
  FROM r, unnest(string_split(f[18], ',')) AS u(e) WHERE regexp_full_match(e, '(wc|[cv][^:]*):-?[0-9]+(\\.[0-9]+)?')
), w AS (SELECT date, sum(v) AS words FROM e WHERE k = 'wc' GROUP BY date)
SELECT date, k AS dimension, count(DISTINCT id) AS n_records,
       CASE WHEN k[1] = 'v' THEN avg(v) ELSE sum(v) / nullif(any_value(words), 0) END AS score
FROM e LEFT JOIN w USING (date) WHERE k <> 'wc' GROUP BY date, k"""
