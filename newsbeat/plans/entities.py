"""Daily rankings of the other entity lists a record carries: persons, organizations, themes
and location countries. Records follow the article job's reading; an entity counts once per
record; repeated lines count again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.names import split_values
from newsbeat.operators.counting import count_by
from newsbeat.operators.ranking import top_names
from newsbeat.plans.article_job import feed_records
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE
from newsbeat.sources.feed_table import feed_lines

TOP_K = 10


def daily_entity_counts(records: DataFrame, values, name: str) -> DataFrame:
    """date, <name>, count = records holding the value that day (distinct per record)."""
    rows = records.select("date", F.explode(values).alias(name))
    return count_by(rows, ["date", name])


def _daily_top(spark: SparkSession, tables: str, position: int, name: str, k: int) -> DataFrame:
    recs = feed_records(feed_lines(spark, tables))
    counts = daily_entity_counts(recs, split_values(field(F.col("fields"), position)), name)
    return top_names(counts, ["date"], k, name_col=name).select(
        "date", F.col("rank").cast("int").alias("rank"), name, "count")


def daily_top_persons(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """Each day's k persons found in the most records (person list field)."""
    return _daily_top(spark, tables, S.PERSONS, "person", k)


def daily_top_organizations(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """Each day's k organizations found in the most records."""
    return _daily_top(spark, tables, S.ORGANIZATIONS, "organization", k)


def daily_top_themes(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """Each day's k themes found in the most records."""
    return _daily_top(spark, tables, S.THEMES, "theme", k)


def location_countries(locations):
    """Distinct non-empty country codes (third '#' part) of a `type#name#CC#...;` list."""
    entries = F.filter(F.split(locations, ";", -1), lambda e: e != "")
    codes = F.transform(entries, lambda e: F.get(F.split(e, "#", -1), 2))
    return F.array_distinct(F.filter(codes, lambda c: c.isNotNull() & (c != "")))


def daily_top_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, how many records mention a location in each country."""
    recs = feed_records(feed_lines(spark, tables))
    return daily_entity_counts(recs, location_countries(field(F.col("fields"), S.LOCATIONS)),
                               "country")


# Reference SQL (DuckDB over the feed tables as views) for the jobs above.
def _top_sql(position: int, name: str) -> str:
    return "WITH " + ARTICLE_RECORDS_CTE + f""", c AS (
  SELECT date, v AS {name}, count(*) AS count
  FROM recs, unnest(list_distinct(list_filter(string_split(f[{position + 1}], ';'),
                                              lambda x: x <> ''))) AS u(v)
  GROUP BY ALL
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY count DESC, {name}) AS INTEGER)
       AS rank, {name}, count
FROM c QUALIFY rank <= 10"""


DAILY_TOP_PERSONS_SQL = _top_sql(S.PERSONS, "person")
DAILY_TOP_ORGANIZATIONS_SQL = _top_sql(S.ORGANIZATIONS, "organization")
DAILY_TOP_THEMES_SQL = _top_sql(S.THEMES, "theme")

DAILY_TOP_COUNTRIES_SQL = "WITH " + ARTICLE_RECORDS_CTE + """
SELECT date, v AS country, count(*) AS count
FROM recs, unnest(list_distinct(list_filter(
       list_transform(list_filter(string_split(f[10], ';'), lambda e: e <> ''),
                      lambda e: string_split(e, '#')[3]),
       lambda c: c IS NOT NULL AND c <> ''))) AS u(v)
GROUP BY ALL"""
