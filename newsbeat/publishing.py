"""Publish both topic reports with one command.

    python -m newsbeat.publishing <tables> <mentions output> <articles output>
        [--quotes on|off] [--empty-names keep|drop] [--strict] [--top N]

`<tables>` is the folder of the feed tables. The mention report is written as JSON Lines, one object for
each day, and the command fails if its output exists. The article report is one JSON array file and
replaces an earlier one. Without options each report keeps its usual reading: mentions respect '"' as
quotes and count the empty name, articles do neither. With `--strict` a record without a valid day
fails the run.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsbeat.plans.article_job import run_article_job
from newsbeat.plans.feed_sql import ARTICLE_RECORDS_CTE
from newsbeat.plans.mention_job import run_mention_job
from newsbeat.session import build_session, checkpoint_root


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="newsbeat.publishing")
    parser.add_argument("tables")
    parser.add_argument("mentions")
    parser.add_argument("articles")
    parser.add_argument("--quotes", choices=["on", "off"])
    parser.add_argument("--empty-names", choices=["keep", "drop"])
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--top", type=int, default=10)
    args = parser.parse_args(argv)
    options = {"k": args.top, "strict": args.strict}
    if args.quotes:
        options["quote"] = '"' if args.quotes == "on" else ""
    if args.empty_names:
        options["drop_empty"] = args.empty_names == "drop"
    spark = build_session("newsbeat publishing")
    run_mention_job(spark, args.tables, args.mentions, **options)
    run_article_job(spark, args.tables, args.articles, **options)


def published_entries(spark: SparkSession, mentions: str, articles: str) -> DataFrame:
    """The entries of two published reports: report, date, topic, count."""
    entry = "STRUCT<topic: STRING, count: BIGINT>"
    lines = spark.read.schema("date DATE, result ARRAY<STRING>").json(mentions)
    array = spark.read.schema(f"date DATE, result ARRAY<{entry}>").json(articles, multiLine=True)
    lines = lines.withColumn("result", F.transform("result", lambda text: F.from_json(text, entry)))
    rows = lambda report, name: report.select(F.lit(name).alias("report"), "date", F.inline("result"))
    return rows(lines, "mentions").unionByName(rows(array, "articles"))


def publish_topic_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Publish both reports under one reading, quotes plain and without the empty name, and read them.

    The reports go to a new folder in the shared checkpoint folder.
    """
    folder = f"{checkpoint_root(spark)}/reports-{uuid.uuid4().hex}"
    mentions, articles = f"{folder}/mentions", f"{folder}/articles.json"
    main([tables, mentions, articles, "--quotes", "off", "--empty-names", "drop"])
    return published_entries(spark, mentions, articles)


# Reference SQL (DuckDB over the feed tables as views) for the published reports.
PUBLISH_TOPIC_REPORTS_SQL = "WITH " + ARTICLE_RECORDS_CTE + """, mentions AS (
  SELECT date, split_part(e, ',', 1) AS topic, count(*) AS count
  FROM recs, unnest(string_split(f[24], ';')) AS u(e)
  WHERE ends_with(file_path, '500.gkg.csv') AND split_part(e, ',', 1) <> '' GROUP BY ALL
), m AS (SELECT * FROM mentions QUALIFY rank() OVER (PARTITION BY date ORDER BY count DESC) <= 10),
a AS (SELECT * FROM article_counts QUALIFY row_number() OVER (PARTITION BY date ORDER BY count DESC, topic) <= 10)
SELECT 'mentions' AS report, date, topic, count FROM m UNION ALL SELECT 'articles', date, topic, count FROM a"""
