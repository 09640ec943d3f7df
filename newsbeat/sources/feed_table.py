"""The feed as Parquet tables in one folder.

`gkg_lines` holds one row per line of every feed file (file_path, line_no, line); `feed_files` is
the collector's manifest; `news_sources` the source dimension; `load_log` the log of a loader.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsbeat.functions.paths import matches_glob


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def feed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All feed lines: file_path, line_no, line."""
    return _table(spark, tables, "gkg_lines")


def feed_files(spark: SparkSession, tables: str) -> DataFrame:
    """The feed manifest: file_path, batch_at, listed_at, size_bytes, md5."""
    return _table(spark, tables, "feed_files")


def news_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The news source dimension."""
    return _table(spark, tables, "news_sources")


def load_log(spark: SparkSession, tables: str) -> DataFrame:
    """The log of an earlier loader: file_path, run_id, status, logged_at."""
    return _table(spark, tables, "load_log")


def select_files(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines of the files whose name matches a glob, as a reader given that glob would see them."""
    return lines.where(matches_glob(lines["file_path"], pattern))
