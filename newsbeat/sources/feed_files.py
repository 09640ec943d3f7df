"""Raw feed files on disk or object storage: headerless tab-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from newsbeat.functions.fields import CSV_OPTIONS
from newsbeat.schema import FEED_TEXT_SCHEMA


def read_typed_feed_files(spark: SparkSession, path_glob: str, quote: str = '"') -> DataFrame:
    """Read feed files as CSV with the fixed 27-field layout, every field as text.

    `path_glob` may hold a file-name glob such as `.../*500.gkg.csv`. Missing and empty fields
    are null, fields past the 27th are ignored. `quote=''` turns quoting off, which recovers
    records whose quotation field opens a quote it never closes. The source file is kept as
    `file_path`.
    """
    return (spark.read.schema(FEED_TEXT_SCHEMA)
            .options(quote=quote, header="false", **CSV_OPTIONS)
            .csv(path_glob)
            .withColumn("file_path", F.col("_metadata.file_path")))


def read_feed_text(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read feed files as lines: file_path, line (no line numbers; file order is not kept)."""
    return (spark.read.text(path_glob)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")))
