"""Report writers.

`write_json_lines` writes one JSON object per row into a directory of part files and refuses to
touch an existing output. `write_single_text_file` writes one text value as one UTF-8 file with a
final newline, replacing an earlier file at that path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_json_lines(report: DataFrame, path: str) -> None:
    """One JSON object per row (dates as yyyy-MM-dd); fails if `path` already exists."""
    report.write.mode("errorifexists").json(path)


def write_single_text_file(text: DataFrame, path: str) -> None:
    """Write a one-column, one-row text DataFrame as the single file `path`.

    Spark writes the row into a new staging folder next to `path` (one task, one part file); the
    part file is then renamed onto `path` with the file system's overwrite rename, and the staging
    folder this call created is removed.
    """
    spark = text.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    staging_str = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    text.coalesce(1).write.mode("errorifexists").text(staging_str)
    staging = jvm.org.apache.hadoop.fs.Path(staging_str)
    fs = staging.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging_str}, found {len(parts)}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(parts[0], target, options)
    fs.delete(staging, True)
