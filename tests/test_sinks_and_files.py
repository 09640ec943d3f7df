"""Report files: JSON Lines per day, one JSON array file, and the jobs over raw feed files."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.utils import AnalysisException

from newsbeat.plans import article_job
from newsbeat.sinks.reports import write_json_lines, write_single_text_file
from tests.conftest import data_dir
from tests.feedrows import line, write_tables


def test_article_report_is_one_array_file_and_overwrites(spark, scratch):
    out = f"{scratch}/output.json"
    article_job.run_article_job(spark, data_dir("sf0.001"), out)
    first = open(out, encoding="utf-8").read()
    assert first.endswith("]\n") and first.count("\n") == 1
    days = json.loads(first)
    assert [d["date"] for d in days] == sorted(d["date"] for d in days)
    assert all(list(d) == ["date", "result"] and len(d["result"]) <= 10 for d in days)
    article_job.run_article_job(spark, data_dir("sf0.01"), out)
    assert open(out, encoding="utf-8").read() != first
    # The local file system may keep a hidden checksum file beside the report.
    assert [f for f in sorted(os.listdir(scratch)) if not f.startswith(".")] == ["output.json"]


def test_empty_feed_gives_an_empty_array(spark, scratch):
    tables = write_tables(f"{scratch}/t", {"n0/20150218234500.gkg.csv": [line(stamp="junk")]})
    out = f"{scratch}/output.json"
    article_job.run_article_job(spark, tables, out)
    assert open(out, encoding="utf-8").read() == "[]\n"


def test_json_lines_writer_fails_on_existing_path(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    write_json_lines(df, f"{scratch}/x")
    with pytest.raises(AnalysisException):
        write_json_lines(df, f"{scratch}/x")


def test_single_text_file_keeps_non_ascii(spark, scratch):
    df = spark.createDataFrame([("[\"Zoë\"]",)], "report string")
    write_single_text_file(df, f"{scratch}/r.json")
    assert open(f"{scratch}/r.json", encoding="utf-8").read() == "[\"Zoë\"]\n"


def _write_feed_files(folder, files):
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("".join(x + "\n" for x in lines))
