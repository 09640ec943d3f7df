"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import json

import pytest

from newsbeat.__main__ import jobs, main
from tests.conftest import data_dir
from tests.feedrows import line, write_tables


def test_a_listed_job_runs(spark):
    df = jobs()["entities.daily_top_themes"](spark, data_dir("sf0.001"))
    assert df.columns == ["date", "rank", "theme", "count"] and df.count() > 0


@pytest.fixture
def tables(scratch):
    # Made-up lines: an empty name, an unclosed quote before the names, and no valid day.
    good = [line("a", "20150218234500", "A,1;,2;,3"), line("b", "20150218234500", "B,1", quotations='"cut')]
    return {"good": write_tables(f"{scratch}/good", {"n0/20150218234500.gkg.csv": good}),
            "bad": write_tables(f"{scratch}/bad", {"n0/20150218234500.gkg.csv": [line("c", "junk", "C,1")]})}


def _mentions(spark, path):
    return {(x := json.loads(text))["topic"]: x["count"]
            for row in spark.read.json(path).collect() for text in row.result}


def test_mention_report_from_the_command_line(spark, scratch, tables):
    main(["run_mention_job", tables["good"], "--out", f"{scratch}/m1"])
    assert _mentions(spark, f"{scratch}/m1") == {"A": 1, "": 2}
    main(["run_mention_job", tables["good"], "--out", f"{scratch}/m2", "--set", "drop_empty=true",
          "--set", "quote="])
    assert _mentions(spark, f"{scratch}/m2") == {"A": 1, "B": 1}


def test_article_report_from_the_command_line(spark, scratch, tables):
    out = f"{scratch}/articles.json"
    for options, want in (([], ["A", "B"]), (["--set", "drop_empty=false", "--set", "k=2"], ["", "A"])):
        main(["run_article_job", tables["good"], "--out", out, *options])
        assert [x["topic"] for x in json.load(open(out, encoding="utf-8"))[0]["result"]] == want


@pytest.mark.parametrize("job", ["run_mention_job", "run_article_job"])
def test_strict_jobs_fail_on_a_line_without_a_valid_day(spark, scratch, tables, job):
    main([job, tables["bad"], "--out", f"{scratch}/lenient"])
    with pytest.raises(Exception, match="No valid day in stamp: junk"):
        main([job, tables["bad"], "--out", f"{scratch}/strict", "--set", "strict=true"])


def test_missing_and_unknown_parameters_are_refused(spark, tables):
    for args in (["run_article_job", tables["good"]],
                 ["daily_top_articles", tables["good"], "--set", "depth=3"]):
        with pytest.raises(SystemExit):
            main(args)
