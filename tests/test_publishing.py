"""Both reports are published by one command, with a choice of reading."""

from __future__ import annotations

import pytest

from newsbeat.publishing import main, published_entries
from tests.feedrows import line, write_tables

# Made-up records: an empty name, a quoted name list, and one without a valid day.
GOOD = [line("r1", "20150218234500", "A,1;A,2;,3"), line("r2", "20150218234500", '"B,1;C,2"')]


def entries(spark, scratch, name, lines, *options):
    tables = write_tables(f"{scratch}/{name}", {"n0/20150218234500.gkg.csv": lines})
    reports = f"{scratch}/{name}-mentions", f"{scratch}/articles.json"
    main([tables, *reports, *options])
    return {(r.report, r.topic, r["count"]) for r in published_entries(spark, *reports).collect()}


def test_readings_of_both_reports(spark, scratch):
    usual = {("mentions", t, n) for t, n in (("A", 2), ("", 1), ("B", 1), ("C", 1))}
    assert entries(spark, scratch, "usual", GOOD) == usual | {("articles", t, 1) for t in ("A", '"B', "C")}
    quoted = {("mentions", "A", 2), ("articles", "A", 1)} | {(r, t, 1) for r in ("mentions", "articles") for t in "BC"}
    assert entries(spark, scratch, "quoted", GOOD, "--quotes", "on", "--empty-names", "drop") == quoted
    top = entries(spark, scratch, "top", GOOD, "--top", "1", "--quotes", "off", "--empty-names", "drop")
    assert top == {("mentions", "A", 2), ("articles", '"B', 1)}


def test_mentions_are_never_replaced(spark, scratch):
    entries(spark, scratch, "twice", GOOD)
    with pytest.raises(Exception, match="(?i)already exists"):
        entries(spark, scratch, "twice", GOOD)


def test_strict_run_fails_on_a_record_without_a_day(spark, scratch):
    bad = [*GOOD, line("r3", "20150231000000", "D,1")]
    assert ("mentions", "A", 2) in entries(spark, scratch, "lenient", bad)
    with pytest.raises(Exception, match="No valid day"):
        entries(spark, scratch, "strict", bad, "--strict")
