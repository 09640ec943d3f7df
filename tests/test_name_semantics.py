"""Name-list semantics of both counts: repeats, separators, commas, case, spaces, day edges."""

from __future__ import annotations

import datetime as dt

from newsbeat.plans import article_job, trends
from tests.feedrows import line, write_tables

D18, D19 = dt.date(2015, 2, 18), dt.date(2015, 2, 19)

# Six made-up records exercising the name rules.
LINES = [
    line("a", "20150218230000", "A,1;A,9;B,20"),
    line("b", "20150218231500", "A,3;C,7;"),
    line("c", "20150218233000", ""),
    line("d", "20150218234500", "B, Jr,4;a,8; A,12"),
    line("e", "20150218235959", ",5;C"),
    line("f", "20150219000000", "A,1"),
]


def _tables(scratch):
    return write_tables(scratch, {"n0/20150218234500.gkg.csv": LINES})


def test_article_counts_count_records_once_and_drop_the_empty_name(spark, scratch):
    got = {(r.date, r.topic): r["count"]
           for r in article_job.daily_article_counts(spark, _tables(scratch)).collect()}
    assert got == {(D18, "A"): 2, (D18, "B"): 2, (D18, "C"): 2, (D18, " A"): 1, (D18, "a"): 1,
                   (D19, "A"): 1}


def test_record_mentions_keep_positions_and_the_entry_after_a_trailing_separator(spark, scratch):
    rows = article_job.record_mentions(spark, _tables(scratch)).where("line_no = 2").collect()
    assert sorted((r.pos, r.topic) for r in rows) == [(0, "A"), (1, "C"), (2, "")]


def test_articles_never_exceed_mentions(spark, scratch):
    for r in trends.topic_mentions_per_article(spark, _tables(scratch)).collect():
        assert r.articles <= r.mentions and r.ratio >= 1
