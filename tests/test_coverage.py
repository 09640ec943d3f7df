"""Coverage reports on small feeds."""

from __future__ import annotations

from newsbeat.plans import coverage
from tests.feedrows import line, write_tables


def test_source_bias_ranks_names_held_in_one_record(spark, scratch):
    # Made-up feed: one source has a single record with six names, another shares one of them.
    tables = write_tables(scratch, {"n0/20150218234500.gkg.csv": [
        line(names="A,1;B,2;C,3;D,4;E,5;F,6", source="small.example"), line("r2", names="A,1", source="other.example")]})
    got = {(r.source_name, r.rank): r.topic for r in coverage.source_topic_bias(spark, tables).collect()}
    assert got == {("other.example", 1): "A"} | {("small.example", k): name for k, name in enumerate("BCDEF", 1)}
