"""Which malformed lines each reading keeps (field counts, stamps, integers, quotes)."""

from __future__ import annotations

import pytest

from newsbeat.plans import feed_quality
from tests.feedrows import line, write_tables

# Made-up variants of one valid record; the flags say whether mention / article counting keeps it.
CASES = [
    ("valid", line(names="A,1"), True, True),
    ("empty names", line(names=""), False, False),
    ("23 fields", line(names="A,1", n_fields=23), False, False),
    ("24 fields", line(names="A,1", n_fields=24), True, True),
    ("28 fields", line(names="A,1", n_fields=28), True, True),
    ("junk date", line(stamp="junk", names="A,1"), False, False),
    ("empty date", line(stamp="", names="A,1"), False, False),
    ("30 February", line(stamp="20150230120000", names="A,1"), False, False),
    ("hour 24", line(stamp="20150218240000", names="A,1"), False, False),
    ("trailing Z", line(stamp="20150218230000Z", names="A,1"), False, False),
    ("13 digits", line(stamp="2015021823000", names="A,1"), False, False),
    ("second 60", line(stamp="20150218235960", names="A,1"), False, False),
    ("13 digits and a carriage return", line(stamp="2015021823000\r", names="A,1"), False, False),
    ("bad integer", line(collection="x", names="A,1"), True, True),
    ("unclosed quote", line(quotations='"open', names="A,1"), False, True),
    ("text after an inner quote", line(quotations='"he said" yes"', names="A,1"), True, True),
    ("quote closed in a later field", line(quotations='"he said" yes', names="A,1", translation='x"'), False, True),
    ("backslash before the closing quote", line(quotations='"path\\"', names="A,1"), True, True),
]


def test_quarantine_reasons_in_order(spark, scratch):
    tables = write_tables(scratch, {"n0/20150218234500.gkg.csv": [
        line(n_fields=10, stamp="junk"), line(stamp="junk", collection="x"),
        line(collection="1.0"), line(collection=""), ""]})
    got = {r.line_no: (r.reason, r.n_fields)
           for r in feed_quality.quarantine_malformed_lines(spark, tables).collect()}
    assert got == {1: ("too_few_fields", 10), 2: ("bad_date", 27), 3: ("bad_collection", 27),
                   5: ("too_few_fields", 1)}
