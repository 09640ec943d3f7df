"""Web archives: every page is read back as it was written. The pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os

from newsbeat.llm import web_archives

LONG = "<p>Ünïcode</p>\r\n\r\n" * 20
PAGES = [(5, "http://a.example/x", LONG), (3, "http://a.example/ü y", LONG), (9, None, LONG), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""),
         (7, "bad\r\nurl", LONG * 3000), (8, "u", "WARC/1.1\r\nContent-Length: 7\r\n\r\n" * 9), (None, "u", LONG), (10, "u", LONG), (10, "u", "other " * 50), (10, "u", "other " * 50)]


def test_pages_survive_the_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    index = web_archives.write_archives(pages, f"{scratch}/own folder")
    got = sorted((tuple(r) for r in web_archives.read_records(index, f"{scratch}/own folder").collect()), key=repr)
    want = []
    for page_id, url, html in PAGES:
        data = (html or "").encode()
        refers_to = 3 if html == LONG and page_id != 3 else None
        want.append((page_id, url, "revisit" if refers_to else "response", refers_to, len(data), hashlib.sha256(data).hexdigest(), None if refers_to else html or ""))
    assert got == sorted(want, key=repr)
    row = index.filter("page_id = 8").first()
    with open(os.path.join(scratch, "own folder", row.archive), "rb") as archive:
        archive.seek(row.offset)
        assert gzip.decompress(archive.read(row.length)).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    some = web_archives.read_records(index.filter("page_id in (7, 1)"), f"{scratch}/own folder").collect()
    assert {r.page_id: r.html for r in some} == {7: LONG * 3000, 1: "short"}


def test_close_ranges_are_read_at_once():
    ranges = [(0, 10), (10, 10), (25, 5), (100, 10), (110, 500), (610, 1)]
    assert list(web_archives.joined_ranges(ranges, most_gap=8, most_read=60)) == [(0, 30, 3), (100, 110, 1), (110, 610, 1), (610, 611, 1)]


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archives.read_records(web_archives.write_archives(pages, scratch), scratch).collect() == []
