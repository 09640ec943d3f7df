"""Streaming jobs over arriving feed files: restarts neither lose nor double-count a file."""

from __future__ import annotations

import os

import pandas as pd
from newsbeat.streaming.breaking_topics import NAME_GROUPS, start_breaking_topics
from tests.feedrows import line

# Made-up feed files in arrival order; record r2 is re-delivered with other names.
FILES = [
    ("n0/20150218234500.gkg.csv", [line("r1", "20150218234500", "A,1;A,2;B,3"),
                                   line("r2", "20150218234400", "B,1;C,2")]),
    ("n0/20150218234500.translation.gkg.csv", [line("r3", "20150218234500", "C,1")]),
    ("n0/20150219000000.gkg.csv", [line("r2", "20150218234400", "D,1"),
                                   line("r4", "20150219000000", "A,1;,2")]),
    ("n0/20150219001500.gkg.csv", [line("r5", "20150219001500", "E,1;E,2;F,1"),
                                   line("r5", "20150219001500", "E,1;E,2;F,1"), ""]),
]


def _stage(folder, files, start):
    os.makedirs(folder, exist_ok=True)
    for i, (path, lines) in enumerate(files, start):
        target = f"{folder}/{i:05d}.parquet"
        pd.DataFrame({"file_path": path, "line_no": range(1, len(lines) + 1),
                      "line": lines}).to_parquet(target, index=False)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_each_breaking_story_is_reported_once_across_restarts(spark, scratch):
    # Made-up batches: name A gets its fifth source after a restart, goes on, falls silent and breaks again.
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    sources = [("20150218000000", "ab"), ("20150218001500", "bcd"), ("20150218003000", "eea"), ("20150218004500", "fghij"),
               ("20150219004500", "vwxyz"), ("20150220010000", "abcde"), ("20150223000000", "k")]
    for i, (stamp, names) in enumerate(sources):
        _stage(feed, [(f"n0/{stamp}.gkg.csv", [line(f"r{i}{k}", stamp, "A,1;B,1" if s == "k" else "A,1", s) for k, s in enumerate(names)])], i)
        if i % 2:
            start_breaking_topics(spark, feed, f"{scratch}/ckpt", out, once=True).awaitTermination()
    start_breaking_topics(spark, feed, f"{scratch}/ckpt", out, files_per_trigger=3, once=True).awaitTermination()
    got = sorted((r.topic, str(r.start_at), str(r.alert_at), r.n_records) for r in spark.read.parquet(out).collect())
    # Exactly a day without the name is no silence; a quarter of an hour more is.
    assert got == [("A", "2015-02-18 00:00:00", "2015-02-18 00:30:00", 8), ("A", "2015-02-20 01:00:00", "2015-02-20 01:00:00", 5)]


def test_names_are_followed_in_groups(spark, scratch):
    # Made-up names: 1,500 in one batch, two of them told by five sources.
    names = ";".join(f"N{k},1" for k in range(1500))
    _stage(f"{scratch}/feed", [("n0/20150218000000.gkg.csv", [line(f"r{s}", "20150218000000", "N7,1;N8,1" if s != "a" else names, s) for s in "abcde"])], 0)
    query = start_breaking_topics(spark, f"{scratch}/feed", f"{scratch}/ckpt", f"{scratch}/out", once=True)
    query.awaitTermination()
    assert sorted((r.topic, r.n_records) for r in spark.read.parquet(f"{scratch}/out").collect()) == [("N7", 5), ("N8", 5)]
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= NAME_GROUPS
