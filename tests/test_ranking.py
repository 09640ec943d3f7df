"""Ranking rules: ties at the cut, exact cuts, rank gaps, global positions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from newsbeat.operators.ranking import (global_positions, rank_by_count, top_k_with_ties,
                                        top_names)

COUNTS = [20, 20, 18, 17, 16, 15, 14, 13, 12, 5, 5, 5, 4]


def _counts(spark):
    rows = [(dt.date(2015, 2, 18), f"T{i + 1:02d}", c) for i, c in enumerate(COUNTS)]
    return spark.createDataFrame(rows, "date date, topic string, count long")


def test_ties_at_the_cut_are_kept(spark):
    got = sorted(r.topic for r in top_k_with_ties(_counts(spark), ["date"], 10).collect())
    assert got == [f"T{i:02d}" for i in range(1, 13)]


def test_exact_cut_breaks_ties_by_name(spark):
    got = [(r.rank, r.topic) for r in top_names(_counts(spark), ["date"], 10).orderBy("rank")
           .collect()]
    assert got == [(i, f"T{i:02d}") for i in range(1, 11)]


def test_rank_shares_ties_and_leaves_gaps(spark):
    got = {r.topic: r.rank for r in rank_by_count(_counts(spark), ["date"]).collect()}
    assert [got[f"T{i:02d}"] for i in range(1, 14)] == [1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10, 10, 13]


def test_exact_cut_is_inside_the_tied_cut(spark):
    rnd = random.Random(3)
    rows = [(dt.date(2015, 2, 18 + d), f"n{i}", rnd.randint(1, 6)) for d in range(3)
            for i in range(40)]
    counts = spark.createDataFrame(rows, "date date, topic string, count long")
    exact = {(r.date, r.topic) for r in top_names(counts, ["date"], 10).collect()}
    tied = {(r.date, r.topic) for r in top_k_with_ties(counts, ["date"], 10).collect()}
    assert exact <= tied
    assert all(sum(1 for d, _ in exact if d == day) == 10 for day, _ in exact)


def test_global_positions_are_consecutive_in_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 50), f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "v long, k string").repartition(7)
    got = global_positions(df, [F.desc("v"), F.asc("k")]).orderBy("position").collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.v, r.k) for r in got] == want
    assert [r.position for r in got] == list(range(1, 501))
