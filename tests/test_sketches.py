"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsbeat.plans import article_job, sketches
from newsbeat.plans.article_job import feed_records
from newsbeat.sources.feed_table import feed_lines
from tests.conftest import data_dir
from tests.feedrows import line, write_tables


@pytest.fixture(scope="module")
def exact(spark):
    tables = data_dir("sf0.1")
    counts = {(r.date, r.topic): r["count"]
              for r in article_job.daily_article_counts(spark, tables).collect()}
    per_day = defaultdict(list)
    for (d, _), c in counts.items():
        per_day[d].append(c)
    records = {r.date: r["count"] for r in feed_records(feed_lines(spark, tables))
               .groupBy("date").count().collect()}
    return tables, counts, per_day, records


def test_distinct_topics_within_five_percent(spark, exact):
    tables, _, per_day, _ = exact
    for r in sketches.approx_distinct_topics_per_day(spark, tables).collect():
        n = len(per_day[r.date])
        assert abs(r.n_topics_est - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, exact):
    tables, counts, per_day, records = exact
    got = defaultdict(dict)
    for r in sketches.approx_daily_top_articles(spark, tables).collect():
        got[r.date][r.topic] = r.est_count
    assert set(got) == set(per_day)
    for day, est in got.items():
        n = records[day]
        assert len(est) <= 10
        c10 = sorted(per_day[day], reverse=True)[min(9, len(per_day[day]) - 1)]
        for topic, e in est.items():
            assert abs(e - counts[(day, topic)]) <= 0.01 * n
            assert counts[(day, topic)] >= c10 - 0.02 * n
        for (d, topic), c in counts.items():
            if d == day and c > c10 + 0.02 * n:
                assert topic in est


def test_percentiles_are_near_their_positions(spark, exact):
    tables, _, per_day, _ = exact
    for r in sketches.approx_topic_count_percentiles(spark, tables).collect():
        cs = sorted(per_day[r.date])
        n = len(cs)
        assert r.n_topics == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i for i, c in enumerate(cs) if c == v]
            assert positions and min(abs(i - q * n) for i in positions) <= 0.01 * n + 1


def test_source_reach_bounds(spark):
    tables = data_dir("sf0.01")
    recs = feed_records(feed_lines(spark, tables))
    from newsbeat.plans.article_job import topics_of_records
    from newsbeat.functions.fields import field
    exact = (topics_of_records(recs.withColumn("s", field(F.col("fields"), 3)), ["date", "s"])
             .groupBy("date", "topic").agg(F.countDistinct("s").alias("n")))
    both = sketches.approx_topic_source_reach(spark, tables).join(exact, ["date", "topic"])
    assert both.count() == exact.count()
    for r in both.collect():
        assert abs(r.n_sources_est - r.n) <= max(0.05 * r.n, 1 if r.n < 20 else 0)


def test_sample_is_reproducible_whatever_the_partitioning(spark):
    tables = data_dir("sf0.1")
    a = {tuple(r) for r in sketches.sample_feed_records(spark, tables).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        b = {tuple(r) for r in sketches.sample_feed_records(spark, tables).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b
    per_day = defaultdict(int)
    for r in feed_records(feed_lines(spark, tables)).select("date").collect():
        per_day[r.date] += 1
    kept = defaultdict(int)
    for _, _, d, _ in a:
        kept[d] += 1
    for d, n in per_day.items():
        assert abs(kept[d] - 0.01 * n) <= 3 * (0.01 * n) ** 0.5 + 1


def test_few_tracked_names_keep_the_bound_on_skewed_names(spark, scratch):
    rnd = random.Random(11)
    # Made-up records: one name is in a third of them, the rest follow a long tail.
    names = ["hot" if rnd.random() < 1 / 3 else f"k{int(rnd.paretovariate(1.1))}" for _ in range(20000)]
    lines = [line(f"r{i}", "20240304000000", f"{name},1") for i, name in enumerate(names)]
    tables = write_tables(scratch, {"n0/20240304000000.gkg.csv": lines})
    exact, tracked = Counter(names), 200
    bound = 3.5 * len(names) / tracked
    got = {r.topic: r.est_count for r in sketches.approx_daily_top_articles(spark, tables, tracked=tracked).collect()}
    assert len(got) == 10
    assert all(abs(est - exact[name]) <= bound for name, est in got.items())
    tenth = sorted(exact.values(), reverse=True)[9]
    assert all(name in got for name, n in exact.items() if n > tenth + 2 * bound)
