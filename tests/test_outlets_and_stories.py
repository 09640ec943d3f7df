"""Similarity joins against all pairs, and small feeds for the rules that large tables rarely show.

All names, sources and stamps are made up for the tests.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from newsbeat.operators import similarity
from newsbeat.operators.similarity import most_similar, numbered_members, similar_sets
from newsbeat.plans import outlets, stories
from tests.feedrows import line, write_tables


def test_similar_sets_are_all_found(spark):
    random = np.random.default_rng(4)
    sets = {0: set(range(5)), 1: set(range(4)), 2: {900}}
    for k in range(3, 400):
        base = sets[int(random.integers(3, k))] if k > 30 and random.random() < 0.6 else set((random.zipf(1.4, random.integers(5, 25)) % 300).tolist())
        changed = set(base) | {int(random.integers(0, 300))} if random.random() < 0.5 else set(sorted(base)[1:])
        sets[k] = changed or {k}
    rows = spark.createDataFrame([(k, m) for k, own in sets.items() for m in own], "id long, member long")
    placed = rows.join(numbered_members(rows, "member"), "member").groupBy("id").agg({"place": "collect_set"}).selectExpr("id", "array_sort(`collect_set(place)`) members")
    for threshold in (0.8, 0.5):
        want = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9}
        got = [tuple(r) for r in similar_sets(placed, threshold).collect()]
        assert set(got) == want and len(got) == len(want) > 10


@pytest.mark.parametrize("rare", [1, 4, 1000])
def test_most_similar_are_the_best_of_all(spark, rare):
    random = np.random.default_rng(5)
    profiles = {f"s{k}": dict(zip((random.zipf(1.3, 30) % 200).tolist(), random.integers(1, 9, 30).tolist())) for k in range(60)}
    profiles |= {"alone": {1000: 3}, "pair": {1001: 1, 0: 1}, "twin": {1001: 2, 0: 2}}
    rows = [(s, f, float(v)) for s, own in profiles.items() for f, v in own.items()]
    got = {(r.item, r["rank"]): (r.other, r.similarity) for r in most_similar(spark.createDataFrame(rows, "item string, feature long, value double"), 3, rare=rare).collect()}
    want = {}
    norm = {s: math.sqrt(sum(v * v for v in own.values())) for s, own in profiles.items()}
    for s, own in profiles.items():
        found = [(-round(sum(v * other.get(f, 0) for f, v in own.items()) / norm[s] / norm[o], 9), o) for o, other in profiles.items() if o != s]
        want |= {(s, i + 1): (o, -c) for i, (c, o) in enumerate(sorted(found)[:3]) if c < 0}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][1], abs=2e-9) for k in want)


def test_products_of_similar_items_are_summed_before_any_shuffle(spark, monkeypatch):
    plans, keep = [], similarity.checkpointed
    monkeypatch.setattr(similarity, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    rows = [(f"s{k}", f, 1.0 + k) for k in range(12) for f in range(k % 3, 40)]
    assert most_similar(spark.createDataFrame(rows, "item string, feature long, value double"), 3, block_items=1).count() == 36
    cut, joined = plans[-1].index("Partial", plans[-1].index("WindowGroupLimit")), plans[-1].index("SortMergeJoin [block_a")
    assert cut < joined and "Exchange" not in plans[-1][cut:joined]


def test_products_stay_in_place_with_many_shuffle_partitions(spark, monkeypatch):
    plans, keep = [], similarity.checkpointed
    monkeypatch.setattr(similarity, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    rows = [(f"s{k}", f, 1.0 + k) for k in range(12) for f in range(k % 3, 40)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        assert most_similar(spark.createDataFrame(rows, "item string, feature long, value double"), 3).count() == 36
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert plans[-1].count("Exchange") == 3  # both sides of the join, and the best of each item


def test_slices_of_features_add_up(spark, monkeypatch):
    rows = [(f"s{k}", f, float(1 + k * f % 7)) for k in range(12) for f in range(k % 3, 40, 1 + k % 4)]
    found = lambda: sorted(map(tuple, most_similar(spark.createDataFrame(rows, "item string, feature long, value double"), 3).collect()))
    whole = found()
    monkeypatch.setattr(similarity, "SLICE_ROWS", 20)
    assert [r[:3] for r in found()] == [r[:3] for r in whole] and [r[3] for r in found()] == pytest.approx([r[3] for r in whole], abs=2e-9)


def test_profiles_are_shuffled_by_feature_once(spark, monkeypatch):
    plans, keep = [], similarity.checkpointed
    monkeypatch.setattr(similarity, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    rows = [(f"s{k}", f, 1.0 + k) for k in range(12) for f in range(k % 3, 40)]
    assert most_similar(spark.createDataFrame(rows, "item string, feature long, value double"), 3).count() == 36
    assert sum(plan.count("hashpartitioning(feature") for plan in plans) == 1


def test_rows_without_item_or_feature_join_no_items(spark):
    rows = [("a", 1, 3.0), ("a", None, 4.0), ("b", 1, 1.0), ("b", None, 0.0), (None, 1, 1.0), ("c", 2, 1.0), (None, 2, 1.0)]
    got = most_similar(spark.createDataFrame(rows, "item string, feature long, value double"), 3).collect()
    assert sorted(map(tuple, got)) == [("a", 1, "b", 0.6), ("b", 1, "a", 0.6)]


def test_copies_of_copies_form_one_group(spark, scratch):
    names = [f"N{k},1" for k in range(12)]
    files = {"a/20240304001500.gkg.csv": [line("1", "20240304120000", ";".join(names[:10])), line("2", "20240304110000", ";".join(names[1:11]), "b.example"),
                                          line("3", "20240304130000", ";".join(reversed(names[2:12]))), line("4", "20240304100000", ";".join(names[:4])),
                                          line("5", "20240304100000", "Other,1;" + ";".join(names[:5]))]}
    got = sorted(map(tuple, outlets.syndicated_article_groups(spark, write_tables(scratch, files)).collect()), key=str)
    path = "a/20240304001500.gkg.csv"
    assert got == [(path, 1, "src.example", 3, path, 2), (path, 2, "b.example", 3, path, 2), (path, 3, "src.example", 3, path, 2)]


def test_a_gap_of_exactly_a_day_keeps_an_episode(spark, scratch):
    stamps = ["20240304120000", "20240305120000", "20240306120001", "20240306130000", "20240309000000"]
    files = {"a/20240304001500.gkg.csv": [line(str(k), s, "Anna,1;Anna,9", source=f"s{k % 2}") for k, s in enumerate(stamps)]}
    got = stories.topic_coverage_episodes(spark, write_tables(scratch, files)).orderBy("start_at").collect()
    assert [(r.n_records, r.n_sources, r.start_at.day, r.end_at.day) for r in got] == [(2, 2, 4, 5), (2, 2, 6, 6), (1, 1, 9, 9)]


def test_nearest_organizations(spark, scratch):
    lines = [line(names="x,1").split("\t") for _ in range(4)]
    for own, (persons, organizations) in zip(lines, [
            ("Ann,10;Bob,30;Ann,50", "Zeta,12;Beta,8;Acme,40;Late,20"), ("Ann,10", "Beta,10;Acme,10;Zeta,9"), ("Ann,5;Ann", ""), ("Cy, Jr,7;,3;Dot,x", "Beta,1;Inc")]):
        own[12], own[14] = persons, organizations
    tables = write_tables(scratch, {"a/20240304001500.gkg.csv": ["\t".join(own) for own in lines]})
    got = {(r.person, r.organization): (r.n_records, r.share) for r in stories.person_organization_links(spark, tables).collect()}
    assert got == {("Ann", "Beta"): (1, 0.5), ("Ann", "Acme"): (2, 1.0), ("Bob", "Acme"): (1, 1.0), ("Cy", "Beta"): (1, 1.0)}


def test_repeated_dimensions_count_once_for_a_record(spark, scratch):
    lines = [line(stamp="20240304120000").split("\t") for _ in range(3)]
    lines[0][17], lines[1][17], lines[2][17] = "wc:100,c1.2:3,c1.2:4,v5:1.5,v5:-2.5,x:1,c9:1e5,c8:", "wc:40,c1.2:7", "wc:60"
    tables = write_tables(scratch, {"a/20240304001500.gkg.csv": ["\t".join(own) for own in lines]})
    got = {r.dimension: (r.n_records, r.score) for r in stories.daily_emotion_profile(spark, tables).collect()}
    assert got == {"c1.2": (2, 14 / 200), "v5": (1, -0.5)}


def test_first_edition_leaves_out_late_and_unlisted_files(spark, scratch):
    files = {f"{node}/20240304001500.gkg.csv": [line(str(k), "20240304120000", names) for k in range(n)] for node, names, n in (("a", "In,1", 2), ("b", "Late,1", 3), ("c", "Never,1", 1))}
    listed = {"a/20240304001500.gkg.csv": "2024-03-04 23:59:59", "b/20240304001500.gkg.csv": "2024-03-05 00:00:00"}
    got = stories.daily_report_revisions(spark, write_tables(scratch, files, listed)).collect()
    assert {tuple(r)[1:] for r in got} == {("In", 1, 2, 2, 2), ("Late", None, 0, 1, 3), ("Never", None, 0, 3, 1)}


def test_leads_and_shifts(spark, scratch):
    files = {"a/20240304001500.gkg.csv": [
        line("1", "20240304100000", "A,1;B,1", "x"), line("2", "20240304130000", "A,1", "y"), line("3", "20240304100000", "B,1;Own,1", "y"),
        line("4", "20240305100000", "A,1;B,1", "x"), line("5", "20240306100000", "C,1", "x"), line("6", "20240313100001", "", "x")]}
    tables = write_tables(scratch, files)
    leads = {r.source_name: (r.n_topics, r.n_first, r.avg_lag_hours) for r in outlets.source_reporting_lead(spark, tables).collect()}
    assert leads == {"x": (2, 2, 0.0), "y": (2, 1, 1.5)}
    shifts = defaultdict(dict)
    for r in outlets.source_daily_topic_share_shift(spark, tables).collect():
        shifts[r.source_name][r.date.day] = (r.n_records, r.week_records, r["shift"])
    assert shifts == {"x": {4: (1, 0, None), 5: (1, 1, 0.0), 6: (1, 2, 1.0), 13: (1, 1, None)}, "y": {4: (2, 0, None)}}
