"""Graph jobs against brute-force computations on the same edges."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsbeat.operators.graph import (along_links, connected_components, cooccurrence_counts,
                                      frequent_rows, graph_tables, label_propagation, pagerank)
from newsbeat.plans import graphs
from tests.conftest import data_dir


def _edges(spark, rows):
    return spark.createDataFrame(rows, "topic_a string, topic_b string, weight long")


def test_pairs_count_records_holding_both_names(spark):
    # Made-up record-name rows: record key, day, name.
    recs = [("f", 1, "d", "A"), ("f", 1, "d", "B"), ("f", 1, "d", "C"),
            ("f", 2, "d", "B"), ("f", 2, "d", "A"), ("f", 3, "d", "C"), ("f", 3, "d", "Zé"),
            ("f", 4, "e", "A"), ("f", 4, "e", "B")]
    df = spark.createDataFrame(recs, "file_path string, line_no long, date string, topic string")
    got = {(r.date, r.topic_a, r.topic_b): r["count"]
           for r in cooccurrence_counts(df, ["file_path", "line_no"], ["date"], 1).collect()}
    assert got == {("d", "A", "B"): 2, ("d", "A", "C"): 1, ("d", "B", "C"): 1,
                   ("d", "C", "Zé"): 1, ("e", "A", "B"): 1}
    kept = cooccurrence_counts(df, ["file_path", "line_no"], ["date"], 2).collect()
    assert [(r.topic_a, r.topic_b, r["count"]) for r in kept] == [("A", "B", 2)]


def test_pagerank_matches_power_iteration(spark):
    edges = graphs.topic_graph_edges(spark, data_dir("sf0.01")).toPandas()
    got = {r.topic: (r.score, r.degree) for r in pagerank(
        spark.createDataFrame(edges)).collect()}
    nodes = sorted(set(edges.topic_a) | set(edges.topic_b))
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, x in edges.itertuples(index=False):
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    p = w / w.sum(axis=1, keepdims=True)
    s = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        s = 0.15 / len(nodes) + 0.85 * p.T @ s
    assert abs(sum(v for v, _ in got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n][0] - s[idx[n]]) < 1e-9
        assert got[n][1] == int((w[idx[n]] > 0).sum())


def test_components_match_union_find(spark):
    rows = [("a", "b", 3), ("b", "c", 3), ("d", "e", 4), ("f", "g", 3), ("g", "h", 3),
            ("h", "i", 3), ("i", "j", 3), ("j", "k", 3), ("k", "l", 3), ("x", "y", 5)]
    got = {r.topic: (r.component, r.component_size)
           for r in connected_components(_edges(spark, rows)).collect()}
    parent = {}

    def find(v):
        while parent.setdefault(v, v) != v:
            v = parent[v]
        return v

    for a, b, _ in rows:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == want


def test_label_propagation_splits_two_cliques(spark):
    left = [(a, b, 5) for a, b in itertools.combinations("abcd", 2)]
    right = [(a, b, 5) for a, b in itertools.combinations("wxyz", 2)]
    got = {r.topic: r.community for r in label_propagation(
        _edges(spark, left + right + [("d", "w", 1)])).collect()}
    assert len({got[v] for v in "abcd"}) == 1 and len({got[v] for v in "wxyz"}) == 1
    assert got["a"] != got["z"]


def test_label_propagation_tells_which_nodes_settled(spark):
    # Two linked nodes swap labels for ever; a triangle settles.
    swap = label_propagation(_edges(spark, [("a", "b", 1)]), 5).collect()
    assert [r.settled for r in swap] == [False, False]
    rows = [("x", "y", 1), ("x", "z", 1), ("y", "z", 1)]
    assert all(r.settled for r in label_propagation(_edges(spark, rows)).collect())


def test_graphs_without_edges_give_no_rows(spark):
    for job in (pagerank, connected_components, label_propagation):
        assert job(_edges(spark, [])).count() == 0


def _final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def settings(spark):
    changed = {}

    def change(**values):
        for key, value in values.items():
            key = "spark.sql." + key.replace("_", ".")
            changed.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield change
    for key, value in changed.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_hot_name_is_split_over_tasks(spark, settings):
    settings(autoBroadcastJoinThreshold="-1", adaptive_advisoryPartitionSizeInBytes="16k",
             adaptive_skewJoin_skewedPartitionThresholdInBytes="16k",
             adaptive_skewJoin_skewedPartitionFactor="1.5")
    rows = spark.range(0, 200_000, 1, 16).select(
        "id", F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 999)).alias("topic"))
    kept = frequent_rows(rows, ["topic"], 2)
    assert len(kept.collect()) == 200_000
    # collect() plans a copy, so the frame's own plan is run through its row count.
    kept._jdf.queryExecution().executedPlan().executeCollect()
    assert "skew=true" in _final_plan(kept)


def test_rounds_do_not_shuffle_the_edges(spark, settings):
    rows = [("hub", f"n{i:02d}", 1) for i in range(40)] + [("n00", "n01", 1)]
    nodes, links = graph_tables(_edges(spark, rows), part_edges=10)
    assert {r.node: r.parts for r in nodes.collect()}["hub"] == 4
    settings(autoBroadcastJoinThreshold="-1", adaptive_enabled="false")
    sent = along_links(links, nodes.select("node", "parts", F.col("node").alias("label")))
    plan = _final_plan(sent)
    assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan
    assert sorted((r.label, r.dst) for r in sent.collect()) == sorted(
        pair for a, b, _ in rows for pair in ((a, b), (b, a)))


def test_graph_jobs_cover_the_same_nodes(spark):
    tables = data_dir("sf0.01")
    pr = graphs.topic_graph_pagerank(spark, tables).select("topic")
    cc = graphs.topic_connected_components(spark, tables).select("topic")
    lp = graphs.topic_label_propagation(spark, tables).select("topic")
    assert pr.exceptAll(cc).count() == 0 and cc.exceptAll(lp).count() == 0
    assert pr.count() == cc.count() == lp.count() > 0
    assert graphs.topic_graph_edges(spark, tables).where(F.col("weight") < 3).count() == 0
