"""Learning jobs: shapes, ranges and a held-out check of the forecast."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from newsbeat.plans import article_job, learning
from tests.conftest import data_dir


def test_kmeans_assigns_every_name_one_cluster(spark):
    tables = data_dir("sf0.01")
    got = learning.topic_kmeans_clusters(spark, tables, k=4)
    names = article_job.daily_article_counts(spark, tables).select("topic").distinct()
    assert got.count() == names.count() == got.select("topic").distinct().count()
    assert got.where((F.col("cluster") < 0) | (F.col("cluster") >= 4)).count() == 0


def test_forecast_beats_a_zero_guess_on_held_out_day(spark):
    tables = data_dir("sf0.1")
    counts = article_job.daily_article_counts(spark, tables)
    last = counts.agg(F.max("date")).first()[0]
    rows = learning.topic_trend_forecast(spark, tables).collect()
    assert len(rows) == 10 and all(r.predicted_count >= 0 for r in rows)
    assert all(r.last_date == last for r in rows)
    # Held out: forecast the last day from the days before it.
    from newsbeat.plans.learning import forecast_features
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    feats = VectorAssembler(inputCols=["c0", "c1", "c2", "c7"], outputCol="features").transform(
        forecast_features(counts))
    cut = F.date_sub(F.lit(last), 1)
    model = LinearRegression(regParam=0.01).fit(feats.where(F.col("date") < cut))
    test = model.transform(feats.where(F.col("date") == cut)).collect()
    err = sum((r.prediction - r.label) ** 2 for r in test)
    zero = sum(r.label ** 2 for r in test)
    assert err < zero


def test_embeddings_put_frequent_partners_closer(spark):
    tables = data_dir("sf0.01")
    vecs = {r.topic: r.vector for r in learning.name_embeddings(spark, tables).collect()}
    assert vecs and all(len(v) == 16 for v in vecs.values())
    from newsbeat.plans.graphs import topic_graph_edges
    strong = topic_graph_edges(spark, tables, 3).orderBy(F.desc("weight")).limit(20).collect()

    def cos(a, b):
        na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
        return sum(x * y for x, y in zip(a, b)) / (na * nb)

    names = sorted(vecs)
    pairs = [cos(vecs[r.topic_a], vecs[r.topic_b]) for r in strong]
    rand = [cos(vecs[names[i]], vecs[names[-1 - i]]) for i in range(20)]
    assert sum(pairs) / len(pairs) > sum(rand) / len(rand)
