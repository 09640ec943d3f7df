"""Learning from the feed with Spark ML: clusters of names with similar daily profiles, a
next-day forecast of leading names' record counts, and name vectors learned from the records
names share.

All models train on distributed DataFrames (k-means, linear regression and alternating least
squares partition their work across executors); nothing is collected but a one-row summary of
the date range.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from newsbeat.operators.graph import checkpointed, cooccurrence_counts
from newsbeat.operators.ranking import global_positions, top_names
from newsbeat.plans.article_job import article_counts
from newsbeat.plans.graphs import RECORD, numbered_record_topics
from newsbeat.sources.feed_table import feed_lines


def daily_profiles(counts: DataFrame) -> DataFrame:
    """topic, n_records, profile: the share of a name's records on each day of the span."""
    span = counts.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if span.lo is None:
        return counts.sparkSession.createDataFrame([], "topic string, n_records long, "
                                                       "profile array<double>")
    n_days = (span.hi - span.lo).days + 1
    indexed = counts.withColumn("i", F.datediff("date", F.lit(span.lo)))
    per_topic = indexed.groupBy("topic").agg(
        F.sum("count").alias("n_records"),
        F.map_from_entries(F.collect_list(F.struct("i", "count"))).alias("by_day"))
    profile = F.transform(F.sequence(F.lit(0), F.lit(n_days - 1)),
                          lambda i: F.coalesce(F.col("by_day")[i], F.lit(0)).cast("double")
                          / F.col("n_records"))
    return per_topic.select("topic", "n_records", profile.alias("profile"))


def topic_kmeans_clusters(spark: SparkSession, tables: str, k: int = 8,
                          seed: int = 7) -> DataFrame:
    """Clusters of names whose records rise and fall on the same days (k-means on profiles).

    Columns: topic, cluster, n_records, peak_date (the day holding most of its records).
    """
    counts = checkpointed(article_counts(feed_lines(spark, tables)))
    profiles = daily_profiles(counts).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    peak = (counts.groupBy("topic")
            .agg(F.max(F.struct("count", F.negative(F.unix_date("date")).alias("nd"), "date"))
                 .alias("m"))
            .select("topic", F.col("m.date").alias("peak_date")))
    return (model.transform(profiles)
            .select("topic", F.col("cluster").cast("int").alias("cluster"), "n_records")
            .join(peak, "topic"))


def forecast_features(counts: DataFrame) -> DataFrame:
    """Per (topic, date) with records: the count, the two calendar days before, the seven-day
    total, and the next day's count as label (0 when the name has no records that day)."""
    c = counts.withColumn("_d", F.unix_date("date"))
    w = Window.partitionBy("topic").orderBy("_d")

    def on_day(offset: int):
        rng = w.rangeBetween(offset, offset)
        return F.coalesce(F.sum("count").over(rng), F.lit(0)).cast("double")

    return c.select(
        "topic", "date", F.col("count").cast("double").alias("c0"),
        on_day(-1).alias("c1"), on_day(-2).alias("c2"),
        F.sum("count").over(w.rangeBetween(-6, 0)).cast("double").alias("c7"),
        on_day(1).alias("label"))


def topic_trend_forecast(spark: SparkSession, tables: str, leading: int = 10) -> DataFrame:
    """Next-day record counts of the last day's `leading` names, from a linear model on lags.

    The model learns from every (name, day) before the last day. Columns: topic, last_date,
    last_count, forecast_date, predicted_count.
    """
    counts = checkpointed(article_counts(feed_lines(spark, tables)))
    feats = VectorAssembler(inputCols=["c0", "c1", "c2", "c7"], outputCol="features").transform(
        forecast_features(counts))
    last = counts.agg(F.max("date").alias("d"))
    train = feats.join(F.broadcast(last), F.col("date") < F.col("d"), "left_semi")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(train)
    latest = counts.join(F.broadcast(last), F.col("date") == F.col("d"), "left_semi")
    leaders = top_names(latest, ["date"], leading).select("topic", "date")
    scored = model.transform(feats.join(leaders, ["topic", "date"], "left_semi"))
    return scored.select("topic", F.col("date").alias("last_date"),
                         F.col("c0").cast("long").alias("last_count"),
                         F.date_add("date", 1).alias("forecast_date"),
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_count"))


def name_embeddings(spark: SparkSession, tables: str, dim: int = 16, iterations: int = 10,
                    seed: int = 7) -> DataFrame:
    """A vector per name from the records it shares with other names.

    The symmetric name-by-name matrix of shared records is factorised with implicit-feedback
    alternating least squares; names close in the vector space appear in the same records.
    Columns: topic, vector (array<double>).
    """
    pairs = checkpointed(cooccurrence_counts(numbered_record_topics(spark, tables), RECORD, [], 1))
    names = pairs.select(F.col("topic_a").alias("topic")).union(
        pairs.select(F.col("topic_b").alias("topic"))).distinct()
    ids = global_positions(names, [F.asc("topic")], "id").withColumn("id", F.col("id").cast("int"))
    a = ids.select(F.col("topic").alias("topic_a"), F.col("id").alias("ia"))
    b = ids.select(F.col("topic").alias("topic_b"), F.col("id").alias("ib"))
    keyed = pairs.join(a, "topic_a").join(b, "topic_b").select(
        "ia", "ib", F.log1p(F.col("count").cast("double")).alias("r"))
    ratings = keyed.unionByName(keyed.select(F.col("ib").alias("ia"), F.col("ia").alias("ib"),
                                             "r"))
    als = ALS(rank=dim, maxIter=iterations, regParam=0.05, implicitPrefs=True, alpha=10.0,
              userCol="ia", itemCol="ib", ratingCol="r", seed=seed, checkpointInterval=5,
              nonnegative=False)
    model = als.fit(ratings)
    factors = model.userFactors.select(F.col("id").alias("ia"),
                                       F.col("features").cast("array<double>").alias("vector"))
    return factors.join(a, "ia").select(F.col("topic_a").alias("topic"), "vector")
