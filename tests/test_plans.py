"""Physical plans: filters reach the scan, top-k cuts happen before the shuffle, and the core
jobs run without Python evaluation."""

from __future__ import annotations

from newsbeat.plans import article_job, trends
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_top_k_cuts_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(article_job.daily_top_articles_flat(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") == 2


def test_counts_aggregate_partially_before_shuffling(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(article_job.daily_article_counts(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning")


def test_no_job_pairs_rows_without_keys(spark):
    from newsbeat.plans import coverage, entities, feed_quality, graphs, loading, sketches
    tables = data_dir("sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for module, names in [
            (trends, ["topic_day_over_day", "topic_rolling_7day", "emerging_top_topics",
                      "topic_share_of_day", "daily_distinct_topics", "topic_burst_scores"]),
            (coverage, ["country_top_topics", "topic_source_diversity", "source_topic_bias"]),
            (entities, ["daily_top_countries"]),
            (feed_quality, ["repeated_record_ids", "repeated_lines", "unknown_sources"]),
            (loading, ["validate_feed_files", "feed_glob_record_counts", "file_load_status",
                       "upsert_feed_records", "incremental_article_counts"]),
            (sketches, ["approx_topic_count_percentiles", "approx_topic_source_reach"]),
            (graphs, ["topic_cooccurrence", "topic_cooccurrence_lift"]),
        ]:
            for name in names:
                plan = _plan(getattr(module, name)(spark, tables))
                assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_the_feed_is_parsed_once(spark):
    from newsbeat.plans import loading
    tables = data_dir("sf0.01")
    for df in (trends.topic_share_of_day(spark, tables), trends.daily_distinct_topics(spark, tables),
               loading.incremental_article_counts(spark, tables)):
        assert _plan(df).count("line:string") <= 1


def test_a_large_load_log_does_not_shuffle_whole_lines(spark):
    from newsbeat.plans import loading
    keep = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(loading.incremental_article_counts(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", keep)
    join = plan.index("LeftAnti")
    shuffle = plan.index("Exchange hashpartitioning(file_path", join)
    assert shuffle < plan.index("split(line", join)
