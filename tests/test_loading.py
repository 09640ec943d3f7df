"""Loading steps are idempotent and restartable."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from newsbeat.plans import loading
from newsbeat.sources.feed_table import feed_lines
from tests.conftest import assert_same_rows, data_dir
from tests.feedrows import line, write_tables


def test_ingest_rerun_replaces_instead_of_duplicating(spark, scratch):
    tables = data_dir("sf0.01")
    lines = feed_lines(spark, tables)
    files = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    first = lines.where(F.col("file_path").isin(files[: len(files) // 2]))
    rec, quar = f"{scratch}/records", f"{scratch}/quarantine"
    loading.run_ingest(spark, first, rec, quar)
    loading.run_ingest(spark, lines, rec, quar)
    loading.run_ingest(spark, first, rec, quar)
    want = loading.ingest_feed_records(spark, tables)
    got = spark.read.parquet(rec).select(*want.columns)
    assert_same_rows(got.collect(), want.collect())
    rejected = spark.read.parquet(quar)
    assert rejected.count() > 0
    assert rejected.join(spark.read.parquet(rec), ["file_path", "line_no"]).isEmpty()


def test_upsert_batch_by_batch_equals_one_merge_and_reruns_change_nothing(spark, scratch):
    tables = data_dir("sf0.01")
    lines = feed_lines(spark, tables)
    batches = sorted({r.b for r in lines.select(
        F.substring(F.substring_index("file_path", "/", -1), 1, 14).alias("b")).collect()})
    dpath, rpath = f"{scratch}/deliveries", f"{scratch}/records"
    step = max(1, len(batches) // 4)
    for i in range(0, len(batches), step):
        chunk = batches[i:i + step]
        batch = lines.where(F.substring(F.substring_index("file_path", "/", -1), 1, 14)
                            .isin(chunk))
        loading.run_upsert(spark, batch, dpath, rpath)
        if i == 0:
            loading.run_upsert(spark, batch, dpath, rpath)
    want = loading.upsert_feed_records(spark, tables)
    got = spark.read.parquet(rpath).select(*want.columns)
    assert_same_rows(got.collect(), want.collect())


def test_upsert_reads_and_rewrites_only_the_days_of_the_batch(spark, scratch):
    # Made-up files of two days; the second batch brings a record of the first day again.
    first = {"n0/20150218000000.gkg.csv": [line("20150218000000-1", "20150218000000", "A,1"), line("odd id", "20150218000000", "A,1")]}
    second = {"n0/20150219000000.gkg.csv": [line("20150219000000-1", "20150219000000", "B,1")]}
    third = {"n0/20150219001500.gkg.csv": [line("20150219000000-1", "20150219000000", "C,1")]}
    deliveries, records = f"{scratch}/deliveries", f"{scratch}/records"
    written = {}
    for n, files in enumerate((first, second, third)):
        tables = write_tables(f"{scratch}/tables-{n}", files)
        loading.run_upsert(spark, feed_lines(spark, tables), deliveries, records)
        written[n] = {path.parent.name: path.name for path in Path(records).glob("*/part-*.parquet")}
    old = {"record_group=20150218", *(g for g in written[0] if "other" in g)}
    assert len(old) == 2 and all(written[0][g] == written[2][g] for g in old)
    assert written[1]["record_group=20150219"] != written[2]["record_group=20150219"]
    found = {r.record_id: (r.all_names, r.n_deliveries) for r in spark.read.parquet(records).collect()}
    assert found == {"20150218000000-1": ("A,1", 1), "odd id": ("A,1", 1), "20150219000000-1": ("C,1", 2)}
    plan = loading.grouped_records(spark, deliveries, ["20150219"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(record_group" in plan


def test_incremental_counts_restart_processes_each_file_once(spark, scratch):
    tables = data_dir("sf0.01")
    counts, log = f"{scratch}/counts", f"{scratch}/log"
    first = loading.run_incremental_counts(spark, tables, counts, log, run_id=100)
    assert first > 0
    assert loading.run_incremental_counts(spark, tables, counts, log, run_id=101) == 0
    stored = loading.stored_daily_counts(spark, counts)
    assert_same_rows(stored.collect(), loading.incremental_article_counts(spark, tables).collect())
    # Counts over finished files plus the stored counts give the counts over all files.
    from newsbeat.plans.article_job import article_counts
    from newsbeat.sources.feed_table import load_log
    finished = feed_lines(spark, tables).join(loading.finished_files(load_log(spark, tables)),
                                              "file_path", "left_semi")
    total = (article_counts(finished).unionByName(stored)
             .groupBy("date", "topic").agg(F.sum("count").alias("count")))
    assert_same_rows(total.collect(), article_counts(feed_lines(spark, tables)).collect())
