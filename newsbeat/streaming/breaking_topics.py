"""Alerts while the feed streams in: names that were silent and are now taken up by several sources."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newsbeat import schema as S
from newsbeat.functions.fields import field
from newsbeat.functions.paths import batch_time_of_path
from newsbeat.plans.article_job import feed_records, topics_of_records
from newsbeat.streaming.feed_stream import feed_stream

SOURCES = 5
SILENCE_HOURS = 24
NAME_GROUPS = 512


def breaking_topics(rows: DataFrame, n_sources: int = SOURCES, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """One row for each story that `n_sources` sources have taken up: topic, start_at, alert_at, n_records.

    `rows` is a stream of (topic, source_name, batch_at), one for each record and name. Batches arrive in
    order of their time, and all rows of one time arrive together. A story starts with the first batch
    holding a name, and anew after more than `silence_hours` without it. The state of a name holds fewer
    than `n_sources` sources, and is removed once the name has been silent for that long.
    """
    silence = silence_hours * 3600

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stories = json.loads(state.get[0]) if state.exists else {}
        batches: dict[tuple, list] = {}
        for frame in frames if not state.hasTimedOut else ():
            for at, topic, source in zip(frame["at"].tolist(), frame["topic"].tolist(), frame["source_name"].tolist()):
                batch = batches.setdefault((at, topic), [0, set()])
                batch[0] += 1
                if len(batch[1]) < n_sources:  # so many are enough to break any story
                    batch[1].add(source)
        alerts = []
        for at, topic in sorted(batches):
            start, last, count, known, broke = stories.get(topic, (None, None, 0, [], False))
            if last is None or at - last > silence:
                start, count, known, broke = at, 0, [], False
            last = at if last is None else max(last, at)
            if not broke:
                n_records, sources = batches[at, topic]
                count += n_records
                known = sorted({*known, *sources})
                if len(known) >= n_sources:
                    broke, known = True, []
                    alerts.append((topic, start, at, count))
            stories[topic] = (start, last, count, known, broke)
        forgotten = lambda last: (last + silence + 1) * 1000
        stories = {topic: story for topic, story in stories.items() if forgotten(story[1]) > state.getCurrentWatermarkMs()}
        if stories:
            state.update((json.dumps(stories),))
            state.setTimeoutTimestamp(forgotten(min(story[1] for story in stories.values())))
        elif state.exists:
            state.remove()
        if alerts:
            yield pd.DataFrame(alerts, columns=["topic", "start", "alert", "n_records"])

    # Names are forgotten a whole silence later than needed, so that a batch that comes late still counts.
    timed = rows.withWatermark("batch_at", f"{silence_hours} hours").withColumn("at", F.unix_seconds("batch_at"))
    # Each call of `follow` costs far more than a name's few rows, so names are followed in groups.
    grouped = timed.withColumn("names", F.pmod(F.xxhash64("topic"), F.lit(NAME_GROUPS))).groupBy("names")
    alerts = grouped.applyInPandasWithState(
        follow, "topic string, start long, alert long, n_records long", "stories string", "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.select("topic", F.timestamp_seconds("start").alias("start_at"), F.timestamp_seconds("alert").alias("alert_at"), "n_records")


def start_breaking_topics(spark: SparkSession, source_dir: str, checkpoint: str, out_path: str, files_per_trigger: int = 1,
                          once: bool = False) -> StreamingQuery:
    """Append an alert to the table at `out_path` in the micro-batch in which a story breaks.

    Each Parquet file in `source_dir` holds all feed lines of one or more batch times. State and progress are
    stored in `checkpoint` and the table's log, so that a restarted query neither loses nor repeats an
    alert.
    """
    records = feed_records(feed_stream(spark, source_dir, files_per_trigger)).withColumn("batch_at", batch_time_of_path(F.col("file_path")))
    records = records.where(F.col("batch_at").isNotNull()).withColumn("source_name", field(F.col("fields"), S.SOURCE))
    alerts = breaking_topics(topics_of_records(records, ["source_name", "batch_at"]))
    writer = alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).queryName("breaking_topics")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.format("parquet").start(out_path)
