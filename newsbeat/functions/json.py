"""Compact JSON text for report elements."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def topic_count_json(topic: Column, count: Column) -> Column:
    """`{"topic":T,"count":N}` with keys in that order and standard JSON escaping."""
    return F.to_json(F.struct(topic.alias("topic"), count.alias("count")))
