"""Counting rows per key, with the partial (map-side) aggregation Spark plans for `count`."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def count_by(rows: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """One row per key with the number of input rows holding it.

    Each task first counts its own rows per key, so a hot key ships one partial count per task
    through the shuffle, not its raw rows.
    """
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
