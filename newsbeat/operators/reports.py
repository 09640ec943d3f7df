"""Nesting each group's ranked rows into one report row, and rendering reports as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newsbeat.functions.json import topic_count_json


def nest_topic_counts(rows: DataFrame, groups: list[str], name_col: str = "topic",
                      count_col: str = "count") -> DataFrame:
    """One row per group with `result` = array<struct<topic, count>> ordered by count descending,
    then topic ascending. Meant for rows already cut to a top k."""
    keyed = F.struct((-F.col(count_col)).alias("k"), F.col(name_col).alias("t"),
                     F.struct(F.col(name_col).alias("topic"),
                              F.col(count_col).cast("long").alias("count")).alias("v"))
    return (rows.groupBy(*groups)
            .agg(F.array_sort(F.collect_list(keyed)).alias("_sorted"))
            .select(*groups, F.transform("_sorted", lambda x: x["v"]).alias("result")))


def nest_topic_json(rows: DataFrame, groups: list[str], name_col: str = "topic",
                    count_col: str = "count") -> DataFrame:
    """One row per group with `result` = array of `{"topic":T,"count":N}` JSON strings ordered by
    count descending, then topic ascending."""
    keyed = F.struct((-F.col(count_col)).alias("k"), F.col(name_col).alias("t"),
                     topic_count_json(F.col(name_col), F.col(count_col).cast("long")).alias("v"))
    return (rows.groupBy(*groups)
            .agg(F.array_sort(F.collect_list(keyed)).alias("_sorted"))
            .select(*groups, F.transform("_sorted", lambda x: x["v"]).alias("result")))


def with_row_json(report: DataFrame, date_col: str = "date") -> DataFrame:
    """Add `json`: the row `{"date":D,"result":[...]}` as compact JSON text."""
    return report.withColumn("json", F.to_json(F.struct(F.col(date_col).alias("date"),
                                                        F.col("result").alias("result"))))


def json_array_text(report: DataFrame, order_col: str = "date",
                    json_col: str = "json") -> DataFrame:
    """One row, `report`: '[' + the rows' JSON joined by ',' in `order_col` order + ']'.

    A report holds one small object per day, so the single text grows with the number of days,
    not with the feed. No rows give '[]'.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"),
                                                 F.col(json_col).alias("j"))))
    return report.agg(F.concat(F.lit("["), F.array_join(F.transform(items, lambda x: x["j"]), ","),
                               F.lit("]")).alias("report"))
