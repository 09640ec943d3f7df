"""Generators: from records to one row per name mention or per distinct name of a record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from newsbeat.functions.names import mention_names, record_names


def explode_mentions(records: DataFrame, names: Column, keep: list[str],
                     with_position: bool = False) -> DataFrame:
    """One row per entry of a packed name list, repeats and empty names kept.

    A null list gives no rows. With `with_position`, the 0-based entry position is kept as `pos`.
    """
    cols = [F.col(c) for c in keep]
    if with_position:
        return records.select(*cols, F.posexplode(mention_names(names)).alias("pos", "topic"))
    return records.select(*cols, F.explode(mention_names(names)).alias("topic"))


def explode_record_topics(records: DataFrame, names: Column, keep: list[str],
                          drop_empty: bool = True) -> DataFrame:
    """One row per distinct name of each record (the unit of record counts).

    Repeats inside a record collapse before the explode, so no shuffle is needed for them.
    """
    return records.select(*[F.col(c) for c in keep], F.explode(record_names(names, drop_empty)).alias("topic"))
