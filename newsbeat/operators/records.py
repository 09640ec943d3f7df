"""From feed lines to records.

Two readings of a line exist, matching the two classic jobs over the feed:

* the *plain* reading (`split_lines`, `article_records`) splits on every tab, keeps trailing
  empty fields and treats quotes as text; a record needs at least 24 fields;
* the *CSV* reading (`typed_records`) parses the line with Spark's CSV parser (tab separator,
  '"' quote), where an unclosed quote swallows the later fields and missing fields are null.

Either way a record only counts when its stamp (field 1) is an exact `yyyyMMddHHmmss`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from newsbeat import schema as S
from newsbeat.functions.fields import csv_fields, field, split_fields
from newsbeat.functions.stamps import stamp_day, stamp_time


def parse_once(lines: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add the column `name` = `parsed`, evaluated exactly once per line.

    Catalyst pushes filters below projections by copying the projected expression into the
    filter, so a filter on a parsed field would parse the line again for every reference. A
    one-element explode is a boundary filters cannot cross: the line is parsed once, and filters
    on the parsed value run on the parsed value.
    """
    return lines.select(*lines.columns, F.explode(F.array(parsed)).alias(name))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add `fields` (all tab-separated fields) and `n_fields` to every line."""
    return (parse_once(lines, split_fields(F.col("line")), "fields")
            .withColumn("n_fields", F.size("fields")))


def raw_record_fields(lines: DataFrame) -> DataFrame:
    """The stamp and name-list fields picked by position, one row per line, text unchanged."""
    fields = split_lines(lines)
    return fields.select(
        "file_path", "line_no", "n_fields",
        field(F.col("fields"), S.STAMP).alias("stamp"),
        field(F.col("fields"), S.ALL_NAMES).alias("all_names"),
        (F.col("n_fields") >= S.MIN_RECORD_FIELDS).alias("enough"))


def with_valid_day(records: DataFrame, day: str, stamp: str, strict: bool) -> DataFrame:
    """The records that have a day; with `strict`, a record without one fails the job instead."""
    if not strict:
        return records.where(F.col(day).isNotNull())
    message = F.concat(F.lit("No valid day in stamp: "), F.coalesce(stamp, F.lit("(none)")))
    return records.withColumn(day, F.coalesce(F.col(day), F.raise_error(message)))


def article_records(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Usable records under the plain reading: at least 24 fields and an exact stamp.

    Columns: file_path, line_no, fields, n_fields, stamp, event_time, date. Further fields are
    picked from `fields` by the caller with `field(...)`; unused ones are never materialised.
    """
    recs = (split_lines(lines)
            .where(F.col("n_fields") >= S.MIN_RECORD_FIELDS)
            .withColumn("stamp", field(F.col("fields"), S.STAMP))
            .withColumn("event_time", stamp_time(F.col("stamp")))
            .withColumn("date", stamp_day(F.col("stamp"))))
    return with_valid_day(recs, "date", "stamp", strict)


def typed_records(lines: DataFrame, quote: str = '"') -> DataFrame:
    """Lines under the CSV reading: one row per non-empty line, all 27 fields as text.

    Adds `day` (the date of an exact stamp, else null) and `collection_id` (field 2 as an
    integer, else null).
    """
    parsed = parse_once(lines.where(F.col("line") != "").select("file_path", "line_no", "line"),
                        csv_fields(F.col("line"), quote), "r")
    return parsed.select(
        "file_path", "line_no", "r.*",
        stamp_day(F.col("r.DATE")).alias("day"),
        integer_or_null(F.col("r.SourceCollectionIdentifier")).alias("collection_id"))


def integer_or_null(text: Column) -> Column:
    """Text as a 32-bit integer when it is one (optional sign, digits), else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
