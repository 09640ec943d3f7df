"""Splitting a feed line into its fields.

Two readings exist. The plain reading splits on every tab and treats quotes as ordinary text.
The CSV reading uses Spark's CSV parser with a tab separator and '"' as quote: a field opening
with '"' runs to the closing quote, and an unclosed quote swallows the rest of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from newsbeat.schema import FEED_FIELDS

# DDL of the 27 fields as text, the shape the CSV reading produces.
FEED_TEXT_DDL = ", ".join(f"{name} STRING" for name in FEED_FIELDS)


# A quoted field ends at a quote before a tab or the line's end; backslashes are ordinary text.
CSV_OPTIONS = {"sep": "\t", "mode": "PERMISSIVE", "escape": "\0",
               "unescapedQuoteHandling": "STOP_AT_CLOSING_QUOTE"}


def split_fields(line: Column) -> Column:
    """All tab-separated fields of a line, trailing empty fields kept (an empty line has one)."""
    return F.split(line, "\t", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, or null when the line is shorter."""
    return F.get(fields, position)


def csv_fields(line: Column, quote: str = '"') -> Column:
    """The line parsed as one tab-separated CSV record into a struct of the 27 text fields.

    Missing and empty fields are null; fields past the 27th are ignored. `quote=''` reads quotes as
    ordinary text.
    """
    return F.from_csv(line, F.lit(FEED_TEXT_DDL), {**CSV_OPTIONS, "quote": quote})
