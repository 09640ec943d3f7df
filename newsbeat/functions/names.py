"""Packed value lists: `name,offset;name,offset` and `value;value`.

A name is the text of an entry before its first comma (the whole entry if it has none). Names
compare exactly: case, spaces and Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def split_entries(packed: Column, sep: str = ";") -> Column:
    """Entries of a packed list, keeping empty entries, including one after a trailing separator.

    A null list gives null (no entries); an empty list gives one empty entry.
    """
    return F.split(packed, sep, -1)


def entry_name(entry: Column) -> Column:
    """The name of one entry: its text before the first comma."""
    return F.substring_index(entry, ",", 1)


def mention_names(packed: Column) -> Column:
    """The name of every entry, in order, repeats and empty names kept."""
    return F.transform(split_entries(packed), entry_name)


def record_names(packed: Column, drop_empty: bool = True) -> Column:
    """The distinct names of one record, in first-seen order; the empty name only on request."""
    names = mention_names(packed)
    return F.array_distinct(F.filter(names, lambda n: n != "") if drop_empty else names)


def split_values(packed: Column, sep: str = ";") -> Column:
    """Distinct non-empty values of a plain `value;value` list."""
    return F.array_distinct(F.filter(F.split(packed, sep, -1), lambda v: v != ""))
