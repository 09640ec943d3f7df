"""Feed file paths: `<collector>/<yyyyMMddHHmmss>[.translation].gkg.csv`."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

from newsbeat.functions.stamps import stamp_day, stamp_time

# The two feed path patterns: English quarter/three-quarter-hour files, and all feed files.
MENTION_FILES = "*500.gkg.csv"
ARTICLE_FILES = "*.gkg.csv"


def last_segment(path: Column) -> Column:
    """The file name: the text after the last '/'."""
    return F.substring_index(path, "/", -1)


def matches_glob(path: Column, pattern: str) -> Column:
    """Whether the file name matches a glob, case-sensitively ('*' any text, '?' one character).

    A pattern of one leading '*' and a literal tail becomes a suffix test, which the Parquet
    reader can push down; other patterns become an anchored regular expression.
    """
    tail = pattern[1:]
    if pattern.startswith("*") and not any(ch in tail for ch in "*?[/"):
        return path.endswith(tail)
    regex = "".join(".*" if ch == "*" else "." if ch == "?" else re.escape(ch) for ch in pattern)
    return last_segment(path).rlike(f"^{regex}$")


def batch_time_of_path(path: Column) -> Column:
    """The batch instant named by the 14-digit stamp that starts the file name (UTC)."""
    return stamp_time(F.substring(last_segment(path), 1, 14))


def batch_day_of_path(path: Column) -> Column:
    """The calendar day of the batch stamp that starts the file name."""
    return stamp_day(F.substring(last_segment(path), 1, 14))
