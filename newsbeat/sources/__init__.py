"""Readers: the feed table (one row per file line) and raw feed files on disk."""

from newsbeat.sources.feed_table import (feed_files, feed_lines, load_log, news_sources,
                                         select_files)
from newsbeat.sources.feed_files import read_feed_text, read_typed_feed_files

__all__ = ["feed_files", "feed_lines", "load_log", "news_sources", "select_files",
           "read_feed_text", "read_typed_feed_files"]
