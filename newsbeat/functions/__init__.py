"""Column-level building blocks. Every function maps Columns to a Column of Spark built-ins."""

from newsbeat.functions.fields import csv_fields, field, split_fields
from newsbeat.functions.names import (entry_name, mention_names, record_names, split_entries,
                                      split_values)
from newsbeat.functions.paths import batch_time_of_path, last_segment, matches_glob
from newsbeat.functions.stamps import stamp_day, stamp_time
from newsbeat.functions.json import topic_count_json

__all__ = [
    "csv_fields", "field", "split_fields", "entry_name", "mention_names", "record_names",
    "split_entries", "split_values", "batch_time_of_path", "last_segment", "matches_glob",
    "stamp_day", "stamp_time", "topic_count_json",
]
