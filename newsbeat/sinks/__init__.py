"""Writers for reports and tables."""

from newsbeat.sinks.reports import write_json_lines, write_single_text_file

__all__ = ["write_json_lines", "write_single_text_file"]
