"""Writers: tables, text lines and the project's text formats."""

from shardframe.sinks.writers import (
    query_match_lines,
    trailing_comma_lines,
    write_lines,
    write_table,
)

__all__ = ["query_match_lines", "trailing_comma_lines", "write_lines", "write_table"]
