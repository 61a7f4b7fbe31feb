"""Readers and parsers: raw rating, movie and mixed-relation lines, and business JSON.

Every parser works on a DataFrame of lines (or payloads), so it runs the same on a
table of lines, a text file read with :func:`read_lines`, or a stream. Each one also
has a quarantine listing with the first reason a line is rejected.
"""
from shardframe.sources.lines import read_lines
from shardframe.sources.ratings import (
    classify_rating_lines,
    load_ratings,
    parse_rating_lines,
    rating_line_quarantine,
)
from shardframe.sources.tagged import classify_tagged_lines, parse_tagged_lines, tagged_line_quarantine

__all__ = [
    "classify_rating_lines",
    "classify_tagged_lines",
    "load_ratings",
    "parse_rating_lines",
    "parse_tagged_lines",
    "read_lines",
]
