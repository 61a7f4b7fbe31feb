"""Column expressions used by the jobs: fragment and bucket numbers, distances,
predicates, field parsing and text formats. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from shardframe.functions.geo import haversine_miles, latitude_band
from shardframe.functions.partition import (
    equal_width_bucket,
    range_fragment,
    range_fragment_bounds,
    range_fragment_of_value,
)
from shardframe.functions.predicates import contains_all, matches_ignoring_case
from shardframe.functions.text import (
    python_float_text,
    python_str_literal,
    trailing_comma_line,
)

__all__ = [
    "contains_all",
    "equal_width_bucket",
    "haversine_miles",
    "latitude_band",
    "matches_ignoring_case",
    "python_float_text",
    "python_str_literal",
    "range_fragment",
    "range_fragment_bounds",
    "range_fragment_of_value",
    "trailing_comma_line",
]
