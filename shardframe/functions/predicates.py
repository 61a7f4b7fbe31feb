"""Search predicates: case-insensitive unanchored regex and array containment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_ignoring_case(value: str | Column, pattern: str) -> Column:
    """``value`` contains a match of the regular expression ``pattern``, any case.

    The pattern is used as given (special characters keep their meaning) and is not
    anchored. Case folding is Unicode-aware; a null value never matches.
    """
    return F.coalesce(_col(value).rlike("(?iu)" + pattern), F.lit(False))


def contains_all(values: str | Column, wanted: Sequence[str]) -> Column:
    """The array holds every wanted element exactly; false for an empty wanted list or null array."""
    items = list(wanted)
    if not items:
        return F.lit(False)
    arr = _col(values)
    return F.coalesce(reduce(lambda acc, w: acc & F.array_contains(arr, F.lit(w)), items, F.lit(True)), F.lit(False))
