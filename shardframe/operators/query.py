"""Range and point queries over layouts, naming the fragment each match was found in.

Each layout is scanned on its own and the results are concatenated, so a row stored
in two layouts is returned once per layout. On a range layout the key bounds become
a filter on ``part`` and only the fragments that can match are read; the key filter
itself reaches the Parquet reader as a pushed-down predicate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.operators.layout import PART, Layout

QUERY_COLUMNS = ("userid", "movieid", "rating")


def _key(layout: Layout, key: str | None) -> str:
    k = key or layout.key
    if k is None:
        raise ValueError(f"the layout at {layout.root} has no key; name one")
    return k


def range_query(
    layouts: Sequence[Layout],
    lo: float,
    hi: float,
    key: str | None = "rating",
    columns: Sequence[str] = QUERY_COLUMNS,
) -> DataFrame:
    """Rows with ``lo <= key <= hi`` from every layout as ``(fragment, *columns)``, duplicates kept.

    Null and NaN keys never match; ``lo > hi`` gives no rows.
    """
    parts = []
    for layout in layouts:
        k = _key(layout, key)
        cond = F.col(k).between(F.lit(lo), F.lit(hi)) & ~F.isnan(F.col(k))
        # Fragments say nothing about columns other than the layout's own key.
        fragments = layout.key_filter(lo, hi) if k == layout.key else F.lit(True)
        parts.append(
            layout.scan().where(fragments).where(cond).select(
                layout.label().alias("fragment"), *columns
            )
        )
    return reduce(DataFrame.unionByName, parts)


def point_query(
    layouts: Sequence[Layout], value: float, key: str | None = "rating", columns: Sequence[str] = QUERY_COLUMNS
) -> DataFrame:
    """Rows whose key equals ``value`` exactly, from every layout; reads one range fragment."""
    return range_query(layouts, value, value, key, columns)


def point_query_sweep(
    layouts: Sequence[Layout], values: Sequence[float], key: str | None = "rating", columns: Sequence[str] = QUERY_COLUMNS
) -> DataFrame:
    """Many point queries in one scan per layout: ``(value, fragment, *columns)``.

    A row matches the value equal to its key, so the value column is the key itself;
    each value's rows equal the single point query for it. Where the key is the layout's own,
    only fragments that can hold one of the values are read.
    """
    wanted = sorted({float(v) for v in values if not math.isnan(v)})
    parts = []
    for layout in layouts:
        k = _key(layout, key)
        parts.append(
            layout.scan()
            .where(layout.values_filter(wanted) if k == layout.key else F.lit(True))
            .where(F.col(k).isin(*wanted))
            .select(F.col(k).cast("double").alias("value"), layout.label().alias("fragment"), *columns)
        )
    return reduce(DataFrame.unionByName, parts)


def fragments_read(layout: Layout, lo: float, hi: float) -> DataFrame:
    """How many fragments a query between two key bounds has to read, out of all: (fragments_read, fragments)."""
    needed = layout.scan().where(layout.key_filter(lo, hi)).agg(F.count_distinct(PART).alias("fragments_read"))
    return needed.withColumn("fragments", F.lit(layout.n).cast("bigint"))
