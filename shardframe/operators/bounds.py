"""Key bounds, equal-width buckets cut from the data, and quantile cut points.

Bounds are one-row aggregations (partial on every task, merged once). The two
scalars are then used as literals, so bucket numbers fold into a plain projection
with no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.functions.partition import check_fragment_count, equal_width_bucket


def key_bounds(df: DataFrame, key: str) -> DataFrame:
    """``(min_value, max_value)`` of a column over non-null rows; NaN counts as the largest value."""
    return df.agg(F.min(key).alias("min_value"), F.max(key).alias("max_value"))


def combined_key_bounds(inputs: Sequence[tuple[DataFrame, str]], out_type: str | None = None) -> DataFrame:
    """``(min_key, max_key)`` over the key columns of several inputs taken together."""
    parts = [df.agg(F.min(k).alias("lo"), F.max(k).alias("hi")) for df, k in inputs]
    both = reduce(DataFrame.unionByName, parts).agg(F.min("lo").alias("min_key"), F.max("hi").alias("max_key"))
    if out_type:
        both = both.select(F.col("min_key").cast(out_type), F.col("max_key").cast(out_type))
    return both


def numeric_bounds(df: DataFrame, key: str) -> tuple[float | None, float | None]:
    """Smallest and largest key that is neither null nor NaN, as Python floats."""
    x = F.col(key)
    keyed = F.when(~F.isnan(x), x)
    row = df.agg(F.min(keyed).alias("lo"), F.max(keyed).alias("hi")).first()
    return row["lo"], row["hi"]


def assign_equal_width(df: DataFrame, key: str, buckets: int = 5, column: str = "bucket") -> DataFrame:
    """Add the left-closed equal-width bucket of ``key`` over the data's own ``[min, max]``."""
    check_fragment_count(buckets)
    lo, hi = numeric_bounds(df, key)
    return df.withColumn(column, equal_width_bucket(key, lo, hi, buckets))


def equal_width_counts(df: DataFrame, key: str, buckets: int = 5) -> DataFrame:
    """``(bucket, rows)`` for buckets 0 to b-1, empty ones with 0, plus a null bucket for unkeyed rows."""
    assigned = assign_equal_width(df.select(key), key, buckets).select("bucket", F.lit(1).alias("rows"))
    # Every bucket gets a row of its own that counts nothing, so one scan and one grouping are enough.
    every = df.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("rows"))
    return assigned.unionByName(every).groupBy("bucket").agg(F.sum("rows").alias("rows"))


def quantile_cuts(df: DataFrame, key: str, fragments: int = 5, accuracy: int = 10000) -> DataFrame:
    """``(cut, <key>_cut)`` for cuts 1 to fragments-1 splitting rows into nearly equal ranges.

    Uses Spark's approximate percentile (a mergeable quantile summary per task); with
    ``accuracy`` A the rank error is at most ``rows / A``. Every cut is a value that
    occurs in the data, and cuts never decrease.
    """
    check_fragment_count(fragments)
    probs = [c / fragments for c in range(1, fragments)]
    cuts = df.agg(F.percentile_approx(key, probs, accuracy).alias("_cuts"))
    return cuts.select(F.posexplode("_cuts").alias("_i", f"{key}_cut")).select(
        (F.col("_i") + 1).cast("int").alias("cut"), F.col(f"{key}_cut")
    )
