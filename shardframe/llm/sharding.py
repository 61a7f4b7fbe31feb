"""Sharding by jump consistent hashing.

The shard of a key depends on the key and the number of shards alone. When a shard is added,
a key either stays or moves into the new shard, and about 1 / (n + 1) of all keys move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardframe.llm.batches import unused

#: Rows that are numbered in one sorted group.
GROUP_ROWS = 20_000


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each unsigned 64-bit key."""
    key, shard = keys.astype(np.uint64), np.full(len(keys), -1, np.int64)
    to = np.zeros(len(keys), np.int64)
    while (moving := to < shards).any():
        shard = np.where(moving, to, shard)
        key = key * np.uint64(2862933555777941757) + np.uint64(1)
        to = np.where(moving, ((shard + 1) * (2.0**31 / ((key >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64), to)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type. A null key has a fixed shard too."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy().view(np.uint64), shards))

    return find(F.xxhash64(key))


def numbered(df: DataFrame, group: str, order: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    A group of any size is cut into hashed parts of about ``GROUP_ROWS``, each part is sorted by
    itself, and the counts of the parts before it are added. Rows that agree in ``order`` may
    swap their numbers.
    """
    parts = max(1, -(-df.select(group).count() // GROUP_ROWS))
    part, n, first, row = unused(df, "_part", "_n", "_before", "_row")
    cut = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = cut.groupBy(group, part).agg(F.count("*").alias(n))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, part, F.coalesce(F.sum(n).over(before), F.lit(0)).alias(first))
    within = Window.partitionBy(group, part).orderBy(*order)
    return (
        cut.withColumn(row, F.row_number().over(within) - 1)
        .join(starts, [group, part])
        .withColumn(name, F.col(first) + F.col(row))
        .drop(part, row, first)
    )


def sharded(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with its ``shard``, its place ``slot`` in the shard, and ``grown_shard``, where the
    row would be with one more shard. Columns of these names are replaced.

    Rows with equal keys, null keys among them, share a shard. An empty table stays empty.
    """
    placed = df.drop("shard", "grown_shard", "slot")
    rest = [c for c, kind in placed.dtypes if c != key and not kind.startswith(("map", "variant"))]
    return numbered(placed.withColumn("shard", shard_of(F.col(key), shards)).withColumn("grown_shard", shard_of(F.col(key), shards + 1)), "shard", [key, *rest])
