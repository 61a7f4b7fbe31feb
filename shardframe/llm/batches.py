"""Helpers for Arrow batches inside tasks, and for tables that a job keeps for itself."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.llm.words import text_bytes
from shardframe.session import delete_own_path, new_run_dir

#: Text bytes that are worked on at once; only a single longer text takes more.
SLICE_BYTES = 4 << 20
#: Counters in one row of a hashed count table.
_ROW = 1 << 14
#: Folders of the tables that were stored inside :func:`temporary_tables`.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that each part holds about ``limit`` bytes of text."""
    for batch in batches:
        first = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(first, first[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def lists(values: np.ndarray, lengths: Iterable[int], kind: pa.DataType | None = None) -> pa.Array:
    """One Arrow list per length, cut from ``values`` in order."""
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(lengths, np.int64))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint directory and read back.

    Later steps then read files that every executor can reach, however often they are retried.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, name)
    if (made := _made.get()) is not None:
        made.append(folder)
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end what :func:`stored` wrote inside. Results that read it must be written elsewhere by then."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for folder in made:
            delete_own_path(spark, f"{folder}/rows", folder)


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names`` for columns of a job's own, longer by underscores where ``df`` has such a column."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with other names for columns that are called like a job's own, and what names them back."""
    taken = [c for c in df.columns if c.lower() in names]
    others = dict(zip(taken, unused(df, *(f"{c}_" for c in taken)), strict=True))
    return df.withColumnsRenamed(others), lambda result: result.withColumnsRenamed({new: old for old, new in others.items()})


def paired_parts(members: DataFrame, key: str, limit: int) -> DataFrame:
    """``members`` (hub, size and others) with low and high, so that any two rows of a hub meet in
    one group of (hub, low, high).

    A hub whose sizes sum up to more than ``limit`` is cut into parts by the hash of ``key``, and
    every pair of parts is a group. Smaller hubs are one group. Hubs with one row are left out.
    """
    totals = members.groupBy("hub").agg(F.sum("size").alias("_total"), F.count("*").alias("_rows")).filter("_rows > 1")
    cut = members.join(totals, "hub").withColumn("_parts", F.ceil(F.col("_total") / limit)).withColumn("_own", F.pmod(F.xxhash64(key), F.col("_parts")))
    each = cut.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    return each.withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other")).drop("_total", "_rows", "_parts", "_own", "_other")


def cells_held(cells: DataFrame, bits: int) -> np.ndarray:
    """Which of 2^bits cells the first column of ``cells`` names, 32 to a number; the size doesn't depend on the data."""
    words = cells.select(F.col(cells.columns[0]).alias("c")).groupBy(F.shiftright("c", 5).alias("w")).agg(F.bit_or(F.expr("shiftleft(1L, cast(c & 31 as int))")).alias("set"))
    table = np.zeros(1 << (bits - 5), np.int64)
    for w, bits_set in words.collect():
        table[w] = bits_set
    return table


class IdFilter:
    """Which ids a column may hold: never wrong about a held one, and of a fixed size."""

    def __init__(self, ids: DataFrame, bits: int = 22) -> None:
        self.cells = F.lit(1 << bits)
        table = cells_held(ids.select(self.cell(ids.columns[0])), bits)
        self.sent = ids.sparkSession.sparkContext.broadcast(table)

    def cell(self, column: str) -> Column:
        """What :func:`held` looks up, computed by Spark beside the id."""
        return F.pmod(F.xxhash64(column), self.cells)


def held(table: np.ndarray, cells: pa.Array) -> pa.Array:
    """A mask of the rows whose id may be in the filter's table."""
    c = cells.to_numpy()
    return pa.array((table[c >> 5] >> (c & 31)) & 1 == 1)


def hashed_counts(texts: DataFrame, items: Callable[[pa.Array], np.ndarray], bits: int) -> np.ndarray:
    """How often the hashes that ``items`` finds in the first column fall into each of 2^bits cells.

    Every row is counted. The table has a fixed size, so it may be collected and sent to all
    executors. A cell holds the sum over all hashes that share it.
    """
    column, size = texts.columns[0], 1 << bits
    row = min(size, _ROW)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.int64)
        for part in slices(batches, column):
            table += np.bincount((items(part.column(column)) & np.uint64(size - 1)).astype(np.int64), minlength=size)
        yield from packed({i: x.astype(np.uint32) for i, x in enumerate(table.reshape(-1, row)) if x.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(x, np.uint32).astype(np.int64)
        yield from packed(sums)

    def packed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for i, x in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([x.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    total = np.zeros((size // row, row), np.int64)
    for part, counts in texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toLocalIterator():
        total[part] = np.frombuffer(counts, np.int64)
    return total.reshape(-1)
