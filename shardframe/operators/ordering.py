"""Exact row positions in a defined order, without funnelling rows through one task.

A global ``row_number()`` runs in a single task. Instead, rows are sorted by a range
shuffle and written as Parquet: file names follow the sort's partition order and
rows inside a file keep their order. Reading the files back, each row's position is
the number of rows in earlier files plus its ``row_index`` inside its file. The only
table that travels to every task is one row per file.

A hash of the whole row breaks ties in the sort, so that a hot key value (one rating held
by a third of the rows) is split over many sort partitions instead of landing in one, and
a task that runs again gives the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_TIE = "_order_tie"


def write_in_order(df: DataFrame, order_by: Sequence[Column | str], path: str) -> None:
    """Write ``df`` sorted by ``order_by`` so that reading its files in name order gives that order.

    Rows equal on every sort column are interchangeable; they are spread over sort
    partitions by a tie-breaker so that no partition holds an unbounded run of equal keys.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    (
        df.withColumn(_TIE, F.xxhash64(*df.columns))
        .orderBy(*cols, F.col(_TIE))
        .drop(_TIE)
        .write.mode("errorifexists")
        .parquet(path)
    )


def _file_positions(d: DataFrame, position_col: str, base: int, check_dense: bool) -> DataFrame:
    counts = d.groupBy("_pos_file").agg(F.count(F.lit(1)).alias("_pos_rows"), F.max("_pos_row").alias("_pos_max"))
    if check_dense and counts.where(F.col("_pos_rows") != F.col("_pos_max") + 1).limit(1).count() > 0:
        # Some rows of a file were filtered away: rank the survivors inside their file.
        w = Window.partitionBy("_pos_file").orderBy("_pos_row")
        d = d.withColumn("_pos_row", F.row_number().over(w) - 1)
    offsets = counts.select(
        "_pos_file",
        F.coalesce(
            F.sum("_pos_rows").over(Window.orderBy("_pos_file").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_pos_offset"),
    )
    return (
        d.join(offsets, "_pos_file")
        .withColumn(position_col, F.col("_pos_offset") + F.col("_pos_row") + F.lit(base))
        .drop("_pos_file", "_pos_row", "_pos_offset")
    )


def read_in_order(spark: SparkSession, path: str, position_col: str = "position", base: int = 1) -> DataFrame:
    """Read a dataset written by :func:`write_in_order`, adding each row's position from ``base``."""
    d = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_pos_file"), F.col("_metadata.row_index").alias("_pos_row")
    )
    return _file_positions(d, position_col, base, check_dense=False)


def in_files_by_position(df: DataFrame, rows: int, position_col: str = "position", base: int = 1) -> DataFrame:
    """``df``, whose positions count from ``base`` to the last of ``rows``, dealt out so that a writer's files follow them.

    The positions say where each row goes, so there is nothing to sample and all files are of equal length.
    """
    files = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor((F.col(position_col) - base) * files / max(rows, 1)).cast("int")
    return df.repartitionById(files, part).sortWithinPartitions(position_col)


def storage_positions(df: DataFrame, position_col: str = "position", base: int = 0) -> DataFrame:
    """Positions in physical storage order: by file name, then row inside the file.

    ``df`` must be a scan of Parquet files (possibly filtered or projected), as an
    unordered ``SELECT *`` over a freshly loaded table returns rows in load order.
    """
    d = df.select("*", F.col("_metadata.file_name").alias("_pos_file"), F.col("_metadata.row_index").alias("_pos_row"))
    return _file_positions(d, position_col, base, check_dense=True)
