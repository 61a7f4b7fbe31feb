"""Text files as DataFrames of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``(line_id, line)``, numbering lines in file order from 0.

    Lines are ordered by file name, then the byte offset of the split they were read
    from, then their position in that split. Numbering uses one small table of rows
    per split, so no task sees more than its own split.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    per_split = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    offsets = per_split.select(
        "_file",
        "_start",
        "_first",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        raw.join(offsets, ["_file", "_start"])
        .select((F.col("_offset") + F.col("_mid") - F.col("_first")).alias("line_id"), "line")
    )
