"""Sinks. Results stay typed DataFrames until here; only these functions pick a text form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.functions.text import python_float_text, trailing_comma_line


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as a Parquet table (``mode`` as in Spark: append, overwrite, errorifexists)."""
    df.write.mode(mode).parquet(path)


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write a one-column string DataFrame as text lines, one part file per task.

    ``single_file=True`` coalesces to one file, for small outputs only.
    """
    out = lines.coalesce(1) if single_file else lines
    out.write.mode(mode).text(path)


def query_match_lines(matches: DataFrame) -> DataFrame:
    """``fragment,userid,movieid,rating`` lines; a missing value prints as ``None``."""
    fields = [
        F.col("fragment"),
        F.coalesce(F.col("userid").cast("string"), F.lit("None")),
        F.coalesce(F.col("movieid").cast("string"), F.lit("None")),
        F.coalesce(python_float_text("rating"), F.lit("None")),
    ]
    return matches.select(F.concat_ws(",", *fields).alias("value"))


def trailing_comma_lines(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each row as its values' printed forms, each followed by a comma."""
    return df.select(trailing_comma_line(df.schema, columns).alias("value"))
