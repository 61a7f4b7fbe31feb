"""Jobs for key bounds, equal-width buckets, the parallel sort and the parallel join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardframe.functions.text import trailing_comma_line
from shardframe.operators.bounds import (
    assign_equal_width,
    combined_key_bounds,
    equal_width_counts,
    key_bounds,
    quantile_cuts,
)
from shardframe.operators.ordering import in_files_by_position, read_in_order, write_in_order
from shardframe.operators.relational import equi_join, output_columns, sort_order, sort_table, tagged_join
from shardframe.plans.common import RATING_COLUMNS, SQL_PARSED_TAGGED_LINES, table
from shardframe.session import new_run_dir, path_exists
from shardframe.sinks.writers import trailing_comma_lines, write_lines
from shardframe.sources.tagged import parse_tagged_lines

BUCKETS = 5


def column_key_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest rating, the first step of the parallel sort."""
    return key_bounds(table(spark, tables_dir, "movie_ratings"), "rating")


def join_key_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest movie id over ratings and catalog together."""
    ratings = table(spark, tables_dir, "movie_ratings")
    catalog = table(spark, tables_dir, "movie_catalog")
    return combined_key_bounds([(ratings, "movieid"), (catalog, "movieid1")], out_type="int")


def equal_width_bucket_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with its equal-width bucket of the data's own rating range."""
    ratings = table(spark, tables_dir, "movie_ratings")
    return assign_equal_width(ratings, "rating", BUCKETS).select(*RATING_COLUMNS, "ts", "bucket")


def equal_width_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per equal-width rating bucket, empty buckets with 0, unkeyed rows under a null bucket."""
    return equal_width_counts(table(spark, tables_dir, "movie_ratings"), "rating", BUCKETS)


def parallel_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ratings table sorted on rating (NaN, then nulls last), with positions."""
    run = new_run_dir(spark, "parallel_sort")
    ratings = table(spark, tables_dir, "movie_ratings")
    return sort_table(ratings, "rating", f"{run}/sorted").select("position", *RATING_COLUMNS, "ts")


def parallel_sort_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort the ratings on rating, store them, and export trailing-comma lines in sorted order."""
    run = new_run_dir(spark, "parallel_sort_export")
    ratings = table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)
    path = f"{run}/sorted"
    write_in_order(ratings, [sort_order("rating")], path)
    positioned = read_in_order(spark, path, "position", base=1)
    positioned_lines = positioned.select(
        "position", trailing_comma_line(positioned.schema, list(RATING_COLUMNS)).alias("line")
    )
    export = f"{run}/export"
    write_lines(in_files_by_position(positioned_lines, ratings.count()).select("line"), export)
    return positioned_lines


def table_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the movie catalog as trailing-comma lines with text as quoted literals."""
    run = new_run_dir(spark, "table_text_export")
    catalog = table(spark, tables_dir, "movie_catalog").select("movieid1", "title", "genre")
    path = f"{run}/export"
    write_lines(trailing_comma_lines(catalog), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def _ratings_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = table(spark, tables_dir, "movie_ratings")
    catalog = table(spark, tables_dir, "movie_catalog")
    return equi_join(ratings, catalog, "movieid", "movieid1")


def parallel_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings joined to movies on movie id, all left columns then all right columns."""
    return _ratings_movies(spark, tables_dir)


def parallel_join_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the output table with the combined schema if absent, append the joined rows, read it back."""
    run = new_run_dir(spark, "parallel_join_write")
    ratings = table(spark, tables_dir, "movie_ratings")
    catalog = table(spark, tables_dir, "movie_catalog")
    path = f"{run}/joined"
    if not path_exists(spark, path):
        fields = {"left": {f.name: f for f in ratings.schema.fields}, "right": {f.name: f for f in catalog.schema.fields}}
        combined = T.StructType(
            [T.StructField(out, fields[side][src].dataType, True) for side, src, out in output_columns(ratings, catalog)]
        )
        spark.createDataFrame([], combined).write.parquet(path)
    equi_join(ratings, catalog, "movieid", "movieid1").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def sorted_join_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings-movies join ordered by movie id, each joined row with its position."""
    run = new_run_dir(spark, "sorted_join_output")
    path = f"{run}/sorted_join"
    write_in_order(_ratings_movies(spark, tables_dir), [sort_order("movieid")], path)
    return read_in_order(spark, path, "position", base=1).select(
        "position", *RATING_COLUMNS, "ts", "movieid1", "title", "genre"
    )


def approx_time_range_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four rating-time cut points splitting the ratings into five nearly equal ranges."""
    ratings = table(spark, tables_dir, "movie_ratings")
    return quantile_cuts(ratings, "ts", fragments=5, accuracy=10000)


def tagged_equijoin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every R line paired with every S line of an equal numeric key."""
    parsed = parse_tagged_lines(table(spark, tables_dir, "tagged_lines"))
    return tagged_join(parsed, "R", "S")


def tagged_equijoin_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read mixed-relation text lines, join R to S, write ``<R line>, <S line>`` text lines.

    Returns the written lines read back as ``value``.
    """
    parsed = parse_tagged_lines(spark.read.text(input_path), "value", keep=())
    pairs = tagged_join(parsed, "R", "S")
    write_lines(pairs.select(F.concat_ws(", ", "left_line", "right_line").alias("value")), output_path)
    return spark.read.text(output_path)


# DuckDB statements of these jobs' results (see shardframe.plans.common). Sorted
# outputs have no statement: rows with equal keys may take any of their positions.

COLUMN_KEY_BOUNDS_SQL = """
SELECT CASE WHEN count(rating) FILTER (WHERE NOT isnan(rating)) = 0 AND count(rating) > 0 THEN CAST('NaN' AS DOUBLE)
            ELSE min(rating) FILTER (WHERE NOT isnan(rating)) END AS min_value,
       CASE WHEN bool_or(isnan(rating)) THEN CAST('NaN' AS DOUBLE)
            ELSE max(rating) FILTER (WHERE NOT isnan(rating)) END AS max_value
FROM movie_ratings"""

JOIN_KEY_BOUNDS_SQL = """
SELECT CAST(min(k) AS INTEGER) AS min_key, CAST(max(k) AS INTEGER) AS max_key FROM (
  SELECT movieid AS k FROM movie_ratings UNION ALL SELECT movieid1 FROM movie_catalog
)"""

_BUCKETS = """
key_range AS (
  SELECT min(rating) FILTER (WHERE NOT isnan(rating)) AS lo, max(rating) FILTER (WHERE NOT isnan(rating)) AS hi
  FROM movie_ratings
),
bucketed AS (
  SELECT userid, movieid, rating, ts,
         CAST(CASE WHEN rating IS NULL OR isnan(rating) THEN NULL
                   WHEN hi = lo THEN 4
                   ELSE least(floor((rating - lo) * 5 / (hi - lo)), 4) END AS INTEGER) AS bucket
  FROM movie_ratings, key_range
)"""

EQUAL_WIDTH_ASSIGN_SQL = "WITH" + _BUCKETS + """
SELECT userid, movieid, rating, ts, bucket FROM bucketed"""

EQUAL_WIDTH_COUNTS_SQL = "WITH" + _BUCKETS + """,
every_bucket AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(5))
SELECT e.bucket, CAST(count(b.bucket) AS BIGINT) AS rows
FROM every_bucket e LEFT JOIN bucketed b ON b.bucket = e.bucket GROUP BY e.bucket
UNION ALL
SELECT CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM bucketed WHERE bucket IS NULL HAVING count(*) > 0"""

RATINGS_MOVIES_JOIN_SQL = """
SELECT r.userid, r.movieid, r.rating, r.ts, c.movieid1, c.title, c.genre
FROM movie_ratings r JOIN movie_catalog c ON r.movieid = c.movieid1"""

TAGGED_EQUIJOIN_SQL = "WITH" + SQL_PARSED_TAGGED_LINES + """
SELECT l.key, l.line AS left_line, r.line AS right_line
FROM tagged_checked l JOIN tagged_checked r ON l.key = r.key
WHERE l.reason IS NULL AND r.reason IS NULL AND l.tag = 'R' AND r.tag = 'S'"""

TAGGED_EQUIJOIN_LINES_SQL = "WITH" + SQL_PARSED_TAGGED_LINES + """
SELECT l.line || ', ' || r.line AS value
FROM tagged_checked l JOIN tagged_checked r ON l.key = r.key
WHERE l.reason IS NULL AND r.reason IS NULL AND l.tag = 'R' AND r.tag = 'S'"""
