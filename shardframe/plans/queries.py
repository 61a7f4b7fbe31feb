"""Jobs answering range and point queries from the fragments of both layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.operators.layout import write_quantile_layout
from shardframe.operators.query import fragments_read, point_query, point_query_sweep as sweep, range_query
from shardframe.plans.common import (
    FRAGMENTS,
    HALF_STEPS,
    POINT_VALUE,
    RANGE_QUERY,
    RATING_COLUMNS,
    SQL_BOTH_LAYOUTS,
    build_rating_layouts,
    round_robin_layout,
    table,
)
from shardframe.session import new_run_dir
from shardframe.sinks.writers import query_match_lines, write_lines

USER = 1
#: Unix seconds of the first and the last second of the year, UTC.
YEAR_2020 = (1577836800, 1609459199)


def layout_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings from 1.5 to 3.5 in both layouts, labelled by fragment; the base table is not read."""
    layouts = build_rating_layouts(spark, tables_dir, "layout_range_query")
    return range_query(layouts.both(), *RANGE_QUERY)


def layout_point_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings equal to 4.5 in both layouts, labelled by fragment."""
    layouts = build_rating_layouts(spark, tables_dir, "layout_point_query")
    return point_query(layouts.both(), POINT_VALUE)


def layout_query_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User 1's ratings from 1.5 to 3.5 in the round-robin layout.

    Neither user nor rating decides where a row lies, so no fragment can be left out; their number
    is written beside the layout. Bloom filters pass over the row groups without the user.
    """
    run = new_run_dir(spark, "layout_query_by_user")
    layout = round_robin_layout(table(spark, tables_dir, "movie_ratings"), run, lookup=("userid",))
    fragments_read(layout, *RANGE_QUERY).write.json(f"{run}/fragments_read")
    return range_query([layout], *RANGE_QUERY).where(F.col("userid") == USER)


def time_layout_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings of 2020, read from a layout of five periods with nearly equal numbers of ratings."""
    run = new_run_dir(spark, "time_layout_range_query")
    layout = write_quantile_layout(table(spark, tables_dir, "movie_ratings"), f"{run}/time", FRAGMENTS, "ts")
    return range_query([layout], *YEAR_2020, key="ts", columns=("part", *RATING_COLUMNS, "ts")).drop("fragment")


def point_query_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point query for every half step 0.0 to 5.0, in one scan per layout."""
    layouts = build_rating_layouts(spark, tables_dir, "point_query_sweep")
    return sweep(layouts.both(), HALF_STEPS)


def range_query_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the range query's matches as ``fragment,userid,movieid,rating`` lines and read them back."""
    layouts = build_rating_layouts(spark, tables_dir, "range_query_export")
    path = f"{layouts.run}/RangeQueryOut"
    write_lines(query_match_lines(range_query(layouts.both(), *RANGE_QUERY)), path, mode="overwrite")
    return spark.read.text(path)


def point_query_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the point query's matches as ``fragment,userid,movieid,rating`` lines and read them back."""
    layouts = build_rating_layouts(spark, tables_dir, "point_query_export")
    path = f"{layouts.run}/PointQueryOut"
    write_lines(query_match_lines(point_query(layouts.both(), POINT_VALUE)), path, mode="overwrite")
    return spark.read.text(path)


# DuckDB statements of these jobs' results (see shardframe.plans.common).

LAYOUT_RANGE_QUERY_SQL = "WITH" + SQL_BOTH_LAYOUTS + """
SELECT fragment, userid, movieid, rating FROM labelled WHERE rating BETWEEN 1.5 AND 3.5"""

LAYOUT_POINT_QUERY_SQL = "WITH" + SQL_BOTH_LAYOUTS + """
SELECT fragment, userid, movieid, rating FROM labelled WHERE rating = 4.5"""

POINT_QUERY_SWEEP_SQL = "WITH" + SQL_BOTH_LAYOUTS + """
SELECT rating AS value, fragment, userid, movieid, rating FROM labelled
WHERE rating IN (0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"""

MATCH_LINE = """fragment || ',' || CAST(userid AS VARCHAR) || ',' || coalesce(CAST(movieid AS VARCHAR), 'None')
       || ',' || CAST(rating AS VARCHAR)"""

RANGE_QUERY_LINES_SQL = "WITH" + SQL_BOTH_LAYOUTS + f"""
SELECT {MATCH_LINE} AS value FROM labelled WHERE rating BETWEEN 1.5 AND 3.5"""

POINT_QUERY_LINES_SQL = "WITH" + SQL_BOTH_LAYOUTS + f"""
SELECT {MATCH_LINE} AS value FROM labelled WHERE rating = 4.5"""

QUERY_BY_USER_SQL = "WITH" + SQL_BOTH_LAYOUTS + """
SELECT fragment, userid, movieid, rating FROM labelled
WHERE userid = 1 AND rating BETWEEN 1.5 AND 3.5 AND fragment LIKE 'RoundRobin%'"""

RATINGS_OF_2020_SQL = """
SELECT userid, movieid, rating, ts FROM movie_ratings WHERE ts BETWEEN 1577836800 AND 1609459199"""
