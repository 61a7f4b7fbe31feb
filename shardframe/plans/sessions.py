"""End-to-end sessions: load raw files, build layouts or sorted tables, query, write outputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.operators.audit import audit_layout, check_placement
from shardframe.operators.layout import (
    STORAGE_ORDER,
    insert_range,
    insert_round_robin,
    write_range_layout,
    write_round_robin_layout,
)
from shardframe.operators.query import point_query, range_query
from shardframe.operators.relational import equi_join, sort_table
from shardframe.operators.search import city_report_lines, city_search, name_report_lines, nearby_category_search
from shardframe.plans.common import (
    FRAGMENTS,
    POINT_VALUE,
    RANGE_QUERY,
    RATING_COLUMNS,
    SQL_FLAT_BUSINESSES,
    SQL_PARSED_MOVIE_LINES,
    SQL_PARSED_RATING_LINES,
    table,
)
from shardframe.plans.search import CITY_PATTERN, CITY_REPORT_LINE, ORIGIN, RADIUS_MILES, SQL_DISTANCES, WANTED
from shardframe.session import delete_own_path, new_run_dir
from shardframe.sinks.writers import query_match_lines, write_lines
from shardframe.sources.businesses import flatten_business_records
from shardframe.sources.movies import load_movies
from shardframe.sources.ratings import load_ratings


def _load_and_partition(spark: SparkSession, tables_dir: str, run: str):
    """Load rating_lines in line order, then write both layouts (round robin in storage = load order)."""
    base = f"{run}/ratings"
    load_ratings(table(spark, tables_dir, "rating_lines"), base, mode="overwrite", order_by="line_id", malformed="drop")
    ratings = spark.read.parquet(base)
    rng = write_range_layout(ratings, f"{run}/range", FRAGMENTS, invalid="drop")
    rr = write_round_robin_layout(spark.read.parquet(base), f"{run}/round_robin", FRAGMENTS, STORAGE_ORDER)
    return base, rng, rr


def fragment_query_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, partition, drop the base table, then answer the range and point queries from the fragments."""
    run = new_run_dir(spark, "fragment_query_session")
    base, rng, rr = _load_and_partition(spark, tables_dir, run)
    delete_own_path(spark, base, run)
    ranged = range_query([rng, rr], *RANGE_QUERY)
    pointed = point_query([rng, rr], POINT_VALUE)
    write_lines(query_match_lines(ranged), f"{run}/RangeQueryOut")
    write_lines(query_match_lines(pointed), f"{run}/PointQueryOut")
    return ranged.select(F.lit("range").alias("query"), "*").unionByName(
        pointed.select(F.lit("point").alias("query"), "*")
    )


def ratings_partition_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, partition, insert one rating into each layout, audit both and check the placements."""
    run = new_run_dir(spark, "ratings_partition_session")
    base, rng, rr = _load_and_partition(spark, tables_dir, run)
    rr_new = spark.createDataFrame([(100, 1, 3.0)], "userid INT, movieid INT, rating DOUBLE")
    range_new = spark.createDataFrame([(100, 2, 3.0)], "userid INT, movieid INT, rating DOUBLE")
    rr = insert_round_robin(rr, rr_new, [F.col("userid")])
    rng = insert_range(rng, range_new)
    source = spark.read.parquet(base)
    audits = [
        audit_layout(rng, source.unionByName(range_new), "range", expected_n=FRAGMENTS),
        audit_layout(rr, source.unionByName(rr_new), "round_robin", expected_n=FRAGMENTS),
    ]
    reduce(DataFrame.unionByName, audits).write.parquet(f"{run}/audit_report")
    check_placement(rng, range_new).write.parquet(f"{run}/placement_check")
    return rng.scan().select(F.lit("range").alias("layout"), "part", *RATING_COLUMNS).unionByName(
        rr.scan().select(F.lit("round_robin").alias("layout"), "part", *RATING_COLUMNS)
    )


def sort_join_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ratings and movies from raw lines, store the sorted ratings and the ratings-movies join."""
    run = new_run_dir(spark, "sort_join_session")
    ratings_path, movies_path = f"{run}/ratings", f"{run}/movies"
    load_ratings(table(spark, tables_dir, "rating_lines"), ratings_path, mode="overwrite", malformed="drop")
    load_movies(table(spark, tables_dir, "movie_lines"), movies_path, malformed="drop")
    ratings, movies = spark.read.parquet(ratings_path), spark.read.parquet(movies_path)
    sort_table(ratings, "rating", f"{run}/ratings_sorted")
    joined_path = f"{run}/joined"
    equi_join(ratings, movies, "movieid", "movieid1").write.parquet(joined_path)
    return spark.read.parquet(joined_path)


def business_search_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load business JSON, store it, then write the city report and the nearby category report."""
    run = new_run_dir(spark, "business_search_session")
    stored = f"{run}/businesses"
    flatten_business_records(table(spark, tables_dir, "business_records")).write.parquet(stored)
    businesses = spark.read.parquet(stored)
    city = city_report_lines(city_search(businesses, CITY_PATTERN))
    nearby = name_report_lines(nearby_category_search(businesses, WANTED, *ORIGIN, RADIUS_MILES))
    write_lines(city, f"{run}/city_report")
    write_lines(nearby, f"{run}/location_report")
    return city.select(F.lit("city").alias("report"), "value").unionByName(
        nearby.select(F.lit("nearby").alias("report"), "value")
    )


# DuckDB statements of these sessions' results (see shardframe.plans.common).

_LOADED_LAYOUTS = """,
loaded_range AS (
  SELECT CAST(greatest(ceil(rating * 5 / 5) - 1, 0) AS INTEGER) AS part, userid, movieid, rating
  FROM new_ratings WHERE rating BETWEEN 0 AND 5 AND NOT isnan(rating)
),
loaded_rr AS (
  SELECT CAST((row_number() OVER (ORDER BY line_id) - 1) % 5 AS INTEGER) AS part, userid, movieid, rating
  FROM new_ratings
)"""

FRAGMENT_QUERY_SESSION_SQL = "WITH" + SQL_PARSED_RATING_LINES + _LOADED_LAYOUTS + """,
labelled AS (
  SELECT 'RangeRatingsPart' || part AS fragment, userid, movieid, rating FROM loaded_range
  UNION ALL SELECT 'RoundRobinRatingsPart' || part, userid, movieid, rating FROM loaded_rr
)
SELECT 'range' AS query, fragment, userid, movieid, rating FROM labelled WHERE rating BETWEEN 1.5 AND 3.5
UNION ALL
SELECT 'point', fragment, userid, movieid, rating FROM labelled WHERE rating = 4.5"""

RATINGS_PARTITION_SESSION_SQL = "WITH" + SQL_PARSED_RATING_LINES + _LOADED_LAYOUTS + """
SELECT 'range' AS layout, part, userid, movieid, rating FROM loaded_range
UNION ALL SELECT 'range', 2, 100, 2, 3.0
UNION ALL SELECT 'round_robin', part, userid, movieid, rating FROM loaded_rr
UNION ALL SELECT 'round_robin', CAST((SELECT count(*) FROM new_ratings) % 5 AS INTEGER), 100, 1, 3.0"""

SORT_JOIN_SESSION_SQL = "WITH" + SQL_PARSED_RATING_LINES + "," + SQL_PARSED_MOVIE_LINES + """
SELECT r.userid, r.movieid, r.rating, m.movieid1, m.title, m.genre
FROM new_ratings r JOIN new_movies m ON r.movieid = m.movieid1"""

BUSINESS_SEARCH_SESSION_SQL = "WITH" + SQL_FLAT_BUSINESSES + """,
businesses AS (SELECT * FROM flat_businesses),""" + SQL_DISTANCES + f"""
SELECT 'city' AS report, {CITY_REPORT_LINE} AS value FROM businesses WHERE regexp_matches(city, 'marlow', 'i')
UNION ALL
SELECT 'nearby', upper(replace(coalesce(name, ''), 'ß', 'SS')) FROM distances
WHERE list_has_all(categories, ['Fashion', 'Food', 'Cafes']) AND miles <= 100"""
