"""Business search jobs: city pattern, categories, distance and radius, and their reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.functions.predicates import contains_all, matches_ignoring_case
from shardframe.operators.places import fragments_around, places_within, write_place_layout
from shardframe.operators.search import (
    category_search,
    city_report_lines,
    city_search as search_city,
    name_report_lines,
    nearby_category_search as search_nearby,
    with_distance,
    within_radius,
)
from shardframe.plans.common import table
from shardframe.session import new_run_dir
from shardframe.sinks.writers import write_lines

CITY_PATTERN = "marlow"
WANTED = ("Fashion", "Food", "Cafes")
CITY_WANTED = ("Food", "Cafes")
ORIGIN = (33.42, -111.93)
RADIUS_MILES = 100.0
#: Around a city, at the date line and at the pole.
POINTS = ((33.42, -111.93), (-16.8, 179.95), (89.8, 0.0))
PLACE_FRAGMENTS = 32


def city_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose city contains 'marlow', any case: name, address, city, state."""
    return search_city(table(spark, tables_dir, "businesses"), CITY_PATTERN)


def city_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the city search as upper-cased ``NAME$ADDRESS$CITY$STATE`` lines."""
    run = new_run_dir(spark, "city_search_report")
    lines = city_report_lines(search_city(table(spark, tables_dir, "businesses"), CITY_PATTERN))
    write_lines(lines, f"{run}/city_report", mode="overwrite")
    # Addresses may hold newlines, so the returned rows are the report's records, not its file lines.
    return lines


def category_all_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses whose categories hold Fashion, Food and Cafes."""
    return category_search(table(spark, tables_dir, "businesses"), WANTED, ["business_id", "name", "categories"])


def business_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business's haversine distance in miles from the origin."""
    b = table(spark, tables_dir, "businesses")
    return with_distance(b, *ORIGIN).select("business_id", "latitude", "longitude", "miles")


def radius_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses within 100 miles of the origin, whatever their categories."""
    b = table(spark, tables_dir, "businesses")
    return within_radius(b, *ORIGIN, RADIUS_MILES).select("business_id", "name", "miles")


def place_layout_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses within 100 miles of three points, read only from the fragments nearby.

    How many fragments each search reads, out of all, is written beside the layout.
    """
    run = new_run_dir(spark, "place_layout_search")
    layout = write_place_layout(table(spark, tables_dir, "businesses"), f"{run}/places", PLACE_FRAGMENTS)
    read = [(i, len(fragments_around(layout, *point, RADIUS_MILES)), layout.n) for i, point in enumerate(POINTS, 1)]
    spark.createDataFrame(read, "point INT, fragments_read INT, fragments INT").write.json(f"{run}/fragments_read")
    found = [places_within(layout, *point, RADIUS_MILES).select(F.lit(i).alias("point"), "business_id", "name", "miles") for i, point in enumerate(POINTS, 1)]
    return reduce(DataFrame.unionAll, found)


def nearby_category_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of businesses with Fashion, Food and Cafes within 100 miles of the origin."""
    b = table(spark, tables_dir, "businesses")
    return search_nearby(b, WANTED, *ORIGIN, RADIUS_MILES).select("name")


def nearby_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the nearby category search as upper-cased name lines."""
    run = new_run_dir(spark, "nearby_search_report")
    b = table(spark, tables_dir, "businesses")
    lines = name_report_lines(search_nearby(b, WANTED, *ORIGIN, RADIUS_MILES))
    write_lines(lines, f"{run}/location_report", mode="overwrite")
    return lines


def city_category_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses in cities matching 'marlow' that carry both Food and Cafes."""
    b = table(spark, tables_dir, "businesses")
    cond = matches_ignoring_case("city", CITY_PATTERN) & contains_all("categories", CITY_WANTED)
    return b.where(cond).select("business_id", "name", "city", "categories")


# DuckDB statements of these jobs' results (see shardframe.plans.common). DuckDB maps
# 'ß' to 'ẞ' in upper(), where Spark and the reports use the full mapping 'SS'.

_MILES = """2 * 3959 * atan2(sqrt(CASE WHEN a > 1 THEN 1 ELSE a END), sqrt(1 - CASE WHEN a > 1 THEN 1 ELSE a END))"""

SQL_DISTANCES = """
distances AS (
  SELECT *, """ + _MILES + """ AS miles
  FROM (
    SELECT *,
           sin((radians(latitude) - radians(33.42)) / 2) * sin((radians(latitude) - radians(33.42)) / 2)
           + cos(radians(33.42)) * cos(radians(latitude))
             * sin((radians(longitude) - radians(-111.93)) / 2) * sin((radians(longitude) - radians(-111.93)) / 2) AS a
    FROM businesses
  )
)"""

CITY_SEARCH_SQL = """
SELECT name, full_address, city, state FROM businesses WHERE regexp_matches(city, 'marlow', 'i')"""

CITY_REPORT_LINE = """upper(replace(concat_ws('$', coalesce(name, ''), coalesce(full_address, ''), coalesce(city, ''),
                          coalesce(state, '')), 'ß', 'SS'))"""

CITY_REPORT_SQL = f"""
SELECT {CITY_REPORT_LINE} AS value FROM businesses WHERE regexp_matches(city, 'marlow', 'i')"""

CATEGORY_ALL_SQL = """
SELECT business_id, name, categories FROM businesses WHERE list_has_all(categories, ['Fashion', 'Food', 'Cafes'])"""

BUSINESS_DISTANCE_SQL = "WITH" + SQL_DISTANCES + """
SELECT business_id, latitude, longitude, miles FROM distances"""

RADIUS_SEARCH_SQL = "WITH" + SQL_DISTANCES + """
SELECT business_id, name, miles FROM distances WHERE miles <= 100"""

NEARBY_CATEGORY_SQL = "WITH" + SQL_DISTANCES + """
SELECT name FROM distances WHERE list_has_all(categories, ['Fashion', 'Food', 'Cafes']) AND miles <= 100"""

NEARBY_REPORT_SQL = "WITH" + SQL_DISTANCES + """
SELECT upper(replace(coalesce(name, ''), 'ß', 'SS')) AS value FROM distances
WHERE list_has_all(categories, ['Fashion', 'Food', 'Cafes']) AND miles <= 100"""

CITY_CATEGORY_SQL = """
SELECT business_id, name, city, categories FROM businesses
WHERE regexp_matches(city, 'marlow', 'i') AND list_has_all(categories, ['Food', 'Cafes'])"""

PLACE_LAYOUT_SQL = """
WITH points(point, lat, lon) AS (VALUES (1, 33.42, -111.93), (2, -16.8, 179.95), (3, 89.8, 0.0)),
halves AS (
  SELECT CAST(point AS INTEGER) AS point, business_id, name, latitude, lat,
         sin(radians(latitude - lat) / 2) AS dlat, sin(radians(longitude - lon) / 2) AS dlon
  FROM businesses, points WHERE isfinite(latitude) AND isfinite(longitude)
),
squares AS (
  SELECT *, least(dlat * dlat + cos(radians(lat)) * cos(radians(latitude)) * dlon * dlon, 1) AS a FROM halves
)
SELECT point, business_id, name, 2 * 3959 * atan2(sqrt(a), sqrt(1 - a)) AS miles FROM squares
WHERE 2 * 3959 * atan2(sqrt(a), sqrt(1 - a)) <= 100"""
