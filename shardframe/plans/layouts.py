"""Jobs that build, read back, count, audit and rebuild the ratings layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.functions.partition import in_domain, range_fragment
from shardframe.operators.audit import audit_layout, balance_report
from shardframe.operators.layout import (
    STORAGE_ORDER,
    round_robin_positions,
    write_range_layout,
    write_round_robin_layout,
)
from shardframe.plans.common import (
    FRAGMENTS,
    RATING_COLUMNS,
    SQL_BOTH_LAYOUTS,
    SQL_RANGE_LAYOUT,
    SQL_ROUND_ROBIN_LAYOUT,
    build_rating_layouts,
    round_robin_layout,
    load_order,
    table,
)
from shardframe.session import new_run_dir

LAYOUT_COLUMNS = ("part", *RATING_COLUMNS)


def range_fragment_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row with its range fragment (null for null, NaN or out-of-domain ratings)."""
    ratings = table(spark, tables_dir, "movie_ratings")
    return ratings.select("userid", "movieid", "rating", "ts", range_fragment("rating", FRAGMENTS).alias("part"))


def range_layout_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the range layout (invalid ratings left out) and read its stored rows back."""
    run = new_run_dir(spark, "range_layout_write")
    ratings = table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)
    layout = write_range_layout(ratings, f"{run}/range", FRAGMENTS, invalid="drop")
    return layout.scan().select(*LAYOUT_COLUMNS)


def current_ratings_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A range layout of each user's latest usable rating of each movie; of equally late ones the highest."""
    run = new_run_dir(spark, "current_ratings_layout")
    usable = table(spark, tables_dir, "movie_ratings").where(F.col("movieid").isNotNull() & in_domain("rating", 0.0, 5.0))
    latest = usable.groupBy("userid", "movieid").agg(F.max(F.struct("ts", "rating")).alias("last"))
    layout = write_range_layout(latest.select("userid", "movieid", "last.rating", "last.ts"), f"{run}/range", FRAGMENTS)
    return layout.scan().select(*LAYOUT_COLUMNS, "ts")


def round_robin_fragment_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row dealt to fragment ``k mod n`` by its position ``k`` in load order."""
    ratings = table(spark, tables_dir, "movie_ratings")
    positioned = round_robin_positions(ratings, load_order(), "_k")
    return positioned.select(
        "userid", "movieid", "rating", "ts", F.pmod(F.col("_k"), F.lit(FRAGMENTS)).cast("int").alias("part")
    )


def round_robin_layout_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the round-robin layout of every rating row and read its stored rows back."""
    run = new_run_dir(spark, "round_robin_layout_write")
    ratings = table(spark, tables_dir, "movie_ratings")
    layout = write_round_robin_layout(ratings, f"{run}/round_robin", FRAGMENTS, load_order(), columns=RATING_COLUMNS)
    return layout.scan().select(*LAYOUT_COLUMNS)


def round_robin_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The round-robin layout's fragment count and the fragment the next insert goes to."""
    run = new_run_dir(spark, "round_robin_cursor")
    return round_robin_layout(table(spark, tables_dir, "movie_ratings"), run, in_load_order=False).cursor()


def round_robin_storage_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the stored ratings in physical storage order (file, then row), with no sort at all."""
    run = new_run_dir(spark, "round_robin_storage_order")
    ratings = table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)
    layout = write_round_robin_layout(ratings, f"{run}/round_robin", FRAGMENTS, STORAGE_ORDER)
    return layout.scan().select(*LAYOUT_COLUMNS)


def labelled_fragment_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of both layouts, labelled with its fragment's name."""
    layouts = build_rating_layouts(spark, tables_dir, "labelled_fragment_scan")
    return reduce(DataFrame.unionByName, [lay.labelled(RATING_COLUMNS) for lay in layouts.both()])


def layout_reconstruct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The union of all fragments of each layout, without the fragment column."""
    layouts = build_rating_layouts(spark, tables_dir, "layout_reconstruct")
    parts = [lay.reconstruct().select(F.lit(name).alias("layout"), *RATING_COLUMNS) for name, lay in layouts.named()]
    return reduce(DataFrame.unionByName, parts)


def fragment_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per fragment of both layouts, empty fragments listed with 0."""
    layouts = build_rating_layouts(spark, tables_dir, "fragment_row_counts", in_load_order=False)
    parts = [lay.sizes().select(F.lit(name).alias("layout"), "part", "rows") for name, lay in layouts.named()]
    return reduce(DataFrame.unionByName, parts)


def layout_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest fragment of each layout and the imbalance of the largest."""
    layouts = build_rating_layouts(spark, tables_dir, "layout_balance_report", in_load_order=False)
    return reduce(DataFrame.unionByName, [balance_report(lay, name) for name, lay in layouts.named()])


def layout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit both layouts against the ratings table and store the report."""
    layouts = build_rating_layouts(spark, tables_dir, "layout_audit")
    source = table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)
    reports = [audit_layout(lay, source, name, expected_n=FRAGMENTS) for name, lay in layouts.named()]
    report = reduce(DataFrame.unionByName, reports)
    path = f"{layouts.run}/audit_report"
    report.write.parquet(path)
    return spark.read.parquet(path)


def range_layout_relayout(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Rebuild the 5-fragment range layout with ``n`` fragments, reading only its fragments."""
    run = new_run_dir(spark, "range_layout_relayout")
    ratings = table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)
    old = write_range_layout(ratings, f"{run}/range5", FRAGMENTS, invalid="drop")
    new = write_range_layout(old.reconstruct(), f"{run}/range{n}", n, invalid="drop")
    return new.scan().select(*LAYOUT_COLUMNS)


def round_robin_to_range_relayout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the round-robin layout into a range layout without reading the base table."""
    run = new_run_dir(spark, "round_robin_to_range_relayout")
    ratings = table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)
    # Any dealing order will do here, so deal in storage order and skip the sort.
    rr = write_round_robin_layout(ratings, f"{run}/round_robin", FRAGMENTS, STORAGE_ORDER)
    rng = write_range_layout(rr.reconstruct(), f"{run}/range", FRAGMENTS, invalid="drop")
    return rng.scan().select(*LAYOUT_COLUMNS)


# DuckDB statements of these jobs' results (see shardframe.plans.common).

RANGE_FRAGMENT_ASSIGN_SQL = """
SELECT userid, movieid, rating, ts,
       CASE WHEN rating BETWEEN 0 AND 5 AND NOT isnan(rating)
            THEN CAST(greatest(ceil(rating * 5 / 5) - 1, 0) AS INTEGER) END AS part
FROM movie_ratings"""

RANGE_LAYOUT_ROWS_SQL = "WITH" + SQL_RANGE_LAYOUT + "\nSELECT part, userid, movieid, rating FROM range_layout"

ROUND_ROBIN_ASSIGN_SQL = """
SELECT userid, movieid, rating, ts,
       CAST((row_number() OVER (ORDER BY ts ASC NULLS FIRST, userid ASC NULLS FIRST,
             movieid ASC NULLS FIRST, rating ASC NULLS FIRST) - 1) % 5 AS INTEGER) AS part
FROM movie_ratings"""

ROUND_ROBIN_LAYOUT_ROWS_SQL = "WITH" + SQL_ROUND_ROBIN_LAYOUT + "\nSELECT part, userid, movieid, rating FROM round_robin_layout"

ROUND_ROBIN_CURSOR_SQL = """
SELECT CAST(5 AS INTEGER) AS partitionnum, CAST(count(*) % 5 AS INTEGER) AS tablenextinsert FROM movie_ratings"""

LABELLED_FRAGMENTS_SQL = "WITH" + SQL_BOTH_LAYOUTS + "\nSELECT fragment, userid, movieid, rating FROM labelled"

RECONSTRUCTED_LAYOUTS_SQL = "WITH" + SQL_BOTH_LAYOUTS + """
SELECT 'range' AS layout, userid, movieid, rating FROM range_layout
UNION ALL
SELECT 'round_robin' AS layout, userid, movieid, rating FROM round_robin_layout"""

FRAGMENT_SIZES = """,
parts AS (SELECT CAST(range AS INTEGER) AS part FROM range(5)),
sizes AS (
  SELECT 'range' AS layout, p.part, count(r.part) AS rows
  FROM parts p LEFT JOIN range_layout r ON r.part = p.part GROUP BY p.part
  UNION ALL
  SELECT 'round_robin' AS layout, p.part, count(r.part) AS rows
  FROM parts p LEFT JOIN round_robin_layout r ON r.part = p.part GROUP BY p.part
)"""

FRAGMENT_ROW_COUNTS_SQL = "WITH" + SQL_BOTH_LAYOUTS + FRAGMENT_SIZES + """
SELECT layout, part, CAST(rows AS BIGINT) AS rows FROM sizes"""

LAYOUT_BALANCE_SQL = "WITH" + SQL_BOTH_LAYOUTS + FRAGMENT_SIZES + """
SELECT layout, CAST(5 AS INTEGER) AS fragments, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(min(rows) AS BIGINT) AS min_rows, CAST(max(rows) AS BIGINT) AS max_rows,
       CASE WHEN sum(rows) > 0 THEN max(rows) / (sum(rows) / 5.0) END AS imbalance
FROM sizes GROUP BY layout"""

LAYOUT_AUDIT_SQL = """
WITH totals AS (
  SELECT count(*) AS all_rows,
         count(*) FILTER (WHERE rating BETWEEN 0 AND 5 AND NOT isnan(rating)) AS in_domain
  FROM movie_ratings
)
SELECT 'range' AS layout, CAST(5 AS INTEGER) AS fragment_count, CAST(all_rows AS BIGINT) AS source_rows,
       CAST(in_domain AS BIGINT) AS layout_rows, CAST(all_rows - in_domain AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS extra_rows, CAST(0 AS BIGINT) AS misplaced_rows, true AS passed
FROM totals
UNION ALL
SELECT 'round_robin', CAST(5 AS INTEGER), CAST(all_rows AS BIGINT), CAST(all_rows AS BIGINT),
       CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), true
FROM totals"""

RANGE_RELAYOUT_SQL = """
SELECT CAST(greatest(ceil(rating * 12 / 5) - 1, 0) AS INTEGER) AS part, userid, movieid, rating
FROM movie_ratings WHERE rating BETWEEN 0 AND 5 AND NOT isnan(rating)"""

ROUND_ROBIN_TO_RANGE_SQL = RANGE_LAYOUT_ROWS_SQL

CURRENT_RATINGS_SQL = """
SELECT CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) AS part, userid, movieid, rating, ts
FROM movie_ratings WHERE movieid IS NOT NULL AND rating BETWEEN 0 AND 5 AND NOT isnan(rating)
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY ts DESC, rating DESC) = 1"""
