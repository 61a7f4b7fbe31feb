"""Shared pieces of the jobs: table access, the ratings view and the standard layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.operators.layout import STORAGE_ORDER, Layout, write_range_layout, write_round_robin_layout
from shardframe.session import new_run_dir

RATING_COLUMNS = ("userid", "movieid", "rating")
FRAGMENTS = 5
RANGE_QUERY = (1.5, 3.5)
POINT_VALUE = 4.5
HALF_STEPS = tuple(i / 2 for i in range(11))
LAYOUT_NAMES = ("range", "round_robin")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_order() -> list[Column]:
    """The order that stands in for load order of the ratings table."""
    return [F.col(c).asc_nulls_first() for c in ("ts", "userid", "movieid", "rating")]


@dataclass(frozen=True)
class RatingLayouts:
    run: str
    range: Layout
    round_robin: Layout

    def both(self) -> list[Layout]:
        return [self.range, self.round_robin]

    def named(self) -> list[tuple[str, Layout]]:
        return [("range", self.range), ("round_robin", self.round_robin)]


def build_rating_layouts(
    spark: SparkSession, tables_dir: str, job: str, n: int = FRAGMENTS, in_load_order: bool = True
) -> RatingLayouts:
    """Range (invalid ratings left out) and round-robin (every row) layouts of the ratings.

    ``in_load_order=False`` deals rows in storage order, without a sort, for jobs whose result
    doesn't depend on which row lies in which round-robin fragment.
    """
    run = new_run_dir(spark, job)
    ratings = table(spark, tables_dir, "movie_ratings")
    rng = write_range_layout(ratings.select(*RATING_COLUMNS), f"{run}/range", n, invalid="drop")
    return RatingLayouts(run, rng, round_robin_layout(ratings, run, n, in_load_order))


def round_robin_layout(ratings: DataFrame, run: str, n: int = FRAGMENTS, in_load_order: bool = True, extra: tuple[str, ...] = (), lookup: tuple[str, ...] = ()) -> Layout:
    """The round-robin layout alone; ``extra`` names int columns that only later inserts fill."""
    if not in_load_order:
        return write_round_robin_layout(ratings.select(*RATING_COLUMNS), f"{run}/round_robin", n, STORAGE_ORDER)
    source = ratings.withColumns({c: F.lit(None).cast("int") for c in extra})
    return write_round_robin_layout(source, f"{run}/round_robin", n, order_by=load_order(), columns=[*RATING_COLUMNS, *extra], lookup=lookup)


def valid_new_ratings(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid rating_lines rows as ``(*keep, userid, movieid, rating)``."""
    from shardframe.sources.ratings import parse_rating_lines

    return parse_rating_lines(table(spark, tables_dir, "rating_lines"), keep=keep)


# DuckDB statements of the jobs' results, over views named like the input tables.
# They serve as independent tests: each says what a job returns, not how it runs.

SQL_RANGE_LAYOUT = """
range_layout AS (
  SELECT CAST(greatest(ceil(rating * 5 / 5) - 1, 0) AS INTEGER) AS part, userid, movieid, rating
  FROM movie_ratings
  WHERE rating BETWEEN 0 AND 5 AND NOT isnan(rating)
)"""

SQL_ROUND_ROBIN_LAYOUT = """
round_robin_layout AS (
  SELECT CAST((row_number() OVER (ORDER BY ts ASC NULLS FIRST, userid ASC NULLS FIRST,
               movieid ASC NULLS FIRST, rating ASC NULLS FIRST) - 1) % 5 AS INTEGER) AS part,
         userid, movieid, rating
  FROM movie_ratings
)"""

SQL_BOTH_LAYOUTS = SQL_RANGE_LAYOUT + "," + SQL_ROUND_ROBIN_LAYOUT + """,
labelled AS (
  SELECT 'RangeRatingsPart' || part AS fragment, part, userid, movieid, rating FROM range_layout
  UNION ALL
  SELECT 'RoundRobinRatingsPart' || part AS fragment, part, userid, movieid, rating FROM round_robin_layout
)"""

SQL_PARSED_RATING_LINES = r"""
rating_text AS (
  SELECT line_id, line, regexp_replace(line, '\r$', '') AS s FROM rating_lines
),
rating_fields AS (
  SELECT line_id, line, s, len(string_split(s, '::')) AS nf,
         regexp_replace(string_split(s, '::')[1], '^[ \t]+|[ \t]+$', '', 'g') AS f1,
         regexp_replace(string_split(s, '::')[2], '^[ \t]+|[ \t]+$', '', 'g') AS f2,
         regexp_replace(string_split(s, '::')[3], '^[ \t]+|[ \t]+$', '', 'g') AS f3,
         regexp_replace(string_split(s, '::')[4], '^[ \t]+|[ \t]+$', '', 'g') AS f4
  FROM rating_text
),
rating_values AS (
  SELECT line_id, line, s, nf,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(f1 AS INTEGER) END AS userid,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(f2 AS INTEGER) END AS movieid,
         CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(lower(f3), '[+-]?(nan|inf|infinity)')
              THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ts
  FROM rating_fields
),
rating_checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(s, '[ \t]*') THEN 'blank'
              WHEN nf <> 4 THEN 'field_count'
              WHEN userid IS NULL THEN 'userid'
              WHEN movieid IS NULL THEN 'movieid'
              WHEN rating IS NULL THEN 'rating'
              WHEN ts IS NULL THEN 'timestamp' END AS reason
  FROM rating_values
),
new_ratings AS (
  SELECT line_id, userid, movieid, rating FROM rating_checked WHERE reason IS NULL
)"""

SQL_FLAT_BUSINESSES = r"""
payloads AS (
  SELECT record_id, payload, json_valid(payload) AS ok FROM business_records
),
record_arrays AS (
  SELECT record_id, CAST(payload AS JSON) AS doc FROM payloads
  WHERE ok AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND json_type(CAST(payload AS JSON), '$.BusinessRecords') = 'ARRAY'
),
records AS (
  SELECT record_id, unnest(CAST(json_extract(doc, '$.BusinessRecords') AS JSON[])) AS r FROM record_arrays
),
flat_businesses AS (
  SELECT record_id,
         json_extract_string(r, '$.business_id') AS business_id,
         json_extract_string(r, '$.name') AS name,
         json_extract_string(r, '$.full_address') AS full_address,
         json_extract_string(r, '$.city') AS city,
         json_extract_string(r, '$.state') AS state,
         CASE WHEN json_type(r, '$.categories') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(CAST(json_extract(r, '$.categories') AS JSON[]),
                            lambda c: coalesce(json_type(c) = 'VARCHAR', false))), true)
              THEN json_extract_string(r, '$.categories[*]') END AS categories,
         CASE WHEN json_type(r, '$.latitude') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND regexp_full_match(trim(json_extract_string(r, '$.latitude')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(r, '$.latitude')) AS DOUBLE) END AS latitude,
         CASE WHEN json_type(r, '$.longitude') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND regexp_full_match(trim(json_extract_string(r, '$.longitude')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(json_extract_string(r, '$.longitude')) AS DOUBLE) END AS longitude
  FROM records
)"""

SQL_PARSED_TAGGED_LINES = r"""
tagged_fields AS (
  SELECT line_id, line, string_split(line, ', ') AS f FROM tagged_lines
),
tagged_checked AS (
  SELECT line_id, line, f[1] AS tag, TRY_CAST(trim(f[2]) AS DOUBLE) AS key,
         CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
              WHEN len(f) < 2 THEN 'field_count'
              WHEN TRY_CAST(trim(f[2]) AS DOUBLE) IS NULL THEN 'key' END AS reason
  FROM tagged_fields
)"""

SQL_PARSED_MOVIE_LINES = r"""
movie_text AS (
  SELECT line_id, regexp_replace(line, '\r$', '') AS s FROM movie_lines
),
movie_fields AS (
  SELECT line_id, s, string_split(s, '_') AS f,
         regexp_replace(string_split(s, '_')[1], '^[ \t]+|[ \t]+$', '', 'g') AS id_text
  FROM movie_text
),
new_movies AS (
  SELECT line_id, CAST(id_text AS INTEGER) AS movieid1,
         CASE WHEN f[2] <> '\N' THEN f[2] END AS title,
         CASE WHEN f[3] <> '\N' THEN f[3] END AS genre
  FROM movie_fields
  WHERE NOT regexp_full_match(s, '[ \t]*') AND len(f) = 3
    AND regexp_full_match(id_text, '[+-]?[0-9]+')
    AND TRY_CAST(id_text AS BIGINT) BETWEEN -2147483648 AND 2147483647
)"""
