"""Jobs that route batches of new ratings into existing layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardframe.operators.audit import check_placement
from shardframe.operators.compaction import compact, data_files
from shardframe.operators.layout import (
    Layout,
    append_assigned,
    insert_range,
    insert_round_robin,
    round_robin_positions,
    write_range_layout,
)
from shardframe.operators.query import range_query
from shardframe.plans.common import (
    FRAGMENTS,
    RANGE_QUERY,
    RATING_COLUMNS,
    SQL_PARSED_RATING_LINES,
    SQL_RANGE_LAYOUT,
    SQL_ROUND_ROBIN_LAYOUT,
    build_rating_layouts,
    round_robin_layout,
    table,
    valid_new_ratings,
)
from shardframe.session import new_run_dir

LINE_ORDER = ["line_id"]
ROUNDS = 10


def range_layout_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the valid rating lines into the range layout; the layout afterwards, old and new rows."""
    run = new_run_dir(spark, "range_layout_insert")
    ratings = table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)
    layout = write_range_layout(ratings, f"{run}/range", FRAGMENTS, invalid="drop")
    after = insert_range(layout, valid_new_ratings(spark, tables_dir, keep=()))
    return after.scan().select("part", *RATING_COLUMNS)


def round_robin_layout_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the valid rating lines, in line order, into the round-robin layout after its last row."""
    layout = round_robin_layout(table(spark, tables_dir, "movie_ratings"), new_run_dir(spark, "round_robin_layout_insert"))
    after = insert_round_robin(layout, valid_new_ratings(spark, tables_dir), LINE_ORDER)
    return after.scan().select("part", *RATING_COLUMNS)


def insert_then_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert the valid rating lines into both layouts, then run the range query on the result."""
    layouts = build_rating_layouts(spark, tables_dir, "insert_then_range_query")
    new = valid_new_ratings(spark, tables_dir)
    rng = insert_range(layouts.range, new.drop("line_id"))
    rr = insert_round_robin(layouts.round_robin, new, LINE_ORDER)
    return range_query([rng, rr], *RANGE_QUERY)


def insert_placement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a range insert, where each distinct inserted row was found."""
    run = new_run_dir(spark, "insert_placement_check")
    ratings = table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)
    layout = write_range_layout(ratings, f"{run}/range", FRAGMENTS, invalid="drop")
    new = valid_new_ratings(spark, tables_dir, keep=())
    after = insert_range(layout, new)
    return check_placement(after, new)


def _round_start(r: int, total: int) -> int:
    """Position of the first row of round ``r`` (from 1)."""
    size, larger = divmod(total, ROUNDS)
    before = r - 1
    return before * size + min(before, larger)


def _rounds(spark: SparkSession, tables_dir: str, run: str) -> tuple[DataFrame, int]:
    """Valid new rows in line order with position ``_j`` and round 1..10 (sizes differ by at most 1, larger first)."""
    new = valid_new_ratings(spark, tables_dir)
    positioned = round_robin_positions(new, LINE_ORDER, "_j")
    total = positioned.count()
    size, larger = divmod(total, ROUNDS)
    j = F.col("_j")
    head = larger * (size + 1)
    rnd = F.when(j < F.lit(head), j / F.lit(size + 1)).otherwise(
        F.lit(larger) + (j - F.lit(head)) / F.lit(max(size, 1))
    )
    staged = positioned.select("_j", *RATING_COLUMNS, (F.floor(rnd) + 1).cast("int").alias("round"))
    path = f"{run}/rounds"
    staged.write.partitionBy("round").parquet(path)
    return spark.read.parquet(path), total


def range_insert_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten successive range inserts, each routed against the layout the previous one left."""
    run = new_run_dir(spark, "range_insert_rounds")
    ratings = table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS, F.lit(None).cast("int").alias("round"))
    layout: Layout = write_range_layout(ratings, f"{run}/range", FRAGMENTS, invalid="drop")
    staged, _ = _rounds(spark, tables_dir, run)
    for r in range(1, ROUNDS + 1):
        layout = insert_range(layout, staged.where(F.col("round") == r).select(*RATING_COLUMNS, "round"))
    return layout.scan().select("part", *RATING_COLUMNS, "round")


def layout_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and files of each fragment, before and after the small files of ten inserts are merged."""
    run = new_run_dir(spark, "layout_compaction")
    layout = write_range_layout(table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS), f"{run}/range", FRAGMENTS, invalid="drop")
    # The order of lines doesn't matter here, so the inserts take them by number, without a sort.
    new = valid_new_ratings(spark, tables_dir)
    for r in range(ROUNDS):
        layout = insert_range(layout, new.where(F.pmod("line_id", F.lit(ROUNDS)) == r).drop("line_id"))
    listed = data_files(layout).collect()
    before = spark.createDataFrame([(r.part, r.files) for r in listed], "part INT, files_before BIGINT")
    merged = compact(layout)
    after = data_files(merged).select("part", F.col("files").alias("files_after"))
    counted = merged.sizes().join(before, "part", "left").join(after, "part", "left")
    return counted.select("part", "rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files_before", "files_after")])


def round_robin_insert_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten successive round-robin inserts, each continuing the cursor the last one left."""
    run = new_run_dir(spark, "round_robin_insert_rounds")
    layout = round_robin_layout(table(spark, tables_dir, "movie_ratings"), run, extra=("round",))
    staged, total = _rounds(spark, tables_dir, run)
    for r in range(1, ROUNDS + 1):
        # Positions inside a round are already known, so each round needs no sort:
        # row j of the round goes to (R + j) mod n, R being the layout's current size.
        current = layout.row_count()
        offset = _round_start(r, total)
        batch = staged.where(F.col("round") == r).withColumn(
            "part", F.pmod(F.lit(current) + F.col("_j") - F.lit(offset), F.lit(layout.n))
        )
        layout = append_assigned(layout, batch.select("part", *RATING_COLUMNS, "round"))
    return layout.scan().select("part", *RATING_COLUMNS, "round")


# DuckDB statements of these jobs' results (see shardframe.plans.common).

_NEW_IN_DOMAIN = """,
new_range_rows AS (
  SELECT CAST(greatest(ceil(rating * 5 / 5) - 1, 0) AS INTEGER) AS part, userid, movieid, rating
  FROM new_ratings WHERE rating BETWEEN 0 AND 5 AND NOT isnan(rating)
)"""

_NEW_ROUND_ROBIN = """,
base_count AS (SELECT count(*) AS c FROM movie_ratings),
new_rr_rows AS (
  SELECT CAST((c + row_number() OVER (ORDER BY line_id) - 1) % 5 AS INTEGER) AS part, userid, movieid, rating
  FROM new_ratings, base_count
)"""

RANGE_LAYOUT_INSERT_SQL = "WITH" + SQL_RANGE_LAYOUT + "," + SQL_PARSED_RATING_LINES + _NEW_IN_DOMAIN + """
SELECT part, userid, movieid, rating FROM range_layout
UNION ALL
SELECT part, userid, movieid, rating FROM new_range_rows"""

ROUND_ROBIN_LAYOUT_INSERT_SQL = "WITH" + SQL_ROUND_ROBIN_LAYOUT + "," + SQL_PARSED_RATING_LINES + _NEW_ROUND_ROBIN + """
SELECT part, userid, movieid, rating FROM round_robin_layout
UNION ALL
SELECT part, userid, movieid, rating FROM new_rr_rows"""

INSERT_THEN_RANGE_QUERY_SQL = (
    "WITH" + SQL_RANGE_LAYOUT + "," + SQL_ROUND_ROBIN_LAYOUT + "," + SQL_PARSED_RATING_LINES
    + _NEW_IN_DOMAIN + _NEW_ROUND_ROBIN + """,
updated AS (
  SELECT 'RangeRatingsPart' || part AS fragment, userid, movieid, rating FROM range_layout
  UNION ALL SELECT 'RangeRatingsPart' || part, userid, movieid, rating FROM new_range_rows
  UNION ALL SELECT 'RoundRobinRatingsPart' || part, userid, movieid, rating FROM round_robin_layout
  UNION ALL SELECT 'RoundRobinRatingsPart' || part, userid, movieid, rating FROM new_rr_rows
)
SELECT fragment, userid, movieid, rating FROM updated WHERE rating BETWEEN 1.5 AND 3.5"""
)

INSERT_PLACEMENT_SQL = "WITH" + SQL_RANGE_LAYOUT + "," + SQL_PARSED_RATING_LINES + _NEW_IN_DOMAIN + """,
expected AS (
  SELECT userid, movieid, rating, part, count(*) AS inserted FROM new_range_rows GROUP BY userid, movieid, rating, part
),
after_insert AS (
  SELECT part, userid, movieid, rating FROM range_layout
  UNION ALL SELECT part, userid, movieid, rating FROM new_range_rows
)
SELECT e.userid, e.movieid, e.rating, e.part, CAST(e.inserted AS BIGINT) AS inserted,
       CAST(count(a.part) FILTER (WHERE a.part = e.part) AS BIGINT) AS found,
       CAST(count(a.part) FILTER (WHERE a.part <> e.part) AS BIGINT) AS elsewhere
FROM expected e
LEFT JOIN after_insert a ON a.userid = e.userid AND a.movieid = e.movieid AND a.rating = e.rating
GROUP BY e.userid, e.movieid, e.rating, e.part, e.inserted"""

_ROUNDS = """,
numbered AS (
  SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS j FROM new_ratings
),
new_total AS (SELECT count(*) AS m FROM new_ratings),
rounds AS (
  SELECT numbered.*,
         CAST(CASE WHEN j < (m % 10) * (m // 10 + 1) THEN j // (m // 10 + 1)
                   ELSE (m % 10) + (j - (m % 10) * (m // 10 + 1)) // greatest(m // 10, 1) END + 1 AS INTEGER) AS round
  FROM numbered, new_total
)"""

RANGE_INSERT_ROUNDS_SQL = "WITH" + SQL_RANGE_LAYOUT + "," + SQL_PARSED_RATING_LINES + _ROUNDS + """
SELECT part, userid, movieid, rating, CAST(NULL AS INTEGER) AS round FROM range_layout
UNION ALL
SELECT CAST(greatest(ceil(rating * 5 / 5) - 1, 0) AS INTEGER), userid, movieid, rating, round
FROM rounds WHERE rating BETWEEN 0 AND 5 AND NOT isnan(rating)"""

ROUND_ROBIN_INSERT_ROUNDS_SQL = "WITH" + SQL_ROUND_ROBIN_LAYOUT + "," + SQL_PARSED_RATING_LINES + _ROUNDS + """,
base_count AS (SELECT count(*) AS c FROM movie_ratings)
SELECT part, userid, movieid, rating, CAST(NULL AS INTEGER) AS round FROM round_robin_layout
UNION ALL
SELECT CAST((c + j) % 5 AS INTEGER), userid, movieid, rating, round FROM rounds, base_count"""

COMPACTED_ROWS_SQL = "WITH" + SQL_RANGE_LAYOUT + "," + SQL_PARSED_RATING_LINES + """,
stored AS (
  SELECT part FROM range_layout
  UNION ALL
  SELECT CAST(greatest(ceil(rating) - 1, 0) AS INTEGER) FROM new_ratings WHERE rating BETWEEN 0 AND 5 AND NOT isnan(rating)
)
SELECT CAST(p.range AS INTEGER) AS part, count(s.part) AS rows FROM range(5) p LEFT JOIN stored s ON s.part = p.range GROUP BY 1"""
