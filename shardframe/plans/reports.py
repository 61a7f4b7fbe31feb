"""Reports over the tables: cities, hotels, genres, and what a join keeps, loses or is dominated by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardframe.functions.partition import in_domain
from shardframe.operators.neighbours import nearby_counts
from shardframe.operators.relational import key_pair_counts, tagged_join, unmatched_keys
from shardframe.plans.common import SQL_PARSED_TAGGED_LINES, table
from shardframe.session import new_run_dir
from shardframe.sources.tagged import parse_tagged_lines

TOP_MOVIES = 10
NO_GENRE = "(no genres listed)"
#: Share of a join's rows from which on a key counts as dominant; at most 1 / share keys can be.
DOMINANT_SHARE = 0.01


def business_reviews_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses, their reviews and mean stars per city, whatever its case and outer blanks.

    Copies of a business count once. Missing and blank cities form one row.
    """
    b = table(spark, tables_dir, "businesses").select("business_id", "city", "review_count", "stars")
    city = F.lower(F.regexp_replace("city", r"(?U)\A\s+|\s+\z", ""))
    return (
        b.dropDuplicates(["business_id"])
        .groupBy(F.nullif(city, F.lit("")).alias("city"))
        .agg(F.count("*").alias("businesses"), F.sum("review_count").alias("reviews"), F.avg("stars").alias("mean_stars"))
    )


def hotel_surroundings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hotel with the number of restaurants within one mile and the distance to the nearest."""
    b = table(spark, tables_dir, "businesses").select("business_id", "categories", "latitude", "longitude")
    kinds = [F.array_contains("categories", kind) for kind in ("Hotels", "Restaurants")]
    found = nearby_counts(b.where(kinds[0] | kinds[1]).dropDuplicates(["business_id"]), "business_id", *kinds, miles=1.0)
    return found.withColumnRenamed("neighbours", "restaurants")


def join_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids for which the ratings-movies join drops rows, with the rows lost on either side."""
    ratings = table(spark, tables_dir, "movie_ratings").select(F.col("movieid"))
    catalog = table(spark, tables_dir, "movie_catalog").select(F.col("movieid1").alias("movieid"))
    return unmatched_keys({"ratings": ratings, "catalog": catalog}, "movieid")


def tagged_join_exact_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every R line paired with every S line of the same whole-number id, compared exactly."""
    parsed = parse_tagged_lines(table(spark, tables_dir, "tagged_lines"), keep=(), key_type="bigint")
    return tagged_join(parsed, "R", "S").withColumnRenamed("key", "id")


def tagged_join_key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of either relation per join key, and the share of the join's rows that the key gives.

    The dominant keys are also written as a list, those with most rows first.
    """
    run = new_run_dir(spark, "tagged_join_key_skew_report")
    parsed = parse_tagged_lines(table(spark, tables_dir, "tagged_lines"), keep=())
    key_pair_counts(parsed, "R", "S").write.parquet(f"{run}/keys")
    keys = spark.read.parquet(f"{run}/keys")
    total = keys.agg(F.sum("pairs")).first()[0]
    share = F.col("pairs") / F.lit(total or None).cast("double")
    report = keys.withColumn("share", share).withColumn("dominant", F.coalesce(share >= DOMINANT_SHARE, F.lit(False)))
    # At most 1 / DOMINANT_SHARE rows, so one file holds them in order.
    report.where("dominant").repartition(1).sortWithinPartitions(F.desc("pairs"), "key").write.json(f"{run}/dominant_keys")
    return report


def top_movies_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten movies with most ratings of every genre, with their mean rating.

    A movie that the catalog lists twice has the genres of both rows and counts its ratings once.
    """
    catalog = table(spark, tables_dir, "movie_catalog").where("movieid1 is not null")
    titles = catalog.groupBy("movieid1").agg(F.min("title").alias("title"))
    genres = catalog.select("movieid1", F.explode(F.split("genre", r"\|", -1)).alias("genre")).distinct().where(~F.col("genre").isin("", NO_GENRE))
    valid = table(spark, tables_dir, "movie_ratings").where(in_domain("rating", 0.0, 5.0))
    rated = valid.groupBy("movieid").agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"))
    movies = genres.join(titles, "movieid1").join(rated, F.col("movieid1") == F.col("movieid"))
    best = Window.partitionBy("genre").orderBy(F.desc("ratings"), "movieid")
    return movies.withColumn("place", F.row_number().over(best)).where(F.col("place") <= TOP_MOVIES).select(
        "genre", "place", "movieid", "title", "ratings", "mean_rating"
    )


# DuckDB statements of these jobs' results (see shardframe.plans.common).

REVIEWS_BY_CITY_SQL = r"""
SELECT nullif(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city, count(*) AS businesses,
       CAST(sum(review_count) AS BIGINT) AS reviews, avg(stars) AS mean_stars
FROM (SELECT DISTINCT ON (business_id) * FROM businesses) GROUP BY 1"""

HOTEL_SURROUNDINGS_SQL = """
WITH once AS (SELECT DISTINCT ON (business_id) * FROM businesses),
hotels AS (SELECT * FROM once WHERE list_contains(categories, 'Hotels')),
restaurants AS (SELECT * FROM once WHERE list_contains(categories, 'Restaurants')),
pairs AS (
  SELECT h.business_id, pow(sin(radians(r.latitude - h.latitude) / 2), 2)
         + cos(radians(h.latitude)) * cos(radians(r.latitude)) * pow(sin(radians(r.longitude - h.longitude) / 2), 2) AS a
  FROM hotels h JOIN restaurants r ON h.business_id <> r.business_id
),
near AS (SELECT business_id, 2 * 3959 * asin(sqrt(least(a, 1))) AS miles FROM pairs WHERE a IS NOT NULL AND NOT isnan(a))
SELECT h.business_id, count(n.miles) AS restaurants, min(n.miles) AS nearest_miles
FROM hotels h LEFT JOIN near n ON h.business_id = n.business_id AND n.miles <= 1 GROUP BY h.business_id"""

JOIN_LOSS_SQL = """
SELECT 'ratings' AS side, movieid, count(*) AS rows FROM movie_ratings r
WHERE NOT EXISTS (SELECT 1 FROM movie_catalog c WHERE c.movieid1 = r.movieid) GROUP BY movieid
UNION ALL
SELECT 'catalog', movieid1, count(*) FROM movie_catalog c
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.movieid = c.movieid1) GROUP BY movieid1"""

TAGGED_EXACT_IDS_SQL = r"""
WITH ids AS (
  SELECT line, string_split(line, ', ')[1] AS tag,
         TRY_CAST(regexp_extract(string_split(line, ', ')[2], '^[ \t]*([+-]?[0-9]+)([.]0*)?[ \t]*$', 1) AS BIGINT) AS id
  FROM tagged_lines
)
SELECT l.id, l.line AS left_line, r.line AS right_line
FROM ids l JOIN ids r ON l.id = r.id WHERE l.tag = 'R' AND r.tag = 'S'"""

TAGGED_KEY_SKEW_SQL = "WITH" + SQL_PARSED_TAGGED_LINES + """,
counts AS (
  SELECT key + 0.0 AS key, count(*) FILTER (WHERE tag = 'R') AS r_lines, count(*) FILTER (WHERE tag = 'S') AS s_lines
  FROM tagged_checked WHERE reason IS NULL AND tag IN ('R', 'S') GROUP BY 1
)
SELECT key, r_lines, s_lines, r_lines * s_lines AS pairs,
       r_lines * s_lines / nullif(sum(r_lines * s_lines) OVER (), 0) AS share,
       coalesce(r_lines * s_lines / nullif(sum(r_lines * s_lines) OVER (), 0) >= 0.01, false) AS dominant
FROM counts"""

TOP_MOVIES_SQL = """
WITH genres AS (
  SELECT DISTINCT movieid1, unnest(string_split(genre, '|')) AS genre FROM movie_catalog WHERE movieid1 IS NOT NULL
),
titles AS (SELECT movieid1, min(title) AS title FROM movie_catalog GROUP BY movieid1),
rated AS (
  SELECT movieid, count(*) AS ratings, avg(rating) AS mean_rating FROM movie_ratings
  WHERE rating BETWEEN 0 AND 5 AND NOT isnan(rating) GROUP BY movieid
),
placed AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY ratings DESC, movieid) AS INTEGER) AS place,
         movieid, title, ratings, mean_rating
  FROM genres JOIN titles USING (movieid1) JOIN rated ON movieid = movieid1
  WHERE genre NOT IN ('', '(no genres listed)')
)
SELECT * FROM placed WHERE place <= 10"""
