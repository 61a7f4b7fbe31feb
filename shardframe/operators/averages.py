"""Numbers and means of ratings that can be added up in parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_totals(ratings: DataFrame) -> DataFrame:
    """``(movieid, ratings, rating_sum)`` of every rated movie."""
    return ratings.groupBy("movieid").agg(F.count("*").alias("ratings"), F.sum("rating").alias("rating_sum"))


def averages(totals: DataFrame) -> DataFrame:
    """Totals of any number of parts as ``(movieid, ratings, rating_sum, mean_rating)``, one row per movie."""
    whole = totals.groupBy("movieid").agg(F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"))
    return whole.withColumn("mean_rating", F.col("rating_sum") / F.col("ratings"))
