"""Business search: city pattern, required categories and great-circle radius.

All filters run in the scan stage. The radius search first applies a latitude band
that the distance can never beat, which Parquet can push down for stored
coordinates, and then the exact haversine test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardframe.functions.geo import EARTH_RADIUS_MILES, haversine_miles, latitude_band
from shardframe.functions.predicates import contains_all, matches_ignoring_case

REPORT_FIELDS = ("name", "full_address", "city", "state")


def city_search(df: DataFrame, pattern: str, columns: Sequence[str] = REPORT_FIELDS) -> DataFrame:
    """Rows whose city contains ``pattern`` (a regex, unanchored, any case)."""
    return df.where(matches_ignoring_case("city", pattern)).select(*columns)


def category_search(df: DataFrame, wanted: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose categories hold every wanted category exactly."""
    out = df.where(contains_all("categories", wanted))
    return out.select(*columns) if columns else out


def with_distance(
    df: DataFrame, lat0: float, lon0: float, column: str = "miles", radius: float = EARTH_RADIUS_MILES
) -> DataFrame:
    return df.withColumn(column, haversine_miles("latitude", "longitude", lat0, lon0, radius))


def within_radius(
    df: DataFrame, lat0: float, lon0: float, miles: float, radius: float = EARTH_RADIUS_MILES, keep_distance: bool = True
) -> DataFrame:
    """Rows within ``miles`` (inclusive) of the origin; null coordinates never match."""
    d = haversine_miles("latitude", "longitude", lat0, lon0, radius)
    out = df.where(latitude_band("latitude", lat0, miles, radius) & F.col("longitude").isNotNull()).where(d <= F.lit(miles))
    return out.withColumn("miles", d) if keep_distance else out


def nearby_category_search(
    df: DataFrame, wanted: Sequence[str], lat0: float, lon0: float, miles: float, radius: float = EARTH_RADIUS_MILES
) -> DataFrame:
    """Rows with every wanted category within ``miles`` of the origin."""
    return within_radius(df.where(contains_all("categories", wanted)), lat0, lon0, miles, radius, keep_distance=False)


def city_report_lines(df: DataFrame) -> DataFrame:
    """``NAME$FULL_ADDRESS$CITY$STATE`` per row, upper-cased; a null field prints as empty text."""
    joined = F.concat_ws("$", *[F.coalesce(F.col(c), F.lit("")) for c in REPORT_FIELDS])
    return df.select(F.upper(joined).alias("value"))


def name_report_lines(df: DataFrame) -> DataFrame:
    """The upper-cased name per row; a null name prints as empty text."""
    return df.select(F.upper(F.coalesce(F.col("name"), F.lit(""))).alias("value"))
