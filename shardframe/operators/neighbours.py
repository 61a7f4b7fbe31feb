"""Neighbours within a fixed distance on the globe, without comparing every pair.

Points are put on the unit sphere and into cubic cells as wide as the distance, so a
neighbour lies in one of the 27 cells around a point. Cells are cut in space and not in
degrees, so they work alike across the date line and at the poles. Places that many rows
share are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardframe.functions.geo import EARTH_RADIUS_MILES, haversine_miles

_CELL = ("_x", "_y", "_z")


def _cells(lat: str, lon: str, width: float) -> list[Column]:
    """The numbers of the cell that holds a place, along each axis."""
    phi, lam = F.radians(lat), F.radians(lon)
    axes = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return [F.floor(x / F.lit(width)).alias(name) for x, name in zip(axes, _CELL, strict=True)]


def nearby_counts(
    points: DataFrame, key: str, of: Column, near: Column, miles: float, radius: float = EARTH_RADIUS_MILES
) -> DataFrame:
    """For each row with ``of``, how many other rows with ``near`` lie within ``miles``, and the nearest.

    ``points`` has latitude, longitude and a unique ``key``. Returns ``(key, neighbours,
    nearest_miles)``; a row without neighbours has 0 and null. A row is not its own
    neighbour. Null and NaN coordinates have none.
    """
    # Adding 0.0 turns -0.0 into 0.0, so that equal places are one group.
    rows = points.select(
        key, (F.col("latitude") + 0.0).alias("_lat"), (F.col("longitude") + 0.0).alias("_lon"),
        F.coalesce(of, F.lit(False)).alias("_of"), F.coalesce(near, F.lit(False)).alias("_near"),
    )
    placed = rows.where("_lat is not null and _lon is not null and not isnan(_lat) and not isnan(_lon)")
    places = placed.groupBy("_lat", "_lon").agg(F.max("_of").alias("_of"), F.count_if("_near").alias("_n"))

    width = miles / radius * (1 + 1e-6) + 1e-12
    around = [F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c) for c in _CELL]
    origins = places.where("_of").select("_lat", "_lon", F.col("_n").alias("_here"), *_cells("_lat", "_lon", width))
    for i, cells in enumerate(around):
        origins = origins.select("_lat", "_lon", "_here", *_CELL[:i], cells, *_CELL[i + 1 :])
    targets = places.where("_n > 0").select(F.col("_lat").alias("_tlat"), F.col("_lon").alias("_tlon"), "_n", *_cells("_lat", "_lon", width))
    distance = haversine_miles("_tlat", "_tlon", F.col("_lat"), F.col("_lon"), radius)
    elsewhere = (
        origins.join(targets, list(_CELL))
        .where("_lat <> _tlat or _lon <> _tlon")
        .select("_lat", "_lon", "_n", distance.alias("_miles"))
        .where(F.col("_miles") <= F.lit(miles))
        .groupBy("_lat", "_lon")
        .agg(F.sum("_n").alias("_others"), F.min("_miles").alias("_nearest"))
    )
    found = places.where("_of").select("_lat", "_lon", F.col("_n").alias("_here")).join(elsewhere, ["_lat", "_lon"], "left")
    here = F.coalesce(F.col("_here"), F.lit(0)) - F.when(F.col("_near") & F.col("_here").isNotNull(), 1).otherwise(0)
    return rows.where("_of").join(found, ["_lat", "_lon"], "left").select(
        key,
        (here + F.coalesce("_others", F.lit(0))).cast("bigint").alias("neighbours"),
        F.when(here > 0, F.lit(0.0)).otherwise(F.col("_nearest")).alias("nearest_miles"),
    )
