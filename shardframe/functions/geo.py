"""Great-circle distance in miles and a latitude pre-filter for radius searches."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3959.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _radians(degrees: float | Column) -> Column:
    return F.radians(degrees) if isinstance(degrees, Column) else F.lit(math.radians(degrees))


def haversine_miles(
    lat: str | Column,
    lon: str | Column,
    origin_lat: float | Column,
    origin_lon: float | Column,
    radius: float = EARTH_RADIUS_MILES,
) -> Column:
    """Haversine distance from the origin (point 1) to ``(lat, lon)`` (point 2), degrees in.

    The origin is one place for all rows, or a pair of columns.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` is capped at 1 without touching
    nulls, so a null coordinate gives a null distance.
    """
    phi2 = F.radians(_col(lat))
    phi1 = _radians(origin_lat)
    half_dphi = (phi2 - phi1) / 2.0
    half_dlmb = (F.radians(_col(lon)) - _radians(origin_lon)) / 2.0
    a = F.sin(half_dphi) * F.sin(half_dphi) + F.cos(phi1) * F.cos(phi2) * F.sin(half_dlmb) * F.sin(half_dlmb)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def latitude_band(
    lat: str | Column, origin_lat: float, miles: float, radius: float = EARTH_RADIUS_MILES
) -> Column:
    """A necessary condition for lying within ``miles`` of the origin, cheap enough to push down.

    For latitudes in [-90, 90] the great-circle distance is at least ``radius * |Δφ|``, so a
    point can only be within ``miles`` if its latitude lies within ``degrees(miles / radius)``
    of the origin's. Latitudes outside [-90, 90] are passed through to the exact test.
    """
    x = _col(lat)
    reach = math.degrees(miles / radius) + 1e-9
    return x.between(origin_lat - reach, origin_lat + reach) | (x > 90.0) | (x < -90.0)
