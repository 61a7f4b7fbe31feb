"""Layouts by place, for searches around a point that read only what lies nearby.

Places are taken as points on the unit sphere. Two places lie within a distance only if all three
of their coordinates differ by no more than the chord of that distance, which holds across the date
line and at the poles too. Fragments are cut along a curve that runs through small cubes of space
one after the other (a Morton code), so each fragment, file and row group covers a small area, and
bounds on the coordinates rule most of them out.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardframe.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from shardframe.operators.layout import PART, Layout, write_quantile_layout

AXES = ("place_x", "place_y", "place_z")
CELL = "place_cell"
PREFIX = "PlacePart"
#: Each axis is halved so often: cubes are about 8 miles wide.
_LEVELS = 10


def _axes(lat: str, lon: str) -> list[Column]:
    """The point on the unit sphere; null unless both coordinates are finite."""
    usable = (F.abs(lat) < math.inf) & (F.abs(lon) < math.inf)
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.when(usable, x) for x in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def _morton() -> Column:
    """The number of a place's cube on the curve: the bits of its three numbers in turn."""
    steps = [F.least(F.floor((F.col(a) + 1) / 2 * (1 << _LEVELS)), F.lit((1 << _LEVELS) - 1)) for a in AXES]
    bits = [F.shiftleft(F.shiftright(s, i).bitwiseAND(F.lit(1).cast("long")), 3 * i + k) for i in range(_LEVELS) for k, s in enumerate(steps)]
    return reduce(Column.bitwiseOR, bits)


def write_place_layout(df: DataFrame, root: str, n: int, lat: str = "latitude", lon: str = "longitude") -> Layout:
    """Split ``df`` into ``n`` fragments of nearly equal size that each cover an area.

    The columns of :data:`AXES` and the cube are stored with each row. The bounds of every
    fragment's area are written beside the fragments (:func:`fragment_areas`). Rows without usable
    coordinates are kept, in fragment 0.
    """
    placed = df.withColumns(dict(zip(AXES, _axes(lat, lon), strict=True)))
    layout = write_quantile_layout(placed.withColumn(CELL, _morton()), root, n, CELL, prefix=PREFIX, clustered=True)
    bounds = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("least", F.min), ("largest", F.max))]
    layout.scan().groupBy(PART).agg(*bounds).coalesce(1).write.json(f"{root}/_areas")
    return layout


def fragment_areas(layout: Layout) -> DataFrame:
    """The bounds of each fragment that has rows: part, and least and largest of every axis."""
    columns = ", ".join(f"least_{a} double, largest_{a} double" for a in AXES)
    return layout.spark.read.schema(f"{PART} int, {columns}").json(f"{layout.root}/_areas")


def _around(lat: float, lon: float, miles: float, radius: float) -> list[tuple[float, float]]:
    """For each axis the bounds of all places within ``miles``."""
    phi, lam = math.radians(lat), math.radians(lon)
    chord = 2 * math.sin(min(miles / (2 * radius), math.pi / 2))
    reach = chord * (1 + 1e-9) + 1e-9  # rounding must not lose a place at the edge
    return [(x - reach, x + reach) for x in (math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi))]


def fragments_around(layout: Layout, lat: float, lon: float, miles: float, radius: float = EARTH_RADIUS_MILES) -> list[int]:
    """The fragments whose area may hold places within ``miles`` of the point."""
    meets = [(F.col(f"least_{a}") <= hi) & (F.col(f"largest_{a}") >= lo) for a, (lo, hi) in zip(AXES, _around(lat, lon, miles, radius), strict=True)]
    return sorted(r[PART] for r in fragment_areas(layout).where(reduce(Column.__and__, meets)).select(PART).collect())


def places_within(
    layout: Layout, lat: float, lon: float, miles: float, radius: float = EARTH_RADIUS_MILES,
    columns: tuple[str, str] = ("latitude", "longitude"),
) -> DataFrame:
    """Rows of a place layout within ``miles`` of the point (inclusive), with their distance ``miles``.

    Only the fragments around the point are read, and of these the row groups and pages that reach
    into the bounds of the search.
    """
    near = [F.col(a).between(lo, hi) for a, (lo, hi) in zip(AXES, _around(lat, lon, miles, radius), strict=True)]
    found = layout.scan().where(F.col(PART).isin(fragments_around(layout, lat, lon, miles, radius))).where(reduce(Column.__and__, near))
    distance = haversine_miles(*columns, lat, lon, radius)
    return found.where(distance <= F.lit(miles)).withColumn("miles", distance).drop(*AXES, CELL)
