"""City, category and radius searches on a small made-up set of businesses."""

from __future__ import annotations

import pytest

from shardframe.functions.geo import haversine_miles
from shardframe.operators.search import (
    category_search,
    city_report_lines,
    city_search,
    name_report_lines,
    nearby_category_search,
    within_radius,
)

SCHEMA = "name STRING, full_address STRING, city STRING, state STRING, categories ARRAY<STRING>, latitude DOUBLE, longitude DOUBLE"
WANTED = ["Fashion", "Food", "Cafes"]


@pytest.fixture()
def businesses(spark):
    # Made-up businesses around (40, 50), with the edge cases the searches must handle.
    rows = [
        ("Alpha", "1 Main St\nTempe", "Tempe", "AZ", ["Fashion", "Food", "Cafes"], 40.0, 50.0),
        ("Bravo", "2 Main St", "South TEMPE", "AZ", ["Cafes", "Food", "Fashion", "Bars"], 41.0, 50.0),
        ("Charlie", "3 Main St", "Mesa", "AZ", ["Fashion", "Food", "Cafes"], 42.0, 50.0),
        ("Delta", "4 Main St", "Phoenix", "AZ", ["Food", "Cafes"], 40.0, 50.0),
        ("Echo", "5 Main St", None, "AZ", ["fashion", "food", "cafes"], 40.0, 50.0),
        ("Foxtrot", "6 Main St", "Mesa", "AZ", ["Fashion", "Food", "Cafes"], None, 50.0),
        ("Straße", None, "Tempé", None, None, 40.0, 50.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_city_search_is_unanchored_and_case_blind(businesses):
    assert sorted(r.name for r in city_search(businesses, "tempe").collect()) == ["Alpha", "Bravo"]
    assert sorted(r.name for r in city_search(businesses, "TEMP[EÉ]").collect()) == ["Alpha", "Bravo", "Straße"]


def test_reports_upper_case_with_full_mapping(businesses):
    lines = sorted(r.value for r in city_report_lines(city_search(businesses, "temp")).collect())
    assert lines == ["ALPHA$1 MAIN ST\nTEMPE$TEMPE$AZ", "BRAVO$2 MAIN ST$SOUTH TEMPE$AZ", "STRASSE$$TEMPÉ$"]
    assert sorted(r.value for r in name_report_lines(businesses.where("name = 'Straße'")).collect()) == ["STRASSE"]


def test_category_search(businesses):
    assert sorted(r.name for r in category_search(businesses, WANTED).collect()) == ["Alpha", "Bravo", "Charlie", "Foxtrot"]
    assert category_search(businesses, []).count() == 0


def test_distances(spark, businesses):
    d = {r.name: r.m for r in businesses.select("name", haversine_miles("latitude", "longitude", 40.0, 50.0).alias("m")).collect()}
    assert d["Alpha"] == 0.0 and abs(d["Bravo"] - 69.10) < 0.01 and abs(d["Charlie"] - 138.20) < 0.01
    assert d["Foxtrot"] is None


def test_nearby_search(businesses):
    assert sorted(r.name for r in nearby_category_search(businesses, WANTED, 40.0, 50.0, 100.0).collect()) == ["Alpha", "Bravo"]
    assert [r.name for r in nearby_category_search(businesses, WANTED, 40.0, 50.0, 0.0).collect()] == ["Alpha"]
    assert nearby_category_search(businesses, [], 40.0, 50.0, 100.0).count() == 0


def test_date_line_and_pole(spark):
    rows = [("east", 179.99, -16.8), ("west", -179.99, -16.8), ("pole", 0.0, 89.99)]
    df = spark.createDataFrame([(n, lon, lat) for n, lon, lat in rows], "name STRING, longitude DOUBLE, latitude DOUBLE")
    near = {r.name for r in within_radius(df, -16.8, 179.99, 2.0).collect()}
    assert near == {"east", "west"}
    # Across the pole the two points are 0.02 degrees apart: about 1.38 miles.
    assert {r.name for r in within_radius(df, 89.99, 180.0, 1.5).collect()} == {"pole"}
    assert within_radius(df, 89.99, 180.0, 1.3).count() == 0


def test_radius_prefilter_never_drops_a_match(spark):
    import random

    rnd = random.Random(7)
    # Made-up random points, including a few beyond the poles as dirty data holds.
    pts = [(i, rnd.uniform(-95, 95), rnd.uniform(-180, 180)) for i in range(3000)]
    df = spark.createDataFrame(pts, "id INT, latitude DOUBLE, longitude DOUBLE")
    for lat0, lon0, miles in [(33.42, -111.93, 1500.0), (89.0, 0.0, 500.0), (-60.0, 179.0, 2500.0)]:
        full = df.withColumn("m", haversine_miles("latitude", "longitude", lat0, lon0)).where(f"m <= {miles}")
        assert {r.id for r in within_radius(df, lat0, lon0, miles).collect()} == {r.id for r in full.collect()}
