"""Compaction, layouts by quantiles, and neighbours on the globe."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shardframe.operators.compaction import compact, data_files
from shardframe.operators.layout import insert_range, layout_record, write_quantile_layout, write_range_layout
from shardframe.operators.neighbours import nearby_counts
from shardframe.operators.query import fragments_read, point_query_sweep, range_query
from shardframe.plans import inserts, queries
from shardframe.session import new_run_dir
from tests.conftest import as_multiset, assert_same_rows


def test_compaction_keeps_rows_and_merges_files(spark, small_dir):
    found = inserts.layout_compaction(spark, small_dir)
    assert_same_rows(found.select("part", "rows"), small_dir, inserts.COMPACTED_ROWS_SQL)
    for r in found.collect():
        assert r.files_after == (1 if r.rows else 0) <= r.files_before


def test_compaction_replaces_files_and_nothing_else(spark):
    run = new_run_dir(spark, "compaction")
    rows = spark.range(2000).select(F.col("id").alias("k"), F.lit(4.5).alias("rating"))
    layout = insert_range(write_range_layout(rows, f"{run}/a", 5), rows)
    before, record = as_multiset(layout.scan().collect()), layout_record(spark, layout.root)
    files = data_files(layout).first()["files"]
    merged = compact(layout)
    assert as_multiset(merged.scan().collect()) == before == as_multiset(spark.read.parquet(merged.root).select("k", "rating", "part").collect())
    assert data_files(merged).first()["files"] == 1 < files and layout_record(spark, merged.root) == record
    assert data_files(compact(merged, file_bytes=2000)).first()["files"] > 1
    assert compact(write_range_layout(rows.limit(0), f"{run}/c", 5)).row_count() == 0


def test_rows_are_not_sorted_to_be_written(spark, monkeypatch):
    name, during = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(name), DataFrameWriter.parquet

    def noted(writer, *args, **kwargs):
        during.append(spark.conf.get(name))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rows = spark.range(50).select((F.col("id") / 10).alias("rating"))
    layout = compact(insert_range(write_range_layout(rows, f"{new_run_dir(spark, 'unsorted')}/a", 5), rows))
    assert layout.row_count() == 100 and during == ["8"] * 4 and spark.conf.get(name) == before


def test_time_layout(spark, small_dir):
    found = queries.time_layout_range_query(spark, small_dir)
    assert_same_rows(found.drop("part"), small_dir, queries.RATINGS_OF_2020_SQL)
    ranges = found.groupBy("part").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).orderBy("part").collect()
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))


def test_quantile_layout_reads_only_the_fragments_in_range(spark):
    run = new_run_dir(spark, "quantiles")
    rows = spark.range(1000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"))
    layout = write_quantile_layout(rows, f"{run}/q", 5, "k")
    assert all(180 <= r.rows <= 220 for r in layout.sizes().collect())
    for lo, hi in ((0, 1000), (150, 450), (layout.cuts[1], layout.cuts[1]), (layout.cuts[1] + 1, layout.cuts[2]), (2000, 3000)):
        got = sorted(r.k for r in range_query([layout], lo, hi, "k", ["k"]).collect())
        assert got == [k for k in range(1, 1000) if lo <= k <= hi]
    assert fragments_read(layout, layout.cuts[1] + 1, layout.cuts[2]).first() == (1, 5)
    assert write_quantile_layout(rows.limit(0), f"{run}/e", 5, "k").row_count() == 0


def test_queries_by_another_column_read_every_fragment(spark):
    run = new_run_dir(spark, "other-column")
    rows = spark.range(1000).select(F.col("id").alias("ts"), (F.col("id") % 10 / 2).alias("rating"))
    layouts = [write_quantile_layout(rows, f"{run}/time", 5, "ts"), write_range_layout(rows, f"{run}/rating", 5)]
    for layout in layouts:
        assert range_query([layout], 1.0, 2.0, "rating", ["ts"]).count() == 300
        assert range_query([layout], 100, 199, "ts", ["ts"]).count() == 100
        assert point_query_sweep([layout], [0.5, 4.0], "rating", ["ts"]).count() == 200
        assert point_query_sweep([layout], [3, 700], "ts", ["ts"]).count() == 2


def test_sweep_reads_only_the_fragments_of_its_values(spark):
    run = new_run_dir(spark, "sweep")
    # Made-up ratings, with keys that equal nothing among them.
    rows = spark.createDataFrame([(i, r) for i, r in enumerate([0.0, 1.0, 1.5, 2.0, 3.3, 4.5, 5.0] * 3)], "k INT, rating DOUBLE")
    layout = write_range_layout(rows, f"{run}/range", 5)
    found = point_query_sweep([layout], [1.0, 4.5, 7.0, float("nan")], columns=["k"])
    assert sorted({(r.value, r.fragment) for r in found.collect()}) == [(1.0, "RangeRatingsPart0"), (4.5, "RangeRatingsPart4")]
    assert found.count() == 6
    assert sorted(r.part for r in layout.scan().where(layout.values_filter([1.0, 4.5, 7.0])).select("part").distinct().collect()) == [0, 4]
    assert point_query_sweep([layout], [], columns=["k"]).count() == point_query_sweep([layout], [7.0], columns=["k"]).count() == 0


def test_neighbours_across_the_date_line_and_the_pole(spark):
    # Made-up places: (id, is a hotel, is a restaurant, latitude, longitude).
    rows = [
        (1, True, False, 0.0, 179.999), (2, False, True, 0.0, -179.999),
        (3, True, False, 89.999, 0.0), (4, False, True, 89.999, 180.0),
        (5, True, True, 10.0, 10.0), (6, False, True, 10.0, 10.0), (7, True, True, 20.0, 20.0),
        (8, True, False, None, 10.0), (9, True, None, float("nan"), 10.0), (10, True, False, 10.01, 10.0),
    ]
    points = spark.createDataFrame(rows, "id INT, hotel BOOLEAN, food BOOLEAN, latitude DOUBLE, longitude DOUBLE")
    found = nearby_counts(points, "id", F.col("hotel"), F.col("food"), miles=1.0).collect()
    got = {r.id: (r.neighbours, r.nearest_miles and round(r.nearest_miles, 2)) for r in found}
    assert got == {1: (1, 0.14), 3: (1, 0.14), 5: (1, 0.0), 7: (0, None), 8: (0, None), 9: (0, None), 10: (2, 0.69)}
