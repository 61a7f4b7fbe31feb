"""Plan shape: pruning reaches the scan, no Python runs per row, no single-task funnels."""

from __future__ import annotations

from pyspark.sql import functions as F

from shardframe.operators.layout import write_range_layout, write_round_robin_layout
from shardframe.operators.places import places_within, write_place_layout
from shardframe.operators.query import range_query
from shardframe.plans import relational, search
from shardframe.plans.common import table
from shardframe.session import new_run_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows_scanned(df) -> int:
    """How many rows the scans of ``df`` hand on: those of the row groups that were read."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_range_query_prunes_fragments_and_pushes_filters(spark, small_dir):
    run = new_run_dir(spark, "plans")
    ratings = table(spark, small_dir, "movie_ratings").select("userid", "movieid", "rating")
    rng = write_range_layout(ratings, f"{run}/range", 5, invalid="drop")
    rr = write_round_robin_layout(ratings, f"{run}/rr", 5, ["userid", "movieid", "rating"])
    plan = _plan(range_query([rng, rr], 1.5, 3.5))
    assert "PartitionFilters: [isnotnull(part" in plan and "(part#" in plan
    assert "GreaterThanOrEqual(rating,1.5)" in plan and "LessThanOrEqual(rating,3.5)" in plan
    assert "ReadSchema: struct<userid:int,movieid:int,rating:double>" in plan


def test_no_python_in_search_plans(spark, small_dir):
    for job in (search.city_search, search.nearby_category_search, search.radius_search):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Exchange" not in plan


def test_radius_band_reaches_the_scan(spark, small_dir):
    plan = _plan(search.radius_search(spark, small_dir))
    assert "PushedFilters" in plan and "latitude" in plan.split("PushedFilters")[1].split("]")[0]


def test_positions_need_no_single_task_sort(spark, small_dir):
    # The rows themselves are never in one partition; only the small table of file offsets is.
    plan = _plan(relational.parallel_sort(spark, small_dir))
    rows, offsets = plan.split("Window", 1)
    assert "SinglePartition" not in rows and "SinglePartition" in offsets


def test_lookups_pass_over_row_groups_without_the_value(spark):
    run = new_run_dir(spark, "lookup")
    # Every file holds users of the whole span, so that smallest and largest values rule out none.
    rows = spark.range(80_000, numPartitions=8).select((F.col("id") % 5000 * 8 + F.spark_partition_id()).alias("userid"), F.col("id").alias("k"), F.lit(1.0).alias("rating"))
    rows.write.parquet(f"{run}/rows")
    spark.conf.set("parquet.enable.dictionary", "false")
    read = {}
    for lookup in ((), ("userid",)):
        layout = write_round_robin_layout(spark.read.parquet(f"{run}/rows"), f"{run}/rr{len(lookup)}", 2, "storage", lookup=lookup)
        found = layout.scan().where("userid = 8003")
        assert found.count() == 2
        read[lookup] = _rows_scanned(found)
    spark.conf.unset("parquet.enable.dictionary")
    assert read["userid",] <= read[()] / 4


def test_radius_search_reads_few_row_groups(spark):
    # Made-up places all over the globe.
    rows = spark.range(40_000).select(F.col("id"), (F.rand(1) * 180 - 90).alias("latitude"), (F.rand(2) * 360 - 180).alias("longitude"))
    layout = write_place_layout(rows, f"{new_run_dir(spark, 'places')}/p", 16)
    near = places_within(layout, 10.0, 179.9, 300.0)
    assert near.count() > 10 and _rows_scanned(near) < 40_000 / 8
