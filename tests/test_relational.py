"""Sort, joins and the tagged-record join, including hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shardframe.operators.bounds import combined_key_bounds, equal_width_counts, key_bounds, quantile_cuts
from shardframe.operators.relational import equi_join, sort_table, tagged_join
from shardframe.session import new_run_dir
from shardframe.sources.tagged import parse_tagged_lines

# Made-up mixed-relation lines: two R lines and two S lines share key 1.
TAGGED = ["R, 1, ash", "R, 1, birch", "S, 1.0, 10, x", "S, 1, 20, y", "R, 2, cedar", "R, 2, elm", "S, 3, 30, z", "T, 1, t", "", "S, key, 1"]


def _tagged(spark):
    return parse_tagged_lines(spark.createDataFrame([(i, l) for i, l in enumerate(TAGGED)], "line_id BIGINT, line STRING"))


def test_tagged_join(spark):
    got = sorted((r.key, r.left_line, r.right_line) for r in tagged_join(_tagged(spark), "R", "S").collect())
    assert len(got) == 4 and all(k == 1.0 for k, _, _ in got)
    assert (1.0, "R, 1, ash", "S, 1.0, 10, x") in got
    swapped = tagged_join(_tagged(spark), "S", "R").collect()
    assert sorted((r.right_line, r.left_line) for r in swapped) == sorted((l, r) for _, l, r in got)


def test_tagged_join_needs_two_tags_when_none_given(spark):
    with pytest.raises(ValueError):
        tagged_join(_tagged(spark))


def test_hot_key_is_split_by_the_join(spark):
    # Made-up skewed relation: key 0 holds most of the big side.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    big = spark.range(200_000, numPartitions=8).selectExpr("if(id % 10 = 0, id, 0) as bk", "id as v")
    small = spark.createDataFrame([(0, "a"), (0, "b"), (10, "c"), (20, "d")], "sk BIGINT, w STRING")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = equi_join(big, small, "bk", "sk")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.groupBy("w").count().orderBy("w").collect() == [("a", 180_001), ("b", 180_001), ("c", 1), ("d", 1)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_equi_join_keeps_both_keys_and_suffixes_clashes(spark):
    left = spark.createDataFrame([(1, 1, 4.0), (2, 1, 3.0), (3, None, 2.0), (4, 9, 1.0)], "userid INT, movieid INT, rating DOUBLE")
    right = spark.createDataFrame([(1, "A", 5), (1, "A2", 6), (None, "N", 7)], "movieid1 INT, title STRING, rating INT")
    j = equi_join(left, right, "movieid", "movieid1")
    assert j.columns == ["userid", "movieid", "rating", "movieid1", "title", "rating_right"]
    assert j.count() == 4
    self_join = equi_join(left, left, "userid", "userid")
    assert self_join.columns[:3] == ["userid", "movieid", "rating"] and self_join.count() == 4


def test_sort_positions_and_file_order(spark):
    run = new_run_dir(spark, "sort")
    rows = [(i, float(i % 3) if i % 7 else None) for i in range(500)] + [(999, float("nan"))]
    df = spark.createDataFrame(rows, "id INT, k DOUBLE").repartition(5)
    out = sort_table(df, "k", f"{run}/sorted").orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 502))
    keys = [r.k for r in out]
    numbers = [k for k in keys if k is not None and k == k]
    assert numbers == sorted(numbers)
    assert keys[len(numbers)] != keys[len(numbers)]  # NaN after the numbers
    assert all(k is None for k in keys[len(numbers) + 1 :])
    files = sorted(spark.read.parquet(f"{run}/sorted").inputFiles())
    by_file = [spark.read.parquet(f).select("k").collect() for f in files]
    flat = [r.k for part in by_file for r in part]
    assert [k for k in flat if k is not None and k == k] == numbers


def test_hot_sort_key_spreads_over_files(spark):
    # Every row has the same key; without the tie-breaker one sort partition would hold them all.
    # Adaptive coalescing is switched off here so the sort's own partitioning is visible.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        run = new_run_dir(spark, "hot_sort")
        df = spark.range(20000).select(F.lit(4.0).alias("k"), "id").repartition(8)
        sort_table(df, "k", f"{run}/sorted")
        assert len(spark.read.parquet(f"{run}/sorted").inputFiles()) > 1
    finally:
        spark.conf.set(key, before)


def test_bounds(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (-0.5,)], "rating DOUBLE")
    r = key_bounds(df, "rating").first()
    assert r.min_value == -0.5 and r.max_value != r.max_value
    counts = {r.bucket: r.rows for r in equal_width_counts(df, "rating").collect()}
    assert counts == {0: 1, 1: 0, 2: 0, 3: 0, 4: 1, None: 2}
    a = spark.createDataFrame([(3,), (None,)], "k INT")
    b = spark.createDataFrame([(-2,), (7,)], "k INT")
    assert tuple(combined_key_bounds([(a, "k"), (b, "k")]).first()) == (-2, 7)


def test_quantile_cuts(spark):
    df = spark.range(100000).select(F.col("id").alias("ts"))
    cuts = [r.ts_cut for r in quantile_cuts(df, "ts", 5).orderBy("cut").collect()]
    for c, v in enumerate(cuts, start=1):
        assert abs((v + 1) - c * 20000) <= 1000
