"""The 20-rating golden case: fragments, metadata, inserts and queries for n = 5."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shardframe.functions.partition import equal_width_bucket, range_fragment, range_fragment_of_value
from shardframe.operators.layout import (
    STORAGE_ORDER,
    insert_range,
    insert_round_robin,
    open_layout,
    write_range_layout,
    write_round_robin_layout,
)
from shardframe.operators.query import point_query, range_query
from shardframe.session import new_run_dir

# Twenty made-up ratings that cover every half step; movieid is the position.
RATINGS = [2, 0, 4.5, 3, 1, 5, 2.5, 0.5, 4, 3.5, 1.5, 5, 3, 2, 4.5, 0, 1, 3.5, 2.5, 4]
RANGE_FRAGMENTS = {0: [2, 5, 8, 16, 17], 1: [1, 11, 14], 2: [4, 7, 13, 19], 3: [9, 10, 18, 20], 4: [3, 6, 12, 15]}
ROUND_ROBIN_FRAGMENTS = {0: [1, 6, 11, 16], 1: [2, 7, 12, 17], 2: [3, 8, 13, 18], 3: [4, 9, 14, 19], 4: [5, 10, 15, 20]}
EQUAL_WIDTH_BUCKETS = {0: [2, 8, 16], 1: [5, 11, 17], 2: [1, 7, 14, 19], 3: [4, 10, 13, 18], 4: [3, 6, 9, 12, 15, 20]}
SCHEMA = "userid INT, movieid INT, rating DOUBLE"


@pytest.fixture()
def ratings(spark):
    return spark.createDataFrame([(1, i + 1, float(r)) for i, r in enumerate(RATINGS)], SCHEMA)


@pytest.fixture()
def run(spark):
    return new_run_dir(spark, "golden")


def _by_part(df):
    out = {}
    for r in df.select("part", "movieid").collect():
        out.setdefault(r.part, []).append(r.movieid)
    return {k: sorted(v) for k, v in out.items()}


def test_range_fragments(ratings, run):
    layout = write_range_layout(ratings, f"{run}/range", 5)
    assert _by_part(layout.scan()) == RANGE_FRAGMENTS


def test_round_robin_fragments_in_load_order(ratings, run):
    layout = write_round_robin_layout(ratings, f"{run}/rr", 5, [F.col("movieid")])
    assert _by_part(layout.scan()) == ROUND_ROBIN_FRAGMENTS


def test_round_robin_in_storage_order(spark, ratings, run):
    ratings.coalesce(1).write.parquet(f"{run}/base")
    layout = write_round_robin_layout(spark.read.parquet(f"{run}/base"), f"{run}/rr", 5, STORAGE_ORDER)
    assert _by_part(layout.scan()) == ROUND_ROBIN_FRAGMENTS


def test_equal_width_buckets(ratings):
    b = ratings.select("movieid", equal_width_bucket("rating", 0.0, 5.0, 5).alias("part"))
    assert _by_part(b) == EQUAL_WIDTH_BUCKETS


def test_metadata(ratings, run):
    rng = write_range_layout(ratings, f"{run}/range", 5)
    assert [tuple(r) for r in rng.bounds().orderBy("partitionnum").collect()] == [(i, float(i), float(i + 1)) for i in range(5)]
    rr = write_round_robin_layout(ratings, f"{run}/rr", 5, ["movieid"])
    assert tuple(rr.cursor().first()) == (5, 0)


def test_layout_records(spark, ratings, run):
    from shardframe.operators.layout import layout_record

    write_range_layout(ratings, f"{run}/range", 5)
    rec = layout_record(spark, f"{run}/range")
    assert rec["scheme"] == "range" and rec["n"] == 5 and (rec["lo"], rec["hi"]) == (0.0, 5.0)
    assert rec["bounds"] == [[i, float(i), float(i + 1)] for i in range(5)] and "part" in rec["schema"]
    write_round_robin_layout(ratings.limit(13), f"{run}/rr", 5, ["movieid"])
    rec = layout_record(spark, f"{run}/rr")
    assert rec["scheme"] == "round_robin" and rec["n"] == 5 and rec["cursor"] == 3


def test_round_robin_inserts_continue_the_cursor(spark, ratings, run):
    rr = write_round_robin_layout(ratings, f"{run}/rr", 5, ["movieid"])
    parts = []
    for _ in range(3):
        rr = insert_round_robin(rr, spark.createDataFrame([(100, 1, 3.0)], SCHEMA), ["userid"])
        parts.append(rr.scan().where("userid = 100").count())
    placed = sorted(r.part for r in rr.scan().where("userid = 100").collect())
    assert placed == [0, 1, 2] and parts == [1, 2, 3]


def test_range_inserts(spark, ratings, run):
    rng = write_range_layout(ratings, f"{run}/range", 5)
    rng = insert_range(rng, spark.createDataFrame([(100, 2, 3.0), (100, 2, 0.0)], SCHEMA))
    placed = {r.rating: r.part for r in rng.scan().where("userid = 100").collect()}
    assert placed == {3.0: 2, 0.0: 0}
    assert rng.row_count() == 22


def test_range_and_point_queries(ratings, run):
    rng = write_range_layout(ratings, f"{run}/range", 5)
    rr = write_round_robin_layout(ratings, f"{run}/rr", 5, ["movieid"])
    rows = range_query([rng, rr], 1.5, 3.5).collect()
    assert len(rows) == 18
    assert sorted({r.movieid for r in rows}) == [1, 4, 7, 10, 11, 13, 14, 18, 19]
    points = sorted(tuple(r) for r in point_query([rng, rr], 4.5).collect())
    assert points == [
        ("RangeRatingsPart4", 1, 3, 4.5),
        ("RangeRatingsPart4", 1, 15, 4.5),
        ("RoundRobinRatingsPart2", 1, 3, 4.5),
        ("RoundRobinRatingsPart4", 1, 15, 4.5),
    ]


def test_reversed_and_outside_ranges_return_nothing(ratings, run):
    rng = write_range_layout(ratings, f"{run}/range", 5)
    assert range_query([rng], 3.5, 1.5).count() == 0
    assert range_query([rng], 6.0, 9.0).count() == 0
    assert range_query([rng], -3.0, 0.0).count() == 2


def test_point_query_reads_one_fragment(ratings, run):
    rng = write_range_layout(ratings, f"{run}/range", 5)
    plan = point_query([rng], 4.5)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "part" in plan
    assert "(part#" in plan and ">= 4)" in plan and "<= 4)" in plan


@pytest.mark.parametrize("n", [0, -1, 1.5, True, "5"])
def test_fragment_count_is_checked_before_writing(spark, ratings, run, n):
    with pytest.raises(ValueError):
        write_range_layout(ratings, f"{run}/range", n)
    with pytest.raises(ValueError):
        write_round_robin_layout(ratings, f"{run}/rr", n, ["movieid"])
    from shardframe.session import path_exists

    assert not path_exists(spark, f"{run}/range") and not path_exists(spark, f"{run}/rr")


@pytest.mark.parametrize("n", [1, 3, 12, 25])
def test_other_fragment_counts(spark, ratings, run, n):
    rng = write_range_layout(ratings, f"{run}/range{n}", n)
    sizes = {r.part: r.rows for r in rng.sizes().collect()}
    assert len(sizes) == n and sum(sizes.values()) == 20
    for r in rng.scan().collect():
        lo, hi = r.part * 5 / n, (r.part + 1) * 5 / n
        assert (lo < r.rating <= hi) or (r.part == 0 and r.rating == 0)
    rr = write_round_robin_layout(ratings, f"{run}/rr{n}", n, ["movieid"])
    rr_sizes = [r.rows for r in rr.sizes().collect()]
    assert len(rr_sizes) == n and max(rr_sizes) - min(rr_sizes) <= 1


def test_boundary_values_go_to_the_lower_fragment():
    assert [range_fragment_of_value(x, 5) for x in (0.0, 1.0, 1.01, 2.0, 5.0)] == [0, 0, 1, 1, 4]
    assert [range_fragment_of_value(x, 12) for x in (0.0, 2.5, 5.0)] == [0, 5, 11]
    # Exact arithmetic check over every half step and n from 1 to 200 (multiply first).
    from fractions import Fraction

    for n in range(1, 201):
        for k in range(11):
            x = k / 2
            exact = max(math.ceil(Fraction(k, 2) * n / 5) - 1, 0)
            assert range_fragment_of_value(x, n) == exact


def test_invalid_ratings_raise_by_default_and_drop_on_request(spark, run):
    # Made-up rows with a null, a NaN and two out-of-domain ratings.
    bad = spark.createDataFrame([(1, 1, None), (1, 2, float("nan")), (1, 3, -0.5), (1, 4, 5.5), (1, 5, 2.0)], SCHEMA)
    with pytest.raises(Exception):
        write_range_layout(bad, f"{run}/strict", 5)
    kept = write_range_layout(bad, f"{run}/lenient", 5, invalid="drop")
    assert [tuple(r) for r in kept.scan().collect()] == [(1, 5, 2.0, 1)]
    assert bad.select(range_fragment("rating", 5).alias("p")).where("p IS NOT NULL").count() == 1


def test_existing_layout_is_kept_unless_overwrite(ratings, run):
    write_range_layout(ratings, f"{run}/range", 5)
    with pytest.raises(FileExistsError):
        write_range_layout(ratings, f"{run}/range", 5)
    again = write_range_layout(ratings, f"{run}/range", 3, mode="overwrite")
    assert again.n == 3 and again.row_count() == 20


def test_empty_input_gives_n_empty_fragments(spark, run):
    empty = spark.createDataFrame([], SCHEMA)
    rng = write_range_layout(empty, f"{run}/range", 5)
    assert [tuple(r) for r in rng.sizes().orderBy("part").collect()] == [(i, 0) for i in range(5)]
    rr = write_round_robin_layout(empty, f"{run}/rr", 5, ["movieid"])
    assert tuple(rr.cursor().first()) == (5, 0)
    assert open_layout(rr.spark, rr.root).scan().count() == 0


def test_all_keys_equal_and_duplicates(spark, run):
    same = spark.createDataFrame([(1, 1, 2.5)] * 7, SCHEMA)
    rng = write_range_layout(same, f"{run}/range", 5)
    assert {r.part: r.rows for r in rng.sizes().collect()} == {0: 0, 1: 0, 2: 7, 3: 0, 4: 0}
    rr = write_round_robin_layout(same, f"{run}/rr", 5, ["movieid"])
    assert sorted(r.rows for r in rr.sizes().collect()) == [1, 1, 1, 2, 2]
    assert tuple(rr.cursor().first()) == (5, 2)
