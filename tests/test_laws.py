"""Properties of the jobs' results that hold whatever the data: sort order, positions,
round-robin balance, estimates and cut points."""

from __future__ import annotations

import math
from shardframe.plans import queries, relational
from shardframe.plans.common import table


def test_parallel_sort_laws(spark, small_dir):
    out = relational.parallel_sort(spark, small_dir).orderBy("position").collect()
    src = table(spark, small_dir, "movie_ratings")
    assert [r.position for r in out] == list(range(1, src.count() + 1))

    def rank(v):
        return (2, 0) if v is None else (1, 0) if math.isnan(v) else (0, v)

    keys = [rank(r.rating) for r in out]
    assert keys == sorted(keys)
    assert sorted(map(repr, (tuple(r)[1:] for r in out))) == sorted(map(repr, map(tuple, src.collect())))


def _py2_value(v) -> str:
    return "None" if v is None else repr(v)


def test_sort_export_laws(spark, small_dir):
    out = relational.parallel_sort_export(spark, small_dir).orderBy("position").collect()
    src = table(spark, small_dir, "movie_ratings").select("userid", "movieid", "rating").collect()
    expected = sorted("".join(_py2_value(v) + "," for v in r) for r in src)
    assert sorted(r.line for r in out) == expected
    ratings = [r.line.split(",")[2] for r in out]

    def rank(text):
        return (2, 0) if text == "None" else (1, 0) if text == "nan" else (0, float(text))

    assert [rank(t) for t in ratings] == sorted(rank(t) for t in ratings)


def test_sorted_join_laws(spark, small_dir):
    out = relational.sorted_join_output(spark, small_dir).orderBy("position").collect()
    ids = [r.movieid for r in out]
    assert ids == sorted(ids) and [r.position for r in out] == list(range(1, len(out) + 1))
    assert len(out) == relational.parallel_join(spark, small_dir).count()


def test_time_cuts(spark, small_dir):
    ts = [r.ts for r in table(spark, small_dir, "movie_ratings").select("ts").collect()]
    n = len(ts)
    cuts = sorted((r.cut, r.ts_cut) for r in relational.approx_time_range_bounds(spark, small_dir).collect())
    assert [c for c, _ in cuts] == [1, 2, 3, 4]
    for c, v in cuts:
        assert v in set(ts)
        assert abs(sum(1 for t in ts if t <= v) - c * n / 5) <= 0.01 * n


def test_storage_order_round_robin_matches_file_order(spark, small_dir):
    import os
    from collections import Counter

    import pyarrow.parquet as pq

    from shardframe.plans.layouts import round_robin_storage_order

    rows = pq.read_table(os.path.join(small_dir, "movie_ratings.parquet"), columns=["userid", "movieid", "rating"]).to_pylist()
    want = Counter((k % 5, r["userid"], r["movieid"], repr(r["rating"])) for k, r in enumerate(rows))
    got = Counter((r.part, r.userid, r.movieid, repr(r.rating)) for r in round_robin_storage_order(spark, small_dir).collect())
    assert got == want


def test_table_text_export(spark, small_dir):
    lines = sorted(r.line for r in relational.table_text_export(spark, small_dir).collect())
    rows = table(spark, small_dir, "movie_catalog").collect()

    def py2(v):
        if v is None:
            return "None"
        if isinstance(v, str):
            return repr(v.encode("utf-8"))[1:]
        return str(v)

    assert lines == sorted("".join(py2(v) + "," for v in (r.movieid1, r.title, r.genre)) for r in rows)
