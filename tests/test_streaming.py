"""Stream appends are exactly once: replays are ignored and restarts continue."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from shardframe.operators.averages import averages, rating_totals
from shardframe.operators.layout import open_layout, write_range_layout, write_round_robin_layout
from shardframe.operators.storage import write_load
from shardframe.session import new_run_dir
from shardframe.streaming import jobs

SCHEMA = "userid INT, movieid INT, rating DOUBLE"


def _land(spark, folder, start, count):
    # Made-up rating lines landed as one file.
    rows = [(i, f"{i}::{i % 7}::{(i % 11) / 2}::1500000000") for i in range(start, start + count)]
    spark.createDataFrame(rows, "line_id BIGINT, line STRING").coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def _rows(spark, root, column="v"):
    """What an ordinary reader of the table sees."""
    return sorted(r[column] for r in spark.read.parquet(root).collect())


def test_a_repeated_load_replaces_itself_only(spark):
    root = f"{new_run_dir(spark, 'loads')}/t"
    rows = [spark.createDataFrame([(v, v % 2) for v in some], "v INT, part INT") for some in ([1, 2], [3], [4, 5, 6])]
    for df, load in zip(rows, ("first", "a-0", "a-1"), strict=True):
        write_load(df, root, load, ["part"])
    write_load(rows[2], root, "a-1", ["part"])
    assert _rows(spark, root) == [1, 2, 3, 4, 5, 6]


def test_tables_that_are_not_stored_by_load_are_refused(spark):
    root = f"{new_run_dir(spark, 'plain')}/t"
    rows = spark.createDataFrame([(1,)], "v INT")
    rows.write.parquet(root)
    with pytest.raises(ValueError, match="by load"):
        write_load(rows, root, "a-0")
    with pytest.raises(ValueError, match="load"):
        write_load(rows.withColumn("Load", rows.v), f"{root}2", "a-0")


@pytest.mark.parametrize("job", ["stream_rating_load", "stream_range_insert", "stream_round_robin_insert"])
def test_a_batch_that_was_stored_but_not_committed_adds_nothing(spark, job, tmp_path):
    run = new_run_dir(spark, job)
    base = spark.createDataFrame([(1001, 1, 1.0), (1002, 2, 2.0)], SCHEMA)
    root, checkpoint = f"{run}/t", tmp_path / "checkpoint"
    {"stream_rating_load": lambda: write_load(base, root, "first"), "stream_range_insert": lambda: write_range_layout(base, root, 5),
     "stream_round_robin_insert": lambda: write_round_robin_layout(base, root, 5, ["userid"])}[job]()
    for start in (0, 8):
        _land(spark, f"{run}/in", start, 8)
        getattr(jobs, job)(spark, f"{run}/in", root, str(checkpoint))
    before = sorted(map(tuple, spark.read.parquet(root).collect()))
    # Without the mark of its end, the last batch runs again, as after a crash.
    for name in ("1", ".1.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
    getattr(jobs, job)(spark, f"{run}/in", root, str(checkpoint))
    assert sorted(map(tuple, spark.read.parquet(root).collect())) == before and len(before) == 18


def test_round_robin_stream_matches_one_insert_across_restarts(spark):
    run = new_run_dir(spark, "rr_stream")
    base = spark.createDataFrame([(1001, 1, 1.0), (1002, 2, 2.0), (1003, 3, 3.0)], SCHEMA)
    root = f"{run}/rr"
    write_round_robin_layout(base, root, 5, ["userid"])
    landing, ckpt = f"{run}/landing", f"{run}/ckpt"
    _land(spark, landing, 0, 7)
    _land(spark, landing, 7, 5)
    jobs.stream_round_robin_insert(spark, landing, root, ckpt)
    _land(spark, landing, 12, 9)
    jobs.stream_round_robin_insert(spark, landing, root, ckpt)
    jobs.stream_round_robin_insert(spark, landing, root, ckpt)
    new = sorted((r.userid, r.part) for r in open_layout(spark, root).scan().where("userid < 1000").collect())
    # New row j in line order goes to (C + j) mod 5 with C = 3 base rows.
    assert new == [(j, (3 + j) % 5) for j in range(21)]
    sizes = [r.rows for r in open_layout(spark, root).sizes().collect()]
    assert sum(sizes) == 24 and max(sizes) - min(sizes) <= 1


def test_range_stream(spark):
    run = new_run_dir(spark, "range_stream")
    root = f"{run}/range"
    write_range_layout(spark.createDataFrame([(1, 1, 1.0)], SCHEMA), root, 5)
    landing, ckpt = f"{run}/landing", f"{run}/ckpt"
    _land(spark, landing, 0, 11)
    jobs.stream_range_insert(spark, landing, root, ckpt)
    _land(spark, landing, 11, 11)
    jobs.stream_range_insert(spark, landing, root, ckpt)
    rows = open_layout(spark, root).scan()
    assert rows.count() == 23
    assert rows.where(F.col("part") != F.greatest(F.ceil("rating") - 1, F.lit(0))).count() == 0


def test_two_streams_into_one_table_lose_nothing(spark):
    run = new_run_dir(spark, "two_streams")
    base = spark.createDataFrame([(1001, 1, 1.0)], SCHEMA)
    write_load(base, f"{run}/t", "first")
    write_range_layout(base, f"{run}/range", 5)
    write_round_robin_layout(base, f"{run}/rr", 5, ["userid"])
    for k in range(2):
        _land(spark, f"{run}/in{k}", 10 * k, 10)
        jobs.stream_rating_load(spark, f"{run}/in{k}", f"{run}/t", f"{run}/t-checkpoint{k}")
        jobs.stream_range_insert(spark, f"{run}/in{k}", f"{run}/range", f"{run}/range-checkpoint{k}")
        jobs.stream_round_robin_insert(spark, f"{run}/in{k}", f"{run}/rr", f"{run}/rr-checkpoint{k}")
    for name in ("t", "range", "rr"):
        assert _rows(spark, f"{run}/{name}", "userid") == [*range(20), 1001]


def test_city_stream(spark):
    run = new_run_dir(spark, "city_stream")
    # Made-up business documents.
    rows = [(i, '{"BusinessRecords": [{"business_id": "b%d", "city": "%s"}]}' % (i, c)) for i, c in enumerate(["Marlow", "Other", "MARLOW"])]
    spark.createDataFrame(rows, "record_id BIGINT, payload STRING").write.parquet(f"{run}/in")
    jobs.stream_city_search(spark, f"{run}/in", f"{run}/out", f"{run}/checkpoint", "marlow")
    assert sorted(r.business_id for r in spark.read.parquet(f"{run}/out").collect()) == ["b0", "b2"]


def test_movie_averages_however_the_stream_is_cut(spark, tmp_path):
    run = new_run_dir(spark, "averages")
    base = spark.createDataFrame([(1, 1, 1.0), (2, 1, 2.0), (3, 900, 4.0)], SCHEMA)
    averages(rating_totals(base)).write.parquet(f"{run}/start")
    checkpoint = tmp_path / "checkpoint"

    def update():
        jobs.stream_movie_averages(spark, f"{run}/in", f"{run}/start", f"{run}/now", str(checkpoint), files_per_batch=1)
        return sorted((r.movieid, r.ratings, round(r.mean_rating, 9)) for r in spark.read.parquet(f"{run}/now").collect())

    for start, count in ((0, 5), (5, 1), (6, 30)):
        _land(spark, f"{run}/in", start, count)
        found = update()
    rated = [(1, 1.0), (1, 2.0), (900, 4.0)] + [(i % 7, (i % 11) / 2) for i in range(36)]
    want = {m: [r for k, r in rated if k == m] for m, _ in rated}
    assert found == sorted((m, len(r), round(sum(r) / len(r), 9)) for m, r in want.items())
    # Without the mark of its end, the last batch runs again, as after a crash.
    for name in ("2", ".2.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)
    assert update() == found


def test_tagged_lines_meet_once_however_late_they_arrive(spark, tmp_path):
    run = new_run_dir(spark, "tagged")
    checkpoint = tmp_path / "checkpoint"
    # Made-up lines of two relations; keys 2, 2.0 and -0.0, 0 are equal.
    arriving = [["R, 1, a", "S, 1, x", "S, 2, y", "T, 1, t"], ["R, 2.0, b", "S, 1, x", "R, -0.0, c"], ["R, 1, d", "S, 0, z", "S, key, k"], ["", "s, 1, n"]]
    for n, lines in enumerate(arriving):
        rows = [(10 * n + i, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, jobs.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/in")
        jobs.stream_tagged_join(spark, f"{run}/in", f"{run}/out", str(checkpoint))
    want = [("R, -0.0, c", "S, 0, z"), *[("R, 1, a", "S, 1, x")] * 2, *[("R, 1, d", "S, 1, x")] * 2, ("R, 2.0, b", "S, 2, y")]

    def pairs():
        return sorted((r.left_line, r.right_line) for r in spark.read.schema(jobs.PAIRS_SCHEMA).parquet(f"{run}/out").collect())

    assert pairs() == want
    # A batch that was stored but not recorded runs again and adds nothing.
    for name in ("3", ".3.crc"):
        (checkpoint / "commits" / name).unlink()
    jobs.stream_tagged_join(spark, f"{run}/in", f"{run}/out", str(checkpoint))
    assert pairs() == want
    # The lines are kept in a table, not in the memory of the tasks that join them.
    assert (checkpoint / "lines").exists() and not (checkpoint / "state").exists()
