"""Raw-line parsers and the JSON document loader, with their rejection reasons."""

from __future__ import annotations

import pytest
from shardframe.sources.lines import read_lines
from shardframe.sources.ratings import classify_rating_lines, load_ratings, parse_rating_lines
from shardframe.sources.tagged import classify_tagged_lines, parse_tagged_lines, tagged_line_quarantine
from shardframe.session import new_run_dir

# Made-up raw rating lines, one per case.
RATING_LINES = [
    ("1::10::4.5::1500000000", None),
    ("2::11::4::1500000001\r", None),
    ("3::12:: 4.0 ::1500000002", None),
    ("4::13::NaN::1500000003", None),
    ("5::14::-0.5::1500000004", None),
    ("6::15::3.3::1500000005", None),
    ("", "blank"),
    ("   ", "blank"),
    ("7::16::4", "field_count"),
    ("8::17::4::1::extra", "field_count"),
    ("9:18:4:1500000006", "field_count"),
    ("x9::18::4::1500000006", "userid"),
    ("3000000000::18::4::1500000006", "userid"),
    ("9::id::4::1500000006", "movieid"),
    ("9::18::four::1500000006", "rating"),
    ("9::18::::1500000006", "rating"),
    ("9::18::4::15000  # comment", "timestamp"),
    ("9::18::4::\r\r", "timestamp"),
]


def _lines(spark, rows):
    return spark.createDataFrame([(i, line) for i, (line, _) in enumerate(rows)], "line_id BIGINT, line STRING")


def test_rating_line_reasons(spark):
    got = {r.line_id: r.reason for r in classify_rating_lines(_lines(spark, RATING_LINES)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(RATING_LINES)}


def test_rating_values(spark):
    rows = {r.userid: (r.movieid, r.rating) for r in parse_rating_lines(_lines(spark, RATING_LINES)).collect()}
    assert rows[1] == (10, 4.5) and rows[2] == (11, 4.0) and rows[3] == (12, 4.0)
    assert rows[4][1] != rows[4][1]  # NaN is kept
    assert rows[5] == (14, -0.5) and rows[6] == (15, 3.3)
    assert len(rows) == 6


def test_load_appends_and_replaces(spark):
    run = new_run_dir(spark, "loads")
    lines = _lines(spark, RATING_LINES)
    load_ratings(lines, f"{run}/t", mode="append", malformed="drop")
    load_ratings(lines, f"{run}/t", mode="append", malformed="drop")
    assert spark.read.parquet(f"{run}/t").count() == 12
    load_ratings(lines, f"{run}/t", mode="overwrite", malformed="drop")
    assert spark.read.parquet(f"{run}/t").count() == 6
    with pytest.raises(ValueError):
        load_ratings(lines, f"{run}/t", mode="ignore")


def test_load_order_is_storage_order(spark):
    run = new_run_dir(spark, "load_order")
    rows = [(i, f"{i}::1::4::1") for i in range(50, 0, -1)]
    lines = spark.createDataFrame(rows, "line_id BIGINT, line STRING").repartition(4)
    load_ratings(lines, f"{run}/t", mode="overwrite", order_by="line_id", malformed="drop")
    from shardframe.operators.ordering import storage_positions

    ordered = storage_positions(spark.read.parquet(f"{run}/t"), "pos", 0).orderBy("pos").collect()
    assert [r.userid for r in ordered] == list(range(1, 51))


def test_text_files_numbered_in_file_order(spark):
    run = new_run_dir(spark, "text")
    spark.createDataFrame([(f"line {i}",) for i in range(30)], "value STRING").coalesce(1).write.text(f"{run}/a")
    got = read_lines(spark, f"{run}/a").orderBy("line_id").collect()
    assert [r.line for r in got] == [f"line {i}" for i in range(30)] and [r.line_id for r in got] == list(range(30))


def test_tagged_lines(spark):
    # Made-up mixed-relation lines.
    rows = [
        ("R, 2, a", None, 2.0),
        ("S, 2.0, b", None, 2.0),
        ("S,  2, c", None, 2.0),
        ("T, 2, d", None, 2.0),
        ("S,1,2,x", "field_count", None),
        ("S, key7, x", "key", None),
        ("", "blank"),
        ("R, 9007199254740993, big", None, 9007199254740992.0),
        ("R, -0.0, zero", None, 0.0),
    ]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "line_id BIGINT, line STRING")
    got = {r.line_id: (r.reason, r.key) for r in classify_tagged_lines(df).collect()}
    for i, row in enumerate(rows):
        assert got[i][0] == row[1]
        if row[1] is None:
            assert got[i][1] == row[2]


def test_strict_load_ends_at_a_malformed_line(spark):
    run = new_run_dir(spark, "strict")
    lines = spark.createDataFrame([(0, "1::2::3.5::1"), (1, ""), (2, "1::2::3.5")], "line_id BIGINT, line STRING")
    load_ratings(lines.filter("line_id < 2"), f"{run}/good")
    assert spark.read.parquet(f"{run}/good").count() == 1
    with pytest.raises(Exception, match="malformed line .field_count.: 1::2::3.5"):
        load_ratings(lines, f"{run}/bad")


def test_timestamps_of_any_length(spark):
    line = spark.createDataFrame([(0, "1::2::3.5::" + "9" * 20)], "line_id BIGINT, line STRING")
    assert [tuple(r) for r in parse_rating_lines(line).collect()] == [(1, 2, 3.5)]


def test_tagged_keys_are_plain_numbers(spark):
    keys = ["12d", "3f", "0x1p3", "\t7 ", "1e2", str(2**53), str(2**53 + 1)]
    lines = spark.createDataFrame([(i, f"R, {k}, x") for i, k in enumerate(keys)], "line_id BIGINT, line STRING")
    assert [r.key for r in parse_tagged_lines(lines).orderBy("line_id").collect()] == [7, 100, 2.0**53, 2.0**53]


def test_whole_number_ids_are_compared_exactly(spark):
    keys = ["\t7 ", "-7.00", "+7.", "7.5", "1e2", "nan", str(2**53), str(2**53 + 1), str(2**63)]
    lines = spark.createDataFrame([(i, f"R, {k}, x") for i, k in enumerate(keys)], "line_id BIGINT, line STRING")
    exact = parse_tagged_lines(lines, key_type="bigint")
    assert [r.key for r in exact.orderBy("line_id").collect()] == [7, -7, 7, 2**53, 2**53 + 1]
